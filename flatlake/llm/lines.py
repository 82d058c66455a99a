"""Line deduplication: delete runs of lines that occurred before.

Winnowing marks, of any three lines in a row, the one with the smallest hash. Two
equal runs of three lines mark the same line, so marked lines that occur elsewhere
lead to every repeated run. One or two repeated lines go if they hold a passage of
50 words; shorter ones, such as headings, stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.llm.spans import STARTS, Units, covered, map_with_starts, repeated_runs
from flatlake.llm.words import Batch, span_hashes

RUN = 3
# Words from which one or two lines are a passage.
PASSAGE = 50


def winnowed_lines(texts: list[str | None]) -> Units:
    """The lines of ``texts`` that hold a word, with an anchor at each window minimum."""
    batch = Batch(texts)
    start, end, owner = batch.lines()
    hashes = span_hashes(batch.byte_values(), start, end)
    first = np.searchsorted(owner, np.arange(len(batch) + 1))
    window = np.flatnonzero(np.arange(len(hashes)) + RUN <= np.repeat(first[1:], np.diff(first)))
    lowest = window + np.stack([hashes[window + k] for k in range(RUN)]).argmin(0) if len(window) else window
    return Units(hashes, first, np.unique(lowest))


def line_passages(texts: list[str | None]) -> Units:
    """Each line of ``texts`` that holds a word, then each pair of lines in a row, text by text.

    The last line of a text counts as a pair too. Those with enough words are anchors.
    """
    batch = Batch(texts)
    start, end, owner = batch.lines()
    lines = span_hashes(batch.byte_values(), start, end)
    words = np.concatenate([[0], np.cumsum(np.searchsorted(batch.start, end) - np.searchsorted(batch.start, start))])
    first = np.searchsorted(owner, np.arange(len(batch) + 1))
    at = np.arange(len(lines))
    after = np.minimum(at + 2, first[owner + 1])
    single, pair = at + first[owner], at + first[owner + 1]
    hashes, long = np.empty(2 * len(lines), np.uint64), np.zeros(2 * len(lines), bool)
    hashes[single], hashes[pair] = span_hashes(lines, at, at + 1), span_hashes(lines, at, after)
    long[single], long[pair] = words[at + 1] - words[at] >= PASSAGE, (words[after] - words[at] >= PASSAGE) & (after == at + 2)
    return Units(hashes, 2 * first, np.flatnonzero(long))


def _keep(text: str | None, starts: list | None) -> tuple[str | None, int, int]:
    """The text without its repeated runs, its number of lines with a word, and of deleted ones."""
    lines = (text or "").encode().split(b"\n")
    filled = np.array([bool(line.split()) for line in lines])
    n = int(filled.sum())
    if not starts:
        return text, n, 0
    gone = np.zeros(len(lines), bool)
    passages = np.array([-1 - s for s in starts if s < 0], int)
    runs = covered(n, [s for s in starts if s >= 0], RUN)
    gone[filled] = runs | covered(n, passages[passages < n], 1) | covered(n, passages[passages >= n] - n, 2)
    return b"\n".join(line for line, g in zip(lines, gone) if not g).decode(), n, int(gone.sum())


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Delete runs of at least three lines, or of 50 words, that an earlier place holds too.

    Earlier means a smaller ``doc_id``, or further up in the same text. Returns the
    columns of ``docs`` with the text that is left, and ``n_lines`` (lines that held a
    word) and ``n_removed``. Null texts stay null; a null id counts as the largest; rows that repeat an id do not delete each
    other's lines.
    """

    docs = docs.drop("n_lines", "n_removed")
    columns = docs.columns

    def clean(part: pa.RecordBatch) -> dict:
        rows = [_keep(t, s) for t, s in zip(part.column("text").to_pylist(), part.column(STARTS).to_pylist())]
        text, n_lines, n_removed = zip(*rows)
        return {**{k: part.column(k) for k in columns}, "text": pa.array(text, pa.string()), "n_lines": n_lines, "n_removed": n_removed}

    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    # Passages have negative starts, to tell them from runs.
    passages = repeated_runs(docs, line_passages, 1, 1, within=True).select("doc", F.transform("starts", lambda s: -1 - s).alias("starts"))
    runs = repeated_runs(docs, winnowed_lines, RUN, 1, within=True).union(passages)
    runs = runs.groupBy("doc").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    return map_with_starts(docs, runs, f"{schema}, n_lines long, n_removed long", clean)
