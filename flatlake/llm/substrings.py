"""Substring deduplication: remove passages that an earlier document holds too.

Anchors begin only where the word's position modulo 31 lies in a difference cover.
For any two positions, one of the next 31 words has a covered position in both
texts, so two equal runs of 50 words always share an anchor of 20 words, while only
a fifth of all positions is looked at.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatlake.llm.spans import STARTS, Units, covered, map_with_starts, repeated_runs
from flatlake.llm.words import Batch

RUN = 50
PERIOD = 31
# Every difference modulo 31 is a difference of two of these.
COVER = (0, 1, 3, 8, 12, 18)
ANCHOR = RUN - PERIOD + 1


def cover_anchors(texts: list[str | None]) -> Units:
    """The words of ``texts``, with an anchor at each covered position."""
    batch = Batch(texts)
    at = batch.window_starts(ANCHOR)
    place = at - batch.first[batch.owner[at]]
    return Units(batch.word_hashes(), batch.first, at[np.isin(np.arange(PERIOD), COVER)[place % PERIOD]])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each word in a run of 50 words that also begins in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words
    with single spaces between them) and ``kept_text``, those words. Runs are judged on
    the texts as given. Null and empty texts keep nothing; a null id counts as the
    largest; rows that repeat an id do not remove each other.
    """

    def remove(part: pa.RecordBatch) -> dict:
        out = {"doc_id": part.column("doc_id"), "n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
        for text, starts in zip(part.column("text").to_pylist(), part.column(STARTS).to_pylist()):
            words = (text or "").encode().split()
            n = len(words)
            if starts:
                words = [w for w, gone in zip(words, covered(n, starts, RUN)) if not gone]
            kept = b" ".join(words)
            out["n_words"].append(n)
            out["n_removed"].append(n - len(words))
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept_text"].append(kept.decode())
        return out

    docs = docs.select("doc_id", "text")
    runs = repeated_runs(docs, cover_anchors, RUN, ANCHOR, within=False)
    return map_with_starts(docs, runs, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string", remove)
