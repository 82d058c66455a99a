"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Rolling hashes of n-grams of several lengths are compared within each text. An
n-gram can only repeat where both of its shorter n-grams repeat, so each length
looks at what the length before left over. A short text may well repeat one line;
the limits leave that alone and catch texts that go on repeating themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatlake.llm.words import Batch, map_texts, mix, repeats, span_hashes

# Largest share of a text's word characters inside repeated n-grams, by n.
NGRAM_LIMITS = {5: 0.22, 6: 0.21, 7: 0.20, 8: 0.20, 9: 0.20, 10: 0.20}
# Largest share of a text's characters inside repeated lines.
LINE_LIMIT = 0.20
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, dup_line_share double, "
    + ", ".join(f"dup_{n}gram_share double" for n in NGRAM_LIMITS)
)


def _covered(n_words: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Words inside any of the windows of ``size`` words."""
    edges = np.zeros(n_words + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, starts + size, 1)
    return np.cumsum(edges[:-1]) > 0


def repetition_counts(texts: list[str | None]) -> dict[str, np.ndarray]:
    """Counts and shares of repetition, one value per text."""
    batch = Batch(texts)
    n, owner, words = len(batch), batch.owner, batch.word_hashes()
    in_word = np.concatenate([[0], np.cumsum((batch.bytes & 0xC0) != 0x80)])
    chars = in_word[batch.end] - in_word[batch.start]
    word_chars = np.bincount(owner, chars, n).astype(np.int64)
    total = np.maximum(word_chars, 1)
    own = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))

    start, end, line_owner = batch.lines()
    _, later_line = repeats(span_hashes(batch.byte_values(), start, end) ^ own[line_owner])
    line_chars = (in_word[end] - in_word[start]).astype(float)
    out = {
        "n_words": batch.counts,
        "word_chars": word_chars,
        "n_symbols": batch.per_text(np.isin(batch.bytes, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": np.bincount(line_owner[later_line], minlength=n),
        "dup_line_share": np.bincount(line_owner, line_chars * later_line, n)
        / np.maximum(np.bincount(line_owner, line_chars, n), 1),
    }

    starts = batch.window_starts(3)
    shared, _ = repeats(span_hashes(words, starts, starts + 3) ^ own[owner[starts]])
    repeated = np.zeros(len(words) + 1, bool)
    repeated[starts[shared]] = True
    out["n_repeat_words"] = np.bincount(owner[_covered(len(words), starts[shared], 3)], minlength=n)
    for size in range(4, max(NGRAM_LIMITS) + 1):
        starts = np.flatnonzero(repeated[:-1] & repeated[1:])
        starts = starts[starts + size <= batch.first[owner[starts] + 1]]
        shared, later = repeats(span_hashes(words, starts, starts + size) ^ own[owner[starts]])
        repeated = np.zeros(len(words) + 1, bool)
        repeated[starts[shared]] = True
        if size in NGRAM_LIMITS:
            inside = _covered(len(words), starts[later], size)
            out[f"dup_{size}gram_share"] = np.bincount(owner[inside], chars[inside], n) / total
    return out


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Judge every text of ``docs`` by its repetition.

    ``base_failed`` marks texts of fewer than 50 words or with over half of their
    words in repeated 3-word windows. ``kept`` also asks that repeated n-grams and
    lines cover no more than their limits. Null and empty texts have no words, so
    they fail. Repeated rows and null ids give a row each; other columns of
    ``docs`` are not read.
    """

    def judge(part: pa.RecordBatch) -> dict:
        out = repetition_counts(part.column("text").to_pylist())
        out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
        kept = ~out["base_failed"] & (out["dup_line_share"] <= LINE_LIMIT)
        for size, limit in NGRAM_LIMITS.items():
            kept &= out[f"dup_{size}gram_share"] <= limit
        out |= {"doc_id": part.column("doc_id"), "kept": kept}
        return {name.split()[0]: out[name.split()[0]] for name in SCHEMA.split(", ")}

    return map_texts(docs.select("doc_id", "text"), SCHEMA, judge)
