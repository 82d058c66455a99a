"""Spelling variants: words that differ by one letter, grouped under the common one.

Two words that differ by a single edit agree everywhere but in a small window around
it. Words meet in groups that share all letters outside such a window; a group that
many words share is split again by narrower windows, so no group outgrows a task.
Inside a group, words stand in padded matrices of code points, and pairs of blocks are
compared whole: an edit is where common prefix and common suffix reach the length of
the longer word less one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.llm.store import stored

# Letters of the Latin alphabets whose code points fit one byte.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
# How many times as frequent as a word its form must be.
FORM_RATIO = 5

# A group of more words is split by narrower windows.
GROUP = 1024
# Words on each side of a block pair, and letters compared at once.
BLOCK = 32
CELLS = 1 << 22
# Different words that a task counts before it hands them on.
HELD_WORDS = 100_000


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word`` and ``n`` of all runs of letters with at least ``min_length`` of them; only A-Z are lower-cased."""
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Bytes lower-case A-Z alone.
                counts.update(word.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halves(rows: DataFrame) -> DataFrame:
    """Split the window ``lo`` to ``hi`` of each row; ``key`` stands for the letters outside it.

    ``m`` is the length of the shorter word of a pair, so a longer word has one letter more in its window.
    """
    middle = "CAST((lo + hi) DIV 2 AS INT)"
    cut = rows.selectExpr(
        "word", "n", "m",
        f"explode(array(struct(lo, {middle} AS hi), struct({middle} AS lo, hi))) AS half",
    ).selectExpr("word", "n", "m", "half.lo", "half.hi")
    return cut.withColumn("key", F.expr("xxhash64(m, lo, hi, substring(word, 1, lo), right(word, m - hi))"))


def _windows(words: DataFrame, min_length: int) -> DataFrame:
    """Each word under the keys of its windows, with at most ``GROUP`` words a key where windows can still be split."""
    rows = words.selectExpr("word", "n", "explode(array(length(word) - 1, length(word))) AS m")
    rows = rows.where(F.col("m") >= min_length).selectExpr("word", "n", "m", "0 AS lo", "m AS hi")
    ready = []
    while True:
        rows = stored(_halves(rows), "word-windows")
        crowded = rows.where("hi - lo > 1").groupBy("key").count().where(F.col("count") > GROUP).select("key")
        crowded = stored(crowded, "crowded-windows")
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, ready, rows)
        ready.append(rows.join(crowded, "key", "left_anti"))
        rows = rows.join(crowded, "key", "left_semi")


def _first_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For all pairs of rows of the blocks ``a`` and ``b``, the first column in which they differ."""
    return (a[:, :, None, :] != b[:, None, :, :]).argmax(-1)


def near_pairs(words: list[bytes], m: int, window: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``words`` one edit apart, the shorter of ``m`` letters, with the edit in their common ``window``.

    Rows are ordered by ``key``, and words are of ``m`` or ``m + 1`` letters.
    """
    width = m + 1
    block = max(1, min(BLOCK, isqrt(CELLS // width)))
    n = -(-len(words) // block)

    def matrix(rows) -> np.ndarray:
        cells = np.zeros((n * block, width), np.uint8)
        cells[: len(words)] = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in rows), np.uint8).reshape(-1, width)
        return cells.reshape(n, block, width)

    head, tail = matrix(words), matrix(w[::-1] for w in words)
    length = np.zeros(n * block, np.int64)
    length[: len(words)] = [len(w) for w in words]
    length = length.reshape(n, block)
    bounds = np.zeros((n * block, 2), np.int64)
    bounds[: len(words)] = window
    bounds = bounds.reshape(n, block, 2)
    first = key[::block]
    last = key[np.minimum(np.arange(1, n + 1) * block, len(key)) - 1]

    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at_once = max(1, CELLS // (block * block * width))
    for apart in range(n):
        # Blocks meet only as far as a group reaches from one into the other.
        blocks = np.flatnonzero(last[: n - apart] == first[apart:]) if apart else np.arange(n)
        if not len(blocks):
            break
        for at in range(0, len(blocks), at_once):
            a = blocks[at : at + at_once]
            b = a + apart
            prefix, suffix = _first_difference(head[a], head[b]), _first_difference(tail[a], tail[b])
            la, lb = length[a][:, :, None], length[b][:, None, :]
            lo, hi = bounds[a][:, :, None, 0], bounds[a][:, :, None, 1]
            near = (
                (np.minimum(la, lb) == m)
                & (prefix + suffix >= np.maximum(la, lb) - 1)
                & (bounds[a][:, :, None] == bounds[b][:, None]).all(-1)
                & (prefix >= lo) & ((prefix < hi) | (hi == m))
            )
            if not apart:
                near &= np.triu(np.ones((block, block), bool), 1)
            pair, i, j = np.nonzero(near)
            left.append(a[pair] * block + i)
            right.append(b[pair] * block + j)
    return np.concatenate(left), np.concatenate(right)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs among rows ordered by ``m``, window and ``key``; a group is held back until all of it is there."""

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        lengths = rows.column("m").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1), len(lengths)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            part = rows.slice(start, end - start)
            words, n = part.column("word").combine_chunks(), part.column("n").combine_chunks()
            window = np.column_stack([part.column("lo").to_numpy(), part.column("hi").to_numpy()])
            a, b = near_pairs([w.encode("latin-1") for w in words.to_pylist()], int(lengths[start]), window,
                              part.column("key").to_numpy())
            both, other = np.concatenate([a, b]), np.concatenate([b, a])
            yield pa.RecordBatch.from_arrays([words.take(both), words.take(other), n.take(other)], ["word", "near", "near_n"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        key = held.column("key").to_numpy()
        others = np.flatnonzero(key != key[-1])
        if len(others):
            whole = int(others[-1]) + 1
            yield from pairs(held.slice(0, whole))
            held = held.slice(whole)
    if held is not None:
        yield from pairs(held)


def near_words(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """All pairs of ``words`` one inserted, deleted or replaced letter apart, in both directions.

    ``words`` has distinct ``word`` of at least ``min_length`` letters and their ``n``;
    returns ``word``, ``near`` and ``near_n``, each pair once a direction.
    """
    rows = _windows(words, min_length).select("word", "n", "m", "lo", "hi", "key")
    ordered = rows.repartition("key").sortWithinPartitions("m", "lo", "hi", "key")
    return ordered.mapInArrow(_compare, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every round doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """The words of all texts, each with the common word that it is a variant of.

    Words have at least ``min_length`` letters and ``min_count`` occurrences ``n``.
    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them
    (of equals, the first in code-point order) if it occurs at least ``ratio`` times as
    often, ``form_n`` its count; ``root`` is the end of the chain of forms, or the word
    itself. Null and empty texts have no words, repeated rows count again, and an empty
    table gives no rows; other columns of ``docs`` are not read.
    """
    words = stored(count_words(docs, min_length).where(F.col("n") >= min_count), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = F.col("best.near_n") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, F.col("best.near_n")).alias("form_n"),
    ), "near-words")
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
