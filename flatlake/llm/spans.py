"""Runs of words or lines that occur in more than one place of a corpus.

A run of ``size`` units is only looked at closely if it holds an anchor that occurs
elsewhere too. Anchors are few, and chosen so that equal runs always share one. The
runs around shared anchors are then compared by their full hash, which extends each
match in both directions as far as it goes. Every comparison is a grouped aggregate
and a join, so a passage in a third of all documents costs no more than its copies.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.llm.bits import key_filter, may_hold
from flatlake.llm.store import stored
from flatlake.llm.words import PIECE_BYTES, map_texts, slices, span_hashes

# Bits of the filter of shared anchors that every task holds: 16 MB.
FILTER_BITS = 27
# Bits of the filter of documents that hold repeated runs: 2 MB.
DOC_FILTER_BITS = 24
# Column names that no table of documents has.
KEY, DOC, STARTS = "__document_key", "__document", "__run_starts"


@dataclass
class Units:
    """The words or lines of several texts: ``first[i]:first[i + 1]`` belong to text ``i``."""

    hashes: np.ndarray
    first: np.ndarray
    anchors: np.ndarray  # units at which an anchor begins


def _run_starts(units: Units, size: int) -> np.ndarray:
    """Whether a run of ``size`` units that lies in one text begins at each unit."""
    position = np.arange(len(units.hashes))
    return position + size <= np.repeat(units.first[1:], np.diff(units.first))


def repeated_runs(docs: DataFrame, find: Callable[[list], Units], size: int, anchor: int, within: bool) -> DataFrame:
    """Runs of ``size`` units of ``docs`` that occurred before, as ``doc`` and ``starts``.

    ``find`` cuts texts into units and chooses anchors of ``anchor`` units. A run
    occurred before if it begins in a document with a smaller id or, with ``within``,
    also further up in the same document. ``doc`` is the id, or the largest long for
    a null id, which so comes last.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), "text").where("text is not null")

    def anchors(part: pa.RecordBatch) -> dict:
        units = find(part.column("text").to_pylist())
        ids = np.repeat(part.column("doc").to_numpy(), np.diff(units.first))
        at = units.anchors
        return {"key": span_hashes(units.hashes, at, at + anchor).view(np.int64), "doc": ids[at]}

    found = map_texts(docs, "key long, doc long", anchors, PIECE_BYTES).groupBy("key")
    shared = found.agg(F.count("*").alias("n")).where("n > 1") if within else found.agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b")
    table = key_filter(shared, FILTER_BITS)

    def runs(part: pa.RecordBatch) -> dict:
        units = find(part.column("text").to_pylist())
        n, at = len(units.hashes), units.anchors
        at = at[may_hold(table.value, span_hashes(units.hashes, at, at + anchor))]
        edges = np.zeros(n + 1, np.int64)
        np.add.at(edges, np.maximum(at + anchor - size, 0), 1)
        np.subtract.at(edges, at + 1, 1)
        start = np.flatnonzero((np.cumsum(edges[:-1]) > 0) & _run_starts(units, size))
        owner = np.searchsorted(units.first, start, "right") - 1
        return {
            "key": span_hashes(units.hashes, start, start + size).view(np.int64),
            "doc": part.column("doc").to_numpy()[owner],
            "start": (start - units.first[owner]).astype(np.int32),
        }

    near = map_texts(docs, "key long, doc long, start int", runs, PIECE_BYTES)
    place = F.struct("doc", "start") if within else F.col("doc")
    origin = near.groupBy("key").agg(F.min(place).alias("origin"), F.max(place).alias("last")).where("origin < last").select("key", "origin")
    later = near.join(origin, "key").where(F.col("origin") < place)
    return later.groupBy("doc").agg(F.collect_list("start").alias("starts"))


def map_with_starts(docs: DataFrame, runs: DataFrame, schema: str, function: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Apply ``function`` to pieces of ``docs`` with the column ``STARTS`` of their repeated runs, null where there are none.

    Only the texts that may have runs are sent to meet them. The others are handled
    where they are read, so that no task needs two Python processes at a time.
    """
    runs = stored(runs.select(F.col("doc").alias(DOC), F.col("starts").alias(STARTS)), "repeated-runs")
    table = key_filter(runs.select(F.xxhash64(DOC).alias("key")), DOC_FILTER_BITS)
    key = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    keyed = docs.withColumn(KEY, F.xxhash64(key))

    def pick(batches, wanted=True):
        for part in batches:
            held = may_hold(table.value, part.column(KEY).to_numpy().view(np.uint64))
            yield part.filter(pa.array(held == wanted))

    def others(batches):
        for batch in pick(batches, wanted=False):
            for part in slices(batch.append_column(STARTS, pa.nulls(batch.num_rows, pa.list_(pa.int32())))):
                yield pa.RecordBatch.from_pydict(function(part))

    # A merge join, as a broadcast one would run in the same task as both functions.
    met = keyed.mapInArrow(pick, keyed.schema).join(runs.hint("merge"), key == F.col(DOC), "left").drop(DOC, KEY)
    return map_texts(met, schema, function).union(keyed.mapInArrow(others, schema))


def covered(n: int, starts: list | None, size: int) -> np.ndarray:
    """Which of ``n`` units lie in a run of ``size`` units that begins at one of ``starts``."""
    edges = np.zeros(n + 1, np.int64)
    if starts is not None and n:
        at = np.unique(np.asarray(starts, np.int64))
        at = at[at + size <= n]
        edges[at] += 1
        edges[at + size] -= 1
    return np.cumsum(edges[:-1]) > 0
