"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every tree of the forest sorts the documents by eight of their minimum hashes. Those
next to each other share the longest prefix there is: a crowded region is compared at
a greater depth, a sparse one at a smaller. A document at the rim of a large group may
have only other rim documents around it, so the best-linked members of each group
are compared with all that came near the group. Links are confirmed on the full sets.

Groups that the first few trees connect are not searched for links within them, so the
number of comparisons stays near the number of documents, however large a group is.

This finds most links, not all. An exact join then looks for links between different
groups: of two similar sets, even the rarest fifths have a shingle in common.

Documents with equal sets are one node from the start, so copies cost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlake.llm.bits import key_filter, may_hold
from flatlake.llm.components import components
from flatlake.llm.store import stored
from flatlake.llm.words import PIECE_BYTES, Batch, map_texts, mix, span_hashes

# Words of a shingle, unless the caller asks for others.
SHINGLE = 5
# Percentage of common shingles from which two documents are near duplicates.
SIMILAR = 80
TREES = 16
DEPTH = 8
# Neighbours share at least this many minimum hashes, and lie this far apart in the order.
LEAST_PREFIX = 3
STEPS = (1, 2, 4, 8)
# Equal minimum hashes of the eight that a tree sorts by.
LEAST_EQUAL = 7
# Next neighbours in so many trees connect most of a large group; only its other parts are searched further.
FIRST_TREES = 3
# Pairs go on if their signatures agree in this share: four standard errors below 80 %.
LEAST_AGREEMENT = 0.66
HUBS = 5
FILTER_BITS = 24
# Bits of the filter of shingles that several groups hold: 16 MB.
SHARED_BITS = 27
# Shingles are ordered by how often their first bits occur in one of so many documents.
RARITY_BITS = 22
RARITY_PART = 8


def shingle_sets(texts: list[str | None], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, text after text, and where each text's begin.

    Shingles are hashes of ``size`` words in lower case; a text of fewer words is one shingle.
    """
    batch = Batch(texts)
    words, counts = batch.word_hashes(lower=True), batch.counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    start = np.concatenate([batch.window_starts(size), batch.first[short]])
    end = np.concatenate([start[: len(start) - len(short)] + size, batch.first[short + 1]])
    owner, found = batch.owner[start], span_hashes(words, start, end)
    _, keep = np.unique(found ^ mix(owner.astype(np.uint64)), return_index=True)
    keep = keep[np.argsort(owner[keep], kind="stable")]
    return found[keep], np.searchsorted(owner[keep], np.arange(len(batch) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``TREES * DEPTH`` minimum hashes of each set, 16 bits each; zeros for an empty set."""
    out = np.zeros((len(first) - 1, TREES * DEPTH), ">u2")
    filled = np.flatnonzero(np.diff(first))
    for k, salt in enumerate(np.random.default_rng(8).integers(1, 1 << 62, TREES * DEPTH, dtype=np.uint64)):
        if len(filled):
            low = np.minimum.reduceat((shingles ^ salt) * (salt * np.uint64(2) + np.uint64(1)), first[filled])
            out[filled, k] = mix(low) & np.uint64(0xFFFF)
    return out


def _described(docs: DataFrame, size: int) -> DataFrame:
    """Size, fingerprint and signature of each document's shingle set."""

    def describe(part: pa.RecordBatch) -> dict:
        shingles, first = shingle_sets(part.column("text").to_pylist(), size)
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(salt)), dtype=np.uint64)]) for salt in (1, 2)]
        return {
            "doc_id": part.column("doc_id"),
            "n_shingles": np.diff(first),
            **{name: (total[first[1:]] - total[first[:-1]]).view(np.int64) for name, total in zip(("set_a", "set_b"), sums)},
            "signature": pa.array([row.tobytes() for row in signatures(shingles, first)], pa.binary()),
        }

    return map_texts(docs.select("doc_id", "text"), "doc_id long, n_shingles long, set_a long, set_b long, signature binary", describe, PIECE_BYTES)


def _neighbours(nodes: DataFrame, trees: int, steps: tuple[int, ...]) -> DataFrame:
    """Pairs of nodes that are close in the order of a tree, ``a`` before ``b``.

    Nodes with the same ``root`` are connected already and make no pair. Of two nodes further apart, one has no closer relative in between: the prefix they
    share is as long as the one that it shares with its next neighbour on that side.
    """
    width = 2 * DEPTH
    rows = nodes.select("node", "root", "signature", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    rows = rows.select("tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("label"), "node", "root")

    def pair(batches):
        label = np.zeros((0, DEPTH), ">u2")
        tree = node = root = np.zeros(0, np.int64)
        for part in batches:
            old = len(node)
            labels = np.frombuffer(b"".join(part.column("label").to_pylist()), ">u2").reshape(-1, DEPTH)
            tree, node, root = (np.append(had, part.column(c).to_numpy()) for had, c in ((tree, "tree"), (node, "node"), (root, "root")))
            label = np.concatenate([label, labels])
            # The number of minimum hashes that each node shares with the one before it.
            prefix = np.append(0, np.logical_and.accumulate(label[1:] == label[:-1], axis=1).sum(1) * (tree[1:] == tree[:-1]))[: len(node)]
            for step in steps:
                right = np.arange(max(old, step), len(node))
                left = right - step
                shared = np.minimum.reduce([prefix[right - k] for k in range(step)])
                near = (shared >= LEAST_PREFIX) & ((shared == prefix[right]) | (shared == prefix[left + 1])) & (root[left] != root[right])
                near &= (label[left] == label[right]).sum(1) >= LEAST_EQUAL
                a, b = node[left[near]], node[right[near]]
                yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})
            tree, label, node, root = (had[-max(steps) :] for had in (tree, label, node, root))

    ordered = rows.repartitionByRange("tree", "label", "node").sortWithinPartitions("tree", "label", "node")
    return ordered.mapInArrow(pair, "a long, b long").distinct()


def _promising(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose signatures agree well enough."""
    left, right = (nodes.select(F.col("node").alias(x), F.col("signature").alias(f"of_{x}")) for x in ("a", "b"))

    def agree(batches):
        for part in batches:
            a, b = (np.frombuffer(b"".join(part.column(f"of_{x}").to_pylist()), ">u2").reshape(-1, TREES * DEPTH) for x in ("a", "b"))
            good = (a == b).mean(1) >= LEAST_AGREEMENT
            yield part.select(["a", "b"]).filter(pa.array(good))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(agree, "a long, b long")


def _sets(docs: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Full shingle sets of the documents in ``pairs``, and of a few others."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).select(F.xxhash64("node").alias("key"))
    table = key_filter(wanted, FILTER_BITS)

    def collect(part: pa.RecordBatch) -> dict:
        part = part.filter(pa.array(may_hold(table.value, part.column("key").to_numpy().view(np.uint64))))
        shingles, first = shingle_sets(part.column("text").to_pylist(), size)
        return {"node": part.column("doc_id"), "shingles": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))}

    keyed = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return map_texts(keyed, "node long, shingles array<long>", collect, PIECE_BYTES)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with ``similar``, decided on the full sets."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in ("a", "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    similar = 100 * common >= SIMILAR * (F.size("of_a") + F.size("of_b") - common)
    return pairs.join(left, "a").join(right, "b").select("a", "b", similar.alias("similar"))


def _rooted(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``nodes`` with the ``root`` of their group; a node without links is its own."""
    return nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _hub_pairs(compared: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of a node that came near a group without joining it, and each hub of that group."""
    links = compared.where("similar").select(F.explode(F.array("a", "b")).alias("node"))
    best = Window.partitionBy("root").orderBy(F.desc("degree"), "node")
    hubs = links.groupBy("node").agg(F.count("*").alias("degree")).join(groups, "node").withColumn("rank", F.row_number().over(best))
    hubs = hubs.where(F.col("rank") <= HUBS).select("root", F.col("node").alias("hub"))
    missed = compared.where("not similar")
    missed = missed.select("a", "b").union(missed.select(F.col("b").alias("a"), F.col("a").alias("b")))
    own = groups.select(F.col("node").alias("a"), F.col("root").alias("own"))
    near = missed.join(groups.withColumnRenamed("node", "b"), "b").join(own, "a", "left").where("own is null or own <> root")
    near = near.select("a", "root").distinct().join(hubs, "root")
    return near.select(F.least("a", "hub").alias("a"), F.greatest("a", "hub").alias("b")).distinct()


def _frequencies(docs: DataFrame, size: int) -> Broadcast:
    """Rough frequencies of shingles by their first bits. They only set an order, so a part of ``docs`` will do."""

    def count(part: pa.RecordBatch) -> dict:
        shingles, _ = shingle_sets(part.column("text").to_pylist(), size)
        slots, n = np.unique(shingles >> np.uint64(64 - RARITY_BITS), return_counts=True)
        return {"slot": slots.view(np.int64), "n": n}

    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(RARITY_PART)) == 0).select("text")
    found = map_texts(some, "slot long, n long", count, PIECE_BYTES).groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    table = np.zeros(1 << RARITY_BITS, np.uint8)
    table[found.column("slot").to_numpy()] = np.minimum(8 * np.log2(found.column("n").to_numpy()), 255)
    return docs.sparkSession.sparkContext.broadcast(table)


def _rarest(docs: DataFrame, size: int) -> DataFrame:
    """The rarest shingles of each document, rarest first: so many that any similar set holds one of them."""
    frequency = _frequencies(docs, size)

    def choose(part: pa.RecordBatch) -> dict:
        shingles, first = shingle_sets(part.column("text").to_pylist(), size)
        n = np.diff(first)
        owner = np.repeat(np.arange(len(n)), n)
        order = np.lexsort((shingles, frequency.value[shingles >> np.uint64(64 - RARITY_BITS)], owner))
        taken = np.where(n > 0, n + SIMILAR * -n // 100 + 1, 0)
        keys = shingles[order][np.arange(len(owner)) - first[owner] < taken[owner]]
        offsets = np.concatenate([[0], np.cumsum(taken)])
        return {"node": part.column("doc_id"), "n": n, "keys": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.view(np.int64)))}

    return map_texts(docs.where("doc_id is not null").select("doc_id", "text"), "node long, n long, keys array<long>", choose, PIECE_BYTES)


def _pairs_between_groups(docs: DataFrame, roots: DataFrame, size: int) -> DataFrame:
    """All pairs of nodes with different roots that may be similar.

    Up to the last rare shingle that two sets share, their common ones are counted;
    after it, they have at most as many as the shorter rest. A shingle that comes too
    late to be the first common one of similar sets brings no pair together.
    """
    rare = stored(_rarest(docs, size).join(roots, "node"), "rare-shingles")
    held = rare.select("root", F.explode("keys").alias("key")).groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    table = key_filter(held.where("low < high"), SHARED_BITS)

    def spread(batches):
        for part in batches:
            keys = part.column("keys")
            n = keys.value_lengths().to_numpy()
            owner, key = np.repeat(np.arange(len(n)), n), keys.flatten().to_numpy()
            place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            some = may_hold(table.value, key.view(np.uint64))
            node, root, total = (part.column(c).to_numpy()[owner[some]] for c in ("node", "root", "n"))
            yield pa.RecordBatch.from_pydict({"key": key[some], "node": node, "root": root, "n": total, "rest": total - place[some] - 1})

    spread_out = stored(rare.mapInArrow(spread, "key long, node long, root long, n long, rest long").distinct(), "shared-shingles")
    a, b = (spread_out.select("key", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "root", "n", "rest")]) for x in ("a", "b"))
    sizes = (100 * F.col("n_a") >= SIMILAR * F.col("n_b")) & (100 * F.col("n_b") >= SIMILAR * F.col("n_a"))
    early = (100 + SIMILAR) * (F.least("rest_a", "rest_b") + 1) >= SIMILAR * (F.col("n_a") + F.col("n_b"))
    met = a.join(b, (a["key"] == b["key"]) & (F.col("node_a") < F.col("node_b")) & (F.col("root_a") != F.col("root_b")) & sizes & early)
    most = F.count("*") + F.least(F.min("rest_a"), F.min("rest_b"))
    met = met.groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b")).agg(most.alias("most"), F.first(F.col("n_a") + F.col("n_b")).alias("total"))
    return met.where((100 + SIMILAR) * F.col("most") >= SIMILAR * F.col("total")).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Group the documents that links of at least 80 % common shingles connect.

    Shingles are ``shingle`` words in lower case; a text of fewer words is one shingle.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the group)
    and ``kept`` (whether the document has that id). Null texts and texts without words
    are alone, as are rows without an id, whose ``component_id`` is null and which stay.
    Rows that repeat an id with the same text are judged alike.
    """
    described = stored(_described(docs, shingle), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    nodes = described.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
    nodes = stored(nodes, "nodes")
    first = stored(_promising(_neighbours(nodes.withColumn("root", F.col("node")), FIRST_TREES, STEPS[:1]), nodes), "first-pairs")
    first = stored(_compared(first, _sets(docs, first, shingle)), "first-compared")
    groups = components(first.where("similar"))
    pairs = stored(_promising(_neighbours(_rooted(nodes, groups), TREES, STEPS), nodes).join(first, ["a", "b"], "left_anti"), "pairs")
    sets = stored(_sets(docs, pairs.union(first.select("a", "b")), shingle), "shingles")
    compared = stored(_compared(pairs, sets).union(first), "compared")
    groups = components(compared.where("similar"))
    more = _compared(_promising(_hub_pairs(compared, groups), nodes), sets).where("similar").select("a", "b")
    groups = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    known = _rooted(nodes, groups).select("node", "root")
    pairs = stored(_pairs_between_groups(docs, known, shingle), "pairs-between-groups")
    more = _compared(pairs, _sets(docs, pairs, shingle)).where("similar").select("a", "b")
    groups = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    roots = nodes.join(groups, "node", "left").select(*same, F.coalesce("root", "node").alias("root"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "doc_id")).otherwise(F.col("doc_id"))
    out = described.select("doc_id", *same).join(roots, same, "left")
    out = out.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
