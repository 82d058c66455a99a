"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.llm.store import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    The large star moves the larger neighbours, the small star the others and the
    node itself. Both keep the components (Kiveris and others, 2014).
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not large:
        both = both.where("b < a")
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    moved = both.join(lowest, F.col("a") == F.col("node"))
    if large:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``root``.

    ``links`` has the columns ``a`` and ``b``. The number of rounds grows with the
    logarithm of the longest path; each round is written to shared storage.
    """
    links, before = stored(links.select("a", "b").where("a <> b"), "links"), None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
