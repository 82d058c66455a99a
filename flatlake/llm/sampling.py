"""Mix sources to target weights by weighted sampling without replacement.

Every document gets the exponential key ``-ln(u) / weight`` (Efraimidis and
Spirakis): taking documents in the order of their keys draws them without
replacement in proportion to their weights. A source whose target exceeds its
size is first taken whole, once per complete epoch, and only the rest is drawn.

The running total inside a source is taken in two steps, over slices of the key
range and inside each slice, so that no task sorts a large source whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlake.llm.store import stored

# Weights of the sources in their order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# Words to take, as a multiple of all words there are.
TOTAL_SHARE = 1.5
# No source is taken more often than this.
MAX_EPOCHS = 2.0
# Slices of the key range of a source.
KEY_SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words, as runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_weight(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the share of characters that are not markup or symbols, cubed."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>{}!]"))
    share = 1 - symbols / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(F.pow(share, F.lit(3)), F.lit(0.1)), F.lit(0.1))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source of ``sizes`` (``source``, ``source_size``).

    The total is shared by weight. A source stops at ``MAX_EPOCHS`` times its size
    and the others share the excess. With the sources ordered by the level at which
    they are full, the common level follows from running sums: a source is full if
    the level that empties the total over the sources after it lies above its own.
    """
    n = len(SOURCE_WEIGHTS)
    weights = F.array(*[F.lit(w) for w in SOURCE_WEIGHTS])
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * MAX_EPOCHS
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    position = F.row_number().over(by_level)
    left = F.sum(F.col("source_size")).over(everything) * TOTAL_SHARE - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", F.element_at(weights, (rank % n + 1).cast("int")))
        .withColumn("cap", cap)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", left / weight_left)
        .withColumn("open", F.when(F.col("full_at") > F.col("level"), F.struct(position.alias("position"), "level")))
        # The first source that is not full sets the level for all after it.
        .withColumn("level", F.min("open").over(everything)["level"])
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target"))
    )


def draw_counts(docs: DataFrame, seed: int = 7) -> DataFrame:
    """How often each document of ``docs`` is taken, with its size and its source's target.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``taken``, the words taken with repeats. The draw depends only on the rows and
    ``seed``, so that reruns agree; equal rows share a key and stay apart by their
    order in the running total. Null and empty texts have size 0 and take nothing;
    a null source counts as a source.
    """
    u = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), (-F.log(u) / text_weight(F.col("text"))).alias("key"))
    sized = sized.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * KEY_SLICES).cast("int"))
    sized = stored(sized, "mix-sizes")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before_slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).drop("slice_size")
    slices = slices.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    slices = slices.withColumnsRenamed({"source": "s", "slice": "k"})
    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.col("target") - epochs * F.col("source_size")
    before = F.col("before_slice") + F.col("inside")
    return (
        sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
        # The last document goes in if more than half of it is wanted.
        .withColumn("copies", epochs + F.when(before + F.col("size") / 2 < rest, 1).otherwise(0))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
    )
