"""Exact medians of groups of any size.

A median needs the middle value only. Values are first counted in narrow ranges, which
shows the range that holds the middle of each group; then only the values in it are put
in order. No task ever holds the values of a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges for each doubling of the value.
RANGES = 256


def group_medians(rows: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """``keys``, the number ``n`` of positive values and their exact ``median``.

    Of an even number, the median is the mean of the two middle values. Rows with a NULL
    key or a value that is NULL, NaN or not positive do not count.
    """
    v = rows.select(*keys, value.cast("double").alias("v")).where((F.col("v") > 0) & ~F.isnan("v")).dropna(subset=keys)
    v = v.withColumn("range", F.floor(F.log2("v") * RANGES))
    group = Window.partitionBy(*keys)
    ranges = v.groupBy(*keys, "range").agg(F.count("*").alias("held")).select(
        *keys, "range", "held",
        (F.sum("held").over(group.orderBy("range")) - F.col("held")).alias("before"),
        F.sum("held").over(group).alias("n"))
    # Ranks from 0: one middle value of an odd number, two of an even one.
    low, high = F.expr("(n - 1) DIV 2"), F.expr("n DIV 2")
    middle = ranges.where((F.col("before") <= high) & (F.col("before") + F.col("held") > low)).drop("held")
    counts = v.join(middle, [*keys, "range"]).groupBy(*keys, "range", "before", "n", "v").agg(F.count("*").alias("copies"))
    upto = F.col("before") + F.sum("copies").over(Window.partitionBy(*keys, "range").orderBy("v"))
    placed = counts.withColumn("upto", upto)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") - F.col("copies") <= rank) & (F.col("upto") > rank), F.col("v")))

    return placed.groupBy(*keys, "n").agg(((at(low) + at(high)) / 2).alias("median")).select(*keys, "n", "median")
