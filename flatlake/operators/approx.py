"""Approximate reports and sampling over the curated resale table.

* Quantiles use ``percentile_approx`` (a Greenwald-Khanna sketch merged
  map-side); with accuracy 10 000 the rank error is at most n / 10 000.
* Distinct addresses use HyperLogLog++ (``approx_count_distinct``).
* Heavy-hitter streets are counted exactly with a combinable grouped count,
  which is as cheap as a sketch here and has no error at all.
* The audit sample keys every row by a seeded hash of its physical position in
  the raw files and keeps the ``k`` smallest keys per month. Keys are first counted
  in equal ranges, which shows the ranges that hold the ``k`` smallest; only rows
  with keys in them are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlake.functions.numeric import valid_price

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
# Ranges of sample keys are told apart by so many leading bits.
KEY_RANGE_BITS = 10
DECILES = [i / 10 for i in range(1, 10)]


def _price() -> Column:
    return valid_price(F.col("resale_price"))


def approx_median_price(resale: DataFrame) -> DataFrame:
    """Per (town, month): exact count and approximate median of valid prices."""
    return (
        resale.select("town", "month", _price().alias("p")).where(F.col("p").isNotNull())
        .groupBy("town", "month")
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile_approx("p", 0.5, QUANTILE_ACCURACY).alias("approx_median"))
    )


def approx_price_deciles(resale: DataFrame) -> DataFrame:
    """Per (region, year): exact count and nine approximate price deciles."""
    return (
        resale.select("region", F.year("month").alias("year"), _price().alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("region", "year")
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile_approx("p", DECILES, QUANTILE_ACCURACY).alias("deciles"))
        .select("region", F.col("year").cast("int").alias("year"), "n", "deciles")
    )


def approx_distinct_addresses(resale: DataFrame) -> DataFrame:
    """Per town: approximate number of distinct (block, street) addresses."""
    rows = resale.where(F.col("town").isNotNull() & F.col("block").isNotNull()
                        & F.col("street_name").isNotNull())
    return rows.groupBy("town").agg(
        F.approx_count_distinct(F.struct("block", "street_name"), DISTINCT_RSD)
        .alias("approx_addresses"))


def heavy_hitter_streets(resale: DataFrame, share: float = 0.02) -> DataFrame:
    """Streets with at least ``share`` of their town's sales, with their counts."""
    towns = resale.where(F.col("town").isNotNull())
    per_town = towns.groupBy("town").agg(F.count(F.lit(1)).alias("town_rows"))
    per_street = (towns.where(F.col("street_name").isNotNull())
                  .groupBy("town", "street_name").agg(F.count(F.lit(1)).alias("est_count")))
    return (per_street.join(per_town, "town")
            .where(F.col("est_count") >= F.col("town_rows") * share)
            .select("town", "street_name", "town_rows", "est_count"))


def audit_sample(resale_with_key: DataFrame, k: int = 20) -> DataFrame:
    """Per month, ``min(k, n)`` rows drawn uniformly without replacement.

    ``resale_with_key`` carries ``_key`` (a seeded hash of the row's position)
    and ``_pos`` (the position itself, to break hash ties).
    """
    key_range = F.shiftright("_key", 64 - KEY_RANGE_BITS)
    held = resale_with_key.groupBy("month", key_range.alias("range")).agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy("month").orderBy("range")) - F.col("held")
    # One row per month.
    last = (held.withColumn("before", before).where(F.col("before") < k)
            .groupBy(F.col("month").alias("_month")).agg(F.max("range").alias("_last")))
    rows = resale_with_key.join(F.broadcast(last), F.col("month").eqNullSafe(F.col("_month")) & (key_range <= F.col("_last")))
    w = Window.partitionBy("month").orderBy("_key", "_pos")
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= k).drop("_rn", "_key", "_pos", "_month", "_last"))


def sample_key(seed: int) -> tuple[Column, Column]:
    """(key, position) columns for rows of a Parquet scan of the raw records."""
    pos = F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    key = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return key, pos
