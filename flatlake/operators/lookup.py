"""Classification of towns by a lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.schemas import UNCATEGORIZED


def with_town_class(df: DataFrame, town_classes: DataFrame, town: Column | None = None) -> DataFrame:
    """Add ``maturity``, ``region`` and ``listed`` of each row's town.

    Towns match exactly (case-sensitive); ``town`` defaults to the column of that
    name. A town without a class is uncategorized and not listed. The row count is
    unchanged, as a town has one class.
    """
    classes = town_classes.select(F.col("town").alias("_class_town"), F.col("maturity").alias("_maturity"),
                                  F.col("region").alias("_region"))
    names = [c for c in df.columns if c not in ("maturity", "region", "listed")]
    joined = df.withColumn("_town", F.col("town") if town is None else town).join(
        classes, F.col("_town") == F.col("_class_town"), "left")
    return joined.select(
        *names,
        F.coalesce("_maturity", F.lit(UNCATEGORIZED)).alias("maturity"),
        F.coalesce("_region", F.lit(UNCATEGORIZED)).alias("region"),
        F.col("_class_town").isNotNull().alias("listed"),
    )
