"""The raw zone as a manifest: one row per listed object, with its batch.

Raw objects live under ``<root>/<dataset>/raw/<lo>_<hi>/<object>``; the folder
name is the batch and its two halves are the first and last period fetched.
Only the folder directly holding an object is parsed, never the root, which may
itself contain ``_`` or ``raw``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.functions.periods import STRICT_DAY, STRICT_MONTH



def folder_of(path: Column) -> Column:
    """Name of the folder directly holding an object (linear-time string ops)."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def name_of(path: Column) -> Column:
    """Object name: the last path segment."""
    return F.substring_index(path, "/", -1)


def _strict(pattern: str) -> str:
    return pattern.removeprefix("^").removesuffix(r"\z")


RESALE_BATCH_PATTERN = f"^({_strict(STRICT_MONTH)})_({_strict(STRICT_MONTH)})\\z"
RATES_BATCH_PATTERN = f"^({_strict(STRICT_DAY)})_({_strict(STRICT_DAY)})\\z"


def _valid_day(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def raw_file_manifest(raw_files: DataFrame) -> DataFrame:
    """Each object with its dataset, batch name, period range and commit flag.

    ``batch`` is the holding folder when it is ``<lo>_<hi>`` of two months
    (resale) or two days (rates); ``is_data`` marks ``.json`` objects that are
    not hidden or marker files and sit in such a folder.
    """
    folder = F.when(F.col("path").contains("/"), folder_of(F.col("path"))).otherwise(F.lit(""))
    name = name_of(F.col("path"))
    lo = F.split(folder, "_").getItem(0)
    hi = F.split(folder, "_").getItem(1)
    is_batch = (
        F.when(
            F.col("dataset") == "resale",
            folder.rlike(RESALE_BATCH_PATTERN),
        )
        .when(
            F.col("dataset") == "rates",
            folder.rlike(RATES_BATCH_PATTERN) & _valid_day(lo) & _valid_day(hi),
        )
        .otherwise(F.lit(False))
    )
    batch = F.when(is_batch, folder)
    return (
        raw_files.select(
            "file_id", "dataset", "path", "modified", "committed",
            batch.alias("batch"),
            F.when(is_batch, lo).alias("lo"),
            F.when(is_batch, hi).alias("hi"),
            name.alias("_name"),
        )
        .withColumn(
            "is_data",
            F.col("_name").endswith(".json")
            & ~F.col("_name").startswith(".")
            & ~F.col("_name").startswith("_")
            & F.col("batch").isNotNull(),
        )
        .select(
            "file_id", "dataset", "path", "batch", "lo", "hi", "modified",
            "committed", "is_data",
        )
    )


def data_files(raw_files: DataFrame, dataset: str) -> DataFrame:
    """Data files of one dataset: ``file_id, batch, lo, hi, modified, committed``."""
    return (
        raw_file_manifest(raw_files.where(F.col("dataset") == dataset))
        .where("is_data")
        .select("file_id", "batch", "lo", "hi", "modified", "committed")
    )


def batches(files: DataFrame) -> DataFrame:
    """One row per batch folder of the given data files.

    ``batch_time`` is the latest update time of its files; ``n_files`` counts
    them; ``all_committed`` / ``any_committed`` summarise the commit flags.
    """
    return files.groupBy("batch", "lo", "hi").agg(
        F.max("modified").alias("batch_time"),
        F.count(F.lit(1)).cast("int").alias("n_files"),
        F.bool_and("committed").alias("all_committed"),
        F.bool_or("committed").alias("any_committed"),
    )
