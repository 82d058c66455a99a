"""Rules that turn the landed raw zone into the curated tables.

Resale: every raw batch replaces the months of its range. For each month before
the open month, the newest batch whose range holds it wins (batch time is the
latest update of its data files; ties go to the greater ``hi``, then ``lo``).
Only records of the winning batch with that month are loaded; the others get a
reason, so the same classification feeds the table, the quarantine and the
reconciliation reports.

Rates: every curated row with a day is kept once; overlapping batches repeat a
day unchanged and collapse, while a revised value stays as a second row.

The rules come as per-file and per-month frames joined to the records. Spark
broadcasts them while they are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlake.functions.periods import month_start, parse_day
from flatlake.operators.curate import complete_rates, curate_resale, type_rates
from flatlake.schemas import RATE_KEPT_COLUMNS, RATE_VALUE_COLUMNS, RESALE_COLUMNS
from flatlake.sources.manifest import batches, data_files

# Load reasons of a raw resale record, in the order they are checked.
REASONS = ["null_month", "outside_range", "not_before_as_of", "superseded"]


def batch_months(batch_frame: DataFrame) -> DataFrame:
    """One row per (batch, month) of each batch's ``lo..hi`` range."""
    lo = F.to_date(F.concat("lo", F.lit("-01")))
    hi = F.to_date(F.concat("hi", F.lit("-01")))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 month")))
    return batch_frame.select("*", F.explode(months).alias("month"))


def month_winners(batch_frame: DataFrame, as_of: str | dt.date) -> DataFrame:
    """For each month before the month of ``as_of``, the batch that wins it.

    Columns: ``month, batch, lo, hi, batch_time, n_batches, any_committed,
    winning_committed``.
    """
    open_month = month_start(as_of)
    bm = batch_months(batch_frame).where(F.col("month") < F.lit(open_month))
    return winners_of(bm)


def winners_of(bm: DataFrame) -> DataFrame:
    w = Window.partitionBy("month")
    order = Window.partitionBy("month").orderBy(
        F.col("batch_time").desc(), F.col("hi").desc(), F.col("lo").desc()
    )
    return (
        bm.select(
            "*",
            F.count(F.lit(1)).over(w).cast("int").alias("n_batches"),
            F.bool_or("any_committed").over(w).alias("month_any_committed"),
            F.row_number().over(order).alias("_rn"),
        )
        .where("_rn = 1")
        .select(
            "month", "batch", "lo", "hi", "batch_time", "n_batches",
            F.col("month_any_committed").alias("any_committed"),
            F.col("all_committed").alias("winning_committed"),
        )
    )


def classify_resale_records(records: DataFrame, raw_files: DataFrame,
                            town_classes: DataFrame, as_of: str | dt.date,
                            keep_raw: bool = False, carry: list[str] | None = None
                            ) -> DataFrame:
    """Curated records of resale data files with ``batch`` and load ``reason``.

    ``reason`` is NULL for records the table takes, else one of ``REASONS``.
    With ``keep_raw`` the raw month text is kept as ``_raw_month``; ``carry``
    names further record columns to pass through.
    """
    files = data_files(raw_files, "resale")
    winners = month_winners(batches(files), as_of).select(
        "month", F.col("batch").alias("_winner")
    )
    keep = ["file_id", "batch", "lo", "hi"] + (["_raw_month"] if keep_raw else []) + (carry or [])
    src = records
    if keep_raw:
        src = src.withColumn("_raw_month", F.col("month"))
    joined = src.join(files.select("file_id", "batch", "lo", "hi"), "file_id")
    cur = curate_resale(joined, town_classes, keep)
    lo = F.to_date(F.concat("lo", F.lit("-01")))
    hi = F.to_date(F.concat("hi", F.lit("-01")))
    open_month = month_start(as_of)
    with_winner = cur.join(winners, "month", "left")
    reason = (
        F.when(F.col("month").isNull(), F.lit("null_month"))
        .when((F.col("month") < lo) | (F.col("month") > hi), F.lit("outside_range"))
        .when(F.col("month") >= F.lit(open_month), F.lit("not_before_as_of"))
        .when(F.col("_winner") != F.col("batch"), F.lit("superseded"))
    )
    return with_winner.withColumn("reason", reason).drop("_winner")


def resale_table_rows(records: DataFrame, raw_files: DataFrame,
                      town_classes: DataFrame, as_of: str | dt.date,
                      carry: list[str] | None = None) -> DataFrame:
    """The rows of the curated resale table rebuilt from every landed batch."""
    classified = classify_resale_records(records, raw_files, town_classes, as_of, carry=carry)
    return classified.where(F.col("reason").isNull()).select(*RESALE_COLUMNS, *(carry or []))


def rate_data_rows(records: DataFrame, raw_files: DataFrame,
                   extra: list[str] | None = None) -> DataFrame:
    """Raw rate records of rate data files, with the file's batch and time."""
    files = data_files(raw_files, "rates").select("file_id", "batch", "modified", "committed")
    return records.select("file_id", *RATE_KEPT_COLUMNS, *(extra or [])).join(files, "file_id")


def rates_table_rows(records: DataFrame, raw_files: DataFrame) -> DataFrame:
    """The curated rates table rebuilt from every landed rate batch."""
    rows = type_rates(complete_rates(rate_data_rows(records, raw_files)))
    return rows.where(F.col("end_of_day").isNotNull()).distinct()


def rates_current_by_day(records: DataFrame, raw_files: DataFrame) -> DataFrame:
    """One current row per day: the latest publication wins.

    Order of preference: the file updated last, then a final row over a
    preliminary one, then the greatest publication timestamp. The choice is a
    ``max_by`` aggregate, which combines map-side, so a day with many copies
    never gathers them in one task.
    """
    rows = rate_data_rows(records, raw_files, extra=["preliminary", "timestamp"])
    rows = complete_rates(rows).withColumn("_day", parse_day(F.col("end_of_day")))
    rows = rows.where(F.col("_day").isNotNull())
    key = F.struct(
        F.col("modified"),
        F.coalesce(F.col("preliminary") != "1", F.lit(True)),
        F.col("timestamp"),
        F.col("file_id"),
        *[F.col(c) for c in RATE_VALUE_COLUMNS],
    )
    value = F.struct(*[F.col(c) for c in RATE_VALUE_COLUMNS], F.col("file_id"))
    best = rows.groupBy("_day").agg(F.max_by(value, key).alias("v"))
    return best.select(
        F.col("_day").alias("end_of_day"),
        *[F.col(f"v.{c}").cast("float").alias(c) for c in RATE_VALUE_COLUMNS],
        F.col("v.file_id").alias("file_id"),
    )


def rate_day_lineage(records: DataFrame, raw_files: DataFrame) -> DataFrame:
    """For each day of the current rate table: the file and batch that supplied
    it, how many complete copies of the day competed, and how many distinct
    values they carried (more than one means the day was revised)."""
    rows = rate_data_rows(records, raw_files, extra=["preliminary", "timestamp"])
    rows = complete_rates(rows).withColumn("_day", parse_day(F.col("end_of_day")))
    rows = rows.where(F.col("_day").isNotNull())
    key = F.struct(
        F.col("modified"),
        F.coalesce(F.col("preliminary") != "1", F.lit(True)),
        F.col("timestamp"),
        F.col("file_id"),
        *[F.col(c) for c in RATE_VALUE_COLUMNS],
    )
    values = F.struct(*[F.col(c).cast("float") for c in RATE_VALUE_COLUMNS])
    return rows.groupBy(F.col("_day").alias("end_of_day")).agg(
        F.max_by(F.struct("file_id", "batch"), key).alias("w"),
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("batch").cast("int").alias("n_batches"),
        F.count_distinct(values).cast("int").alias("n_values"),
    ).select("end_of_day", F.col("w.file_id").alias("file_id"), F.col("w.batch").alias("batch"),
             "n_copies", "n_batches", "n_values")
