"""Repair of the stored resale table from a full snapshot of its source.

Sales are published late or corrected after their month was loaded. The stored rows
are compared with the snapshot as multisets, and months that differ are replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.schemas import RESALE_COLUMNS
from flatlake.sinks.versions import MonthVersions


def row_differences(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every distinct row of either table with its copies in each: ``n_stored``, ``n_snapshot``.

    NULL equals NULL and NaN equals NaN, as in any grouping. Copies are counted before
    the shuffle, so a row repeated many times costs no more than once a task.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = stored.select(*RESALE_COLUMNS, one.alias("s"), none.alias("f")).unionByName(
        snapshot.select(*RESALE_COLUMNS, none.alias("s"), one.alias("f")))
    return both.groupBy(*RESALE_COLUMNS).agg(F.sum("s").alias("n_stored"), F.sum("f").alias("n_snapshot"))


def repair_months(versions: MonthVersions, snapshot: DataFrame, differences: str) -> DataFrame:
    """Replace the stored months whose rows differ from the ``snapshot``; report all months.

    A month that the snapshot lacks stays as it is. The rows that differ are written to the new folder
    ``differences``, with the copies that are ``missing`` from the table or ``surplus``
    in it; the log entry of the repair comes after the rows.
    """
    spark = versions.spark
    counts = row_differences(versions.read(), snapshot)
    counts = counts.withColumns({"missing": F.greatest(F.col("n_snapshot") - F.col("n_stored"), F.lit(0)),
                                 "surplus": F.greatest(F.col("n_stored") - F.col("n_snapshot"), F.lit(0))})
    # Written before the table changes: the report and the repair both read it.
    counts.write.parquet(f"{differences}/compared")
    counts = spark.read.schema(counts.schema).parquet(f"{differences}/compared")
    counts.where("missing + surplus > 0").drop("n_stored", "n_snapshot").write.parquet(f"{differences}/rows")
    report = counts.groupBy("month").agg(
        F.sum("n_stored").alias("stored_rows"), F.sum("n_snapshot").alias("snapshot_rows"),
        F.sum("missing").alias("missing_rows"), F.sum("surplus").alias("surplus_rows"),
    ).withColumn("replaced", F.expr("snapshot_rows > 0 AND missing_rows + surplus_rows > 0"))
    months = report.where("replaced").select("month")
    if not months.isEmpty():
        now = dt.datetime.now(dt.timezone.utc)
        versions.replace(months, snapshot, f"repair-{now:%Y%m%dT%H%M%S}", now)
    return report
