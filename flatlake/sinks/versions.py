"""A resale table that keeps every version of its months, with a log of replacements.

Each loaded batch is a run. It writes the rows of the months it replaces under its own
number and then logs these months; readers take the newest logged run of each month.
So a batch that covers a month without a record for it empties the month, no file
is ever deleted, and rows of a run that stopped before its log entry are never read.

    <root>/versions/load=<id>/run=<n>/month=<m>/   rows that a run gave a month
    <root>/month_log/                              run, batch, month and row counts, appended last

Every load has an id of its own, so what an interrupted one left is in nobody's way.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlake.functions.periods import month_start
from flatlake.operators.rebuild import batch_months
from flatlake.schemas import RESALE_CLUSTER_KEYS, RESALE_COLUMNS, RESALE_SCHEMA
from flatlake.sinks.lake import table_exists

LOG_COLUMNS = ["load", "run", "batch", "lo", "hi", "batch_time", "month", "rows_before", "rows_after"]
LOG_SCHEMA = ("load string, run long, batch string, lo string, hi string, batch_time timestamp, month date, "
              "rows_before long, rows_after long")
ROWS_SCHEMA = T.StructType([
    *RESALE_SCHEMA.fields, T.StructField("load", T.StringType()), T.StructField("run", T.LongType()),
])


class MonthVersions:
    """The versioned resale table below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_path = f"{root}/versions"
        self.log_path = f"{root}/month_log"
        self.staging = f"{root}/_staging/replaced_months"

    def _stored(self, path: str, schema: str | T.StructType) -> DataFrame:
        if table_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def log(self) -> DataFrame:
        """One row for each run and month it replaced."""
        return self._stored(self.log_path, LOG_SCHEMA)

    def current(self) -> DataFrame:
        """The newest log entry of each month."""
        newest = F.max_by(F.struct(*[c for c in LOG_COLUMNS if c != "month"]), "run")
        return self.log().groupBy("month").agg(newest.alias("e")).select("month", "e.*")

    def read(self, months: DataFrame | None = None) -> DataFrame:
        """The rows of the table as they stand now.

        Given ``months``, as ``load``, ``run`` and ``month``, the rows of these versions with
        the two columns that name them.
        """
        version = ["load", "run", "month"]
        held = self.current().where("rows_after > 0").select(*version) if months is None else months
        rows = self._stored(self.rows_path, ROWS_SCHEMA).join(held, version)
        return rows.select(*RESALE_COLUMNS, *([] if months is None else ["load", "run"]))

    def load(self, batches: DataFrame, rows: DataFrame, as_of: str | dt.date) -> None:
        """Load ``batches`` (``batch, lo, hi, batch_time``), one run each, the oldest first.

        A run replaces all months of its range before the month of ``as_of`` with the
        batch's curated ``rows``, but for months that a newer batch holds. Batches
        that the log has with the same time are loaded already and change nothing.
        """
        log = self.log()
        new = batches.select("batch", "lo", "hi", "batch_time").join(
            log.select("batch", "batch_time").distinct(), ["batch", "batch_time"], "left_anti")
        done = log.agg(F.max("run")).first()[0] or 0
        # One row per batch, so that a single task can number them.
        in_time = Window.orderBy("batch_time", "hi", "lo")
        numbered = new.withColumn("run", F.row_number().over(in_time).cast("long") + done)
        held = self.current().select("month", F.struct("batch_time", "hi", "lo").alias("held"),
                                     F.col("rows_after").alias("held_rows"))
        months = (batch_months(numbered).where(F.col("month") < F.lit(month_start(as_of))).join(held, "month", "left")
                  .where(F.col("held").isNull() | (F.struct("batch_time", "hi", "lo") > F.col("held"))).drop("held"))
        self._replace(months, rows.select("batch", *RESALE_COLUMNS))

    def replace(self, months: DataFrame, rows: DataFrame, batch: str, batch_time: dt.datetime) -> None:
        """Give the ``months`` (column ``month``) exactly these curated ``rows``, as one run named ``batch``."""
        run = (self.log().agg(F.max("run")).first()[0] or 0) + 1
        lo, hi = months.select(F.date_format("month", "yyyy-MM").alias("m")).agg(F.min("m"), F.max("m")).first()
        held = self.current().select("month", F.col("rows_after").alias("held_rows"))
        entries = months.select("month").distinct().join(held, "month", "left")
        entries = entries.withColumns({
            "batch": F.lit(batch), "lo": F.lit(lo), "hi": F.lit(hi), "run": F.lit(run).cast("long"),
            "batch_time": F.lit(batch_time).cast("timestamp")})
        self._replace(entries, rows.select(F.lit(batch).alias("batch"), *RESALE_COLUMNS))

    def _replace(self, months: DataFrame, rows: DataFrame) -> None:
        """Write the ``rows`` of each run's ``months``, then log them; other rows are left out."""
        # Written once: the log that it depends on changes below.
        months.write.mode("overwrite").parquet(self.staging)
        months = self.spark.read.schema(months.schema).parquet(self.staging)
        if months.isEmpty():
            return

        load = uuid.uuid4().hex
        keys = ["run", "month", *RESALE_CLUSTER_KEYS]
        (rows.join(months.select("run", "batch", "month"), ["batch", "month"])
         .drop("batch").repartitionByRange(*keys, "block", "street_name").sortWithinPartitions(*keys)
         .write.partitionBy("run", "month").parquet(f"{self.rows_path}/load={load}"))
        counts = (self._stored(self.rows_path, ROWS_SCHEMA).where(F.col("load") == load)
                  .groupBy("run", "month").agg(F.count("*").alias("n")))
        before = F.lag("rows_after").over(Window.partitionBy("month").orderBy("run"))
        entries = months.join(counts, ["run", "month"], "left").withColumn("rows_after", F.coalesce("n", F.lit(0)))
        entries = entries.withColumn("rows_before", F.coalesce(before, "held_rows", F.lit(0)))
        entries.withColumn("load", F.lit(load)).select(*LOG_COLUMNS).coalesce(1).write.mode("append").parquet(self.log_path)
