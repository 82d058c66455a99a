"""Streams over the landed raw zone.

The raw zone ``<root>/<dataset>/raw/<lo>_<hi>/*.json``, plain or with gzip
(``*.json.gz``), is read as a file stream: Spark's file source picks up new files in order of modification time
and its checkpoint records which files were processed, so a restart resumes
without reading a file twice. Each trigger is handled by ``foreachBatch`` and
written idempotently, so a micro-batch that is retried after a failure gives
the same table.

* ``ResaleRawStream`` re-reads every batch folder a trigger touched in full (a
  folder is always processed whole, even if its files land across triggers) and
  loads it into a table that keeps the versions of its months: each folder
  replaces the months of its range that no newer folder holds.
* ``RatesRawStream`` curates each trigger's rows and appends only rows the
  table does not already hold (anti-join on all six columns).
* ``RatesUpsertStream`` keeps one row per day, merging each trigger's rows by
  the same choice rule as ``rates_current_by_day``.
* ``ArrivalCounts`` keeps a checkpointed running count of records per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlake.functions.periods import parse_day, parse_month
from flatlake.operators.curate import complete_rates, curate_resale, type_rates
from flatlake.schemas import (
    RATE_KEPT_COLUMNS, RATE_RAW_SCHEMA, RATE_VALUE_COLUMNS, RESALE_RAW_SCHEMA,
)
from flatlake.sinks.versions import MonthVersions
from flatlake.sources.manifest import (
    RATES_BATCH_PATTERN, RESALE_BATCH_PATTERN, folder_of, name_of,
)

FILE_ID = T.StructField("file_id", T.LongType())


def with_file_id(schema: T.StructType) -> T.StructType:
    return T.StructType([FILE_ID] + list(schema.fields))


def _folder() -> F.Column:
    return folder_of(F.col("_metadata.file_path"))


def _name() -> F.Column:
    return name_of(F.col("_metadata.file_path"))


def _data_file(pattern: str) -> F.Column:
    name = _name()
    return ((name.endswith(".json") | name.endswith(".json.gz")) & ~name.startswith(".") & ~name.startswith("_")
            & _folder().rlike(pattern))


def raw_file_stream(spark: SparkSession, raw_zone: str, schema: T.StructType,
                    pattern: str) -> DataFrame:
    """New raw records of ``raw_zone/<batch>/*.json`` with batch and file time."""
    return (
        spark.readStream.schema(schema).json(f"{raw_zone.rstrip('/')}/*/")
        .where(_data_file(pattern))
        .select("*", _folder().alias("batch"),
                F.col("_metadata.file_modification_time").alias("file_time"))
    )


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as e:  # only a missing folder means "nothing yet"
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


class ResaleRawStream:
    """Load resale raw batches into the versioned table below ``table`` as they land."""

    def __init__(self, raw_zone: str, table: str, checkpoint: str, staging: str,
                 town_classes: DataFrame, as_of: str | dt.date):
        self.raw_zone = raw_zone.rstrip("/")
        self.versions = MonthVersions(town_classes.sparkSession, table)
        self.checkpoint = checkpoint
        self.staging = staging
        self.town_classes = town_classes
        self.as_of = as_of
        self.schema = with_file_id(RESALE_RAW_SCHEMA)

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        # Names of the folders to read, as Spark's file listing holds them too.
        folders = [r["batch"] for r in batch.select("batch").distinct().collect()]
        if not folders:
            return
        # Whole folders: every file of a touched folder, as present now, parsed
        # once into a staging table that the steps below read.
        stage = f"{self.staging}/epoch={epoch}"
        (spark.read.schema(self.schema)
         .json([f"{self.raw_zone}/{b}" for b in folders])
         .where(_data_file(RESALE_BATCH_PATTERN))
         .select("*", _folder().alias("batch"),
                 F.col("_metadata.file_modification_time").alias("file_time"))
         .write.mode("overwrite").parquet(stage))
        whole = spark.read.parquet(stage)
        touched = whole.groupBy("batch").agg(F.max("file_time").alias("batch_time")).select(
            "batch", F.split("batch", "_")[0].alias("lo"), F.split("batch", "_")[1].alias("hi"), "batch_time")
        self.versions.load(touched, curate_resale(whole, self.town_classes, keep=["batch"]), self.as_of)

    def run_available(self) -> None:
        """Process every file present now, then stop (``availableNow``)."""
        spark = self.town_classes.sparkSession
        stream = raw_file_stream(spark, self.raw_zone, self.schema, RESALE_BATCH_PATTERN)
        q = (stream.writeStream.foreachBatch(self.process)
             .option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def result(self, spark: SparkSession) -> DataFrame:
        return self.versions.read()


class RatesRawStream:
    """Append curated rate rows as rate raw files land, never storing a row twice."""

    def __init__(self, raw_zone: str, table: str, checkpoint: str, staging: str):
        self.raw_zone = raw_zone.rstrip("/")
        self.table = table
        self.checkpoint = checkpoint
        self.staging = staging
        self.schema = with_file_id(RATE_RAW_SCHEMA)

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = type_rates(complete_rates(batch.select(*RATE_KEPT_COLUMNS)))
        rows = rows.where(F.col("end_of_day").isNotNull()).distinct()
        stored = _read_or_empty(spark, self.table, rows.schema)
        new = rows.join(stored, RATE_KEPT_COLUMNS, "left_anti")
        stage = f"{self.staging}/epoch={epoch}"
        new.write.mode("overwrite").parquet(stage)
        spark.read.parquet(stage).write.mode("append").parquet(self.table)

    def run_available(self, spark: SparkSession) -> None:
        stream = raw_file_stream(spark, self.raw_zone, self.schema, RATES_BATCH_PATTERN)
        q = (stream.writeStream.foreachBatch(self.process)
             .option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.table).select(*RATE_KEPT_COLUMNS)


UPSERT_SCHEMA = T.StructType(
    [T.StructField("end_of_day", T.DateType())]
    + [T.StructField(c, T.FloatType()) for c in RATE_VALUE_COLUMNS]
    + [T.StructField("file_id", T.LongType()),
       T.StructField("k_time", T.TimestampType()),
       T.StructField("k_final", T.BooleanType()),
       T.StructField("k_stamp", T.StringType()),
       T.StructField("year", T.IntegerType())]
)


class RatesUpsertStream:
    """A one-row-per-day rate table kept current by merging arriving rows."""

    def __init__(self, raw_zone: str, table: str, checkpoint: str, staging: str):
        self.raw_zone = raw_zone.rstrip("/")
        self.table = table
        self.checkpoint = checkpoint
        self.staging = staging
        self.schema = with_file_id(RATE_RAW_SCHEMA)

    @staticmethod
    def _best(rows: DataFrame) -> DataFrame:
        key = F.struct("k_time", "k_final", "k_stamp", "file_id", *RATE_VALUE_COLUMNS)
        value = F.struct(*[F.col(c) for c in RATE_VALUE_COLUMNS], "file_id",
                         "k_time", "k_final", "k_stamp")
        best = rows.groupBy("end_of_day").agg(F.max_by(value, key).alias("v"))
        return best.select("end_of_day", "v.*", F.year("end_of_day").alias("year"))

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = complete_rates(batch).select(
            parse_day(F.col("end_of_day")).alias("end_of_day"),
            *[F.col(c).cast("float").alias(c) for c in RATE_VALUE_COLUMNS],
            "file_id",
            F.col("file_time").alias("k_time"),
            F.coalesce(F.col("preliminary") != "1", F.lit(True)).alias("k_final"),
            F.col("timestamp").alias("k_stamp"),
        ).where(F.col("end_of_day").isNotNull())
        incoming = self._best(rows)
        years = [r["year"] for r in incoming.select("year").distinct().collect()]
        if not years:
            return
        stored = _read_or_empty(spark, self.table, UPSERT_SCHEMA).where(F.col("year").isin(years))
        merged = self._best(stored.drop("year").unionByName(incoming.drop("year")))
        stage = f"{self.staging}/epoch={epoch}"
        merged.write.mode("overwrite").parquet(stage)
        (spark.read.schema(UPSERT_SCHEMA).parquet(stage).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(self.table))

    def run_available(self, spark: SparkSession) -> None:
        stream = raw_file_stream(spark, self.raw_zone, self.schema, RATES_BATCH_PATTERN)
        q = (stream.writeStream.foreachBatch(self.process)
             .option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.table).select(
            "end_of_day", *RATE_VALUE_COLUMNS, "file_id")


class ArrivalCounts:
    """Running count of landed resale records per parsed month."""

    def __init__(self, raw_zone: str, table: str, checkpoint: str):
        self.raw_zone = raw_zone.rstrip("/")
        self.table = table
        self.checkpoint = checkpoint
        self.schema = with_file_id(RESALE_RAW_SCHEMA)

    def process(self, counts: DataFrame, epoch: int) -> None:
        counts.write.mode("overwrite").parquet(self.table)

    def run_available(self, spark: SparkSession) -> None:
        stream = raw_file_stream(spark, self.raw_zone, self.schema, RESALE_BATCH_PATTERN)
        counts = stream.groupBy(parse_month(F.col("month")).alias("month")).agg(
            F.count(F.lit(1)).alias("n_records"))
        q = (counts.writeStream.outputMode("complete").foreachBatch(self.process)
             .option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.table).select("month", "n_records")
