"""Archive of the raw records that rebuilding the tables needs after their files expire.

Files leave the raw zone some days after they were written. Before that, their records
are copied into few large files, without those that a newer batch has replaced. The log
keeps the listing of the files, as a rebuild also needs batch names and times.

    <root>/archive/<dataset>/load=<id>/   records as landed, with the path and time of their file
    <root>/archive_log/                   one row per archived file, appended last

Only records of logged loads are read, so a stopped run leaves nothing behind that counts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlake.functions.periods import month_text, parse_month
from flatlake.operators import rebuild
from flatlake.plans.tables import LAKE_AS_OF
from flatlake.session import scratch_dir
from flatlake.sinks.lake import table_exists
from flatlake.sources.manifest import batches, data_files, raw_file_manifest
from flatlake.sources.tables import Lake

LISTED = ["file_id", "dataset", "path", "modified", "size_bytes", "committed"]
LOG_SCHEMA = ("load string, file_id long, dataset string, path string, modified timestamp, size_bytes long, "
              "committed boolean, n_records long, n_archived long")


class RawArchive:
    """The archive below ``root``; ``records`` gives the landed records of each dataset."""

    def __init__(self, root: str, records: dict[str, DataFrame], raw_files: DataFrame):
        self.root, self.records, self.raw_files = root, records, raw_files
        self.spark = raw_files.sparkSession
        self.log_path = f"{root}/archive_log"

    def log(self) -> DataFrame:
        """The newest entry of each archived file."""
        if not table_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        return log.groupBy("file_id").agg(F.max_by(F.struct(*log.columns), "modified").alias("e")).select("e.*")

    def _archived(self, dataset: str) -> DataFrame:
        """All written records of a dataset, with the ``load`` that wrote them."""
        path, schema = f"{self.root}/archive/{dataset}", self.records[dataset].schema
        schema = T.StructType([*schema, T.StructField("path", T.StringType()), T.StructField("modified", T.TimestampType()), T.StructField("load", T.StringType())])
        return self.spark.read.schema(schema).parquet(path) if table_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def archive(self, expires: dt.datetime) -> None:
        """Archive the data files last written until ``expires`` that the archive does not have yet."""
        data = raw_file_manifest(self.raw_files).where("is_data").select("file_id", "batch", "lo", "hi")
        old = self.raw_files.where(F.col("modified") <= F.lit(expires)).join(self.log().select("file_id", "modified"), ["file_id", "modified"], "left_anti")
        old = old.select(*LISTED).join(data, "file_id")
        load = uuid.uuid4().hex
        entries = None
        for dataset, records in self.records.items():
            files = old.where(F.col("dataset") == dataset)
            landed = records.join(files.select("file_id", "path", "modified", "batch", "lo", "hi"), "file_id")
            needed = self._needed(landed) if dataset == "resale" else landed
            # Rebalancing merges small parts and splits large ones.
            needed.select(*records.columns, "path", "modified").hint("rebalance").write.parquet(f"{self.root}/archive/{dataset}/load={load}")
            kept = self._archived(dataset).where(F.col("load") == load).groupBy("file_id").agg(F.count("*").alias("n_archived"))
            counts = records.groupBy("file_id").agg(F.count("*").alias("n_records"))
            done = files.select(*LISTED).join(counts, "file_id", "left").join(kept, "file_id", "left")
            entries = done if entries is None else entries.unionByName(done)
        entries = entries.fillna(0, ["n_records", "n_archived"]).withColumn("load", F.lit(load))
        entries.select("load", *LISTED, "n_records", "n_archived").coalesce(1).write.mode("append").parquet(self.log_path)

    def _needed(self, landed: DataFrame) -> DataFrame:
        """Resale records but those of a month that a newer batch has replaced."""
        newest = rebuild.winners_of(rebuild.batch_months(batches(data_files(self.raw_files, "resale"))))
        newest = newest.select(month_text(F.col("month")).alias("newest_month"), F.col("batch").alias("newest_batch"))
        m = month_text(parse_month(F.col("month")))
        replaced = m.between(F.col("lo"), F.col("hi")) & (F.col("newest_batch") != F.col("batch"))
        return landed.join(newest, m == F.col("newest_month"), "left").where(~F.coalesce(replaced, F.lit(False)))

    def lake_after(self, expires: dt.datetime) -> tuple[dict[str, DataFrame], DataFrame]:
        """Records and file listing as they are once the expired files are gone: from the archive and the files left."""
        left = self.raw_files.where(F.col("modified") > F.lit(expires))
        log = self.log().join(left.select("file_id"), "file_id", "left_anti")
        records = {}
        for dataset, landed in self.records.items():
            kept = self._archived(dataset).join(log.select("load", "file_id"), ["load", "file_id"], "left_semi")
            records[dataset] = landed.join(left.select("file_id"), "file_id", "left_semi").select(*landed.columns).union(kept.select(*landed.columns))
        return records, left.select(*LISTED).union(log.select(*LISTED))


def fingerprint(table: DataFrame) -> tuple:
    """Number of rows and sum of their hashes: equal for tables with the same rows, in any order."""
    columns = [F.col(c) for c in table.columns]
    # Hashing skips NULLs, so their places are hashed too.
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return tuple(table.agg(F.count("*"), F.sum(row.cast("decimal(38,0)"))).first())


def check_archive(archive: RawArchive, expires: dt.datetime, town_classes: DataFrame, as_of: str) -> None:
    """Fail unless the tables can be rebuilt from the archive and the files left, row for row."""
    tables = []
    for records, files in ((archive.records, archive.raw_files), archive.lake_after(expires)):
        tables.append({
            "resale": rebuild.resale_table_rows(records["resale"], files, town_classes, as_of),
            "rates": rebuild.rates_table_rows(records["rates"], files),
            "current rates": rebuild.rates_current_by_day(records["rates"], files)})
    for name, now in tables[0].items():
        if fingerprint(now) != fingerprint(tables[1][name]):
            raise RuntimeError(f"the archive does not give the same {name} table")


def raw_lake_archive(spark: SparkSession, source_dir: str, lake_root: str | None = None, as_of: str = LAKE_AS_OF, days: int = 30) -> DataFrame:
    """Archive what expires ``days`` days after it was written; return files and records per batch."""
    lake = Lake(spark, source_dir)
    archive = RawArchive(lake_root or scratch_dir(spark, "raw-archive"), {"resale": lake.resale_records, "rates": lake.rate_records}, lake.raw_files)
    expires = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc) - dt.timedelta(days=days)
    archive.archive(expires)
    check_archive(archive, expires, lake.town_classes, as_of)
    batch = raw_file_manifest(archive.log()).select("file_id", "batch")
    return archive.log().join(batch, "file_id").groupBy("dataset", "batch").agg(
        F.count("*").alias("n_files"), F.sum("n_records").alias("n_records"), F.sum("n_archived").alias("n_archived"))
