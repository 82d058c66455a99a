"""Idempotent writers of the lake.

Layout under a lake root (every path is built from its parts; the root is never
edited as text, so a root containing ``raw`` or ``_`` is safe)::

    <root>/<dataset>/raw/<lo>_<hi>/          landed batch, JSON lines
    <root>/<dataset>/transformed/<lo>_<hi>/  curated batch, Parquet
    <root>/<dataset>/table/                  the curated table
    <root>/<dataset>/quarantine/             records not loaded, with a reason
    <root>/<dataset>/commits/                commit log, appended last

Replays are safe: the resale table replaces whole months (dynamic partition
overwrite), rate rows are anti-joined before appending, and a commit record is
only appended after the data write it describes has finished.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from typing import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlake.schemas import RESALE_CLUSTER_KEYS, RESALE_COLUMNS, RESALE_SCHEMA

COMMIT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("lo", T.StringType()),
    T.StructField("hi", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


_SAFE_SEGMENT = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def safe_segment(name: str) -> str:
    """A batch name usable as one folder name.

    Batch names are period ranges and normally pass unchanged. A name built
    from malformed periods (for example holding '/') cannot be one path
    segment; it gets a stable name derived from its digest instead.
    """
    if _SAFE_SEGMENT.fullmatch(name):
        return name
    return "batch-" + hashlib.sha1(name.encode("utf-8")).hexdigest()[:16]


class LakeLayout:
    """Paths of one lake root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def dataset(self, dataset: str) -> str:
        return f"{self.root}/{dataset}"

    def raw_batch(self, dataset: str, batch: str) -> str:
        return f"{self.dataset(dataset)}/raw/{safe_segment(batch)}"

    def raw_zone(self, dataset: str) -> str:
        return f"{self.dataset(dataset)}/raw"

    def curated_batch(self, dataset: str, batch: str) -> str:
        return f"{self.dataset(dataset)}/transformed/{safe_segment(batch)}"

    def table(self, dataset: str) -> str:
        return f"{self.dataset(dataset)}/table"

    def quarantine(self, dataset: str) -> str:
        return f"{self.dataset(dataset)}/quarantine"

    def commits(self, dataset: str) -> str:
        return f"{self.dataset(dataset)}/commits"

    def staging(self, dataset: str, name: str) -> str:
        return f"{self.dataset(dataset)}/_staging/{name}"


def batch_name(lo: str, hi: str) -> str:
    return f"{lo}_{hi}"


def land_raw(df: DataFrame, path: str) -> None:
    """Write a raw batch as JSON lines (one record per line, splittable)."""
    df.write.mode("overwrite").json(path)


def write_month_table(df: DataFrame, path: str, mode: str = "overwrite", whole: bool = False) -> None:
    """Write the resale table partitioned by month, files sorted by the cluster
    keys within each month.

    Range partitioning on ``(month, *cluster keys)`` splits a busy month over
    several tasks, each writing one sorted file of a key range, so Parquet
    min/max statistics prune well and no month is bound to a single task. With
    ``mode='overwrite'`` only the months present in ``df`` are replaced, or with
    ``whole`` the whole table, so that months that lost all rows are empty too.
    """
    keys = ["month", *RESALE_CLUSTER_KEYS]
    (df.select(*RESALE_COLUMNS)
       .repartitionByRange(*keys)
       .sortWithinPartitions(*keys)
       .write.mode(mode)
       .option("partitionOverwriteMode", "static" if whole else "dynamic")
       .partitionBy("month")
       .parquet(path))


def read_month_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the resale table back in table column order."""
    return spark.read.schema(RESALE_SCHEMA).parquet(path).select(*RESALE_COLUMNS)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table's folder exists in its file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def commit_record(spark: SparkSession, batch: str, lo: str, hi: str, rows: int) -> DataFrame:
    """One batch as ``append_commits`` takes it."""
    return spark.createDataFrame([(batch, lo, hi, int(rows))], "batch string, lo string, hi string, rows bigint")


def append_commits(spark: SparkSession, path: str, dataset: str, batches: DataFrame) -> None:
    """Append a commit record for each row ``(batch, lo, hi, rows)``; call after the data write."""
    records = batches.select(F.lit(dataset).alias("dataset"), "batch", "lo", "hi",
                             F.col("rows").cast("bigint").alias("rows"),
                             F.current_timestamp().alias("committed_at"))
    records.coalesce(1).write.mode("append").parquet(path)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """The commit log, empty when nothing has been committed yet."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(path)
    except Exception as e:  # only a missing folder means "no commits yet"
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def write_folders(df: DataFrame, key: str, folder_of: Callable[[str], str], fmt: str,
                  staging: str) -> list[str]:
    """Write each value of ``key`` to its own folder ``folder_of(value)``.

    One job writes all folders, partitioned by ``key``, below a new folder in
    ``staging``; they are then renamed into place. A folder that was there before
    moves to ``<staging>/replaced`` with the run's name. Returns the values written.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex
    # A large folder is dealt over as many tasks as its size needs, each writing one file of it.
    df.hint("rebalance", key).write.partitionBy(key).format(fmt).save(f"{staging}/{run}")

    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(staging).getFileSystem(spark._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        files.mkdirs(path(target).getParent())
        if not files.rename(path(source), path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    written = []
    for entry in files.listStatus(path(f"{staging}/{run}")):
        name = entry.getPath().getName()
        if not name.startswith(f"{key}="):
            continue
        value = unquote(name[len(key) + 1:])
        folder = folder_of(value)
        if files.exists(path(folder)):
            move(folder, f"{staging}/replaced/{run}/{safe_segment(value)}")
        move(f"{staging}/{run}/{name}", folder)
        written.append(value)
    return written


def with_folder_key(df: DataFrame, values: list[str], key: str) -> DataFrame:
    """Attach ``key`` to rows read back from folders written by
    ``write_folders``, by the folder holding each row's file."""
    spark = df.sparkSession
    # One row per folder. Broadcast, so that the rows of a large folder stay dealt over many tasks.
    mapping = F.broadcast(spark.createDataFrame([(safe_segment(v), v) for v in values],
                                                f"_segment string, {key} string"))
    folder = F.substring_index(F.substring_index(F.col("_metadata.file_path"), "/", -2), "/", 1)
    return df.select("*", folder.alias("_segment")).join(mapping, "_segment").drop(
        "_segment")
