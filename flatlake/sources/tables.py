"""Read the lake's input tables from a folder of Parquet files.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers return
lazy DataFrames, so the columns and filters a job uses are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "town_classes", "raw_files", "resale_records", "rate_records",
    "feed_pages", "snapshot_lines",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy DataFrame of table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Lake:
    """The input tables of one lake folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def town_classes(self) -> DataFrame:
        return self.table("town_classes")

    @property
    def raw_files(self) -> DataFrame:
        return self.table("raw_files")

    @property
    def resale_records(self) -> DataFrame:
        return self.table("resale_records")

    @property
    def rate_records(self) -> DataFrame:
        return self.table("rate_records")

    @property
    def feed_pages(self) -> DataFrame:
        return self.table("feed_pages")

    @property
    def snapshot_lines(self) -> DataFrame:
        return self.table("snapshot_lines")
