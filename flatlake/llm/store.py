"""Intermediate tables, written once to shared storage and read back.

They cut the lineage of a job: work that several steps use is done once, and a
lost executor costs only the tasks that it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatlake.session import scratch_dir


# A task holds a row group at a time, so wide rows call for small ones.
ROW_GROUP_BYTES = 8 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder; return it as a table."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
