"""Splits of documents into training and held-out rows by their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for documents that training must not see; a null id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def training_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of ``doc_id``, the same ones each time."""
    return rows.orderBy(F.xxhash64("doc_id", F.lit(11)), "doc_id").limit(limit)


def sample_of_each(rows: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` rows of each ``label``, chosen by a hash of the row, the same ones each time.

    Frequent labels are thinned to about twice the limit where they lie, so that few rows move.
    """
    rank = F.xxhash64(*rows.columns, F.lit(11))
    sizes = rows.groupBy(F.col(label).alias("__label")).agg(F.count("*").alias("__size"))
    share = F.shiftrightunsigned(rank, 11) / float(1 << 53)
    some = rows.join(F.broadcast(sizes), F.col(label) == F.col("__label")).where(share * F.col("__size") <= 2 * limit)
    first = Window.partitionBy(label).orderBy(rank, *rows.columns)
    return some.withColumn("__rank", F.row_number().over(first)).where(F.col("__rank") <= limit).select(*rows.columns)
