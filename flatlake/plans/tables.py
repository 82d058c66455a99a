"""The curated tables as DataFrames derived from a lake's raw inputs.

``resale_table`` and ``rates_current`` are what the reports read. In a running
lake they are the stored tables; here they are rebuilt from the raw zone, which
gives the same rows (the rebuild is the definition of the stored state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatlake.operators import rebuild
from flatlake.sources.tables import Lake

# The run date of the lake: its open month (2027-01) is still incomplete.
LAKE_AS_OF = "2027-01-10"


def resale_table(spark: SparkSession, source_dir: str, as_of: str = LAKE_AS_OF) -> DataFrame:
    """The curated resale table as of ``as_of``, rebuilt from the raw zone."""
    lake = Lake(spark, source_dir)
    return rebuild.resale_table_rows(lake.resale_records, lake.raw_files, lake.town_classes, as_of)


def rates_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current one-row-per-day rate table, rebuilt from the raw zone."""
    lake = Lake(spark, source_dir)
    return rebuild.rates_current_by_day(lake.rate_records, lake.raw_files)
