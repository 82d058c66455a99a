"""Curation of raw records into the typed tables.

``curate_resale`` keeps every record (repeated rows are real sales); it parses
the month, classifies the town and narrows numerics to 32 bits.
``curate_rates`` drops the 21 extra feed columns, then incomplete rows, then
duplicates, then types the day. The order matters: rows that differ only in a
dropped column collapse into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.functions.periods import parse_day, parse_month
from flatlake.operators.lookup import with_town_class
from flatlake.schemas import RATE_KEPT_COLUMNS, RATE_VALUE_COLUMNS


def curate_resale(records: DataFrame, town_classes: DataFrame,
                  keep: list[str] | None = None) -> DataFrame:
    """Type and classify raw resale records; the row count is unchanged.

    ``keep`` names extra columns (e.g. ``file_id``) to carry in front.
    """
    return with_town_class(records, town_classes).select(
        *(keep or []),
        parse_month(F.col("month")).alias("month"),
        "town",
        "flat_type",
        "block",
        "street_name",
        "storey_range",
        F.col("floor_area_sqm").cast("float").alias("floor_area_sqm"),
        "flat_model",
        F.col("lease_commence_date").cast("int").alias("lease_commence_date"),
        "remaining_lease",
        F.col("resale_price").cast("float").alias("resale_price"),
        "maturity",
        "region",
    )


def complete_rates(df: DataFrame) -> DataFrame:
    """Rows whose six kept columns are all non-NULL and the rates not NaN."""
    cond = F.col("end_of_day").isNotNull()
    for c in RATE_VALUE_COLUMNS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def type_rates(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse the day and narrow the rates to 32-bit floats."""
    return df.select(
        *[F.col(c) for c in (keep or [])],
        parse_day(F.col("end_of_day")).alias("end_of_day"),
        *[F.col(c).cast("float").alias(c) for c in RATE_VALUE_COLUMNS],
    )


def curate_rates(records: DataFrame) -> DataFrame:
    """Drop extra columns, drop incomplete rows, deduplicate raw values, type."""
    kept = records.select(*RATE_KEPT_COLUMNS)
    return type_rates(complete_rates(kept).distinct())



def conform_schema(df: DataFrame, schema) -> DataFrame:
    """Give raw values the declared column types; absent fields become typed
    NULLs, values that do not convert become NULL, extra columns are dropped."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
