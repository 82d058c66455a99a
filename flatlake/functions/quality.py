"""Validation rules for raw resale records, in the order they are checked."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatlake.functions.numeric import positive
from flatlake.functions.periods import parse_month
from flatlake.functions.text import storey_high, storey_low

# Plausible years for the start of a lease.
LEASE_YEAR_RANGE = (1900, 2030)

RULES = ["month", "town", "price", "area", "lease_year", "storey"]


def rule_failures(listed_town: Column) -> dict[str, Column]:
    """For each rule, a boolean column that is true when the record fails it.

    ``listed_town`` is true when the town text is a listed town (exact match).
    """
    year = F.col("lease_commence_date")
    lo, hi = LEASE_YEAR_RANGE
    return {
        "month": parse_month(F.col("month")).isNull(),
        "town": ~listed_town,
        "price": ~positive(F.col("resale_price")),
        "area": ~positive(F.col("floor_area_sqm")),
        "lease_year": year.isNull() | (year < lo) | (year > hi),
        "storey": storey_low(F.col("storey_range")).isNull()
        | storey_high(F.col("storey_range")).isNull(),
    }


def first_failure(failures: dict[str, Column]) -> Column:
    """Name of the first failed rule, or NULL when all pass."""
    expr = None
    for name in RULES:
        expr = (F.when(failures[name], F.lit(name)) if expr is None
                else expr.when(failures[name], F.lit(name)))
    return expr
