"""Numeric rules: validity of prices and areas, and the 32-bit narrowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def positive(x: Column) -> Column:
    """True when ``x`` is not NULL, not NaN and > 0 (as double)."""
    d = x.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (d > 0)


def valid_price(price: Column) -> Column:
    """The price widened to double when it is valid, else NULL."""
    d = price.cast("double")
    return F.when(positive(d), d)


def valid_number(x: Column) -> Column:
    """``x`` widened to double, NULL instead of NaN."""
    d = x.cast("double")
    return F.when(~F.isnan(d), d)


def narrow_numerics(df: DataFrame) -> DataFrame:
    """Cast top-level integral columns to 32-bit int and doubles to 32-bit float.

    Matching is on type classes, never on type-name substrings, so arrays and
    intervals are left alone. Integer overflow raises (ANSI mode).
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.LongType, T.ShortType, T.ByteType)):
            cols.append(F.col(f.name).cast("int").alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(F.col(f.name).cast("float").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
