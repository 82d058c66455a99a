"""Aggregate expressions: exact medians from value histograms, Pearson, etc.

Exact medians use Spark's ``percentile``, whose buffer is a histogram of the
group's distinct values (value -> count). It combines map-side, so a group
holding a large share of all rows costs memory in proportion to its distinct
values (prices come in steps), not to its rows. ``median_from_counts`` lets a
caller shuffle a pre-aggregated ``(group, value, count)`` histogram instead of
rows, which is how the trailing-window medians fan values out cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_median(x: Column) -> Column:
    """Exact median; the mean of the two middle values for an even count."""
    return F.percentile(x, F.lit(0.5))


def median_from_counts(value: Column, count: Column) -> Column:
    """Exact median of a histogram given as (value, count) rows."""
    return F.percentile(value, F.lit(0.5), count)
