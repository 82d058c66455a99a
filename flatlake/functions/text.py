"""Parsers for the free-text columns of resale records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'Y years MM months', 'Y years', 'Y year' or a bare 'Y'; case-insensitive,
# runs of spaces count as one.
_LEASE = r"^([0-9]+)(?: +(?:years?)(?: +([0-9]+) +months?)?)?\z"
# 'A TO B': decimal floor numbers, single spaces, 'TO' in any case.
_STOREY = r"^([0-9]+) (?i:TO) ([0-9]+)\z"


def lease_months(text: Column) -> Column:
    """Remaining lease in months, or NULL when the text is not a lease."""
    t = F.lower(F.trim(text))
    years = F.regexp_extract(t, _LEASE, 1)
    months = F.regexp_extract(t, _LEASE, 2)
    # Summed as bigint, so that a number of months beyond int gives NULL.
    value = years.try_cast("int").cast("bigint") * 12 + F.when(months == "", F.lit(0)).otherwise(
        months.try_cast("int")
    )
    return F.when(t.rlike(_LEASE), value.try_cast("int"))


def storey_low(text: Column) -> Column:
    return F.when(text.rlike(_STOREY), F.regexp_extract(text, _STOREY, 1).try_cast("int"))


def storey_high(text: Column) -> Column:
    return F.when(text.rlike(_STOREY), F.regexp_extract(text, _STOREY, 2).try_cast("int"))


def normalize_town(text: Column) -> Column:
    """Upper-cased, trimmed, inner white space collapsed, no spaces around '/'."""
    t = F.upper(text)
    t = F.regexp_replace(t, r"\s+", " ")
    t = F.trim(t)
    return F.regexp_replace(t, r" ?/ ?", "/")
