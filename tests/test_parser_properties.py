"""Parsers against plain-Python statements of the same rules, on generated texts."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flatlake.functions.periods import parse_day, parse_month
from flatlake.functions.text import lease_months


def py_month(t):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})", t or "")
    if not m or not 1 <= int(m.group(2)) <= 12:
        return None
    return dt.date(int(m.group(1)), int(m.group(2)), 1)


def py_day(t):
    s = (t or "").strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def py_lease(t):
    if t is None:
        return None
    s = t.strip(" ").lower()
    m = re.fullmatch(r"([0-9]+)(?: +years?(?: +([0-9]+) +months?)?)?", s)
    if not m:
        return None
    v = int(m.group(1)) * 12 + (int(m.group(2)) if m.group(2) else 0)
    return v if v < 2**31 else None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
month_texts = st.one_of(
    st.builds(lambda y, m: f"{y}-{m}", st.integers(1000, 9999), st.integers(-1, 14)),
    st.builds(lambda y, m: f"{y}-{m:02d}", st.integers(1990, 2031), st.integers(0, 13)),
    st.builds(lambda a, b: f"{a}/{b}", digits, digits),
    st.text(alphabet="0123456789-/ ", max_size=10),
)
day_texts = st.one_of(
    st.builds(lambda y, m, d, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{pad}",
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " "])),
    st.text(alphabet="0123456789-/ ", max_size=12),
)
lease_texts = st.one_of(
    st.builds(lambda y, sep, w, mm, unit: f"{y}{sep}{w}" + (f" {mm} {unit}" if mm is not None else ""),
              st.integers(0, 99), st.sampled_from([" ", "  "]),
              st.sampled_from(["years", "year", "YEARS", "Years", "yrs"]),
              st.one_of(st.none(), st.integers(0, 11).map(lambda v: f"{v:02d}")),
              st.sampled_from(["months", "month", "MONTHS", "mths"])),
    st.integers(0, 120).map(str),
    st.text(alphabet="0123456789 yearsmonth", max_size=20),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(month_texts, day_texts, lease_texts), min_size=50, max_size=200))
def test_parsers_match_python_rules(spark, rows):
    df = spark.createDataFrame(rows, "m string, d string, l string")
    got = df.select(parse_month(F.col("m")).alias("m"), parse_day(F.col("d")).alias("d"),
                    lease_months(F.col("l")).alias("l")).collect()
    for (m, d, lt), r in zip(rows, got):
        assert r.m == py_month(m), m
        assert r.d == py_day(d), d
        assert r.l == py_lease(lt), lt
