"""Stored tables and parsers on replays and odd values, made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flatlake.functions.periods import parse_month
from flatlake.functions.text import lease_months
from flatlake.operators.models import _solve_index
from flatlake.plans import loads
from flatlake.schemas import RESALE_SCHEMA
from flatlake.sinks.lake import read_month_table, write_month_table


def sale(month: int) -> dict:
    return {"month": dt.date(2020, month, 1), "town": "BEDOK"}


def test_full_rebuild_empties_months(spark, tmp_path):
    table = str(tmp_path / "table")
    write_month_table(spark.createDataFrame([sale(1), sale(2)], RESALE_SCHEMA), table)
    write_month_table(spark.createDataFrame([sale(2)], RESALE_SCHEMA), table, whole=True)
    assert [r["month"].month for r in read_month_table(spark, table).collect()] == [2]


def test_recovery_runs_once(spark, small_dir, tmp_path):
    assert loads.resale_load_recovery(spark, small_dir, str(tmp_path)).count() > 0
    assert loads.resale_load_recovery(spark, small_dir, str(tmp_path)).count() == 0


def test_parsers_take_whole_texts(spark):
    rows = spark.createDataFrame([("999999999 years", "2020-01\n"), ("61 years 04 months", "2020-1")], "lease string, month string")
    found = rows.select(lease_months(F.col("lease")), parse_month(F.col("month"))).collect()
    assert [tuple(r) for r in found] == [(None, None), (736, dt.date(2020, 1, 1))]


def test_unlinked_months_have_no_index():
    import pandas as pd

    entries = [(k, a, b, v) for x, y in ((0, 1), (5, 6)) for k, a, b, v in (
        ("xtx", x, x, 1.0), ("xtx", y, y, 1.0), ("xtx", x, y, -1.0), ("xtx", y, x, -1.0), ("xty", y, y, 0.5), ("xty", x, x, -0.5))]
    found = _solve_index(pd.DataFrame([("T", *e) for e in entries], columns=["town", "kind", "a", "b", "v"]))
    assert found["index"].notna().tolist() == [True, True, False, False]
