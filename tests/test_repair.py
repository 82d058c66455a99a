"""Repair of stored months against a plain count of rows. The sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from flatlake.plans.repair import repair_months
from flatlake.schemas import RESALE_SCHEMA
from flatlake.sinks.versions import MonthVersions

NAN = float("nan")


def sale(month: int, town: str | None, price: float | None) -> tuple:
    values = {"month": dt.date(2020, month, 1), "town": town, "resale_price": price}
    return tuple(values.get(f.name) for f in RESALE_SCHEMA)


def test_months_that_differ_are_replaced(spark, tmp_path):
    stored = [sale(1, "A", NAN), sale(1, None, None), sale(2, "A", 1.0), sale(2, "B", 2.0), sale(3, "A", 1.0), sale(4, "a", 1.0)]
    source = [sale(1, None, None), sale(1, "A", NAN), sale(2, "A", 1.0), sale(2, "A", 1.0), sale(2, "A", 1.0), sale(4, "A", 1.0), sale(5, "A", 1.0)]
    versions = MonthVersions(spark, str(tmp_path / "resale"))
    rows = spark.createDataFrame(stored, RESALE_SCHEMA)
    versions.replace(rows.select("month"), rows, "first", dt.datetime(2020, 6, 1))
    snapshot = spark.createDataFrame(source, RESALE_SCHEMA)

    report = {r[0].month: tuple(r)[1:] for r in repair_months(versions, snapshot, str(tmp_path / "d1")).collect()}
    assert report == {1: (2, 2, 0, 0, False), 2: (2, 3, 2, 1, True), 3: (1, 0, 0, 1, False), 4: (1, 1, 1, 1, True), 5: (0, 1, 1, 0, True)}
    assert Counter(map(str, versions.read().collect())) == Counter(
        map(str, spark.createDataFrame([*source, stored[4]], RESALE_SCHEMA).collect()))
    entries = {(r.month.month, r.rows_before, r.rows_after) for r in versions.log().where("run = 2").collect()}
    assert entries == {(2, 2, 3), (4, 1, 1), (5, 0, 1)}
    changed = spark.read.parquet(str(tmp_path / "d1" / "rows"))
    assert {(r.month.month, r.town, r.missing, r.surplus) for r in changed.collect()} == {
        (2, "A", 2, 0), (2, "B", 0, 1), (3, "A", 0, 1), (4, "A", 1, 0), (4, "a", 0, 1), (5, "A", 1, 0)}

    again = repair_months(versions, snapshot, str(tmp_path / "d2")).collect()
    assert not any(r.replaced for r in again)
    assert versions.log().where("run > 2").isEmpty()
