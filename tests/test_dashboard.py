"""The dashboard's table, refreshed batch by batch, against plain medians. Sales and rates are made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import product
from statistics import mean, median

from flatlake.plans.dashboard import Dashboard
from flatlake.schemas import RESALE_SCHEMA
from flatlake.sinks.versions import MonthVersions

NAN = float("nan")


def month(n: int) -> dt.date:
    return dt.date(2020, n, 1)


def sale(m: int, town: str | None, region: str, flat: str | None, price: float | None) -> tuple:
    values = {"month": month(m), "town": town, "region": region, "flat_type": flat, "resale_price": price}
    return tuple(values.get(f.name) for f in RESALE_SCHEMA)


def expected(rows: list[tuple], batch: str, rates: dict) -> dict:
    names = [f.name for f in RESALE_SCHEMA]
    sales = [dict(zip(names, r)) for r in rows]
    out = {}
    for level, by_type in product(("all", "region", "town"), (False, True)):
        groups = {}
        for s in sales:
            key = (s["month"], level, s.get(level), by_type, s["flat_type"] if by_type else None)
            groups.setdefault(key, []).append(s["resale_price"])
        for key, prices in groups.items():
            valid = [p for p in prices if p and p > 0]
            out[key] = (len(prices), mean(valid) if valid else None, median(valid) if valid else None, rates.get(key[0]), batch)
    return out


def test_refresh_follows_replaced_months(spark, tmp_path):
    versions = MonthVersions(spark, str(tmp_path / "resale"))
    board = Dashboard(versions, str(tmp_path / "board"))
    first = [sale(1, "A", "East", "3 ROOM", 5.0), sale(1, "A", "East", "3 ROOM", 8.0), sale(1, "B", "East", None, 2.0),
             sale(1, None, "Uncategorized", "4 ROOM", NAN), sale(2, "A", "East", "3 ROOM", 1.0), sale(3, "C", "West", "3 ROOM", 0.0)]
    second = [sale(2, "B", "East", "4 ROOM", 3.0), sale(2, "B", "East", "4 ROOM", 3.0)]

    def load(rows: list[tuple], months: list[int], name: str, hour: int) -> None:
        when = spark.createDataFrame([(month(m),) for m in months], "month date")
        versions.replace(when, spark.createDataFrame(rows, RESALE_SCHEMA), name, dt.datetime(2020, 6, 1, hour))

    def rates(values: dict) -> dict:
        board.refresh_rates(spark.createDataFrame(list(values.items()), "month date, comp_3m double"))
        return values

    def table() -> dict:
        rows = [tuple(r) for r in board.read().collect()]
        assert len({r[:5] for r in rows}) == len(rows)
        return {r[:5]: r[5:] for r in rows}

    load(first, [1, 2, 3], "one", 1)
    assert board.refresh_prices() == 3
    known = rates({month(1): 1.5, month(2): None})
    assert table() == expected(first, "one", known)
    # The second batch replaces one month and empties another.
    load(second, [2, 3], "two", 2)
    assert board.refresh_prices() == 1
    known = rates({month(1): 1.5, month(2): 2.5})
    assert table() == expected(first[:4], "one", known) | expected(second, "two", known)
    assert board.refresh_prices() == 0
