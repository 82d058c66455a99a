"""Price drivers and budgets on sales made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from flatlake.operators.market import homes_within_budget, price_change_drivers

SALES = "month date, region string, town string, flat_type string, resale_price double, floor_area_sqm double"


def sale(year, town, flat, price, area=90.0, region="East"):
    return (dt.date(year, 3, 1), region, town, flat, price, area)


def test_prices_and_mix_are_told_apart(spark):
    rows = [sale(2020, "A", "3", 100.0), sale(2020, "A", "3", 100.0), sale(2020, None, None, 400.0),
            sale(2021, "A", "3", 200.0), sale(2021, None, None, 400.0), sale(2021, None, None, 400.0),
            # Another town only, then a year without a past.
            sale(2022, "B", "3", 400.0), sale(2024, "B", "3", 1.0), sale(2021, "A", "3", float("nan")), sale(2021, "A", "3", 0.0)]
    found = {(r.area, r.year): (r.n_sales, r.price_effect, r.mix_effect) for r in price_change_drivers(spark.createDataFrame(rows, SALES)).collect()}
    double = math.log(2)
    prices = (2 / 3 + 1 / 3) / 2 * double
    change = (5 * math.log(2) + 3 * math.log(100)) / 3 - (2 * math.log(2) + 3 * math.log(100)) / 3
    fall = math.log(400) - (5 * math.log(2) + 3 * math.log(100)) / 3
    expected = {2021: (3, prices, change - prices), 2022: (1, 0, fall)}
    assert found == {(area, year): pytest.approx(v, abs=1e-9) for area in ("all", "East") for year, v in expected.items()}


def test_budgets_follow_the_latest_rate(spark):
    rows = [sale(2019, "A", "3", 1.0), sale(2020, "A", "3", 1000.0, 50.0), sale(2020, "A", "3", 1000.0, float("nan")), sale(2020, "A", "3", 1001.0, 70.0),
            sale(2021, "A", "3", 1000.0), sale(2021, "A", "3", None), sale(2021, None, "3", 5.0, 0.0)]
    trend = spark.createDataFrame([(dt.date(2019, 12, 1), 0.0), (dt.date(2021, 1, 1), 12.0), (dt.date(2021, 3, 1), None)], "month date, comp_3m double")
    found = homes_within_budget(spark.createDataFrame(rows, SALES), trend, (100, 1), instalments=10).collect()
    dear = (1 - 1.01**-10) / 0.01
    assert {(r.month.year, r.town, r.budget): (r.rate, r.max_price, r.n_sales, r.n_within, r.median_area) for r in found} == {
        (2020, "A", 100): (0, 1000, 3, 2, 50), (2020, "A", 1): (0, 10, 3, 0, None),
        (2021, "A", 100): (12, pytest.approx(100 * dear), 1, 0, None), (2021, "A", 1): (12, pytest.approx(dear), 1, 0, None),
        (2021, None, 100): (12, pytest.approx(100 * dear), 1, 1, None), (2021, None, 1): (12, pytest.approx(dear), 1, 1, None)}
