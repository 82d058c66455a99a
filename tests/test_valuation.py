"""Exact medians and home loans against plain Python. Sales and rates are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from flatlake.operators.medians import group_medians
from flatlake.operators.valuation import home_loan_costs


def month(year: int, m: int) -> dt.date:
    return dt.date(year, m, 1)


def test_medians_are_exact(spark):
    numbers = random.Random(3)
    rows = [(k, numbers.choice([numbers.uniform(1e-9, 1e9), numbers.gauss(100, 1e-3), 7.0])) for k in "aab" * 400]
    rows += [("c", 1.0), ("d", 2.0), ("d", 5.0), ("e", None), ("e", float("nan")), ("e", 0.0), (None, 1.0)] + [("f", 3.0)] * 5
    found = {r.k: (r.n, r.median) for r in group_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], F.col("v")).collect()}
    expected = {k: [v for g, v in rows if g == k and v and v > 0] for k in "abcdf"}
    assert found == {k: (len(v), median(v)) for k, v in expected.items()}


def test_loans_match_a_plain_loop(spark):
    resale = spark.createDataFrame([
        (month(2019, 12), "3 ROOM", 100.0), (month(2020, 1), "3 ROOM", 300_000.0), (month(2020, 1), "3 ROOM", 500_000.0),
        (month(2020, 2), "4 ROOM", 10.0), (month(2020, 3), None, 10.0), (month(2020, 3), "4 ROOM", float("nan")),
        (month(2020, 6), "4 ROOM", 10.0),
    ], "month date, flat_type string, resale_price double")
    trend = spark.createDataFrame(
        [(month(2019, 12), None), (month(2020, 1), 1.2), (month(2020, 2), 0.0), (month(2020, 4), 3.6), (month(2020, 7), 9.0)],
        "month date, comp_3m double")
    rates = {1: 1.2, 2: 0.0, 3: 0.0, 4: 3.6, 5: 3.6, 6: 3.6}
    expected = {}
    for bought, flat, balance in ((1, "3 ROOM", 400_000.0), (2, "4 ROOM", 10.0)):
        left, paid = 4, 0.0
        for m in range(bought + 1, min(bought + 4, 6) + 1):
            i = rates[m] / 1200
            instalment = balance * i / (1 - (1 + i) ** -left) if i else balance / left
            paid += balance * i
            balance += balance * i - instalment
            left -= 1
            expected[month(2020, bought), flat, month(2020, m)] = pytest.approx((rates[m], instalment, balance, paid), abs=1e-6)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in home_loan_costs(resale, trend, month(2020, 6), instalments=4).collect()}
    assert found == expected
