"""Edge cases on small frames built here (every value is made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from flatlake.functions.periods import parse_day, parse_month
from flatlake.functions.text import lease_months, storey_high, storey_low
from flatlake.operators.curate import curate_rates, curate_resale
from flatlake.schemas import RATE_RAW_SCHEMA, RESALE_RAW_SCHEMA

FILES = "file_id long, dataset string, path string, modified timestamp, size_bytes long, committed boolean"
PAGES = "page_id long, dataset string, requested_at timestamp, params string, status int, body string"
ROOT = "bucket_raw/lake_raw"  # a root holding '_' and 'raw', as object stores allow


def _file(i, batch, when, committed=True, name=None, dataset="resale"):
    name = name or f"part-{i:05d}.json"
    return (i, dataset, f"{ROOT}/{dataset}/raw/{batch}/{name}", when, 10, committed)


def _page(i, months, when):
    body = {"success": True, "result": {"total": len(months),
                                         "records": [{"_id": k, "month": m} for k, m in enumerate(months)]}}
    return (i, "resale", when, json.dumps({"sort": "month desc", "limit": 1}), 200, json.dumps(body))


def test_town_matching_is_exact(spark):
    towns = spark.createDataFrame([("BEDOK", "Mature", "East")], "town string, maturity string, region string")
    raw = [(m, t) + (None,) * 9 for m, t in
           [("2019-5", "BEDOK"), ("2020/07", "bedok"), ("", "BEDOK "), ("2023-13", None)]]
    df = spark.createDataFrame(raw, RESALE_RAW_SCHEMA)
    rows = curate_resale(df, towns).collect()
    assert [(r.month, r.maturity, r.region) for r in rows] == [
        (dt.date(2019, 5, 1), "Mature", "East"), (None, "Uncategorized", "Uncategorized"),
        (None, "Uncategorized", "Uncategorized"), (None, "Uncategorized", "Uncategorized")]


def test_rate_curation_order(spark):
    base = ["2022-06-30", 1.25, 1.0625, 1.1, 0.9, 0.6]
    extra = [None] * 21

    def row(day=None, sora=None, prelim=None, drop_null=False):
        r = list(base)
        if day is not None:
            r[0] = day
        if sora is not None:
            r[1] = sora
        e = list(extra)
        e[13] = prelim
        if drop_null:
            e[0] = None
        return tuple(r + e)

    df = spark.createDataFrame([
        row(prelim="1"), row(prelim="0"),          # differ only in a dropped column
        row(sora=1.5),                             # a revised value
        row(day="2022-13-01"),                     # not a date
        row(day="2022-07-01 "),                    # trailing space
        tuple([None] + base[1:] + extra),          # no day
        row(day="2022-07-02", sora=float("nan")),  # NaN rate
    ], RATE_RAW_SCHEMA)
    got = sorted((str(r.end_of_day), r.sora) for r in curate_rates(df).collect())
    assert got == sorted([("2022-06-30", 1.25), ("2022-06-30", 1.5), ("None", 1.25),
                          ("2022-07-01", 1.25)])


def test_text_parsers(spark):
    rows = [("61 years 04 months", "04 TO 06"), ("61 years", "04 to 06"), ("61", "4 TO 12"),
            (" 61  Years ", "04  TO 06"), ("61 yrs", "04 TO"), (None, None)]
    df = spark.createDataFrame(rows, "lease string, storey string")
    out = df.select(lease_months(F.col("lease")).alias("m"), storey_low(F.col("storey")).alias("lo"),
                    storey_high(F.col("storey")).alias("hi")).collect()
    assert [r.m for r in out] == [736, 732, 732, 732, None, None]
    assert [(r.lo, r.hi) for r in out] == [(4, 6), (4, 6), (4, 12), (None, None), (None, None),
                                           (None, None)]


def test_period_parsers(spark):
    df = spark.createDataFrame([("2019-5",), ("2019-05",), ("2019-00",), ("2019-05-31",),
                                ("2021-02-29",), (" 2020-02-29 ",), ("31/12/2019",)], "t string")
    out = df.select(parse_month(F.col("t")).alias("m"), parse_day(F.col("t")).alias("d")).collect()
    assert [r.m for r in out] == [dt.date(2019, 5, 1), dt.date(2019, 5, 1), None, None, None,
                                  None, None]
    assert [r.d for r in out] == [None, None, None, dt.date(2019, 5, 31), None,
                                  dt.date(2020, 2, 29), None]
