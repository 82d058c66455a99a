"""Held and published batches, and the fields of feed pages; built rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlake.operators import reference_sql as ref
from flatlake.plans import audited, raw_zone
from flatlake.schemas import RESALE_RAW_SCHEMA
from flatlake.sinks.lake import LakeLayout
from flatlake.sinks.versions import MonthVersions
from flatlake.sources.feed_fields import feed_schema_drift
from tests.compare import diff


def test_audit_matches_sql(spark, sf_dir, duck):
    found = audited.audited_resale_load(spark, sf_dir)
    assert diff(found, duck, ref.AUDITED_RESALE_LOAD_SQL) is None


def test_held_batches_leave_their_months_alone(spark, tmp_path):
    towns = spark.createDataFrame([("BEDOK", "Mature", "East")], "town string, maturity string, region string")
    names = {1: "2020-01_2020-02", 2: "2020-02_2020-03", 3: "2020-04_2020-04"}
    listing = "file_id long, dataset string, path string, modified timestamp, size_bytes long, committed boolean"

    def files(days):
        return spark.createDataFrame([(i, "resale", f"x/resale/raw/{names[i]}/part-0.json", dt.datetime(2020, 6, day), 1, False) for i, day in days.items()], listing)

    def records(prices):
        rows = [(month, "BEDOK", "3 ROOM", "1", "S", "01 TO 03", 60.0, "M", 1990, None, price, i) for i, month, price in prices]
        return spark.createDataFrame(rows, T.StructType([*RESALE_RAW_SCHEMA, T.StructField("file_id", T.LongType())]))

    layout = LakeLayout(str(tmp_path))
    good = [(1, "2020-01", 5.0), (1, "2020-02", 6.0)]
    bad = [(2, "2020-02", 7.0), (2, "2020-03", 0.0)]

    def load(prices, days):
        found = audited.load_audited_batches(layout, records(prices), files(days), towns, "2020-07-01").collect()
        rows = MonthVersions(spark, layout.dataset("resale")).read()
        return {r["batch"]: tuple(r)[1:] for r in found}, sorted(r["resale_price"] for r in rows.collect())

    audits = {names[1]: (2, 0, True, 2), names[2]: (2, 1, False, 0), names[3]: (0, 0, False, 0)}
    for _ in range(2):
        assert load(good + bad, {1: 1, 2: 2, 3: 3}) == (audits, [5.0, 6.0])
        held = spark.read.parquet(f"{layout.dataset('resale')}/held")
        assert [(r["batch"], r["resale_price"], r["reason"]) for r in held.collect()] == [(names[2], 0.0, "price")]
        assert spark.read.parquet(f"{layout.dataset('resale')}/audits").count() == 3
    # The held batch is written again without the bad record, and takes over its months.
    audits |= {names[1]: (2, 0, True, 1), names[2]: (1, 0, True, 1)}
    assert load(good + bad[:1], {1: 1, 2: 4, 3: 3}) == (audits, [5.0, 7.0])


def test_feed_fields_match_sql(spark, sf_dir, duck):
    assert diff(raw_zone.feed_schema_drift(spark, sf_dir), duck, ref.FEED_SCHEMA_DRIFT_SQL) is None


def test_types_of_feed_fields(spark):
    body = '{"result": {"records": [{"month": "1", "a": 1, "A": 1.0, "b": 1e2, "c": null, "d": [1], "e": {"x": 1}, "f": true, "g": 123456789012345678901}, 5, null]}}'
    pages = spark.createDataFrame([("resale", body), ("resale", body[:-3]), ("resale", None), ("other", body)], "dataset string, body string")
    found = feed_schema_drift(pages.withColumn("requested_at", F.lit("2020-01-01").cast("timestamp")))
    types = {(r["field"], r["json_type"]) for r in found.where("dataset = 'resale' AND NOT declared AND n_records = 1").collect()}
    assert types == {("a", "integer"), ("A", "decimal"), ("b", "decimal"), ("c", "null"), ("d", "array"), ("e", "object"), ("f", "boolean"), ("g", "integer")}
    declared = found.where("declared").groupBy("json_type").count().collect()
    assert {tuple(r) for r in declared} == {("string", 1), ("absent", 10)}
