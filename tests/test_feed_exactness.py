"""Feed pages, folders and loads on odd answers; all pages here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from flatlake.plans import loads
from flatlake.sinks.lake import with_folder_key, write_folders
from flatlake.sources import feed


def page(page_id, body, minute=0, params=None, dataset="resale"):
    at = dt.datetime(2022, 1, 1, 0, minute)
    return (page_id, dataset, at, json.dumps(params or {}), 200, body)


def body(total, *records):
    return '{"success": true, "result": {"total": %s, "records": [%s]}}' % (total, ", ".join(records))


def test_folders_are_replaced_whole(spark, tmp_path):
    write = lambda rows: write_folders(spark.createDataFrame(rows, "k string, v int"), "k",
                                       lambda k: str(tmp_path / "out" / k.replace("/", "-")), "parquet", str(tmp_path / "staging"))
    assert sorted(write([("a/b", 1), ("a/b", 1), ("c", 3)])) == ["a/b", "c"]
    write([("a/b", 4)])
    assert [r.v for r in spark.read.parquet(str(tmp_path / "out" / "a-b")).collect()] == [4]
    assert [r.v for r in spark.read.parquet(str(tmp_path / "out" / "c")).collect()] == [3]


def test_failed_resale_load_leaves_rates_running(spark, sf_dir, monkeypatch):
    ran = []

    def broken(*args, **kwargs):
        raise ValueError("resale feed is down")

    monkeypatch.setattr(loads, "resale_monthly_load", broken)
    monkeypatch.setattr(loads, "rates_daily_load", lambda *args, **kwargs: ran.append(1))
    with pytest.raises(ExceptionGroup):
        loads.lake_run(spark, sf_dir)
    assert ran == [1]


def test_large_folders_are_dealt_over_many_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        rows = spark.range(0, 200_000, 1, 40).select(F.lit("a").alias("k"), F.col("id").alias("v"))
        write_folders(rows, "k", lambda k: str(tmp_path / "out" / k), "parquet", str(tmp_path / "staging"))
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "out" / "a").glob("*.parquet"))) > 8
    back = with_folder_key(spark.read.parquet(str(tmp_path / "out" / "a")), ["a"], "k")
    assert back.where("k = 'a'").count() == 200_000
    assert "Exchange hashpartitioning" not in back._jdf.queryExecution().executedPlan().toString()
