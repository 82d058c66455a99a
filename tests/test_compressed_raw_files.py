"""Streams read raw files with gzip like plain ones. The sales are made up for the tests."""

import datetime as dt
import gzip
import json

from flatlake.streaming.raw_streams import ArrivalCounts, ResaleRawStream


def land(folder) -> None:
    (folder / "2020-01_2020-02").mkdir(parents=True)
    sales = [{"file_id": 1, "month": month, "town": "BEDOK", "resale_price": 400000.0} for month in ("2020-01", "2020-02", "2020-02")]
    with gzip.open(folder / "2020-01_2020-02" / "part-0.json.gz", "wt") as f:
        f.write("\n".join(map(json.dumps, sales)))


def test_arrivals_are_counted(spark, tmp_path):
    land(tmp_path / "raw")
    stream = ArrivalCounts(str(tmp_path / "raw"), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    stream.run_available(spark)
    assert {(r.month, r.n_records) for r in stream.result(spark).collect()} == {(dt.date(2020, 1, 1), 1), (dt.date(2020, 2, 1), 2)}


def test_sales_are_loaded(spark, tmp_path):
    land(tmp_path / "raw")
    towns = spark.createDataFrame([("BEDOK", "Mature", "East")], "town string, maturity string, region string")
    stream = ResaleRawStream(str(tmp_path / "raw"), str(tmp_path / "table"), str(tmp_path / "checkpoint"), str(tmp_path / "epochs"), towns, "2020-06-01")
    stream.run_available()
    assert sorted((r.month, r.region) for r in stream.result(spark).collect()) == [
        (dt.date(2020, 1, 1), "East"), (dt.date(2020, 2, 1), "East"), (dt.date(2020, 2, 1), "East")]
