"""Raw-zone sources and writers on small built inputs (all values made up)."""

import json
import os

import pytest
from pyspark.sql import types as T

from flatlake.operators.curate import conform_schema
from flatlake.sources.manifest import raw_file_manifest


def _write_pages(folder, total, page_size, records_total=None, total_as_text=False):
    n = total if records_total is None else records_total
    records = [{"_id": i + 1, "month": "2022-06", "town": "BEDOK", "resale_price": 400000 + i,
                "block": "12A" if i % 2 else None} for i in range(n)]
    offsets = range(0, max(total - 1, 0) + 1, page_size)
    os.makedirs(folder, exist_ok=True)
    for o in offsets:
        body = {"success": True, "result": {"total": str(total) if total_as_text else total,
                                             "records": records[o:o + page_size]}}
        with open(os.path.join(folder, f"offset={o}.json"), "w") as f:
            json.dump(body, f)
    return records, len(list(offsets))


def test_conform_schema_types_and_fills(spark):
    df = spark.createDataFrame([("1985", "x", "12.5"), ("bad", "y", None)],
                               "lease string, extra string, area string")
    schema = T.StructType([T.StructField("lease", T.LongType()),
                           T.StructField("area", T.DoubleType()),
                           T.StructField("town", T.StringType())])
    out = conform_schema(df, schema)
    assert out.schema == schema
    assert [tuple(r) for r in out.collect()] == [(1985, 12.5, None), (None, None, None)]


def test_narrowing_matches_type_classes_and_raises_on_overflow(spark):
    from flatlake.functions.numeric import narrow_numerics

    df = spark.createDataFrame([(1985, 1234567.89, [1, 2], "x")],
                               "lease bigint, price double, floors array<int>, town string")
    out = narrow_numerics(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "int", "float", "array<int>", "string"]
    assert out.first()["price"] == 1234567.875
    too_big = spark.createDataFrame([(3_000_000_000,)], "lease bigint")
    with pytest.raises(Exception):
        narrow_numerics(too_big).collect()


def test_feed_land_keeps_batch_names_that_are_not_folder_names(spark, tmp_path):
    import datetime as dt

    from flatlake.plans import loads

    # Made-up captured pages: one fetch session whose records include a
    # malformed month, so its batch name holds a '/'.
    def page(i, months):
        body = {"success": True, "result": {"total": len(months), "records": [
            {"_id": k, "month": m, "town": "BEDOK", "resale_price": 1000 + k}
            for k, m in enumerate(months)]}}
        params = {"filters": json.dumps({"month": sorted(set(months))}), "limit": 500}
        return (i, "resale", dt.datetime(2022, 6, 2, 12, i), json.dumps(params), 200,
                json.dumps(body))

    pages = spark.createDataFrame(
        [page(1, ["2022-05", "2020/07", "2022-05"]), page(2, ["2022-04"])],
        "page_id long, dataset string, requested_at timestamp, params string, status int, "
        "body string")
    src = tmp_path / "src"
    pages.write.parquet(str(src / "feed_pages.parquet"))
    out = loads.resale_feed_land(spark, str(src), lake_root=str(tmp_path / "lake"))
    got = sorted((r.batch, r.month) for r in out.collect())
    assert got == [("2020/07_2022-05", "2020/07"), ("2020/07_2022-05", "2022-05"),
                   ("2020/07_2022-05", "2022-05"), ("2022-04_2022-04", "2022-04")]
    assert (tmp_path / "lake" / "resale" / "raw" / "2022-04_2022-04").is_dir()
