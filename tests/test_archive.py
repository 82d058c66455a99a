"""The archive of raw records whose files expire."""

from __future__ import annotations

import datetime as dt

import pytest

from flatlake.operators import rebuild
from flatlake.operators import reference_sql as ref
from flatlake.plans import archive
from flatlake.plans.tables import LAKE_AS_OF
from flatlake.sources.tables import Lake
from tests.compare import diff

EXPIRES = dt.datetime(2026, 12, 11, tzinfo=dt.timezone.utc)


def test_archive_matches_sql_and_repeats(spark, sf_dir, duck, tmp_path):
    for _ in range(2):
        assert diff(archive.raw_lake_archive(spark, sf_dir, str(tmp_path)), duck, ref.RAW_LAKE_ARCHIVE_SQL) is None
    rows = spark.read.parquet(str(tmp_path / "archive" / "resale"))
    assert rows.count() == sum(r["n_archived"] for r in archive.raw_lake_archive(spark, sf_dir).where("dataset = 'resale'").collect())


def test_tables_outlive_their_files(spark, small_dir, tmp_path):
    """The expired files and their records are gone; a stopped load has left records without a log entry."""
    lake = Lake(spark, small_dir)
    records = {"resale": lake.resale_records, "rates": lake.rate_records}
    archive.RawArchive(str(tmp_path), records, lake.raw_files).archive(EXPIRES)
    records["resale"].limit(5).selectExpr("*", "'x' AS path", "current_timestamp() AS modified").write.parquet(str(tmp_path / "archive" / "resale" / "load=stopped"))
    left = lake.raw_files.where("modified > TIMESTAMP '2026-12-11 00:00:00'")
    after = archive.RawArchive(str(tmp_path), {name: r.join(left, "file_id", "left_semi") for name, r in records.items()}, left)
    found, files = after.lake_after(EXPIRES)
    tables = [rebuild.resale_table_rows(r["resale"], f, lake.town_classes, LAKE_AS_OF) for r, f in ((records, lake.raw_files), (found, files))]
    assert left.count() < lake.raw_files.count() and tables[0].count() > 0
    assert archive.fingerprint(tables[0]) == archive.fingerprint(tables[1])


def test_incomplete_archives_are_noticed(spark, small_dir, tmp_path):
    lake = Lake(spark, small_dir)
    records = {"resale": lake.resale_records, "rates": lake.rate_records}
    empty = archive.RawArchive(str(tmp_path), records, lake.raw_files)
    with pytest.raises(RuntimeError, match="resale"):
        archive.check_archive(empty, EXPIRES, lake.town_classes, LAKE_AS_OF)
