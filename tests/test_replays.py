"""Loads are idempotent: a rerun into the same lake changes nothing."""

from collections import Counter

from pyspark.sql import functions as F

from flatlake.plans import loads
from flatlake.sinks.lake import LakeLayout, read_commits, read_month_table
from tests.compare import _norm


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def test_monthly_load_rerun_changes_nothing(spark, sf_dir, tmp_path):
    root = str(tmp_path / "lake")
    first = _rows(loads.resale_monthly_load(spark, sf_dir, lake_root=root))
    assert first
    table = _rows(read_month_table(spark, LakeLayout(root).table("resale")))
    again = loads.resale_monthly_load(spark, sf_dir, lake_root=root)
    assert again.count() == 0
    assert _rows(read_month_table(spark, LakeLayout(root).table("resale"))) == table
    assert read_commits(spark, LakeLayout(root).commits("resale")).count() == 1


def test_daily_load_rerun_appends_nothing(spark, sf_dir, tmp_path):
    root = str(tmp_path / "lake")
    first = loads.rates_daily_load(spark, sf_dir, lake_root=root)
    n_first = first.count()
    assert n_first > 0
    table = _rows(spark.read.parquet(LakeLayout(root).table("rates")))
    again = loads.rates_daily_load(spark, sf_dir, lake_root=root)
    assert again.count() == 0
    assert _rows(spark.read.parquet(LakeLayout(root).table("rates"))) == table


def test_rebuild_replay_gives_the_same_table(spark, sf_dir, tmp_path):
    root = str(tmp_path / "lake")
    first = _rows(loads.resale_lake_rebuild(spark, sf_dir, lake_root=root))
    second = _rows(loads.resale_lake_rebuild(spark, sf_dir, lake_root=root))
    assert first == second
    quarantine = spark.read.parquet(LakeLayout(root).quarantine("resale"))
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_recovery_then_rebuild_agree(spark, sf_dir, tmp_path):
    recovered = loads.resale_load_recovery(spark, sf_dir, lake_root=str(tmp_path / "a"))
    months = [r[0] for r in recovered.select("month").distinct().collect()]
    rebuilt = loads.resale_lake_rebuild(spark, sf_dir, lake_root=str(tmp_path / "b"))
    assert _rows(recovered) == _rows(rebuilt.where(F.col("month").isin(months)))
