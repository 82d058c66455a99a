"""Physical plans and file layout: the properties the jobs rely on at scale."""

import glob

import pyarrow.parquet as pq

from flatlake.operators import analytics, models
from flatlake.plans import raw_zone, reports
from flatlake.plans.tables import resale_table
from flatlake.sinks.lake import read_month_table, write_month_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_shuffles_nothing_and_runs_no_python(spark, sf_dir):
    plan = _plan(raw_zone.curate_resale(spark, sf_dir))
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rebuild_broadcasts_rule_tables_and_prunes_columns(spark, sf_dir):
    df = reports.price_trend(spark, sf_dir)
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "resale_records" in line]
    assert scan and "street_name" not in scan[0] and "remaining_lease" not in scan[0]


def test_top_k_limits_groups_before_the_shuffle(spark, sf_dir):
    plan = _plan(reports.top_sales_per_month(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_records_meet_before_they_are_grouped(spark, sf_dir):
    # Grouped where they are read, a task would hold all records of its part of a file.
    plan = _plan(raw_zone.cross_batch_duplicates(spark, sf_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("Aggregate(") < plan.index("Exchange hashpartitioning")


def test_sale_pairs_need_one_shuffle_and_no_hash_table(spark, sf_dir):
    plan = _plan(models.repeat_sale_pairs(resale_table(spark, sf_dir)))
    assert plan.count("Exchange hashpartitioning(town") == 1 and "Aggregate(keys=[town" not in plan


def test_stored_table_prunes_months_and_sorts_files(spark, sf_dir, tmp_path):
    path = str(tmp_path / "table")
    write_month_table(resale_table(spark, sf_dir), path)
    stored = read_month_table(spark, path)
    df = analytics.price_breakdown(stored, ("region", "maturity"), "2020-01", "2024-12")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2020-01-01" in plan
    files = glob.glob(f"{path}/month=2021-06-01/*.parquet")
    assert files
    for f in files:
        t = pq.read_table(f, columns=["town", "flat_model", "flat_type"]).to_pylist()
        keys = [tuple("" if v is None else v for v in (r["town"], r["flat_model"], r["flat_type"]))
                for r in t]
        nulls_first = [tuple((v is not None, v or "") for v in (r["town"], r["flat_model"], r["flat_type"]))
                       for r in t]
        assert nulls_first == sorted(nulls_first), f
        assert len(keys) == len(t)
