"""Feed readers, gates and loading jobs against SQL statements of the rules."""

import pytest

from flatlake.operators import reference_sql as ref
from flatlake.plans import loads, raw_zone
from tests.compare import diff

FEED = [
    ("feed_records", ref.FEED_RECORDS_SQL),
    ("resale_feed_extract", ref.RESALE_FEED_EXTRACT_SQL),
    ("rates_feed_extract", ref.RATES_FEED_EXTRACT_SQL),
    ("page_plan_check", ref.PAGE_PLAN_CHECK_SQL),
    ("feed_page_errors", ref.FEED_PAGE_ERRORS_SQL),
    ("latest_source_period", ref.LATEST_SOURCE_PERIOD_SQL),
    ("ordered_rates_extract", ref.ORDERED_RATES_EXTRACT_SQL),
]

LOADS = [
    ("resale_lake_rebuild", ref.RESALE_LAKE_REBUILD_SQL),
    ("rates_lake_rebuild", ref.RATES_LAKE_REBUILD_SQL),
    ("resale_load_recovery", ref.RESALE_LOAD_RECOVERY_SQL),
    ("curated_batch_write", ref.CURATED_BATCH_WRITE_SQL),
    ("resale_feed_land", ref.RESALE_FEED_LAND_SQL),
    ("resale_monthly_load", ref.RESALE_MONTHLY_LOAD_SQL),
    ("rates_daily_load", ref.RATES_DAILY_LOAD_SQL),
    ("lake_run", ref.LAKE_RUN_SQL),
]


@pytest.mark.parametrize("name,sql", FEED, ids=[c[0] for c in FEED])
def test_feed_matches_sql(spark, sf_dir, duck, name, sql):
    d = diff(getattr(raw_zone, name)(spark, sf_dir), duck, sql)
    assert d is None, d


@pytest.mark.parametrize("name,sql", LOADS, ids=[c[0] for c in LOADS])
def test_load_matches_sql(spark, sf_dir, duck, name, sql):
    d = diff(getattr(loads, name)(spark, sf_dir), duck, sql)
    assert d is None, d


GATES = [
    ("monthly_freshness", ref.MONTHLY_FRESHNESS_SQL),
    ("daily_freshness", ref.DAILY_FRESHNESS_SQL),
    ("pending_months", ref.PENDING_MONTHS_SQL),
]


@pytest.mark.parametrize("name,sql", GATES, ids=[c[0] for c in GATES])
def test_gate_matches_sql(spark, sf_dir, duck, name, sql):
    d = diff(getattr(raw_zone, name)(spark, sf_dir), duck, sql)
    assert d is None, d
