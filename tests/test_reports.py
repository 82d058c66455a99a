"""Reports over the rebuilt resale table and the daily rate series, checked
against independent SQL statements of the same rules."""

import pytest

from flatlake.operators import reference_sql as ref
from flatlake.plans import reports
from tests.compare import diff

CASES = [
    ("price_trend", ref.PRICE_TREND_SQL),
    ("price_breakdown", ref.PRICE_BREAKDOWN_SQL),
    ("price_per_sqm_by_town_year", ref.PRICE_PER_SQM_BY_TOWN_YEAR_SQL),
    ("rolling_median_price", ref.ROLLING_MEDIAN_PRICE_SQL),
    ("yoy_price_change", ref.YOY_PRICE_CHANGE_SQL),
    ("top_sales_per_month", ref.TOP_SALES_PER_MONTH_SQL),
    ("flat_type_mix", ref.FLAT_TYPE_MIX_SQL),
    ("storey_premium", ref.STOREY_PREMIUM_SQL),
    ("lease_decay_curve", ref.LEASE_DECAY_CURVE_SQL),
    ("town_rank_by_month", ref.TOWN_RANK_BY_MONTH_SQL),
    ("address_sales_history", ref.ADDRESS_SALES_HISTORY_SQL),
    ("busiest_addresses", ref.BUSIEST_ADDRESSES_SQL),
    ("price_outliers", ref.PRICE_OUTLIERS_SQL),
    ("rates_current_by_day", ref.RATES_CURRENT_BY_DAY_SQL),
    ("rate_trend", ref.RATE_TREND_SQL),
    ("rate_moves", ref.RATE_MOVES_SQL),
    ("rate_day_gaps", ref.RATE_DAY_GAPS_SQL),
    ("price_vs_rate", ref.PRICE_VS_RATE_SQL),
    ("rate_asof_join", ref.RATE_ASOF_JOIN_SQL),
    ("flat_valuation", ref.FLAT_VALUATION_SQL),
    ("price_rate_correlation", ref.PRICE_RATE_CORRELATION_SQL),
    ("price_change_drivers", ref.PRICE_CHANGE_DRIVERS_SQL),
    ("homes_within_budget", ref.HOMES_WITHIN_BUDGET_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_dir, duck, name, sql):
    df = getattr(reports, name)(spark, sf_dir)
    assert diff(df, duck, sql) is None, diff(df, duck, sql)
