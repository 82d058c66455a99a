"""Raw-zone manifest, curation, rebuild rules and audits against SQL."""

import pytest

from flatlake.operators import reference_sql as ref
from flatlake.plans import raw_zone
from tests.compare import diff

CASES = [
    ("raw_file_manifest", ref.RAW_FILE_MANIFEST_SQL),
    ("curate_resale", ref.CURATE_RESALE_SQL),
    ("curate_rates", ref.CURATE_RATES_SQL),
    ("resale_table_rows", ref.RESALE_LAKE_REBUILD_SQL),
    ("rates_table_rows", ref.RATES_LAKE_REBUILD_SQL),
    ("classify_towns", ref.CLASSIFY_TOWNS_SQL),
    ("town_normalization", ref.TOWN_NORMALIZATION_SQL),
    ("parse_remaining_lease", ref.PARSE_REMAINING_LEASE_SQL),
    ("storey_bounds", ref.STOREY_BOUNDS_SQL),
    ("batch_range_audit", ref.BATCH_RANGE_AUDIT_SQL),
    ("month_coverage", ref.MONTH_COVERAGE_SQL),
    ("raw_vs_loaded_counts", ref.RAW_VS_LOADED_COUNTS_SQL),
    ("duplicate_sales_in_batch", ref.DUPLICATE_SALES_IN_BATCH_SQL),
    ("cross_batch_duplicates", ref.CROSS_BATCH_DUPLICATES_SQL),
    ("resale_quality_report", ref.RESALE_QUALITY_REPORT_SQL),
    ("resale_quarantine", ref.RESALE_QUARANTINE_SQL),
    ("rates_quarantine", ref.RATES_QUARANTINE_SQL),
    ("rate_batch_overlaps", ref.RATE_BATCH_OVERLAPS_SQL),
    ("rate_revisions", ref.RATE_REVISIONS_SQL),
    ("newest_raw_batch", ref.NEWEST_RAW_BATCH_SQL),
    ("load_watermark", ref.LOAD_WATERMARK_SQL),
    ("feed_lake_reconciliation", ref.FEED_LAKE_RECONCILIATION_SQL),
    ("rate_day_lineage", ref.RATE_DAY_LINEAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_raw_zone_matches_sql(spark, sf_dir, duck, name, sql):
    df = getattr(raw_zone, name)(spark, sf_dir)
    d = diff(df, duck, sql)
    assert d is None, d
