"""Jobs that read the raw zone, its batches and the feed as captured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatlake.operators import audit, incremental, rebuild
from flatlake.plans.tables import LAKE_AS_OF
from flatlake.schemas import RATES_PAGE_SIZE, RESALE_PAGE_SIZE
from flatlake.sources import feed, feed_fields, manifest
from flatlake.sources.tables import Lake


def raw_file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed raw object with its dataset, batch folder, period range, commit flag and
    whether it is a data file.
    """
    return manifest.raw_file_manifest(Lake(spark, source_dir).raw_files)


def classify_towns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw town value (NULL included) with its maturity, region, whether it is listed, and
    its row count.
    """
    lake = Lake(spark, source_dir)
    return audit.classify_towns(lake.resale_records, lake.town_classes)


def town_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw town spelling with its normalized form (case and spacing) and the listed town it
    matches, if any.
    """
    lake = Lake(spark, source_dir)
    return audit.town_normalization(lake.resale_records, lake.town_classes)


def parse_remaining_lease(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each remaining-lease text with its row count and its length in months (NULL when it is not
    a lease).
    """
    return audit.parse_remaining_lease(Lake(spark, source_dir).resale_records)


def storey_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each storey-range text with its row count and its lowest floor, highest floor and band
    width.
    """
    return audit.storey_bounds(Lake(spark, source_dir).resale_records)


def batch_range_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per resale batch: the month range in its name against the months its records actually hold.
    """
    lake = Lake(spark, source_dir)
    return audit.batch_range_audit(lake.resale_records, lake.raw_files)


def month_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month in any resale batch range: how many batches cover it, which one wins, and whether
    it is committed.
    """
    return audit.month_coverage(Lake(spark, source_dir).raw_files)


def raw_vs_loaded_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per resale batch: raw records against rows loaded into the table, with the reason for each
    record not loaded (run date 2027-01-10).
    """
    lake = Lake(spark, source_dir)
    return audit.raw_vs_loaded_counts(lake.resale_records, lake.raw_files,
                                      lake.town_classes, LAKE_AS_OF)


def duplicate_sales_in_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identical raw resale records occurring more than once within one batch, with their copy
    count.
    """
    lake = Lake(spark, source_dir)
    return audit.duplicate_sales_in_batch(lake.resale_records, lake.raw_files)


def cross_batch_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw resale records landed in two or more batches, with the sorted batch names."""
    lake = Lake(spark, source_dir)
    return audit.cross_batch_duplicates(lake.resale_records, lake.raw_files)


def resale_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per resale batch: records failing each validation rule (each rule counted on its own) and
    clean records.
    """
    lake = Lake(spark, source_dir)
    return audit.resale_quality_report(lake.resale_records, lake.raw_files, lake.town_classes)


def resale_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw resale records that fail validation, each with the first rule it breaks."""
    lake = Lake(spark, source_dir)
    return audit.resale_quarantine(lake.resale_records, lake.town_classes)


def rates_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rate rows that rate curation drops as incomplete or cannot date."""
    return audit.rates_quarantine(Lake(spark, source_dir).rate_records)


def rate_batch_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days present in two or more rate batches, with row counts and how many distinct curated
    values they carry.
    """
    lake = Lake(spark, source_dir)
    return audit.rate_batch_overlaps(lake.rate_records, lake.raw_files)


def rate_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of the rate data files whose overnight rate was published with more than one value."""
    from flatlake.operators.rates import rate_revisions as revisions

    lake = Lake(spark, source_dir)
    return revisions(audit.curated_rate_files(lake.rate_records, lake.raw_files))


def curate_resale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw resale record typed and classified: month as a date, maturity and region, 32-bit
    numerics.
    """
    from flatlake.operators.curate import curate_resale as curate

    lake = Lake(spark, source_dir)
    return curate(lake.resale_records, lake.town_classes)


def curate_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rate records cleaned: extra columns dropped, incomplete rows dropped, duplicates
    removed, day typed.
    """
    from flatlake.operators.curate import curate_rates as curate

    return curate(Lake(spark, source_dir).rate_records)


def resale_table_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated resale table rebuilt from every landed batch (newest batch wins each month; run
    date 2027-01-10).
    """
    lake = Lake(spark, source_dir)
    return rebuild.resale_table_rows(lake.resale_records, lake.raw_files, lake.town_classes,
                                     LAKE_AS_OF)


def rates_table_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated rates table rebuilt from every landed rate batch, each curated row once."""
    lake = Lake(spark, source_dir)
    return rebuild.rates_table_rows(lake.rate_records, lake.raw_files)


def newest_raw_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset: the raw batch whose data file was updated last, with its update time and
    commit flag.
    """
    return incremental.newest_raw_batch(Lake(spark, source_dir).raw_files)


# The date the watermark and freshness reports are evaluated at.
PROBE_AS_OF = "2022-01-15"


def load_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset: the latest period loaded by a committed batch, counting files updated before
    2022-01-15.
    """
    return incremental.load_watermark(Lake(spark, source_dir).raw_files, PROBE_AS_OF)


def feed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of every parseable captured API page, with the page's declared total and its
    position.
    """
    return feed.feed_records(Lake(spark, source_dir).feed_pages)


def feed_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field and JSON type that the captured API pages hold, and since when."""
    return feed_fields.feed_schema_drift(Lake(spark, source_dir).feed_pages)


def resale_feed_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed resale records of the latest successful page of each request (probes and failed pages
    left out).
    """
    return feed.resale_feed_extract(Lake(spark, source_dir).feed_pages)


def rates_feed_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed raw rate records of the latest successful page of each request."""
    return feed.rates_feed_extract(Lake(spark, source_dir).feed_pages)


def page_plan_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed request: pages and records expected from the declared total against those
    received.
    """
    return feed.page_plan_check(Lake(spark, source_dir).feed_pages,
                                {"resale": RESALE_PAGE_SIZE, "rates": RATES_PAGE_SIZE})


def feed_page_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed requests with a failed page: attempts, failures, first failure and whether a retry
    recovered.
    """
    return feed.feed_page_errors(Lake(spark, source_dir).feed_pages)


def latest_source_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset: the latest valid period the feed offered in pages requested before 2022-01-15.
    """
    return feed.latest_source_period(Lake(spark, source_dir).feed_pages, PROBE_AS_OF)


def monthly_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly resale gate at 2022-01-15: calendar months from the watermark to the source's
    latest month.
    """
    lake = Lake(spark, source_dir)
    return incremental.monthly_freshness(lake.feed_pages, lake.raw_files, PROBE_AS_OF)


def daily_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily rate gate: calendar days from the watermark to the source's latest day."""
    lake = Lake(spark, source_dir)
    return incremental.daily_freshness(lake.feed_pages, lake.raw_files)


def pending_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resale months still to fetch at 2022-01-15: after the watermark, up to the latest source
    month, before the open month.
    """
    lake = Lake(spark, source_dir)
    return incremental.pending_months(lake.feed_pages, lake.raw_files, PROBE_AS_OF)


def ordered_rates_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positions 200-299 of the rate feed records in ascending day order, as the paged reader
    requests them.
    """
    return feed.ordered_rates_extract(Lake(spark, source_dir).feed_pages, 200, 100)


def feed_lake_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: records the feed serves, records landed in raw batches and rows the resale table
    holds.
    """
    lake = Lake(spark, source_dir)
    files = manifest.data_files(lake.raw_files, "resale").select("file_id")
    landed = lake.resale_records.join(files, "file_id", "left_semi")
    table = rebuild.resale_table_rows(lake.resale_records, lake.raw_files, lake.town_classes,
                                      LAKE_AS_OF)
    return audit.feed_lake_reconciliation(feed.resale_feed_extract(lake.feed_pages), landed,
                                          table)


def rate_day_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of the current rate table: the winning file and batch, competing copies and
    distinct values.
    """
    lake = Lake(spark, source_dir)
    return rebuild.rate_day_lineage(lake.rate_records, lake.raw_files)
