"""Loading jobs: first load, monthly and daily increments, rebuilds, recovery,
curated batch folders, landing of fetched pages, and the scheduled run.

Every job writes into a lake root (``LakeLayout``); by default a fresh folder
under the cluster's shared checkpoint folder. Each returns the rows it loaded,
read back from what it wrote. Only scalars (watermarks, batch ranges, counts)
come back to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlake.functions.periods import (
    STRICT_MONTH, as_timestamp, month_start, month_text, parse_day, parse_month,
)
from flatlake.operators import rebuild
from flatlake.operators.curate import complete_rates, curate_resale, type_rates
from flatlake.operators.filters import exclude_open_month, filter_date_range, filter_months
from flatlake.operators.incremental import load_watermark
from flatlake.schemas import (
    RATE_KEPT_COLUMNS, RATE_RAW_SCHEMA, RESALE_COLUMNS, RESALE_RAW_COLUMNS, RESALE_RAW_SCHEMA, RESALE_SCHEMA,
)
from flatlake.session import scratch_dir
from flatlake.sinks.lake import (
    LakeLayout, append_commits, batch_name, commit_record, land_raw, read_commits,
    read_month_table, table_exists, with_folder_key, write_folders, write_month_table,
)
from flatlake.sinks.versions import MonthVersions
from flatlake.sources import feed
from flatlake.sources.manifest import batches, data_files
from flatlake.sources.rawzone import read_split_documents
from flatlake.sources.snapshot import csv_snapshot_scan as scan_snapshot
from flatlake.sources.tables import Lake

LAKE_AS_OF = "2027-01-10"
INCREMENT_AS_OF = "2022-02-01"
RATES_AS_OF = "2026-06-01"


def _layout(spark: SparkSession, lake_root: str | None, name: str) -> LakeLayout:
    return LakeLayout(lake_root or scratch_dir(spark, name))


def _month_range(df: DataFrame) -> tuple[str | None, str | None, int]:
    r = df.agg(F.min(month_text(F.col("month"))), F.max(month_text(F.col("month"))),
               F.count(F.lit(1))).first()
    return r[0], r[1], r[2]


def _empty_resale(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RESALE_SCHEMA)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("batch", T.StringType())] + schema.fields)


def csv_snapshot_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed raw resale rows parsed from the CSV snapshot lines, with snapshot id and line number.
    """
    return scan_snapshot(Lake(spark, source_dir).snapshot_lines)


def resale_first_load(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                      as_of: str = LAKE_AS_OF) -> DataFrame:
    """Backfill the resale table from the bulk CSV snapshot, without the open month.

    Records with a NULL month are quarantined; the rest before the open month
    are landed as one raw batch, written month-partitioned and committed.
    """
    lake = Lake(spark, source_dir)
    layout = _layout(spark, lake_root, "resale-first-load")
    raw = scan_snapshot(lake.snapshot_lines).select(*RESALE_RAW_COLUMNS)
    staged = raw.select(*RESALE_RAW_COLUMNS, F.struct(*RESALE_RAW_COLUMNS).alias("_raw"))
    curated = curate_resale(staged, lake.town_classes, keep=["_raw"])
    loadable = exclude_open_month(curated.where(F.col("month").isNotNull()), "month", as_of)
    quarantine = curated.where(F.col("month").isNull()).select("_raw.*").withColumn(
        "reason", F.lit("null_month"))
    quarantine.write.mode("overwrite").parquet(layout.quarantine("resale"))
    lo, hi, n = _month_range(loadable)
    if n == 0:
        return _empty_resale(spark)
    batch = batch_name(lo, hi)
    raw_path = layout.raw_batch("resale", batch)
    land_raw(loadable.select("_raw.*"), raw_path)
    landed = spark.read.schema(RESALE_RAW_SCHEMA).json(raw_path)
    write_month_table(curate_resale(landed, lake.town_classes), layout.table("resale"), whole=True)
    append_commits(spark, layout.commits("resale"), "resale", commit_record(spark, batch, lo, hi, n))
    return read_month_table(spark, layout.table("resale"))


def rebuild_resale(spark: SparkSession, layout: LakeLayout, records: DataFrame, raw_files: DataFrame,
                   town_classes: DataFrame, as_of: str) -> DataFrame:
    """Write the resale table from landed ``records`` (newest batch wins a month),
    quarantine what is not loaded, then commit the loaded batches."""
    classified = rebuild.classify_resale_records(records, raw_files, town_classes, as_of, keep_raw=True)
    staging = layout.staging("resale", "classified")
    classified.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    loaded = staged.where(F.col("reason").isNull())
    write_month_table(loaded, layout.table("resale"), whole=True)
    (staged.where(F.col("reason").isNotNull())
     .select("file_id", "batch", F.col("_raw_month").alias("raw_month"), *RESALE_COLUMNS[1:],
             "reason")
     .write.mode("overwrite").parquet(layout.quarantine("resale")))
    done = loaded.groupBy("batch", "lo", "hi").agg(F.count(F.lit(1)).alias("rows"))
    append_commits(spark, layout.commits("resale"), "resale", done)
    return read_month_table(spark, layout.table("resale"))


def resale_lake_rebuild(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                        as_of: str = LAKE_AS_OF) -> DataFrame:
    """The resale table, written from every landed batch."""
    lake = Lake(spark, source_dir)
    return rebuild_resale(spark, _layout(spark, lake_root, "resale-rebuild"), lake.resale_records, lake.raw_files,
                          lake.town_classes, as_of)


def rebuild_rates(spark: SparkSession, layout: LakeLayout, records: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Write the rates table from landed ``records``, each curated row once; commit their batches."""
    rows = rebuild.rate_data_rows(records, raw_files)
    complete = complete_rates(rows).withColumn("_raw_day", F.col("end_of_day"))
    typed = type_rates(complete, keep=["batch", "_raw_day"])
    staging = layout.staging("rates", "typed")
    typed.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    table = staged.where(F.col("end_of_day").isNotNull()).select(*RATE_KEPT_COLUMNS).distinct()
    table.write.mode("overwrite").parquet(layout.table("rates"))
    (staged.where(F.col("end_of_day").isNull())
     .select("batch", F.col("_raw_day").alias("end_of_day"), *RATE_KEPT_COLUMNS[1:])
     .withColumn("reason", F.lit("bad_day"))
     .write.mode("overwrite").parquet(layout.quarantine("rates")))
    b = batches(data_files(raw_files, "rates")).select("batch", "lo", "hi")
    counts = staged.groupBy("batch").agg(F.count(F.lit(1)).alias("rows"))
    done = b.join(counts, "batch", "left").fillna(0, ["rows"])
    append_commits(spark, layout.commits("rates"), "rates", done)
    return spark.read.parquet(layout.table("rates")).select(*RATE_KEPT_COLUMNS)


def rates_lake_rebuild(spark: SparkSession, source_dir: str, lake_root: str | None = None
                       ) -> DataFrame:
    """The rates table, written from every landed rate batch."""
    lake = Lake(spark, source_dir)
    return rebuild_rates(spark, _layout(spark, lake_root, "rates-rebuild"), lake.rate_records, lake.raw_files)


def import_split_lake(spark: SparkSession, raw_zone: str, raw_files: DataFrame, town_classes: DataFrame,
                      layout: LakeLayout, as_of: str) -> DataFrame:
    """Build both curated tables from a raw zone of split-layout JSON documents.

    ``raw_zone`` holds ``<dataset>/raw/<batch>/<document>``, and ``raw_files`` lists its
    objects. Values get the declared types, whatever a document holds. The rules
    are those of the rebuilds; returns the resale table.
    """
    names = raw_files.select("file_id", "dataset", F.substring_index("path", "/", -2).alias("name"))

    def records(dataset: str, schema: T.StructType) -> DataFrame:
        rows = read_split_documents(spark, f"{raw_zone}/{dataset}/raw", schema)
        rows = rows.withColumn("name", F.substring_index("path", "/", -2)).drop("path")
        return rows.join(names.where(F.col("dataset") == dataset).drop("dataset"), "name").drop("name")

    rebuild_rates(spark, layout, records("rates", RATE_RAW_SCHEMA), raw_files)
    return rebuild_resale(spark, layout, records("resale", RESALE_RAW_SCHEMA), raw_files, town_classes, as_of)


def load_landed_batches(versions: MonthVersions, records: DataFrame, raw_files: DataFrame, town_classes: DataFrame,
                        as_of: str) -> None:
    """Load every landed resale batch that the month log does not have, one run each."""
    files = data_files(raw_files, "resale")
    rows = curate_resale(records.join(files.select("file_id", "batch"), "file_id"), town_classes, keep=["batch"])
    versions.load(batches(files), rows, as_of)


def resale_month_replacements(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                              as_of: str = LAKE_AS_OF) -> DataFrame:
    """Load all landed batches one by one; return which months each run replaced, and their rows before and after."""
    lake = Lake(spark, source_dir)
    versions = MonthVersions(spark, _layout(spark, lake_root, "month-replacements").dataset("resale"))
    load_landed_batches(versions, lake.resale_records, lake.raw_files, lake.town_classes, as_of)
    return versions.log().select(F.col("run").cast("int").alias("run"), "batch", "month", "rows_before", "rows_after")


def pending_resale_months(raw_files: DataFrame, as_of: str) -> DataFrame:
    """Months before the open month whose newest batch is not fully committed."""
    w = rebuild.month_winners(batches(data_files(raw_files, "resale")), as_of)
    return w.where(~F.col("winning_committed")).select("month", "batch", "lo", "hi")


def resale_load_recovery(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                         as_of: str = LAKE_AS_OF) -> DataFrame:
    """Reload only the months whose winning batch was never fully committed."""
    lake = Lake(spark, source_dir)
    layout = _layout(spark, lake_root, "resale-recovery")
    loaded = read_commits(spark, layout.commits("resale")).select("batch").distinct()
    # Written once: the commit log it depends on changes below.
    pending = _staged(pending_resale_months(lake.raw_files, as_of).join(loaded, "batch", "left_anti"),
                      layout.staging("resale", "pending"))
    rows = rebuild.resale_table_rows(lake.resale_records, lake.raw_files, lake.town_classes, as_of)
    redo = filter_months(rows, "month", pending.select("month"))
    write_month_table(redo, layout.table("resale"))
    done = pending.select("batch", "lo", "hi", F.lit(0).alias("rows")).distinct()
    append_commits(spark, layout.commits("resale"), "resale", done)
    return filter_months(read_month_table(spark, layout.table("resale")), "month",
                         pending.select("month")).select(*RESALE_COLUMNS)


def curated_batch_write(spark: SparkSession, source_dir: str, lake_root: str | None = None
                        ) -> DataFrame:
    """Write every landed resale batch, curated, to ``transformed/<lo>_<hi>``."""
    lake = Lake(spark, source_dir)
    layout = _layout(spark, lake_root, "curated-batches")
    files = data_files(lake.raw_files, "resale").select("file_id", "batch")
    rows = lake.resale_records.join(files, "file_id")
    curated = curate_resale(rows, lake.town_classes, keep=["batch"])
    written = write_folders(curated, "batch", lambda b: layout.curated_batch("resale", b),
                            "parquet", layout.staging("resale", "curated"))
    if not written:
        return spark.createDataFrame([], _with_batch(RESALE_SCHEMA))
    back = spark.read.parquet(*[layout.curated_batch("resale", b) for b in written])
    return with_folder_key(back, written, "batch").select("batch", *RESALE_COLUMNS)


def resale_feed_land(spark: SparkSession, source_dir: str, lake_root: str | None = None
                     ) -> DataFrame:
    """Land the records of each fetch session (one ``filters`` value) as a raw
    batch named by the session's least and greatest month.

    Requests without a filter form one session; a session without any month is
    landed as ``undated``.
    """
    lake = Lake(spark, source_dir)
    layout = _layout(spark, lake_root, "resale-feed-land")
    rows = feed.resale_feed_rows(lake.feed_pages).withColumn(
        "filters", F.get_json_object("params", "$.filters"))
    rng = rows.groupBy(F.col("filters").alias("session")).agg(
        F.coalesce(F.concat(F.min("month"), F.lit("_"), F.max("month")), F.lit("undated")).alias("batch"))
    named = rows.join(rng, F.col("filters").eqNullSafe(F.col("session")))
    written = write_folders(named.select("batch", *RESALE_RAW_COLUMNS), "batch",
                            lambda b: layout.raw_batch("resale", b), "json",
                            layout.staging("resale", "landed"))
    if not written:
        return spark.createDataFrame([], _with_batch(RESALE_RAW_SCHEMA))
    back = spark.read.schema(RESALE_RAW_SCHEMA).json(
        [layout.raw_batch("resale", b) for b in written])
    return with_folder_key(back, written, "batch").select("batch", *RESALE_RAW_COLUMNS)


def _staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back, so the steps that
    follow (gate, range, landing) do not parse the feed pages again and a lost
    executor does not force a re-fetch."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _watermark(raw_files: DataFrame, commits: DataFrame, dataset: str, as_of) -> str | None:
    listed = load_watermark(raw_files, as_of).where(F.col("dataset") == dataset).select("watermark")
    own = commits.where(F.col("dataset") == dataset).select(F.col("hi").alias("watermark"))
    return listed.unionByName(own).agg(F.max("watermark")).first()[0]


def resale_monthly_load(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                        as_of: str = INCREMENT_AS_OF, report: dict | None = None) -> DataFrame:
    """Fetch months after the committed watermark and before the open month,
    land them as one raw batch, replace those months in the table, commit."""
    lake = Lake(spark, source_dir)
    layout = _layout(spark, lake_root, "resale-monthly")
    commits = read_commits(spark, layout.commits("resale"))
    mark = _watermark(lake.raw_files, commits, "resale", as_of)
    source = feed.resale_feed_extract(lake.feed_pages)
    latest = source.where(F.col("month").rlike(STRICT_MONTH)).agg(F.max("month")).first()[0]
    info = {"watermark_before": mark, "has_new": latest is not None and (mark is None or latest > mark),
            "rows_loaded": 0, "watermark_after": mark}
    if report is not None:
        report.update(info)
    if not info["has_new"]:
        return _empty_resale(spark)
    open_month = month_start(as_of)
    m = parse_month(F.col("month"))
    cond = m.isNotNull() & (m < F.lit(open_month))
    if mark is not None:
        cond = cond & (m > F.to_date(F.lit(mark + "-01")))
    delta = _staged(source.where(cond), layout.staging("resale", "fetched"))
    lo, hi, n = _month_range(delta.select(m.alias("month")))
    if n == 0:
        return _empty_resale(spark)
    batch = batch_name(lo, hi)
    raw_path = layout.raw_batch("resale", batch)
    land_raw(delta.select(*RESALE_RAW_COLUMNS), raw_path)
    landed = spark.read.schema(RESALE_RAW_SCHEMA).json(raw_path)
    write_month_table(curate_resale(landed, lake.town_classes), layout.table("resale"))
    append_commits(spark, layout.commits("resale"), "resale", commit_record(spark, batch, lo, hi, n))
    if report is not None:
        report.update(rows_loaded=n, watermark_after=hi)
    lo_d, hi_d = F.to_date(F.lit(lo + "-01")), F.to_date(F.lit(hi + "-01"))
    return read_month_table(spark, layout.table("resale")).where(
        (F.col("month") >= lo_d) & (F.col("month") <= hi_d))


def _committed_rate_rows(lake: Lake, as_of) -> DataFrame:
    files = data_files(lake.raw_files, "rates").where(
        F.col("committed") & (F.col("modified") < F.lit(as_timestamp(as_of)).cast("timestamp")))
    rows = lake.rate_records.select("file_id", *RATE_KEPT_COLUMNS).join(
        files.select("file_id"), "file_id", "left_semi")
    return type_rates(complete_rates(rows)).where(F.col("end_of_day").isNotNull()).distinct()


def rates_daily_load(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                     as_of: str = RATES_AS_OF, report: dict | None = None) -> DataFrame:
    """Fetch days from the committed watermark on, land them, append only rows
    the table does not hold yet, then commit."""
    lake = Lake(spark, source_dir)
    layout = _layout(spark, lake_root, "rates-daily")
    table_path = layout.table("rates")
    commits = read_commits(spark, layout.commits("rates"))
    if not table_exists(spark, table_path):
        # The table state the increment starts from: committed batches before as_of.
        _committed_rate_rows(lake, as_of).write.mode("overwrite").parquet(table_path)
    mark = _watermark(lake.raw_files, commits, "rates", as_of)
    source = feed.rates_feed_extract(lake.feed_pages)
    day = parse_day(F.col("end_of_day"))
    latest = source.select(day.alias("d")).agg(F.max("d")).first()[0]
    info = {"watermark_before": mark,
            "has_new": latest is not None and (mark is None or str(latest) > mark),
            "rows_loaded": 0, "watermark_after": mark}
    if report is not None:
        report.update(info)
    if not info["has_new"]:
        return spark.createDataFrame([], "end_of_day date, sora float, sora_index float, "
                                         "comp_1m_sora float, comp_3m_sora float, comp_6m_sora float")
    since = dt.date.fromisoformat(mark) if mark is not None else None
    fetched = _staged(filter_date_range(source.withColumn("_day", day), "_day", since, latest).drop("_day"),
                      layout.staging("rates", "fetched"))
    typed = type_rates(complete_rates(fetched.select(*RATE_KEPT_COLUMNS)).distinct())
    stored = spark.read.parquet(table_path)
    delta = typed.distinct().join(stored, RATE_KEPT_COLUMNS, "left_anti")
    staging = layout.staging("rates", "delta")
    delta.write.mode("overwrite").parquet(staging)
    delta = spark.read.parquet(staging)
    newest, n = delta.agg(F.max("end_of_day"), F.count(F.lit(1))).first()
    lo, hi = (str(d) for d in fetched.agg(F.min(day), F.max(day)).first())
    batch = batch_name(lo, hi)
    if n == 0:
        stored_to = stored.agg(F.max("end_of_day")).first()[0]
        if stored_to is not None and (mark is None or str(stored_to) > mark):
            # An earlier run stored these rows but stopped before its commit.
            n = typed.join(stored, RATE_KEPT_COLUMNS, "left_semi").count()
            append_commits(spark, layout.commits("rates"), "rates", commit_record(spark, batch, lo, str(stored_to), n))
        return delta
    land_raw(fetched, layout.raw_batch("rates", batch))
    delta.write.mode("append").parquet(table_path)
    append_commits(spark, layout.commits("rates"), "rates", commit_record(spark, batch, lo, hi, n))
    if report is not None:
        report.update(rows_loaded=n, watermark_after=str(newest))
    return delta


def lake_run(spark: SparkSession, source_dir: str, lake_root: str | None = None,
             as_of: str = INCREMENT_AS_OF) -> DataFrame:
    """One scheduled run: gate and load resale, then rates; report each.

    Each dataset has its own gate, writes and commit records. When one load
    fails the other still runs and commits; the failure is raised at the end.
    """
    layout = _layout(spark, lake_root, "lake-run")
    reports, failures = [], []
    for dataset, job in (("resale", resale_monthly_load), ("rates", rates_daily_load)):
        info: dict = {}
        try:
            job(spark, source_dir, layout.root, as_of=as_of, report=info)
        except Exception as e:
            failures.append(e)
        reports.append((dataset, info.get("watermark_before"), info.get("has_new"),
                        int(info.get("rows_loaded") or 0), info.get("watermark_after")))
    if failures:
        raise ExceptionGroup("loads failed", failures)
    return spark.createDataFrame(
        reports, "dataset string, watermark_before string, has_new boolean, "
                 "rows_loaded bigint, watermark_after string")
