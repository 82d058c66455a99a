"""Loads that audit a batch before readers see it.

New batches are staged outside the table and their records checked. Batches that pass
replace their months; the others are held back, so their months keep the rows of the
newest batch that passed. The bad records of held batches go to a side table.

    <root>/resale/_staging/audited/     checked records of the new batches
    <root>/resale/held/batch=<batch>/   bad records of held batches, with the rule that they break
    <root>/resale/audits/               one row per audited batch, appended last
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.functions.quality import first_failure, rule_failures
from flatlake.operators.curate import curate_resale
from flatlake.operators.lookup import with_town_class
from flatlake.plans.tables import LAKE_AS_OF
from flatlake.schemas import RESALE_RAW_COLUMNS
from flatlake.session import scratch_dir
from flatlake.sinks.lake import LakeLayout, table_exists
from flatlake.sinks.versions import MonthVersions
from flatlake.sources.manifest import batches, data_files
from flatlake.sources.tables import Lake

AUDIT_SCHEMA = "batch string, batch_time timestamp, n_records long, n_bad long, published boolean"
# A batch with a greater share of bad records is held.
MOST_BAD = 0.05


def load_audited_batches(layout: LakeLayout, records: DataFrame, raw_files: DataFrame, town_classes: DataFrame, as_of: str,
                         most_bad: float = MOST_BAD) -> DataFrame:
    """Audit and load all landed resale batches that have not been audited; return the newest audit of every batch.

    ``n_live`` counts the rows that the table now holds from the batch. A batch without
    records is held. A batch whose files were written again is audited again. A stopped
    run can be repeated: what it did already is not done twice.
    """
    spark = records.sparkSession
    root = layout.dataset("resale")
    audits, versions = f"{root}/audits", MonthVersions(spark, root)

    def audited() -> DataFrame:
        return spark.read.schema(AUDIT_SCHEMA).parquet(audits) if table_exists(spark, audits) else spark.createDataFrame([], AUDIT_SCHEMA)

    files = data_files(raw_files, "resale")
    new = batches(files).join(audited(), ["batch", "batch_time"], "left_anti")
    landed = records.join(files.select("file_id", "batch"), "file_id").join(new.select("batch"), "batch", "left_semi")
    reason = first_failure(rule_failures(F.col("listed")))
    staging = layout.staging("resale", "audited")
    checked = with_town_class(landed, town_classes).select("batch", "file_id", *RESALE_RAW_COLUMNS, reason.alias("reason"))
    checked.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(checked.schema).parquet(staging)

    counts = staged.groupBy("batch").agg(F.count("*").alias("n_records"), F.count("reason").alias("n_bad"))
    found = new.join(counts, "batch", "left").fillna(0, ["n_records", "n_bad"])
    found = found.withColumn("published", (F.col("n_records") > 0) & (F.col("n_bad") <= most_bad * F.col("n_records")))
    versions.load(found.where("published"), curate_resale(staged, town_classes, keep=["batch"]), as_of)
    held = staged.where("reason IS NOT NULL").join(found.where("NOT published").select("batch"), "batch", "left_semi")
    held.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{root}/held")
    done = found.select("batch", "batch_time", "n_records", "n_bad", "published")
    if not done.isEmpty():
        done.coalesce(1).write.mode("append").parquet(audits)

    live = versions.current().groupBy("batch").agg(F.sum("rows_after").alias("n_live"))
    newest = audited().groupBy("batch").agg(F.max_by(F.struct("n_records", "n_bad", "published"), "batch_time").alias("a"))
    return newest.join(live, "batch", "left").select("batch", "a.*", F.coalesce("n_live", F.lit(0)).alias("n_live"))


def audited_resale_load(spark: SparkSession, source_dir: str, lake_root: str | None = None, as_of: str = LAKE_AS_OF) -> DataFrame:
    """Load the landed resale batches with at most 5 % of bad records; return every batch's audit."""
    lake = Lake(spark, source_dir)
    layout = LakeLayout(lake_root or scratch_dir(spark, "audited-load"))
    return load_audited_batches(layout, lake.resale_records, lake.raw_files, lake.town_classes, as_of)
