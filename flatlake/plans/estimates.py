"""Approximate reports, sampling and learned models over the resale table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.llm.store import stored
from flatlake.operators import approx, forecast, rebuild
from flatlake.plans.tables import LAKE_AS_OF, resale_table
from flatlake.session import scratch_dir
from flatlake.sources.tables import Lake

# Seed of the audit sample drawn by the scheduled report.
AUDIT_SEED = 42


def approx_median_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per town and month: exact count and approximate median price (rank error at most n/10 000).
    """
    return approx.approx_median_price(resale_table(spark, source_dir))


def approx_price_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and year: exact count and nine approximate price deciles."""
    return approx.approx_price_deciles(resale_table(spark, source_dir))


def approx_distinct_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per town: approximate number of distinct addresses sold (HyperLogLog++, 1% relative
    deviation).
    """
    return approx.approx_distinct_addresses(resale_table(spark, source_dir))


def heavy_hitter_streets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per town: streets holding at least 2% of the town's sales, with their counts."""
    return approx.heavy_hitter_streets(resale_table(spark, source_dir), 0.02)


def audit_sample(spark: SparkSession, source_dir: str, seed: int = AUDIT_SEED,
                 k: int = 20) -> DataFrame:
    """Per month: up to ``k`` sales drawn uniformly without replacement, the same for the same
    ``seed``.
    """
    lake = Lake(spark, source_dir)
    key, pos = approx.sample_key(seed)
    records = lake.resale_records.select("*", key.alias("_key"), pos.alias("_pos"))
    rows = rebuild.resale_table_rows(records, lake.raw_files, lake.town_classes, LAKE_AS_OF,
                                     carry=["_key", "_pos"])
    return approx.audit_sample(rows, k)


def _models():
    from flatlake.operators import models
    return models


def price_model(spark: SparkSession, source_dir: str, model_dir: str | None = None
                ) -> DataFrame:
    """Train on sales up to 2024-12, save the model, and report its median
    absolute percentage error on each month of 2025-2026 (never seen)."""
    models = _models()
    rows = models.eligible(resale_table(spark, source_dir))
    train, test = models.split_by_month(rows, dt.date(2024, 12, 1), dt.date(2025, 1, 1),
                                        dt.date(2026, 12, 1))
    model = models.fit_price_model(train)
    model.write().overwrite().save(model_dir or scratch_dir(spark, "price-model"))
    return models.holdout_error(model, test)


def price_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every sale by how far its price is from a model of all sales."""
    models = _models()
    table = stored(resale_table(spark, source_dir), "sales")
    model = models.fit_price_model(models.eligible(table))
    return models.anomaly_scores(model, table)


def town_price_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Towns grouped by k-means on their price level and growth relative to all towns."""
    return _models().town_price_clusters(resale_table(spark, source_dir), k=4)


def repeat_sales_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price index per town (first month = 100) from repeat sales of the same kind of
    flat.
    """
    return _models().repeat_sales_index(resale_table(spark, source_dir))


def compounded_rate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published 1, 3 and 6-month compounded rates against values recomputed from the daily
    series.
    """
    from flatlake.operators.rates import compounded_rate_check as check
    from flatlake.plans.tables import rates_current

    return check(rates_current(spark, source_dir))


def forecast_region_prices(resale: DataFrame, models: str) -> DataFrame:
    """Forecasts of 2026, learned from the months before it, and of 2027, learned from all, beside what was paid.

    The models are saved below the new folder ``models``, one table for each year.
    """
    spark = resale.sparkSession
    monthly = forecast.monthly_prices(resale)
    years = []
    for year in (2026, 2027):
        path = f"{models}/{year}"
        forecast.fit_price_models(monthly, dt.date(year - 1, 12, 1)).write.parquet(path)
        years.append(forecast.forecast_prices(spark.read.parquet(path), dt.date(year, 1, 1), dt.date(year, 12, 1)))
    known = spark.read.parquet(f"{models}/2026").select("region")
    rows = years[0].unionByName(years[1].join(known, "region", "left_semi")).join(monthly, ["region", "month"], "left")
    return rows.select("region", "month", "forecast", F.coalesce("n_sales", F.lit(0)).alias("n_sales"), "actual",
                       (F.abs(F.col("forecast") - F.col("actual")) / F.col("actual")).alias("error"))


def price_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's expected median price for the coming year, and how last year's forecast turned out."""
    return forecast_region_prices(resale_table(spark, source_dir), scratch_dir(spark, "price-forecast"))
