"""The dashboard's own table: monthly prices by area and flat type beside the benchmark rate.

Figures are computed once for each version of a month. After a load, only the months
it replaced are computed again; a month that became empty has no version with rows, so
its figures drop out. Rates are kept by month and updated where they changed.

    <root>/figures/refresh=<id>/   figures of the months of one refresh
    <root>/figures_log/            versions of months that have figures, appended last
    <root>/benchmark_rates/        benchmark rate by month; the newest entry counts
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.functions.numeric import valid_price
from flatlake.functions.stats import median_from_counts
from flatlake.operators import rates
from flatlake.plans.loads import load_landed_batches
from flatlake.plans.tables import LAKE_AS_OF, rates_current
from flatlake.session import scratch_dir
from flatlake.sinks.lake import table_exists
from flatlake.sinks.versions import MonthVersions
from flatlake.sources.tables import Lake

VERSION = ["load", "run", "month"]
FIGURES = ("load string, run long, month date, area_level string, area string, by_type boolean, flat_type string, "
           "n_sales long, mean_price double, median_price double, refresh string")
FIGURES_LOG = "refresh string, load string, run long, month date"
BENCHMARK_RATES = "month date, comp_3m double, entered long"


def price_figures(resale: DataFrame, keys: list[str]) -> DataFrame:
    """Sales, mean and exact median price for each value of ``keys``, at six levels.

    The levels are all areas, regions and towns, each with flat types together and apart.
    Sales are counted by price first, and only these counts are added up to the levels.
    """
    groups = ["region", "town", "flat_type"]
    prices = resale.groupBy(*keys, *groups, valid_price(F.col("resale_price")).alias("price")).agg(F.count("*").alias("n"))
    levels = [[*area, *flat] for area in ([], ["region"], ["town"]) for flat in ([], ["flat_type"])]
    priced = F.when(F.col("price").isNotNull(), F.col("n"))
    figures = prices.groupingSets([[F.col(c) for c in [*keys, *level]] for level in levels], *keys, *groups).agg(
        *[F.grouping(c).alias(f"all_{c}") for c in groups],
        F.sum("n").alias("n_sales"),
        (F.sum(F.col("price") * F.col("n")) / F.sum(priced)).alias("mean_price"),
        median_from_counts(F.col("price"), F.col("n")).alias("median_price"),
    )
    level = F.when(F.col("all_town") == 0, "town").when(F.col("all_region") == 0, "region").otherwise("all")
    return figures.select(
        *keys, level.alias("area_level"), F.coalesce("town", "region").alias("area"),
        (F.col("all_flat_type") == 0).alias("by_type"), "flat_type", "n_sales", "mean_price", "median_price")


class Dashboard:
    """The dashboard table below ``root``, fed by a versioned resale table."""

    def __init__(self, versions: MonthVersions, root: str):
        self.spark = versions.spark
        self.versions = versions
        self.root = root

    def _stored(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if table_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def _benchmark_rates(self) -> DataFrame:
        return self._stored("benchmark_rates", BENCHMARK_RATES).groupBy("month").agg(
            F.max_by("comp_3m", "entered").alias("comp_3m"))

    def refresh_prices(self) -> int:
        """Compute the figures of months that were replaced since the last refresh; returns their number."""
        done = self._stored("figures_log", FIGURES_LOG)
        months = self.versions.current().where("rows_after > 0").select(*VERSION).join(done, VERSION, "left_anti")
        refresh = uuid.uuid4().hex
        staging = f"{self.root}/_staging/months-{refresh}"
        months.write.parquet(staging)
        months = self.spark.read.schema(months.schema).parquet(staging)
        n = months.count()
        if n:
            figures = price_figures(self.versions.read(months), VERSION)
            figures.write.parquet(f"{self.root}/figures/refresh={refresh}")
            months.select(F.lit(refresh).alias("refresh"), *VERSION).coalesce(1).write.mode("append").parquet(
                f"{self.root}/figures_log")
        return n

    def refresh_rates(self, trend: DataFrame) -> None:
        """Enter the month-end ``comp_3m`` of ``trend`` for the months in which it changed."""
        stored = self._benchmark_rates().select("month", F.col("comp_3m").alias("stored"), F.lit(True).alias("known"))
        changed = trend.select("month", "comp_3m").join(stored, "month", "left").where(
            "known IS NULL OR NOT (comp_3m <=> stored)")
        changed.select("month", "comp_3m", F.lit(time.time_ns()).alias("entered")).coalesce(1).write.mode("append").parquet(
            f"{self.root}/benchmark_rates")

    def read(self) -> DataFrame:
        """The dashboard table as it stands now."""
        current = self.versions.current().where("rows_after > 0").select(*VERSION, "batch")
        current = current.join(self._stored("figures_log", FIGURES_LOG), VERSION)
        return (self._stored("figures", FIGURES).join(current, ["refresh", *VERSION])
                .join(self._benchmark_rates(), "month", "left")
                .select("month", "area_level", "area", "by_type", "flat_type", "n_sales", "mean_price", "median_price",
                        "comp_3m", "batch"))


def dashboard_refresh(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                      as_of: str = LAKE_AS_OF) -> DataFrame:
    """Load what has landed since the last run and bring the dashboard's table up to date."""
    lake, root = Lake(spark, source_dir), lake_root or scratch_dir(spark, "dashboard")
    versions = MonthVersions(spark, f"{root}/resale")
    load_landed_batches(versions, lake.resale_records, lake.raw_files, lake.town_classes, as_of)
    board = Dashboard(versions, f"{root}/dashboard")
    board.refresh_prices()
    board.refresh_rates(rates.rate_trend(rates_current(spark, source_dir)))
    return board.read()
