"""Price forecasts by region: an exponentially smoothed level and trend of the monthly median.

A region's model is three numbers: the smoothed logarithm of its price, its monthly
growth, and the month they stand for. They follow from one pass over the region's months,
of which the calendar has a few hundred. A month with few sales moves them less.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.functions.numeric import valid_price
from flatlake.functions.stats import exact_median

# How far a month with many sales pulls the level and the trend towards itself.
LEVEL_WEIGHT = 0.5
TREND_WEIGHT = 0.05
# Sales at which a month has half of that weight.
HALF_WEIGHT_SALES = 10
# What is left of the growth after each month ahead.
DAMPING = 0.95

MONTH_STEP = f"""
(m, x) -> CASE WHEN m.month IS NULL THEN named_struct('month', x.month, 'level', x.price, 'trend', CAST(0 AS double))
ELSE named_struct(
  'month', x.month,
  'level', m.level + m.trend * (x.month - m.month)
           + {LEVEL_WEIGHT}D * x.n / (x.n + {HALF_WEIGHT_SALES}) * (x.price - m.level - m.trend * (x.month - m.month)),
  'trend', m.trend + {TREND_WEIGHT}D * x.n / (x.n + {HALF_WEIGHT_SALES})
           * ((x.price - m.level) / (x.month - m.month) - m.trend)) END
"""


def _number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def monthly_prices(resale: DataFrame) -> DataFrame:
    """Valid prices and their exact median for each region and month."""
    price = valid_price(F.col("resale_price"))
    return resale.groupBy("region", "month").agg(F.count(price).alias("n_sales"), exact_median(price).alias("actual")).where("n_sales > 0")


def fit_price_models(monthly: DataFrame, last_month: dt.date) -> DataFrame:
    """One model for each region, from its months up to ``last_month``: ``region, month, level, trend``."""
    point = F.struct(_number(F.col("month")).alias("month"), F.log("actual").alias("price"), F.col("n_sales").alias("n"))
    series = monthly.where(F.col("month") <= F.lit(last_month)).groupBy("region").agg(F.sort_array(F.collect_list(point)).alias("points"))
    start = "named_struct('month', CAST(NULL AS int), 'level', CAST(0 AS double), 'trend', CAST(0 AS double))"
    return series.select("region", F.expr(f"aggregate(points, {start}, {MONTH_STEP})").alias("m")).select("region", "m.*")


def forecast_prices(models: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """The expected median price of each region for every month from ``first_month`` to ``last_month``."""
    months = F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month")))
    rows = models.withColumnRenamed("month", "learned_to").withColumn("month", months)
    ahead = _number(F.col("month")) - F.col("learned_to")
    growth = F.col("trend") * DAMPING * (1 - F.pow(F.lit(DAMPING), ahead)) / (1 - DAMPING)
    return rows.select("region", "month", F.exp(F.col("level") + growth).alias("forecast"))
