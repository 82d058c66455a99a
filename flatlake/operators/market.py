"""What drives prices, and what buyers can afford.

Both reports first aggregate the sales by group, which combines where the rows lie;
everything after that works on one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlake.functions.numeric import positive, valid_price
from flatlake.functions.stats import exact_median


def price_change_drivers(resale: DataFrame) -> DataFrame:
    """Split each year's change of the mean logarithm of the price into prices and mix.

    ``price_effect`` is what groups of a town and flat type changed by themselves, each
    weighted with the mean of its shares of the two years' sales; ``mix_effect`` is the
    rest: other towns and flat types were sold. One row for each region, and ``all``,
    and each year with sales in that year and the one before.
    """
    price = valid_price(F.col("resale_price"))
    groups = (
        resale.select("region", "town", "flat_type", F.year("month").alias("sold"), F.ln(price).alias("log"))
        .where("log IS NOT NULL").groupBy("region", "town", "flat_type", "sold")
        .agg(F.count("*").alias("n"), F.sum("log").alias("log")))
    # A group's sales count for their own year and, as the past, for the next one.
    sides = groups.withColumn("area", F.explode(F.array(F.lit("all"), "region"))).withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
    now, past = F.col("back") == 0, F.col("back") == 1
    pairs = sides.groupBy("area", (F.col("sold") + F.col("back")).alias("year"), "town", "flat_type").agg(
        F.sum(F.when(now, F.col("n"))).alias("n"), F.sum(F.when(now, F.col("log"))).alias("log"),
        F.sum(F.when(past, F.col("n"))).alias("n_past"), F.sum(F.when(past, F.col("log"))).alias("log_past"))
    own = F.coalesce(F.col("log") / F.col("n") - F.col("log_past") / F.col("n_past"), F.lit(0.0))
    years = pairs.groupBy("area", "year").agg(
        F.sum("n").alias("n_sales"), (F.sum("log") / F.sum("n") - F.sum("log_past") / F.sum("n_past")).alias("change"),
        ((F.sum(F.col("n") * own) / F.sum("n") + F.sum(F.col("n_past") * own) / F.sum("n_past")) / 2).alias("price_effect"))
    return years.where("change IS NOT NULL").withColumn("mix_effect", F.col("change") - F.col("price_effect"))


def homes_within_budget(resale: DataFrame, rate_trend: DataFrame, budgets: Sequence[int], instalments: int = 300) -> DataFrame:
    """For each month, town and monthly budget: the sales that a loan over the full price would have paid for.

    The loan follows the 3-month compounded rate of the month, or the latest one before;
    months before the first rate are left out. ``median_area`` is the exact median floor
    area of the sales within the budget.
    """
    sales = resale.select("month", "town", valid_price(F.col("resale_price")).alias("price"), F.col("floor_area_sqm").cast("double").alias("area"))
    sales = sales.where("price IS NOT NULL")
    known = rate_trend.where("comp_3m IS NOT NULL").select("month", "comp_3m")
    # One row per month, so that one task can hold the calendar.
    latest = F.last("comp_3m", ignorenulls=True).over(Window.orderBy("month"))
    rates = resale.select("month").distinct().join(known, "month", "full").select("month", latest.alias("rate")).where("rate IS NOT NULL")
    i = F.col("rate") / 1200
    paid = F.when(i == 0, F.lit(float(instalments))).otherwise((1 - F.pow(1 + i, F.lit(-instalments))) / F.nullif(i, F.lit(0.0)))
    rates = rates.withColumn("per_unit", paid)

    def within(budget: int):
        fits = F.col("price") <= budget * F.col("per_unit")
        return F.struct(
            F.lit(budget).cast("int").alias("budget"), (budget * F.first("per_unit")).alias("max_price"),
            F.count_if(fits).alias("n_within"), exact_median(F.when(fits & positive(F.col("area")), F.col("area"))).alias("median_area"))

    towns = sales.join(rates, "month").groupBy("month", "town", "rate").agg(
        F.count("*").alias("n_sales"), F.array(*[within(b) for b in budgets]).alias("budgets"))
    return towns.select("month", "town", "rate", "n_sales", F.explode("budgets").alias("b")).select(
        "month", "town", "b.budget", "rate", "b.max_price", "n_sales", "b.n_within", "b.median_area")
