"""What flats are worth now, and what the loans for them have cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlake.functions.numeric import positive, valid_price
from flatlake.functions.stats import exact_median
from flatlake.functions.text import normalize_town
from flatlake.operators.medians import group_medians

ADDRESS = ["town", "street_name", "block", "flat_type"]
# From the nearest comparable sales to the farthest.
LEVELS = {"block": ADDRESS, "street": ["town", "street_name", "flat_type"], "town": ["town", "flat_type"]}


def flat_valuation(resale: DataFrame, first_month: dt.date, last_month: dt.date, enough: int = 3) -> DataFrame:
    """Estimate the price of every address that ever sold, from recent sales near it.

    Price per square metre is the median of the recent sales of the flat type in the
    same block, or with fewer than ``enough`` of them in the street, or else in the town;
    ``basis`` names the one used. Flats differ in size, so it is multiplied by the address's median area.
    """
    sales = resale.where(positive(F.col("resale_price")) & positive(F.col("floor_area_sqm"))).dropna(subset=ADDRESS)
    sales = sales.select(
        normalize_town(F.col("town")).alias("town"), *ADDRESS[1:], F.col("floor_area_sqm").cast("double").alias("area"),
        (F.col("resale_price").cast("double") / F.col("floor_area_sqm").cast("double")).alias("rate"),
        F.col("month").between(F.lit(first_month), F.lit(last_month)).alias("recent"))
    out = sales.groupBy(*ADDRESS).agg(exact_median(F.col("area")).alias("area"))
    # The sales of the recent months only, read several times for each level.
    recent = sales.where("recent").select(*ADDRESS, "rate").persist()
    for level, keys in LEVELS.items():
        rates = group_medians(recent, keys, F.col("rate")).where(F.col("n") >= enough)
        out = out.join(rates.select(*keys, F.struct(F.lit(level).alias("basis"), "n", "median").alias(f"by_{level}")), keys, "left")
    best = F.coalesce(*[f"by_{level}" for level in LEVELS])
    return out.select(*ADDRESS, "area", best["basis"].alias("basis"), best["n"].alias("n_sales"),
                      (best["median"] * F.col("area")).alias("value"))


# A month's step in the life of a loan: interest on the balance, then the instalment that
# would repay the rest in equal parts at this month's rate.
LOAN_STEP = """
(loan, month) -> named_struct(
  'left', loan.left - 1,
  'rows', concat(loan.rows, array(named_struct(
    'month', month.month, 'rate', month.rate,
    'instalment', {instalment},
    'balance', loan.balance + loan.balance * month.rate / 1200 - {instalment},
    'interest_paid', loan.interest + loan.balance * month.rate / 1200))),
  'balance', loan.balance + loan.balance * month.rate / 1200 - {instalment},
  'interest', loan.interest + loan.balance * month.rate / 1200)
""".format(instalment="""(CASE WHEN month.rate = 0 THEN loan.balance / loan.left
    ELSE loan.balance * month.rate / 1200 / (1 - power(1 + month.rate / 1200, -loan.left)) END)""")


def home_loan_costs(resale: DataFrame, rate_trend: DataFrame, last_month: dt.date, instalments: int = 300) -> DataFrame:
    """Follow a loan for the median flat of each month and type, at the 3-month compounded rate of each month since.

    Months without a rate take the latest one before; purchases before the first rate are
    left out. One row per purchase month, flat type and instalment up to ``last_month``.
    """
    known = rate_trend.where("comp_3m IS NOT NULL").select("month", "comp_3m")
    months = known.agg(F.min("month").alias("first")).where(F.col("first") <= F.lit(last_month)).select(
        F.explode(F.sequence("first", F.lit(last_month), F.expr("interval 1 month"))).alias("month"))
    # The calendar has one row per month, so that one task can hold it.
    calendar = Window.orderBy("month")
    rates = months.join(known, "month", "left").select("month", F.last("comp_3m", ignorenulls=True).over(calendar).alias("rate"))
    ahead = F.collect_list(F.struct("month", "rate")).over(calendar.rowsBetween(1, instalments))
    rates = rates.select("month", ahead.alias("ahead"))
    loans = resale.where("flat_type IS NOT NULL").groupBy("month", "flat_type").agg(
        exact_median(valid_price(F.col("resale_price"))).alias("price")).where("price IS NOT NULL")
    row = "month date, rate double, instalment double, balance double, interest_paid double"
    start = (f"named_struct('left', {instalments}, 'rows', from_json('[]', 'array<struct<{row}>>'), "
             "'balance', price, 'interest', CAST(0 AS double))")
    steps = loans.join(rates, "month").select(
        F.col("month").alias("purchase_month"), "flat_type",
        F.explode(F.expr(f"aggregate(ahead, {start}, {LOAN_STEP}, loan -> loan.rows)")).alias("r"))
    return steps.select("purchase_month", "flat_type", "r.*")
