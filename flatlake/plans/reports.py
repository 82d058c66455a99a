"""Report jobs over the curated tables, with their standard parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flatlake.operators import analytics, market, rates, valuation
from flatlake.plans.tables import rates_current, resale_table
from flatlake.sources.tables import Lake


def price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of the resale table: sales, priced sales, mean and exact median price."""
    return analytics.price_trend(resale_table(spark, source_dir))


def price_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, mean and exact median price by region and maturity for months 2020-01 to 2024-12."""
    return analytics.price_breakdown(resale_table(spark, source_dir), ("region", "maturity"),
                                     "2020-01", "2024-12")


def price_per_sqm_by_town_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median price per square metre by town and year."""
    return analytics.price_per_sqm_by_town_year(resale_table(spark, source_dir))


def rolling_median_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month exact median price per town, for every month the town has sales."""
    return analytics.rolling_median_price(resale_table(spark, source_dir), 12)


def yoy_price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median price per town, flat type and year against the same group's previous year."""
    return analytics.yoy_price_change(resale_table(spark, source_dir))


def top_sales_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales ranked in the top three prices of their month, ties included."""
    return analytics.top_sales_per_month(resale_table(spark, source_dir), 3)


def flat_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each flat type among sales per region and year."""
    return analytics.flat_type_mix(resale_table(spark, source_dir))


def storey_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median price per square metre of each storey band against its town, for sales from 2000 on.
    """
    return analytics.storey_premium(resale_table(spark, source_dir), "2000-01")


def lease_decay_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median price per square metre by whole years of remaining lease, for sales from 2015 on."""
    return analytics.lease_decay_curve(resale_table(spark, source_dir), "2015-01")


def town_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed towns ranked by median price within each month (ties share a rank)."""
    towns = Lake(spark, source_dir).town_classes
    return analytics.town_rank_by_month(resale_table(spark, source_dir), towns)


def address_sales_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per address: number of sales, first and last month, lowest and highest valid price."""
    return analytics.address_sales_history(resale_table(spark, source_dir))


def busiest_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 addresses with the most sales, ties at the cut included."""
    history = analytics.address_sales_history(resale_table(spark, source_dir))
    return analytics.busiest_addresses(history, 20)


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose price per square metre is beyond three times (or a third of) its town-year
    median.
    """
    return analytics.price_outliers(resale_table(spark, source_dir), 3.0)


def rates_current_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current rate row per day: the latest publication wins over preliminary, overlapping and
    revised copies.
    """
    return rates_current(spark, source_dir)


def rate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: days, mean, minimum and maximum overnight rate, and the month-end compounded
    rates.
    """
    return rates.rate_trend(rates_current(spark, source_dir))


def rate_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which the overnight rate moved by at least a quarter point from the previous
    published day.
    """
    return rates.rate_moves(rates_current(spark, source_dir), 0.25)


def rate_day_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekdays without a published rate between the first and last published day, with their run
    length.
    """
    return rates.rate_day_gaps(rates_current(spark, source_dir))


def price_vs_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales and median price beside the monthly mean rate and month-end 3-month rate."""
    trend = analytics.price_trend(resale_table(spark, source_dir))
    return rates.price_vs_rate(trend, rates.rate_trend(rates_current(spark, source_dir)))


def rate_asof_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each sales month: the latest published rate on or before the month's last day."""
    months = analytics.price_trend(resale_table(spark, source_dir)).select("month")
    return rates.rate_asof_join(months, rates_current(spark, source_dir))


def price_rate_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region: Pearson correlation of monthly median price and monthly mean overnight rate."""
    by_month = rates.rate_trend(rates_current(spark, source_dir))
    return rates.price_rate_correlation(resale_table(spark, source_dir), by_month)


def flat_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every known address: what it would sell for now, by the nearest sales of 2026."""
    return valuation.flat_valuation(resale_table(spark, source_dir), dt.date(2026, 1, 1), dt.date(2026, 12, 1))


def home_loan_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """For the median flat of each month and type: what a 25-year loan has cost so far, month by month."""
    trend = rates.rate_trend(rates_current(spark, source_dir))
    return valuation.home_loan_costs(resale_table(spark, source_dir), trend, dt.date(2026, 12, 1))


def price_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and year: how much of the price change came from dearer flats and how much from the mix sold."""
    return market.price_change_drivers(resale_table(spark, source_dir))


def homes_within_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and town: the sales that a loan of 1,000 to 4,000 a month over 25 years would have paid for."""
    trend = rates.rate_trend(rates_current(spark, source_dir))
    return market.homes_within_budget(resale_table(spark, source_dir), trend, (1000, 2000, 3000, 4000))
