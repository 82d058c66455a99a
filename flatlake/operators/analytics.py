"""Price reports over the curated resale table.

Every function takes the curated resale table (``RESALE_COLUMNS``) and returns
a small report. A valid price is a ``resale_price`` that is not NULL, not NaN
and > 0, widened to double; price per square metre also needs a floor area that
is not NULL, not NaN and > 0. Medians are exact.

Scale notes: every report is a grouped aggregate that combines map-side; joins
only ever attach per-group results (one row per group) to rows; top-k reports use ``rank() <= k``, which Spark plans with a
map-side group limit so only candidate rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlake.functions.numeric import positive, valid_price
from flatlake.functions.stats import exact_median, median_from_counts
from flatlake.functions.text import lease_months

def _price() -> Column:
    return valid_price(F.col("resale_price"))


def _psm() -> Column:
    area = F.col("floor_area_sqm").cast("double")
    return F.when(positive(F.col("resale_price")) & positive(area),
                  F.col("resale_price").cast("double") / area)


def price_trend(resale: DataFrame) -> DataFrame:
    """Per month: sales, priced sales, mean and exact median valid price."""
    return resale.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count(_price()).alias("n_priced"),
        F.avg(_price()).alias("mean_price"),
        exact_median(_price()).alias("median_price"),
    )


def price_breakdown(resale: DataFrame, dims: list[str] | tuple = ("region", "maturity"),
                    first_month: str = "2020-01", last_month: str = "2024-12") -> DataFrame:
    """Sales, mean and median price by ``dims`` within a month range.

    The month filter is on the partition column of the stored table, so it
    prunes partitions when the table is read from storage.
    """
    lo = F.to_date(F.lit(first_month + "-01"))
    hi = F.to_date(F.lit(last_month + "-01"))
    return (
        resale.where((F.col("month") >= lo) & (F.col("month") <= hi))
        .groupBy(*dims)
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.avg(_price()).alias("mean_price"),
            exact_median(_price()).alias("median_price"),
        )
    )


def price_per_sqm_by_town_year(resale: DataFrame) -> DataFrame:
    """Median price per square metre by town (as stored) and year."""
    return (
        resale.select("town", F.year("month").alias("year"), _psm().alias("psm"))
        .where(F.col("psm").isNotNull())
        .groupBy("town", "year")
        .agg(F.count(F.lit(1)).alias("n"), exact_median(F.col("psm")).alias("median_psm"))
    )


def rolling_median_price(resale: DataFrame, months: int = 12) -> DataFrame:
    """Trailing ``months``-month exact median price per town and sales month.

    Prices are first reduced to a histogram ``(town, month, price, count)``;
    each histogram row is fanned out to the ``months`` windows it belongs to,
    and the median is taken from the summed counts. Nothing ever holds a town's
    rows in one place.
    """
    towns = resale.where(F.col("town").isNotNull())
    sales_months = towns.select("town", "month").distinct()
    hist = (
        towns.select("town", "month", _price().alias("price"))
        .where(F.col("price").isNotNull())
        .groupBy("town", "month", "price")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    fanned = hist.select(
        "town", "price", "c",
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("k"),
        F.col("month").alias("src"),
    ).select("town", "price", "c", F.add_months("src", F.col("k")).alias("month"))
    windows = fanned.groupBy("town", "month").agg(
        F.sum("c").alias("n_window"),
        median_from_counts(F.col("price"), F.col("c")).alias("median_12m"),
    )
    return sales_months.join(windows, ["town", "month"], "left").select(
        "town", "month",
        F.coalesce(F.col("n_window"), F.lit(0)).cast("long").alias("n_window"),
        "median_12m",
    )


def yoy_price_change(resale: DataFrame) -> DataFrame:
    """Median price per (town, flat type, year) against the previous year."""
    med = (
        resale.select("town", "flat_type", F.year("month").alias("year"), _price().alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("town", "flat_type", "year")
        .agg(exact_median(F.col("p")).alias("median_price"))
    )
    prev = med.select(
        F.col("town").alias("pt"), F.col("flat_type").alias("pf"),
        (F.col("year") + 1).alias("py"), F.col("median_price").alias("prev_median"),
    )
    cond = (
        med["town"].eqNullSafe(prev["pt"])
        & med["flat_type"].eqNullSafe(prev["pf"])
        & (med["year"] == prev["py"])
    )
    return med.join(prev, cond, "left").select(
        "town", "flat_type", F.col("year").cast("int").alias("year"), "median_price",
        "prev_median",
        ((F.col("median_price") / F.col("prev_median") - 1) * 100).alias("pct_change"),
    )


def top_sales_per_month(resale: DataFrame, k: int = 3) -> DataFrame:
    """Sales whose price ranks in the top ``k`` of their month, ties included."""
    w = Window.partitionBy("month").orderBy(F.col("price").desc())
    return (
        resale.select("month", "town", "flat_type", "block", "street_name",
                      "floor_area_sqm", _price().alias("price"))
        .where(F.col("price").isNotNull())
        .withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "town", "flat_type",
                "block", "street_name", "floor_area_sqm", "price")
    )


def flat_type_mix(resale: DataFrame) -> DataFrame:
    """Share of each flat type (as stored) among sales per region and year."""
    counts = (
        resale.groupBy("region", F.year("month").alias("year"), "flat_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("region", "year")
    return counts.select(
        "region", F.col("year").cast("int").alias("year"), "flat_type", "n",
        (F.col("n") / F.sum("n").over(w)).alias("share"),
    )


def storey_premium(resale: DataFrame, first_month: str = "2000-01") -> DataFrame:
    """Median price per square metre of each storey band against its town."""
    rows = (
        resale.where(F.col("month") >= F.to_date(F.lit(first_month + "-01")))
        .where(F.col("town").isNotNull() & F.col("storey_range").isNotNull())
        .select("town", "storey_range", _psm().alias("psm"))
        .where(F.col("psm").isNotNull())
    )
    band = rows.groupBy("town", "storey_range").agg(
        F.count(F.lit(1)).alias("n"), exact_median(F.col("psm")).alias("median_psm")
    )
    town = rows.groupBy("town").agg(exact_median(F.col("psm")).alias("town_median_psm"))
    return band.join(town, "town").select(
        "town", "storey_range", "n", "median_psm", "town_median_psm",
        (F.col("median_psm") / F.col("town_median_psm")).alias("ratio"),
    )


def lease_decay_curve(resale: DataFrame, first_month: str = "2015-01") -> DataFrame:
    """Median price per square metre by whole years of remaining lease."""
    lm = lease_months(F.col("remaining_lease"))
    return (
        resale.where(F.col("month") >= F.to_date(F.lit(first_month + "-01")))
        .select((lm / 12).cast("int").alias("years_left"), _psm().alias("psm"), lm.alias("lm"))
        .where(F.col("psm").isNotNull() & F.col("lm").isNotNull())
        .groupBy("years_left")
        .agg(F.count(F.lit(1)).alias("n"), exact_median(F.col("psm")).alias("median_psm"))
    )


def town_rank_by_month(resale: DataFrame, town_classes: DataFrame) -> DataFrame:
    """Listed towns ranked by median price within each month (ties share)."""
    med = (
        resale.join(town_classes.select("town"), "town", "left_semi")
        .select("month", "town", _price().alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("month", "town")
        .agg(F.count(F.lit(1)).alias("n"), exact_median(F.col("p")).alias("median_price"))
    )
    w = Window.partitionBy("month").orderBy(F.col("median_price").desc())
    return med.select("month", "town", "n", "median_price",
                      F.rank().over(w).cast("int").alias("rank"))


ADDRESS = ["town", "block", "street_name"]


def address_sales_history(resale: DataFrame) -> DataFrame:
    """Per address: sales, first and last month, price range."""
    rows = resale.where(
        F.col("town").isNotNull() & F.col("block").isNotNull() & F.col("street_name").isNotNull()
    )
    return rows.groupBy(*ADDRESS).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min(_price()).alias("min_price"),
        F.max(_price()).alias("max_price"),
    )


def busiest_addresses(history: DataFrame, k: int = 20) -> DataFrame:
    """Addresses with the most sales; ties at the ``k``-th place all included.

    ``rank`` over the whole history would gather it in one task; instead the
    distinct sale counts (a handful of values) are ranked, the cut is found
    there, and the addresses at or above it are kept.
    """
    freq = history.groupBy("n_sales").agg(F.count(F.lit(1)).alias("n_addr"))
    w = Window.orderBy(F.col("n_sales").desc())
    ranked = freq.select(
        "n_sales",
        (F.coalesce(F.sum("n_addr").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         + 1).alias("rank"),
    ).where(F.col("rank") <= k)
    return history.join(ranked, "n_sales").select(
        *ADDRESS, "n_sales", F.col("rank").cast("int").alias("rank")
    )


def price_outliers(resale: DataFrame, factor: float = 3.0) -> DataFrame:
    """Sales whose price per square metre is beyond ``factor`` x its town-year median."""
    rows = resale.select(
        "town", "month", "flat_type", "block", "street_name", "resale_price",
        "floor_area_sqm", F.year("month").alias("year"), _psm().alias("psm"),
    ).where(F.col("psm").isNotNull())
    ref = rows.groupBy("town", "year").agg(exact_median(F.col("psm")).alias("ref"))
    ref = ref.select(F.col("town").alias("rt"), F.col("year").alias("ry"), "ref")
    cond = rows["town"].eqNullSafe(ref["rt"]) & rows["year"].eqNullSafe(ref["ry"])
    return (
        rows.join(ref, cond)
        .where((F.col("psm") < F.col("ref") / factor) | (F.col("psm") > F.col("ref") * factor))
        .select("town", "month", "flat_type", "block", "street_name", "resale_price",
                "floor_area_sqm", "psm", "ref")
    )
