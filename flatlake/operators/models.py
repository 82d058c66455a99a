"""Learned models over the resale table, with Spark ML.

The price model is a linear model of log price on one-hot town, flat type and
flat model, log floor area, lease start year, storey, and a piecewise-linear
time trend (hinge terms at fixed knots, so the latest slope extrapolates into
months the model has not seen). It is fitted by least squares twice; the
second time, rows far from the first fit (such as prices keyed 1000 times too
large) weigh less. Each fit aggregates the normal equations on the
executors in one pass; no rows leave them.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.functions.numeric import positive, valid_price
from flatlake.functions.stats import exact_median
from flatlake.functions.text import normalize_town, storey_high, storey_low
from flatlake.llm.store import stored

# The per-town solver runs in Python workers; ship it by value so workers need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Knots of the time trend, as months since 1990-01.
TREND_KNOTS = [m * 12 for m in (5, 10, 15, 20, 25, 30, 32)]
CATEGORIES = ["town", "flat_type", "model_key"]
NUMBERS = ["log_area", "lease_year", "log_storey", "t"] + [f"t_{k}" for k in TREND_KNOTS]


def month_index(month: Column) -> Column:
    return (F.year(month) - 1990) * 12 + F.month(month) - 1


def eligible_condition() -> Column:
    return (valid_price(F.col("resale_price")).isNotNull() & F.col("town").isNotNull()
            & F.col("flat_type").isNotNull() & positive(F.col("floor_area_sqm"))
            & F.col("month").isNotNull())


def eligible(resale: DataFrame) -> DataFrame:
    """Rows a price model can learn from or be evaluated on."""
    return resale.where(eligible_condition())


def features(rows: DataFrame) -> DataFrame:
    """Model inputs: categorical keys and numeric terms, plus ``label``."""
    t = month_index(F.col("month")).cast("double")
    lo, hi = storey_low(F.col("storey_range")), storey_high(F.col("storey_range"))
    storey = F.coalesce((lo + hi) / 2.0, F.lit(6.0)).cast("double")
    lease = F.col("lease_commence_date").cast("double")
    lease = F.when(lease.between(1900, 2030), lease).otherwise(F.lit(1990.0))
    cols = [
        F.upper(F.coalesce(F.col("flat_model"), F.lit("?"))).alias("model_key"),
        F.log(F.col("floor_area_sqm").cast("double")).alias("log_area"),
        (lease - 1990.0).alias("lease_year"),
        F.log1p(storey).alias("log_storey"),
        t.alias("t"),
        *[F.greatest(t - k, F.lit(0.0)).alias(f"t_{k}") for k in TREND_KNOTS],
        F.log(valid_price(F.col("resale_price"))).alias("label"),
    ]
    return rows.select("*", *cols)


def feature_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep")
           for c in CATEGORIES]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES],
                        outputCols=[f"{c}_v" for c in CATEGORIES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORIES] + NUMBERS,
                          outputCol="features")
    return Pipeline(stages=[*idx, enc, vec])


def regression() -> LinearRegression:
    # Solves the normal equations; with too many features for them, it iterates.
    return LinearRegression(featuresCol="features", labelCol="label", regParam=1e-6,
                            solver="auto")


# Distance from the first fit, in log units, at which a training row has half
# of its weight in the second fit.
HALF_WEIGHT_DISTANCE = 0.25


def fit_price_model(train: DataFrame) -> PipelineModel:
    """Fit the model robustly in two least-squares passes.

    The categorical encoders are fitted once. Each regression solves the normal
    equations from one aggregated pass (weighted least squares over a few
    hundred features); the second trains on all rows too, but weighs them less the
    further they are from the first fit, so prices keyed 1000 times too large
    hardly bend the model. The assembled rows are persisted (memory, spilling to
    disk) while fitting; a lost executor recomputes its part from lineage.
    """
    from pyspark import StorageLevel

    rows = features(train).select(*CATEGORIES, *NUMBERS, "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prep = feature_pipeline().fit(rows)
        assembled = prep.transform(rows).select("features", "label").persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            first = regression().fit(assembled)
            distance = (F.col("label") - F.col("prediction")) / HALF_WEIGHT_DISTANCE
            weighted = first.transform(assembled).select(
                "features", "label", (1 / (1 + distance * distance)).alias("weight"))
            second = regression().setWeightCol("weight").fit(weighted)
        finally:
            assembled.unpersist()
    finally:
        rows.unpersist()
    return PipelineModel(stages=[*prep.stages, second])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_price``."""
    out = model.transform(features(rows))
    return out.withColumn("predicted_price", F.exp("prediction"))


def holdout_error(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Per test month: rows and median absolute percentage error."""
    p = predict(model, test)
    price = valid_price(F.col("resale_price"))
    ape = F.abs(F.col("predicted_price") - price) / price
    return p.groupBy("month").agg(F.count(F.lit(1)).alias("n_test"),
                                  exact_median(ape).alias("median_ape"))


def split_by_month(rows: DataFrame, last_train: dt.date, first_test: dt.date,
                   last_test: dt.date) -> tuple[DataFrame, DataFrame]:
    train = rows.where(F.col("month") <= F.lit(last_train))
    test = rows.where((F.col("month") >= F.lit(first_test)) & (F.col("month") <= F.lit(last_test)))
    return train, test


def anomaly_scores(model: PipelineModel, resale: DataFrame) -> DataFrame:
    """Every sale with its model price and a robust z-score of the log residual.

    The centre and spread are the median and the median absolute deviation of
    the residuals (two scalars from ``percentile_approx``, merged map-side).
    Sales the model cannot price (no valid price, town, type or area) keep a
    NULL score. The predictions are written once, as both scalars and the
    scores need them.
    """
    ok = eligible_condition()
    keep = ["month", "town", "flat_type", "block", "street_name", "storey_range",
            "floor_area_sqm", "flat_model", "resale_price"]
    scored = stored(predict(model, resale.where(ok)).select(
        *keep, "predicted_price", (F.col("label") - F.col("prediction")).alias("residual")), "predictions")
    centre = scored.agg(F.percentile_approx("residual", 0.5, 10_000)).first()[0]
    mad = scored.agg(F.percentile_approx(F.abs(F.col("residual") - F.lit(centre)), 0.5,
                                         10_000)).first()[0]
    spread = 1.4826 * mad if mad else None
    scored_rows = scored.select(
        *keep, "predicted_price", "residual",
        ((F.col("residual") - F.lit(centre)) / F.lit(spread)).alias("score"))
    unscored = resale.where(~F.coalesce(ok, F.lit(False))).select(
        *keep, *[F.lit(None).cast("double").alias(c)
                 for c in ("predicted_price", "residual", "score")])
    return scored_rows.unionByName(unscored)


def town_price_clusters(resale: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster towns by their price level and trend relative to all towns.

    Per town and year: the exact median price per square metre, relative (log
    ratio) to the median of all towns that year. A town's vector is its
    relative level per year (missing years take the town's mean level), its
    mean level and its yearly growth; towns are grouped with k-means.

    K-means reads its input many times, so the sales are reduced to one stored row
    per town before it starts.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    area = F.col("floor_area_sqm").cast("double")
    psm = F.when(positive(F.col("resale_price")) & positive(area),
                 F.col("resale_price").cast("double") / area)
    rows = (resale.where(F.col("town").isNotNull())
            .select(normalize_town(F.col("town")).alias("town"), F.year("month").alias("year"), psm.alias("psm"))
            .where(F.col("psm").isNotNull()))
    rows = stored(rows, "square-metre-prices")
    town_year = rows.groupBy("town", "year").agg(exact_median(F.col("psm")).alias("m"))
    all_year = rows.groupBy("year").agg(exact_median(F.col("psm")).alias("m_all"))
    rel = stored(town_year.join(all_year, "year").select(
        "town", "year", F.log(F.col("m") / F.col("m_all")).alias("rel"), F.log("m").alias("lm")), "town-levels")
    years = sorted(r["year"] for r in rel.select("year").distinct().collect())
    per_town = rel.groupBy("town").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "rel"))).alias("by_year"),
        F.avg("rel").alias("level"),
        F.regr_slope("lm", "year").alias("trend"),
        F.count(F.lit(1)).cast("int").alias("n_years"),
    )
    level_per_year = [F.coalesce(F.col("by_year")[y], F.col("level")) for y in years]
    vec = stored(per_town.select(
        "town", "level", F.coalesce("trend", F.lit(0.0)).alias("trend"), "n_years",
        array_to_vector(F.array(*level_per_year, F.col("level"),
                                F.coalesce(F.col("trend"), F.lit(0.0)) * 10)).alias("features")), "town-vectors")
    n = vec.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    return model.transform(vec).select(
        "town", F.col("cluster").cast("int").alias("cluster"), "n_years",
        F.col("level").alias("relative_level"), F.col("trend").alias("yearly_growth"))


FLAT_KEY = ["town", "block", "street_name", "flat_type"]


def repeat_sale_pairs(resale: DataFrame) -> DataFrame:
    """Consecutive sales of the same kind of flat (same block, street and flat
    type) in different months, with the log ratio of price per square metre,
    so a larger or smaller unit of the same block does not read as a price
    change."""
    from pyspark.sql import Window

    cond = valid_price(F.col("resale_price")).isNotNull() & positive(F.col("floor_area_sqm"))
    for c in FLAT_KEY:
        cond = cond & F.col(c).isNotNull()
    ratio = F.log(F.col("resale_price").cast("double") / F.col("floor_area_sqm").cast("double"))
    # All sales of a flat meet in one task, whose one sort serves both windows. A hash
    # table of flats and months would grow with the part of a file that a task reads.
    sales = resale.where(cond).select(*FLAT_KEY, "month", ratio.alias("ratio")).repartition(*FLAT_KEY)
    means = sales.withColumn("lp", F.avg("ratio").over(Window.partitionBy(*FLAT_KEY, "month")))
    w = Window.partitionBy(*FLAT_KEY).orderBy("month")
    # The first sale of a month follows one of the flat's previous month.
    return (means.select("town", "month", "lp",
                         F.lag("month").over(w).alias("prev_month"),
                         F.lag("lp").over(w).alias("prev_lp"))
            .where(F.col("prev_month") < F.col("month"))
            .select("town", month_index(F.col("prev_month")).alias("t1"),
                    month_index(F.col("month")).alias("t2"),
                    (F.col("lp") - F.col("prev_lp")).alias("y")))


def _solve_index(pdf):
    """Bailey-Muth-Nourse index of one town from its normal equations."""
    import numpy as np
    import pandas as pd

    town = pdf["town"].iloc[0]
    months = sorted(set(pdf["a"]).union(set(pdf["b"])))
    pos = {m: i for i, m in enumerate(months)}
    n = len(months)
    xtx = np.zeros((n, n))
    xty = np.zeros(n)
    pairs = np.zeros(n)
    for a, b, v, kind in zip(pdf["a"], pdf["b"], pdf["v"], pdf["kind"]):
        if kind == "xtx":
            xtx[pos[a], pos[b]] += v
        elif kind == "xty":
            xty[pos[a]] += v
        else:
            pairs[pos[a]] += v
    # The first month is the base (index 100). Months that no chain of sale
    # pairs links to it have no index.
    linked = np.arange(n) == 0
    while (more := linked | (xtx[linked] != 0).any(axis=0)).sum() > linked.sum():
        linked = more
    keep = np.flatnonzero(linked)[1:]
    beta = np.where(linked, 0.0, np.nan)
    if len(keep):
        beta[keep] = np.linalg.solve(xtx[np.ix_(keep, keep)], xty[keep])
    return pd.DataFrame({
        "town": town,
        "t": months,
        "index": 100.0 * np.exp(beta),
        "n_pairs": pairs.astype("int64"),
    })


def repeat_sales_index(resale: DataFrame) -> DataFrame:
    """Monthly price index per town (base: the town's first month = 100) from
    repeat sales, by least squares on the log price ratios of sale pairs.

    The pairs are reduced on the executors to the entries of each town's
    normal equations (a months x months system, whatever the number of sales);
    each town's system is then solved in one ``applyInPandas`` group.
    """
    pairs = repeat_sale_pairs(resale.withColumn("town", normalize_town(F.col("town"))))
    one, y = F.lit(1.0), F.col("y")
    t1, t2 = F.col("t1"), F.col("t2")

    def entry(kind: str, a, b, v):
        return F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"), v.alias("v"))

    # Each pair adds +1 at (t1,t1) and (t2,t2), -1 at (t1,t2) and (t2,t1) to
    # X'X; +y at t2 and -y at t1 to X'y; and counts one pair at each month.
    entries = pairs.select("town", F.explode(F.array(
        entry("xtx", t1, t1, one), entry("xtx", t2, t2, one),
        entry("xtx", t1, t2, -one), entry("xtx", t2, t1, -one),
        entry("xty", t2, t2, y), entry("xty", t1, t1, -y),
        entry("n", t2, t2, one), entry("n", t1, t1, one),
    )).alias("e")).select("town", "e.*")
    summed = entries.groupBy("town", "kind", "a", "b").agg(F.sum("v").alias("v"))
    solved = summed.groupBy("town").applyInPandas(
        _solve_index, "town string, t int, index double, n_pairs long")
    month = F.make_date(F.lit(1990) + F.floor(F.col("t") / 12).cast("int"),
                        (F.pmod("t", F.lit(12)) + 1).cast("int"), F.lit(1))
    return solved.select("town", month.alias("month"), "index", "n_pairs")
