"""Learned models: held-out accuracy, exact recovery on built data, laws."""

import datetime as dt
import math

from flatlake.operators import models, reference_sql as ref
from flatlake.plans import estimates
from flatlake.schemas import RESALE_SCHEMA


def test_price_model_holdout(spark, sf_dir, duck, tmp_path):
    got = estimates.price_model(spark, sf_dir, model_dir=str(tmp_path / "model")).collect()
    expected = dict(duck.execute(f"""
        WITH resale AS ({ref.RESALE_LAKE_REBUILD_SQL})
        SELECT month, count(*) FROM resale
        WHERE {ref.valid_sql('resale_price')} AND town IS NOT NULL AND flat_type IS NOT NULL
          AND {ref.valid_sql('floor_area_sqm')}
          AND month BETWEEN DATE '2025-01-01' AND DATE '2026-12-01' GROUP BY month
    """).fetchall())
    assert {r["month"]: r["n_test"] for r in got} == expected
    assert all(r["median_ape"] <= 0.20 for r in got)
    assert (tmp_path / "model" / "stages").exists()


def test_training_split_holds_out_test_months(spark, sf_dir):
    from flatlake.plans.tables import resale_table

    rows = models.eligible(resale_table(spark, sf_dir))
    train, test = models.split_by_month(rows, dt.date(2024, 12, 1), dt.date(2025, 1, 1),
                                        dt.date(2026, 12, 1))
    assert train.agg({"month": "max"}).first()[0] <= dt.date(2024, 12, 1)
    assert test.agg({"month": "min"}).first()[0] >= dt.date(2025, 1, 1)


def _sale(town, block, month, price, area=100.0):
    return (month, town, "4 ROOM", block, "TEST ST", "01 TO 03", area, "Model A", 1990,
            None, price, "Mature", "East")


def test_repeat_sales_index_recovers_known_index(spark):
    # Made-up sales of one town whose prices follow a known index exactly.
    index = {dt.date(2020, 1, 1): 1.0, dt.date(2020, 2, 1): 1.1, dt.date(2020, 3, 1): 1.21,
             dt.date(2020, 4, 1): 0.99}
    months = sorted(index)
    rows = []
    for b in range(12):
        base = 200_000 + 10_000 * b
        for m in months[b % 2::1 + b % 2]:
            rows.append(_sale("TESTTOWN", f"B{b}", m, base * index[m], 80.0 + b))
    df = spark.createDataFrame(rows, RESALE_SCHEMA)
    got = {r["month"]: r["index"] for r in models.repeat_sales_index(df).collect()}
    for m, v in index.items():
        assert math.isclose(got[m], 100 * v, rel_tol=1e-4), (m, got[m])


def test_sales_of_one_month_count_as_their_mean(spark):
    # Made-up sales of one flat: three in January, two of them alike, then two in March.
    jan, mar = dt.date(2020, 1, 1), dt.date(2020, 3, 1)
    rows = [_sale("TESTTOWN", "B1", m, p) for m, p in [(jan, 1e5), (mar, 9e5), (jan, 1e5), (jan, 8e5), (mar, 4e5)]]
    pairs = models.repeat_sale_pairs(spark.createDataFrame(rows, RESALE_SCHEMA)).collect()
    assert [(p["town"], p["t2"] - p["t1"]) for p in pairs] == [("TESTTOWN", 2)]
    assert math.isclose(pairs[0]["y"], math.log(6e5 / 2e5), abs_tol=1e-9)


def test_town_clusters_cover_every_town(spark, sf_dir, duck):
    got = estimates.town_price_clusters(spark, sf_dir).collect()
    # Spellings of one town count together.
    towns = {" ".join(t.upper().split()).replace(" / ", "/") for (t,) in duck.execute(f"""
        WITH resale AS ({ref.RESALE_LAKE_REBUILD_SQL})
        SELECT DISTINCT town FROM resale WHERE town IS NOT NULL AND {ref.psm_sql()} IS NOT NULL
    """).fetchall()}
    assert {r["town"] for r in got} == towns
    assert len({r["cluster"] for r in got}) <= 4


def test_price_model_takes_any_number_of_towns(spark):
    """5,000 made-up town names, more than the normal equations can hold."""
    from flatlake.operators.models import fit_price_model, predict

    rows = spark.range(10_000).selectExpr(
        "DATE'2020-01-01' AS month", "concat('TOWN ', id % 5000) AS town", "'3 ROOM' AS flat_type", "'Improved' AS flat_model",
        "'01 TO 03' AS storey_range", "CAST(60 + id % 40 AS float) AS floor_area_sqm", "1990 AS lease_commence_date",
        "CAST(5000 * (60 + id % 40) AS float) AS resale_price")
    found = predict(fit_price_model(rows), rows)
    assert found.where("predicted_price > 0 AND predicted_price < double('inf')").count() == 10_000


def _counted(spark, sales):
    """The ``sales``, and a count of the rows that have been read from them."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return spark.createDataFrame(sales, RESALE_SCHEMA).mapInArrow(count, RESALE_SCHEMA), read


def test_clusters_read_the_sales_once(spark):
    sales = [_sale(f"TOWN {n}", "1", dt.date(year, 1, 1), 1000.0 * n * (year - 2000)) for n in range(1, 6) for year in (2010, 2011)]
    resale, read = _counted(spark, sales)
    assert len(models.town_price_clusters(resale, k=2).collect()) == 5
    assert read.value == len(sales)


def test_scores_predict_each_sale_once(spark):
    sales = [_sale("A", str(n), dt.date(2010 + n % 9, 1, 1), 1000.0 * (90 + n), 60.0 + n) for n in range(40)]
    sales.append(_sale("A", "99", dt.date(2012, 1, 1), None))
    resale, read = _counted(spark, sales)
    model = models.fit_price_model(models.eligible(spark.createDataFrame(sales, RESALE_SCHEMA)))
    found = models.anomaly_scores(model, resale).collect()
    assert [r["block"] for r in found if r["score"] is None] == ["99"] and len(found) == 41
    # Once for those with a price, once for the others.
    assert read.value == 2 * len(sales)
