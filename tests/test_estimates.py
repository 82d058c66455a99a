"""Approximate reports and the audit sample, checked against exact values."""

from collections import Counter

from pyspark.sql import functions as F

from flatlake.operators import approx
from flatlake.operators import reference_sql as ref
from flatlake.plans import estimates
from tests.compare import _norm


def _key(row) -> tuple:
    return tuple(_norm(v) for v in row)

PRICES = f"""
WITH resale AS ({ref.RESALE_LAKE_REBUILD_SQL})
SELECT *, {ref.price_sql()} AS p FROM resale
"""


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    tol = max(1.0, 0.01 * n)
    return upto > below and any(abs(r - q * n) <= tol for r in range(below + 1, upto + 1))


def _groups(duck, cols: str) -> dict:
    out: dict = {}
    for *key, p in duck.execute(f"SELECT {cols}, p FROM ({PRICES}) WHERE p IS NOT NULL").fetchall():
        out.setdefault(tuple(key), []).append(p)
    return out


def test_approx_median_rank_error(spark, sf_dir, duck):
    groups = _groups(duck, "town, month")
    got = estimates.approx_median_price(spark, sf_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["town"], r["month"])]
        assert r["n"] == len(values)
        assert _rank_ok(values, r["approx_median"], 0.5), r


def test_approx_deciles_rank_error(spark, sf_dir, duck):
    groups = _groups(duck, "region, CAST(year(month) AS INT)")
    got = estimates.approx_price_deciles(spark, sf_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["region"], r["year"])]
        assert r["n"] == len(values)
        assert list(r["deciles"]) == sorted(r["deciles"])
        for i, v in enumerate(r["deciles"]):
            assert _rank_ok(values, v, (i + 1) / 10), (r["region"], r["year"], i)


def test_approx_distinct_within_five_percent(spark, sf_dir, duck):
    exact = dict(duck.execute(f"""
        WITH resale AS ({ref.RESALE_LAKE_REBUILD_SQL})
        SELECT town, count(DISTINCT (block, street_name)) FROM resale
        WHERE town IS NOT NULL AND block IS NOT NULL AND street_name IS NOT NULL GROUP BY town
    """).fetchall())
    got = {r["town"]: r["approx_addresses"]
           for r in estimates.approx_distinct_addresses(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for town, n in exact.items():
        assert abs(got[town] - n) <= 0.05 * n, town


def test_heavy_hitters_bounds(spark, sf_dir, duck):
    rows = duck.execute(f"""
        WITH resale AS ({ref.RESALE_LAKE_REBUILD_SQL}),
        t AS (SELECT town, count(*) AS n FROM resale WHERE town IS NOT NULL GROUP BY town)
        SELECT r.town, r.street_name, t.n, count(*) AS c FROM resale r JOIN t USING (town)
        WHERE r.street_name IS NOT NULL GROUP BY ALL
    """).fetchall()
    got = {(r["town"], r["street_name"]): r
           for r in estimates.heavy_hitter_streets(spark, sf_dir).collect()}
    for town, street, n, c in rows:
        if c >= 0.02 * n:
            assert (town, street) in got
        if c < 0.01 * n:
            assert (town, street) not in got
        if (town, street) in got:
            g = got[(town, street)]
            assert g["town_rows"] == n and abs(g["est_count"] - c) <= 0.005 * n


def test_audit_sample_laws(spark, sf_dir, duck):
    table = duck.execute(f"SELECT * FROM ({ref.RESALE_LAKE_REBUILD_SQL})").fetchall()
    by_month: dict = {}
    for row in table:
        by_month.setdefault(row[0], Counter())[_key(row)] += 1
    first = estimates.audit_sample(spark, sf_dir, seed=7, k=20).collect()
    again = estimates.audit_sample(spark, sf_dir, seed=7, k=20).collect()
    other = estimates.audit_sample(spark, sf_dir, seed=8, k=20).collect()
    assert Counter(map(_key, first)) == Counter(map(_key, again))
    assert Counter(map(_key, first)) != Counter(map(_key, other))
    sample: dict = {}
    for row in first:
        sample.setdefault(row["month"], Counter())[_key(row)] += 1
    assert sample.keys() == by_month.keys()
    for month, rows in by_month.items():
        got = sample[month]
        assert sum(got.values()) == min(20, sum(rows.values()))
        assert not (got - rows), month


def test_sample_orders_only_the_lowest_keys(spark):
    rows = spark.range(5000).select((F.col("id") % 2).alias("month"), "id", F.xxhash64("id").alias("_key"), F.col("id").alias("_pos"))
    sample = approx.audit_sample(rows, 20)
    lowest = sorted((r.month, r["_key"], r.id) for r in rows.collect())
    assert {r.id for r in sample.collect()} == {x[2] for m in (0, 1) for x in [y for y in lowest if y[0] == m][:20]}
    # Rows meet the highest key that their month can need before any are sorted.
    assert "BroadcastHashJoin" in sample._jdf.queryExecution().executedPlan().toString()
