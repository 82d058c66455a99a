"""Price forecasts. The prices of the first test are made up for it."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from flatlake.operators.forecast import fit_price_models, forecast_prices, monthly_prices
from flatlake.plans import estimates
from flatlake.plans.tables import resale_table


def test_growth_goes_on_and_fades(spark):
    rows = [("A", dt.date(2000 + n // 12, n % 12 + 1, 1), 1000, 100.0 * math.exp(0.01 * n)) for n in range(240) if n % 7]
    rows += [("B", dt.date(2019, 1, 1), 1, 50.0), ("C", dt.date(2020, 5, 1), 1, 50.0)]
    monthly = spark.createDataFrame(rows, "region string, month date, n_sales long, actual double")
    models = fit_price_models(monthly, dt.date(2019, 12, 1))
    found = {(r.region, r.month.month): r.forecast for r in forecast_prices(models, dt.date(2020, 1, 1), dt.date(2020, 12, 1)).collect()}
    assert len(found) == 24 and math.isclose(found["B", 12], 50.0)
    assert abs(found["A", 1] / (100 * math.exp(2.4)) - 1) < 0.01
    assert 1.05 < found["A", 12] / found["A", 1] < math.exp(0.11)


def test_forecasts_are_close_and_blind_to_later_sales(spark, sf_dir, tmp_path):
    rows = estimates.price_forecast(spark, sf_dir).collect()
    assert len({(r.region, r.month) for r in rows}) == len(rows) == 24 * len({r.region for r in rows})
    assert all(r.forecast > 0 for r in rows)
    errors = sorted(r.error for r in rows if r.n_sales >= 30)
    assert errors and errors[len(errors) // 2] <= 0.15

    resale = resale_table(spark, sf_dir)
    later = F.when(F.year("month") >= 2026, F.col("resale_price") * 5).otherwise(F.col("resale_price"))
    changed = estimates.forecast_region_prices(resale.withColumn("resale_price", later), str(tmp_path / "models"))
    last_year = {(r.region, r.month): r.forecast for r in rows if r.month.year == 2026}
    assert last_year == {(r.region, r.month): r.forecast for r in changed.where("year(month) = 2026").collect()}
