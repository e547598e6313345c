"""Demand forecast: held-out accuracy on the last day against naive forecasts."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from shoplake.plans import sales
from shoplake.plans.warehouse import Warehouse


def test_forecast_beats_naive_on_held_out_day(spark, sf001):
    activity = sales.daily_sku_activity(Warehouse(spark, sf001))
    days = sorted(r.day for r in activity.filter("units > 0 or views > 0").select("day").distinct().collect())
    held_out = days[-1]
    train = activity.filter(F.col("day") < F.lit(held_out))
    coef = sales.fit_next_day_model(train)
    forecast = sales.forecast_next_day(train, coef, held_out)
    actual = activity.filter(F.col("day") == F.lit(held_out)).select("sku_id", F.col("units").alias("actual"))
    scored = forecast.join(actual, "sku_id", "left").fillna(0.0, ["actual"]).toPandas()
    mean_units = train.agg(F.avg("units")).first()[0]
    model = (scored.forecast_units - scored.actual).abs().mean()
    last_day = (scored.units_last_day - scored.actual).abs().mean()
    overall_mean = (mean_units - scored.actual).abs().mean()
    assert model < last_day and model < overall_mean
    assert (scored.forecast_units >= 0).all()


def test_forecast_covers_every_sku_with_history(spark, sf001):
    got = sales.sku_demand_forecast(spark, sf001).toPandas()
    skus = sales.daily_sku_activity(Warehouse(spark, sf001)).select("sku_id").distinct().count()
    assert len(got) == skus and got.sku_id.is_unique
    assert got.forecast_day.nunique() == 1


def test_last_day_teaches_nothing(spark):
    # Made-up activity: each SKU sells twice as much as the day before; the last day has no next day.
    days = [(f"s{k}", datetime.date(2024, 3, 4 + d), float(k * 2**d), 0.0, 0.0) for k in range(1, 4) for d in range(4)]
    schema = "sku_id string, day date, units double, views double, carts double"
    coefficients = sales.fit_next_day_model(spark.createDataFrame(days, schema))
    assert abs(coefficients[1] - 2) < 1e-6
