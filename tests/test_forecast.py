import datetime as dt
import math

import numpy as np
import pandas as pd

from pyspark.sql import functions as F

from brasa.operators import forecast as FC


def test_additive_recovers_weekly_wave(spark):
    days = pd.date_range("2023-01-01", periods=400, freq="D")
    wave = np.array([0, 10, 20, 30, 20, 10, 0], float)
    y = 100 + 0.05 * np.arange(400) + wave[days.dayofweek]
    df = spark.createDataFrame(pd.DataFrame({"store_id": 1, "ds": days.date, "y": y}))
    out = FC.forecast_additive(df, None, 28).toPandas()
    fut = out[out.is_future]
    expect = 100 + 0.05 * np.arange(400, 428) + wave[pd.to_datetime(fut.ds).dt.dayofweek]
    assert np.abs(fut.yhat.to_numpy() - expect).max() < 3.0


def made_up_stores(spark):
    """Made-up daily sales: a weekly wave, a store with closed days, one of three days and one of a single day."""
    days = pd.date_range("2023-03-01", periods=300, freq="D")
    wave = 100 + np.array([0, 10, 20, 30, 60, 80, 40], float)[days.dayofweek]
    rows = [(1, d, v) for d, v in zip(days.date, wave.tolist())] + [(2, d, 0.0 if d.day == 5 else v / 2) for d, v in zip(days.date, wave.tolist())]
    rows += [(3, d, 10.0) for d in days.date[:3]] + [(4, days.date[0], 5.0), (5, days.date[0], 0.0)]
    return spark.createDataFrame(rows, "store_id long, ds date, y double")


def test_holdout_comparison_scores_the_same_days(spark):
    series = made_up_stores(spark)
    forecasts = FC.holdout_forecasts(series, None, 80).toPandas()
    got = FC.compare_holdout(spark.createDataFrame(forecasts, "store_id long, model string, ds date, actual double, predicted double"))
    got = got.toPandas().set_index(["store_id", "model"])
    assert len(got) == 15 and (got.groupby("store_id").n.nunique() == 1).all()
    assert got.n.groupby("store_id").first().to_dict() == {1: 120, 2: 116, 3: 2, 4: 1, 5: 0}
    for (store, model), g in forecasts.groupby(["store_id", "model"]):
        g = g[(g.actual > 0) & g.predicted.notna()]
        row = got.loc[(store, model)]
        if g.empty:
            assert row[["mae", "rmse", "mape", "r2"]].isna().all() and not row.winner
            continue
        gap = (g.actual - g.predicted).abs()
        assert abs(row.mae - gap.mean()) < 1e-9 and abs(row.rmse - (gap**2).mean() ** 0.5) < 1e-9
        assert abs(row.mape - 100 * (gap / g.actual).mean()) <= 0.0051
    assert got.winner.groupby("store_id").sum().to_dict() == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}
    assert (got.mape[1] < 10).all()


def test_held_out_days_do_not_reach_the_fits(spark):
    """Other sales on the last day change no forecast: no model sees a test day before it predicts it."""
    series = made_up_stores(spark).where("store_id = 1")
    changed = series.withColumn("y", F.when(F.col("ds") == dt.date(2023, 12, 25), 9999.0).otherwise(F.col("y")))
    a, b = (FC.holdout_forecasts(s, None, 20).toPandas().sort_values(["model", "ds"]) for s in (series, changed))
    assert np.allclose(a.predicted, b.predicted)


def test_short_history_has_a_yearly_term(spark):
    parts = FC.forecast_additive(made_up_stores(spark).where("store_id = 1"), None, 365).toPandas()
    assert parts.yearly.abs().max() > 0
    assert parts.yhat.between(50, 250).all()


def test_weekly_plan_adds_up_constant_sales(spark):
    """Made-up sales of 4 soups a day for 40 days, each taking half a kilo of rice and one egg."""
    first = dt.datetime(2024, 1, 1, 12)
    lines = [(1, "soup", 4.0, first + dt.timedelta(k)) for k in range(40)] + [(1, "rare", 9.0, first), (1, "soup", -5.0, first), (1, "tea", None, first)]
    recipes = [("soup", "rice", 0.5), ("soup", "egg", 1.0), ("rare", "oil", 1.0), ("soup", "salt", 0.0)]
    stock = [(1, 1, "rice", 5.0), (2, 1, "egg", 28.0), (3, 1, "oil", None), (4, 2, "rice", -1.0), (5, 1, "egg", None)]
    as_of = spark.createDataFrame([(dt.date(2024, 2, 9),)], "as_of date")
    out = FC.weekly_supply_plan(
        spark.createDataFrame(lines, "store_id long, product_name string, qty double, sold_at timestamp"), spark.createDataFrame(recipes, "product_name string, supply_name string, qty double"),
        spark.createDataFrame(stock, "stock_id long, store_id long, supply_name string, stock_current double"), as_of, trees=5)
    got = {r.stock_id: (r.needed, r.in_stock, r.short, r.run_out) for r in out.collect()}
    assert got == {1: (14.0, 5.0, 9.0, dt.date(2024, 2, 12)), 2: (28.0, 28.0, 0.0, None), 3: (0.0, 0.0, 0.0, None), 4: (0.0, 0.0, 0.0, None), 5: (28.0, 0.0, 28.0, dt.date(2024, 2, 10))}
