"""Forecasts over many daily series at once.

Each series (one store, or one product) is bounded by its number of days, so
per-series fits run in ``groupBy(key).applyInPandas`` with numpy least squares;
many series fit in parallel across the cluster. The pooled product forest uses MLlib.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasa.operators.boosting import boosted_predictions, forest_predictions
from brasa.operators.series import calendar_features, lag_features, regression_metrics, rolling_means, temporal_split

Z80 = 1.2815515655446004  # standard normal quantile for a central 80% interval
WEEKLY_ORDER, YEARLY_ORDER = 3, 10
N_CHANGEPOINTS, CHANGEPOINT_RANGE = 25, 0.8
CHANGEPOINT_PRIOR = 0.05

FORECAST_SCHEMA = ("store_id long, ds date, yhat double, lower double, upper double, is_future boolean, "
                   "trend double, weekly double, yearly double, holidays double")


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        w = 2 * np.pi * k * days / period
        cols += [np.sin(w), np.cos(w)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def _holiday_matrix(dates: pd.DatetimeIndex, holidays: pd.DataFrame) -> np.ndarray:
    if holidays is None or len(holidays) == 0:
        return np.zeros((len(dates), 0))
    cols = []
    for _, g in holidays.groupby("holiday"):
        hit = np.zeros(len(dates))
        for _, h in g.iterrows():
            lo, hi = int(h["lower_window"]), int(h["upper_window"])
            start = pd.Timestamp(h["ds"]) + pd.Timedelta(days=min(lo, 0))
            end = pd.Timestamp(h["ds"]) + pd.Timedelta(days=max(hi, 0))
            hit = np.maximum(hit, ((dates >= start) & (dates <= end)).astype(float))
        cols.append(hit)
    return np.column_stack(cols)


def additive_parts(hist: pd.Series, y: np.ndarray, dates: pd.DatetimeIndex, holidays: pd.DataFrame | None) -> pd.DataFrame:
    """Piecewise-linear trend with changepoints, weekly and yearly Fourier terms and holiday windows, fitted to
    the days ``hist`` by penalized least squares and evaluated on ``dates``, which begin with those days.

    The less of a year the history covers, the more its yearly term is held back: it can't be told from the trend.
    """
    day0 = hist.iloc[0]
    span = max((hist.iloc[-1] - day0).days, 1)
    t = np.asarray((dates - day0).days, dtype=float) / span
    n_hist = len(hist)
    cut = max(1, int(math.floor(CHANGEPOINT_RANGE * n_hist)))
    n_cp = min(N_CHANGEPOINTS, max(cut - 1, 0))
    cps = np.quantile(t[:cut], np.linspace(0, 1, n_cp + 2)[1:-1]) if n_cp > 0 else np.zeros(0)
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((len(t), 0))
    days = np.asarray((dates - pd.Timestamp("1970-01-01")).days, dtype=float)
    weekly = _fourier(days, 7.0, WEEKLY_ORDER)
    yearly = _fourier(days, 365.25, YEARLY_ORDER)
    hol = _holiday_matrix(dates, holidays)
    blocks = {"trend": np.column_stack([np.ones(len(t)), t, hinge]), "weekly": weekly, "yearly": yearly, "holidays": hol}
    X = np.column_stack(list(blocks.values()))
    scale = max(np.abs(y).max(), 1.0)
    penalty = np.concatenate([[0.0, 0.0], np.full(hinge.shape[1], 1.0 / CHANGEPOINT_PRIOR), np.full(weekly.shape[1], 0.1),
                              np.full(yearly.shape[1], 0.1 * max(1.0, 365.25 / span) ** 4), np.full(hol.shape[1], 0.1)])
    Xh = X[:n_hist]
    A = Xh.T @ Xh + np.diag(penalty) * n_hist * 1e-3
    beta = np.linalg.solve(A + 1e-9 * np.eye(len(A)), Xh.T @ (y / scale)) * scale
    ends = np.cumsum([b.shape[1] for b in blocks.values()])
    return pd.DataFrame({name: block @ beta[end - block.shape[1]:end] for (name, block), end in zip(blocks.items(), ends)})


def fit_additive(pdf: pd.DataFrame, horizon: int, holidays: pd.DataFrame | None) -> pd.DataFrame:
    """History and ``horizon`` more days of one series; 80% bounds from the residual spread."""
    pdf = pdf.sort_values("ds")
    hist = pd.to_datetime(pdf["ds"]).reset_index(drop=True)
    y = pdf["y"].to_numpy(float)
    dates = pd.DatetimeIndex([*hist, *pd.date_range(hist.iloc[-1] + pd.Timedelta(days=1), periods=horizon, freq="D")])
    parts = additive_parts(hist, y, dates, holidays)
    yhat = parts.sum(axis=1).to_numpy()
    sd = float(np.std(y - yhat[:len(y)], ddof=1)) if len(y) > 2 else 0.0
    return pd.DataFrame({
        "store_id": pdf["store_id"].iloc[0], "ds": dates.date, "yhat": yhat, "lower": yhat - Z80 * sd,
        "upper": yhat + Z80 * sd, "is_future": np.arange(len(dates)) >= len(y), **parts})


def forecast_additive(series: DataFrame, holidays: DataFrame | None = None, horizon: int = 365, key: str = "store_id") -> DataFrame:
    """History and ``horizon`` future days per series with yhat, 80% bounds and components.

    The holiday calendar is a small fixed table and travels to the tasks with the function.
    """
    hol = holidays.toPandas() if holidays is not None else None

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_additive(pdf.rename(columns={key: "store_id"}), horizon, hol)

    out = series.select(F.col(key).alias("store_id"), "ds", "y").groupBy("store_id").applyInPandas(fit, FORECAST_SCHEMA)
    return out.withColumnRenamed("store_id", key) if key != "store_id" else out


def forecast_components(forecast: DataFrame, key: str = "store_id") -> DataFrame:
    """Trend by date, mean weekly effect by ISO weekday and mean yearly effect by month."""
    trend = forecast.select(key, F.lit("trend").alias("component"), F.col("ds").cast("string").alias("label"),
                            F.col("trend").alias("value"))
    weekly = forecast.groupBy(key, (F.weekday("ds") + 1).cast("string").alias("label")).agg(
        F.avg("weekly").alias("value")).select(key, F.lit("weekly").alias("component"), "label", "value")
    yearly = forecast.groupBy(key, F.month("ds").cast("string").alias("label")).agg(
        F.avg("yearly").alias("value")).select(key, F.lit("yearly").alias("component"), "label", "value")
    return trend.unionByName(weekly).unionByName(yearly)


def forecast_rollups(forecast: DataFrame, key: str = "store_id") -> DataFrame:
    """Future sums: each of the next 7 days, 7-day blocks of the next 30 days, year-months of the next 365."""
    last = forecast.where(~F.col("is_future")).groupBy(key).agg(F.max("ds").alias("_as_of"))
    f = forecast.where("is_future").join(last, key).withColumn("_d", F.datediff("ds", "_as_of"))
    sums = [F.sum("yhat").alias("yhat"), F.sum("lower").alias("lower"), F.sum("upper").alias("upper")]
    week = f.where(F.col("_d") <= 7).groupBy(key, F.col("ds").cast("string").alias("block")).agg(*sums).withColumn(
        "horizon", F.lit("week"))
    month = f.where(F.col("_d") <= 30).groupBy(key, (F.floor((F.col("_d") - 1) / 7) + 1).cast("int").cast("string")
                                               .alias("block")).agg(*sums).withColumn("horizon", F.lit("month"))
    year = f.where(F.col("_d") <= 365).groupBy(key, F.date_format("ds", "yyyy-MM").alias("block")).agg(*sums).withColumn(
        "horizon", F.lit("year"))
    return week.unionByName(month).unionByName(year).select(key, "horizon", "block", "yhat", "lower", "upper")


def _design(y: np.ndarray, e: np.ndarray, p: int, q: int, P: int, Q: int, s: int, first: int = 0):
    """Regression rows from day ``first`` on, or from the first day that has all lags."""
    lags = [i for i in range(1, p + 1)] + [s * j for j in range(1, P + 1)]
    elags = [i for i in range(1, q + 1)] + [s * j for j in range(1, Q + 1)]
    start = max(lags + elags + [first])
    rows = range(start, len(y))
    X = np.column_stack([np.ones(len(rows))] + [y[[r - L for r in rows]] for L in lags]
                        + [e[[r - L for r in rows]] for L in elags])
    return X, y[start:], lags, elags


def fit_sarima(y: np.ndarray, s: int = 7, max_pq: int = 5, max_seasonal: int = 2, max_order: int = 5):
    """Seasonal ARMA order search by AICc with two-stage (Hannan-Rissanen) least squares."""
    n = len(y)
    long_ar = min(max(2 * s, 10), max(n // 3, 1))
    Xa, ya, _, _ = _design(y, np.zeros(n), long_ar, 0, 0, 0, s)
    resid = np.zeros(n)
    if len(ya) > Xa.shape[1]:
        b = np.linalg.lstsq(Xa, ya, rcond=None)[0]
        resid[long_ar:] = ya - Xa @ b
    best = None
    first = max(max_pq, s * max_seasonal)  # the criterion compares orders on the same days only
    for p, q, P, Q in itertools.product(range(max_pq + 1), range(max_pq + 1), range(max_seasonal + 1), range(max_seasonal + 1)):
        if p + q + P + Q > max_order:
            continue
        X, t, lags, elags = _design(y, resid, p, q, P, Q, s, first)
        k = X.shape[1] + 1
        m = len(t)
        if m <= k + 1:
            continue
        beta = np.linalg.lstsq(X, t, rcond=None)[0]
        sse = float(((t - X @ beta) ** 2).sum())
        if sse <= 0:
            continue
        aicc = m * math.log(sse / m) + 2 * k + 2 * k * (k + 1) / (m - k - 1)
        if best is None or aicc < best[0]:
            best = (aicc, (p, q, P, Q), beta, lags, elags)
    return best, resid


def sarima_path(y: np.ndarray, days: int, s: int = 7) -> np.ndarray | None:
    """Forecasts, floored at 0, for the ``days`` after ``y``; None if ``y`` is too short for any order."""
    fitted, resid = fit_sarima(y, s)
    if fitted is None:
        return None
    _, _, beta, lags, elags = fitted
    hist, errs, preds = list(y), list(resid), []
    for _ in range(days):
        x = [1.0] + [hist[-L] if L <= len(hist) else 0.0 for L in lags] + [errs[-L] if L <= len(errs) else 0.0 for L in elags]
        hist.append(float(np.dot(beta, x)))
        errs.append(0.0)
        preds.append(max(0.0, hist[-1]))
    return np.array(preds)


def forecast_sarima_split(pdf: pd.DataFrame, train_share: float = 0.6, s: int = 7) -> pd.DataFrame:
    pdf = pdf.sort_values("ds").reset_index(drop=True)
    n_train = int(math.floor(train_share * len(pdf)))
    y = pdf["y"].to_numpy(float)
    test = pdf.iloc[n_train:]
    preds = sarima_path(y[:n_train], len(test), s) if n_train > 3 else None
    if preds is None:
        preds = np.full(len(test), max(0.0, float(np.mean(y[:n_train]))) if n_train else 0.0)
    return pd.DataFrame({"store_id": test["store_id"].to_numpy(), "ds": test["ds"].to_numpy(),
                         "actual": test["y"].to_numpy(float), "predicted": preds})


def forecast_sarima(series: DataFrame) -> DataFrame:
    """Per store: order chosen by AICc on the first 60% of rows; predictions for the rest, floored at 0."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return forecast_sarima_split(pdf)

    return series.select("store_id", "ds", "y").groupBy("store_id").applyInPandas(
        fit, "store_id long, ds date, actual double, predicted double")


BOOST_FEATURES = ["weekday", "month", "week", "weekend", "dom"] + [f"lag_{k}" for k in range(1, 8)] + [
    "mean_7", "mean_14", "mean_30"]


def boosting_features(series: DataFrame) -> DataFrame:
    """The series with its train and test rows, calendar fields, 7 lags and 3 rolling means."""
    f = temporal_split(rolling_means(lag_features(calendar_features(series))))
    return f.select("store_id", "ds", "y", "is_train", *[F.col(c).cast("double").alias(c) for c in BOOST_FEATURES])


def _boosted_test(pdf: pd.DataFrame, rounds: int) -> np.ndarray:
    """One-step-ahead predictions for a store's test rows; missing if no training row has all features."""
    train = pdf[pdf["is_train"]].dropna(subset=[*BOOST_FEATURES, "y"])
    test = pdf.loc[~pdf["is_train"], BOOST_FEATURES].to_numpy(float)
    if train.empty:
        return np.full(len(test), np.nan)
    found = boosted_predictions(train[BOOST_FEATURES].to_numpy(float), train["y"].to_numpy(float), test, rounds)
    return np.maximum(found, 0.0)


def forecast_boosted(series: DataFrame, rounds: int = 500) -> DataFrame:
    """One-step-ahead boosted trees per store on calendar fields, lags and rolling means; predictions >= 0.

    A store without a complete training row is predicted by the mean of its training days.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        test = pdf[~pdf["is_train"]]
        mean = pdf.loc[pdf["is_train"], "y"].mean() if pdf["is_train"].any() else 0.0
        found = _boosted_test(pdf, rounds)
        return pd.DataFrame({"store_id": test["store_id"], "ds": test["ds"], "actual": test["y"],
                             "predicted": np.where(np.isnan(found), max(mean, 0.0), found)})

    return boosting_features(series).groupBy("store_id").applyInPandas(
        fit, "store_id long, ds date, actual double, predicted double")


HOLDOUT_MODELS = ["additive", "sarima", "boosted"]


def holdout_forecasts(series: DataFrame, holidays: DataFrame | None = None, rounds: int = 500) -> DataFrame:
    """(store_id, model, ds, actual, predicted) of every test row for the three forecast families.

    One grouped pass fits all three on the same training rows of a store. Only the boosted trees see actual
    sales of earlier test days. ``predicted`` is null where the training rows are too few for a model.
    """
    hol = holidays.toPandas() if holidays is not None else None

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        dates, y = pd.to_datetime(pdf["ds"]), pdf["y"].to_numpy(float)
        n = int(pdf["is_train"].sum())
        none = np.full(len(pdf) - n, np.nan)
        additive = additive_parts(dates[:n], y[:n], pd.DatetimeIndex(dates), hol).sum(axis=1).to_numpy()[n:] if n > 1 else none
        sarima = sarima_path(y[:n], len(none)) if n > 3 else None
        found = {"additive": additive, "sarima": none if sarima is None else sarima, "boosted": _boosted_test(pdf, rounds)}
        return pd.concat([pd.DataFrame({"store_id": pdf["store_id"][n:], "model": model, "ds": pdf["ds"][n:], "actual": y[n:],
                                        "predicted": predicted}) for model, predicted in found.items()])

    out = boosting_features(series).groupBy("store_id").applyInPandas(
        fit, "store_id long, model string, ds date, actual double, predicted double")
    return out.withColumn("predicted", F.when(~F.isnan("predicted"), F.col("predicted")))


def compare_holdout(forecasts: DataFrame) -> DataFrame:
    """Error metrics per store and model over the test days with sales, and each store's winner by the lowest MAPE."""
    days = forecasts.groupBy("store_id", "model").agg(F.count_if(F.col("actual") > 0).alias("n"))
    metrics = regression_metrics(forecasts, ["store_id", "model"], "actual", "predicted").drop("n")
    order = F.array_position(F.array(*map(F.lit, HOLDOUT_MODELS)), F.col("model"))
    first = F.row_number().over(Window.partitionBy("store_id").orderBy(F.col("mape").asc_nulls_last(), order))
    return days.join(metrics, ["store_id", "model"]).select(
        "store_id", "model", "n", "mae", "rmse", "mape", "r2", ((first == 1) & F.col("mape").isNotNull()).alias("winner"))


DEMAND_FEATURES = ["weekday", "month", "week", "weekend"]


def calendar_forest(days: DataFrame, keys: list[str], trees: int = 300) -> DataFrame:
    """(keys, ds, predicted) for the rows of ``days`` (keys, ds, y) without ``y``, from a forest per series on calendar fields.

    A task holds one series at a time: at most one row per calendar day.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        known = pdf["y"].notna()
        rows, wanted = pdf[DEMAND_FEATURES].to_numpy(float), pdf.loc[~known, [*keys, "ds"]]
        return wanted.assign(predicted=forest_predictions(rows[known], pdf.loc[known, "y"].to_numpy(float), rows[~known], trees))

    series = calendar_features(days).select(*keys, "ds", "y", *[F.col(c).cast("int").alias(c) for c in DEMAND_FEATURES])
    schema = ", ".join(f"{c} {series.schema[c].dataType.simpleString()}" for c in [*keys, "ds"])
    # Fitting takes far longer than reading, so small partitions must not be merged into one task.
    parts = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return series.repartition(parts, *keys).groupBy(*keys).applyInPandas(fit, f"{schema}, predicted double")


def forecast_product_demand(lines: DataFrame, horizon: int = 7, min_days: int = 30, trees: int = 300) -> DataFrame:
    """Daily units of each product with enough sale days, for the days after its own last sale; rounded, 0 at least."""
    daily = lines.where(F.col("sold_at").isNotNull()).groupBy("product_name", F.to_date("sold_at").alias("ds")).agg(
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("y"))
    kept = daily.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"), F.max("ds").alias("last")).where(F.col("n") >= min_days)
    future = kept.select("product_name", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("ds"), F.lit(None).cast("double").alias("y"))
    found = calendar_forest(daily.join(kept.select("product_name"), "product_name").unionByName(future), ["product_name"], trees)
    return found.select("product_name", "ds", F.greatest(F.round("predicted", 0), F.lit(0.0)).alias("units"))


def weekly_supply_plan(lines: DataFrame, recipes: DataFrame, stock: DataFrame, as_of: DataFrame, horizon: int = 7,
                       min_days: int = 30, trees: int = 300) -> DataFrame:
    """What forecast sales of the coming days take from each store's stock, what is short and when it runs out.

    ``recipes`` (product_name, supply_name, qty) has one recipe per name, ``as_of`` one row with the latest sale
    date. Only products with a recipe are forecast. Days without a product's sale count as 0.
    """
    keys = ["store_id", "product_name"]
    used = recipes.where("qty > 0")
    daily = lines.where("qty > 0 AND sold_at IS NOT NULL").join(used.select("product_name").distinct(), "product_name", "left_semi").groupBy(
        *keys, F.to_date("sold_at").alias("ds")).agg(F.sum("qty").alias("units"))
    kept = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("ds").alias("first")).where(F.col("n") >= min_days).crossJoin(F.broadcast(as_of))
    days = kept.select(*keys, "as_of", F.explode(F.sequence("first", F.date_add("as_of", horizon))).alias("ds")).join(daily, [*keys, "ds"], "left")
    found = calendar_forest(days.select(*keys, "ds", F.when(F.col("ds") <= F.col("as_of"), F.coalesce("units", F.lit(0.0))).alias("y")), keys, trees)
    need = found.join(used, "product_name").groupBy("store_id", "supply_name", "ds").agg(F.sum(F.col("predicted") * F.col("qty")).alias("need"))
    so_far = need.withColumn("so_far", F.sum("need").over(Window.partitionBy("store_id", "supply_name").orderBy("ds")))
    have = F.greatest(F.coalesce("stock_current", F.lit(0.0)), F.lit(0.0))
    held = stock.select("stock_id", "store_id", "supply_name", have.alias("in_stock"))
    plan = held.join(so_far, ["store_id", "supply_name"], "left").groupBy("stock_id", "store_id", "supply_name", "in_stock").agg(
        F.coalesce(F.max("so_far"), F.lit(0.0)).alias("needed"), F.min(F.when(F.col("so_far") > F.col("in_stock"), F.col("ds"))).alias("run_out"))
    return plan.select("stock_id", "store_id", "supply_name", "needed", "in_stock",
                       F.greatest(F.col("needed") - F.col("in_stock"), F.lit(0.0)).alias("short"), "run_out")


def demand_week_summary(pred: DataFrame, horizon: int = 7) -> DataFrame:
    return pred.groupBy("product_name").agg(F.sum("units").alias("total"), F.max("units").alias("peak")).select(
        "product_name", "total", F.round(F.col("total") / horizon, 1).alias("mean"), "peak")


