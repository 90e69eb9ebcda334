"""Model families side by side, and the refresh job that rebuilds every model result.

``compare_model_families`` fits the competing models of each task and scores them with the task's weighted
criteria: every metric is scaled to 0..100 across the task's models by (x - min) / (max - min + 1e-10),
inverted when lower is better, weighted and summed. A missing metric adds nothing. Anomaly detectors
are scored by how near the share of tickets that they flag is to 1%. The first criterion of each task
names the winner; ties go to the model listed first.

``refresh_all_models`` runs the model jobs in order, writes each result as a
new version of a stored table, and keeps going when one of them fails.
"""

from __future__ import annotations

import time
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Weighted criteria per task: metric, weight and whether lower is better. The first one picks the winner.
CRITERIA = {
    "forecast": [("mape", 0.40, True), ("rmse", 0.25, True), ("r2", 0.20, False)],
    "segments": [("silhouette", 0.55, False)],
    "rules": [("max_lift", 0.35, False), ("strong", 0.30, False)],
    "stockout": [("f1", 0.35, False), ("recall", 0.25, False)],
    "anomalies": [("flagged_pct", 1.0, False)],
}
#: Models of each task in the order that decides ties.
MODELS = {
    "forecast": ["additive", "sarima", "boosted"],
    "segments": ["kmeans", "dbscan", "gmm"],
    "rules": ["itemsets"],
    "stockout": ["forest", "boosted", "logistic"],
    "anomalies": ["isolation", "lof", "one_class"],
}
EXPECTED_PCT = 1.0

Metrics = dict[str, dict[str, float | None]]


def score_models(task: str, metrics: Metrics) -> list[tuple]:
    """(task, model, metric, value, score, winner) rows for the few models of a task."""
    criteria, models = CRITERIA[task], [m for m in MODELS[task] if m in metrics]
    scores = dict.fromkeys(models, 0.0)
    for metric, weight, lower in criteria:
        known = {m: metrics[m][metric] for m in models if metrics[m][metric] is not None}
        for model, value in known.items():
            scaled = 100 * (value - min(known.values())) / (max(known.values()) - min(known.values()) + 1e-10)
            if task == "anomalies":
                scaled = 100 - 10 * abs(value - EXPECTED_PCT)
            scores[model] += weight * (100 - scaled if lower else scaled)
    first, _, lower = criteria[0]
    known = [m for m in models if metrics[m][first] is not None]
    rank = {m: abs(metrics[m][first] - EXPECTED_PCT) if task == "anomalies" else metrics[m][first] * (1 if lower else -1) for m in known}
    winner = min(known, key=rank.get, default=None)
    return [(task, m, metric, metrics[m][metric], round(scores[m], 1), m == winner) for m in models for metric, _, _ in criteria]


def by_model(wide: DataFrame, metrics: list[str]) -> Metrics:
    """The rows of a table with one row per model."""
    return {r["model"]: {m: None if r[m] is None else float(r[m]) for m in metrics} for r in wide.collect()}


def forecast_metrics(spark: SparkSession, root: str) -> Metrics:
    """The three families on the same held-out days, all stores' days together."""
    from brasa.operators.forecast import holdout_forecasts
    from brasa.operators.series import regression_metrics
    from brasa.plans.common import table
    from brasa.plans.series import daily_series
    found = holdout_forecasts(daily_series(spark, root), table(spark, root, "holiday_days"))
    return by_model(regression_metrics(found, ["model"], "actual", "predicted"), ["mape", "rmse", "r2"])


def segment_metrics(spark: SparkSession, root: str) -> Metrics:
    """Silhouette of each segmentation on the features that it used, noise left out."""
    from brasa.operators import segments as G
    from brasa.plans import segments as P
    wide = P.extended_features(spark, root).select("customer_name", "features")
    labels = {
        "kmeans": P.kmeans_assigned(spark, root),
        "gmm": P.gmm_segments(spark, root).select("customer_name", F.col("component").alias("cluster")).join(wide, "customer_name"),
        "dbscan": P.dbscan_segments(spark, root).where("cluster > 0").select("customer_name", "cluster").join(wide, "customer_name"),
    }
    return {name: {"silhouette": G.silhouette_sample(found.persist(), "customer_name").first()["silhouette"]} for name, found in labels.items()}


def rule_metrics(spark: SparkSession, root: str) -> Metrics:
    """The best row of the threshold sweep."""
    from brasa.plans import baskets as B
    best = B.rule_threshold_sweep(spark, root).where("best").withColumn("model", F.lit("itemsets"))
    return by_model(best, ["max_lift", "strong"])


def stockout_metrics(spark: SparkSession, root: str) -> Metrics:
    """The three classifiers on stock rows that none of them was fitted on."""
    from brasa.plans import inventory as I
    names = {"random_forest": "forest", "boosted_trees": "boosted", "ridge_logistic": "logistic"}
    found = by_model(I.stockout_model_comparison(spark, root, folds=0), ["f1", "recall"])
    return {names[m]: values for m, values in found.items()}


def anomaly_metrics(spark: SparkSession, root: str) -> Metrics:
    """Share of all tickets that each detector flags."""
    from brasa.plans import anomaly as A
    names = {"isolation_forest": "isolation", "lof": "lof", "one_class": "one_class"}
    tickets = A.anomaly_features(spark, root).count()
    flagged = {r["detector"]: r["count"] for r in A.detector_flags(spark, root).groupBy("detector").count().collect()}
    return {m: {"flagged_pct": 100 * flagged.get(d, 0) / tickets if tickets else None} for d, m in names.items()}


TASKS = {"forecast": forecast_metrics, "segments": segment_metrics, "rules": rule_metrics,
         "stockout": stockout_metrics, "anomalies": anomaly_metrics}


def compare_model_families(spark: SparkSession, root: str) -> DataFrame:
    """One row per task, model and metric, with the model's weighted score and whether it wins its task."""
    rows = [row for task, measure in TASKS.items() for row in score_models(task, measure(spark, root))]
    return spark.createDataFrame(rows, "task string, model string, metric string, value double, score double, winner boolean")


def _model_jobs():
    from brasa.plans import anomaly, baskets, forecast, inventory, segments
    return [
        ("sales_forecast", forecast.forecast_additive),
        ("sales_forecast_rollups", forecast.forecast_rollups),
        ("customer_segments", segments.kmeans_segments),
        ("segment_profiles", segments.segment_profiles),
        ("product_combos", baskets.association_rules),
        ("combo_recommendations", baskets.recommend_combos),
        ("stockout_risk", inventory.stockout_risk),
        ("product_demand", forecast.forecast_product_demand),
        ("demand_week_summary", forecast.demand_week_summary),
        ("ticket_anomalies", anomaly.anomaly_rule_score),
    ]


def refresh_all_models(spark: SparkSession, root: str, target: str | None = None, jobs=None) -> DataFrame:
    """Run every model job in order and store each result as a new table version.

    A failing job is recorded with its error and the run continues. Returns one
    row per job: status, rows written (read back from the stored table),
    seconds and the error text.
    """
    from brasa.sources.store import new_version, shared_folder, write_snapshot
    target = target or shared_folder(spark, "brasa-models")
    version = new_version()
    rows = []
    for name, job in jobs or _model_jobs():
        t0 = time.time()
        try:
            path = write_snapshot(job(spark, root), target, name, version)
            written = spark.read.parquet(path).count()
            rows.append((name, "ok", int(written), round(time.time() - t0, 2), None, path))
        except Exception as exc:
            rows.append((name, "failed", None, round(time.time() - t0, 2),
                         "".join(traceback.format_exception_only(type(exc), exc)).strip()[:2000], None))
    return spark.createDataFrame(rows, "job string, status string, rows bigint, seconds double, error string, path string")
