from pyspark.sql import functions as F

from brasa.plans import comparison as C


def test_scores_scale_invert_and_pick_the_first_metric():
    found = C.score_models("forecast", {
        "boosted": {"mape": 10.0, "rmse": 5.0, "r2": 0.5}, "sarima": {"mape": 10.0, "rmse": 3.0, "r2": 0.9},
        "additive": {"mape": None, "rmse": 4.0, "r2": 0.7}})
    assert [r[:3] for r in found] == [("forecast", m, k) for m in ("additive", "sarima", "boosted") for k in ("mape", "rmse", "r2")]
    scores = {r[1]: (r[4], r[5]) for r in found}
    # Equal errors scale to 0, which is the best; a missing one adds nothing.
    assert scores == {"additive": (22.5, False), "sarima": (85.0, True), "boosted": (40.0, False)}


def test_detectors_score_by_distance_from_one_percent():
    found = C.score_models("anomalies", {"isolation": {"flagged_pct": 0.5}, "lof": {"flagged_pct": 1.2}, "one_class": {"flagged_pct": None}})
    assert [(r[1], r[4], r[5]) for r in found] == [("isolation", 95.0, False), ("lof", 98.0, True), ("one_class", 0.0, False)]
    assert C.score_models("rules", {"itemsets": {"max_lift": None, "strong": 2.0}}) == [
        ("rules", "itemsets", "max_lift", None, 0.0, False), ("rules", "itemsets", "strong", 2.0, 0.0, False)]


def test_refresh_continues_after_a_failure(spark, tmp_path):
    def good(s, root):
        return s.range(5).withColumn("x", F.col("id") * 2)

    def bad(s, root):
        raise ValueError("made-up failure for the test")

    out = C.refresh_all_models(spark, "unused", target=str(tmp_path), jobs=[("first", good), ("broken", bad), ("last", good)])
    r = {x.job: x for x in out.collect()}
    assert r["first"].status == "ok" and r["first"].rows == 5 and r["last"].rows == 5
    assert r["broken"].status == "failed" and "made-up failure" in r["broken"].error
    assert spark.read.parquet(r["last"].path).count() == 5
