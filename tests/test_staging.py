import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from brasa.operators import staging as S


def test_cast_report_counts_and_first_examples(spark):
    # Made-up payment and order text with currency prefixes, junk letters and unreadable words.
    rows = [(1, "S/ 10.50", "12yt"), (2, "s/.3", "7"), (3, None, "gf"), (4, "abc", "8.5"), (5, "20", None),
            (6, "S/ 1.2.3", "9"), (7, "4", "10"), (8, "5", "11")]
    df = spark.createDataFrame(rows, "id long, amount_paid string, supply_qty string")
    conv = S.detected_conversions(df, "t")
    assert conv == {"amount_paid": "currency", "supply_qty": "dirty_number"}
    rep = S.cast_report(df, "t", "id", conv).toPandas().set_index("column_name")
    assert rep.loc["amount_paid", "rows_affected"] == 7 and rep.loc["amount_paid", "unreadable"] == 2
    assert list(rep.loc["amount_paid", "examples_before"]) == ["S/ 10.50", "s/.3", "abc"]
    # The prefix pattern takes the dot of "s/." with it, so "s/.3" reads as 3.
    assert list(rep.loc["amount_paid", "examples_after"])[:2] == ["10.5", "3.0"]
    assert rep.loc["supply_qty", "rows_affected"] == 7 and rep.loc["supply_qty", "unreadable"] == 1
    assert list(rep.loc["supply_qty", "examples_before"]) == ["12yt", "7", "gf", "8.5", "9"]
    assert rep.loc["supply_qty", "new_type"] == "double"


def test_examples_are_found_without_sorting_a_whole_column(spark):
    # Made-up amounts; only the rows with the smallest keys are shown.
    df = spark.range(1000).select((1000 - F.col("id")).alias("id"), F.concat(F.lit("S/ "), F.col("id")).alias("paid"))
    rep = S.cast_report(df, "t", "id", {"paid": "currency"})
    assert "Window" not in rep._jdf.queryExecution().optimizedPlan().toString()
    assert rep.first()["examples_before"] == ["S/ 999", "S/ 998", "S/ 997"]


def test_chained_stages_follow_their_rules(spark):
    rng = np.random.default_rng(2)
    n = 40
    g = np.where(np.arange(n) < 30, "a", "b")
    x = rng.normal(10, 2, n)
    x[[3, 31]] = np.nan
    x[5] = 500.0
    pdf = pd.DataFrame({"row_id": np.arange(n), "grp": g, "x": x, "note": [None if i % 7 == 0 else "ok" for i in range(n)],
                        "product2_name": [None] * n})
    df = spark.createDataFrame(pdf, "row_id long, grp string, x double, note string, product2_name string")
    imp = S.impute_by_policy(df, "grp").toPandas().sort_values("row_id")
    med_a = np.nanmedian(x[:30])
    assert imp.x.iloc[3] == med_a and imp.x.iloc[31] == np.nanmedian(x[30:])
    assert (imp.note.fillna("") != "").all() and imp.product2_name.isna().all()
    clip = S.winsorize_all(spark.createDataFrame(imp), "row_id", "grp").toPandas().sort_values("row_id")
    a = imp.x.iloc[:30].to_numpy()
    q1, q3 = np.quantile(a, [0.25, 0.75])
    assert np.isclose(clip.x.iloc[5], q3 + 3 * (q3 - q1))
    np.testing.assert_allclose(clip.x.iloc[30:], imp.x.iloc[30:])
    z = S.standardize_all(spark.createDataFrame(clip), "row_id").toPandas().sort_values("row_id")
    np.testing.assert_allclose(z.x, (clip.x - clip.x.mean()) / clip.x.std(ddof=1))
    assert list(z.row_id) == list(range(n))
