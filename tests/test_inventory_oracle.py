import pytest
from pyspark.sql import functions as F

from brasa.operators import inventory as V
from brasa.plans import inventory as P
from tests.oracle import assert_same

CASES = [
    (P.supply_turnover, P.SUPPLY_TURNOVER_SQL),
    (P.purchase_consumption_gap, P.PURCHASE_CONSUMPTION_GAP_SQL),
    (P.stock_cover_days, P.STOCK_COVER_DAYS_SQL),
    (P.quarterly_seasonality, P.QUARTERLY_SEASONALITY_SQL),
    (P.consumption_rates, P.CONSUMPTION_RATES_SQL),
    (P.stock_alerts, P.STOCK_ALERTS_SQL),
    (P.reorder_quantities, P.REORDER_QUANTITIES_SQL),
    (P.purchase_recency, P.PURCHASE_RECENCY_SQL),
    (P.below_minimum_stock, P.BELOW_MINIMUM_STOCK_SQL),
    (P.unreplenished_supplies, P.UNREPLENISHED_SUPPLIES_SQL),
    (P.deduct_stock_from_sales, P.DEDUCT_STOCK_FROM_SALES_SQL),
    (P.stockout_features, P.STOCKOUT_FEATURES_SQL),
    (P.stock_training_grid, P.STOCK_TRAINING_GRID_SQL),
    (P.classification_metrics, P.CLASSIFICATION_METRICS_SQL),
    (P.roc_auc, P.ROC_AUC_SQL),
    (P.recipe_usage_gap, P.RECIPE_USAGE_GAP_SQL),
    (P.stock_history, P.STOCK_HISTORY_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, root_mid, plan, sql):
    assert_same(plan(spark, root_mid), sql, root_mid)


def test_stratified_split_exact_shares(spark, root_mid):
    rows = P.stratified_split(spark, root_mid).toPandas()
    for _, g in rows.groupby("label"):
        assert int(g["is_train"].sum()) == int(len(g) * 0.8)
    again = P.stratified_split(spark, root_mid).toPandas()
    assert rows.sort_values("stock_id").is_train.tolist() == again.sort_values("stock_id").is_train.tolist()


def test_stock_history_fills_quiet_days_backwards(spark):
    moves = spark.createDataFrame(
        [(1, "arroz", "Entrada ", 10.0, "2024-01-01"), (1, "arroz", "salida", 4.0, "2024-01-03"), (1, "sal", "salida", 1.0, "2024-01-05"),
         (1, "sal", "ajuste", 9.0, "2024-01-09"), (1, None, "salida", 9.0, "2024-01-09")],
        "store_id long, supply_name string, move_type string, quantity double, moved_at string").withColumn("moved_at", F.to_timestamp("moved_at"))
    stock = spark.createDataFrame([(7, 1, "arroz", 4.0), (8, 1, "sal", None), (9, 1, "aji", 3.0)],
                                  "stock_id long, store_id long, supply_name string, stock_current double")
    rows = V.stock_history(stock, V.clean_moves(moves)).orderBy("ds").collect()
    assert [(r.stock_id, r.ds.day, r.in_qty, r.out_qty, r.closing, r.out_of_stock) for r in rows] == [
        (7, 1, 10.0, 0.0, 8.0, False), (7, 2, 0.0, 0.0, 8.0, False), (7, 3, 0.0, 4.0, 4.0, False), (7, 4, 0.0, 0.0, 4.0, False), (7, 5, 0.0, 0.0, 4.0, False)]
