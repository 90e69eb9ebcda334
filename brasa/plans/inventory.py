"""Inventory and stock-out plans over stock moves, store stock, purchase orders and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators import inventory as V
from brasa.operators import stockout as S
from brasa.operators.menu import products_by_name, unpivot_recipes
from brasa.operators.purchases import repaired_purchase_lines
from brasa.plans.cleaning import filled_slot_names, _repair_sql
from brasa.plans.common import CURRENT_TICKETS_CTE, SALE_LINES_CTE, sale_lines, table, with_ctes


def moves(spark: SparkSession, root: str) -> DataFrame:
    return V.clean_moves(table(spark, root, "stock_moves"))


def rates(spark: SparkSession, root: str) -> DataFrame:
    return V.consumption_rates(moves(spark, root))


def alerts(spark: SparkSession, root: str) -> DataFrame:
    return V.stock_alerts(table(spark, root, "store_stock"), rates(spark, root))


def recency(spark: SparkSession, root: str) -> DataFrame:
    orders = table(spark, root, "purchase_orders")
    return V.purchase_recency(repaired_purchase_lines(orders), orders)


def features(spark: SparkSession, root: str) -> DataFrame:
    return S.stockout_features(table(spark, root, "store_stock"), rates(spark, root), recency(spark, root))


MOVES_CTE = """mv AS (
  SELECT *, lower(trim(move_type)) = 'salida' AS is_out, CAST(timezone('UTC', moved_at) AS DATE) AS d
  FROM stock_moves WHERE supply_name IS NOT NULL AND quantity IS NOT NULL AND moved_at IS NOT NULL
    AND lower(trim(move_type)) IN ('entrada', 'salida')
)"""

RATES_CTE = """rates AS (
  SELECT store_id, supply_name, sum(quantity) FILTER (WHERE is_out) AS out_total,
    coalesce(sum(quantity) FILTER (WHERE is_out AND d >= (SELECT max(d) FROM mv) - 7), 0) AS out_7,
    coalesce(sum(quantity) FILTER (WHERE is_out AND d >= (SELECT max(d) FROM mv) - 30), 0) AS out_30,
    coalesce(sum(quantity) FILTER (WHERE is_out AND d >= (SELECT max(d) FROM mv) - 30), 0) / 30 AS rate,
    count(DISTINCT d) FILTER (WHERE is_out) AS active_days, max(d) FILTER (WHERE is_out) AS last_out
  FROM mv GROUP BY 1, 2 HAVING count(*) FILTER (WHERE is_out) > 0
)"""

ALERTS_CTE = """al0 AS (
  SELECT s.*, CASE WHEN r.rate IS NULL OR r.rate = 0 THEN 0.001 ELSE r.rate END AS rate
  FROM store_stock s LEFT JOIN rates r USING (store_id, supply_name) WHERE s.stock_current IS NOT NULL
), alerts AS (
  SELECT *, stock_current / rate AS days,
    CASE WHEN stock_max IS NOT NULL THEN round(100 * stock_current / greatest(stock_max, 1), 1) END AS fill_pct,
    CASE WHEN stock_current <= stock_min THEN 'critical' WHEN stock_current / rate <= 3 THEN 'urgent'
         WHEN stock_current / rate <= 7 THEN 'alert' WHEN stock_current / rate <= 14 THEN 'caution' ELSE 'normal' END AS level
  FROM al0
)"""

PURCHASE_LINES_CTE = "plines AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT order_id, supply{i}_name AS supply_name, {_repair_sql(f'supply{i}_qty')} AS qty, "
    f"{_repair_sql(f'supply{i}_unit_price')} AS unit_price, ordered_at FROM purchase_orders "
    f"WHERE supply{i}_name IS NOT NULL AND supply{i}_name <> ''" for i in range(1, 6)) + "\n)"

RECENCY_CTE = """rec AS (
  SELECT supply_name,
    CAST((SELECT max(CAST(timezone('UTC', ordered_at) AS DATE)) FROM purchase_orders)
         - max(CAST(timezone('UTC', ordered_at) AS DATE)) AS INTEGER) AS days_since,
    avg(unit_price) AS mean_price
  FROM plines WHERE ordered_at IS NOT NULL GROUP BY 1
)"""

FEATURES_CTE = """f0 AS (
  SELECT s.stock_id, s.store_id, s.supply_name, s.stock_current AS stock, coalesce(s.stock_min, 0) AS min,
    coalesce(s.stock_max, 0) AS max, s.stock_max IS NOT NULL AS has_max,
    greatest(coalesce(r.rate, 0), 0.001) AS rate, coalesce(r.out_7, 0) AS out_7, coalesce(r.out_30, 0) AS out_30,
    CAST(coalesce(r.active_days, 0) AS BIGINT) AS active_days, CAST(coalesce(c.days_since, 999) AS INTEGER) AS days_since,
    coalesce(c.mean_price, 0) AS unit_cost, r.store_id IS NOT NULL AS has_outflow
  FROM store_stock s LEFT JOIN rates r USING (store_id, supply_name) LEFT JOIN rec c ON c.supply_name = s.supply_name
  WHERE s.stock_current IS NOT NULL
), feats AS (
  SELECT *, stock / greatest(min, 0.1) AS min_ratio, stock / greatest(max, 0.1) AS max_ratio,
    CASE WHEN rate <= 0.001 THEN 1.0 ELSE out_7 / (7 * rate) END AS trend,
    CAST(CASE WHEN stock <= min OR stock / rate <= 7 THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM f0
)"""


def supply_turnover(spark: SparkSession, root: str) -> DataFrame:
    return V.supply_turnover(moves(spark, root))


SUPPLY_TURNOVER_SQL = with_ctes(MOVES_CTE, body="""
SELECT store_id, supply_name, sum(quantity) FILTER (WHERE is_out) AS out_qty, count(*) FILTER (WHERE is_out) AS out_moves,
  coalesce(sum(quantity) FILTER (WHERE NOT is_out), 0) AS in_qty,
  round(sum(quantity) FILTER (WHERE is_out) / greatest(coalesce(sum(quantity) FILTER (WHERE NOT is_out), 0), 0.001), 3) AS ratio,
  round(sum(quantity) FILTER (WHERE is_out) / greatest(coalesce(sum(quantity) FILTER (WHERE NOT is_out), 0), 0.001), 3) > 0.8 AS high
FROM mv GROUP BY 1, 2 HAVING count(*) FILTER (WHERE is_out) > 0""")


def purchase_consumption_gap(spark: SparkSession, root: str) -> DataFrame:
    return V.purchase_consumption_gap(moves(spark, root), repaired_purchase_lines(table(spark, root, "purchase_orders")))


PURCHASE_CONSUMPTION_GAP_SQL = with_ctes(MOVES_CTE, PURCHASE_LINES_CTE, """u AS (
  SELECT supply_name, sum(quantity) AS consumed FROM mv WHERE is_out GROUP BY 1
), b AS (SELECT supply_name, sum(qty) AS p FROM plines GROUP BY 1),
g AS (SELECT u.supply_name, consumed, coalesce(b.p, 0) AS purchased, consumed - coalesce(b.p, 0) AS gap
      FROM u LEFT JOIN b USING (supply_name))""", body="""
SELECT supply_name, consumed, purchased, gap, CASE WHEN gap > 0 THEN 'deficit' ELSE 'surplus' END AS direction
FROM g ORDER BY abs(gap) DESC, supply_name LIMIT 3""")


def stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    return V.stock_cover_days(table(spark, root, "store_stock"), moves(spark, root))


STOCK_COVER_DAYS_SQL = with_ctes(MOVES_CTE, """o AS (SELECT store_id, supply_name, sum(quantity) AS o FROM mv WHERE is_out GROUP BY 1, 2),
c AS (SELECT s.stock_id, round(s.stock_current / greatest(coalesce(o.o, 0) / 365, 0.001), 0) AS days
      FROM store_stock s LEFT JOIN o USING (store_id, supply_name) WHERE s.stock_current IS NOT NULL)""", body="""
SELECT stock_id, days, CASE WHEN days <= 7 THEN 'critical' WHEN days <= 14 THEN 'alert' WHEN days <= 30 THEN 'caution'
  ELSE 'normal' END AS level FROM c""")


def quarterly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return V.quarterly_seasonality(moves(spark, root))


QUARTERLY_SEASONALITY_SQL = with_ctes(MOVES_CTE, """q AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, sum(quantity) AS out_qty
  FROM mv WHERE is_out GROUP BY 1, 2
), s AS (SELECT count(*) AS k, stddev_samp(out_qty) AS sd, avg(out_qty) AS mu FROM q)""", body="""
SELECT year, quarter, out_qty, CASE WHEN k >= 2 THEN round(100 * sd / mu, 1) END AS cv_pct,
  CASE WHEN k >= 2 THEN round(100 * sd / mu, 1) END > 20 AS seasonal FROM q, s""")


def consumption_rates(spark: SparkSession, root: str) -> DataFrame:
    return rates(spark, root)


CONSUMPTION_RATES_SQL = with_ctes(MOVES_CTE, RATES_CTE, body="""
SELECT store_id, supply_name, out_total, out_7, out_30, rate, active_days, last_out FROM rates""")


def stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts(spark, root).select("stock_id", "rate", "days", "fill_pct", "level")


STOCK_ALERTS_SQL = with_ctes(MOVES_CTE, RATES_CTE, ALERTS_CTE, body="SELECT stock_id, rate, days, fill_pct, level FROM alerts")


def reorder_quantities(spark: SparkSession, root: str) -> DataFrame:
    return V.reorder_quantities(alerts(spark, root))


REORDER_QUANTITIES_SQL = with_ctes(MOVES_CTE, RATES_CTE, ALERTS_CTE, body="""
SELECT stock_id, level, greatest(0, stock_max - stock_current) AS suggested,
  greatest(0, stock_max - stock_current + 2 * rate) AS recommended FROM alerts WHERE stock_max IS NOT NULL""")


def purchase_recency(spark: SparkSession, root: str) -> DataFrame:
    return recency(spark, root)


PURCHASE_RECENCY_SQL = with_ctes(PURCHASE_LINES_CTE, RECENCY_CTE, body="SELECT supply_name, days_since, mean_price FROM rec")


def below_minimum_stock(spark: SparkSession, root: str) -> DataFrame:
    return V.below_minimum_stock(table(spark, root, "store_stock"))


BELOW_MINIMUM_STOCK_SQL = """SELECT stock_id, store_id, supply_name, stock_current - stock_min AS gap FROM store_stock
WHERE stock_current <= stock_min"""


def unreplenished_supplies(spark: SparkSession, root: str) -> DataFrame:
    bought = filled_slot_names(table(spark, root, "purchase_orders"), "supply", 5)
    return V.unreplenished_supplies(table(spark, root, "stock_moves"), bought)


UNREPLENISHED_SUPPLIES_SQL = """SELECT DISTINCT supply_name FROM stock_moves WHERE move_type = 'Salida' AND supply_name IS NOT NULL
  AND supply_name NOT IN (""" + " UNION ".join(
    f"SELECT supply{i}_name FROM purchase_orders WHERE supply{i}_name IS NOT NULL AND supply{i}_name <> ''"
    for i in range(1, 6)) + ")"


def deduct_stock_from_sales(spark: SparkSession, root: str) -> DataFrame:
    usage = V.recipe_usage(sale_lines(spark, root), unpivot_recipes(table(spark, root, "menu_products")))
    return V.deduct_stock(table(spark, root, "store_stock"), usage)


RECIPES_CTE = "recipes AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT product_name, supply{i}_name AS supply_name, supply{i}_qty AS qty FROM menu_products "
    f"WHERE supply{i}_name IS NOT NULL AND supply{i}_name <> ''" for i in range(1, 8)) + "\n)"

DEDUCT_STOCK_FROM_SALES_SQL = with_ctes(CURRENT_TICKETS_CTE, SALE_LINES_CTE, RECIPES_CTE, """u AS (
  SELECT l.store_id, r.supply_name, sum(l.qty * r.qty) AS used FROM lines l JOIN recipes r USING (product_name)
  WHERE l.product_name <> '' AND l.qty > 0 GROUP BY 1, 2
)""", body="""
SELECT s.stock_id, s.store_id, s.supply_name, coalesce(s.stock_current, 0) - coalesce(u.used, 0) AS stock_after
FROM store_stock s LEFT JOIN u USING (store_id, supply_name)""")


def stockout_features(spark: SparkSession, root: str) -> DataFrame:
    return features(spark, root).drop("has_max", "has_outflow")


STOCKOUT_FEATURES_SQL = with_ctes(MOVES_CTE, RATES_CTE, PURCHASE_LINES_CTE, RECENCY_CTE, FEATURES_CTE, body="""
SELECT stock_id, stock, rate, out_30, min_ratio, max_ratio, days_since, trend, label, store_id, supply_name, min, max,
  out_7, active_days, unit_cost FROM feats""")


def stock_training_grid(spark: SparkSession, root: str) -> DataFrame:
    return S.stock_training_grid(features(spark, root))


STOCK_TRAINING_GRID_SQL = with_ctes(MOVES_CTE, RATES_CTE, PURCHASE_LINES_CTE, RECENCY_CTE, FEATURES_CTE, """g AS (
  SELECT f.*, CAST(i AS INTEGER) AS step, i * 1.5 * max / 49 AS gstock FROM feats f, range(0, 50) t(i)
  WHERE has_outflow AND has_max
)""", body="""
SELECT stock_id, step, gstock AS stock, gstock / greatest(min, 0.1) AS min_ratio, gstock / greatest(max, 0.1) AS max_ratio,
  CAST(CASE WHEN gstock <= min OR gstock / rate <= 7 THEN 1 ELSE 0 END AS INTEGER) AS label,
  min, max, rate, out_7, out_30, active_days, days_since, unit_cost, trend FROM g""")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return S.stratified_split(features(spark, root), "label", "stock_id")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    j = features(spark, root).select("stock_id", "label").join(alerts(spark, root).select("stock_id", "level"), "stock_id")
    j = j.withColumn("predicted", F.when(F.col("level").isin("critical", "urgent", "alert"), 1).otherwise(0))
    return S.classification_metrics(j, "label", "predicted")


CLASSIFICATION_METRICS_SQL = with_ctes(MOVES_CTE, RATES_CTE, ALERTS_CTE, PURCHASE_LINES_CTE, RECENCY_CTE, FEATURES_CTE, """j AS (
  SELECT f.label = 1 AS a, a2.level IN ('critical', 'urgent', 'alert') AS p FROM feats f JOIN alerts a2 USING (stock_id)
), c AS (SELECT count(*) FILTER (WHERE a AND p) AS tp, count(*) FILTER (WHERE NOT a AND p) AS fp,
                count(*) FILTER (WHERE a AND NOT p) AS fn, count(*) FILTER (WHERE NOT a AND NOT p) AS tn FROM j),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS pr,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rc FROM c)""", body="""
SELECT tp, fp, fn, tn, round((tp + tn) / (tp + fp + fn + tn), 4) AS accuracy, round(pr, 4) AS precision,
  round(rc, 4) AS recall, round(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END, 4) AS f1 FROM m""")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    j = alerts(spark, root).select("stock_id", (-F.col("days")).alias("score")).join(
        features(spark, root).select("stock_id", "label"), "stock_id")
    return S.roc_auc(j, "label", "score")


ROC_AUC_SQL = with_ctes(MOVES_CTE, RATES_CTE, ALERTS_CTE, PURCHASE_LINES_CTE, RECENCY_CTE, FEATURES_CTE, """j AS (
  SELECT -a.days AS s, f.label FROM alerts a JOIN feats f USING (stock_id)
), pr AS (
  SELECT count(*) FILTER (WHERE p.s > n.s) + 0.5 * count(*) FILTER (WHERE p.s = n.s) AS w
  FROM (SELECT s FROM j WHERE label = 1) p, (SELECT s FROM j WHERE label = 0) n
), k AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM j)""", body="""
SELECT CASE WHEN P > 0 AND N > 0 THEN w / (P * N) END AS auc, P AS positives, N AS negatives FROM pr, k""")


# Smaller model sizes for the scheduled plans; the operators default to the full sizes.
FOLD_TREES, FINAL_TREES, BOOST_ROUNDS = 100, 200, 30


def _risk(spark: SparkSession, root: str):
    from brasa.operators import models as M
    feats = features(spark, root)
    return M.stockout_risk(S.stock_training_grid(feats), feats)


def stockout_risk(spark: SparkSession, root: str) -> DataFrame:
    return _risk(spark, root)[0]


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    from brasa.operators import models as M
    pairs = M.feature_importance(_risk(spark, root)[1], S.BASE_FEATURES)
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(ranked)], "feature string, importance double, rank int")


def extended_grid(spark: SparkSession, root: str) -> DataFrame:
    return S.stock_training_grid(features(spark, root), extended=True)


def stockout_boosting_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Validation error after each boosting round of the stock-out model, until it no longer falls."""
    from brasa.operators import models as M
    grid = S.stock_training_grid(features(spark, root)).withColumn("level_id", F.concat_ws(":", "stock_id", "step"))
    split = S.stratified_split(grid, "label", "level_id").select("level_id", "is_train")
    rows = M.assemble(grid.join(split, "level_id"), S.EXTENDED_FEATURES).select("features", "label_d", "is_train").persist()
    found = M.boosting_rounds(rows.where("is_train"), rows.where("NOT is_train"))
    return spark.createDataFrame(found, "round int, error double, best boolean")


def cross_validate_stockout(spark: SparkSession, root: str) -> DataFrame:
    from brasa.operators import models as M
    rows = M.cross_validate(extended_grid(spark, root), S.EXTENDED_FEATURES, "stock_id", fold_trees=FOLD_TREES,
                            rounds=BOOST_ROUNDS)
    folds = spark.createDataFrame(rows, "model string, fold int, f1 double")
    return folds.groupBy("model").agg(F.avg("f1").alias("mean_f1"), F.stddev_samp("f1").alias("sd_f1"),
                                      F.count(F.lit(1)).alias("folds"))


def stockout_model_comparison(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Forest, boosted trees and ridge logistic regression on the extended features: cross-validated
    F1 on a stratified 80% of the stock rows (with their grid levels) and metrics on the other 20%."""
    from brasa.operators import models as M
    feats = features(spark, root)
    split = S.stratified_split(feats, "label", "stock_id")
    grid = extended_grid(spark, root).join(split.select("stock_id", "is_train"), "stock_id")
    rows = M.compare_classifiers(grid.where("is_train"), grid.where("NOT is_train"), S.EXTENDED_FEATURES, "stock_id", folds,
                                 final_trees=FINAL_TREES, fold_trees=FOLD_TREES, rounds=BOOST_ROUNDS)
    return spark.createDataFrame(rows, "model string, cv_f1_mean double, cv_f1_sd double, tp bigint, fp bigint, fn bigint, "
                                       "tn bigint, accuracy double, precision double, recall double, f1 double, "
                                       "auc double, seconds double")


def recipe_usage_gap(spark: SparkSession, root: str) -> DataFrame:
    recipes = unpivot_recipes(products_by_name(table(spark, root, "menu_products")))
    return V.recipe_usage_gap(sale_lines(spark, root), recipes, moves(spark, root))


RECIPE_USAGE_GAP_SQL = with_ctes(CURRENT_TICKETS_CTE, SALE_LINES_CTE, """recipe AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT product_name, supply{i}_name AS supply_name, supply{i}_qty AS per FROM menu_products"
    f" WHERE supply{i}_name <> '' AND supply{i}_qty > 0 AND product_id IN (SELECT min(product_id) FROM menu_products GROUP BY product_name)"
    for i in range(1, 8)) + """
), e AS (
  SELECT l.store_id, r.supply_name, strftime(l.sold_utc, '%Y-%m') AS year_month, sum(l.qty * r.per) AS q
  FROM lines l JOIN recipe r USING (product_name) WHERE l.qty > 0 AND l.sold_utc IS NOT NULL GROUP BY ALL
), a AS (
  SELECT store_id, supply_name, strftime(timezone('UTC', moved_at), '%Y-%m') AS year_month, sum(quantity) AS q FROM stock_moves
  WHERE lower(trim(move_type)) = 'salida' AND quantity IS NOT NULL AND moved_at IS NOT NULL AND supply_name <> '' GROUP BY ALL
)""", body="""
SELECT store_id, supply_name, year_month, round(coalesce(e.q, 0), 3) AS expected, round(coalesce(a.q, 0), 3) AS actual,
       round(coalesce(a.q, 0) - coalesce(e.q, 0), 3) AS gap
FROM e FULL JOIN a USING (store_id, supply_name, year_month)""")


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    return V.stock_history(table(spark, root, "store_stock"), moves(spark, root))


def reorder_level_replay(spark: SparkSession, root: str) -> DataFrame:
    """Stock-outs and mean stock that other minimum levels would have given, per store and supply."""
    return V.reorder_level_replay(table(spark, root, "store_stock"), moves(spark, root))


STOCK_HISTORY_SQL = """WITH m AS (
  SELECT store_id, supply_name, CAST(timezone('UTC', moved_at) AS DATE) AS d, lower(trim(move_type)) AS t, quantity AS q FROM stock_moves
  WHERE lower(trim(move_type)) IN ('entrada', 'salida') AND quantity IS NOT NULL AND moved_at IS NOT NULL AND supply_name IS NOT NULL
), daily AS (
  SELECT store_id, supply_name, d, sum(CASE WHEN t = 'entrada' THEN q ELSE 0 END) AS i, sum(CASE WHEN t = 'salida' THEN q ELSE 0 END) AS o
  FROM m GROUP BY ALL
), days AS (
  SELECT store_id, supply_name, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM m), INTERVAL 1 DAY)) AS DATE) AS d
  FROM m GROUP BY store_id, supply_name
), h AS (
  SELECT *, coalesce(i, 0) AS i0, coalesce(o, 0) AS o0, coalesce(sum(coalesce(i, 0) - coalesce(o, 0)) OVER (
    PARTITION BY store_id, supply_name ORDER BY d ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS later
  FROM days LEFT JOIN daily USING (store_id, supply_name, d)
)
SELECT stock_id, d AS ds, round(i0, 3) AS in_qty, round(o0, 3) AS out_qty, round(stock_current - later, 3) AS closing,
       round(stock_current - later, 3) <= 0 AS out_of_stock
FROM store_stock JOIN h USING (store_id, supply_name) WHERE stock_current IS NOT NULL"""
