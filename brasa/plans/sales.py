"""Sales report plans over the current tickets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions.text import repair_number
from brasa.operators import reports as R
from brasa.operators.menu import categorize_by_keywords, products_by_name, products_of_category
from brasa.operators.tickets import current_versions, customer_totals, sale_basket_size as basket_size, unpivot_sale_lines as ticket_lines
from brasa.plans.common import (
    CURRENT_TICKETS_CTE, CUSTOMERS_CTE, MENU_CATEGORY_CTE, NAMED_CUSTOMER_SQL, SALE_LINES_CTE,
    current_tickets, sale_lines, table, with_ctes,
)


def category_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    menu = categorize_by_keywords(table(spark, root, "menu_products"))
    return R.category_month_revenue(sale_lines(spark, root), menu)


CATEGORY_MONTH_REVENUE_SQL = with_ctes(CURRENT_TICKETS_CTE, SALE_LINES_CTE, MENU_CATEGORY_CTE, body="""
SELECT m.cat AS category, CAST(month(l.sold_utc) AS INTEGER) AS month,
       coalesce(sum(l.line_subtotal), 0) AS revenue, count(*) AS lines
FROM lines l LEFT JOIN menu m ON l.product_name = m.product_name
WHERE l.sold_utc IS NOT NULL
GROUP BY 1, 2""")


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_weekday(current_tickets(spark, root))


SALES_BY_WEEKDAY_SQL = with_ctes(CURRENT_TICKETS_CTE, body="""
SELECT CAST(isodow(sold_utc) AS INTEGER) AS weekday, sum(total) AS total, count(*) AS count,
       round(avg(total), 2) AS mean
FROM cur WHERE sold_utc IS NOT NULL GROUP BY 1""")


def weekday_pattern(spark: SparkSession, root: str) -> DataFrame:
    return R.weekday_pattern(sales_by_weekday(spark, root))


WEEKDAY_PATTERN_SQL = with_ctes(CURRENT_TICKETS_CTE, """wd AS (
  SELECT CAST(isodow(sold_utc) AS INTEGER) AS weekday, sum(total) AS total, round(avg(total), 2) AS mean
  FROM cur WHERE sold_utc IS NOT NULL GROUP BY 1
)""", body="""
SELECT (SELECT weekday FROM wd ORDER BY mean DESC, weekday LIMIT 1) AS best_day,
       (SELECT weekday FROM wd ORDER BY mean ASC, weekday LIMIT 1) AS worst_day,
       max(mean) - min(mean) AS gap,
       round(100 * (1 - min(mean) / max(mean)), 1) AS gap_pct,
       round(max(mean) / min(mean), 2) AS ratio,
       round(100 * coalesce(sum(CASE WHEN weekday >= 6 THEN total END), 0) / sum(total), 1) AS weekend_share,
       round(100 * stddev_samp(mean) / avg(mean), 2) AS cv_pct
FROM wd""")


def ticket_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return R.ticket_by_payment(current_tickets(spark, root))


TICKET_BY_PAYMENT_SQL = with_ctes(CURRENT_TICKETS_CTE, body="""
SELECT pay_method, round(avg(total), 2) AS mean, count(*) AS count, sum(total) AS total
FROM cur GROUP BY 1""")


def payment_pattern(spark: SparkSession, root: str) -> DataFrame:
    return R.payment_pattern(ticket_by_payment(spark, root))


PAYMENT_PATTERN_SQL = with_ctes(CURRENT_TICKETS_CTE, """pm AS (
  SELECT pay_method, round(avg(total), 2) AS mean, count(*) AS count FROM cur
  WHERE pay_method IS NOT NULL GROUP BY 1
), lo AS (SELECT pay_method, mean FROM pm ORDER BY mean ASC, pay_method LIMIT 1),
hi AS (SELECT pay_method, mean FROM pm ORDER BY mean DESC, pay_method LIMIT 1)""", body="""
SELECT lo.pay_method AS low_method, hi.pay_method AS high_method, hi.mean - lo.mean AS gap,
       round(100 * (hi.mean - lo.mean) / (SELECT avg(mean) FROM pm), 2) AS gap_pct,
       round(100 * (SELECT sum(CASE WHEN pay_method IN ('Yape', 'Plin') THEN count ELSE 0 END) FROM pm)
             / (SELECT sum(count) FROM pm), 1) AS digital_share,
       round(100 * (SELECT sum(CASE WHEN pay_method = 'Efectivo' THEN count ELSE 0 END) FROM pm)
             / (SELECT sum(count) FROM pm), 1) AS cash_share
FROM lo, hi""")


def daily_sales_series(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_series(current_tickets(spark, root)).select("store_id", "ds", "y", "n")


DAILY_SERIES_CTE = """series AS (
  SELECT store_id, CAST(sold_utc AS DATE) AS ds, coalesce(sum(total), 0) AS y, count(*) AS n
  FROM cur WHERE sold_utc IS NOT NULL GROUP BY 1, 2
)"""

DAILY_SALES_SERIES_SQL = with_ctes(CURRENT_TICKETS_CTE, DAILY_SERIES_CTE, body="SELECT store_id, ds, y, n FROM series")


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_sales(current_tickets(spark, root))


MONTHLY_SALES_SQL = with_ctes(CURRENT_TICKETS_CTE, body="""
SELECT strftime(sold_utc, '%Y-%m') AS year_month, sum(total) AS total, count(*) AS count,
       round(avg(total), 2) AS mean
FROM cur WHERE sold_utc IS NOT NULL GROUP BY 1""")


def weekday_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.weekday_hour_counts(current_tickets(spark, root))


WEEKDAY_HOUR_COUNTS_SQL = with_ctes(CURRENT_TICKETS_CTE, body="""
SELECT CAST(isodow(sold_utc) AS INTEGER) AS weekday, CAST(hour(sold_utc) AS INTEGER) AS hour, count(*) AS count
FROM cur WHERE sold_utc IS NOT NULL GROUP BY 1, 2""")


def payment_weekday_contingency(spark: SparkSession, root: str) -> DataFrame:
    return R.payment_weekday_contingency(current_tickets(spark, root))


PAYMENT_WEEKDAY_CONTINGENCY_SQL = with_ctes(CURRENT_TICKETS_CTE, """c AS (
  SELECT pay_method, CAST(isodow(sold_utc) AS INTEGER) AS weekday, count(*) AS cnt
  FROM cur WHERE sold_utc IS NOT NULL AND pay_method IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT m.pay_method, CAST(d.weekday AS INTEGER) AS weekday FROM (SELECT DISTINCT pay_method FROM c) m,
  (SELECT unnest(range(1, 8)) AS weekday) d
), pk AS (
  SELECT pay_method, arg_min(weekday, (-cnt, weekday)) AS peak_day FROM c GROUP BY 1
)""", body="""
SELECT g.pay_method, g.weekday, CAST(coalesce(c.cnt, 0) AS BIGINT) AS count, pk.peak_day
FROM g LEFT JOIN c USING (pay_method, weekday) LEFT JOIN pk USING (pay_method)""")


def payment_mix_share(spark: SparkSession, root: str) -> DataFrame:
    return R.share_of_total(current_tickets(spark, root), "pay_method")


PAYMENT_MIX_SHARE_SQL = with_ctes(CURRENT_TICKETS_CTE, """k AS (
  SELECT coalesce(pay_method, 'Desconocido') AS pay_method, count(*) AS count FROM cur
  WHERE sold_utc IS NOT NULL
    AND CAST(sold_utc AS DATE) >= (SELECT max(CAST(sold_utc AS DATE)) FROM cur) - 6
  GROUP BY 1
), p AS (SELECT *, round(100 * count / sum(count) OVER (), 1) AS pct FROM k),
r AS (SELECT *, sum(pct) OVER (ORDER BY count DESC, pay_method ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM p)""",
                                  body="""
SELECT pay_method, count, pct, cum, coalesce(lag(cum) OVER (ORDER BY count DESC, pay_method), 0) AS prev,
       (cum + coalesce(lag(cum) OVER (ORDER BY count DESC, pay_method), 0)) / 2 AS mid
FROM r""")


def daily_close(spark: SparkSession, root: str, day=None) -> DataFrame:
    return R.daily_close(current_tickets(spark, root), day)


DAILY_CLOSE_SQL = with_ctes(CURRENT_TICKETS_CTE, body="""
SELECT store_id, count(*) AS count, coalesce(sum(total), 0) AS total FROM cur
WHERE CAST(sold_utc AS DATE) = (SELECT max(CAST(sold_utc AS DATE)) FROM cur)
GROUP BY 1""")


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return R.top_products(sale_lines(spark, root), current_tickets(spark, root))


TOP_PRODUCTS_SQL = with_ctes(CURRENT_TICKETS_CTE, SALE_LINES_CTE, body="""
SELECT product_name, sum(qty) AS units, count(*) AS lines, sum(line_subtotal) AS revenue FROM lines
WHERE sold_utc IS NOT NULL AND CAST(sold_utc AS DATE) >= (SELECT max(CAST(sold_utc AS DATE)) FROM cur) - 6
GROUP BY 1 ORDER BY units DESC NULLS LAST, product_name LIMIT 10""")


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return R.top_customers(customer_totals(current_tickets(spark, root)))


TOP_CUSTOMERS_SQL = with_ctes(CURRENT_TICKETS_CTE, CUSTOMERS_CTE, body="""
SELECT customer_name, spend, cnt AS count, round(mean_total, 2) AS mean FROM cust
ORDER BY spend DESC, customer_name LIMIT 10""")


def sales_by_seller(spark: SparkSession, root: str, seller: str | None = None) -> DataFrame:
    return R.sales_by_seller(current_tickets(spark, root), seller)


SALES_BY_SELLER_SQL = with_ctes(CURRENT_TICKETS_CTE, """s AS (
  SELECT staff_name, count(*) AS matches FROM cur WHERE staff_name IS NOT NULL
  GROUP BY 1 ORDER BY matches DESC, staff_name LIMIT 1
)""", body="""
SELECT c.ticket_id, c.sold_at, c.total, s.matches FROM cur c JOIN s USING (staff_name)
ORDER BY c.ticket_id LIMIT 10""")


def tickets_page(spark: SparkSession, root: str, page: int = 1, per_page: int = 25) -> DataFrame:
    cur = current_tickets(spark, root).select("ticket_id", "total")
    return R.paginate(cur, [F.col("total").desc_nulls_last(), F.col("ticket_id").asc()], page, per_page)


TICKETS_PAGE_SQL = with_ctes(CURRENT_TICKETS_CTE, body="""
SELECT ticket_id, total, (SELECT count(*) FROM cur) AS total_rows,
       CAST(greatest(1, ceil((SELECT count(*) FROM cur) / 25)) AS BIGINT) AS pages
FROM cur ORDER BY total DESC NULLS LAST, ticket_id LIMIT 25""")


def unpivot_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    return sale_lines(spark, root)


UNPIVOT_SALE_LINES_SQL = with_ctes(CURRENT_TICKETS_CTE, SALE_LINES_CTE, body="""
SELECT ticket_id, CAST(slot AS INTEGER) AS slot, product_name, qty, unit_price, line_subtotal, store_id, sold_at,
       customer_name, pay_method, sale_subtotal, sale_total FROM lines""")


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.executive_kpis(current_tickets(spark, root), table(spark, root, "store_stock"))


EXECUTIVE_KPIS_SQL = with_ctes(CURRENT_TICKETS_CTE, """b AS (
  SELECT *, CAST(sold_utc AS DATE) AS d, (SELECT max(CAST(sold_utc AS DATE)) FROM cur) AS a FROM cur
  WHERE sold_utc IS NOT NULL
), k AS (
  SELECT store_id,
    coalesce(sum(CASE WHEN d = a THEN total END), 0) AS day_total,
    count(CASE WHEN d = a THEN 1 END) AS day_count,
    coalesce(sum(CASE WHEN d = a - 1 THEN total END), 0) AS prev,
    coalesce(sum(CASE WHEN d >= a - 6 THEN total END), 0) AS week_total,
    count(CASE WHEN d >= a - 6 THEN 1 END) AS week_count,
    coalesce(sum(CASE WHEN d >= date_trunc('month', a) AND d <= a THEN total END), 0) AS month_total,
    count(DISTINCT CASE WHEN """ + NAMED_CUSTOMER_SQL + """ AND d >= a - 30 THEN customer_name END) AS active_customers
  FROM b GROUP BY 1
), low AS (SELECT store_id, count(*) AS low_stock FROM store_stock WHERE stock_current <= stock_min GROUP BY 1)""",
                               body="""
SELECT k.store_id, day_total, day_count, round(day_total / nullif(day_count, 0), 2) AS day_ticket,
  CASE WHEN prev > 0 THEN round(100 * (day_total - prev) / prev, 1) ELSE 0 END AS prev_change_pct,
  week_total, week_count, month_total, active_customers, CAST(coalesce(low_stock, 0) AS BIGINT) AS low_stock
FROM k LEFT JOIN low USING (store_id)""")


def category_demand(spark: SparkSession, root: str) -> DataFrame:
    menu = categorize_by_keywords(table(spark, root, "menu_products"))
    return R.category_demand(sale_lines(spark, root), menu)


CATEGORY_DEMAND_SQL = with_ctes(CURRENT_TICKETS_CTE, SALE_LINES_CTE, MENU_CATEGORY_CTE, body="""
SELECT m.cat AS category, avg(l.qty) AS mean_qty, stddev_samp(l.qty) AS sd_qty, count(*) AS lines,
       sum(l.qty) AS units, avg(m.price) AS mean_price, avg(m.price) * sum(l.qty) AS est_revenue
FROM lines l JOIN menu m ON l.product_name = m.product_name GROUP BY 1""")


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    return R.unsold_products(table(spark, root, "menu_products"), sale_lines(spark, root))


UNSOLD_PRODUCTS_SQL = with_ctes(CURRENT_TICKETS_CTE, SALE_LINES_CTE, body="""
SELECT product_id, product_name FROM menu_products m
WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.product_name = m.product_name)""")


def customer_product_variety(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_product_variety(sale_lines(spark, root))


CUSTOMER_PRODUCT_VARIETY_SQL = with_ctes(CURRENT_TICKETS_CTE, SALE_LINES_CTE, body=f"""
SELECT customer_name, count(DISTINCT CASE WHEN product_name <> '' AND product_name <> 'NO_ESPECIFICADO'
                                     THEN product_name END) AS products
FROM lines WHERE {NAMED_CUSTOMER_SQL} GROUP BY 1""")


def sale_basket_size(spark: SparkSession, root: str) -> DataFrame:
    return basket_size(current_tickets(spark, root), sale_lines(spark, root))


SALE_BASKET_SIZE_SQL = with_ctes(CURRENT_TICKETS_CTE, SALE_LINES_CTE, """per AS (
  SELECT ticket_id, count(*) AS lines, coalesce(sum(qty), 0) AS units, count(DISTINCT product_name) AS dp
  FROM lines GROUP BY 1
)""", body="""
SELECT c.ticket_id, CAST(coalesce(per.lines, 1) AS BIGINT) AS lines,
       CASE WHEN per.lines IS NULL THEN 1.0 ELSE per.units END AS units,
       CAST(coalesce(per.dp, 1) AS BIGINT) AS distinct_products
FROM cur c LEFT JOIN per USING (ticket_id)""")


def one_hot_payment(spark: SparkSession, root: str) -> DataFrame:
    cur = current_tickets(spark, root)
    levels = [r[0] for r in cur.where(F.col("pay_method").isNotNull()).select("pay_method").distinct()
              .orderBy("pay_method").limit(1001).collect()]
    if len(levels) > 1000:
        raise ValueError("pay_method has over 1000 levels; one-hot columns would not be a sensible schema")
    main = ["Efectivo", "Yape", "Plin", "Tarjeta", "Transferencia"]
    ordered = [lv for lv in main if lv in levels] + [lv for lv in levels if lv not in main]
    return R.one_hot(cur, "pay_method", "pm_", ordered, "ticket_id")


def staff_workload(spark: SparkSession, root: str) -> DataFrame:
    orders = table(spark, root, "purchase_orders").withColumn("total_cost", repair_number("total_cost"))
    return R.staff_workload(current_tickets(spark, root), orders)


def _repaired_cost_sql() -> str:
    lead = "regexp_extract(regexp_replace(total_cost, '[^0-9.\\-]', '', 'g'), '^[0-9]*\\.?[0-9]*', 0)"
    return f"CASE WHEN regexp_matches({lead}, '[0-9]') THEN TRY_CAST({lead} AS DOUBLE) END"


STAFF_WORKLOAD_SQL = with_ctes(CURRENT_TICKETS_CTE, f"""s AS (
  SELECT staff_name, count(*) AS sales, sum(total) AS st, round(avg(total), 2) AS mt FROM cur
  WHERE staff_name IS NOT NULL GROUP BY 1
), p AS (
  SELECT staff_name, count(*) AS orders, sum({_repaired_cost_sql()}) AS cost FROM purchase_orders
  WHERE staff_name IS NOT NULL GROUP BY 1
)""", body="""
SELECT coalesce(s.staff_name, p.staff_name) AS staff_name, CAST(coalesce(s.sales, 0) AS BIGINT) AS sales,
  coalesce(s.st, 0) AS sales_total, coalesce(s.mt, 0) AS mean_ticket, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
  coalesce(p.cost, 0) AS cost, CAST(coalesce(s.sales, 0) + coalesce(p.orders, 0) AS BIGINT) AS actions,
  coalesce(s.st, 0) + coalesce(p.cost, 0) AS amount
FROM s FULL JOIN p ON s.staff_name = p.staff_name""")


def category_stats_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Category demand per store of the second chain, whose tickets come from several stores at every size."""
    lines = ticket_lines(current_versions(table(spark, root, "chain_tickets")))
    return R.category_stats_by_store(lines, products_by_name(categorize_by_keywords(table(spark, root, "menu_products"))))


CATEGORY_STATS_BY_STORE_SQL = with_ctes(CURRENT_TICKETS_CTE.replace("FROM tickets", "FROM chain_tickets"), SALE_LINES_CTE, MENU_CATEGORY_CTE, """s AS (
  SELECT l.store_id, m.cat AS category, count(*) AS lines, coalesce(sum(l.qty), 0) AS units, avg(l.qty) AS mean_qty,
         stddev_samp(l.qty) AS sd_qty, avg(m.price) AS mean_price
  FROM lines l JOIN menu m USING (product_name)
  WHERE m.product_id IN (SELECT min(product_id) FROM menu_products GROUP BY product_name) GROUP BY ALL
)""", body="""
SELECT *, mean_price * units AS est_revenue, units / nullif(sum(units) OVER (PARTITION BY store_id), 0) AS units_share FROM s""")


def dashboard_monthly_view(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_months(current_versions(table(spark, root, "chain_tickets")))


DASHBOARD_MONTHLY_VIEW_SQL = with_ctes(CURRENT_TICKETS_CTE.replace("FROM tickets", "FROM chain_tickets"), body="""
SELECT store_id, strftime(sold_utc, '%Y-%m') AS year_month, round(coalesce(sum(total), 0), 2) AS total, count(*) AS count,
       round(avg(total), 2) AS mean
FROM cur WHERE sold_utc IS NOT NULL GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY year_month DESC) <= 12""")


def products_by_category(spark: SparkSession, root: str, category: str = "Bebida") -> DataFrame:
    return products_of_category(categorize_by_keywords(table(spark, root, "menu_products")), category)


PRODUCTS_BY_CATEGORY_SQL = with_ctes(MENU_CATEGORY_CTE, body="SELECT product_id, product_name, cat AS category, price, CAST("
                                     + " + ".join(f"CASE WHEN supply{i}_name <> '' THEN 1 ELSE 0 END" for i in range(1, 8))
                                     + " AS INTEGER) AS recipe_size\nFROM menu WHERE cat = 'Bebida'")


def melt_measures(spark: SparkSession, root: str) -> DataFrame:
    """Four report tables as (name, value) rows for charts."""
    return reduce(DataFrame.unionByName, [
        R.melt_measures(plan(spark, root), plan.__name__, item) for plan, item in
        [(staff_workload, "staff_name"), (category_demand, "category"), (ticket_by_payment, "pay_method"), (sales_by_weekday, "weekday")]])


MELT_MEASURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS result, CAST({item} AS VARCHAR) AS item, '{measure}' AS measure, CAST({measure} AS DOUBLE) AS value FROM ({sql})"
    for name, item, measures, sql in [
        ("staff_workload", "staff_name", "sales sales_total mean_ticket orders cost actions amount", STAFF_WORKLOAD_SQL),
        ("category_demand", "category", "mean_qty sd_qty lines units mean_price est_revenue", CATEGORY_DEMAND_SQL),
        ("ticket_by_payment", "pay_method", "mean count total", TICKET_BY_PAYMENT_SQL),
        ("sales_by_weekday", "weekday", "total count mean", SALES_BY_WEEKDAY_SQL)]
    for measure in measures.split())
