"""Significance tests over the current tickets and the verdicts of the business patterns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions.calendar import iso_weekday
from brasa.operators import concentration as K
from brasa.operators import inventory as V
from brasa.operators import reports as R
from brasa.operators import stats as S
from brasa.operators.tickets import customer_totals
from brasa.plans.cleaning import filled_slot_names
from brasa.plans.common import CURRENT_TICKETS_CTE, CUSTOMERS_CTE, SALE_LINES_CTE, current_tickets, sale_lines, table, with_ctes
from brasa.plans.inventory import moves


def dated_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current tickets with a sale time and a total."""
    return current_tickets(spark, root).where(F.col("sold_at").isNotNull() & F.col("total").isNotNull())


ANOVA_FACTORS = ["weekday", "pay_method", "staff_name"]


def anova_factors() -> dict:
    return {"weekday": iso_weekday("sold_at"), "pay_method": F.col("pay_method"), "staff_name": F.col("staff_name")}


def anova_oneway(spark: SparkSession, root: str) -> DataFrame:
    sales = dated_sales(spark, root)
    return reduce(DataFrame.unionByName, [S.anova_oneway(sales, "total", f, name) for name, f in anova_factors().items()])


_DATED_CTE = "ds AS (SELECT *, CAST(isodow(sold_utc) AS INTEGER) AS weekday FROM cur WHERE sold_utc IS NOT NULL AND total IS NOT NULL)"


def _anova_sql(factor: str) -> str:
    return f"""SELECT '{factor}' AS factor, (ssb / (k - 1)) / (ssw / (n - k)) AS f, CAST(k - 1 AS BIGINT) AS df1,
  CAST(n - k AS BIGINT) AS df2 FROM (
  SELECT count(*) AS k, sum(gn) AS n, sum(gn * (gm - gg) ^ 2) AS ssb, sum((gn - 1) * coalesce(gv, 0)) AS ssw FROM (
    SELECT count(*) AS gn, avg(total) AS gm, var_samp(total) AS gv,
      sum(sum(total)) OVER () / sum(count(*)) OVER () AS gg FROM ds WHERE {factor} IS NOT NULL GROUP BY {factor}))"""


ANOVA_ONEWAY_STATISTICS_SQL = with_ctes(CURRENT_TICKETS_CTE, _DATED_CTE, body="\nUNION ALL\n".join(
    _anova_sql(f) for f in ANOVA_FACTORS))


def ttest_vs_global(spark: SparkSession, root: str) -> DataFrame:
    return S.ttest_vs_global(dated_sales(spark, root), "total", "pay_method")


TTEST_VS_GLOBAL_STATISTICS_SQL = with_ctes(CURRENT_TICKETS_CTE, _DATED_CTE, body="""
SELECT pay_method, count(*) AS n, avg(total) AS mean,
  CASE WHEN stddev_samp(total) > 0 THEN (avg(total) - (SELECT avg(total) FROM ds)) / (stddev_samp(total) / sqrt(count(*))) END AS t,
  CAST(count(*) - 1 AS BIGINT) AS df
FROM ds WHERE pay_method IS NOT NULL GROUP BY 1 HAVING count(*) >= 2""")


def ttest_cash_digital(spark: SparkSession, root: str) -> DataFrame:
    m = F.col("pay_method")
    return S.ttest_welch(dated_sales(spark, root), "total", m.isin(*R.CASH_METHODS), m.isin(*R.DIGITAL_METHODS))


TTEST_CASH_DIGITAL_STATISTICS_SQL = with_ctes(CURRENT_TICKETS_CTE, _DATED_CTE, """m AS (
  SELECT avg(total) FILTER (WHERE pay_method = 'Efectivo') AS ma, var_samp(total) FILTER (WHERE pay_method = 'Efectivo') AS va,
    count(*) FILTER (WHERE pay_method = 'Efectivo') AS na,
    avg(total) FILTER (WHERE pay_method IN ('Yape', 'Plin')) AS mb, var_samp(total) FILTER (WHERE pay_method IN ('Yape', 'Plin')) AS vb,
    count(*) FILTER (WHERE pay_method IN ('Yape', 'Plin')) AS nb FROM ds
)""", body="""
SELECT ma AS mean_cash, mb AS mean_digital, ma - mb AS diff, (ma - mb) / sqrt(va / na + vb / nb) AS t,
  (va / na + vb / nb) ^ 2 / ((va / na) ^ 2 / (na - 1) + (vb / nb) ^ 2 / (nb - 1)) AS df FROM m""")


def chisq_uniform_weekday(spark: SparkSession, root: str) -> DataFrame:
    sales = current_tickets(spark, root).where(F.col("sold_at").isNotNull())
    return S.chisq_uniform(sales, iso_weekday("sold_at"))


CHISQ_UNIFORM_WEEKDAY_STATISTICS_SQL = with_ctes(CURRENT_TICKETS_CTE, """c AS (
  SELECT isodow(sold_utc) AS w, count(*) AS o FROM cur WHERE sold_utc IS NOT NULL GROUP BY 1
), t AS (SELECT sum(o) AS n, count(*) AS k FROM c)""", body="""
SELECT sum((o - n / k) ^ 2 / (n / k)) AS chi2, CAST(any_value(k) - 1 AS BIGINT) AS df FROM c, t""")


def chisq_payment_weekday(spark: SparkSession, root: str) -> DataFrame:
    sales = current_tickets(spark, root).where(F.col("sold_at").isNotNull() & F.col("pay_method").isNotNull())
    return S.chisq_independence(sales, F.col("pay_method"), iso_weekday("sold_at"))


CHISQ_PAYMENT_WEEKDAY_STATISTICS_SQL = with_ctes(CURRENT_TICKETS_CTE, """c AS (
  SELECT pay_method AS r, isodow(sold_utc) AS c, count(*) AS o FROM cur
  WHERE sold_utc IS NOT NULL AND pay_method IS NOT NULL GROUP BY 1, 2
), rt AS (SELECT r, sum(o) AS rt FROM c GROUP BY 1), ct AS (SELECT c, sum(o) AS ct FROM c GROUP BY 1),
g AS (SELECT rt.r, ct.c, rt.rt, ct.ct, coalesce(c.o, 0) AS o FROM rt CROSS JOIN ct LEFT JOIN c ON c.r = rt.r AND c.c = ct.c),
n AS (SELECT sum(o) AS n, count(DISTINCT r) AS nr, count(DISTINCT c) AS nc FROM g)""", body="""
SELECT sum((o - rt * ct / n) ^ 2 / (rt * ct / n)) AS chi2, CAST((any_value(nr) - 1) * (any_value(nc) - 1) AS BIGINT) AS df
FROM g, n""")


def price_units(spark: SparkSession, root: str) -> DataFrame:
    menu = table(spark, root, "menu_products")
    units = sale_lines(spark, root).groupBy("product_name").agg(F.sum("qty").alias("_u"))
    return menu.join(units, "product_name", "left").select(
        "product_name", "price", F.coalesce("_u", F.lit(0.0)).alias("units"))


def correlation_price_units(spark: SparkSession, root: str) -> DataFrame:
    return S.correlation_test(price_units(spark, root), "price", "units")


CORRELATION_PRICE_UNITS_STATISTICS_SQL = with_ctes(CURRENT_TICKETS_CTE, SALE_LINES_CTE, """u AS (
  SELECT m.price AS x, coalesce(sum(l.qty), 0) AS y FROM menu_products m LEFT JOIN lines l ON l.product_name = m.product_name
  WHERE m.price IS NOT NULL GROUP BY m.product_id, m.price
)""", body="""
SELECT count(*) AS n, corr(y, x) AS r, corr(y, x) * sqrt((count(*) - 2) / (1 - corr(y, x) ^ 2)) AS t FROM u""")


def staff_load_ticket(spark: SparkSession, root: str) -> DataFrame:
    return dated_sales(spark, root).where(F.col("staff_name").isNotNull()).groupBy("staff_name").agg(
        F.count(F.lit(1)).cast("double").alias("load"), F.avg("total").alias("ticket"))


def correlation_staff_load_ticket(spark: SparkSession, root: str) -> DataFrame:
    return S.correlation_test(staff_load_ticket(spark, root), "load", "ticket")


CORRELATION_STAFF_LOAD_TICKET_STATISTICS_SQL = with_ctes(CURRENT_TICKETS_CTE, _DATED_CTE, """s AS (
  SELECT CAST(count(*) AS DOUBLE) AS x, avg(total) AS y FROM ds WHERE staff_name IS NOT NULL GROUP BY staff_name
)""", body="""
SELECT count(*) AS n, corr(y, x) AS r, corr(y, x) * sqrt((count(*) - 2) / (1 - corr(y, x) ^ 2)) AS t FROM s""")


def linear_trend_spend(spark: SparkSession, root: str) -> DataFrame:
    cust = customer_totals(current_tickets(spark, root)).withColumn("count", F.col("count").cast("double"))
    return S.linear_trend(cust, "count", "spend")


LINEAR_TREND_SPEND_SQL = with_ctes(CURRENT_TICKETS_CTE, CUSTOMERS_CTE, body="""
SELECT count(*) AS n, regr_slope(spend, cnt) AS slope, regr_intercept(spend, cnt) AS intercept,
  sqrt((regr_syy(spend, cnt) - regr_slope(spend, cnt) * regr_sxy(spend, cnt)) / (count(*) - 2) / regr_sxx(spend, cnt)) AS slope_se,
  regr_r2(spend, cnt) AS r2 FROM cust""")


def _verdict(df: DataFrame, value, pattern: str, criterion: str, passed) -> DataFrame:
    return df.select(F.lit(pattern).alias("pattern"), F.lit(criterion).alias("criterion"),
                     value.cast("double").alias("value")).withColumn("passed", F.coalesce(passed(F.col("value")), F.lit(False)))


def pattern_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Fixed thresholds applied to the weekday, payment, customer, staff, product and supply findings."""
    cur = current_tickets(spark, root)
    sales = dated_sales(spark, root)
    anova = {n: S.anova_oneway(sales, "total", f, n) for n, f in anova_factors().items()}
    wp = R.weekday_pattern(R.sales_by_weekday(cur))
    pp = R.payment_pattern(R.ticket_by_payment(cur))
    cust = customer_totals(cur)
    cs = K.concentration_summary(cust)
    g_cust = K.gini_index(cust.select("customer_name", F.col("spend").alias("v")), "customer_name", "v", "c")
    staff = K.staff_loads(cur)
    g_staff = K.gini_index(staff, "staff_name", "value", "s")
    top3 = K.top_share(staff, "staff_name", "value", 3)
    units = sale_lines(spark, root).groupBy("product_name").agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("v"))
    g_units = K.gini_index(units, "product_name", "v", "p")
    corr = S.correlation_test(price_units(spark, root), "price", "units")
    unsold = R.unsold_products(table(spark, root, "menu_products"), sale_lines(spark, root)).agg(F.count(F.lit(1)).alias("v"))
    mv = moves(spark, root)
    turnover = V.supply_turnover(mv, keys=("supply_name",)).agg(F.avg("ratio").alias("v"))
    cover = V.stock_cover_days(table(spark, root, "store_stock"), mv).agg(F.count_if(F.col("days") <= 7).alias("v"))
    seasonal = V.quarterly_seasonality(mv).agg(F.first("cv_pct").alias("v"))
    bought = filled_slot_names(table(spark, root, "purchase_orders"), "supply", 5)
    unrep = V.unreplenished_supplies(table(spark, root, "stock_moves"), bought).agg(F.count(F.lit(1)).alias("v"))
    rows = [
        _verdict(anova["weekday"], F.col("p"), "weekday", "anova_p < 0.05", lambda v: v < 0.05),
        _verdict(wp, F.col("cv_pct"), "weekday", "cv_pct < 5", lambda v: v < 5),
        _verdict(wp, F.col("ratio"), "weekday", "best_worst_ratio > 1.10", lambda v: v > 1.10),
        _verdict(anova["pay_method"], F.col("p"), "payment", "anova_p < 0.05", lambda v: v < 0.05),
        _verdict(pp, F.col("gap"), "payment", "ticket_gap > 5", lambda v: v > 5),
        _verdict(pp, F.col("digital_share"), "payment", "digital_share > 30", lambda v: v > 30),
        _verdict(cs, F.col("top_share"), "customers", "top20_share >= 80", lambda v: v >= 80),
        _verdict(g_cust, F.col("gini"), "customers", "gini > 0.6 high", lambda v: v > 0.6),
        _verdict(g_cust, F.col("gini"), "customers", "gini > 0.4 moderate", lambda v: v > 0.4),
        _verdict(cs, F.col("freq_ratio"), "customers", "frequency_ratio > 2", lambda v: v > 2),
        _verdict(anova["staff_name"], F.col("p"), "staff", "anova_p < 0.05", lambda v: v < 0.05),
        _verdict(g_staff, F.col("gini"), "staff", "gini > 0.3", lambda v: v > 0.3),
        _verdict(top3, F.col("share"), "staff", "top3_share > 40 risk", lambda v: v > 40),
        _verdict(top3, F.col("share"), "staff", "top3_share > 25 partial", lambda v: v > 25),
        _verdict(g_units, F.col("gini"), "products", "gini > 0.5", lambda v: v > 0.5),
        _verdict(corr, F.col("r"), "products", "price_units_r < 0", lambda v: v < 0),
        _verdict(unsold, F.col("v"), "products", "unsold = 0", lambda v: v == 0),
        _verdict(turnover, F.col("v"), "supplies", "mean_turnover > 0.80", lambda v: v > 0.80),
        _verdict(cover, F.col("v"), "supplies", "supplies_cover_le_7_days > 0", lambda v: v > 0),
        _verdict(seasonal, F.col("v"), "supplies", "quarterly_cv > 20", lambda v: v > 20),
        _verdict(unrep, F.col("v"), "supplies", "unreplenished = 0", lambda v: v == 0),
    ]
    return reduce(DataFrame.unionByName, rows)
