"""Type repair, cleaning and dimension plans over the raw sheets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions.text import is_filled, parse_money, repair_number
from brasa.operators import cleaning as C
from brasa.operators.menu import categorize_by_keywords, unpivot_recipes as recipe_rows
from brasa.operators.purchases import NUMERIC_COLUMNS, unpivot_purchase_lines as purchase_rows
from brasa.plans.common import CURRENT_TICKETS_CTE, MENU_CATEGORY_CTE, current_tickets, table, with_ctes
from brasa.sources.tables import SCHEMAS

from pyspark.sql import types as T


def parse_payment_amounts(spark: SparkSession, root: str) -> DataFrame:
    pays = table(spark, root, "ticket_payments")
    return C.parse_currency_columns(pays, ["amount_received", "amount_paid"], "payment_id")


def _money_sql(c: str) -> str:
    rest = f"trim(regexp_replace({c}, '^\\s*[sS]/\\.?\\s*', ''))"
    return f"CASE WHEN regexp_matches({rest}, '^-?(\\d+\\.?\\d*|\\.\\d+)$') THEN TRY_CAST({rest} AS DOUBLE) END"


PARSE_PAYMENT_AMOUNTS_SQL = f"""
SELECT payment_id, {_money_sql('amount_received')} AS amount_received, {_money_sql('amount_paid')} AS amount_paid,
       amount_received IS NOT NULL AND ({_money_sql('amount_received')}) IS NULL AS received_bad,
       amount_paid IS NOT NULL AND ({_money_sql('amount_paid')}) IS NULL AS paid_bad
FROM ticket_payments"""


def repair_purchase_numbers(spark: SparkSession, root: str) -> DataFrame:
    return C.repair_numbers(table(spark, root, "purchase_orders"), NUMERIC_COLUMNS, "order_id")


def _repair_sql(c: str) -> str:
    lead = f"regexp_extract(regexp_replace({c}, '[^0-9.\\-]', '', 'g'), '^[0-9]*\\.?[0-9]*', 0)"
    return f"CASE WHEN regexp_matches({lead}, '[0-9]') THEN TRY_CAST({lead} AS DOUBLE) END"


REPAIR_PURCHASE_NUMBERS_SQL = "SELECT order_id, " + ", ".join(
    f"{_repair_sql(c)} AS {c}" for c in NUMERIC_COLUMNS) + " FROM purchase_orders"


def detect_column_types(spark: SparkSession, root: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        C.detect_column_types(table(spark, root, t), t) for t in ["ticket_payments", "purchase_orders"]])


def _detect_sql(t: str, c: str) -> str:
    ne = f"{c} IS NOT NULL AND {c} <> ''"
    words = " OR ".join(f"contains(lower('{c}'), '{w}')" for w in C.DIRTY_NUMBER_WORDS)
    return f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
  CASE WHEN count({c}) > 0 AND count_if(regexp_matches({c}, '{C.ISO_DATE_PATTERN}')) > 0.9 * count({c}) THEN 'date'
       WHEN count_if(regexp_matches({c}, '^\\s*[sS]/')) > 0 THEN 'currency'
       WHEN count_if({ne} AND NOT regexp_matches({c}, '{C.PLAIN_NUMBER}')) > 0
        AND count_if({ne} AND regexp_matches({c}, '{C.PLAIN_NUMBER}')) > count_if({ne} AND NOT regexp_matches({c}, '{C.PLAIN_NUMBER}'))
        AND ({words}) THEN 'dirty_number'
       ELSE 'text' END AS detected,
  count({c}) AS non_null, count_if({ne} AND NOT regexp_matches({c}, '{C.PLAIN_NUMBER}')) AS failing
FROM {t}"""


DETECT_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    _detect_sql(t, f.name) for t in ["ticket_payments", "purchase_orders"]
    for f in SCHEMAS[t].fields if isinstance(f.dataType, T.StringType))


def impute_group_median(spark: SparkSession, root: str) -> DataFrame:
    return C.impute_group_median(current_tickets(spark, root), "total", ["pay_method"], "ticket_id")


IMPUTE_GROUP_MEDIAN_SQL = with_ctes(CURRENT_TICKETS_CTE, "g AS (SELECT pay_method, median(total) AS med FROM cur GROUP BY 1)",
                                    body="""
SELECT c.ticket_id, c.total, coalesce(c.total, g.med) AS total_filled, c.total IS NULL AS was_null,
       CASE WHEN c.total IS NULL AND g.med IS NOT NULL THEN 'mediana_grupo' END AS reason
FROM cur c LEFT JOIN g ON c.pay_method IS NOT DISTINCT FROM g.pay_method""")


def flag_outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    return C.flag_outliers_iqr(current_tickets(spark, root), "total", ["pay_method"], "ticket_id", minimum=0.0)


FLAG_OUTLIERS_IQR_SQL = with_ctes(CURRENT_TICKETS_CTE, """g AS (
  SELECT pay_method, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3 FROM cur GROUP BY 1
), f AS (SELECT pay_method, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM g),
r AS (
  SELECT c.ticket_id, c.total, f.lo, f.hi,
    CASE WHEN c.total < 0 THEN 'REGLA_NEGOCIO' WHEN c.total < f.lo THEN 'IQR_INFERIOR'
         WHEN c.total > f.hi THEN 'IQR_SUPERIOR' END AS reason
  FROM cur c LEFT JOIN f ON c.pay_method IS NOT DISTINCT FROM f.pay_method
)""", body="SELECT ticket_id, total, reason IS NOT NULL AS is_outlier, reason, lo AS lower_fence, hi AS upper_fence FROM r")


def winsorize_iqr(spark: SparkSession, root: str) -> DataFrame:
    return C.winsorize_iqr(table(spark, root, "stock_moves"), "quantity", ["move_type"], "move_id")


WINSORIZE_IQR_SQL = """WITH g AS (
  SELECT move_type, count(quantity) AS n, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
  FROM stock_moves WHERE move_type IS NOT NULL GROUP BY 1
), m AS (
  SELECT s.move_id, s.quantity,
    CASE WHEN g.n >= 10 AND g.q3 > g.q1 AND s.quantity IS NOT NULL
         THEN least(greatest(s.quantity, greatest(0, g.q1 - 3 * (g.q3 - g.q1))), g.q3 + 3 * (g.q3 - g.q1))
         ELSE s.quantity END AS quantity_clipped
  FROM stock_moves s LEFT JOIN g ON s.move_type = g.move_type
)
SELECT move_id, quantity, quantity_clipped, coalesce(quantity_clipped <> quantity, false) AS clipped FROM m"""


def zscore_by_group(spark: SparkSession, root: str) -> DataFrame:
    return C.zscore_by_group(current_tickets(spark, root), "total", ["pay_method"], "ticket_id")


ZSCORE_BY_GROUP_SQL = with_ctes(CURRENT_TICKETS_CTE, """g AS (
  SELECT pay_method, avg(total) AS mu, stddev_samp(total) AS sd FROM cur GROUP BY 1
)""", body="""
SELECT c.ticket_id, c.total, CASE WHEN g.sd > 0 THEN round((c.total - g.mu) / g.sd, 4) END AS z
FROM cur c LEFT JOIN g ON c.pay_method IS NOT DISTINCT FROM g.pay_method""")

STOCK_LEVEL_COLUMNS = ["stock_current", "stock_min", "stock_max"]


def scaling_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return C.scaling_dictionary(table(spark, root, "store_stock"), STOCK_LEVEL_COLUMNS)


SCALING_DICTIONARY_SQL = "\nUNION ALL\n".join(f"""SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_samp({c}) AS sd,
  min({c}) AS min, max({c}) AS max,
  CASE WHEN stddev_samp({c}) <> 0 THEN (min({c}) - avg({c})) / stddev_samp({c}) ELSE 0 END AS z_min,
  CASE WHEN stddev_samp({c}) <> 0 THEN (max({c}) - avg({c})) / stddev_samp({c}) ELSE 0 END AS z_max
FROM store_stock""" for c in STOCK_LEVEL_COLUMNS)

NULL_REPORT_TABLES = ["tickets", "stock_moves", "purchase_orders", "store_stock"]


def null_report(spark: SparkSession, root: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [C.null_profile(table(spark, root, t), t) for t in NULL_REPORT_TABLES])


def _kind(dt) -> str:
    if isinstance(dt, (T.TimestampType, T.DateType)):
        return "timestamp"
    if isinstance(dt, T.NumericType):
        return "number"
    return "string" if isinstance(dt, T.StringType) else "other"


NULL_REPORT_SQL = "WITH p AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{_kind(f.dataType)}' AS kind, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls_before, count(*) AS n FROM {t}"
    for t in NULL_REPORT_TABLES for f in SCHEMAS[t].fields
) + """
), q AS (
  SELECT *, round(100 * nulls_before / n, 1) AS pct FROM p WHERE nulls_before > 0
), m AS (
  SELECT *, CASE WHEN regexp_matches(column_name, '^(product|supply)[2-9]_|^unnamed_') THEN 'structural'
    WHEN pct > 80 OR kind = 'timestamp' THEN 'skipped' WHEN kind = 'number' THEN 'median'
    WHEN kind = 'string' THEN 'NO_ESPECIFICADO' ELSE 'skipped' END AS method FROM q
)
SELECT table_name, column_name, nulls_before, pct, method,
  CASE WHEN method IN ('median', 'NO_ESPECIFICADO') THEN CAST(0 AS BIGINT) ELSE nulls_before END AS nulls_after FROM m"""


def categorize_products(spark: SparkSession, root: str) -> DataFrame:
    return categorize_by_keywords(table(spark, root, "menu_products")).select("product_id", "product_name", "category")


CATEGORIZE_PRODUCTS_SQL = with_ctes(MENU_CATEGORY_CTE, body="SELECT product_id, product_name, cat AS category FROM menu")


def unpivot_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return purchase_rows(table(spark, root, "purchase_orders"))


_FILLED_SLOTS_SQL = " + ".join(f"CASE WHEN supply{i}_name IS NOT NULL AND supply{i}_name <> '' THEN 1 ELSE 0 END"
                               for i in range(1, 6))
UNPIVOT_PURCHASE_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT order_id, CAST({i} AS INTEGER) AS slot, supply{i}_name AS supply_name, supply{i}_qty AS qty, "
    f"supply{i}_unit_price AS unit_price, supply{i}_subtotal AS subtotal, store_id, ordered_at, provider_name, status, "
    f"CAST(coalesce(item_count, {_FILLED_SLOTS_SQL}) AS BIGINT) AS item_count FROM purchase_orders "
    f"WHERE supply{i}_name IS NOT NULL AND supply{i}_name <> ''" for i in range(1, 6))


def unpivot_recipes(spark: SparkSession, root: str) -> DataFrame:
    return recipe_rows(table(spark, root, "menu_products"))


UNPIVOT_RECIPES_SQL = "\nUNION ALL\n".join(
    f"SELECT product_id, product_name, CAST({i} AS INTEGER) AS slot, supply{i}_name AS supply_name, supply{i}_qty AS qty "
    f"FROM menu_products WHERE supply{i}_name IS NOT NULL AND supply{i}_name <> ''" for i in range(1, 8))


def extract_units(spark: SparkSession, root: str) -> DataFrame:
    return C.extract_dimension(table(spark, root, "store_stock"), "unit", "stock_id", "unit_id")


EXTRACT_UNITS_SQL = """SELECT CAST(row_number() OVER (ORDER BY first_id, unit) AS BIGINT) AS unit_id, unit FROM (
  SELECT unit, min(stock_id) AS first_id FROM store_stock WHERE unit IS NOT NULL AND unit <> '' GROUP BY 1)"""

DESCRIBED_TABLES = ["tickets", "ticket_payments", "stock_moves", "purchase_orders", "store_stock", "patrons"]


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [C.describe_table(table(spark, root, t), t) for t in DESCRIBED_TABLES])


DESCRIBE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, (SELECT count(*) FROM {t}) AS rows, "
    f"'{C.logical_type(f.dataType)}' AS logical_type, {str(C.is_audit_column(f.name)).lower()} AS is_audit"
    for t in DESCRIBED_TABLES for f in SCHEMAS[t].fields)

DEFAULT_SEARCH_TERM = "quispe"


def search_patrons(spark: SparkSession, root: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    return C.search_table(table(spark, root, "patrons"), term, key="customer_id")


SEARCH_PATRONS_SQL = "SELECT * FROM patrons WHERE " + " OR ".join(
    f"coalesce(contains(lower({f.name}), '{DEFAULT_SEARCH_TERM}'), false)"
    for f in SCHEMAS["patrons"].fields if isinstance(f.dataType, T.StringType))


def patron_by_email(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    patrons = table(spark, root, "patrons")
    norm = F.lower(F.trim("email"))
    if email is None:
        wanted = patrons.where(F.col("email").isNotNull()).orderBy("customer_id").limit(1).select(norm.alias("_want"))
    else:
        wanted = patrons.sparkSession.createDataFrame([(email.strip().lower(),)], "_want string")
    return patrons.join(F.broadcast(wanted), norm == F.col("_want")).select(
        "customer_id", "first_name", "last_name_paternal", "email")


PATRON_BY_EMAIL_SQL = """SELECT customer_id, first_name, last_name_paternal, email FROM patrons
WHERE lower(trim(email)) = (SELECT lower(trim(email)) FROM patrons WHERE email IS NOT NULL ORDER BY customer_id LIMIT 1)"""


def filled_slot_names(df: DataFrame, prefix: str, count: int) -> DataFrame:
    """Distinct filled slot names of a wide sheet (used by set comparisons)."""
    return reduce(DataFrame.union, [
        df.select(F.col(f"{prefix}{i}_name").alias("name")).where(is_filled("name")) for i in range(1, count + 1)
    ]).distinct()


CAST_TABLES = [("ticket_payments", "payment_id"), ("purchase_orders", "order_id"), ("tickets", "ticket_id")]


def cast_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per type conversion of the raw sheets' text columns, with examples and rows affected."""
    from brasa.operators import staging as S
    parts = []
    for name, key in CAST_TABLES:
        df = table(spark, root, name)
        parts.append(S.cast_report(df, name, key, S.detected_conversions(df, name)))
    return reduce(DataFrame.unionByName, parts)


# Table, row key and the column whose groups carry medians and fences.
STAGE_TABLES = [("tickets", "ticket_id", "receipt_type"), ("ticket_payments", "payment_id", "pay_method"),
                ("stock_moves", "move_id", "move_type"), ("purchase_orders", "order_id", "status"),
                ("store_stock", "stock_id", "unit"), ("menu_products", "product_id", "category")]


def staged_cleaning(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Cast, impute, clip and standardize every sheet; each stage is stored and read back by the next.

    Returns one summary row per stage and table. The stages are written under
    ``target`` (by default a new version in the shared checkpoint folder).
    """
    from brasa.operators import staging as S
    from brasa.sources.store import new_version, shared_folder, write_snapshot
    target = target or shared_folder(spark, "brasa-stages")
    version = new_version()
    summaries = []
    for name, key, group in STAGE_TABLES:
        raw = table(spark, root, name)
        steps = [("cast", lambda d: S.cast_table(d, S.detected_conversions(d, name))),
                 ("imputed", lambda d: S.impute_by_policy(d, group)),
                 ("clipped", lambda d: S.winsorize_all(d, key, group)),
                 ("standardized", lambda d: S.standardize_all(d, key))]
        current = raw
        for stage, step in steps:
            path = write_snapshot(step(current), target, f"{name}_{stage}", version)
            current = spark.read.parquet(path)
            summaries.append(S.stage_summary(current, stage, name, key))
    return reduce(DataFrame.unionByName, summaries)


def winsorize_report(spark: SparkSession, root: str) -> DataFrame:
    """What clipping to the fences changes, over the numbers of six sheets."""
    groups = {"tickets": "receipt_type", "stock_moves": "move_type", "store_stock": "unit", "purchase_orders": "status",
              "ticket_payments": "pay_method", "menu_products": "category"}
    money = {"ticket_payments": ["amount_received", "amount_paid"], "purchase_orders": NUMERIC_COLUMNS}
    reports = []
    for name, group in groups.items():
        rows, parse = table(spark, root, name), parse_money if name == "ticket_payments" else repair_number
        rows = rows.withColumns({c: parse(c) for c in money.get(name, [])})
        if name == "menu_products":
            rows = categorize_by_keywords(rows)
        numbers = [f.name for f in rows.schema if isinstance(f.dataType, T.NumericType) and not f.name.endswith("_id")]
        reports.append(C.winsorize_report(rows, name, group, numbers))
    return reduce(DataFrame.unionByName, reports)
