"""Shared inputs of the plans, and the SQL text of the same inputs for DuckDB checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brasa.session import ensure_utc
from brasa.sources.tables import read_table
from brasa.operators.tickets import current_versions, unpivot_sale_lines


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def current_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The tickets sheet cut to the latest export of each ticket."""
    return current_versions(table(spark, root, "tickets"))


def sale_lines(spark: SparkSession, root: str) -> DataFrame:
    return unpivot_sale_lines(current_tickets(spark, root))


# DuckDB text of the same inputs. Timestamps are read as UTC wall time.
CURRENT_TICKETS_CTE = """cur AS (
  SELECT *, timezone('UTC', sold_at) AS sold_utc
  FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1
)"""

SALE_LINES_CTE = "lines AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT ticket_id, {i} AS slot, product{i}_name AS product_name, product{i}_qty AS qty, "
    f"product{i}_unit_price AS unit_price, product{i}_subtotal AS line_subtotal, store_id, sold_at, sold_utc, "
    f"customer_name, pay_method, subtotal AS sale_subtotal, total AS sale_total FROM cur "
    f"WHERE product{i}_name IS NOT NULL AND product{i}_name <> 'NO_ESPECIFICADO'"
    for i in range(1, 8)
) + "\n)"

NAMED_CUSTOMER_SQL = "customer_name IS NOT NULL AND customer_name <> '' AND customer_name <> 'NO_ESPECIFICADO'"

CUSTOMERS_CTE = f"""cust AS (
  SELECT customer_name, coalesce(sum(total), 0) AS spend, count(*) AS cnt, avg(total) AS mean_total
  FROM cur WHERE {NAMED_CUSTOMER_SQL} GROUP BY customer_name
)"""

MENU_CATEGORY_CTE = """menu AS (
  SELECT *, CASE WHEN category IS NOT NULL AND category <> '' THEN category
    WHEN lower(product_name) LIKE '%pollo%' OR lower(product_name) LIKE '%parrilla%' OR lower(product_name) LIKE '%chuleta%'
      OR lower(product_name) LIKE '%churrasco%' OR lower(product_name) LIKE '%chorizo%' THEN 'Plato principal'
    WHEN lower(product_name) LIKE '%papas%' OR lower(product_name) LIKE '%ensalada%' THEN 'Acompanamiento'
    WHEN lower(product_name) LIKE '%frozen%' OR lower(product_name) LIKE '%limonada%' OR lower(product_name) LIKE '%chicha%'
      OR lower(product_name) LIKE '%jugo%' OR lower(product_name) LIKE '%gaseosa%' THEN 'Bebida'
    ELSE 'Otro' END AS cat
  FROM menu_products
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body
