"""Tickets: current versions, sale lines and per-customer totals.

The wide sales sheet repeats a ticket once per export; the latest export is
the current version. Product slots 1..7 become line rows with one narrow
``inline`` (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasa.functions.text import SENTINEL, is_named

PRODUCT_SLOTS = 7


def current_versions(df: DataFrame, key: str = "ticket_id", version: str = "exported_at") -> DataFrame:
    """One row per key: the row with the greatest version (exact repeats collapse).

    A rank-1 filter over a per-key window: Spark plans it with a partial
    group limit before the shuffle, so only one row per key and map task moves.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def slot_array(prefix: str, count: int, fields: dict[str, str]):
    """array(struct(slot, <fields>)) over numbered column groups ``{prefix}{N}_{field}``."""
    return F.array(*[
        F.struct(F.lit(i).cast("int").alias("slot"),
                 *[F.col(f"{prefix}{i}_{src}").alias(dst) for dst, src in fields.items()])
        for i in range(1, count + 1)
    ])


def unpivot_sale_lines(tickets: DataFrame) -> DataFrame:
    """One row per ticket and filled product slot, carrying the ticket header.

    Null and sentinel names are dropped; empty names are kept as written.
    """
    slots = slot_array("product", PRODUCT_SLOTS,
                       {"product_name": "name", "qty": "qty", "unit_price": "unit_price", "line_subtotal": "subtotal"})
    return (
        tickets.select("ticket_id", "store_id", "sold_at", "customer_name", "pay_method",
                       F.col("subtotal").alias("sale_subtotal"), F.col("total").alias("sale_total"),
                       F.inline(slots))
        .where(F.col("product_name").isNotNull() & (F.col("product_name") != SENTINEL))
        .select("ticket_id", "slot", "product_name", "qty", "unit_price", "line_subtotal", "store_id",
                "sold_at", "customer_name", "pay_method", "sale_subtotal", "sale_total")
    )


def customer_totals(tickets: DataFrame, customer: str = "customer_name", value: str = "total") -> DataFrame:
    """Per named customer: spend (sum of non-null totals, 0 if none), ticket count and mean ticket."""
    return (
        tickets.where(is_named(customer))
        .groupBy(customer)
        .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("spend"),
             F.count(F.lit(1)).alias("count"),
             F.avg(value).alias("mean_total"))
    )


def sale_basket_size(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Per ticket: line count, units and distinct valid products; a ticket without lines counts 1, 1, 1."""
    per = lines.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("units"),
        F.count_distinct("product_name").alias("distinct_products"),
    )
    return (
        tickets.select("ticket_id").join(per, "ticket_id", "left")
        .select("ticket_id",
                F.coalesce("lines", F.lit(1)).cast("bigint").alias("lines"),
                F.when(F.col("lines").isNull(), F.lit(1.0)).otherwise(F.col("units")).alias("units"),
                F.coalesce("distinct_products", F.lit(1)).cast("bigint").alias("distinct_products"))
    )

