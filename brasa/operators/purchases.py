"""Purchase orders: repaired numbers and line rows from the five supply slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions.text import is_filled, repair_number
from brasa.operators.tickets import slot_array

SUPPLY_SLOTS = 5
NUMERIC_COLUMNS = ["total_cost"] + [f"supply{i}_{p}" for i in range(1, SUPPLY_SLOTS + 1)
                                    for p in ("qty", "unit_price", "subtotal")]


def unpivot_purchase_lines(orders: DataFrame) -> DataFrame:
    """One row per order and filled supply slot; amounts stay raw text. item_count is the given
    count, or the number of filled slots when missing."""
    slots = slot_array("supply", SUPPLY_SLOTS,
                       {"supply_name": "name", "qty": "qty", "unit_price": "unit_price", "subtotal": "subtotal"})
    filled = sum(F.when(is_filled(f"supply{i}_name"), 1).otherwise(0) for i in range(1, SUPPLY_SLOTS + 1))
    return (
        orders.select("order_id", "store_id", "ordered_at", "provider_name", "status",
                      F.coalesce(F.col("item_count"), filled.cast("bigint")).alias("item_count"), F.inline(slots))
        .where(is_filled("supply_name"))
        .select("order_id", "slot", "supply_name", "qty", "unit_price", "subtotal", "store_id", "ordered_at",
                "provider_name", "status", "item_count")
    )


def repaired_purchase_lines(orders: DataFrame) -> DataFrame:
    """Purchase lines with quantity, unit price and subtotal repaired to numbers."""
    return unpivot_purchase_lines(orders).select(
        "order_id", "slot", "supply_name", repair_number("qty").alias("qty"),
        repair_number("unit_price").alias("unit_price"), repair_number("subtotal").alias("subtotal"),
        "store_id", "ordered_at", "provider_name", "status", "item_count")
