"""Declared schemas of the raw point-of-sale and inventory sheets, and their scans.

Each sheet is stored as one Parquet table ``<root>/<name>.parquet``. Reading
with a declared schema keeps types stable at the edge; column pruning and
filters still reach the Parquet scan because the plan stays declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, D, TS, DT, I = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType(), T.DateType(), T.IntegerType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


def _slots(prefix: str, count: int, parts: list[tuple[str, T.DataType]]) -> list[tuple[str, T.DataType]]:
    return [(f"{prefix}{i}_{p}", t) for i in range(1, count + 1) for p, t in parts]


SCHEMAS: dict[str, T.StructType] = {
    "tickets": _fields(
        ("ticket_id", L), ("store_id", L), ("sold_at", TS), ("exported_at", TS),
        ("customer_name", S), ("staff_name", S), ("pay_method", S), ("receipt_type", S),
        ("subtotal", D), ("total", D),
        *_slots("product", 7, [("name", S), ("qty", D), ("unit_price", D), ("subtotal", D)]),
    ),
    "ticket_payments": _fields(
        ("payment_id", L), ("ticket_id", L), ("pay_method", S), ("amount_received", S),
        ("amount_paid", S), ("unnamed_4", S), ("unnamed_5", S),
    ),
    "stock_moves": _fields(
        ("move_id", L), ("store_id", L), ("moved_at", TS), ("supply_name", S), ("move_type", S), ("quantity", D),
    ),
    "purchase_orders": _fields(
        ("order_id", L), ("store_id", L), ("ordered_at", TS), ("delivered_at", TS), ("provider_name", S),
        ("staff_name", S), ("status", S), ("total_cost", S), ("item_count", L),
        *_slots("supply", 5, [("name", S), ("qty", S), ("unit_price", S), ("subtotal", S)]),
    ),
    "store_stock": _fields(
        ("stock_id", L), ("store_id", L), ("supply_name", S), ("unit", S),
        ("stock_current", D), ("stock_min", D), ("stock_max", D),
    ),
    "patrons": _fields(
        ("customer_id", L), ("first_name", S), ("middle_name", S), ("last_name_paternal", S),
        ("last_name_maternal", S), ("email", S), ("phone", S), ("registered_at", TS),
    ),
    "menu_products": _fields(
        ("product_id", L), ("product_name", S), ("category", S), ("price", D),
        *_slots("supply", 7, [("name", S), ("qty", D)]),
    ),
    "staff_members": _fields(("staff_id", L), ("full_name", S), ("role", S), ("dni", S), ("hired_at", TS)),
    "providers": _fields(("provider_id", L), ("provider_name", S), ("ruc", S), ("phone", S)),
    "holiday_days": _fields(("holiday", S), ("ds", DT), ("lower_window", I), ("upper_window", I)),
}

SCHEMAS["chain_tickets"] = SCHEMAS["tickets"]

RAW_SHEETS = [
    "tickets", "ticket_payments", "stock_moves", "purchase_orders", "store_stock",
    "patrons", "menu_products", "staff_members", "providers",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema (Parquet)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def scan_table(spark: SparkSession, root: str, name: str, columns=None, where=None, fmt: str = "parquet") -> DataFrame:
    """Read a table with an optional field list and filter; both reach the scan."""
    if fmt == "parquet":
        df = read_table(spark, root, name)
    else:
        df = spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}")
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df
