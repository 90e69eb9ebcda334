"""Table-change, exchange, load and streaming plans.

Plans that write keep their files under a fresh run folder inside the
cluster's shared checkpoint location, so they never touch files they did not
create in the same run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.operators import changes as X
from brasa.operators import cleaning as C
from brasa.operators.menu import categorize_by_keywords, unpivot_recipes
from brasa.operators.purchases import unpivot_purchase_lines
from brasa.operators.tickets import unpivot_sale_lines
from brasa.plans.common import current_tickets, table
from brasa.sources import files as IO
from brasa.sources.store import list_versions, new_version, path_exists, read_latest, shared_folder, write_snapshot
from brasa.sources.tables import RAW_SHEETS, SCHEMAS, table_path
from brasa.streaming import tickets as ST

TICKET_CHECKED = ["ticket_id", "store_id", "sold_at", "exported_at", "customer_name", "total"]


def merge_exports(spark: SparkSession, store: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge one batch of ticket exports into the keyed ticket table at ``store``.

    The merged table is written as the version named by ``batch_id``, built from
    the newest version before it, so replaying a batch rewrites the same version.
    """
    previous = read_latest(spark, store, "tickets", before=batch_id)
    merged = X.merge_versions(previous, batch)
    write_snapshot(merged, store, "tickets", batch_id)
    return read_latest(spark, store, "tickets")


def upsert_ticket_exports(spark: SparkSession, root: str) -> DataFrame:
    """Merge the ticket exports, one export year at a time, into a keyed current-ticket table."""
    tickets = table(spark, root, "tickets")
    store = shared_folder(spark, "brasa-runs", new_version(), "tickets-current")
    years = [r[0] for r in tickets.select(F.year("exported_at").alias("y")).distinct().orderBy("y").collect()]
    for i, y in enumerate(years):
        merge_exports(spark, store, tickets.where(F.year("exported_at").eqNullSafe(F.lit(y))), f"{i:06d}")
    result = read_latest(spark, store, "tickets")
    return result.select(*TICKET_CHECKED, *[c for c in result.columns if c not in TICKET_CHECKED])


def register_new_customers(spark: SparkSession, root: str) -> DataFrame:
    """Names on tickets that no customer has. A new version of the customer table is stored with them."""
    patrons = table(spark, root, "patrons")
    new = X.new_customer_names(table(spark, root, "tickets"), patrons)
    write_snapshot(X.append_customers(patrons, new), shared_folder(spark, "brasa-runs", new_version(), "patrons-registered"), "patrons", "000001")
    return new


def apply_record_changes(spark: SparkSession, root: str) -> DataFrame:
    """Contact clean-up as keyed change commands on the patrons table: e-mails trimmed and
    lower-cased, placeholder or blank e-mails cleared. The new table and the commands whose key is
    unknown are stored; returns the new table."""
    patrons = table(spark, root, "patrons")
    changed, unknown = X.apply_changes(patrons, contact_fix_commands(patrons), "customer_id")
    store = shared_folder(spark, "brasa-runs", new_version(), "patrons-changed")
    write_snapshot(unknown, store, "unknown_keys", "000001")
    write_snapshot(changed, store, "patrons", "000001")
    return read_latest(spark, store, "patrons")


def contact_fix_commands(patrons: DataFrame) -> DataFrame:
    """Update commands for e-mails whose normalized form differs from the stored one."""
    norm = F.lower(F.trim("email"))
    fixed = F.when(norm.contains("@") & (norm != X.PLACEHOLDER_EMAIL), norm)
    cmds = patrons.where(F.col("email").isNotNull() & ~F.coalesce(fixed == F.col("email"), F.lit(False)))
    return cmds.select(*[fixed.alias("email") if c == "email" else F.col(c) for c in patrons.columns]).select(
        "*", F.lit("update").alias("op"), F.col("customer_id").alias("seq"), F.array(F.lit("email")).alias("fields"))


def export_result_files(spark: SparkSession, root: str) -> DataFrame:
    """store_stock written as a CSV folder with a header and read back with its schema."""
    path = shared_folder(spark, "brasa-runs", new_version(), "store_stock_csv")
    IO.export_csv(table(spark, root, "store_stock"), path)
    return IO.read_results_csv(spark, path, SCHEMAS["store_stock"])


JSON_DATE_FIELDS = ["ordered_at", "delivered_at"]


def export_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders written as JSON documents and read back with their date fields parsed."""
    path = shared_folder(spark, "brasa-runs", new_version(), "purchase_orders_json")
    IO.to_json_documents(table(spark, root, "purchase_orders"), path, ["order_id"])
    schema = T.StructType([T.StructField("order_id", T.StringType(), True)] + SCHEMAS["purchase_orders"].fields[1:])
    return IO.read_json_documents(spark, path, schema, JSON_DATE_FIELDS)


def clean_sheet(name: str, df: DataFrame) -> DataFrame:
    """Audit columns beside the untouched values, per the load preset of each sheet."""
    if name == "tickets":
        med = C.impute_group_median(df, "total", ["pay_method"], "_row").select(
            "_row", "total_filled", F.col("was_null").alias("total_was_null"), F.col("reason").alias("total_reason"))
        out = C.flag_outliers_iqr(df, "total", ["pay_method"], "_row", minimum=0.0).select(
            "_row", F.col("is_outlier").alias("total_outlier"))
        z = C.zscore_by_group(df, "total", ["pay_method"], "_row").select("_row", F.col("z").alias("total_z"))
        return df.join(med, "_row").join(out, "_row").join(z, "_row")
    if name == "store_stock":
        med = C.impute_group_median(df, "stock_current", ["unit"], "_row", integer=True).select(
            "_row", F.col("stock_current_filled"), F.col("was_null").alias("stock_current_was_null"))
        return df.join(med, "_row")
    if name == "stock_moves":
        out = C.flag_outliers_iqr(df, "quantity", ["supply_name"], "_row", minimum=0.001).select(
            "_row", F.col("is_outlier").alias("quantity_outlier"), F.col("reason").alias("quantity_reason"))
        return df.join(out, "_row")
    if name == "menu_products":
        return categorize_by_keywords(df)
    return df


def load_raw_exports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load every raw sheet with its declared schema, derive the line tables, add audit columns
    and store a new version of each table; one row per stored table with rows read and written."""
    target = target or shared_folder(spark, "brasa-warehouse")
    version = new_version()
    present = [s for s in RAW_SHEETS if path_exists(spark, table_path(root, s))]
    sheets = {s: table(spark, root, s) for s in present}
    derived = {}
    if "tickets" in sheets:
        derived["sale_lines"] = unpivot_sale_lines(sheets["tickets"])
    if "purchase_orders" in sheets:
        derived["purchase_lines"] = unpivot_purchase_lines(sheets["purchase_orders"])
    if "menu_products" in sheets:
        derived["recipe_lines"] = unpivot_recipes(sheets["menu_products"])
    report = []
    for name, df in sheets.items():
        keyed = df.withColumn("_row", F.monotonically_increasing_id())
        cleaned = clean_sheet(name, keyed).drop("_row")
        write_snapshot(cleaned, target, name, version)
        report.append((name, df.count()))
    for name, df in derived.items():
        write_snapshot(df, target, name, version)
        report.append((name, 0))
    written = [spark.read.parquet(f"{target}/{n}/v={version}").agg(F.count(F.lit(1)).alias("rows_out"))
               .select(F.lit(n).alias("table_name"), F.lit(r).cast("bigint").alias("rows_in"), "rows_out")
               for n, r in report]
    return reduce(DataFrame.unionByName, written)


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per-store daily sales maintained from the ticket stream."""
    run = shared_folder(spark, "brasa-runs", new_version())
    ST.run_ticket_stream(spark, table_path(root, "tickets"), f"{run}/out", f"{run}/checkpoint", job="daily")
    return ST.daily_sales(spark, f"{run}/out")


def stream_ticket_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stock after deducting recipe supplies of every current ticket, from the ticket stream."""
    run = shared_folder(spark, "brasa-runs", new_version())
    ST.run_ticket_stream(spark, table_path(root, "tickets"), f"{run}/out", f"{run}/checkpoint", job="ingest",
                         patrons=table(spark, root, "patrons"))
    return ST.stock_after(spark, f"{run}/out", table(spark, root, "store_stock"),
                          unpivot_recipes(table(spark, root, "menu_products")))



_TICKET_REST = [f.name for f in SCHEMAS["tickets"].fields if f.name not in TICKET_CHECKED]
UPSERT_TICKET_EXPORTS_SQL = ("SELECT " + ", ".join(TICKET_CHECKED + _TICKET_REST) + " FROM tickets "
                             "QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1")

REGISTER_NEW_CUSTOMERS_SQL = """WITH c AS (
  SELECT DISTINCT trim(customer_name) AS full_name FROM tickets
  WHERE trim(customer_name) IS NOT NULL AND trim(customer_name) <> '' AND trim(customer_name) <> 'NO_ESPECIFICADO'
), k AS (
  SELECT concat_ws(' ', first_name, CASE WHEN middle_name <> '' THEN middle_name END, last_name_paternal,
                   last_name_maternal) AS full_name FROM patrons
), n AS (SELECT full_name, regexp_split_to_array(full_name, '\\s+') AS t FROM c WHERE full_name NOT IN (SELECT full_name FROM k))
SELECT full_name, t[1] AS first_name, CASE WHEN len(t) >= 4 THEN t[2] ELSE '' END AS middle_name,
  CASE WHEN len(t) >= 4 THEN t[3] WHEN len(t) >= 2 THEN t[2] ELSE '' END AS last_name_paternal,
  CASE WHEN len(t) >= 4 THEN array_to_string(t[4:], ' ') WHEN len(t) = 3 THEN t[3] ELSE '' END AS last_name_maternal
FROM n"""

EXPORT_RESULT_FILES_SQL = "SELECT * FROM store_stock"

EXPORT_JSON_DOCUMENTS_SQL = "SELECT CAST(order_id AS VARCHAR) AS order_id, * EXCLUDE (order_id) FROM purchase_orders"

_ALL_LINES = "\n  UNION ALL\n".join(
    f"  SELECT 1 FROM tickets WHERE product{i}_name IS NOT NULL AND product{i}_name <> 'NO_ESPECIFICADO'" for i in range(1, 8))
_ALL_PLINES = "\n  UNION ALL\n".join(
    f"  SELECT 1 FROM purchase_orders WHERE supply{i}_name IS NOT NULL AND supply{i}_name <> ''" for i in range(1, 6))
_ALL_RLINES = "\n  UNION ALL\n".join(
    f"  SELECT 1 FROM menu_products WHERE supply{i}_name IS NOT NULL AND supply{i}_name <> ''" for i in range(1, 8))

LOAD_RAW_EXPORTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{s}' AS table_name, count(*) AS rows_in, count(*) AS rows_out FROM {s}" for s in RAW_SHEETS]
    + [f"SELECT '{n}', CAST(0 AS BIGINT), count(*) FROM ({q})" for n, q in
       [("sale_lines", _ALL_LINES), ("purchase_lines", _ALL_PLINES), ("recipe_lines", _ALL_RLINES)]])


def load_ticket_batch(spark: SparkSession, store: str, batch: DataFrame, version: str) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of ticket exports into the ``sales`` and ``quarantine`` tables at ``store``; returns both.

    Tickets of either table take part in the merge, so a corrected export moves its ticket to the
    other one. Both tables are written as ``version``, from the newest earlier one; sales comes
    last and marks the version as finished.
    """
    rows, earlier = batch, [v for v in list_versions(spark, store, "sales") if v < version]
    if earlier:
        for name in ("sales", "quarantine"):
            rows = rows.unionByName(spark.read.parquet(f"{store}/{name}/v={earlier[-1]}").select(*batch.columns))
    checked = X.current_versions(rows).withColumn("reasons", X.ticket_faults()).persist()
    good = F.size("reasons") == 0
    paths = [write_snapshot(part, store, name, version) for name, part in
             (("quarantine", checked.where(~good)), ("sales", checked.where(good).drop("reasons")))]
    checked.unpersist()
    quarantine, sales = (spark.read.parquet(p) for p in paths)
    return sales, quarantine


def load_checked_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Store good tickets for reporting and set faulty ones aside; returns the outcome of each."""
    store = shared_folder(spark, "brasa-runs", new_version(), "tickets-checked")
    sales, quarantine = load_ticket_batch(spark, store, table(spark, root, "tickets"), "000001")
    return sales.select("ticket_id", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("reasons")).unionByName(
        quarantine.select("ticket_id", F.lit(False).alias("accepted"), "reasons"))


def link_ticket_customers(spark: SparkSession, root: str) -> DataFrame:
    return X.link_customers(current_tickets(spark, root), table(spark, root, "patrons"))
