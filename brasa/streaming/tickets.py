"""Ticket exports as a stream: corrected and late versions, restartable without double counting.

Each micro-batch is cut to the newest version of its tickets and compared with the
versions stored by earlier batches, by a join on ``ticket_id``. A newer version is
appended to the stored sales and counts with sign +1, the one that it replaces with
sign -1; older or repeated exports change nothing. Every sink is a sum over these
signed change rows, so arrival order and batching do not matter. ``foreachBatch``
writes each micro-batch under its batch id, replacing only that batch's own folder,
and reads only earlier ones, so a replayed batch after a failure changes nothing.
Sums of money use decimals, so retractions cancel exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.functions.text import is_filled, is_named
from brasa.operators.changes import patron_full_name, split_person_name
from brasa.operators.tickets import current_versions
from brasa.sources.store import path_exists
from brasa.sources.tables import SCHEMAS

SLOTS = 7
CARRIED = (["ticket_id", "version_us", "store_id", "sold_us", "total", "customer_name"]
           + [f"product{i}_{p}" for i in range(1, SLOTS + 1) for p in ("name", "qty")])
DAILY = CARRIED[:5]
MONEY = T.DecimalType(38, 6)


def ticket_versions(exports: DataFrame, columns: list[str] = CARRIED) -> DataFrame:
    """The columns of raw exports that the sinks need; instants become microseconds."""
    return exports.withColumns({"version_us": F.unix_micros("exported_at"), "sold_us": F.unix_micros("sold_at")}).select(*columns)


def newer_versions(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The newest version of each ticket in ``batch``, if it is newer than all ``earlier`` ones."""
    newest = current_versions(batch, "ticket_id", "version_us")
    if earlier is None:
        return newest
    known = earlier.groupBy(F.col("ticket_id").alias("_id")).agg(F.max("version_us").alias("_known"))
    return newest.join(known, F.col("ticket_id").eqNullSafe(F.col("_id")) & (F.col("version_us") <= F.col("_known")), "left_anti")


def ticket_changes(fresh: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``fresh`` versions with sign 1, and with sign -1 the versions that they replace."""
    added = fresh.withColumn("sign", F.lit(1))
    if earlier is None:
        return added
    touched = fresh.select(F.col("ticket_id").alias("_id"))
    old = earlier.select(fresh.columns).join(touched, F.col("ticket_id").eqNullSafe(F.col("_id")), "left_semi")
    return added.unionByName(current_versions(old, "ticket_id", "version_us").withColumn("sign", F.lit(-1)))


def daily_deltas(changes: DataFrame) -> DataFrame:
    """Signed contribution of changes to each (store, day): sum of totals and ticket count."""
    dated = changes.where(F.col("sold_us").isNotNull()).withColumn("ds", F.to_date(F.timestamp_micros("sold_us")))
    return dated.groupBy("store_id", "ds").agg(
        F.sum(F.col("sign") * F.coalesce(F.col("total").cast(MONEY), F.lit(0).cast(MONEY))).alias("dy"),
        F.sum("sign").cast("bigint").alias("dn"))


def unit_deltas(changes: DataFrame) -> DataFrame:
    """Signed units sold per store and product from the filled slots with a positive quantity."""
    slots = F.array(*[F.struct(F.col(f"product{i}_name").alias("product_name"), F.col(f"product{i}_qty").alias("qty"))
                      for i in range(1, SLOTS + 1)])
    lines = changes.select("sign", "store_id", F.inline(slots)).where(
        is_filled("product_name") & (F.col("product_name") != "NO_ESPECIFICADO") & (F.col("qty") > 0))
    return lines.groupBy("store_id", "product_name").agg(
        F.sum(F.col("sign") * F.col("qty").cast(MONEY)).alias("units"))


def _batch_path(out: str, name: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/{name}/batch={batch_id:012d}"


def _write_batch(df: DataFrame, out: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(out, name, batch_id))


def _store_changes(batch: DataFrame, out: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Append the versions that are news to the sales table; returns them and the signed changes."""
    spark = batch.sparkSession
    earlier = _read_batches(spark, out, "sales", before=batch_id)
    _write_batch(newer_versions(batch, earlier), out, "sales", batch_id)
    fresh = spark.read.schema(batch.schema).parquet(_batch_path(out, "sales", batch_id))
    return fresh, ticket_changes(fresh, earlier)


def _sink_daily(out: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        _, changes = _store_changes(batch, out, batch_id)
        _write_batch(daily_deltas(changes), out, "daily_deltas", batch_id)
    return sink


def _sink_ingest(out: str, patrons: DataFrame):
    def sink(batch: DataFrame, batch_id: int) -> None:
        current, changes = _store_changes(batch, out, batch_id)
        _write_batch(unit_deltas(changes), out, "unit_deltas", batch_id)
        names = current.select(F.trim("customer_name").alias("full_name")).where(is_named("full_name")).distinct()
        known = patrons.select(patron_full_name().alias("full_name"))
        earlier = _read_batches(batch.sparkSession, out, "new_customers", before=batch_id)
        if earlier is not None:
            known = known.unionByName(earlier.select("full_name"))
        new = split_person_name(names.join(known, "full_name", "left_anti"), "full_name")
        _write_batch(new, out, "new_customers", batch_id)
    return sink


def _read_batches(spark: SparkSession, out: str, name: str, before: int | None = None) -> DataFrame | None:
    base = f"{out.rstrip('/')}/{name}"
    if before == 0 or not path_exists(spark, base):
        return None
    df = spark.read.parquet(base)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df


def stream_location(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file stream reads folders: a table stored as one file streams its folder, filtered to its name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return source, None


def run_ticket_stream(spark: SparkSession, source: str, out: str, checkpoint: str, job: str = "daily",
                      patrons: DataFrame | None = None, max_files: int | None = None) -> None:
    """Process every ticket export available at ``source`` (availableNow) and stop.

    Rerunning with the same ``checkpoint`` and ``out`` resumes where the last run stopped.
    """
    reader = spark.readStream.schema(SCHEMAS["tickets"])
    folder, pattern = stream_location(spark, source)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    versions = ticket_versions(reader.parquet(folder), DAILY if job == "daily" else CARRIED)
    sink = _sink_daily(out) if job == "daily" else _sink_ingest(out, patrons)
    q = (versions.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def daily_sales(spark: SparkSession, out: str) -> DataFrame:
    """Per (store, day) sales after all processed versions: the sum of the signed deltas."""
    d = _read_batches(spark, out, "daily_deltas")
    if d is None:
        return spark.createDataFrame([], "store_id bigint, ds date, y double, n bigint")
    s = d.groupBy("store_id", "ds").agg(F.sum("dy").alias("y"), F.sum("dn").alias("n"))
    return s.where(F.col("n") > 0).select("store_id", "ds", F.col("y").cast("double").alias("y"), F.col("n").cast("bigint"))


def stock_after(spark: SparkSession, out: str, stock: DataFrame, recipes: DataFrame) -> DataFrame:
    """Store stock minus recipe use of every processed current ticket."""
    u = _read_batches(spark, out, "unit_deltas")
    stock_rows = stock.select("stock_id", "store_id", "supply_name", "stock_current")
    if u is None:
        return stock_rows.select("stock_id", "store_id", "supply_name",
                                 F.coalesce("stock_current", F.lit(0.0)).alias("stock_after"))
    units = u.groupBy("store_id", "product_name").agg(F.sum("units").alias("units"))
    used = units.join(recipes.select("product_name", "supply_name", F.col("qty").alias("_per")), "product_name").groupBy(
        "store_id", "supply_name").agg(F.sum(F.col("units").cast("double") * F.col("_per")).alias("_used"))
    return stock_rows.join(used, ["store_id", "supply_name"], "left").select(
        "stock_id", "store_id", "supply_name",
        (F.coalesce(F.col("stock_current"), F.lit(0.0)) - F.coalesce(F.col("_used"), F.lit(0.0))).alias("stock_after"))


def new_customers(spark: SparkSession, out: str) -> DataFrame | None:
    return _read_batches(spark, out, "new_customers")


def current_sales(spark: SparkSession, out: str) -> DataFrame | None:
    """The sales table appended by the ingest job, cut to the newest version of each ticket."""
    s = _read_batches(spark, out, "sales")
    return None if s is None else current_versions(s.drop("batch"), "ticket_id", "version_us")
