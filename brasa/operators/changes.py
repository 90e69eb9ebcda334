"""Table changes: keyed version merges, customer registration and keyed change commands.

Single-record writes of a point-of-sale front end become set operations over
a table of changes: last change per key and field, anti-joins for unknown
keys, and a union for inserts.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from brasa.functions.text import SENTINEL, is_named
from brasa.operators.ranking import global_row_number
from brasa.operators.tickets import PRODUCT_SLOTS, current_versions

PLACEHOLDER_EMAIL = "sin_correo@registro.pe"
PLACEHOLDER_PHONE = "000000000"


def merge_versions(current: DataFrame | None, batch: DataFrame, key: str = "ticket_id", version: str = "exported_at") -> DataFrame:
    """Merge a batch of exported rows into a keyed table: the greatest version per key wins.

    Merging is associative, commutative and idempotent, so batch order, batching
    and replays do not change the result.
    """
    rows = batch if current is None else current.unionByName(batch)
    return current_versions(rows, key, version)


def split_person_name(df: DataFrame, col: str) -> DataFrame:
    """Split a full name on white space: 4+ tokens give first, middle, paternal and the rest as
    maternal; 3 give first, paternal, maternal; 2 first, paternal; 1 first. Absent parts are ''."""
    tok = F.split(F.trim(F.col(col)), r"\s+")
    n = F.size(tok)

    def part(i):
        return F.coalesce(F.get(tok, i), F.lit(""))

    return df.select(
        "*", part(0).alias("first_name"),
        F.when(n >= 4, part(1)).otherwise(F.lit("")).alias("middle_name"),
        F.when(n >= 4, part(2)).when(n >= 2, part(1)).otherwise(F.lit("")).alias("last_name_paternal"),
        F.when(n >= 4, F.array_join(F.slice(tok, 4, 1_000_000), " ")).when(n == 3, part(2)).otherwise(F.lit(""))
        .alias("last_name_maternal"))


def patron_full_name() -> F.Column:
    """first, middle (if non-empty), paternal, maternal (if present), joined by single spaces."""
    return F.concat_ws(" ", F.col("first_name"),
                       F.when(F.col("middle_name") != "", F.col("middle_name")),
                       F.col("last_name_paternal"), F.col("last_name_maternal"))


def new_customer_names(tickets: DataFrame, patrons: DataFrame, customer: str = "customer_name") -> DataFrame:
    """Distinct trimmed ticket customer names not registered under the same exact full name."""
    cand = tickets.select(F.trim(F.col(customer)).alias("full_name")).where(is_named("full_name")).distinct()
    known = patrons.select(patron_full_name().alias("full_name"))
    return split_person_name(cand.join(known, "full_name", "left_anti"), "full_name").select(
        "full_name", "first_name", "middle_name", "last_name_paternal", "last_name_maternal")


def append_customers(patrons: DataFrame, new: DataFrame, registered_at=None) -> DataFrame:
    """New patron rows with fresh ids after the largest existing id and placeholder contact fields."""
    top = patrons.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("_top"))
    numbered = global_row_number(new, [F.col("full_name").asc()], "_i").crossJoin(F.broadcast(top))
    when = F.current_timestamp() if registered_at is None else F.lit(registered_at).cast("timestamp")
    rows = numbered.select(
        (F.col("_top") + F.col("_i")).cast("bigint").alias("customer_id"), "first_name", "middle_name",
        "last_name_paternal", "last_name_maternal", F.lit(PLACEHOLDER_EMAIL).alias("email"),
        F.lit(PLACEHOLDER_PHONE).alias("phone"), when.alias("registered_at"))
    return patrons.unionByName(rows)


def apply_changes(table: DataFrame, changes: DataFrame, key: str, seq: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Apply keyed commands to a table; returns (new table, report of unknown keys).

    ``changes`` has the table's columns plus ``op`` (insert, update, delete), ``seq``
    (order) and ``fields`` (array of the columns an update supplies, so a field set
    to null is told apart from a field not supplied). Updates take the last supplied
    value per key and field; a delete wins if it is the key's last command; inserts
    get new keys after the largest one; the key itself never changes.
    """
    data_cols = [c for c in table.columns if c != key]
    keyed = changes.where(F.col("op").isin("update", "delete"))
    known = table.select(key)
    unknown = keyed.join(known, key, "left_anti").select(key, "op", seq).withColumn("problem", F.lit("unknown key"))
    valid = keyed.join(known, key, "left_semi")
    last_op = valid.groupBy(key).agg(F.max_by("op", seq).alias("_last"))
    upd = valid.where(F.col("op") == "update")
    per_field = upd.groupBy(key).agg(*[
        F.max_by(F.struct(F.col(c).alias("v")), F.when(F.array_contains("fields", c), F.col(seq))).alias(f"_u_{c}")
        for c in data_cols])
    cur = table.join(per_field, key, "left").join(last_op, key, "left").where(
        F.col("_last").isNull() | (F.col("_last") != "delete"))
    updated = cur.select(key, *[F.when(F.col(f"_u_{c}").isNotNull(), F.col(f"_u_{c}.v")).otherwise(F.col(c)).alias(c)
                                for c in data_cols])
    ins = changes.where(F.col("op") == "insert")
    top = table.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"))
    numbered = global_row_number(ins, [F.col(seq).asc()], "_i").crossJoin(F.broadcast(top))
    inserted = numbered.select((F.col("_top") + F.col("_i")).cast(table.schema[key].dataType).alias(key), *data_cols)
    return updated.unionByName(inserted).select(*table.columns), unknown


def union_labeled(frames: dict[str, DataFrame], label: str = "source") -> DataFrame:
    """Union all of named results with a label column; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [df.withColumn(label, F.lit(name)) for name, df in frames.items()])


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Names without accents, in lower case, with single spaces. Spark has no canonical decomposition."""
    def key(name):
        plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join(plain.lower().split())
    return names.map(key, na_action="ignore")


def link_customers(tickets: DataFrame, patrons: DataFrame, customer: str = "customer_name") -> DataFrame:
    """Each customer name as written on tickets with the registered customers of the same name key.

    ``matches`` tells unknown (0), linked (1) and ambiguous names apart. Tickets are counted per
    name first, so a name on a third of them is one row in the join.
    """
    written = tickets.where(F.col(customer).isNotNull()).groupBy(customer).agg(F.count(F.lit(1)).alias("tickets"))
    written = written.withColumn("name_key", name_key(customer)).where(~F.col("name_key").isin("", SENTINEL.lower()))
    parts = [F.when(F.col(c) != "", F.col(c)) for c in ("first_name", "middle_name", "last_name_paternal", "last_name_maternal")]
    known = patrons.select("customer_id", name_key(F.concat_ws(" ", *parts)).alias("name_key")).groupBy("name_key").agg(
        F.count(F.lit(1)).alias("_matches"), F.min("customer_id").alias("_id"))
    return written.join(known, "name_key", "left").select(
        customer, "name_key", "tickets", F.coalesce("_matches", F.lit(0)).cast("bigint").alias("matches"),
        F.when(F.col("_matches") == 1, F.col("_id")).alias("customer_id"))


def ticket_faults() -> F.Column:
    """The names of the faults of a ticket, in a fixed order; empty for a good one."""
    total = F.col("total")
    sold = [F.coalesce(F.col(f"product{i}_name").rlike(r"(?U)\S") & (F.col(f"product{i}_name") != SENTINEL), F.lit(False))
            for i in range(1, PRODUCT_SLOTS + 1)]
    faults = [("no_date", F.col("sold_at").isNull()), ("no_total", total.isNull() | F.isnan(total)),
              ("negative_total", total < 0), ("no_product", ~reduce(lambda a, b: a | b, sold))]
    return F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults]))
