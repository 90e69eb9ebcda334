"""Typed, cleaned copies of the raw sheets, built in four chained stages.

1. cast: text columns whose values are dates, money or dirty numbers become
   timestamps and doubles (the kind is detected from the values and the name);
2. impute: by policy, numbers take their group median and text the
   ``NO_ESPECIFICADO`` marker; structural slots, mostly-empty columns and
   timestamps are left as they are;
3. clip: numbers are winsorized to the 3·IQR fences of their group, skipping
   groups with fewer than 10 values or no spread;
4. standardize: numbers become global z-scores (only centred when the sd is 0),
   skipping identifiers and columns with fewer than 5 values.

Every stage is a handful of aggregates over the whole table (one row of
statistics per table or per group), joined back on a null-safe group key, and
its result is written as a table that the next stage reads, so each stage
starts from stored data rather than from a growing plan.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.functions.text import parse_money, repair_number
from brasa.operators.cleaning import IMPUTED_TEXT, STRUCTURAL_PATTERN, _join_group_stats, detect_column_types

# Examples kept per conversion: dates, money amounts and dirty numbers.
EXAMPLES = {"date": 2, "currency": 3, "dirty_number": 5}
NEW_TYPE = {"date": "timestamp", "currency": "double", "dirty_number": "double"}
NOT_MEASURES = {"item_count"}


def _converted(c: str, kind: str):
    if kind == "date":
        return F.try_to_timestamp(F.col(c))
    if kind == "currency":
        return parse_money(c)
    return repair_number(c)


def detected_conversions(df: DataFrame, table_name: str) -> dict[str, str]:
    """Column -> detected kind for the text columns that will change type (one small row per column)."""
    rows = detect_column_types(df, table_name).where(F.col("detected") != "text").select("column_name", "detected").collect()
    return {r["column_name"]: r["detected"] for r in rows}


def cast_table(df: DataFrame, conversions: dict[str, str]) -> DataFrame:
    """The table with each detected column replaced by its typed value."""
    return df.select(*[_converted(f.name, conversions[f.name]).alias(f.name) if f.name in conversions else F.col(f.name)
                       for f in df.schema.fields])


def cast_report(df: DataFrame, table_name: str, key: str, conversions: dict[str, str]) -> DataFrame:
    """One row per conversion: old and new type, rows affected and unreadable, and a few examples
    before and after (those of the smallest keys with a value)."""
    spark = df.sparkSession
    schema = ("table_name string, column_name string, old_type string, new_type string, rows_affected bigint, "
              "unreadable bigint, examples_before array<string>, examples_after array<string>")
    if not conversions:
        return spark.createDataFrame([], schema)
    cols = list(conversions)
    stats = df.agg(*[F.count(c).alias(f"{c}__n") for c in cols],
                   *[F.count_if(F.col(c).isNotNull() & _converted(c, conversions[c]).isNull()).alias(f"{c}__bad") for c in cols])
    counts = stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("rows_affected"), F.col(f"{c}__bad").alias("unreadable"))
        for c in cols])))
    # A limit after a sort keeps only a few rows per task, however many a column has.
    examples = reduce(DataFrame.unionByName, [
        df.where(F.col(c).isNotNull()).orderBy(key).limit(EXAMPLES[kind]).select(
            F.col(key).alias("_k"), F.col(c).alias("before"), _converted(c, kind).cast("string").alias("after")).agg(
            F.sort_array(F.collect_list(F.struct("_k", "before", "after"))).alias("_e")).select(F.lit(c).alias("column_name"), "_e")
        for c, kind in conversions.items()])
    kinds = spark.createDataFrame([(c, NEW_TYPE[k]) for c, k in conversions.items()], "column_name string, new_type string")
    return counts.join(kinds, "column_name").join(examples, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", F.lit("string").alias("old_type"), "new_type",
        "rows_affected", "unreadable", F.transform("_e", lambda e: e["before"]).alias("examples_before"),
        F.transform("_e", lambda e: e["after"]).alias("examples_after"))


def _numeric(df: DataFrame, key: str) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != key
            and not f.name.endswith("_id") and f.name not in NOT_MEASURES]


def impute_by_policy(df: DataFrame, group: str | None, max_null_pct: float = 80.0) -> DataFrame:
    """The table with nulls filled by the policy: group medians for numbers, the marker for text."""
    fields = df.schema.fields
    by = [group] if group else []
    prof = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in fields]).first()
    rows = max(prof["_rows"], 1)
    targets = {}
    for f in fields:
        nulls = prof[f.name]
        if nulls == 0:
            continue
        if re.search(STRUCTURAL_PATTERN, f.name) or round(100 * nulls / rows, 1) > max_null_pct:
            continue
        if isinstance(f.dataType, T.NumericType):
            targets[f.name] = "median"
        elif isinstance(f.dataType, T.StringType):
            targets[f.name] = IMPUTED_TEXT
    med = [c for c, m in targets.items() if m == "median" and c not in by]
    out = df
    if med:
        stats = df.groupBy(*by).agg(*[F.percentile(F.col(c), 0.5).alias(f"_med_{c}") for c in med])
        out = _join_group_stats(df, stats, by)
    sel = []
    for f in fields:
        c = f.name
        if c in med:
            sel.append(F.coalesce(F.col(c), F.col(f"_med_{c}").cast(f.dataType)).alias(c))
        elif targets.get(c) == IMPUTED_TEXT:
            sel.append(F.coalesce(F.col(c), F.lit(IMPUTED_TEXT)).alias(c))
        else:
            sel.append(F.col(c))
    return out.select(*sel)


def winsorize_all(df: DataFrame, key: str, group: str | None, factor: float = 3.0, min_n: int = 10) -> DataFrame:
    """Every measure clipped to its group's factor·IQR fences (groups under min_n values or flat stay)."""
    cols = _numeric(df, key)
    if not cols:
        return df
    by = [group] if group else []
    stats = df.groupBy(*by).agg(*[F.count(c).alias(f"_n_{c}") for c in cols],
                                *[F.percentile(F.col(c), F.array(F.lit(0.25), F.lit(0.75))).alias(f"_q_{c}") for c in cols])
    j = _join_group_stats(df, stats, by)
    sel = []
    for f in df.schema.fields:
        c = f.name
        if c not in cols:
            sel.append(F.col(c))
            continue
        q1, q3 = F.col(f"_q_{c}")[0], F.col(f"_q_{c}")[1]
        lo, hi = q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)
        active = (F.col(f"_n_{c}") >= min_n) & (q3 > q1) & F.col(c).isNotNull()
        sel.append(F.when(active, F.least(F.greatest(F.col(c), lo), hi)).otherwise(F.col(c)).cast(f.dataType).alias(c))
    return j.select(*sel)


def standardize_all(df: DataFrame, key: str, min_n: int = 5) -> DataFrame:
    """Global z-scores of every measure with at least min_n values; a zero sd only centres."""
    cols = _numeric(df, key)
    if not cols:
        return df
    stats = df.agg(*[F.count(c).alias(f"_n_{c}") for c in cols], *[F.avg(c).alias(f"_m_{c}") for c in cols],
                   *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols])
    j = df.crossJoin(F.broadcast(stats))
    sel = []
    for f in df.schema.fields:
        c = f.name
        if c not in cols:
            sel.append(F.col(c))
            continue
        x = F.col(c).cast("double")
        z = F.when(F.col(f"_s_{c}") > 0, (x - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(x - F.col(f"_m_{c}"))
        sel.append(F.when(F.col(f"_n_{c}") >= min_n, z).otherwise(x).alias(c))
    return j.select(*sel)


def stage_summary(df: DataFrame, stage: str, table_name: str, key: str) -> DataFrame:
    """Rows, null cells and the mean and sd range over measures of one stored stage."""
    cols = _numeric(df, key)
    nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(f.name).isNull()) for f in df.schema.fields])
    aggs = [F.count(F.lit(1)).alias("rows"), nulls.alias("null_cells")]
    out = df.agg(*aggs, *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols], *[F.max(c).cast("double").alias(f"_x_{c}") for c in cols])
    sd = F.array(*[F.col(f"_s_{c}") for c in cols]) if cols else F.array().cast("array<double>")
    mx = F.array(*[F.col(f"_x_{c}") for c in cols]) if cols else F.array().cast("array<double>")
    return out.select(F.lit(stage).alias("stage"), F.lit(table_name).alias("table_name"), "rows", "null_cells",
                      F.lit(len(cols)).alias("measures"), F.array_max(sd).alias("max_sd"), F.array_max(mx).alias("max_value"))
