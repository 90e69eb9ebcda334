"""Type repair and cleaning with audit columns beside the untouched values.

Group statistics (medians, quartiles, means) are computed with one grouped
aggregate and joined back on a null-safe key, so a huge group never lands in a
single window task. Exact quantiles use Spark's ``percentile``, whose partial
buffers hold one count per distinct value; pass ``accuracy`` to switch to the
bounded-memory ``percentile_approx`` for columns with unbounded distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.functions.text import parse_money, repair_number
from brasa.operators.ranking import global_row_number

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?"
DIRTY_NUMBER_WORDS = ["qty", "price", "subtotal", "cost", "stock", "amount", "total"]
PLAIN_NUMBER = r"^-?\d+\.?\d*$"
AUDIT_SUFFIXES = ["_original", "_was_null", "_reason", "_outlier", "_filled", "_z"]
IMPUTED_TEXT = "NO_ESPECIFICADO"


def quantiles(c: str, probs: list[float], accuracy: int | None = None) -> Column:
    """Exact interpolated quantiles (array), or approximate ones when ``accuracy`` is given."""
    if accuracy is None:
        return F.percentile(F.col(c), F.array(*[F.lit(p) for p in probs]))
    return F.percentile_approx(F.col(c), [float(p) for p in probs], accuracy)


def _join_group_stats(df: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    """Attach per-group statistics with a null-safe equality, so a null key is a group too."""
    if not by:
        return df.crossJoin(F.broadcast(stats))
    renamed = stats.select(*[F.col(b).alias(f"_g_{b}") for b in by],
                           *[c for c in stats.columns if c not in by])
    cond = reduce(lambda a, b: a & b, [df[b].eqNullSafe(renamed[f"_g_{b}"]) for b in by])
    return df.join(renamed, cond, "left").drop(*[f"_g_{b}" for b in by])


def parse_currency_columns(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Money text to numbers; ``<name>_bad`` flags values that were present but unreadable."""
    out = [F.col(key)]
    for c in cols:
        out.append(parse_money(c).alias(c))
    for c in cols:
        bad = c.replace("amount_", "") + "_bad"
        out.append((F.col(c).isNotNull() & parse_money(c).isNull()).alias(bad))
    return df.select(*out)


def repair_numbers(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Dirty numeric text to doubles: junk letters dropped, the leading number kept."""
    return df.select(F.col(key), *[repair_number(c).alias(c) for c in cols])


def detect_column_types(df: DataFrame, table_name: str) -> DataFrame:
    """Classify each string column as date, currency, dirty_number or text from its values and name."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for c in cols:
        v = F.col(c)
        ne = v.isNotNull() & (v != "")
        aggs += [
            F.count(v).alias(f"{c}__nn"),
            F.count_if(v.rlike(ISO_DATE_PATTERN)).alias(f"{c}__date"),
            F.count_if(v.rlike(r"^\s*[sS]/")).alias(f"{c}__cur"),
            F.count_if(ne & ~v.rlike(PLAIN_NUMBER)).alias(f"{c}__fail"),
            F.count_if(ne & v.rlike(PLAIN_NUMBER)).alias(f"{c}__pass"),
        ]
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nn").alias("non_null"), F.col(f"{c}__date").alias("d"),
                 F.col(f"{c}__cur").alias("cur"), F.col(f"{c}__fail").alias("failing"), F.col(f"{c}__pass").alias("pass"))
        for c in cols
    ]))
    named = reduce(lambda a, b: a | b, [F.lower(F.col("column_name")).contains(w) for w in DIRTY_NUMBER_WORDS])
    return wide.select(rows).select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.when((F.col("non_null") > 0) & (F.col("d") > 0.9 * F.col("non_null")), "date")
        .when(F.col("cur") > 0, "currency")
        .when((F.col("failing") > 0) & (F.col("pass") > F.col("failing")) & named, "dirty_number")
        .otherwise("text").alias("detected"),
        "non_null", "failing",
    )


def impute_group_median(df: DataFrame, col: str, by: list[str], key: str, integer: bool = False,
                        accuracy: int | None = None) -> DataFrame:
    """Fill nulls with the group median, keeping the source, a was-null flag and the reason."""
    med = F.percentile(F.col(col), 0.5) if accuracy is None else F.percentile_approx(col, 0.5, accuracy)
    stats = df.groupBy(*by).agg(med.alias("_median"))
    j = _join_group_stats(df, stats, by)
    filled = F.coalesce(F.col(col), F.col("_median"))
    if integer:
        filled = F.round(filled, 0)
    return j.select(
        key, col, filled.alias(f"{col}_filled"),
        F.col(col).isNull().alias("was_null"),
        F.when(F.col(col).isNull() & F.col("_median").isNotNull(), F.lit("mediana_grupo")).alias("reason"),
    )


def iqr_fences(df: DataFrame, col: str, by: list[str], factor: float, accuracy: int | None = None) -> DataFrame:
    """Per group: non-null count, q1, q3 and the factor·IQR fences."""
    return df.groupBy(*by).agg(
        F.count(col).alias("_n"), quantiles(col, [0.25, 0.75], accuracy).alias("_q")
    ).select(*by, "_n", F.col("_q")[0].alias("_q1"), F.col("_q")[1].alias("_q3")).select(
        *by, "_n", "_q1", "_q3",
        (F.col("_q1") - factor * (F.col("_q3") - F.col("_q1"))).alias("_lo"),
        (F.col("_q3") + factor * (F.col("_q3") - F.col("_q1"))).alias("_hi"),
    )


def flag_outliers_iqr(df: DataFrame, col: str, by: list[str], key: str, minimum: float | None = 0.0,
                      factor: float = 1.5, accuracy: int | None = None) -> DataFrame:
    """Flag values breaking the business minimum or outside the group's IQR fences (first reason wins)."""
    j = _join_group_stats(df, iqr_fences(df, col, by, factor, accuracy), by)
    v = F.col(col)
    reason = F.when(F.lit(minimum is not None) & (v < F.lit(minimum if minimum is not None else 0.0)), "REGLA_NEGOCIO") \
        .when(v < F.col("_lo"), "IQR_INFERIOR").when(v > F.col("_hi"), "IQR_SUPERIOR")
    return j.select(key, col, reason.isNotNull().alias("is_outlier"), reason.alias("reason"),
                    F.col("_lo").alias("lower_fence"), F.col("_hi").alias("upper_fence"))


def winsorize_iqr(df: DataFrame, col: str, by: list[str], key: str, factor: float = 3.0, min_n: int = 10,
                  floor: float | None = 0.0, accuracy: int | None = None) -> DataFrame:
    """Clip to the group's factor·IQR fences; small (< min_n) or flat (IQR 0) groups stay unchanged.

    Rows whose group key is null are left as they are.
    """
    fences = iqr_fences(df.where(reduce(lambda a, b: a & b, [F.col(b).isNotNull() for b in by])), col, by, factor, accuracy)
    if floor is not None:
        fences = fences.withColumn("_lo", F.greatest(F.col("_lo"), F.lit(floor)))
    j = df.join(fences, by, "left")
    v = F.col(col)
    active = (F.col("_n") >= min_n) & (F.col("_q3") > F.col("_q1"))
    clipped = F.when(active & v.isNotNull(), F.least(F.greatest(v, F.col("_lo")), F.col("_hi"))).otherwise(v)
    return j.select(key, col, clipped.alias(f"{col}_clipped"),
                    F.coalesce(clipped != v, F.lit(False)).alias("clipped"))


def zscore_by_group(df: DataFrame, col: str, by: list[str], key: str, digits: int = 4) -> DataFrame:
    """(x - group mean) / group sample sd, rounded; null for one-value or constant groups."""
    stats = df.groupBy(*by).agg(F.avg(col).alias("_mu"), F.stddev_samp(col).alias("_sd"))
    j = _join_group_stats(df, stats, by)
    z = F.when(F.col("_sd") > 0, F.round((F.col(col) - F.col("_mu")) / F.col("_sd"), digits))
    return j.select(key, col, z.alias("z"))


def scaling_dictionary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: mean, sample sd, min, max and the z range, enough to invert standardization."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mu"), F.stddev_samp(c).alias(f"{c}__sd"),
                 F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__mu").alias("mean"), F.col(f"{c}__sd").alias("sd"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max")) for c in cols
    ]))
    ok = F.col("sd").isNotNull() & (F.col("sd") != 0)
    return wide.select(rows).select(
        "column_name", "mean", "sd", "min", "max",
        F.when(ok, (F.col("min") - F.col("mean")) / F.col("sd")).otherwise(0.0).alias("z_min"),
        F.when(ok, (F.col("max") - F.col("mean")) / F.col("sd")).otherwise(0.0).alias("z_max"),
    )


def invert_scaling(z: Column, mean: Column, sd: Column) -> Column:
    """Back from a z-score: z·sd + mean, or z + mean when sd is 0."""
    return F.when(sd.isNotNull() & (sd != 0), z * sd + mean).otherwise(z + mean)


STRUCTURAL_PATTERN = r"^(product|supply)[2-9]_|^unnamed_"


def null_profile(df: DataFrame, table_name: str, max_null_pct: float = 80.0) -> DataFrame:
    """Nulls per column with at least one, and the imputation method the policy would apply."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in fields])
    kind = {f.name: ("timestamp" if isinstance(f.dataType, (T.TimestampType, T.DateType, T.TimestampNTZType))
                     else "number" if isinstance(f.dataType, T.NumericType)
                     else "string" if isinstance(f.dataType, T.StringType) else "other") for f in fields}
    rows = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(kind[f.name]).alias("kind"),
                 F.col(f.name).alias("nulls_before")) for f in fields
    ]))
    pct = F.round(100 * F.col("nulls_before") / F.col("__rows"), 1)
    method = (F.when(F.col("column_name").rlike(STRUCTURAL_PATTERN), "structural")
              .when((pct > max_null_pct) | (F.col("kind") == "timestamp"), "skipped")
              .when(F.col("kind") == "number", "median")
              .when(F.col("kind") == "string", IMPUTED_TEXT)
              .otherwise("skipped"))
    return (
        wide.select("__rows", rows).where(F.col("nulls_before") > 0)
        .select(F.lit(table_name).alias("table_name"), "column_name", "nulls_before", pct.alias("pct"),
                method.alias("method"))
        .withColumn("nulls_after", F.when(F.col("method").isin("median", IMPUTED_TEXT), F.lit(0).cast("bigint"))
                    .otherwise(F.col("nulls_before")))
    )


def logical_type(dt: T.DataType) -> str:
    if isinstance(dt, (T.TimestampType, T.DateType, T.TimestampNTZType)):
        return "date"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, (T.IntegralType,)):
        return "integer"
    if isinstance(dt, (T.FractionalType,)):
        return "number"
    if isinstance(dt, T.StringType):
        return "text"
    return "other"


def is_audit_column(name: str) -> bool:
    return any(name.endswith(s) for s in AUDIT_SUFFIXES)


def describe_table(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, logical type and audit flag of every column of a table."""
    cols = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(logical_type(f.dataType)).alias("logical_type"),
                 F.lit(is_audit_column(f.name)).alias("is_audit")) for f in df.schema.fields
    ]))
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows", cols
    ).select("table_name", "column_name", "rows", "logical_type", "is_audit")


def search_table(df: DataFrame, term: str, key: str | None = None, skip_audit: bool = True) -> DataFrame:
    """Rows where a text column contains the term (case-insensitive literal), or the key equals it."""
    low = term.lower()
    conds = [F.lower(F.col(f.name)).contains(F.lit(low)) for f in df.schema.fields
             if isinstance(f.dataType, T.StringType) and not (skip_audit and is_audit_column(f.name))]
    stripped = term.strip()
    if key is not None and stripped.lstrip("-").isdigit():
        conds.append(F.col(key) == F.lit(int(stripped)))
    if not conds:
        return df.limit(0)
    return df.where(reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds]))


def extract_dimension(df: DataFrame, col: str, order_by: str, id_name: str) -> DataFrame:
    """Distinct non-empty values numbered 1.. by their first appearance (smallest order key)."""
    firsts = df.where(F.col(col).isNotNull() & (F.col(col) != "")).groupBy(col).agg(F.min(order_by).alias("_first"))
    return global_row_number(firsts, [F.col("_first").asc(), F.col(col).asc()], id_name).select(id_name, col)


def winsorize_report(df: DataFrame, table_name: str, group: str, cols: list[str], factor: float = 3.0, min_n: int = 10) -> DataFrame:
    """Per column and group with values outside its fences: the fences, and count and share of those values.

    The rows are counted per distinct value first; the quartiles and the clipped values both come
    from those counts, so no group's rows meet in one task.
    """
    values = df.where(F.col(group).isNotNull()).select(F.col(group).alias("group_value"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_v")) for c in cols])))
    counts = values.groupBy("column_name", "group_value", "_v").agg(F.count(F.lit(1)).alias("_n"))
    q = F.percentile("_v", F.array(F.lit(0.25), F.lit(0.75)), F.col("_n"))
    fences = counts.groupBy("column_name", "group_value").agg(
        F.sum("_n").alias("_rows"), F.sum(F.when(F.col("_v").isNotNull(), F.col("_n"))).alias("_filled"), q.alias("_q")
    ).where((F.col("_filled") >= min_n) & (F.col("_q")[1] > F.col("_q")[0]))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    fences = fences.select("column_name", "group_value", "_rows", F.greatest(F.col("_q")[0] - factor * iqr, F.lit(0.0)).alias("_lo"),
                           (F.col("_q")[1] + factor * iqr).alias("_hi"))
    outside = counts.join(fences, ["column_name", "group_value"]).where((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")))
    return outside.groupBy("column_name", "group_value", "_lo", "_hi", "_rows").agg(F.sum("_n").alias("clipped")).select(
        F.lit(table_name).alias("table_name"), "column_name", "group_value", F.round("_lo", 2).alias("lower"), F.round("_hi", 2).alias("upper"),
        "clipped", F.round(100 * F.col("clipped") / F.col("_rows"), 2).alias("pct"))
