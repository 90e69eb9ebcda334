"""Concentration of spend, load and units: Pareto segments, Gini, Lorenz and cumulative ranks.

All ranks over entities use the range-partitioned global rank, never a window
without a partition key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions.calendar import iso_weekday
from brasa.functions.text import is_named
from brasa.operators.ranking import global_cumulative
from brasa.operators.reports import customer_product_variety

PARETO_CUTS = [("top_5", 0.05), ("top_10", 0.10), ("top_20", 0.20)]


def _entity_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("_n"), F.sum("spend").alias("_all"))


def rank_by_value(df: DataFrame, entity: str, value: str, descending: bool = True, sums: dict | None = None) -> DataFrame:
    order = [F.col(value).desc() if descending else F.col(value).asc(), F.col(entity).asc()]
    return global_cumulative(df, order, "rank", sums)


def pareto_segments(customers: DataFrame, entity: str = "customer_name", cuts=PARETO_CUTS) -> DataFrame:
    """Nested top segments (first ceil(n·p) by spend) and the rest after the widest cut."""
    ranked = rank_by_value(customers, entity, "spend").crossJoin(F.broadcast(_entity_count(customers)))
    parts = []
    for label, p in cuts:
        parts.append(ranked.where(F.col("rank") <= F.ceil(F.col("_n") * p)).withColumn("segment", F.lit(label)))
    widest = max(p for _, p in cuts)
    parts.append(ranked.where(F.col("rank") > F.ceil(F.col("_n") * widest)).withColumn("segment", F.lit("rest")))
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.unionByName(part)
    return tagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("members"), F.sum("spend").alias("spend"), F.first("_all").alias("_all"),
        F.avg("count").alias("_mc"),
    ).select(
        "segment", "members", "spend", F.round(100 * F.try_divide("spend", "_all"), 1).alias("share"),
        F.round(F.col("spend") / F.col("members"), 2).alias("mean_spend"), F.round("_mc", 1).alias("mean_count"))


def gini_index(values: DataFrame, entity: str, value: str, subject: str) -> DataFrame:
    """Σ(2i - n - 1)·xᵢ / (n·Σx) with x ascending; tie order does not change the sum."""
    ranked = rank_by_value(values.select(entity, value), entity, value, descending=False)
    return ranked.agg(
        F.sum((2 * F.col("rank") - 1) * F.col(value)).alias("_a"), F.count(F.lit(1)).alias("n"),
        F.sum(value).alias("_s"),
    ).select(F.lit(subject).alias("subject"),
             F.try_divide(F.col("_a") - F.col("n") * F.col("_s"), F.col("n") * F.col("_s")).alias("gini"), "n")


def lorenz_curve(customers: DataFrame, entity: str = "customer_name") -> DataFrame:
    """n + 1 points from (0, 0): share of entities against cumulative share of spend, ascending."""
    ranked = rank_by_value(customers, entity, "spend", descending=False, sums={"_cum": "spend"})
    tot = _entity_count(customers)
    pts = ranked.crossJoin(F.broadcast(tot)).select(
        F.col("rank").alias("point"), (100.0 * F.col("rank") / F.col("_n")).alias("pct_customers"),
        (100.0 * F.try_divide("_cum", "_all")).alias("pct_spend"))
    origin = customers.sparkSession.createDataFrame([(0, 0.0, 0.0)], "point bigint, pct_customers double, pct_spend double")
    return origin.unionByName(pts)


def concentration_summary(customers: DataFrame, entity: str = "customer_name", top: float = 0.20,
                          threshold: float = 500.0, lift: float = 0.10) -> DataFrame:
    """80/20 verdict, top-to-bottom spend and frequency ratios, extremes and the value of a bottom lift."""
    ranked = rank_by_value(customers, entity, "spend").crossJoin(F.broadcast(_entity_count(customers)))
    is_top = F.col("rank") <= F.ceil(F.col("_n") * top)
    s = ranked.agg(
        F.sum(F.when(is_top, F.col("spend"))).alias("_ts"), F.first("_all").alias("_all"),
        F.avg(F.when(is_top, F.col("spend"))).alias("_tm"), F.avg(F.when(~is_top, F.col("spend"))).alias("_bm"),
        F.avg(F.when(is_top, F.col("count"))).alias("_tc"), F.avg(F.when(~is_top, F.col("count"))).alias("_bc"),
        F.max("spend").alias("max_spend"), F.min("spend").alias("min_spend"),
        F.count_if(F.col("spend") > threshold).alias("above_500"),
        F.coalesce(F.sum(F.when(~is_top, F.col("spend"))), F.lit(0.0)).alias("_bs"),
    )
    share = F.round(100 * F.try_divide("_ts", "_all"), 1)
    return s.select(
        share.alias("top_share"), (share >= 80).alias("is_80_20"),
        F.try_divide("_tm", "_bm").alias("spend_ratio"), F.try_divide("_tc", "_bc").alias("freq_ratio"),
        "max_spend", "min_spend", "above_500", (lift * F.col("_bs")).alias("lift_value"))


def cumulative_ranking(lines: DataFrame, entity: str = "product_name", top_n: int = 5) -> DataFrame:
    """Units and lines per product, ranked by units with cumulative share and a top-N label."""
    per = lines.groupBy(entity).agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("units"), F.count(F.lit(1)).alias("lines"))
    ranked = rank_by_value(per, entity, "units", sums={"_cum": "units"})
    tot = per.agg(F.sum("units").alias("_all"))
    return ranked.crossJoin(F.broadcast(tot)).select(
        entity, "units", "lines", F.col("rank").cast("int").alias("rank"),
        (100 * F.try_divide("_cum", "_all")).alias("cum_pct"),
        F.when(F.col("rank") <= top_n, "top5").otherwise("rest").alias("label"))


def preferred_value(df: DataFrame, entity: str, value, name: str, descending_tie: bool = False) -> DataFrame:
    """Most frequent non-null value per entity; ties go to the smallest value."""
    counts = df.where(value.isNotNull()).groupBy(entity, value.alias(name)).agg(F.count(F.lit(1)).alias("_c"))
    return counts.groupBy(entity).agg(F.min_by(F.col(name), F.struct(-F.col("_c"), F.col(name))).alias(name))


def preferred_payment_method(sales: DataFrame, entity: str = "customer_name", method: str = "pay_method",
                             ts: str = "sold_at") -> DataFrame:
    """Each named customer's most used payment method and most frequent ISO weekday."""
    named = sales.where(is_named(entity))
    people = named.select(entity).distinct()
    m = preferred_value(named, entity, F.col(method), "method")
    d = preferred_value(named, entity, iso_weekday(ts), "weekday")
    return people.join(m, entity, "left").join(d, entity, "left").select(entity, "method", "weekday")


def rfm_base(sales: DataFrame, entity: str = "customer_name", ts: str = "sold_at", value: str = "total") -> DataFrame:
    """Per named customer as of the latest sale date: recency, tenure, count, spend and ticket."""
    dated = sales.where(F.col(ts).isNotNull())
    as_of = dated.agg(F.max(F.to_date(ts)).alias("_as_of"))
    per = dated.where(is_named(entity)).groupBy(entity).agg(
        F.max(F.to_date(ts)).alias("_last"), F.min(F.to_date(ts)).alias("_first"),
        F.count(F.lit(1)).alias("count"), F.coalesce(F.sum(value), F.lit(0.0)).alias("spend"))
    return per.crossJoin(F.broadcast(as_of)).select(
        entity, F.datediff("_as_of", "_last").alias("recency"), F.datediff("_as_of", "_first").alias("tenure"),
        "count", "spend", (F.col("spend") / F.col("count")).alias("ticket"))


def zscore_columns(df: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """Global z-score (sample sd) of each column; a zero or undefined sd gives 0."""
    stats = df.agg(*[F.avg(c).alias(f"_mu_{c}") for c in cols], *[F.stddev_samp(c).alias(f"_sd_{c}") for c in cols])
    j = df.crossJoin(F.broadcast(stats))
    for c in cols:
        sd = F.col(f"_sd_{c}")
        j = j.withColumn(prefix + c, F.when(sd.isNotNull() & (sd != 0), (F.col(c) - F.col(f"_mu_{c}")) / sd)
                         .otherwise(F.lit(0.0)))
    return j.drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def rfm_extended(sales: DataFrame, lines: DataFrame, entity: str = "customer_name") -> DataFrame:
    """RFM plus variety, main-method cash flag and preferred weekday, six numerics z-scored."""
    base = rfm_base(sales, entity)
    var = customer_product_variety(lines, entity).withColumnRenamed("products", "variety")
    pref = preferred_payment_method(sales.where(F.col("sold_at").isNotNull()), entity)
    j = (base.join(var, entity, "left").join(pref, entity, "left")
         .withColumn("variety", F.when(F.coalesce("variety", F.lit(0)) == 0, F.lit(1)).otherwise(F.col("variety")))
         .withColumn("cash", F.when(F.col("method").isNull() | (F.col("method") == "Efectivo"), 1).otherwise(0).cast("int"))
         .withColumn("weekday", F.coalesce("weekday", F.lit(3)).cast("int")))
    cols = ["recency", "tenure", "count", "spend", "ticket", "variety"]
    z = zscore_columns(j.withColumn("variety", F.col("variety").cast("double")), cols)
    return z.select(entity, *[f"z_{c}" for c in cols], "cash", "weekday")


def staff_loads(sales: DataFrame, staff: str = "staff_name") -> DataFrame:
    return sales.where(F.col(staff).isNotNull()).groupBy(staff).agg(F.count(F.lit(1)).cast("double").alias("value"))


def top_share(values: DataFrame, entity: str, value: str, n: int) -> DataFrame:
    """Share (%) of the n largest values in the total."""
    ranked = rank_by_value(values, entity, value)
    return ranked.agg((100 * F.try_divide(F.sum(F.when(F.col("rank") <= n, F.col(value))), F.sum(value))).alias("share"))

