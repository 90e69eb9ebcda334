"""Inventory: turnover, consumption rates, stock alerts, reorder quantities and stock deduction.

Moves are aggregated per (store, supply) before anything joins them, so the
joins only ever see one row per stock row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasa.functions.text import is_filled, lower_trim

INFLOW, OUTFLOW = "entrada", "salida"
RATE_FLOOR = 0.001


def clean_moves(moves: DataFrame) -> DataFrame:
    """Moves typed as inflow or outflow (trimmed, any case); other types and incomplete rows dropped."""
    t = lower_trim("move_type")
    return (
        moves.where(F.col("supply_name").isNotNull() & F.col("quantity").isNotNull() & F.col("moved_at").isNotNull()
                    & t.isin(INFLOW, OUTFLOW))
        .withColumn("is_out", t == OUTFLOW).withColumn("d", F.to_date("moved_at"))
    )


def supply_turnover(moves: DataFrame, keys=("store_id", "supply_name"), high: float = 0.80) -> DataFrame:
    """Outflow and inflow totals per store and supply with outflows, and their ratio (one conditional agg)."""
    out, q = F.col("is_out"), F.col("quantity")
    agg = moves.groupBy(*keys).agg(
        F.sum(F.when(out, q)).alias("out_qty"), F.count(F.when(out, 1)).alias("out_moves"),
        F.coalesce(F.sum(F.when(~out, q)), F.lit(0.0)).alias("in_qty"),
    ).where(F.col("out_moves") > 0)
    ratio = F.round(F.col("out_qty") / F.greatest(F.col("in_qty"), F.lit(RATE_FLOOR)), 3)
    return agg.select(*keys, "out_qty", "out_moves", "in_qty", ratio.alias("ratio"), (ratio > high).alias("high"))


def consumption_rates(moves: DataFrame, as_of=None, window_days: int = 30, short_days: int = 7) -> DataFrame:
    """Per store and supply with outflows: totals, trailing 7- and 30-day outflow (inclusive windows),
    daily rate, active days and last outflow date. as_of defaults to the latest move date."""
    if as_of is None:
        stamp = moves.agg(F.max("d").alias("_as_of"))
        base = moves.crossJoin(F.broadcast(stamp))
    else:
        base = moves.withColumn("_as_of", F.lit(as_of).cast("date"))
    out, q, d, a = F.col("is_out"), F.col("quantity"), F.col("d"), F.col("_as_of")
    agg = base.groupBy("store_id", "supply_name").agg(
        F.sum(F.when(out, q)).alias("out_total"),
        F.coalesce(F.sum(F.when(out & (d >= F.date_sub(a, short_days)), q)), F.lit(0.0)).alias("out_7"),
        F.coalesce(F.sum(F.when(out & (d >= F.date_sub(a, window_days)), q)), F.lit(0.0)).alias("out_30"),
        F.count_distinct(F.when(out, d)).alias("active_days"),
        F.max(F.when(out, d)).alias("last_out"),
        F.count(F.when(out, 1)).alias("_outs"),
    ).where(F.col("_outs") > 0)
    return agg.select("store_id", "supply_name", "out_total", "out_7", "out_30",
                      (F.col("out_30") / window_days).alias("rate"), "active_days", "last_out")


def stock_alerts(stock: DataFrame, rates: DataFrame) -> DataFrame:
    """Alert level per stock row from days of stock at the recent rate (missing or zero rate: floor)."""
    j = stock.where(F.col("stock_current").isNotNull()).join(
        rates.select("store_id", "supply_name", F.col("rate").alias("_r")), ["store_id", "supply_name"], "left")
    rate = F.when(F.col("_r").isNull() | (F.col("_r") == 0), F.lit(RATE_FLOOR)).otherwise(F.col("_r"))
    s = F.col("stock_current")
    days = s / F.col("rate")
    level = (F.when(s <= F.col("stock_min"), "critical").when(days <= 3, "urgent").when(days <= 7, "alert")
             .when(days <= 14, "caution").otherwise("normal"))
    return j.withColumn("rate", rate).select(
        "stock_id", "store_id", "supply_name", "stock_current", "stock_min", "stock_max", "rate",
        days.alias("days"),
        F.when(F.col("stock_max").isNotNull(), F.round(100 * s / F.greatest(F.col("stock_max"), F.lit(1.0)), 1)).alias("fill_pct"),
        level.alias("level"))


def reorder_quantities(alerts: DataFrame, lead_days: int = 2) -> DataFrame:
    """Suggested (fill to maximum) and recommended (plus lead-time use) reorder quantities."""
    gap = F.col("stock_max") - F.col("stock_current")
    return alerts.where(F.col("stock_max").isNotNull()).select(
        "stock_id", "level", F.greatest(F.lit(0.0), gap).alias("suggested"),
        F.greatest(F.lit(0.0), gap + lead_days * F.col("rate")).alias("recommended"))


def stock_cover_days(stock: DataFrame, moves: DataFrame, period_days: int = 365) -> DataFrame:
    """Days of cover at the average daily outflow over the period, with a level."""
    out = moves.where("is_out").groupBy("store_id", "supply_name").agg(F.sum("quantity").alias("_out"))
    j = stock.where(F.col("stock_current").isNotNull()).join(out, ["store_id", "supply_name"], "left")
    daily = F.greatest(F.coalesce(F.col("_out"), F.lit(0.0)) / period_days, F.lit(RATE_FLOOR))
    days = F.round(F.col("stock_current") / daily, 0)
    return j.select("stock_id", days.alias("days")).withColumn(
        "level", F.when(F.col("days") <= 7, "critical").when(F.col("days") <= 14, "alert")
        .when(F.col("days") <= 30, "caution").otherwise("normal"))


def quarterly_seasonality(moves: DataFrame, seasonal_cv: float = 20.0) -> DataFrame:
    """Outflow per year and quarter, with the CV (%) across quarters and a seasonal flag."""
    q = moves.where("is_out").groupBy(F.year("d").alias("year"), F.quarter("d").alias("quarter")).agg(
        F.sum("quantity").alias("out_qty"))
    stats = q.agg(F.count(F.lit(1)).alias("_k"), F.stddev_samp("out_qty").alias("_sd"), F.avg("out_qty").alias("_mu"))
    cv = F.when(F.col("_k") >= 2, F.round(100 * F.try_divide("_sd", "_mu"), 1))
    return q.crossJoin(F.broadcast(stats)).select(
        F.col("year").cast("int"), F.col("quarter").cast("int"), "out_qty", cv.alias("cv_pct"),
        (cv > seasonal_cv).alias("seasonal"))


def purchase_recency(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per supply: days since last ordered (as of the latest order date) and mean repaired unit price."""
    as_of = orders.agg(F.max(F.to_date("ordered_at")).alias("_as_of"))
    per = lines.where(F.col("ordered_at").isNotNull()).groupBy("supply_name").agg(
        F.max(F.to_date("ordered_at")).alias("_last"), F.avg("unit_price").alias("mean_price"))
    return per.crossJoin(F.broadcast(as_of)).select(
        "supply_name", F.datediff("_as_of", "_last").alias("days_since"), "mean_price")


def purchase_consumption_gap(moves: DataFrame, purchase_lines: DataFrame, n: int = 3) -> DataFrame:
    """Consumed minus purchased per supply; the n largest absolute gaps with their direction."""
    used = moves.where("is_out").groupBy("supply_name").agg(F.sum("quantity").alias("consumed"))
    bought = purchase_lines.groupBy("supply_name").agg(F.sum("qty").alias("_p"))
    j = used.join(bought, "supply_name", "left").withColumn("purchased", F.coalesce("_p", F.lit(0.0)))
    gap = F.col("consumed") - F.col("purchased")
    return (
        j.select("supply_name", "consumed", "purchased", gap.alias("gap"))
        .orderBy(F.abs("gap").desc(), F.col("supply_name").asc()).limit(n)
        .withColumn("direction", F.when(F.col("gap") > 0, "deficit").otherwise("surplus"))
    )


def below_minimum_stock(stock: DataFrame) -> DataFrame:
    """Stock rows at or below their minimum, with the (non-positive) gap."""
    return stock.where(F.col("stock_current") <= F.col("stock_min")).select(
        "stock_id", "store_id", "supply_name", (F.col("stock_current") - F.col("stock_min")).alias("gap"))


def unreplenished_supplies(moves: DataFrame, bought_names: DataFrame, outflow: str = "Salida") -> DataFrame:
    """Supplies with an outflow move (exact type) that no purchase order names."""
    used = moves.where((F.col("move_type") == outflow) & F.col("supply_name").isNotNull()).select("supply_name").distinct()
    return used.join(bought_names.select(F.col("name").alias("supply_name")), "supply_name", "left_anti")


def recipe_usage(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Supply use per store: Σ units sold × recipe quantity, aggregated before any stock join."""
    sold = lines.where(is_filled("product_name") & (F.col("qty") > 0)).groupBy("store_id", "product_name").agg(
        F.sum("qty").alias("_units"))
    return sold.join(recipes.select("product_name", "supply_name", F.col("qty").alias("_per")), "product_name").groupBy(
        "store_id", "supply_name").agg(F.sum(F.col("_units") * F.col("_per")).alias("_used"))


def deduct_stock(stock: DataFrame, usage: DataFrame) -> DataFrame:
    """Stock after deduction; unknown supplies of a store are skipped and stock may go negative."""
    return stock.join(usage, ["store_id", "supply_name"], "left").select(
        "stock_id", "store_id", "supply_name",
        (F.coalesce(F.col("stock_current"), F.lit(0.0)) - F.coalesce(F.col("_used"), F.lit(0.0))).alias("stock_after"))


def recipe_usage_gap(lines: DataFrame, recipes: DataFrame, moves: DataFrame) -> DataFrame:
    """Supply use by recipe against recorded outflows, per store, supply and month; a missing side counts 0.

    ``recipes`` has one menu row per product name, turned into recipe rows. Sales are summed per
    product and month before they meet the recipes.
    """
    month = lambda c: F.date_format(c, "yyyy-MM").alias("year_month")
    sold = lines.where(F.col("sold_at").isNotNull() & (F.col("qty") > 0)).groupBy("store_id", "product_name", month("sold_at")).agg(
        F.sum("qty").alias("_units"))
    needed = recipes.where(F.col("qty") > 0).groupBy("product_name", "supply_name").agg(F.sum("qty").alias("_per"))
    expected = sold.join(needed, "product_name").select(
        "store_id", "supply_name", "year_month", (F.col("_units") * F.col("_per")).alias("_expected"), F.lit(0.0).alias("_actual"))
    actual = moves.where(F.col("is_out") & is_filled("supply_name")).select(
        "store_id", "supply_name", month("moved_at"), F.lit(0.0).alias("_expected"), F.col("quantity").alias("_actual"))
    both = expected.unionByName(actual).groupBy("store_id", "supply_name", "year_month").agg(
        F.sum("_expected").alias("_e"), F.sum("_actual").alias("_a"))
    return both.select("store_id", "supply_name", "year_month", F.round("_e", 3).alias("expected"), F.round("_a", 3).alias("actual"),
                       F.round(F.col("_a") - F.col("_e"), 3).alias("gap"))


def stock_history(stock: DataFrame, moves: DataFrame) -> DataFrame:
    """Closing stock of every day from a supply's first move to the latest move of all, backwards from current stock.

    Moves are summed per day first, so a window holds at most one row per calendar day of a
    store's supply. Days without moves are then filled in from the move day before them.
    """
    q, out = F.col("quantity"), F.col("is_out")
    daily = moves.groupBy("store_id", "supply_name", "d").agg(
        F.coalesce(F.sum(F.when(~out, q)), F.lit(0.0)).alias("_in"), F.coalesce(F.sum(F.when(out, q)), F.lit(0.0)).alias("_out"))
    days = Window.partitionBy("store_id", "supply_name").orderBy("d")
    later = F.sum(F.col("_in") - F.col("_out")).over(days.rowsBetween(1, Window.unboundedFollowing))
    as_of = moves.agg(F.max("d").alias("_as_of"))
    spans = daily.select("*", F.coalesce(later, F.lit(0.0)).alias("_later"), F.lead("d").over(days).alias("_next")).crossJoin(F.broadcast(as_of))
    last = F.coalesce(F.date_sub("_next", 1), F.col("_as_of"))
    filled = stock.where(F.col("stock_current").isNotNull()).join(spans, ["store_id", "supply_name"]).select(
        "*", F.explode(F.sequence("d", last)).alias("ds"))
    moved = F.col("ds") == F.col("d")
    closing = F.round(F.col("stock_current") - F.col("_later"), 3)
    return filled.select(
        "stock_id", "ds", F.round(F.when(moved, F.col("_in")).otherwise(0.0), 3).alias("in_qty"),
        F.round(F.when(moved, F.col("_out")).otherwise(0.0), 3).alias("out_qty"), closing.alias("closing"), (closing <= 0).alias("out_of_stock"))


REORDER_FACTORS = [0.5, 1.0, 1.5, 2.0]


def reorder_level_replay(stock: DataFrame, moves: DataFrame, factors=REORDER_FACTORS, lead_days: int = 2) -> DataFrame:
    """Past demand played again with other reorder levels: orders, days short, lost demand and mean stock.

    The level is a factor times the minimum stock; an order fills up to the maximum and arrives ``lead_days``
    later. Demand is summed per day first, so the array that is folded holds one entry per calendar day.
    """
    demand = moves.where("is_out AND quantity > 0").groupBy("store_id", "supply_name", "d").agg(F.round(F.sum("quantity"), 3).alias("q"))
    following = F.lead("d").over(Window.partitionBy("store_id", "supply_name").orderBy("d"))
    as_of = moves.agg(F.max("d").alias("as_of"))
    days = demand.withColumn("following", following).crossJoin(F.broadcast(as_of)).select(
        "store_id", "supply_name", "d", "q", F.explode(F.sequence("d", F.coalesce(F.date_sub("following", 1), "as_of"))).alias("ds"))
    series = days.groupBy("store_id", "supply_name").agg(F.array_sort(F.collect_list(
        F.struct("ds", F.when(F.col("ds") == F.col("d"), F.col("q")).otherwise(0.0).alias("q")))).alias("days"))
    level, top = F.col("level"), F.round("stock_max", 3)

    def day(state, today):
        wait = F.greatest(state["wait"] - 1, F.lit(0))
        begin = F.round(state["stock"] + F.when(state["wait"] == 1, state["coming"]).otherwise(0.0), 3)
        left = F.greatest(F.round(begin - today["q"], 3), F.lit(0.0))
        lost = F.greatest(F.round(today["q"] - begin, 3), F.lit(0.0))
        order = (left <= level) & (wait == 0)
        return F.struct(
            left.alias("stock"), F.when(order, lead_days).otherwise(wait).alias("wait"),
            F.when(order, F.round(top - left, 3)).otherwise(state["coming"]).alias("coming"),
            (state["orders"] + order.cast("bigint")).alias("orders"), (state["short_days"] + (lost > 0).cast("bigint")).alias("short_days"),
            F.round(state["lost"] + lost, 3).alias("lost"), (state["held"] + left).alias("held"))

    zero, none = F.lit(0.0), F.lit(0).cast("bigint")
    start = F.struct(top.alias("stock"), F.lit(0).alias("wait"), zero.alias("coming"), none.alias("orders"), none.alias("short_days"), zero.alias("lost"), zero.alias("held"))
    tried = stock.where("stock_min IS NOT NULL AND stock_max > 0").select(
        "stock_id", "store_id", "supply_name", "stock_min", "stock_max", F.explode(F.array(*map(F.lit, factors))).alias("factor"))
    tried = tried.withColumn("level", F.round(F.col("factor") * F.col("stock_min"), 3)).where("level < stock_max")
    return tried.join(series, ["store_id", "supply_name"]).select("stock_id", "factor", F.size("days").alias("n"), F.aggregate("days", start, day).alias("end")).select(
        "stock_id", "factor", "end.orders", "end.short_days", "end.lost", (F.col("end.held") / F.col("n")).alias("mean_stock"))
