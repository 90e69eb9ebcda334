"""Sales reports: weekday, payment, daily and monthly views, top-k lists and KPIs.

Every report is a grouped aggregate with a partial (map-side) stage, so a hot
group such as one payment method or the walk-in customer only ever moves one
partial row per map task. Data-derived cut-off dates (``as_of``) come from a
one-row global aggregate joined back, never from a driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.functions.calendar import iso_weekday
from brasa.functions.text import is_named

DIGITAL_METHODS = ["Yape", "Plin"]
CASH_METHODS = ["Efectivo"]
UNKNOWN_METHOD = "Desconocido"


def latest_date(df: DataFrame, ts: str, name: str = "as_of") -> DataFrame:
    """One-row frame with the latest date of a timestamp column."""
    return df.agg(F.max(F.to_date(ts)).alias(name))


def with_as_of(df: DataFrame, ts: str, as_of=None, name: str = "as_of") -> DataFrame:
    """Attach the cut-off date: a given one, or the latest date in the data (one-row broadcast)."""
    if as_of is not None:
        return df.withColumn(name, F.lit(as_of).cast("date"))
    return df.crossJoin(F.broadcast(latest_date(df, ts, name)))


def category_month_revenue(lines: DataFrame, products: DataFrame, ts: str = "sold_at") -> DataFrame:
    """Line revenue and count by product category and month of year (years pooled).

    Lines whose product is not on the menu form the null category.
    """
    menu = products.select("product_name", "category")
    return (
        lines.where(F.col(ts).isNotNull())
        .join(menu, "product_name", "left")
        .groupBy("category", F.month(ts).cast("int").alias("month"))
        .agg(F.coalesce(F.sum("line_subtotal"), F.lit(0.0)).alias("revenue"),
             F.count(F.lit(1)).alias("lines"))
    )


def sales_by_weekday(sales: DataFrame, ts: str = "sold_at", value: str = "total") -> DataFrame:
    """Sum, count and mean (2 places) of sales per ISO weekday."""
    return (
        sales.where(F.col(ts).isNotNull())
        .groupBy(iso_weekday(ts).alias("weekday"))
        .agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("count"),
             F.round(F.avg(value), 2).alias("mean"))
    )


def weekday_pattern(by_weekday: DataFrame) -> DataFrame:
    """Best and worst weekday by mean ticket, gap, ratio, weekend share and CV of the daily means."""
    wd = F.col("weekday")
    return by_weekday.agg(
        F.max_by(wd, F.struct(F.col("mean"), -wd)).alias("best_day"),
        F.min_by(wd, F.struct(F.col("mean"), wd)).alias("worst_day"),
        F.max("mean").alias("_best"), F.min("mean").alias("_worst"),
        F.sum(F.when(wd >= 6, F.col("total"))).alias("_weekend"), F.sum("total").alias("_all"),
        F.stddev_samp("mean").alias("_sd"), F.avg("mean").alias("_mu"),
    ).select(
        "best_day", "worst_day",
        (F.col("_best") - F.col("_worst")).alias("gap"),
        F.round(100 * (1 - F.try_divide("_worst", "_best")), 1).alias("gap_pct"),
        F.round(F.try_divide("_best", "_worst"), 2).alias("ratio"),
        F.round(100 * F.try_divide(F.coalesce("_weekend", F.lit(0.0)), "_all"), 1).alias("weekend_share"),
        F.round(100 * F.try_divide("_sd", "_mu"), 2).alias("cv_pct"),
    )


def ticket_by_payment(sales: DataFrame, method: str = "pay_method", value: str = "total") -> DataFrame:
    """Mean (2 places), count and sum of sales per payment method; null is its own method."""
    return sales.groupBy(method).agg(
        F.round(F.avg(value), 2).alias("mean"), F.count(F.lit(1)).alias("count"), F.sum(value).alias("total"))


def payment_pattern(by_payment: DataFrame, method: str = "pay_method",
                    digital=DIGITAL_METHODS, cash=CASH_METHODS) -> DataFrame:
    """Lowest and highest mean-ticket methods, their gap, and digital and cash transaction shares."""
    m = F.col(method)
    named = by_payment.where(m.isNotNull())
    low = named.orderBy(F.col("mean").asc_nulls_last(), m.asc()).limit(1).select(m.alias("low_method"), F.col("mean").alias("_low"))
    high = named.orderBy(F.col("mean").desc(), m.asc()).limit(1).select(m.alias("high_method"), F.col("mean").alias("_high"))
    shares = named.agg(
        F.avg("mean").alias("_mu"),
        F.sum(F.when(m.isin(*digital), F.col("count")).otherwise(0)).alias("_dig"),
        F.sum(F.when(m.isin(*cash), F.col("count")).otherwise(0)).alias("_cash"),
        F.sum("count").alias("_n"),
    )
    return low.crossJoin(high).crossJoin(shares).select(
        "low_method", "high_method",
        (F.col("_high") - F.col("_low")).alias("gap"),
        F.round(100 * F.try_divide(F.col("_high") - F.col("_low"), F.col("_mu")), 2).alias("gap_pct"),
        F.round(100 * F.try_divide("_dig", "_n"), 1).alias("digital_share"),
        F.round(100 * F.try_divide("_cash", "_n"), 1).alias("cash_share"),
    )


def daily_series(df: DataFrame, ts: str = "sold_at", value: str = "total", keys=("store_id",),
                 last_days: int | None = None) -> DataFrame:
    """Sum and count per key and day with at least one row; days without rows stay absent."""
    base = df.where(F.col(ts).isNotNull()).withColumn("ds", F.to_date(ts))
    if last_days is not None:
        base = with_as_of(base, ts).where(F.col("ds") >= F.date_sub("as_of", last_days - 1))
    return base.groupBy(*keys, "ds").agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("y"), F.count(F.lit(1)).alias("n"))


def monthly_sales(sales: DataFrame, ts: str = "sold_at", value: str = "total") -> DataFrame:
    """Sum, count and mean (2 places) per calendar year-month (yyyy-MM)."""
    return (
        sales.where(F.col(ts).isNotNull())
        .groupBy(F.date_format(ts, "yyyy-MM").alias("year_month"))
        .agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("count"), F.round(F.avg(value), 2).alias("mean"))
    )


def weekday_hour_counts(sales: DataFrame, ts: str = "sold_at") -> DataFrame:
    """Sales count per ISO weekday and hour of the full timestamp."""
    return (
        sales.where(F.col(ts).isNotNull())
        .groupBy(iso_weekday(ts).alias("weekday"), F.hour(ts).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def contingency_table(df: DataFrame, row: str, col: Column, col_name: str, col_levels: list) -> DataFrame:
    """Counts of every present row level by every listed column level, zero cells included,
    with each row level's peak column level (lowest level wins ties)."""
    counts = df.groupBy(row, col.alias(col_name)).agg(F.count(F.lit(1)).alias("count"))
    levels = df.sparkSession.createDataFrame([(v,) for v in col_levels], f"{col_name} int")
    grid = counts.select(row).distinct().crossJoin(F.broadcast(levels))
    full = grid.join(counts, [row, col_name], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    c = F.col(col_name)
    peak = counts.groupBy(row).agg(F.min_by(c, F.struct(-F.col("count"), c)).alias("peak_day"))
    return full.join(peak, row, "left")


def payment_weekday_contingency(sales: DataFrame, method: str = "pay_method", ts: str = "sold_at") -> DataFrame:
    kept = sales.where(F.col(ts).isNotNull() & F.col(method).isNotNull())
    return contingency_table(kept, method, iso_weekday(ts), "weekday", list(range(1, 8))).select(
        method, "weekday", "count", "peak_day")


def share_of_total(df: DataFrame, key: str, ts: str = "sold_at", last_days: int | None = 7,
                   missing: str = UNKNOWN_METHOD) -> DataFrame:
    """Count and share (1 place) per key over the last days, with running, previous and midpoint
    positions of the rounded shares in descending count order (pie chart layout)."""
    base = df.where(F.col(ts).isNotNull())
    if last_days is not None:
        base = with_as_of(base, ts).where(F.to_date(ts) >= F.date_sub("as_of", last_days - 1))
    counts = base.groupBy(F.coalesce(F.col(key), F.lit(missing)).alias(key)).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_all"))
    shares = counts.crossJoin(F.broadcast(total)).withColumn("pct", F.round(100 * F.col("count") / F.col("_all"), 1))
    # The window runs over one row per key of a small categorical column.
    w = Window.orderBy(F.col("count").desc(), F.col(key).asc()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        shares.withColumn("cum", F.sum("pct").over(w))
        .withColumn("prev", F.coalesce(F.lag("cum").over(Window.orderBy(F.col("count").desc(), F.col(key).asc())), F.lit(0.0)))
        .withColumn("mid", (F.col("cum") + F.col("prev")) / 2)
        .select(key, "count", "pct", "cum", "prev", "mid")
    )


def daily_close(sales: DataFrame, day=None, ts: str = "sold_at", value: str = "total", keys=("store_id",)) -> DataFrame:
    """Per key: count and sum of sales in [day, day + 1); day defaults to the latest sale date."""
    base = with_as_of(sales.where(F.col(ts).isNotNull()), ts, day, "day")
    return (
        base.where((F.col(ts) >= F.col("day").cast("timestamp")) & (F.col(ts) < F.date_add("day", 1).cast("timestamp")))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), F.coalesce(F.sum(value), F.lit(0.0)).alias("total"))
    )


def top_products(lines: DataFrame, sales: DataFrame, n: int = 10, last_days: int | None = 7, ts: str = "sold_at") -> DataFrame:
    """Top products by units in the last days (as_of from the sales), with line count and revenue."""
    base = lines.where(F.col(ts).isNotNull())
    if last_days is not None:
        base = base.crossJoin(F.broadcast(latest_date(sales, ts))).where(
            F.to_date(ts) >= F.date_sub("as_of", last_days - 1))
    return (
        base.groupBy("product_name")
        .agg(F.sum("qty").alias("units"), F.count(F.lit(1)).alias("lines"), F.sum("line_subtotal").alias("revenue"))
        .orderBy(F.col("units").desc_nulls_last(), F.col("product_name").asc()).limit(n)
    )


def top_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """Top customers by spend (ties by name) with ticket count and mean ticket."""
    return (
        customers.orderBy(F.col("spend").desc(), F.col("customer_name").asc()).limit(n)
        .select("customer_name", "spend", "count", F.round("mean_total", 2).alias("mean"))
    )


def sales_by_seller(sales: DataFrame, seller: str | None = None, n: int = 10, staff: str = "staff_name") -> DataFrame:
    """One employee's first tickets by id, with the employee's ticket count on every row.

    Without a name, the employee with the most tickets is taken (ties alphabetical).
    """
    counts = sales.where(F.col(staff).isNotNull()).groupBy(staff).agg(F.count(F.lit(1)).alias("matches"))
    if seller is None:
        chosen = counts.orderBy(F.col("matches").desc(), F.col(staff).asc()).limit(1)
    else:
        chosen = counts.where(F.col(staff) == seller)
    return (
        sales.join(F.broadcast(chosen), staff, "inner")
        .orderBy("ticket_id").limit(n)
        .select("ticket_id", "sold_at", "total", "matches")
    )


def paginate(df: DataFrame, order: list[Column], page: int = 1, per_page: int = 25, max_per_page: int = 100) -> DataFrame:
    """One sorted page, with the total row count and page count on every row."""
    per_page = max(1, min(per_page, max_per_page))
    page = max(1, page)
    total = df.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows", F.greatest(F.lit(1), F.ceil(F.col("total_rows") / per_page)).cast("bigint").alias("pages"))
    rows = df.orderBy(*order).offset((page - 1) * per_page).limit(per_page)
    return rows.crossJoin(F.broadcast(total))


def staff_workload(sales: DataFrame, purchases: DataFrame, staff: str = "staff_name",
                   value: str = "total", cost: str = "total_cost") -> DataFrame:
    """Full join of per-employee sales and purchase orders; missing sides count zero."""
    s = sales.where(F.col(staff).isNotNull()).groupBy(staff).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(value).alias("sales_total"), F.round(F.avg(value), 2).alias("mean_ticket"))
    p = purchases.where(F.col(staff).isNotNull()).groupBy(staff).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(cost).alias("cost"))
    j = s.join(p, staff, "full")

    def z(c, t="double"):
        return F.coalesce(F.col(c), F.lit(0).cast(t))

    return j.select(
        staff, z("sales", "bigint").alias("sales"), z("sales_total").alias("sales_total"),
        z("mean_ticket").alias("mean_ticket"), z("orders", "bigint").alias("orders"), z("cost").alias("cost"),
        (z("sales", "bigint") + z("orders", "bigint")).alias("actions"),
        (z("sales_total") + z("cost")).alias("amount"),
    )


def executive_kpis(sales: DataFrame, stock: DataFrame, ts: str = "sold_at", value: str = "total",
                   customer: str = "customer_name", key: str = "store_id") -> DataFrame:
    """Dashboard figures per store as of the latest sale date: day, previous day, week and
    month-to-date sales, active customers over 30 days and low-stock rows."""
    base = with_as_of(sales.where(F.col(ts).isNotNull()), ts).withColumn("_d", F.to_date(ts))
    d, a = F.col("_d"), F.col("as_of")
    v = F.col(value)

    def on(cond):
        return F.sum(F.when(cond, v))

    agg = base.groupBy(key).agg(
        F.coalesce(on(d == a), F.lit(0.0)).alias("day_total"),
        F.count(F.when(d == a, 1)).alias("day_count"),
        F.coalesce(on(d == F.date_sub(a, 1)), F.lit(0.0)).alias("_prev"),
        F.coalesce(on(d >= F.date_sub(a, 6)), F.lit(0.0)).alias("week_total"),
        F.count(F.when(d >= F.date_sub(a, 6), 1)).alias("week_count"),
        F.coalesce(on((d >= F.trunc(a, "month")) & (d <= a)), F.lit(0.0)).alias("month_total"),
        F.count_distinct(F.when(is_named(customer) & (d >= F.date_sub(a, 30)), F.col(customer))).alias("active_customers"),
    )
    low = stock.where(F.col("stock_current") <= F.col("stock_min")).groupBy(key).agg(F.count(F.lit(1)).alias("low_stock"))
    return agg.join(low, key, "left").select(
        key, "day_total", "day_count",
        F.round(F.try_divide("day_total", "day_count"), 2).alias("day_ticket"),
        F.when(F.col("_prev") > 0, F.round(100 * (F.col("day_total") - F.col("_prev")) / F.col("_prev"), 1))
        .otherwise(F.lit(0.0)).alias("prev_change_pct"),
        "week_total", "week_count", "month_total", "active_customers",
        F.coalesce("low_stock", F.lit(0)).cast("bigint").alias("low_stock"),
    )


def category_demand(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: mean, sd and count of line quantity, units, mean list price and estimated revenue."""
    j = lines.join(products.select("product_name", "category", "price"), "product_name", "inner")
    return j.groupBy("category").agg(
        F.avg("qty").alias("mean_qty"), F.stddev_samp("qty").alias("sd_qty"), F.count(F.lit(1)).alias("lines"),
        F.sum("qty").alias("units"), F.avg("price").alias("mean_price"),
    ).withColumn("est_revenue", F.col("mean_price") * F.col("units")).select(
        "category", "mean_qty", "sd_qty", "lines", "units", "mean_price", "est_revenue")


def unsold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Menu products whose exact name appears on no sale line (anti-join)."""
    sold = lines.select("product_name").where(F.col("product_name").isNotNull())
    return products.join(sold, "product_name", "left_anti").select("product_id", "product_name")


def customer_product_variety(lines: DataFrame, customer: str = "customer_name") -> DataFrame:
    """Distinct valid products per named customer of the lines (0 when only placeholders)."""
    return lines.where(is_named(customer)).groupBy(customer).agg(
        F.count_distinct(F.when(is_named("product_name"), F.col("product_name"))).alias("products"))


def one_hot(df: DataFrame, col: str, prefix: str, levels: list[str], key: str) -> DataFrame:
    """A 0/1 column per level (none dropped); spaces in level names become '_'."""
    return df.select(key, *[
        F.when(F.col(col) == lv, 1).otherwise(0).cast("int").alias(prefix + lv.replace(" ", "_")) for lv in levels
    ])


def category_stats_by_store(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Demand per store and category, with each category's share of its store's units.

    ``products`` has one row per name. Prices are those of the menu, not the prices paid.
    """
    stats = lines.join(products.select("product_name", "category", "price"), "product_name").groupBy("store_id", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("qty"), F.lit(0.0)).alias("units"), F.avg("qty").alias("mean_qty"),
        F.stddev_samp("qty").alias("sd_qty"), F.avg("price").alias("mean_price"))
    # A store has one row per category here.
    store_units = F.sum("units").over(Window.partitionBy("store_id"))
    return stats.select("*", (F.col("mean_price") * F.col("units")).alias("est_revenue"),
                        F.when(store_units != 0, F.col("units") / store_units).alias("units_share"))


def latest_months(sales: DataFrame, months: int = 12, ts: str = "sold_at", value: str = "total") -> DataFrame:
    """Sum, count and mean of sales per store for the latest ``months`` year-months in which it sold."""
    monthly = sales.where(F.col(ts).isNotNull()).groupBy("store_id", F.date_format(ts, "yyyy-MM").alias("year_month")).agg(
        F.round(F.coalesce(F.sum(value), F.lit(0.0)), 2).alias("total"), F.count(F.lit(1)).alias("count"),
        F.round(F.avg(value), 2).alias("mean"))
    latest = Window.partitionBy("store_id").orderBy(F.desc("year_month"))
    return monthly.withColumn("_age", F.row_number().over(latest)).where(F.col("_age") <= months).drop("_age")


def melt_measures(result: DataFrame, name: str, item: str) -> DataFrame:
    """Each column of a result table but ``item`` as a (result, item, measure, value) row; null measures stay."""
    measures = [c for c in result.columns if c != item]
    return result.select(
        F.lit(name).alias("result"), F.col(item).cast("string").alias("item"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])))
