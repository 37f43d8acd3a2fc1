"""Business questions over the gold views.

Conventions: only orders whose status is in ``statuses`` count (completed by
default); order revenue is sum(total_amount) and line revenue
sum(total_price), in cents; locations group by ``location_name`` exactly as
stored; days and hours are UTC unless a zone is given; every ranking breaks
ties on the group key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.money import cents_to_dollars as dollars
from platewise.functions.times import in_range, period_bounds, ts_literal
from platewise.functions.zones import zone_or_utc
from platewise.operators.catalog import product_key
from platewise.operators.dedup import newest_per_key

COMPLETED = ("completed",)
# Categories that hold drinks across the three vendors' menus.
DRINK_CATEGORIES = ("Drinks", "Beverages", "Coffee", "Beer", "Wine", "Beer & Wine", "Cocktails")


def _revenue_orders() -> list[Column]:
    return [
        F.coalesce(F.sum("total_amount"), F.lit(0).cast("long")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    ]


def completed(gold_orders: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    return gold_orders.where(F.col("status").isin(*statuses))


def completed_lines(gold_items: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    return gold_items.where(F.col("order_status").isin(*statuses))


def sales_by_location(gold_orders: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    return completed(gold_orders, statuses).groupBy("location_name").agg(*_revenue_orders())


def revenue_for_period(
    gold_orders: DataFrame, period: str, as_of: dt.datetime, statuses: Sequence[str] = COMPLETED
) -> DataFrame:
    start, end = period_bounds(period, as_of)
    rows = completed(gold_orders, statuses).where(in_range(F.col("created_at"), start, end))
    return rows.agg(*_revenue_orders()).select(
        F.lit(period).alias("period"),
        ts_literal(start).alias("period_start"),
        ts_literal(end).alias("period_end"),
        "revenue",
        "orders",
    )


def _line_totals() -> list[Column]:
    return [F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")]


def top_items(gold_items: DataFrame, n: int = 10, by: str = "quantity", statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """The n best-selling items by units (or by revenue), ranked 1..n."""
    per_item = completed_lines(gold_items, statuses).groupBy("item_name").agg(*_line_totals())
    measure = "units" if by == "quantity" else "revenue"
    ranked = per_item.orderBy(F.col(measure).desc(), F.col("item_name").asc()).limit(n)
    w = Window.orderBy(F.col(measure).desc(), F.col("item_name").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "item_name", "units", "revenue")


def compare_locations(gold_orders: DataFrame, names: Sequence[str], statuses: Sequence[str] = COMPLETED) -> DataFrame:
    rows = completed(gold_orders, statuses).where(F.col("location_name").isin(*names))
    return rows.groupBy("location_name").agg(*_revenue_orders())


def top_location(gold_orders: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    per = sales_by_location(gold_orders, statuses)
    return per.orderBy(F.col("revenue").desc(), F.col("location_name").asc()).limit(1)


def sales_on_date(gold_orders: DataFrame, day: dt.date, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    start = dt.datetime(day.year, day.month, day.day)
    rows = completed(gold_orders, statuses).where(in_range(F.col("created_at"), start, start + dt.timedelta(days=1)))
    return rows.agg(*_revenue_orders()).select(F.lit(day).alias("day"), "revenue", "orders")


def hourly_sales(gold_orders: DataFrame, day: dt.date, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    start = dt.datetime(day.year, day.month, day.day)
    rows = completed(gold_orders, statuses).where(in_range(F.col("created_at"), start, start + dt.timedelta(days=1)))
    return rows.groupBy(F.hour("created_at").cast("int").alias("hour")).agg(*_revenue_orders())


def daily_revenue(gold_orders: DataFrame, start: dt.date, end: dt.date, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    lo = dt.datetime(start.year, start.month, start.day)
    hi = dt.datetime(end.year, end.month, end.day) + dt.timedelta(days=1)
    rows = completed(gold_orders, statuses).where(in_range(F.col("created_at"), lo, hi))
    return rows.groupBy(F.to_date("created_at").alias("day")).agg(*_revenue_orders())


def top_items_by_location(
    gold_items: DataFrame, n: int = 5, location: str | None = None, statuses: Sequence[str] = COMPLETED
) -> DataFrame:
    """Per location, the n best sellers by units (ties by item name).

    ``row_number() <= n`` is planned as a window group limit, which keeps only
    the top rows per location before and after the shuffle.
    """
    rows = completed_lines(gold_items, statuses)
    if location is not None:
        rows = rows.where(F.col("location_name") == location)
    per = rows.groupBy("location_name", "item_name").agg(*_line_totals())
    w = Window.partitionBy("location_name").orderBy(F.col("units").desc(), F.col("item_name").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("location_name", "rank", "item_name", "units", "revenue")


def beverage_sales(
    gold_items: DataFrame, categories: Sequence[str] = DRINK_CATEGORIES, statuses: Sequence[str] = COMPLETED
) -> DataFrame:
    rows = completed_lines(gold_items, statuses).where(F.col("category").isin(*categories))
    return rows.groupBy("location_name").agg(*_line_totals())


def category_revenue(gold_items: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    per = completed_lines(gold_items, statuses).groupBy("category").agg(
        F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units")
    )
    # one row per category: a small, bounded set, ranked in a single partition
    w = Window.orderBy(F.col("revenue").desc(), F.col("category").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def delivery_vs_dine_in(gold_orders: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    rows = completed(gold_orders, statuses)
    zero = F.lit(0).cast("long")

    def pick(method: str):
        is_m = F.col("fulfillment_method") == method
        return (
            F.coalesce(F.sum(F.when(is_m, F.col("total_amount"))), zero),
            F.count_if(is_m),
        )

    d_rev, d_n = pick("DELIVERY")
    i_rev, i_n = pick("DINE_IN")
    return rows.agg(
        d_rev.alias("delivery_revenue"), d_n.alias("delivery_orders"), i_rev.alias("dine_in_revenue"), i_n.alias("dine_in_orders")
    )


def revenue_by_source(gold_orders: DataFrame, source: str | None = None, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    rows = completed(gold_orders, statuses)
    if source is not None:
        rows = rows.where(F.col("source_name") == source)
    return rows.groupBy("source_name").agg(*_revenue_orders())


def takeout_by_location(gold_orders: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    rows = completed(gold_orders, statuses).where(F.col("fulfillment_method") == "PICKUP")
    agg = rows.groupBy("location_name").agg(*_revenue_orders())
    return agg.select("location_name", "orders", "revenue")


def peak_hours(gold_orders: DataFrame, n: int = 1, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    per = completed(gold_orders, statuses).groupBy("location_name", F.hour("created_at").cast("int").alias("hour")).agg(
        *_revenue_orders()
    )
    w = Window.partitionBy("location_name").orderBy(F.col("orders").desc(), F.col("hour").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("location_name", "rank", "hour", "orders", "revenue")


def avg_order_value(gold_orders: DataFrame, by: str = "fulfillment_method", statuses: Sequence[str] = COMPLETED) -> DataFrame:
    if by not in ("fulfillment_method", "source_name"):
        raise ValueError("by must be fulfillment_method or source_name")
    agg = completed(gold_orders, statuses).groupBy(F.col(by).alias("channel")).agg(*_revenue_orders())
    return agg.select("channel", "orders", "revenue", (F.col("revenue") / F.col("orders")).cast("double").alias("avg_order_value"))


def delivery_trend(gold_orders: DataFrame, grain: str = "day", statuses: Sequence[str] = COMPLETED) -> DataFrame:
    if grain not in ("day", "week", "month"):
        raise ValueError("grain must be day, week or month")
    rows = completed(gold_orders, statuses).where(F.col("fulfillment_method") == "DELIVERY")
    period = F.to_date(F.date_trunc(grain, "created_at")).alias("period_start")
    agg = rows.groupBy(period).agg(*_revenue_orders())
    return agg.select("period_start", "orders", "revenue")


def payment_methods(gold_orders: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """Orders per payment type, most popular first; a missing type is UNKNOWN."""
    agg = completed(gold_orders, statuses).groupBy(F.coalesce(F.col("payment_type"), F.lit("UNKNOWN")).alias("payment_type")).agg(
        *_revenue_orders()
    )
    return agg.select("payment_type", "orders", "revenue").orderBy(F.col("orders").desc(), F.col("payment_type").asc())


def order_value_percentiles(gold_orders: DataFrame, statuses: Sequence[str] = COMPLETED, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order totals per fulfillment method.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions, so a channel holding most orders costs no more memory than
    a small one. With ``accuracy`` 10000 the rank error is at most 0.0001 x n.
    """
    return completed(gold_orders, statuses).groupBy("fulfillment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total_amount", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("total_amount", 0.9, accuracy).cast("long").alias("p90"),
    )


def local_hour_sales(gold_orders_with_zone: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """Orders and revenue per location and local hour, each order in its own location's zone.

    An empty or unknown zone name means UTC.
    """
    rows = completed(gold_orders_with_zone, statuses)
    local = F.from_utc_timestamp(F.col("created_at"), zone_or_utc(F.col("location_timezone")))
    agg = rows.groupBy("location_name", F.hour(local).cast("int").alias("local_hour")).agg(*_revenue_orders())
    return agg.select("location_name", "local_hour", "orders", "revenue")


def delivery_commission_by_location(gold_orders_full: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """Monthly marketplace fees, commission and payout per location (doordash orders)."""
    rows = completed(gold_orders_full, statuses).where(F.col("source_name") == "doordash")
    zero = F.lit(0).cast("long")
    return rows.groupBy("location_name", F.to_date(F.date_trunc("month", "created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("delivery_fee"), zero).alias("delivery_fees"),
        F.coalesce(F.sum("service_fee"), zero).alias("service_fees"),
        F.coalesce(F.sum("commission"), zero).alias("commission"),
        F.coalesce(F.sum("merchant_payout"), zero).alias("merchant_payout"),
    )


# ------------------------------------------------------------ chart shaping

def share_of_total(per_group: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Each group's share of the total and a whole-percent label ('23%'); both null when the total is 0.

    The input is already aggregated (one row per group), so the global window
    runs over a small, bounded set of rows.
    """
    total = F.sum(value_col).over(Window.partitionBy())
    share = F.try_divide(F.col(value_col), total).cast("double")
    label = F.concat(F.round(share * 100, 0).cast("long").cast("string"), F.lit("%"))
    return per_group.select(name_col, value_col, share.alias("share"), label.alias("percent_label"))


def kpi_change(gold_orders: DataFrame, as_of: dt.datetime, grain: str = "month", statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """Revenue of the calendar period holding ``as_of`` and its signed percent
    change against the previous period (null when that was 0)."""
    if grain == "month":
        cur = dt.datetime(as_of.year, as_of.month, 1)
        prev = (cur - dt.timedelta(days=1)).replace(day=1)
        nxt = (cur + dt.timedelta(days=32)).replace(day=1)
    elif grain == "week":
        day = dt.datetime(as_of.year, as_of.month, as_of.day)
        cur = day - dt.timedelta(days=day.weekday())
        prev, nxt = cur - dt.timedelta(days=7), cur + dt.timedelta(days=7)
    elif grain == "day":
        cur = dt.datetime(as_of.year, as_of.month, as_of.day)
        prev, nxt = cur - dt.timedelta(days=1), cur + dt.timedelta(days=1)
    else:
        raise ValueError("grain must be day, week or month")
    rows = completed(gold_orders, statuses).where(in_range(F.col("created_at"), prev, nxt))
    in_cur = F.col("created_at") >= ts_literal(cur)
    zero = F.lit(0).cast("long")
    agg = rows.agg(
        F.coalesce(F.sum(F.when(in_cur, F.col("total_amount"))), zero).alias("value"),
        F.coalesce(F.sum(F.when(~in_cur, F.col("total_amount"))), zero).alias("previous_value"),
    )
    change = F.when(F.col("previous_value") != 0, (F.col("value") - F.col("previous_value")) / F.col("previous_value") * 100)
    return agg.select(F.lit(cur.date()).alias("period_start"), "value", "previous_value", change.cast("double").alias("change_pct"))


def series_pivot(
    gold_orders: DataFrame,
    start: dt.date,
    end: dt.date,
    series: str = "source_name",
    values: Sequence[str] = ("doordash", "square", "toast"),
    statuses: Sequence[str] = COMPLETED,
) -> DataFrame:
    """Daily revenue with one column per series value (null when absent that day).

    The pivot values are given, so Spark needs no extra job to discover them.
    """
    lo = dt.datetime(start.year, start.month, start.day)
    hi = dt.datetime(end.year, end.month, end.day) + dt.timedelta(days=1)
    rows = completed(gold_orders, statuses).where(in_range(F.col("created_at"), lo, hi))
    return rows.groupBy(F.to_date("created_at").alias("day")).pivot(series, list(values)).agg(F.sum("total_amount"))


def monthly_report(gold_orders: DataFrame, gold_items: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """Orders, revenue, change against the calendar month before and best-selling item of each location and month.

    ``change_pct`` is null when that month has no order or no revenue; the top item is the
    named one with the most units, ties to the lesser name.
    """
    month = F.trunc("created_at", "month").alias("month")
    totals = completed(gold_orders, statuses).groupBy("location_name", month).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    earlier = Window.partitionBy("location_name").orderBy("month")
    before = F.when(F.lag("month").over(earlier) == F.add_months("month", -1), F.lag("revenue").over(earlier))
    changed = totals.withColumn("before", before)

    lines = gold_items.where(F.col("order_status").isin(*statuses) & (F.col("item_name") != ""))
    sold = lines.groupBy("location_name", F.trunc("order_created_at", "month").alias("month"), "item_name").agg(F.sum("quantity").alias("units"))
    top = sold.groupBy("location_name", "month").agg(F.min(F.struct((-F.coalesce("units", F.lit(0))).alias("less"), "item_name")).alias("top"))
    return changed.join(top, ["location_name", "month"], "left").select(
        "location_name", "month", "orders", "revenue",
        (F.try_divide(F.col("revenue") - F.col("before"), F.col("before")) * 100).cast("double").alias("change_pct"),
        F.col("top.item_name").alias("top_item"),
        (-F.col("top.less")).alias("top_item_units"),
    )


def marketplace_markup(gold_items: DataFrame, marketplace: str = "doordash", statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """What a unit of each product costs on the marketplace and in the restaurants, in cents, for products sold in both.

    Products are matched by name across vendors. ``markup_pct`` is null when the house price is 0.
    """
    lines = gold_items.where(F.col("order_status").isin(*statuses) & (F.col("quantity") > 0)).withColumn("product", product_key(F.col("item_name")))
    there = F.col("source_name") == marketplace

    def total(of: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(of)))

    sums = lines.where("product <> ''").groupBy("product").agg(
        total("quantity", there).alias("marketplace_units"), total("total_price", there).alias("there"),
        total("quantity", ~there).alias("house_units"), total("total_price", ~there).alias("here"),
    )
    prices = sums.where("marketplace_units > 0 and house_units > 0").withColumns(
        {"marketplace_price": F.col("there") / F.col("marketplace_units"), "house_price": F.col("here") / F.col("house_units")}
    )
    markup = F.try_divide(F.col("marketplace_price") - F.col("house_price"), F.col("house_price")) * 100
    return prices.select("product", "marketplace_price", "house_price", markup.alias("markup_pct"), "marketplace_units")


# ------------------------------------------------------------ order-level derivations

def cents_to_dollars(gold_orders: DataFrame) -> DataFrame:
    return gold_orders.select(
        "source_name",
        "source_order_id",
        dollars(F.col("subtotal")).alias("subtotal_usd"),
        dollars(F.col("tax_amount")).alias("tax_usd"),
        dollars(F.col("tip_amount")).alias("tip_usd"),
        dollars(F.col("total_amount")).alias("total_usd"),
    )


def relative_periods(gold_orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    flags = {}
    for name in ("today", "yesterday", "this_week", "last_month"):
        start, end = period_bounds(name, as_of)
        flags[f"is_{name}"] = F.coalesce(in_range(F.col("created_at"), start, end), F.lit(False))
    return gold_orders.select("source_name", "source_order_id", *[v.alias(k) for k, v in flags.items()])


def time_buckets(gold_orders: DataFrame, tz: str = "UTC") -> DataFrame:
    local = F.from_utc_timestamp(F.col("created_at"), tz) if tz != "UTC" else F.col("created_at")
    return gold_orders.select(
        "source_name", "source_order_id", F.to_date(local).alias("day"), F.hour(local).cast("int").alias("hour")
    )


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Accepted orders whose parts do not add up to their copied totals.

    Line totals are pre-aggregated per order before the join, so the join
    sees one row per order on each side.
    """
    per_order = items.groupBy("order_id").agg(F.sum("total_price").alias("lines_total"))
    joined = orders.join(per_order, "order_id", "left")
    lines_total = F.coalesce(F.col("lines_total"), F.lit(0).cast("long"))
    header_gap = F.col("total_amount") - (F.col("subtotal") + F.col("tax_amount") + F.col("tip_amount"))
    out = joined.select(
        "source_name",
        "source_order_id",
        "subtotal",
        "tax_amount",
        "tip_amount",
        "total_amount",
        lines_total.alias("lines_total"),
        header_gap.alias("header_gap"),
        (lines_total - F.col("subtotal")).alias("lines_gap"),
    )
    return out.where((F.col("header_gap") != 0) | (F.col("lines_gap") != 0))


def weekday_hour_heatmap(gold_orders: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """Orders and revenue per location, ISO weekday (1 = Monday) and UTC hour, for staffing charts."""
    weekday = ((F.dayofweek("created_at") + 5) % 7 + 1).cast("int").alias("weekday")
    agg = completed(gold_orders, statuses).groupBy("location_name", weekday, F.hour("created_at").cast("int").alias("hour")).agg(
        *_revenue_orders()
    )
    return agg.select("location_name", "weekday", "hour", "orders", "revenue")


def location_daily_sales(gold_orders: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """Revenue and orders per location and UTC day, the base series of location dashboards."""
    agg = completed(gold_orders, statuses).groupBy("location_name", F.to_date("created_at").alias("day")).agg(*_revenue_orders())
    return agg.select("location_name", "day", "revenue", "orders")


def payment_retry_orders(payments: DataFrame) -> DataFrame:
    """Square orders paid in more than one attempt.

    Per order id: attempts, failed and canceled attempts, and the status of
    the newest attempt (by export position). Only orders with two or more
    payments are listed; a payment that was exported again counts once. The aggregate is per order, so it stays bounded by
    the payments of one order however large the table is.
    """
    newest = newest_per_key(payments.select("id", "order_id", "status", "export_file", "export_pos"), ["id"])
    keyed = newest.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    agg = keyed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "CANCELED").alias("canceled"),
        F.max_by("status", F.struct("export_file", "export_pos")).alias("last_status"),
    )
    return agg.where(F.col("attempts") > 1)


def item_pairs(gold_items: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """Items bought together, with how often, and the lift over chance.

    Pairs are made inside each order from its distinct item names, so their
    number is bounded by the orders' own sizes; they are counted before the shuffle.
    """
    named = completed_lines(gold_items, statuses).where(F.col("item_name") != "")
    baskets = named.groupBy("order_id").agg(F.array_sort(F.collect_set("item_name")).alias("names"))
    sold = baskets.select(F.explode("names").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    after = F.transform("names", lambda a, i: F.transform(F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))))
    pairs = baskets.select(F.inline(F.flatten(after))).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together"))
    total = baskets.agg(F.count_if(F.size("names") > 0)).scalar()
    both = pairs.join(sold.select(F.col("item").alias("item_a"), F.col("orders").alias("orders_a")), "item_a").join(
        sold.select(F.col("item").alias("item_b"), F.col("orders").alias("orders_b")), "item_b"
    )
    lift = F.col("orders_together") * total / (F.col("orders_a") * F.col("orders_b"))
    return both.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def order_line_totals(gold_orders: DataFrame, gold_items: DataFrame) -> DataFrame:
    """Every gold order with the number, units and total of its lines; 0 for an order without lines."""
    lines = gold_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("total_price").alias("lines_total")
    )
    order = ("source_name", "source_order_id", "location_name", "created_at", "status", "total_amount")
    sums = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("lines", "units", "lines_total")]
    return gold_orders.join(lines, "order_id", "left").select(*order, *sums)
