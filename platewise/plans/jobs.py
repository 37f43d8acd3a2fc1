"""Named jobs: each takes a session and a folder of exports and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Parameters default
to the values a dashboard asks about; every job reads the whole export
tables of the folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions import normalize as N
from platewise.operators import analytics as A
from platewise.operators import catalog as C
from platewise.operators import chat as CH
from platewise.operators import refunds as RF
from platewise.operators import vendors as V
from platewise.plans.warehouse import catalog_sources, warehouse
from platewise.session import fresh_dir
from platewise.sources import raw as R

AS_OF = dt.datetime(2025, 4, 15, 12, 0, 0)
DEFAULT_TRANSCRIPT_ACCOUNT = "00000000-5e1d-4c3a-9f00-000000000001"


def _w(spark: SparkSession, base_dir: str):
    return warehouse(spark, base_dir)


def _cat(spark: SparkSession, base_dir: str):
    return catalog_sources(spark, base_dir)


# ------------------------------------------------------------ raw landing

def ingest_square(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.ingest_square(_w(spark, base_dir).exports)


def ingest_doordash(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.ingest_doordash(_w(spark, base_dir).exports)


def ingest_toast(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.ingest_toast(_w(spark, base_dir).exports)


def ingest_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows of every vendor's exports (an absent vendor table gives no rows), before the upsert."""
    return R.ingest(_w(spark, base_dir).exports)


def land_raw_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land all exports into a fresh raw table (partitioned by entity type and vendor) and read it back."""
    from platewise.plans.landing import land_exports

    return land_exports(spark, _w(spark, base_dir).exports)


def raw_scan(spark: SparkSession, base_dir: str, entity_type: str = "order", source: str | None = None) -> DataFrame:
    return R.raw_scan(R.land(_w(spark, base_dir).exports), entity_type, source)


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.ingest_summary(R.ingest(_w(spark, base_dir).exports).select("entity_type", "source_name"))


def raw_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.raw_version_changes(R.ingest(_w(spark, base_dir).exports))


# ------------------------------------------------------------ catalog

def catalog_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).curated_catalog


def square_price_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).price_list


def square_catalog_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cat(spark, base_dir).flattened


def square_used_variations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cat(spark, base_dir).used


def doordash_first_seen_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cat(spark, base_dir).doordash_first


def toast_first_seen_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cat(spark, base_dir).toast_first


def clean_item_names(spark: SparkSession, base_dir: str) -> DataFrame:
    ex = _w(spark, base_dir).exports
    return C.clean_item_names(C.raw_item_names(ex["square_catalog"], ex["doordash_orders"], ex["toast_orders"]))


def clean_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    ex = _w(spark, base_dir).exports
    return C.clean_categories(C.raw_categories(ex["square_catalog"], ex["doordash_orders"], ex["toast_orders"], ex["item_catalog"]))


def variation_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.variation_suffixes(square_used_variations(spark, base_dir))


def generated_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cat(spark, base_dir).generated


def catalog_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The generated catalog of sold vendor items, cleaned, not yet written."""
    return generated_catalog(spark, base_dir)


def catalog_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the generated catalog as JSON lines per vendor and return what was written."""
    return build_item_catalog(spark, base_dir)


def build_item_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generate the cleaned catalog, write it as JSON (one folder per vendor), read it back."""
    from platewise.plans.catalog_jobs import write_generated_catalog

    return write_generated_catalog(spark, generated_catalog(spark, base_dir))


def catalog_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cat(spark, base_dir).audit()


def catalog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return C.catalog_summary(cat.curated, cat.audit())


def verify_item_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the curated catalog, write findings and the per-vendor summary, return the findings."""
    from platewise.plans.catalog_jobs import write_verification

    cat = _cat(spark, base_dir)
    return write_verification(spark, cat.curated, cat.audit())


def catalog_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.catalog_coverage(_w(spark, base_dir).lines_enriched)


def cross_vendor_item_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cross_vendor_item_match(generated_catalog(spark, base_dir), _w(spark, base_dir).curated_catalog)


def catalog_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    ex = _w(spark, base_dir).exports
    keys = C.sold_catalog_keys(ex["square_orders"], ex["doordash_orders"], ex["toast_orders"])
    return C.catalog_enrich(keys, _w(spark, base_dir).curated_catalog)


def square_unit_price(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    newest = w.newest_orders("square")
    lines = V.square_lines(newest, w.price_list).where(F.col("quantity").isNotNull())
    return lines.select(
        "source_order_id", F.col("source_order_item_id").alias("line_uid"), "quantity", "total_price", "unit_price"
    )


# ------------------------------------------------------------ locations and keys

def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def locations_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the conformed locations, and beside them the rejected ones; return the written locations."""
    silver, path = _w(spark, base_dir), fresh_dir(spark, "locations")
    _written(silver.location_rejects, f"{path}/rejects")
    return _written(silver.locations, f"{path}/locations")


def location_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    cross = w.exports["site_crosswalk"]
    linked = cross.join(w.locations, ["source_name", "source_location_id"], "inner")
    agg = linked.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_vendors"),
        F.count_distinct("city").alias("n_cities"),
        F.count_distinct("state").alias("n_states"),
        F.count_distinct("country").alias("n_countries"),
    )
    consistent = (F.col("n_cities") <= 1) & (F.col("n_states") <= 1) & (F.col("n_countries") <= 1)
    return agg.withColumn("consistent", consistent)


def resolve_location(spark: SparkSession, base_dir: str) -> DataFrame:
    cand = _w(spark, base_dir).all_candidates
    return cand.select(
        "source_name", "source_order_id", "source_location_id", "location_id", F.col("location_id").isNotNull().alias("resolved")
    )


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    null_pos = F.lit(None).cast("int")
    locs = w.locations.select(
        F.lit("location").alias("entity"), "source_name", F.col("source_location_id").alias("source_id"), null_pos.alias("line_pos"),
        F.col("location_id").alias("surrogate_id"),
    )
    orders = w.orders.select(
        F.lit("order").alias("entity"), "source_name", F.col("source_order_id").alias("source_id"), null_pos.alias("line_pos"),
        F.col("order_id").alias("surrogate_id"),
    )
    items = w.order_items.select(
        F.lit("order_item").alias("entity"), "source_name", F.col("source_order_id").alias("source_id"), "line_pos",
        F.col("order_item_id").alias("surrogate_id"),
    )
    return locs.unionByName(orders).unionByName(items)


# ------------------------------------------------------------ orders, lines, metadata

def _orders_of(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    from platewise.operators.silver import ORDER_COLUMNS

    return _w(spark, base_dir).orders.where(F.col("source_name") == source).select(*ORDER_COLUMNS)


def orders_square(spark: SparkSession, base_dir: str) -> DataFrame:
    return _orders_of(spark, base_dir, "square")


def orders_doordash(spark: SparkSession, base_dir: str) -> DataFrame:
    return _orders_of(spark, base_dir, "doordash")


def orders_toast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _orders_of(spark, base_dir, "toast")


def _items_of(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    return _w(spark, base_dir).order_items.where(F.col("source_name") == source)


def items_square(spark: SparkSession, base_dir: str) -> DataFrame:
    return _items_of(spark, base_dir, "square")


def items_doordash(spark: SparkSession, base_dir: str) -> DataFrame:
    return _items_of(spark, base_dir, "doordash")


def items_toast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _items_of(spark, base_dir, "toast")


def metadata_square(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).metadata("square")


def metadata_doordash(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).metadata("doordash")


def metadata_toast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).metadata("toast")


def metadata_update(spark: SparkSession, base_dir: str) -> DataFrame:
    from platewise.plans.upserts import replace_metadata

    w = _w(spark, base_dir)
    from platewise.operators.silver import ORDER_COLUMNS

    bare = w.orders.select(*ORDER_COLUMNS)
    meta = w.metadata("square").unionByName(w.metadata("doordash")).unionByName(w.metadata("toast"))
    return replace_metadata(bare, meta).select("source_name", "source_order_id", *V.METADATA_COLUMNS)


def metadata_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).orders.select(
        "source_name", "source_order_id", "pickup_time", "delivery_time", "merchant_payout", "contains_alcohol",
        "is_catering", "entry_method", "paid_date",
    )


def payment_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).payment_lookup


def resolve_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).all_candidates.select("source_name", "source_order_id", "order_id", "accepted")


def reject_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every rejection with its reason, and return what was written."""
    return _written(_w(spark, base_dir).rejects, fresh_dir(spark, "rejects"))


def schema_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    cand = _w(spark, base_dir).all_candidates
    violations = F.array_sort(
        F.concat(F.col("violations"), F.when(F.col("bad_lines"), F.array(F.lit("order_items"))).otherwise(F.array()))
    )
    return cand.select("source_name", "source_order_id", violations.alias("violations"))


def normalize_status(spark: SparkSession, base_dir: str) -> DataFrame:
    ex = _w(spark, base_dir).exports
    null_b = F.lit(None).cast("boolean")
    dd = ex["doordash_orders"].select(F.lit("doordash").alias("source_name"), F.col("order_status").alias("raw_status"), null_b.alias("voided"), null_b.alias("deleted"))
    sq = ex["square_orders"].select(F.lit("square").alias("source_name"), F.col("state").alias("raw_status"), null_b.alias("voided"), null_b.alias("deleted"))
    to = ex["toast_orders"].select(F.lit("toast").alias("source_name"), F.lit(None).cast("string").alias("raw_status"), "voided", "deleted")
    dd = dd.distinct().withColumn("status", N.order_status("doordash", F.col("raw_status")))
    sq = sq.distinct().withColumn("status", N.order_status("square", F.col("raw_status")))
    to = to.distinct().withColumn("status", N.toast_status(F.col("voided"), F.col("deleted")))
    return dd.unionByName(sq).unionByName(to)


def normalize_fulfillment(spark: SparkSession, base_dir: str) -> DataFrame:
    ex = _w(spark, base_dir).exports
    parts = [
        ("doordash", ex["doordash_orders"].select(F.col("order_fulfillment_method").alias("raw_method"))),
        ("square", ex["square_orders"].select(F.get(F.col("fulfillments"), 0)["type"].alias("raw_method"))),
        ("toast", ex["toast_orders"].select(F.col("diningOption.behavior").alias("raw_method"))),
    ]
    out = [
        df.distinct().select(F.lit(src).alias("source_name"), "raw_method", N.fulfillment(src, F.col("raw_method")).alias("fulfillment_method"))
        for src, df in parts
    ]
    return out[0].unionByName(out[1]).unionByName(out[2])


def normalize_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    ex = _w(spark, base_dir).exports
    sq = ex["square_payments"].select(
        F.col("source_type").alias("raw_type"), F.col("card_details.card.card_brand").alias("raw_brand")
    ).distinct()
    to = (
        ex["toast_orders"]
        .select(F.explode(F.flatten(F.transform(F.coalesce(F.col("checks"), F.array()), lambda c: F.coalesce(c["payments"], F.array())))).alias("p"))
        .select(F.col("p.type").alias("raw_type"), F.col("p.cardType").alias("raw_brand"))
        .distinct()
    )
    sq = sq.select(F.lit("square").alias("source_name"), "raw_type", "raw_brand", N.payment_type("square", F.col("raw_type")).alias("payment_type"), N.card_brand(F.col("raw_brand")).alias("card_brand"))
    to = to.select(F.lit("toast").alias("source_name"), "raw_type", "raw_brand", N.payment_type("toast", F.col("raw_type")).alias("payment_type"), N.card_brand(F.col("raw_brand")).alias("card_brand"))
    return sq.unionByName(to)


def transform_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    accepted = (
        w.locations.groupBy("source_name").agg(F.count(F.lit(1)).alias("accepted")).withColumn("step", F.lit("locations"))
        .unionByName(w.orders.groupBy("source_name").agg(F.count(F.lit(1)).alias("accepted")).withColumn("step", F.lit("orders")))
        .unionByName(w.order_items.groupBy("source_name").agg(F.count(F.lit(1)).alias("accepted")).withColumn("step", F.lit("order_items")))
        .unionByName(w.orders.groupBy("source_name").agg(F.count(F.lit(1)).alias("accepted")).withColumn("step", F.lit("metadata")))
    )
    errors = w.rejects.groupBy("step", "source_name").agg(F.count(F.lit(1)).alias("errors"))
    both = accepted.join(errors, ["step", "source_name"], "full_outer")
    return both.select(
        "step", "source_name", F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"), F.coalesce("errors", F.lit(0)).cast("long").alias("errors")
    )


def silver_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild and write all silver tables; return the written silver orders."""
    from platewise.plans.rebuild import rebuild

    return rebuild(spark, _w(spark, base_dir).exports)


def silver_from_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the exports, then rebuild and write all silver tables from the landed raw table and the catalogs."""
    from platewise.plans.landing import land_exports, raw_exports
    from platewise.plans.rebuild import rebuild

    exports = _w(spark, base_dir).exports
    return rebuild(spark, raw_exports(spark, land_exports(spark, exports), exports))


def silver_incremental_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply export files run by run to silver by upsert; return the orders."""
    from platewise.plans.incremental import run_to_completion

    return run_to_completion(spark, _w(spark, base_dir).exports)


def table_upsert(spark: SparkSession, base_dir: str, cutoff: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Merge silver orders of exports after ``cutoff`` into those built up to it."""
    from platewise.plans.upserts import upsert_orders_split_at

    return upsert_orders_split_at(spark, _w(spark, base_dir).exports, cutoff)


def order_total_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    return A.order_total_reconciliation(w.orders, w.order_items)


# ------------------------------------------------------------ gold

def gold_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _w(spark, base_dir).gold_orders
    df.createOrReplaceTempView("ai_orders")
    return df


def gold_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _w(spark, base_dir).gold_order_items
    df.createOrReplaceTempView("ai_order_items")
    return df


def gold_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store silver and both gold tables; return each stored gold order with the totals of its stored lines."""
    from platewise.plans.rebuild import publish

    gold = publish(spark, _w(spark, base_dir).exports)
    return A.order_line_totals(gold["ai_orders"], gold["ai_order_items"])


def marketplace_markup(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.marketplace_markup(_gi(spark, base_dir))


def monthly_report(spark: SparkSession, base_dir: str, path: str | None = None, months: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Store gold by month under ``path`` and report each location's months from the stored tables.

    ``months`` (first and last) limits the report; then only these months and the one before are read.
    """
    from platewise.plans.monthly import months_before, publish_months, read_months

    stored = path or fresh_dir(spark, "gold-months")
    publish_months(spark, _w(spark, base_dir).exports, stored)
    if months is None:
        return A.monthly_report(*read_months(spark, stored))
    report = A.monthly_report(*read_months(spark, stored, months_before(months[0]), months[1]))
    return report.where(F.col("month") >= months[0].replace(day=1))


def _go(spark, base_dir):
    return _w(spark, base_dir).gold_orders


def _gi(spark, base_dir):
    return _w(spark, base_dir).gold_order_items


def sales_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.sales_by_location(_go(spark, base_dir))


def revenue_for_period(spark: SparkSession, base_dir: str, period: str = "yesterday", as_of: dt.datetime = AS_OF) -> DataFrame:
    return A.revenue_for_period(_go(spark, base_dir), period, as_of)


def top_items(spark: SparkSession, base_dir: str, n: int = 10, by: str = "quantity") -> DataFrame:
    return A.top_items(_gi(spark, base_dir), n, by)


def compare_locations(spark: SparkSession, base_dir: str, names=("Harbor Point", "Cedar Point")) -> DataFrame:
    return A.compare_locations(_go(spark, base_dir), names)


def top_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.top_location(_go(spark, base_dir))


def sales_on_date(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2025, 3, 2)) -> DataFrame:
    return A.sales_on_date(_go(spark, base_dir), day)


def hourly_sales(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2025, 3, 3)) -> DataFrame:
    return A.hourly_sales(_go(spark, base_dir), day)


def daily_revenue(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 1, 7)) -> DataFrame:
    return A.daily_revenue(_go(spark, base_dir), start, end)


def top_items_by_location(spark: SparkSession, base_dir: str, n: int = 5, location: str | None = None) -> DataFrame:
    return A.top_items_by_location(_gi(spark, base_dir), n, location)


def beverage_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.beverage_sales(_gi(spark, base_dir))


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.category_revenue(_gi(spark, base_dir))


def delivery_vs_dine_in(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.delivery_vs_dine_in(_go(spark, base_dir))


def revenue_by_source(spark: SparkSession, base_dir: str, source: str | None = None) -> DataFrame:
    return A.revenue_by_source(_go(spark, base_dir), source)


def takeout_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.takeout_by_location(_go(spark, base_dir))


def peak_hours(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    return A.peak_hours(_go(spark, base_dir), n)


def avg_order_value(spark: SparkSession, base_dir: str, by: str = "fulfillment_method") -> DataFrame:
    return A.avg_order_value(_go(spark, base_dir), by)


def delivery_trend(spark: SparkSession, base_dir: str, grain: str = "day") -> DataFrame:
    return A.delivery_trend(_go(spark, base_dir), grain)


def payment_methods(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.payment_methods(_go(spark, base_dir))


def order_value_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.order_value_percentiles(_go(spark, base_dir))


def weekday_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.weekday_hour_heatmap(_go(spark, base_dir))


def location_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.location_daily_sales(_go(spark, base_dir))


def payment_retry_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.payment_retry_orders(_w(spark, base_dir).exports["square_payments"])


def item_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.item_pairs(_gi(spark, base_dir))


def net_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue after refunds; refunds that lead to no completed order are written aside."""
    w = _w(spark, base_dir)
    args = (w.gold_orders, w.exports["square_refunds"], w.exports["square_payments"])
    _written(RF.unmatched_refunds(*args), fresh_dir(spark, "unmatched-refunds"))
    return RF.net_revenue(*args)


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Square orders whose payments don't fit; completed payments that name no order are written aside."""
    exports = _w(spark, base_dir).exports
    _written(RF.payments_without_order(exports["square_payments"]), fresh_dir(spark, "payments-without-order"))
    return RF.payment_reconciliation(orders_square(spark, base_dir), exports["square_payments"], exports["square_refunds"])


def local_hour_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.local_hour_sales(_w(spark, base_dir).orders_enriched)


def delivery_commission_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.delivery_commission_by_location(_w(spark, base_dir).orders_enriched)


def share_of_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.share_of_total(A.sales_by_location(_go(spark, base_dir)), "location_name", "revenue")


def kpi_change(spark: SparkSession, base_dir: str, grain: str = "month", as_of: dt.datetime = AS_OF) -> DataFrame:
    return A.kpi_change(_go(spark, base_dir), as_of, grain)


def series_pivot(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 1, 7)) -> DataFrame:
    return A.series_pivot(_go(spark, base_dir), start, end)


def cents_to_dollars(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.cents_to_dollars(_go(spark, base_dir))


def relative_periods(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return A.relative_periods(_go(spark, base_dir), as_of)


def time_buckets(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return A.time_buckets(_go(spark, base_dir), tz)


def adhoc_sql(spark: SparkSession, base_dir: str, sql: str | None = None) -> DataFrame:
    """Run a read-only query over the silver tables and gold views (a default question when none is given)."""
    from platewise.plans.adhoc import DEFAULT_QUESTION, run_read_only

    return run_read_only(spark, _w(spark, base_dir), sql or DEFAULT_QUESTION)


# ------------------------------------------------------------ chat log

def _chat(spark, base_dir):
    ex = _w(spark, base_dir).exports
    return ex["chat_threads"], ex["chat_messages"]


def message_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept chat messages, write accepted and quarantined ones, return the accepted."""
    from platewise.plans.chat_jobs import write_message_intake

    threads, messages = _chat(spark, base_dir)
    return write_message_intake(spark, messages, threads)


def _accepted(spark, base_dir):
    threads, messages = _chat(spark, base_dir)
    return threads, CH.accepted_messages(messages, threads)


def conversation_index(spark: SparkSession, base_dir: str) -> DataFrame:
    threads, acc = _accepted(spark, base_dir)
    return CH.conversation_index(threads, acc)


def conversation_context(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    _, acc = _accepted(spark, base_dir)
    return CH.conversation_context(acc, n)


def conversation_transcript(spark: SparkSession, base_dir: str, account_id: str = DEFAULT_TRANSCRIPT_ACCOUNT) -> DataFrame:
    threads, acc = _accepted(spark, base_dir)
    return CH.conversation_transcript(threads, acc, account_id)


def sql_log_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    _, messages = _chat(spark, base_dir)
    return CH.sql_log_audit(messages)


def assistant_response_report(spark: SparkSession, base_dir: str) -> DataFrame:
    threads, messages = _chat(spark, base_dir)
    return CH.response_report(messages, threads)


def schema_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    _, messages = _chat(spark, base_dir)
    return CH.schema_usage(messages)


# ------------------------------------------------------------ streaming

def ingest_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the exports through a restartable stream; return the resulting raw table."""
    from platewise.streaming.landing import run_landing_stream

    return run_landing_stream(spark, base_dir)


def streaming_hourly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep hourly completed revenue per location current from a stream of exports."""
    from platewise.streaming.hourly import run_hourly_stream

    return run_hourly_stream(spark, base_dir, _w(spark, base_dir).locations)


def realtime_sales_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts from business rules over the stream of completed orders."""
    from platewise.streaming.alerts import run_alert_stream

    return run_alert_stream(spark, base_dir, _w(spark, base_dir).locations)
