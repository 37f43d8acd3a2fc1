"""Per-vendor conformers: export elements to silver headers, lines and metadata.

Every function here is a row-level projection of one export element (no
shuffle), so the same code serves batch rebuilds, incremental batches and
streams. Choosing the newest element per order happens before, in
``operators.silver``.

Header output (all vendors): source_name, source_order_id, source_location_id,
export_file, export_pos, created_at, closed_at, status, fulfillment_method,
subtotal, tax_amount, tip_amount, total_amount, violations (array of the
violated header fields) and bad_lines (true when a line would be rejected).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions import normalize as N
from platewise.functions.money import floor_div
from platewise.functions.text import strip_space
from platewise.functions.times import first_instant, parse_instant



def _zero() -> Column:
    return F.lit(0).cast("long")


METADATA_FIELDS = (
    ("delivery_fee", "bigint"),
    ("service_fee", "bigint"),
    ("commission", "bigint"),
    ("merchant_payout", "bigint"),
    ("pickup_time", "string"),
    ("delivery_time", "string"),
    ("contains_alcohol", "boolean"),
    ("is_catering", "boolean"),
    ("payment_type", "string"),
    ("card_brand", "string"),
    ("entry_method", "string"),
    ("paid_date", "string"),
    ("business_date", "string"),
)
METADATA_COLUMNS = tuple(name for name, _ in METADATA_FIELDS)

HEADER_COLUMNS = (
    "source_name",
    "source_order_id",
    "source_location_id",
    "export_file",
    "export_pos",
    "created_at",
    "closed_at",
    "status",
    "fulfillment_method",
    "subtotal",
    "tax_amount",
    "tip_amount",
    "total_amount",
    "violations",
    "bad_lines",
)

LINE_COLUMNS = (
    "source_name",
    "source_order_id",
    "line_pos",
    "source_order_item_id",
    "catalog_key",
    "quantity",
    "unit_price",
    "total_price",
)

# (vendor, order export table, order id column, location key column)
ORDER_SOURCES = (
    ("square", "square_orders", "id", "location_id"),
    ("doordash", "doordash_orders", "external_delivery_id", "store_id"),
    ("toast", "toast_orders", "guid", "restaurantGuid"),
)

# (vendor, location export table, id column, address columns in the order
#  address_line_1, city, state, postal_code, country)
LOCATION_SOURCES = (
    ("square", "square_locations", "id", ("address_line_1", "locality", "administrative_district_level_1", "postal_code", "country")),
    ("doordash", "doordash_stores", "store_id", ("street", "city", "state", "zip_code", "country")),
    ("toast", "toast_locations", "guid", ("line1", "city", "state", "zip", "country")),
)
LOCATION_FIELDS = ("address_line_1", "city", "state", "postal_code", "country")


def _violations(*checks: tuple[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def _sum_of(field: str) -> Column:
    """Sum of a number over the elements of an array, nulls as 0.

    Takes the path of the number (``checks.amount``), so the scan reads only that field of the array.
    """
    return F.aggregate(F.coalesce(F.col(field), F.array()), _zero(), lambda total, x: total + F.coalesce(x, _zero()))


# ---------------------------------------------------------------- locations

def conform_locations(newest: DataFrame, source: str, id_col: str, address_cols: tuple[str, ...]) -> DataFrame:
    """Map one vendor's newest location elements to the shared layout.

    Adds ``missing``: the required fields that are null (name, address or an
    address field). A location with any missing field is rejected.
    """
    addr = [F.col(f"address.{c}") for c in address_cols]
    missing = F.array_compact(
        F.array(
            F.when(F.col("name").isNull(), F.lit("name")),
            F.when(F.col("address").isNull(), F.lit("address")),
            *[F.when(F.col("address").isNotNull() & a.isNull(), F.lit(f)) for a, f in zip(addr, LOCATION_FIELDS)],
        )
    )
    return newest.select(
        F.lit(source).alias("source_name"),
        F.col(id_col).alias("source_location_id"),
        "name",
        *[a.alias(f) for a, f in zip(addr, LOCATION_FIELDS)],
        F.coalesce(F.col("timezone"), F.lit("")).alias("timezone"),
        missing.alias("missing"),
    )


# ---------------------------------------------------------------- square

def _square_quantity(q: Column) -> Column:
    text = strip_space(q)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))


def _square_bad_line(line: Column) -> Column:
    key = line["catalog_object_id"]
    return key.isNull() | (key == "") | _square_quantity(line["quantity"]).isNull()


def square_headers(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    created = parse_instant(F.col("created_at"))
    closed = parse_instant(F.col("closed_at"))
    return orders.select(
        F.lit("square").alias("source_name"),
        F.col("id").alias("source_order_id"),
        F.col("location_id").alias("source_location_id"),
        "export_file",
        "export_pos",
        created.alias("created_at"),
        closed.alias("closed_at"),
        N.order_status("square", F.col("state")).alias("status"),
        N.fulfillment("square", F.get(F.col("fulfillments"), 0)["type"]).alias("fulfillment_method"),
        _sum_of("line_items.gross_sales_money.amount").alias("subtotal"),
        F.coalesce(F.col("total_tax_money.amount"), _zero()).alias("tax_amount"),
        F.coalesce(F.col("total_tip_money.amount"), _zero()).alias("tip_amount"),
        F.coalesce(F.col("total_money.amount"), _zero()).alias("total_amount"),
        _violations(
            ("created_at", created.isNull()),
            ("closed_at", closed.isNull()),
            ("status", F.col("state").isNull()),
        ).alias("violations"),
        F.coalesce(F.exists(F.col("line_items"), _square_bad_line), F.lit(False)).alias("bad_lines"),
        *keep,
    )


def square_lines(orders: DataFrame, price_list: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines of square orders, with the unit price derived from the list price.

    unit_price: list price when present and non-zero, else floor(total /
    quantity) when quantity is not 0, else 0.
    """
    lines = orders.select(
        F.col("id").alias("source_order_id"),
        *keep,
        F.posexplode(F.col("line_items")).alias("line_pos", "l"),
    )
    lines = lines.select(
        *keep,
        F.lit("square").alias("source_name"),
        "source_order_id",
        F.col("line_pos").cast("int").alias("line_pos"),
        F.col("l.uid").alias("source_order_item_id"),
        F.col("l.catalog_object_id").alias("catalog_key"),
        _square_quantity(F.col("l.quantity")).alias("quantity"),
        F.coalesce(F.col("l.gross_sales_money.amount"), _zero()).alias("total_price"),
    )
    priced = lines.join(price_list.withColumnRenamed("variation_id", "catalog_key"), "catalog_key", "left")
    derived = F.when(F.col("quantity") != 0, floor_div(F.col("total_price"), F.col("quantity")))
    unit = F.coalesce(F.nullif(F.col("price"), _zero()), derived, _zero())
    return priced.select(*[unit.alias(c) if c == "unit_price" else F.col(c) for c in LINE_COLUMNS], *keep)


def square_payment_lookup(payments: DataFrame) -> DataFrame:
    """One payment per square order id: the newest exported, whatever its status."""
    from platewise.operators.dedup import newest_per_key_narrow, non_empty

    keyed = payments.where(non_empty(F.col("order_id"))).select(
        "order_id",
        F.col("id").alias("payment_id"),
        "status",
        "source_type",
        F.col("card_details.card.card_brand").alias("card_brand"),
        F.col("card_details.entry_method").alias("entry_method"),
        "export_file",
        "export_pos",
    )
    return newest_per_key_narrow(keyed, ["order_id"]).drop("export_file", "export_pos")


def square_metadata_values() -> dict[str, Column]:
    """Metadata of a square order from its chosen payment's columns
    (source_type, card_brand, entry_method); card fields only for CARD."""
    card = F.col("source_type") == "CARD"
    return {
        "payment_type": F.col("source_type"),
        "card_brand": F.when(card, N.card_brand(F.col("card_brand"))),
        "entry_method": F.when(card, F.col("entry_method")),
    }


def square_metadata(orders: DataFrame, payment_lookup: DataFrame) -> DataFrame:
    """Metadata from the order's chosen payment; all null when it has no payment."""
    joined = orders.select(F.col("id").alias("source_order_id")).join(
        payment_lookup.withColumnRenamed("order_id", "source_order_id"), "source_order_id", "left"
    )
    return metadata_frame(joined, "square", square_metadata_values())


# ---------------------------------------------------------------- doordash

def _doordash_bad_line(line: Column) -> Column:
    return line["item_id"].isNull() | line["quantity"].isNull() | line["unit_price"].isNull()


def doordash_headers(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    created = parse_instant(F.col("created_at"))
    return orders.select(
        F.lit("doordash").alias("source_name"),
        F.col("external_delivery_id").alias("source_order_id"),
        F.col("store_id").alias("source_location_id"),
        "export_file",
        "export_pos",
        created.alias("created_at"),
        first_instant(F.col("delivery_time"), F.col("pickup_time"), F.col("created_at")).alias("closed_at"),
        N.order_status("doordash", F.col("order_status")).alias("status"),
        N.fulfillment("doordash", F.col("order_fulfillment_method")).alias("fulfillment_method"),
        F.col("order_subtotal").alias("subtotal"),
        F.col("tax_amount"),
        F.coalesce(F.col("dasher_tip"), _zero()).alias("tip_amount"),
        F.col("total_charged_to_consumer").alias("total_amount"),
        _violations(
            ("created_at", created.isNull()),
            ("status", F.col("order_status").isNull()),
            ("subtotal", F.col("order_subtotal").isNull()),
            ("tax_amount", F.col("tax_amount").isNull()),
            ("total_amount", F.col("total_charged_to_consumer").isNull()),
        ).alias("violations"),
        F.coalesce(F.exists(F.col("order_items"), _doordash_bad_line), F.lit(False)).alias("bad_lines"),
        *keep,
    )


def doordash_lines(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    lines = orders.select(
        F.col("external_delivery_id").alias("source_order_id"),
        *keep,
        F.posexplode(F.col("order_items")).alias("line_pos", "l"),
    )
    return lines.select(
        *keep,
        F.lit("doordash").alias("source_name"),
        "source_order_id",
        F.col("line_pos").cast("int").alias("line_pos"),
        F.concat(F.col("source_order_id"), F.lit("_"), F.col("l.item_id")).alias("source_order_item_id"),
        F.col("l.item_id").alias("catalog_key"),
        F.col("l.quantity").alias("quantity"),
        F.col("l.unit_price").alias("unit_price"),
        F.try_multiply(F.col("l.quantity"), F.col("l.unit_price")).alias("total_price"),
    )


def doordash_metadata_values(col=F.col) -> dict[str, Column]:
    """Fees, payout and flags when not null (0 and false kept); times when non-empty.

    ``col`` maps an element field name to its Column.
    """
    return {
        "delivery_fee": col("delivery_fee"),
        "service_fee": col("service_fee"),
        "commission": col("commission"),
        "merchant_payout": col("merchant_payout"),
        "pickup_time": F.nullif(col("pickup_time"), F.lit("")),
        "delivery_time": F.nullif(col("delivery_time"), F.lit("")),
        "contains_alcohol": col("contains_alcohol"),
        "is_catering": col("is_catering"),
    }


def doordash_metadata(orders: DataFrame) -> DataFrame:
    return metadata_frame(orders.withColumnRenamed("external_delivery_id", "source_order_id"), "doordash", doordash_metadata_values())


# ---------------------------------------------------------------- toast

def toast_headers(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    created = parse_instant(F.col("openedDate"))
    return orders.select(
        F.lit("toast").alias("source_name"),
        F.col("guid").alias("source_order_id"),
        F.col("restaurantGuid").alias("source_location_id"),
        "export_file",
        "export_pos",
        created.alias("created_at"),
        first_instant(F.col("closedDate"), F.col("paidDate")).alias("closed_at"),
        N.toast_status(F.col("voided"), F.col("deleted")).alias("status"),
        N.fulfillment("toast", F.col("diningOption.behavior")).alias("fulfillment_method"),
        _sum_of("checks.amount").alias("subtotal"),
        _sum_of("checks.taxAmount").alias("tax_amount"),
        _sum_of("checks.tipAmount").alias("tip_amount"),
        _sum_of("checks.totalAmount").alias("total_amount"),
        _violations(("created_at", created.isNull())).alias("violations"),
        F.lit(False).alias("bad_lines"),
        *keep,
    )


def toast_selections(orders: DataFrame) -> Column:
    """All selections of all checks, in array order."""
    return F.flatten(F.transform(F.coalesce(F.col("checks"), F.array()), lambda c: F.coalesce(c["selections"], F.array())))


def toast_lines(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Selections with an item guid; line_pos counts every selection of every check."""
    lines = orders.select(
        F.col("guid").alias("source_order_id"),
        *keep,
        F.posexplode(toast_selections(orders)).alias("line_pos", "s"),
    ).where(F.col("s.item.guid").isNotNull() & (F.col("s.item.guid") != ""))
    qty = F.coalesce(F.col("s.quantity"), _zero())
    total = F.coalesce(F.col("s.price"), _zero())
    return lines.select(
        *keep,
        F.lit("toast").alias("source_name"),
        "source_order_id",
        F.col("line_pos").cast("int").alias("line_pos"),
        F.col("s.guid").alias("source_order_item_id"),
        F.col("s.item.guid").alias("catalog_key"),
        qty.alias("quantity"),
        F.when(qty > 0, floor_div(total, qty)).otherwise(_zero()).alias("unit_price"),
        total.alias("total_price"),
    )


def toast_metadata_values(col=F.col) -> dict[str, Column]:
    """Paid and business dates when non-empty; type and brand of the first
    payment of the first check only."""
    first_payment = F.get(F.get(col("checks"), 0)["payments"], 0)
    return {
        "payment_type": N.payment_type("toast", first_payment["type"]),
        "card_brand": N.card_brand(first_payment["cardType"]),
        "paid_date": F.nullif(col("paidDate"), F.lit("")),
        "business_date": F.nullif(col("businessDate"), F.lit("")),
    }


def toast_metadata(orders: DataFrame) -> DataFrame:
    return metadata_frame(orders.withColumnRenamed("guid", "source_order_id"), "toast", toast_metadata_values())


# ---------------------------------------------------------------- shared

def metadata_columns(values: dict[str, Column]) -> list[Column]:
    """The thirteen metadata columns; fields a vendor does not set are null."""
    return [(values[name] if name in values else F.lit(None)).cast(kind).alias(name) for name, kind in METADATA_FIELDS]


def metadata_frame(df: DataFrame, source: str, values: dict[str, Column]) -> DataFrame:
    return df.select(F.lit(source).alias("source_name"), "source_order_id", *metadata_columns(values))


def headers_for(source: str, orders: DataFrame) -> DataFrame:
    return {"square": square_headers, "doordash": doordash_headers, "toast": toast_headers}[source](orders)
