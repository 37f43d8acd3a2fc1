"""Silver tables built from vendor exports: locations, orders with metadata,
order items, rejects, and the two gold views.

Plan shape (per vendor):

    export elements --newest per order id (one shuffle; window group limit
                     keeps one row per id per map task before it)-->
    newest elements --row-level conform + broadcast location lookup-->
    candidates (header, violations, line arrays kept on the row)
        -> accepted headers (+ metadata inline; square joins its payment
           lookup, both sides already hash-partitioned by order id)
        -> lines exploded from the same rows (no order/line join)
        -> rejects

Lines carry their order's created_at, status, fulfillment and location, so
the gold line view needs no shuffle join of lines against orders.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.keys import surrogate_id
from platewise.operators import vendors as V
from platewise.operators.catalog import enrich
from platewise.operators.dedup import newest_per_key, non_empty
from platewise.sources.catalogs import catalog_load, square_price_list
from platewise.sources.exports import Exports
from platewise.sources.raw import MISTYPED

# Tenant stamped on every conformed location.
DEFAULT_ACCOUNT_ID = "00000000-0000-4000-8000-000000000001"

LOCATION_COLUMNS = (
    "location_id",
    "account_id",
    "source_name",
    "source_location_id",
    "name",
    "address_line_1",
    "city",
    "state",
    "postal_code",
    "country",
    "timezone",
)
ORDER_COLUMNS = (
    "order_id",
    "location_id",
    "source_name",
    "source_order_id",
    "created_at",
    "closed_at",
    "status",
    "fulfillment_method",
    "subtotal",
    "tax_amount",
    "tip_amount",
    "total_amount",
)
ITEM_COLUMNS = (
    "order_item_id",
    "order_id",
    "source_name",
    "source_order_id",
    "line_pos",
    "source_order_item_id",
    "item_name",
    "quantity",
    "unit_price",
    "total_price",
    "category",
)
REJECT_COLUMNS = ("step", "source_name", "source_entity_id", "reason")
GOLD_ORDER_COLUMNS = (
    "order_id",
    "source_name",
    "source_order_id",
    "created_at",
    "closed_at",
    "status",
    "fulfillment_method",
    "subtotal",
    "tax_amount",
    "tip_amount",
    "total_amount",
    "location_name",
    "location_city",
    "location_state",
    "payment_type",
    "card_brand",
    "delivery_fee",
    "service_fee",
    "commission",
    "business_date",
    "server_name",
    "revenue_center",
)
GOLD_ITEM_COLUMNS = (
    "order_item_id",
    "order_id",
    "source_name",
    "item_name",
    "quantity",
    "unit_price",
    "total_price",
    "category",
    "order_created_at",
    "order_status",
    "fulfillment_method",
    "location_name",
    "location_city",
)


def order_key_id(source_name, source_order_id):
    return surrogate_id("order", source_name, source_order_id)


def line_key_id(source_name, source_order_id, line_pos):
    return surrogate_id("order_item", source_name, source_order_id, line_pos)


def location_key_id(source_name, source_location_id):
    return surrogate_id("location", source_name, source_location_id)


class Silver:
    """Lazily built silver and gold DataFrames over one set of exports.

    Nothing runs until an action; each property is one composable plan.
    """

    def __init__(self, exports: Exports, account_id: str = DEFAULT_ACCOUNT_ID,
                 curated: DataFrame | None = None, batch_keys: tuple[str, ...] = (), newest: dict[str, DataFrame] | None = None,
                 locations: DataFrame | None = None):
        """``batch_keys`` names extra element columns (such as a batch date)
        that split the newest-element choice: one newest element per order id
        and batch key, for applying batches side by side. ``newest`` gives each
        vendor's newest order elements, ``locations`` the silver locations, where
        they have been stored already."""
        self.exports = exports
        self.account_id = account_id
        self._curated = curated
        self.batch_keys = tuple(batch_keys)
        self._newest = dict(newest or {})
        self._locations = locations

    # ------------------------------------------------------------ catalogs

    @cached_property
    def curated_catalog(self) -> DataFrame:
        return self._curated if self._curated is not None else catalog_load(self.exports["item_catalog"])

    @cached_property
    def price_list(self) -> DataFrame:
        return square_price_list(self.exports["square_catalog"])

    # ------------------------------------------------------------ locations

    @cached_property
    def location_candidates(self) -> DataFrame:
        parts = []
        for source, table, id_col, address_cols in V.LOCATION_SOURCES:
            df = self.exports[table].where(non_empty(F.col(id_col)))
            newest = newest_per_key(df, [id_col])
            parts.append(V.conform_locations(newest, source, id_col, address_cols))
        out = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return out.select(
            location_key_id(F.col("source_name"), F.col("source_location_id")).alias("location_id"),
            F.lit(self.account_id).alias("account_id"),
            *[c for c in out.columns],
        )

    @cached_property
    def locations(self) -> DataFrame:
        if self._locations is not None:
            return self._locations
        return self.location_candidates.where(F.size("missing") == 0).select(*LOCATION_COLUMNS)

    @cached_property
    def location_rejects(self) -> DataFrame:
        bad = self.location_candidates.where(F.size("missing") > 0)
        return bad.select(
            F.lit("locations").alias("step"),
            "source_name",
            F.col("source_location_id").alias("source_entity_id"),
            F.concat(F.lit("missing required field: "), F.array_join("missing", ", ")).alias("reason"),
        )

    # ------------------------------------------------------------ orders

    def newest_orders(self, source: str) -> DataFrame:
        """The newest export element per non-empty order id of one vendor."""
        if source not in self._newest:
            _, table, id_col, _ = next(s for s in V.ORDER_SOURCES if s[0] == source)
            df = self.exports[table].where(non_empty(F.col(id_col)))
            single = table in self.exports.unique and not self.batch_keys
            self._newest[source] = df if single else newest_per_key(df, [id_col, *self.batch_keys])
        return self._newest[source]

    def candidates(self, source: str) -> DataFrame:
        """Conformed headers of one vendor's newest orders with location resolved.

        Keeps the element (struct ``_e``) for lines and metadata. ``violations`` lists
        the violated header fields, ``location_id`` included when the
        location does not resolve, and ``type of a field`` for a mistyped
        element; ``accepted`` is true when it is empty.
        """
        cache = self.__dict__.setdefault("_candidates", {})
        if source in cache:
            return cache[source]
        newest = self.newest_orders(source)
        header = {"square": V.square_headers, "doordash": V.doordash_headers, "toast": V.toast_headers}[source]
        conformed = header(newest.withColumn("_e", F.struct(*newest.columns)), keep=("_e",))
        locs = self.locations.select("source_name", "source_location_id", "location_id", "name", "city", "state", "timezone")
        resolved = conformed.join(locs.where(F.col("source_name") == source).drop("source_name"), "source_location_id", "left")
        unknown = F.when(F.col("location_id").isNull(), F.lit("location_id"))
        mistyped = F.when(F.col("_e")[MISTYPED], F.lit("type of a field")) if MISTYPED in newest.columns else F.lit(None)
        violations = F.array_sort(F.concat("violations", F.array_compact(F.array(unknown, mistyped.cast("string")))))
        out = resolved.withColumns(
            {
                "violations": violations,
                "accepted": F.size(violations) == 0,
                "order_id": F.when(F.size(violations) == 0, order_key_id(F.col("source_name"), F.col("source_order_id"))),
            }
        )
        cache[source] = out
        return cache[source]

    @cached_property
    def all_candidates(self) -> DataFrame:
        """Header columns of every vendor's newest orders (element dropped)."""
        cols = [*V.HEADER_COLUMNS, "location_id", "accepted", "order_id"]
        parts = [self.candidates(s).select(*cols) for s, *_ in V.ORDER_SOURCES]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    @cached_property
    def payment_lookup(self) -> DataFrame:
        return V.square_payment_lookup(self.exports["square_payments"])

    def accepted_with_metadata(self, source: str) -> DataFrame:
        acc = self.candidates(source).where("accepted")
        if source == "square":
            pay = self.payment_lookup.select(
                F.col("order_id").alias("source_order_id"), "source_type", "card_brand", "entry_method"
            )
            acc = acc.join(pay, "source_order_id", "left")
            values = V.square_metadata_values()
        elif source == "doordash":
            values = V.doordash_metadata_values(lambda name: F.col("_e")[name])
        else:
            values = V.toast_metadata_values(lambda name: F.col("_e")[name])
        return acc.select(
            *ORDER_COLUMNS,
            *V.metadata_columns(values),
            F.col("name").alias("location_name"),
            F.col("city").alias("location_city"),
            F.col("state").alias("location_state"),
            F.col("timezone").alias("location_timezone"),
        )

    @cached_property
    def orders_enriched(self) -> DataFrame:
        """Silver orders with the thirteen metadata columns and the location's
        name, city, state and zone (one row per accepted order)."""
        parts = [self.accepted_with_metadata(s) for s, *_ in V.ORDER_SOURCES]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    @cached_property
    def orders(self) -> DataFrame:
        """Silver orders: header columns plus the thirteen metadata columns."""
        return self.orders_enriched.select(*ORDER_COLUMNS, *V.METADATA_COLUMNS)

    def metadata(self, source: str) -> DataFrame:
        """The metadata rows of one vendor's accepted orders."""
        return self.orders_enriched.where(F.col("source_name") == source).select(
            "source_name", "source_order_id", *V.METADATA_COLUMNS
        )

    # ------------------------------------------------------------ lines

    def vendor_lines(self, source: str, of: Column | None = None) -> DataFrame:
        """Lines of one vendor's newest orders, with the order's header fields.

        ``of`` chooses the orders; unless given, these are the accepted ones
        without a bad line (the silver lines).
        """
        cand = self.candidates(source).where(F.col("accepted") & ~F.col("bad_lines") if of is None else of)
        header = cand.select(
            F.struct(
                "order_id",
                F.col("created_at").alias("order_created_at"),
                F.col("status").alias("order_status"),
                "fulfillment_method",
                "location_id",
                F.col("name").alias("location_name"),
                F.col("city").alias("location_city"),
                "export_file",
                "export_pos",
                *[F.col("_e")[k].alias(k) for k in self.batch_keys],
            ).alias("_h"),
            "_e.*",
        )
        if source == "square":
            lines = V.square_lines(header, self.price_list, keep=("_h",))
        elif source == "doordash":
            lines = V.doordash_lines(header, keep=("_h",))
        else:
            lines = V.toast_lines(header, keep=("_h",))
        lines = lines.select("*", "_h.*").drop("_h")
        enriched = enrich(lines, self.curated_catalog)
        return enriched.withColumn(
            "order_item_id", line_key_id(F.col("source_name"), F.col("source_order_id"), F.col("line_pos"))
        )

    @cached_property
    def lines_enriched(self) -> DataFrame:
        parts = [self.vendor_lines(s) for s, *_ in V.ORDER_SOURCES]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    @cached_property
    def order_items(self) -> DataFrame:
        return self.lines_enriched.select(*ITEM_COLUMNS)

    # ------------------------------------------------------------ rejects

    @cached_property
    def rejects(self) -> DataFrame:
        """One row per rejection: locations, orders, line sets and metadata records."""
        cand = self.all_candidates
        rejected = cand.where(~F.col("accepted"))
        order_reason = F.concat(F.lit("invalid or missing: "), F.array_join("violations", ", "))
        orders = rejected.select(F.lit("orders").alias("step"), "source_name", F.col("source_order_id").alias("source_entity_id"), order_reason.alias("reason"))
        item_sets = cand.where(~F.col("accepted") | F.col("bad_lines")).select(
            F.lit("order_items").alias("step"),
            "source_name",
            F.col("source_order_id").alias("source_entity_id"),
            F.when(F.col("accepted"), F.lit("order has an invalid line")).otherwise(order_reason).alias("reason"),
        )
        meta = rejected.select(F.lit("metadata").alias("step"), "source_name", F.col("source_order_id").alias("source_entity_id"), order_reason.alias("reason"))
        return self.location_rejects.unionByName(orders).unionByName(item_sets).unionByName(meta)

    # ------------------------------------------------------------ gold

    @cached_property
    def gold_orders(self) -> DataFrame:
        o = self.orders_enriched
        return o.select(
            *[c for c in GOLD_ORDER_COLUMNS if c not in ("server_name", "revenue_center")],
            F.lit(None).cast("string").alias("server_name"),
            F.lit(None).cast("string").alias("revenue_center"),
        )

    @cached_property
    def gold_order_items(self) -> DataFrame:
        return self.lines_enriched.select(*GOLD_ITEM_COLUMNS)
