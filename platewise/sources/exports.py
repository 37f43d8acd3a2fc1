"""Typed reads of the vendor export tables.

Every vendor table holds one row per element of an export file's array, typed
as the vendor sends it, plus ``export_file`` and ``export_pos`` (the element's
place in that file). The pair orders elements: the newer element has the
greater (export_file, export_pos), file names carrying the export date.

Tables are read with explicit schemas, never inferred, so a drifting export
cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

MONEY = "STRUCT<amount: BIGINT, currency: STRING>"
EXPORT_COLUMNS = ("export_file", "export_pos")
_POS = "export_file STRING, export_pos BIGINT"

SCHEMAS: dict[str, str] = {
    "square_locations": (
        "id STRING, name STRING, timezone STRING, status STRING, type STRING, merchant_id STRING, "
        "address STRUCT<address_line_1: STRING, locality: STRING, administrative_district_level_1: STRING, "
        f"postal_code: STRING, country: STRING>, {_POS}"
    ),
    "doordash_stores": (
        "store_id STRING, name STRING, timezone STRING, "
        f"address STRUCT<street: STRING, city: STRING, state: STRING, zip_code: STRING, country: STRING>, {_POS}"
    ),
    "toast_locations": (
        "guid STRING, name STRING, timezone STRING, "
        f"address STRUCT<line1: STRING, city: STRING, state: STRING, zip: STRING, country: STRING>, {_POS}"
    ),
    "square_catalog": (
        "type STRING, id STRING, present_at_location_ids ARRAY<STRING>, category_data STRUCT<name: STRING>, "
        "item_data STRUCT<name: STRING, description: STRING, category_id: STRING, "
        "variations: ARRAY<STRUCT<type: STRING, id: STRING, item_variation_data: STRUCT<item_id: STRING, "
        f"name: STRING, pricing_type: STRING, price_money: {MONEY}>>>>, "
        "modifier_list_data STRUCT<name: STRING, selection_type: STRING, modifiers: ARRAY<STRUCT<type: STRING, "
        f"id: STRING, modifier_data: STRUCT<name: STRING, price_money: {MONEY}>>>>, {_POS}"
    ),
    "square_orders": (
        "id STRING, location_id STRING, reference_id STRING, source STRUCT<name: STRING>, created_at STRING, "
        "updated_at STRING, closed_at STRING, state STRING, version BIGINT, "
        "line_items ARRAY<STRUCT<uid: STRING, catalog_object_id: STRING, quantity: STRING, item_type: STRING, "
        f"gross_sales_money: {MONEY}, total_money: {MONEY}, applied_modifiers: ARRAY<STRUCT<modifier_id: STRING>>>>, "
        "fulfillments ARRAY<STRUCT<uid: STRING, type: STRING, state: STRING>>, "
        f"total_money {MONEY}, total_tax_money {MONEY}, total_tip_money {MONEY}, {_POS}"
    ),
    "square_payments": (
        "id STRING, order_id STRING, location_id STRING, created_at STRING, updated_at STRING, "
        f"amount_money {MONEY}, tip_money {MONEY}, total_money {MONEY}, status STRING, source_type STRING, "
        "card_details STRUCT<status: STRING, entry_method: STRING, card: STRUCT<card_brand: STRING, "
        "last_4: STRING, exp_month: BIGINT, exp_year: BIGINT>>, "
        f"cash_details STRUCT<buyer_supplied_money: {MONEY}, change_back_money: {MONEY}>, "
        f"wallet_details STRUCT<status: STRING, brand: STRING>, {_POS}"
    ),
    "square_refunds": (
        "id STRING, payment_id STRING, location_id STRING, created_at STRING, updated_at STRING, status STRING, "
        f"amount_money {MONEY}, reason STRING, {_POS}"
    ),
    "doordash_orders": (
        "external_delivery_id STRING, store_id STRING, created_at STRING, pickup_time STRING, "
        "delivery_time STRING, order_status STRING, order_fulfillment_method STRING, order_subtotal BIGINT, "
        "tax_amount BIGINT, dasher_tip BIGINT, total_charged_to_consumer BIGINT, delivery_fee BIGINT, "
        "service_fee BIGINT, commission BIGINT, merchant_payout BIGINT, contains_alcohol BOOLEAN, "
        "is_catering BOOLEAN, order_items ARRAY<STRUCT<item_id: STRING, name: STRING, category: STRING, "
        f"quantity: BIGINT, unit_price: BIGINT>>, {_POS}"
    ),
    "toast_orders": (
        "guid STRING, restaurantGuid STRING, openedDate STRING, closedDate STRING, paidDate STRING, "
        "businessDate STRING, voided BOOLEAN, deleted BOOLEAN, diningOption STRUCT<behavior: STRING>, "
        "checks ARRAY<STRUCT<amount: BIGINT, taxAmount: BIGINT, tipAmount: BIGINT, totalAmount: BIGINT, "
        "payments: ARRAY<STRUCT<type: STRING, cardType: STRING>>, selections: ARRAY<STRUCT<guid: STRING, "
        "displayName: STRING, quantity: BIGINT, price: BIGINT, item: STRUCT<guid: STRING, name: STRING>, "
        f"itemGroup: STRUCT<name: STRING>>>>>, {_POS}"
    ),
    "site_crosswalk": "site STRING, source_name STRING, source_location_id STRING",
    "item_catalog": "source_name STRING, source_item_id STRING, name STRING, category STRING",
    "chat_threads": (
        "conversation_id STRING, account_id STRING, title STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "chat_messages": (
        "message_id STRING, conversation_id STRING, account_id STRING, role STRING, content STRING, "
        "metadata STRUCT<sql: STRING, chart: STRING>, created_at TIMESTAMP"
    ),
}

# (vendor, entity type, export table, id column) for every landed export.
LANDED_EXPORTS: tuple[tuple[str, str, str, str], ...] = (
    ("square", "location", "square_locations", "id"),
    ("square", "order", "square_orders", "id"),
    ("square", "payment", "square_payments", "id"),
    ("doordash", "location", "doordash_stores", "store_id"),
    ("doordash", "order", "doordash_orders", "external_delivery_id"),
    ("toast", "location", "toast_locations", "guid"),
    ("toast", "order", "toast_orders", "guid"),
)


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def element_schema(table: str) -> StructType:
    """The schema of one export element, without the export position columns."""
    return StructType([f for f in schema_of(table).fields if f.name not in EXPORT_COLUMNS])


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read ``{base_dir}/{table}.parquet`` with its explicit schema.

    A missing table reads as empty, so an absent vendor gives no rows rather
    than failing the run.
    """
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    try:
        return spark.read.schema(schema_of(table)).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema_of(table))
        raise


class Exports:
    """Lazily read export tables of one folder, each read once per instance.

    ``unique`` names the tables that hold just the newest element of each id.
    """

    def __init__(self, spark: SparkSession, base_dir: str, tables: dict[str, DataFrame] | None = None, unique: frozenset[str] = frozenset()):
        self.unique = unique
        self.spark = spark
        self.base_dir = base_dir
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = read_table(self.spark, self.base_dir, table)
        return self._tables[table]

    def with_tables(self, **tables: DataFrame) -> "Exports":
        """A copy whose named tables are replaced by the given DataFrames."""
        merged = dict(self._tables)
        merged.update(tables)
        return Exports(self.spark, self.base_dir, merged, self.unique - tables.keys())

    def with_unique_tables(self, **tables: DataFrame) -> "Exports":
        """As ``with_tables``, for tables that hold just the newest element of each id."""
        replaced = self.with_tables(**tables)
        replaced.unique |= tables.keys()
        return replaced
