"""Vendor value maps: order status, fulfillment method, payment type, card brand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw order statuses that mean a finished sale or a cancellation, per vendor.
STATUS_MAP = {
    "doordash": {"DELIVERED": "completed", "PICKED_UP": "completed", "CANCELLED": "cancelled"},
    "square": {"COMPLETED": "completed", "CANCELED": "cancelled"},
}

# Raw fulfillment values renamed to the shared methods, per vendor.
FULFILLMENT_MAP = {
    "doordash": {"MERCHANT_DELIVERY": "DELIVERY"},
    "square": {"SHIPMENT": "DELIVERY"},
    "toast": {"TO_GO": "PICKUP", "TAKE_OUT": "PICKUP"},
}

# Raw payment types renamed to the shared types, per vendor.
PAYMENT_TYPE_MAP = {"toast": {"CREDIT": "CARD"}}


def _mapped(value: Column, mapping: dict[str, str]) -> Column:
    if not mapping:
        return F.lit(None).cast("string")
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), value)


def order_status(source: str, raw: Column) -> Column:
    """Shared status of a DoorDash or Square raw status.

    Mapped values first (case-sensitive), null or empty means completed, any
    other value is lower-cased.
    """
    return (
        F.when(raw.isNull() | (raw == ""), F.lit("completed"))
        .otherwise(F.coalesce(_mapped(raw, STATUS_MAP.get(source, {})), F.lower(raw)))
    )


def toast_status(voided: Column, deleted: Column) -> Column:
    """Toast keeps status in two flags; null flags count as false."""
    return (
        F.when(F.coalesce(voided, F.lit(False)), F.lit("voided"))
        .when(F.coalesce(deleted, F.lit(False)), F.lit("deleted"))
        .otherwise(F.lit("completed"))
    )


def fulfillment(source: str, raw: Column) -> Column:
    """Shared fulfillment method; null becomes '' and unmapped values pass through."""
    return F.coalesce(_mapped(raw, FULFILLMENT_MAP.get(source, {})), raw, F.lit(""))


def payment_type(source: str, raw: Column) -> Column:
    return F.coalesce(_mapped(raw, PAYMENT_TYPE_MAP.get(source, {})), raw)


def card_brand(raw: Column) -> Column:
    """Upper-cased brand; empty or null becomes null."""
    return F.upper(F.nullif(raw, F.lit("")))
