"""Gold views over stored silver tables.

``Silver`` builds the views in the same plan as the silver tables (lines
carry their order's fields). When silver has been written and is read back,
these functions publish the same views with joins: orders to their location
(a small dimension, broadcast when under the size threshold) and lines to
their order on ``order_id`` (a shuffle join of two large tables, partitioned
on the same key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.silver import GOLD_ITEM_COLUMNS, GOLD_ORDER_COLUMNS


def gold_orders_from(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Orders with a known location, with its name, city and state (no status filter)."""
    locs = locations.select(
        "location_id",
        F.col("name").alias("location_name"),
        F.col("city").alias("location_city"),
        F.col("state").alias("location_state"),
    )
    joined = orders.join(locs, "location_id", "inner")
    return joined.select(
        *[c for c in GOLD_ORDER_COLUMNS if c not in ("server_name", "revenue_center")],
        F.lit(None).cast("string").alias("server_name"),
        F.lit(None).cast("string").alias("revenue_center"),
    )


def gold_order_items_from(items: DataFrame, orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Lines whose order is in the gold orders, with the order's time, status,
    fulfillment and location."""
    head = orders.select(
        "order_id",
        "location_id",
        F.col("created_at").alias("order_created_at"),
        F.col("status").alias("order_status"),
        "fulfillment_method",
    )
    locs = locations.select("location_id", F.col("name").alias("location_name"), F.col("city").alias("location_city"))
    joined = items.join(head, "order_id", "inner").join(locs, "location_id", "inner")
    return joined.select(*GOLD_ITEM_COLUMNS)


def register_gold_views(orders: DataFrame, items: DataFrame, locations: DataFrame) -> None:
    """Register ai_orders and ai_order_items for SQL."""
    gold_orders_from(orders, locations).createOrReplaceTempView("ai_orders")
    gold_order_items_from(items, orders, locations).createOrReplaceTempView("ai_order_items")
