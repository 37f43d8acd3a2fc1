"""Catalog sources: the hand-curated item catalog and the square vendor catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.dedup import first_per_key, newest_per_key, non_empty

COMMENT_KEY = "_comment"


def catalog_load(item_catalog: DataFrame) -> DataFrame:
    """The curated catalog, one row per (source_name, source_item_id).

    Rows keyed ``_comment`` are notes, not items. Of several rows with one key the
    least name counts, then the least category (null last), so the result doesn't
    depend on how the rows are stored. Values are copied unchanged.
    """
    items = item_catalog.where(F.col("source_item_id") != COMMENT_KEY)
    least = first_per_key(items, ["source_name", "source_item_id"], [F.col("name"), F.col("category").isNull(), F.col("category")])
    return least.select("source_name", "source_item_id", "name", "category")


def _item_variations(square_catalog: DataFrame) -> DataFrame:
    items = square_catalog.where(F.col("type") == "ITEM")
    exploded = items.select(
        F.col("id").alias("item_id"),
        F.col("item_data.name").alias("item_name"),
        F.col("item_data.category_id").alias("category_id"),
        "export_file",
        "export_pos",
        F.posexplode(F.col("item_data.variations")).alias("var_pos", "v"),
    )
    return exploded.select(
        F.col("v.id").alias("variation_id"),
        "item_id",
        "item_name",
        F.col("v.item_variation_data.name").alias("variation_name"),
        "category_id",
        F.col("v.item_variation_data.price_money.amount").alias("amount"),
        "export_pos",
        "var_pos",
    ).where(F.col("variation_id").isNotNull())


def square_price_list(square_catalog: DataFrame) -> DataFrame:
    """Variation id -> list price in cents (0 when unpriced); the latest occurrence wins."""
    variations = _item_variations(square_catalog).select(
        "variation_id", F.coalesce(F.col("amount"), F.lit(0).cast("long")).alias("price"), "export_pos", "var_pos"
    )
    return newest_per_key(variations, ["variation_id"], ["export_pos", "var_pos"]).select("variation_id", "price")


def square_catalog_flatten(square_catalog: DataFrame) -> DataFrame:
    """Every ITEM variation with its raw item, variation and category names.

    The category name is that of the CATEGORY object with the item's
    category_id (null if that is null), or '' when there is no such object. A variation listed under several
    items keeps its latest occurrence.
    """
    variations = newest_per_key(_item_variations(square_catalog), ["variation_id"], ["export_pos", "var_pos"])
    categories = newest_per_key(
        square_catalog.where((F.col("type") == "CATEGORY") & F.col("id").isNotNull()).select(
            F.col("id").alias("category_id"), F.col("category_data.name").alias("category_name"), "export_file", "export_pos"
        ),
        ["category_id"],
    )
    joined = variations.join(categories.select("category_id", "category_name", F.lit(True).alias("found")), "category_id", "left")
    return joined.select(
        "variation_id",
        "item_id",
        "item_name",
        "variation_name",
        F.when(F.col("found"), F.col("category_name")).otherwise("").alias("category_name"),
    )


def square_sold_ids(square_orders: DataFrame) -> DataFrame:
    """Distinct catalog ids on any square order line (any state or version)."""
    lines = square_orders.select(F.explode(F.col("line_items.catalog_object_id")).alias("variation_id"))
    return lines.where(non_empty(F.col("variation_id"))).distinct()


def square_used_variations(flattened: DataFrame, square_orders: DataFrame) -> DataFrame:
    """Catalog variations sold at least once; sold ids missing from the catalog give nothing."""
    return flattened.join(square_sold_ids(square_orders), "variation_id", "left_semi")
