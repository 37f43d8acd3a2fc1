"""Silver frames over a folder of exports, or over stored tables.

``warehouse`` gives unevaluated frames: each question gets its own plan, which
reads only the tables and columns it needs and sees the files that are there
when it is asked. To ask many questions of large exports, write the silver
tables once (``plans.rebuild``) and ask ``StoredSilver``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from platewise.operators.catalog import CatalogSources
from platewise.operators.silver import Silver
from platewise.session import configure
from platewise.sources.exports import Exports


def warehouse(spark: SparkSession, base_dir: str) -> Silver:
    """Silver frames over the exports in ``base_dir`` as they are now."""
    return Silver(Exports(configure(spark), base_dir))


def catalog_sources(spark: SparkSession, base_dir: str) -> CatalogSources:
    """Catalog-side frames over the exports in ``base_dir`` as they are now."""
    silver = warehouse(spark, base_dir)
    return CatalogSources(silver.exports, silver.curated_catalog)


class StoredSilver:
    """Silver tables written by a rebuild, read back, with the gold views joined on read.

    The production path for large exports: ``silver_rebuild`` writes the
    tables once; questions read them (with filter and column pushdown into
    the Parquet scans) instead of re-parsing exports.
    """

    def __init__(self, spark: SparkSession, path: str):
        from platewise.plans.rebuild import stored_silver

        tables = stored_silver(spark, path)
        self.locations = tables["locations"]
        self.orders = tables["orders"]
        self.order_items = tables["order_items"]
        self.rejects = tables["rejects"]

    @property
    def gold_orders(self):
        from platewise.operators.gold import gold_orders_from

        return gold_orders_from(self.orders, self.locations)

    @property
    def gold_order_items(self):
        from platewise.operators.gold import gold_order_items_from

        return gold_order_items_from(self.order_items, self.orders, self.locations)
