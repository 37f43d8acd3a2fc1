"""Conformed order elements as a stream.

The vendor header projections are row-level, so the batch conformers apply
unchanged to streaming DataFrames; locations are a static lookup joined to
the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import vendors as V
from platewise.operators.dedup import non_empty
from platewise.streaming.landing import export_stream

ORDER_EVENT_COLUMNS = (
    "source_name",
    "source_order_id",
    "export_file",
    "export_pos",
    "created_at",
    "status",
    "fulfillment_method",
    "total_amount",
    "location_id",
    "location_name",
    "location_timezone",
    "accepted",
)


def order_header_stream(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Every arriving order element, conformed; its location is still a key."""
    parts = []
    for source, table, id_col, _ in V.ORDER_SOURCES:
        elements = export_stream(spark, base_dir, table, files_per_trigger).where(non_empty(F.col(id_col)))
        parts.append(V.headers_for(source, elements))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def conformed_order_stream(spark: SparkSession, base_dir: str, locations: DataFrame, files_per_trigger: int | None = None) -> DataFrame:
    """Every arriving order element, conformed, with its location resolved and acceptance flag."""
    heads = order_header_stream(spark, base_dir, files_per_trigger)
    locs = locations.select(
        "source_name",
        "source_location_id",
        "location_id",
        F.col("name").alias("location_name"),
        F.col("timezone").alias("location_timezone"),
    )
    joined = heads.join(locs, ["source_name", "source_location_id"], "left")
    accepted = (F.size("violations") == 0) & F.col("location_id").isNotNull()
    return joined.withColumn("accepted", accepted).select(*ORDER_EVENT_COLUMNS)
