"""Hourly completed revenue per location, kept current from a stream of exports.

Orders are exported again with new states, and files arrive in any order. Each
micro-batch stores its newest header per order. The hourly table is worked out
when it is read: the newest stored header of each order counts, at the location
its key resolves to by then. So a late file, a cancelled order and a location
that arrives after its orders all give the batch answer over the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from platewise.operators.dedup import newest_per_key
from platewise.session import fresh_dir
from platewise.streaming.orders import order_header_stream

ORDER_KEY = ["source_name", "source_order_id"]
HEADER_SCHEMA = (
    "source_name string, source_order_id string, source_location_id string, export_file string, export_pos long, "
    "completed boolean, created_at timestamp, total_amount long"
)


def _header_writer(out_dir: str):
    """Writes a micro-batch to its own folder, which a replay of the same micro-batch overwrites."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        newest_per_key(batch, ORDER_KEY).write.mode("overwrite").parquet(f"{out_dir}/headers/epoch={epoch_id}")

    return write


def hourly_revenue(spark: SparkSession, out_dir: str, locations: DataFrame) -> DataFrame:
    """The current hourly table over everything stored so far."""
    try:
        stored = spark.read.schema(HEADER_SCHEMA).parquet(f"{out_dir}/headers")
    except AnalysisException:
        stored = spark.createDataFrame([], HEADER_SCHEMA)
    places = locations.select("source_name", "source_location_id", F.col("name").alias("location_name"))
    counted = newest_per_key(stored, ORDER_KEY).where("completed").join(places, ["source_name", "source_location_id"])
    return counted.groupBy("location_name", F.date_trunc("hour", "created_at").alias("hour_start")).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def run_hourly_stream(
    spark: SparkSession, base_dir: str, locations: DataFrame, out_dir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Process everything available, then return the hourly table."""
    out = out_dir or fresh_dir(spark, "hourly-stream")
    completed = (F.size("violations") == 0) & (F.col("status") == "completed")
    headers = order_header_stream(spark, base_dir, files_per_trigger).withColumn("completed", completed)
    query = (
        headers.select(*[part.split()[0] for part in HEADER_SCHEMA.split(", ")])
        .writeStream.foreachBatch(_header_writer(out))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return hourly_revenue(spark, out, locations)
