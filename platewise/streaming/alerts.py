"""Sales alerts raised as order elements arrive.

Rules are evaluated on each conformed element (JVM-side, no state):

* large_order: an accepted order totalling at least ``large_order_cents``;
* negative_total: an accepted order with a negative total (a refund or a
  data error worth a look);
* cancelled_order: an accepted element whose status is cancelled (a
  re-export can cancel an order that was completed before);
* unknown_location: an element whose location key does not resolve, so its
  sales are missing from every report.

Alerts are appended per micro-batch; the alert table drops exact repeats of
the same element and rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from platewise.session import fresh_dir
from platewise.streaming.orders import conformed_order_stream

LARGE_ORDER_CENTS = 50_000
ALERT_COLUMNS = (
    "rule",
    "source_name",
    "source_order_id",
    "location_name",
    "created_at",
    "status",
    "total_amount",
    "export_file",
    "export_pos",
)


def alert_rules(orders: DataFrame, large_order_cents: int = LARGE_ORDER_CENTS) -> DataFrame:
    rules = F.array_compact(
        F.array(
            F.when(F.col("accepted") & (F.col("total_amount") >= large_order_cents), F.lit("large_order")),
            F.when(F.col("accepted") & (F.col("total_amount") < 0), F.lit("negative_total")),
            F.when(F.col("accepted") & (F.col("status") == "cancelled"), F.lit("cancelled_order")),
            F.when(F.col("location_id").isNull(), F.lit("unknown_location")),
        )
    )
    fired = orders.withColumn("rule", F.explode(rules))
    return fired.select(*ALERT_COLUMNS)


def run_alert_stream(
    spark: SparkSession, base_dir: str, locations: DataFrame, out_dir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Evaluate the rules over everything available and return the alert table."""
    out = out_dir or fresh_dir(spark, "alerts")
    alerts = alert_rules(conformed_order_stream(spark, base_dir, locations, files_per_trigger))
    query = (
        alerts.writeStream.format("parquet")
        .option("path", f"{out}/alerts")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.parquet(f"{out}/alerts").select(*ALERT_COLUMNS).dropDuplicates(
            ["rule", "source_name", "source_order_id", "export_file", "export_pos"]
        )
    except AnalysisException:
        return spark.createDataFrame([], alerts.schema)
