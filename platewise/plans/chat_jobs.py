"""Chat log jobs that write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.chat import message_ingest
from platewise.session import fresh_dir


def write_message_intake(spark: SparkSession, messages: DataFrame, threads: DataFrame, out_path: str | None = None) -> DataFrame:
    """Write accepted messages and quarantined ones (with a reason); return the accepted."""
    path = out_path or fresh_dir(spark, "messages")
    checked = message_ingest(messages, threads)
    accepted, rejected = checked
    accepted.write.mode("errorifexists").parquet(f"{path}/accepted")
    rejected.write.mode("errorifexists").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/accepted")
