"""Continuous landing of export files into the raw table.

Each export table is read as a file stream (new files arriving in its
folder). Elements become raw rows with the same projection as the batch
landing; each micro-batch is reduced to its newest element per raw key and
written to its own epoch folder, overwriting that folder if the epoch is
replayed after a failure. The checkpoint records which files were consumed,
so a restart resumes with the first unprocessed file and no element is
applied twice.

The raw table is the merge of all epoch folders: the newest element per
(source_name, entity_type, source_entity_id). Because "newest" is decided by
export position, not arrival order, the result equals the batch landing of
the same input whatever order files arrive in.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from platewise.operators.dedup import newest_per_key
from platewise.session import fresh_dir
from platewise.sources import raw as R
from platewise.sources.exports import LANDED_EXPORTS, schema_of


def stream_path(base_dir: str, table: str) -> str:
    """A path pattern matching the table's file or folder of files.

    A file-stream source needs a folder or a glob; the one-character class
    makes the exact table path a glob.
    """
    return f"{base_dir.rstrip('/')}/{table}.parque[t]"


# Files are read however old they are: vendors deliver some exports weeks late.
MAX_FILE_AGE = "36500d"


def export_stream(spark: SparkSession, base_dir: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema_of(table)).option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(base_dir, table))


def raw_row_stream(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of all seven export tables as one stream."""
    parts = [
        R.element_rows(export_stream(spark, base_dir, table, files_per_trigger), source, entity, id_col)
        for source, entity, table, id_col in LANDED_EXPORTS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _epoch_writer(out_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        newest = newest_per_key(batch, R.RAW_KEY, R.RAW_POSITION)
        newest.write.mode("overwrite").parquet(f"{out_dir}/epochs/epoch={epoch_id}")

    return write


def start_landing(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = None):
    """Start the landing stream; it processes what is available and stops."""
    return (
        raw_row_stream(spark, base_dir, files_per_trigger)
        .writeStream.foreachBatch(_epoch_writer(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landed_raw(spark: SparkSession, out_dir: str, run_ts: dt.datetime = R.DEFAULT_RUN_TS) -> DataFrame:
    """The raw table: newest element per key over every landed epoch."""
    try:
        epochs = spark.read.parquet(f"{out_dir}/epochs")
    except AnalysisException:
        return R.upsert_raw(spark.createDataFrame([], "source_name string, entity_type string, source_entity_id string, data string, source_file string, source_pos bigint"), None, run_ts)
    return R.upsert_raw(epochs.drop("epoch"), None, run_ts)


def compact(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write the merged raw table as a new snapshot folder (partitioned by entity
    type and vendor) and return it; earlier snapshots and epochs are kept."""
    from platewise.plans.landing import read_raw, write_raw

    path = f"{out_dir}/snapshots/{uuid.uuid4().hex[:12]}"
    write_raw(landed_raw(spark, out_dir), path)
    return read_raw(spark, path)


def run_landing_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Land everything available through the stream, then write and return the raw table."""
    out = out_dir or fresh_dir(spark, "raw-stream")
    query = start_landing(spark, base_dir, out, f"{out}/_checkpoint", files_per_trigger)
    query.awaitTermination()
    return compact(spark, out)
