"""Upserts of silver orders and replacement of their metadata.

Parquet has no MERGE, so an upsert is written as anti-join + union into a
new folder; the table being read is never overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.silver import ORDER_COLUMNS, Silver
from platewise.operators.vendors import METADATA_COLUMNS
from platewise.session import fresh_dir
from platewise.sources.exports import Exports

ORDER_KEY = ["source_name", "source_order_id"]
# Export tables whose elements arrive over time; the others are lookups.
DATED_TABLES = ("square_orders", "square_payments", "doordash_orders", "toast_orders")


def export_date(col: str = "export_file"):
    """The export date carried in an export file name; null if it has none."""
    return F.regexp_extract(F.col(col), r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")


def upsert(existing: DataFrame, batch: DataFrame, keys=ORDER_KEY) -> DataFrame:
    """Rows of ``batch`` replace rows of ``existing`` with the same key; an empty batch changes nothing."""
    return existing.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*existing.columns))


def split_exports(exports: Exports, cutoff: dt.date) -> tuple[Exports, Exports]:
    """Exports dated on or before ``cutoff`` and those after it (lookup tables stay whole)."""
    day = F.lit(cutoff.isoformat()).cast("date")
    early, late = {}, {}
    for table in DATED_TABLES:
        df = exports[table]
        early[table] = df.where(export_date() <= day)
        late[table] = df.where(~(export_date() <= day) | export_date().isNull())
    return exports.with_tables(**early), exports.with_tables(**late)


PHASE = "phase"


def orders_by_phase(exports: Exports, cutoff: dt.date) -> DataFrame:
    """Silver orders built separately from exports up to ``cutoff`` ('existing')
    and from later exports ('batch'), in one plan: the newest element is
    chosen per (order id, phase)."""
    from platewise.operators.vendors import ORDER_SOURCES

    day = F.lit(cutoff.isoformat()).cast("date")
    phase = F.when(export_date() <= day, F.lit("existing")).otherwise(F.lit("batch"))
    tagged = exports.with_tables(**{t: exports[t].withColumn(PHASE, phase) for t in DATED_TABLES})
    silver = Silver(tagged, batch_keys=(PHASE,))
    parts = [
        silver.candidates(source).where("accepted").select(F.col("_e")[PHASE].alias(PHASE), *ORDER_COLUMNS)
        for source, *_ in ORDER_SOURCES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def upsert_orders_split_at(spark: SparkSession, exports: Exports, cutoff: dt.date, out_path: str | None = None) -> DataFrame:
    """Silver orders of exports up to ``cutoff``, merged with those built from later
    exports (batch rows win), written to a new folder and read back."""
    both = orders_by_phase(exports, cutoff)
    path = out_path or fresh_dir(spark, "orders-upsert")
    existing_path = f"{path}/existing"
    both.where(F.col(PHASE) == "existing").select(*ORDER_COLUMNS).write.mode("errorifexists").parquet(existing_path)
    batch = both.where(F.col(PHASE) == "batch").select(*ORDER_COLUMNS)
    merged = upsert(spark.read.parquet(existing_path), batch)
    merged.write.mode("errorifexists").parquet(f"{path}/merged")
    return spark.read.parquet(f"{path}/merged").select(*ORDER_COLUMNS)


def replace_metadata(orders: DataFrame, metadata: DataFrame) -> DataFrame:
    """Replace each order's metadata as a whole with the given rows.

    An order whose metadata row has every field null (or has none) keeps no
    metadata: all thirteen columns are null, never merged with old values.
    """
    bare = orders.drop(*[c for c in METADATA_COLUMNS if c in orders.columns])
    any_set = F.greatest(*[F.col(c).isNotNull() for c in METADATA_COLUMNS])
    meta = metadata.where(any_set).select(*ORDER_KEY, *METADATA_COLUMNS)
    return bare.join(meta, ORDER_KEY, "left")
