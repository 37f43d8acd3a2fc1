"""The raw layer: every export element as one row with its payload as JSON text.

The raw table keeps each element replayable: ``data`` parses back to the
element's fields with the vendor schema, and ``source_file`` / ``source_pos``
keep its export position, which decides which version of an entity is newest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.keys import surrogate_id
from platewise.operators.dedup import newest_per_key, non_blank
from platewise.sources.exports import EXPORT_COLUMNS, LANDED_EXPORTS, Exports, element_schema

RAW_KEY = ("source_name", "entity_type", "source_entity_id")
RAW_POSITION = ("source_file", "source_pos")
# Landing runs stamp rows with a fixed run time so reruns are identical.
DEFAULT_RUN_TS = dt.datetime(2025, 8, 1, 0, 0, 0)
# Marks replayed elements with a field of the wrong type.
MISTYPED = "mistyped"
_UNPARSED = "_unparsed"
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def element_rows(df: DataFrame, source: str, entity: str, id_col: str) -> DataFrame:
    """Raw rows of one export table; elements with a null or blank id are skipped."""
    payload = [c for c in df.columns if c not in EXPORT_COLUMNS]
    return df.where(non_blank(F.col(id_col))).select(
        F.lit(source).alias("source_name"),
        F.lit(entity).alias("entity_type"),
        F.col(id_col).alias("source_entity_id"),
        F.to_json(F.struct(*payload), _JSON_OPTIONS).alias("data"),
        F.col("export_file").alias("source_file"),
        F.col("export_pos").alias("source_pos"),
    )


def ingest(exports: Exports, vendors: tuple[str, ...] | None = None) -> DataFrame:
    """Raw rows of every export table of the given vendors (all by default), no dedup."""
    parts = [
        element_rows(exports[table], source, entity, id_col)
        for source, entity, table, id_col in LANDED_EXPORTS
        if vendors is None or source in vendors
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_square(exports: Exports) -> DataFrame:
    return ingest(exports, ("square",))


def ingest_doordash(exports: Exports) -> DataFrame:
    return ingest(exports, ("doordash",))


def ingest_toast(exports: Exports) -> DataFrame:
    return ingest(exports, ("toast",))


def run_ts_literal(run_ts: dt.datetime = DEFAULT_RUN_TS) -> Column:
    return F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def upsert_raw(incoming: DataFrame, existing: DataFrame | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Upsert raw rows on (source_name, entity_type, source_entity_id).

    Per key the row with the greatest (source_file, source_pos) wins, whatever
    the arrival order, so repeats and older versions leave one row and
    replaying the same input changes nothing.
    """
    rows = incoming.select("source_name", "entity_type", "source_entity_id", "data", "source_file", "source_pos")
    if existing is not None:
        rows = existing.select(*rows.columns).unionByName(rows)
    newest = newest_per_key(rows, RAW_KEY, RAW_POSITION)
    return newest.select(
        surrogate_id("raw", F.col("source_name"), F.col("entity_type"), F.col("source_entity_id")).alias("raw_id"),
        "source_name",
        "entity_type",
        "source_entity_id",
        "data",
        run_ts_literal(run_ts).alias("created_at"),
        "source_file",
        "source_pos",
    )


def land(exports: Exports, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The raw table of one landing run over all seven export tables."""
    return upsert_raw(ingest(exports), None, run_ts)


def raw_scan(raw: DataFrame, entity_type: str, source: str | None = None) -> DataFrame:
    """Payloads of one entity type (optionally one vendor); exact, case-sensitive match.

    On a raw table written partitioned by entity_type and source_name this is
    a partition-pruned scan.
    """
    cond = F.col("entity_type") == entity_type
    if source is not None:
        cond = cond & (F.col("source_name") == source)
    return raw.where(cond).select("source_name", "source_entity_id", "data", "source_file", "source_pos")


def parse_payloads(raw_rows: DataFrame, table: str) -> DataFrame:
    """Raw rows of one export table back to typed export rows (the replay path).

    ``mistyped`` is true where a field holds another type than the vendor sends,
    such as text for an amount; such a field reads as null, which must not count as 0.
    """
    schema = element_schema(table).add(_UNPARSED, "string")
    parsed = raw_rows.select(
        F.from_json("data", schema, {"columnNameOfCorruptRecord": _UNPARSED}).alias("e"),
        F.col("source_file").alias("export_file"),
        F.col("source_pos").alias("export_pos"),
    )
    return parsed.select("e.*", "export_file", "export_pos").withColumn(MISTYPED, F.col(_UNPARSED).isNotNull()).drop(_UNPARSED)


def ingest_summary(rows: DataFrame) -> DataFrame:
    """Landed elements per (entity_type, source_name), per entity_type and in total."""
    return rows.rollup("entity_type", "source_name").agg(F.count(F.lit(1)).alias("records"))


def raw_version_changes(rows: DataFrame) -> DataFrame:
    """Entities exported more than once: element count, distinct payloads, first and last file."""
    grouped = rows.groupBy(*RAW_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.md5("data")).alias("n_versions"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )
    return grouped.where(F.col("n_rows") > 1)
