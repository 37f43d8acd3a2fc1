"""Incremental silver: apply export files to silver by upsert, run by run.

Each run takes export files that no earlier run has applied, oldest date first,
and writes their conformed rows to folders of its own: order headers with their
export position, lines, square payments and rejects. Only then does it record its
files in ``_applied``; folders of runs that aren't recorded are never read, so a
run that stops midway is simply done again. The silver orders are the newest
header per (source_name, source_order_id) across all applied runs, kept only when
accepted:

* a newer element wins whatever the order files were applied in, so late files,
  more files for a day and files without a date in their name all count;
* an order's lines are those of its winning element, so they are replaced as a
  whole;
* a newer element that is rejected removes the earlier accepted one;
* locations, curated names and list prices are looked up when the tables are read,
  so an order counts as soon as its location is known, however late that arrives.

Writes and reads of a run are proportional to its files, never to the table.
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from platewise.operators import vendors as V
from platewise.operators.catalog import enrich
from platewise.operators.dedup import newest_per_key
from platewise.operators.silver import ITEM_COLUMNS, ORDER_COLUMNS, Silver, line_key_id, order_key_id
from platewise.plans.upserts import DATED_TABLES, export_date
from platewise.session import fresh_dir
from platewise.sources.exports import Exports

# Files that one run applies at most, unless told otherwise.
MAX_FILES = 1000
APPLIED_SCHEMA = "run string, table string, export_file string"
HEADER_COLUMNS = ("source_location_id", *(c for c in ORDER_COLUMNS if c not in ("order_id", "location_id")), "export_file", "export_pos")


def _applied(spark: SparkSession, state_dir: str) -> DataFrame:
    try:
        return spark.read.schema(APPLIED_SCHEMA).parquet(f"{state_dir}/_applied")
    except AnalysisException:
        return spark.createDataFrame([], APPLIED_SCHEMA)


def pending_files(spark: SparkSession, exports: Exports, state_dir: str) -> DataFrame:
    """(table, export_file) not applied yet, oldest export date first; undated files come last."""
    names = [exports[table].select(F.lit(table).alias("table"), "export_file").distinct() for table in DATED_TABLES]
    new = reduce(DataFrame.unionByName, names).join(_applied(spark, state_dir), ["table", "export_file"], "left_anti")
    return new.select("table", "export_file").orderBy(export_date().asc_nulls_last(), "export_file", "table")


def _only(exports: Exports, files: list[tuple[str, str]]) -> Exports:
    """The exports with only these files of the growing tables; Parquet skips what lies outside their range of names."""
    tables = {}
    for table in DATED_TABLES:
        names = sorted(name for of, name in files if of == table)
        file = F.col("export_file")
        tables[table] = exports[table].where(file.between(names[0], names[-1]) & file.isin(names) if names else F.lit(False))
    return exports.with_tables(**tables)


def _element(name: str):
    return F.col("_e")[name]


def _valid() -> Column:
    """The order's own fields are right; its location may still be unknown."""
    return F.size(F.array_remove("violations", "location_id")) == 0


def _headers(silver: Silver) -> DataFrame:
    metadata = {"square": {}, "doordash": V.doordash_metadata_values(_element), "toast": V.toast_metadata_values(_element)}
    parts = [
        silver.candidates(source).select(*HEADER_COLUMNS, _valid().alias("valid"), *V.metadata_columns(metadata[source]))
        for source, *_ in V.ORDER_SOURCES
    ]
    return reduce(DataFrame.unionByName, parts)


def _lines(silver: Silver) -> DataFrame:
    parts = [silver.vendor_lines(source, _valid() & ~F.col("bad_lines")) for source, *_ in V.ORDER_SOURCES]
    return reduce(DataFrame.unionByName, parts).select(*V.LINE_COLUMNS, "export_file", "export_pos")


def _payments(exports: Exports) -> DataFrame:
    pays = exports["square_payments"]
    keyed = pays.where(F.col("order_id").isNotNull() & (F.col("order_id") != "")).select(
        "order_id",
        "source_type",
        F.col("card_details.card.card_brand").alias("card_brand"),
        F.col("card_details.entry_method").alias("entry_method"),
        "export_file",
        "export_pos",
    )
    return newest_per_key(keyed, ["order_id"])


def apply_files(spark: SparkSession, exports: Exports, state_dir: str, files: list[tuple[str, str]]) -> None:
    """Apply the given (table, export file) pairs as one run."""
    run = uuid.uuid4().hex
    sub = _only(exports, files)
    silver = Silver(sub)
    rejected = silver.all_candidates.where(~F.col("accepted") | F.col("bad_lines"))
    # Names and prices are looked up on reading.
    bare = Silver(sub.with_tables(**{table: exports[table].where(F.lit(False)) for table in ("item_catalog", "square_catalog")}))
    parts = {
        "headers": _headers(silver),
        "lines": _lines(bare),
        "payments": _payments(sub),
        "rejects": rejected.select("export_file", "source_name", "source_order_id", "violations", "bad_lines"),
    }
    for name, df in parts.items():
        df.write.parquet(f"{state_dir}/{name}/run={run}")
    spark.createDataFrame([(run, *file) for file in files], APPLIED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state_dir}/_applied")


def _read(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """What the applied runs have written."""
    runs = [r["run"] for r in _applied(spark, state_dir).select("run").distinct().collect()]
    return spark.read.parquet(*[f"{state_dir}/{name}/run={run}" for run in runs])


def _winners(spark: SparkSession, exports: Exports, state_dir: str) -> DataFrame:
    """The newest header of each order, where it is valid and its location is known by now."""
    newest = newest_per_key(_read(spark, state_dir, "headers"), ["source_name", "source_order_id"]).where("valid")
    locations = Silver(exports).locations.select("source_name", "source_location_id", "location_id")
    return newest.join(locations, ["source_name", "source_location_id"]).withColumn("order_id", order_key_id(F.col("source_name"), F.col("source_order_id")))


def current_orders(spark: SparkSession, exports: Exports, state_dir: str) -> DataFrame:
    """Silver orders (with metadata) after every applied run."""
    winners = _winners(spark, exports, state_dir)
    pays = newest_per_key(_read(spark, state_dir, "payments"), ["order_id"])
    square_meta = V.square_metadata_values()
    sq = winners.where(F.col("source_name") == "square").drop(*V.METADATA_COLUMNS).join(
        pays.select(F.col("order_id").alias("source_order_id"), "source_type", "card_brand", "entry_method"),
        "source_order_id",
        "left",
    )
    sq = sq.select(*ORDER_COLUMNS, *V.metadata_columns(square_meta))
    others = winners.where(F.col("source_name") != "square").select(*ORDER_COLUMNS, *V.METADATA_COLUMNS)
    return sq.unionByName(others)


def current_lines(spark: SparkSession, exports: Exports, state_dir: str) -> DataFrame:
    """Silver order lines of each order's winning element, with today's list prices and curated names."""
    keys = ["source_name", "source_order_id", "export_file", "export_pos"]
    lines = _read(spark, state_dir, "lines").join(_winners(spark, exports, state_dir).select(*keys, "order_id"), keys)
    lookups = Silver(exports)
    prices = lookups.price_list.select(F.lit("square").alias("source_name"), F.col("variation_id").alias("catalog_key"), F.nullif("price", F.lit(0)).alias("list_price"))
    priced = lines.join(prices, ["source_name", "catalog_key"], "left").withColumn("unit_price", F.coalesce("list_price", "unit_price"))
    named = enrich(priced, lookups.curated_catalog)
    return named.withColumn("order_item_id", line_key_id(F.col("source_name"), F.col("source_order_id"), F.col("line_pos"))).select(*ITEM_COLUMNS)


def apply_pending(spark: SparkSession, exports: Exports, state_dir: str, max_files: int = MAX_FILES, max_runs: int | None = None) -> int:
    """Apply pending files in runs of ``max_files``, at most ``max_runs`` of them; returns how many files were applied.

    The exports are searched for new files once, not before every run.
    """
    pending = (tuple(row) for row in pending_files(spark, exports, state_dir).toLocalIterator())
    applied = runs = 0
    while (max_runs is None or runs < max_runs) and (files := list(islice(pending, max_files))):
        apply_files(spark, exports, state_dir, files)
        applied += len(files)
        runs += 1
    return applied


def run_to_completion(spark: SparkSession, exports: Exports, state_dir: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Apply every pending export file and return the orders.

    Calling this again with the same ``state_dir``, after a stop or when files
    have arrived, applies only what is new.
    """
    path = state_dir or fresh_dir(spark, "silver-incremental")
    apply_pending(spark, exports, path, max_files)
    return current_orders(spark, exports, path)
