"""Incremental and streaming jobs end equal to their batch counterparts, across stops and restarts."""

from __future__ import annotations

import glob
import os
import tempfile
import time

from pyspark.sql import functions as F

from platewise.operators.silver import Silver
from platewise.plans import incremental as I
from platewise.plans.upserts import DATED_TABLES, export_date
from platewise.sources import raw as R
from platewise.sources.exports import SCHEMAS, Exports
from platewise.streaming.hourly import run_hourly_stream
from platewise.streaming.landing import run_landing_stream


def _same(a, b):
    cols = a.columns
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a).count() == 0


def test_incremental_upsert_resumes_and_matches_rebuild(spark, tiny_dir):
    exports = Exports(spark, tiny_dir)
    state = tempfile.mkdtemp(prefix="inc-", dir="/tmp")
    assert I.apply_pending(spark, exports, state, max_files=100, max_runs=1) == 100
    dates = [r[0] for r in I.pending_files(spark, exports, state).select(export_date()).collect()]
    applied = spark.read.parquet(f"{state}/_applied")
    # the oldest days of all vendors come first, and a restart continues after them
    assert applied.agg(F.max(export_date())).first()[0] <= min(dates)
    assert dates == sorted(dates)
    assert applied.select("table").distinct().count() == len(DATED_TABLES)
    assert I.apply_pending(spark, exports, state, max_files=150, max_runs=2) == 300
    result = I.run_to_completion(spark, exports, state)
    assert I.apply_pending(spark, exports, state) == 0
    expected = Silver(exports)
    _same(result, expected.orders)
    _same(I.current_lines(spark, exports, state), expected.order_items)


def test_late_and_undated_files_are_applied(spark, tiny_dir):
    exports = Exports(spark, tiny_dir)
    orders = exports["square_orders"]
    # Made up for the test: each day's file comes in two parts, the second of them late and without a date.
    late = F.xxhash64("id") % 2 == 0
    renamed = orders.where(late).withColumn("export_file", F.concat(F.lit("zz-"), F.substring(F.md5("export_file"), 1, 1)))
    before = exports.with_tables(square_orders=orders.where(~late))
    after = exports.with_tables(square_orders=orders.where(~late).unionByName(renamed))
    state = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    I.run_to_completion(spark, before, state)
    _same(I.run_to_completion(spark, after, state), Silver(after).orders)


def test_lookups_that_arrive_late_count(spark, tiny_dir):
    exports = Exports(spark, tiny_dir)
    lookups = ("square_locations", "item_catalog", "square_catalog")
    early = exports.with_tables(**{table: exports[table].limit(20) for table in lookups})
    state = tempfile.mkdtemp(prefix="lookups-", dir="/tmp")
    before = I.run_to_completion(spark, early, state).count()
    result = I.run_to_completion(spark, exports, state)
    assert result.count() > before
    _same(result, Silver(exports).orders)
    _same(I.current_lines(spark, exports, state), Silver(exports).order_items)


def _split_copy(spark, source_dir: str, target: str) -> None:
    """Copy the export tables into folders of files, the early half first."""
    for table in SCHEMAS:
        df = spark.read.parquet(f"{source_dir}/{table}.parquet")
        if table in DATED_TABLES:
            df.where(export_date() <= F.lit("2025-03-31").cast("date")).write.parquet(f"{target}/{table}.parquet")
        else:
            df.write.parquet(f"{target}/{table}.parquet")


def _add_late_files(spark, source_dir: str, target: str) -> None:
    for table in DATED_TABLES:
        df = spark.read.parquet(f"{source_dir}/{table}.parquet")
        late = df.where(~(export_date() <= F.lit("2025-03-31").cast("date")) | export_date().isNull())
        late.write.mode("append").parquet(f"{target}/{table}.parquet")


def test_landing_stream_restarts_without_loss_or_doubles(spark, tiny_dir):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    exports_dir = f"{work}/exports"
    _split_copy(spark, tiny_dir, exports_dir)
    out = f"{work}/raw"
    run_landing_stream(spark, exports_dir, out, files_per_trigger=2)
    _add_late_files(spark, tiny_dir, exports_dir)
    for name in glob.glob(f"{exports_dir}/*/*.parquet"):  # files can be much older than those read before
        if os.path.getmtime(name) > time.time() - 30:
            os.utime(name, (0, time.time() - 30 * 86400))
    landed = run_landing_stream(spark, exports_dir, out, files_per_trigger=2)
    _same(landed, R.land(Exports(spark, tiny_dir)))


def test_hourly_stream_retracts_superseded_orders(spark, tiny_dir):
    work = tempfile.mkdtemp(prefix="hourly-", dir="/tmp")
    exports_dir = f"{work}/exports"
    _split_copy(spark, tiny_dir, exports_dir)
    silver = Silver(Exports(spark, tiny_dir))
    out = f"{work}/hourly"
    run_hourly_stream(spark, exports_dir, silver.locations, out, files_per_trigger=3)
    _add_late_files(spark, tiny_dir, exports_dir)
    hourly = run_hourly_stream(spark, exports_dir, silver.locations, out, files_per_trigger=3)
    expected = (
        silver.gold_orders.where(F.col("status") == "completed")
        .groupBy("location_name", F.date_trunc("hour", "created_at").alias("hour_start"))
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )
    _same(hourly, expected)


def test_raw_payloads_round_trip_to_the_export_elements(spark, tiny_dir):
    from platewise.operators.dedup import newest_per_key

    exports = Exports(spark, tiny_dir)
    raw = R.land(exports)
    for source, entity, table, id_col in (
        ("square", "order", "square_orders", "id"),
        ("doordash", "order", "doordash_orders", "external_delivery_id"),
        ("toast", "order", "toast_orders", "guid"),
        ("square", "payment", "square_payments", "id"),
        ("toast", "location", "toast_locations", "guid"),
    ):
        parsed = R.parse_payloads(R.raw_scan(raw, entity, source), table)
        elements = exports[table].where(F.col(id_col).isNotNull() & (F.trim(F.col(id_col)) != ""))
        expected = newest_per_key(elements, [id_col])
        _same(parsed.select(*expected.columns), expected)


def test_ingest_keeps_every_element_with_an_id(spark, tiny_dir):
    exports = Exports(spark, tiny_dir)
    rows = R.ingest_square(exports)
    total = sum(
        exports[t].where(F.col("id").isNotNull() & (F.trim(F.col("id")) != "")).count()
        for t in ("square_locations", "square_orders", "square_payments")
    )
    assert rows.count() == total
    versions = R.raw_version_changes(R.ingest(exports)).collect()
    assert all(r["n_rows"] > 1 and 1 <= r["n_versions"] <= r["n_rows"] for r in versions)
    assert all(r["first_file"] <= r["last_file"] for r in versions)


def test_table_upsert_equals_separate_builds(spark, tiny_dir):
    import datetime as dt

    from platewise.operators.silver import ORDER_COLUMNS
    from platewise.plans.upserts import split_exports, upsert, upsert_orders_split_at

    exports = Exports(spark, tiny_dir)
    cutoff = dt.date(2025, 3, 31)
    merged = upsert_orders_split_at(spark, exports, cutoff, tempfile.mkdtemp(prefix="ups-", dir="/tmp") + "/out")
    early, late = split_exports(exports, cutoff)
    expected = upsert(Silver(early).orders.select(*ORDER_COLUMNS), Silver(late).orders.select(*ORDER_COLUMNS))
    _same(merged, expected)
    keys = merged.select("source_name", "source_order_id")
    assert keys.count() == keys.distinct().count()
