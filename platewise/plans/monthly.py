"""Gold tables stored by month: new exports replace only the months they change.

Each publication writes the changed months of both gold tables to a folder of its
own and then records, in one small file, which folder holds each month now.
Readers see the earlier tables or the new ones, whole, and read only the months
they ask for.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from platewise.operators.gold import gold_order_items_from, gold_orders_from
from platewise.plans.rebuild import rebuild, stored_silver
from platewise.sources.exports import Exports

# Gold table and the column that dates its rows.
DATED = {"ai_orders": "created_at", "ai_order_items": "order_created_at"}
MONTHS_SCHEMA = "publication string, published_at timestamp, months array<struct<table: string, month: date, version: string, content: string>>"


class Gold(NamedTuple):
    orders: DataFrame
    order_items: DataFrame


def _current(spark: SparkSession, path: str) -> dict[tuple[str, dt.date], tuple[str, str]]:
    """(version, content) of each table's months; as many entries as the business has months."""
    try:
        last = spark.read.schema(MONTHS_SCHEMA).parquet(f"{path}/months").agg(F.max_by("months", "published_at")).first()[0]
    except AnalysisException:  # nothing published yet
        return {}
    return {(m["table"], m["month"]): (m["version"], m["content"]) for m in last or ()}


def _by_month(table: DataFrame, name: str) -> DataFrame:
    return table.withColumn("month", F.trunc(DATED[name], "month"))


def _contents(table: DataFrame) -> dict[dt.date, str]:
    """A fingerprint of each month's rows, whatever their order."""
    row = F.xxhash64(*table.columns).cast("decimal(38,0)")
    prints = table.groupBy("month").agg(F.concat_ws("/", F.count(F.lit(1)), F.sum(row), F.bit_xor(F.xxhash64(F.lit(1), *table.columns))).alias("content"))
    return dict(map(tuple, prints.collect()))


def publish_months(spark: SparkSession, exports: Exports, path: str) -> list[tuple[str, dt.date]]:
    """Bring both gold tables under ``path`` up to date; returns the (table, month) pairs written.

    Silver is rebuilt from the exports under ``path``/silver; months whose gold rows
    are as before stay untouched, and months without rows any more are dropped.
    """
    rebuild(spark, exports, f"{path}/silver")
    silver = stored_silver(spark, f"{path}/silver")
    tables = {
        "ai_orders": gold_orders_from(silver["orders"], silver["locations"]),
        "ai_order_items": gold_order_items_from(silver["order_items"], silver["orders"], silver["locations"]),
    }
    before, version = _current(spark, path), uuid.uuid4().hex
    now, written = [], []
    for name, table in tables.items():
        dated = _by_month(table, name)
        contents = _contents(dated)
        changed = [month for month, content in contents.items() if before.get((name, month), ("", ""))[1] != content]
        if changed:
            rows = dated.where(F.col("month").isin(changed))
            rows.write.option("compression", "zstd").partitionBy("month").parquet(f"{path}/{name}/version={version}")
        now += [(name, month, version if month in changed else before[name, month][0], content) for month, content in contents.items()]
        written += [(name, month) for month in changed]
    record = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc), now)], MONTHS_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{path}/months")
    return sorted(written)


def read_months(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> Gold:
    """The stored gold tables from the month of ``first`` to that of ``last`` (all if not given); no other month is read."""
    current = _current(spark, path)
    found = []
    for name in DATED:
        folders = [
            f"{path}/{name}/version={version}/month={month}"
            for (table, month), (version, _) in sorted(current.items())
            if table == name and (first is None or month >= first.replace(day=1)) and (last is None or month <= last)
        ]
        some = [f"{path}/{name}/version={version}/month={month}" for (table, month), (version, _) in current.items() if table == name][:1]
        stored = spark.read.option("basePath", f"{path}/{name}").parquet(*(folders or some)).drop("version", "month")
        found.append(stored if folders else stored.limit(0))
    return Gold(*found)


def months_before(day: dt.date, n: int = 1) -> dt.date:
    """First day of the month ``n`` months before that of ``day``."""
    months = day.year * 12 + day.month - 1 - n
    return dt.date(months // 12, months % 12 + 1, 1)
