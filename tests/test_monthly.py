"""Gold stored by month: only changed months are written, only asked ones are read, answers stay the same."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from platewise.operators import analytics
from platewise.operators.silver import Silver
from platewise.plans import monthly
from platewise.sources.exports import Exports


def test_new_exports_replace_only_the_months_they_touch(spark, tiny_dir, tmp_path):
    exports = Exports(spark, tiny_dir)
    april = F.col("openedDate").startswith("2025-04")
    before = exports.with_tables(toast_orders=exports["toast_orders"].where(~april))
    path = str(tmp_path)
    assert {name for name, _ in monthly.publish_months(spark, before, path)} == set(monthly.DATED)
    assert monthly.publish_months(spark, before, path) == []
    changed = monthly.publish_months(spark, exports, path)
    assert {name for name, _ in changed} == set(monthly.DATED)
    assert {month for _, month in changed} <= {dt.date(2025, 3, 1), dt.date(2025, 4, 1), dt.date(2025, 5, 1)}

    silver = Silver(exports)
    gold = monthly.read_months(spark, path)
    for stored, fresh in ((gold.orders, silver.gold_orders), (gold.order_items, silver.gold_order_items)):
        assert stored.columns == fresh.columns
        assert stored.exceptAll(fresh).count() == fresh.exceptAll(stored).count() == 0

    day = dt.date(2025, 4, 15)
    one = monthly.read_months(spark, path, day, day)
    assert {name.split("month=")[1][:7] for name in one.orders.inputFiles()} == {"2025-04"}
    assert analytics.sales_on_date(one.orders, day).collect() == analytics.sales_on_date(silver.gold_orders, day).collect()
    assert monthly.read_months(spark, path, dt.date(2030, 1, 1)).orders.count() == 0


def test_report_equals_a_count_by_hand(spark):
    def t(text):
        return dt.datetime.fromisoformat(text)

    orders = [
        ("A", t("2025-01-31T23:59:59"), 100, "completed"), ("A", t("2025-02-01T00:00:00"), 150, "completed"), ("A", t("2025-04-01T00:00:00"), 10, "completed"),
        ("A", t("2025-04-02T00:00:00"), 999, "cancelled"), ("B", t("2025-01-05T00:00:00"), 0, "completed"), ("B", t("2025-02-05T00:00:00"), 7, "completed"),
    ]
    lines = [
        ("A", t("2025-01-31T23:59:59"), "Tea", 2, "completed"), ("A", t("2025-01-31T23:59:59"), "Pie", 2, "completed"), ("A", t("2025-01-31T23:59:59"), "", 9, "completed"),
        ("A", t("2025-04-02T00:00:00"), "Tea", 5, "cancelled"), ("B", t("2025-02-05T00:00:00"), "Tea", 1, "completed"), ("B", t("2025-02-05T00:00:00"), "Tea", 3, "completed"),
    ]
    found = analytics.monthly_report(
        spark.createDataFrame(orders, "location_name string, created_at timestamp, total_amount long, status string"),
        spark.createDataFrame(lines, "location_name string, order_created_at timestamp, item_name string, quantity long, order_status string"),
    )
    assert sorted(map(tuple, found.collect())) == [
        ("A", dt.date(2025, 1, 1), 1, 100, None, "Pie", 2), ("A", dt.date(2025, 2, 1), 1, 150, 50.0, None, None), ("A", dt.date(2025, 4, 1), 1, 10, None, None, None),
        ("B", dt.date(2025, 1, 1), 1, 0, None, None, None), ("B", dt.date(2025, 2, 1), 1, 7, None, "Tea", 4),
    ]


def test_months_are_written_without_moving_rows(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.delattr(type(spark.range(1)), "repartition")
    assert monthly.publish_months(spark, Exports(spark, tiny_dir), str(tmp_path))
