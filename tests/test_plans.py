"""Plan shape: no Python in batch plans, no cartesian products, pruned scans,
partition pruning on the raw table, bounded broadcasts."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from platewise.functions.zones import zone_or_utc
from platewise.operators.analytics import payment_retry_orders
from platewise.operators.silver import Silver
from platewise.plans import jobs
from platewise.sources.exports import SCHEMAS, Exports


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


BATCH_JOBS = [
    "sales_by_location",
    "top_items_by_location",
    "gold_order_items",
    "metadata_square",
    "reject_rows",
    "catalog_audit",
    "clean_item_names",
    "conversation_index",
    "sql_log_audit",
    "order_total_reconciliation",
    "local_hour_sales",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_stay_in_the_jvm(spark, tiny_dir, name):
    text = plan_text(getattr(jobs, name)(spark, tiny_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, f"{name} plans {banned}"


def test_newest_element_scan_reads_only_needed_columns(spark, tiny_dir):
    from platewise.operators.analytics import sales_by_location
    from platewise.operators.silver import Silver
    from platewise.sources.exports import Exports

    text = plan_text(sales_by_location(Silver(Exports(spark, tiny_dir)).gold_orders))
    square_scan = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<id:string,location_id")]
    assert square_scan, text
    assert "line_items" not in square_scan[0] and "fulfillments" not in square_scan[0]
    assert "WindowGroupLimit" in text


def test_order_totals_read_only_the_amounts_of_nested_lines(spark, tiny_dir):
    text = plan_text(jobs.sales_by_location(spark, tiny_dir))
    assert "checks:array<struct<totalAmount:bigint>>" in text
    assert "selections" not in text and "line_items:" not in text
    headers = plan_text(jobs.orders_square(spark, tiny_dir))
    assert "gross_sales_money:struct<amount:bigint>" in headers
    assert "applied_modifiers" not in headers


def test_one_vendors_orders_read_only_its_tables(spark, tiny_dir):
    jobs.gold_orders(spark, tiny_dir).count()
    plan = jobs.orders_square(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "order_fulfillment_method" not in plan and "restaurantGuid" not in plan


def test_new_files_show_in_the_next_answer(spark, tiny_dir, tmp_path):
    for table in SCHEMAS:
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    before = jobs.orders_square(spark, str(tmp_path)).count()
    more = spark.read.parquet(f"{tiny_dir}/square_orders.parquet").withColumn("id", F.concat("id", F.lit("-new")))
    more.write.mode("append").parquet(f"{tmp_path}/square_orders.parquet")
    assert jobs.orders_square(spark, str(tmp_path)).count() > before


def test_adhoc_queries_are_checked_by_what_they_read(spark, tiny_dir):
    run = lambda sql: jobs.adhoc_sql(spark, tiny_dir, sql)
    assert run("SELECT count(*) AS n FROM orders WHERE status <> 'update'").first()["n"] > 0
    assert run("WITH a AS (SELECT * FROM ai_orders) SELECT count(*) AS n FROM a").first()["n"] > 0
    for sql in (
        f"SELECT * FROM orders JOIN parquet.`{tiny_dir}/chat_messages.parquet` ON true",
        "SELECT (SELECT max(x) FROM secrets) FROM orders",
        "DROP TABLE orders",
        "WITH a AS (SELECT 1) INSERT INTO orders SELECT * FROM a",
    ):
        with pytest.raises(ValueError, match="refused"):
            run(sql)


def test_wrong_zone_names_and_repeated_payments(spark):
    zones = spark.createDataFrame([("Europe/Paris",), ("localtime",), ("Factory",), ("",), (None,)], "z string")
    assert [r[0] for r in zones.select(zone_or_utc(F.col("z"))).collect()] == ["Europe/Paris", "UTC", "UTC", "UTC", "UTC"]
    rows = [("p1", "o1", "FAILED", "a", 0), ("p1", "o1", "FAILED", "b", 0), ("p2", "o2", "FAILED", "a", 1), ("p3", "o2", "COMPLETED", "a", 2)]
    payments = spark.createDataFrame(rows, "id string, order_id string, status string, export_file string, export_pos long")
    assert [tuple(r) for r in payment_retry_orders(payments).collect()] == [("o2", 2, 1, 0, "COMPLETED")]


@pytest.mark.parametrize(
    "sql",
    [
        "INSERT OVERWRITE DIRECTORY '{out}' USING parquet SELECT order_id FROM orders",
        "SELECT reflect('java.lang.System', 'setProperty', 'a', 'b') FROM orders",
        "SELECT (SELECT max(java_method('java.lang.System', 'getenv', 'HOME')) FROM orders)",
        "SELECT * FROM orders WHERE status IN (SELECT try_reflect('java.lang.System', 'getenv', 'HOME') FROM orders)",
        "SELECT * FROM range(10)",
        "SELECT * FROM secrets WHERE 1 IN (WITH secrets AS (SELECT 1) SELECT * FROM secrets)",
        "FROM orders INSERT INTO a SELECT order_id INSERT INTO b SELECT order_id",
        "CACHE TABLE x AS SELECT * FROM orders",
        "EXPLAIN SELECT * FROM orders",
    ],
)
def test_adhoc_sql_only_reads(spark, tiny_dir, tmp_path, sql):
    with pytest.raises(ValueError, match="refused"):
        jobs.adhoc_sql(spark, tiny_dir, sql.format(out=tmp_path / "out"))
    assert list(tmp_path.iterdir()) == []


def test_adhoc_sql_answers_what_analysts_ask(spark, tiny_dir):
    answer = jobs.adhoc_sql(
        spark, tiny_dir,
        """WITH days AS (SELECT location_name, CAST(date_trunc('week', created_at) AS DATE) AS week, SUM(total_amount) AS revenue
                        FROM ai_orders WHERE status = 'completed' AND created_at >= DATE '2025-01-01' GROUP BY ALL),
                ranked AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY revenue DESC, location_name) AS place FROM days)
           SELECT week, location_name, round(revenue / 100, 2) AS dollars, CASE WHEN revenue > 10000 THEN 'high' ELSE 'low' END AS kind
           FROM ranked r WHERE place <= 3 AND EXISTS (SELECT 1 FROM locations l WHERE l.name = r.location_name)
           UNION ALL SELECT NULL, 'all', sum(revenue) / 100, 'total' FROM days HAVING count(*) > 0 ORDER BY week NULLS LAST, dollars DESC LIMIT 50""",
    )
    assert answer.count() > 3


def test_shares_of_nothing_are_null(spark):
    from platewise.operators.analytics import share_of_total

    rows = spark.createDataFrame([("a", 0), ("b", 0)], "name string, revenue long")
    assert [tuple(r) for r in share_of_total(rows, "name", "revenue").orderBy("name").collect()] == [("a", 0, None, None), ("b", 0, None, None)]
