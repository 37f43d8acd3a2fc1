"""Catalog audit with planted drift, the generated catalog sink, and chat intake.

Every name, id and message below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from platewise.operators import catalog as C
from platewise.operators import chat as CH
from platewise.plans.catalog_jobs import write_generated_catalog


def test_audit_finds_planted_drift(spark):
    curated = spark.createDataFrame(
        [
            ("square", "V1", "Burger", "Burgers"),  # sold, same category: clean
            ("square", "V2", "Shake", "Drinks"),  # in the catalog, never sold
            ("square", "V9", "Ghost", "Sides"),  # not in the vendor catalog at all
            ("doordash", "D1", "Taco", "Mains"),  # category differs from the source
            ("doordash", "D2", "Nachos", ""),  # empty curated category: not compared
            ("toast", "T9", "Soup", "Soups"),  # not among toast's items
        ],
        "source_name string, source_item_id string, name string, category string",
    )
    sources = spark.createDataFrame(
        [
            ("square", "V1", "Burgers", True),
            ("square", "V2", "Drinks", False),
            ("square", "V3", "Sides", True),  # sold, missing from the catalog
            ("doordash", "D1", "Tacos", True),
            ("doordash", "D2", "Mains", True),
            ("toast", "T1", "Soups", True),  # missing from the catalog
        ],
        "source_name string, source_item_id string, source_category string, sold boolean",
    )
    findings = {(r["source_name"], r["source_item_id"]): r for r in C.catalog_audit(curated, sources).collect()}
    assert {k: v["finding"] for k, v in findings.items()} == {
        ("square", "V2"): "never_ordered",
        ("square", "V9"): "never_ordered",
        ("doordash", "D1"): "category_mismatch",
        ("toast", "T9"): "not_in_source",
        ("square", "V3"): "missing_from_catalog",
        ("toast", "T1"): "missing_from_catalog",
    }
    assert findings[("square", "V3")]["catalog_category"] is None
    assert findings[("toast", "T9")]["source_category"] is None
    summary = {r["source_name"]: r for r in C.catalog_summary(curated, C.catalog_audit(curated, sources)).collect()}
    assert summary["doordash"]["verdict"] == "category_errors_only"
    assert summary["square"]["verdict"] == "issues"
    assert summary[None]["catalog_items"] == 6 and summary[None]["missing_from_catalog"] == 2


def test_generated_catalog_round_trips_through_json(spark, tmp_path):
    rows = [("doordash", "D1", "Taco", "Mains"), ("square", "V1", "Crème Brûlée", "Desserts"), ("toast", "T1", "", "Unknown")]
    df = spark.createDataFrame(rows, "source_name string, source_item_id string, name string, category string")
    back = write_generated_catalog(spark, df, str(tmp_path / "catalog"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert sorted(p.name for p in (tmp_path / "catalog").iterdir() if p.is_dir()) == [
        "source_name=doordash", "source_name=square", "source_name=toast"
    ]


def _chat(spark):
    t0 = dt.datetime(2025, 1, 1, 9, 0)
    threads = spark.createDataFrame(
        [("c1", "a1", None, t0, t0), ("c2", "a1", "old", t0, t0), ("c3", "a2", None, t0, t0)],
        "conversation_id string, account_id string, title string, created_at timestamp, updated_at timestamp",
    )
    msgs = [
        ("m1", "c1", "a1", "user", "  ", None, t0 + dt.timedelta(minutes=1)),  # white space only: accepted
        ("m2", "c1", "a1", "ai", "answer", ("SELECT 1", None), t0 + dt.timedelta(minutes=2)),
        ("m3", "c1", "a1", "assistant", "x", None, t0 + dt.timedelta(minutes=3)),  # unknown role
        ("m4", "c1", "a2", "user", "not the owner", None, t0 + dt.timedelta(minutes=4)),
        ("m5", "c9", "a1", "user", "no such thread", None, t0),
        ("m6", "c2", "a1", "user", "", None, t0),  # empty content
        ("m7", "c2", "a1", "user", "é" * 60, None, t0 + dt.timedelta(minutes=5)),
        ("m8", "c2", "a1", "user", "later", None, t0 + dt.timedelta(minutes=5)),  # same time as m7
    ]
    messages = spark.createDataFrame(
        msgs,
        "message_id string, conversation_id string, account_id string, role string, content string, "
        "metadata struct<sql:string,chart:string>, created_at timestamp",
    )
    return threads, messages


def test_message_intake_and_index(spark):
    threads, messages = _chat(spark)
    accepted, rejected = CH.message_ingest(messages, threads)
    assert sorted(r["message_id"] for r in accepted.collect()) == ["m1", "m2", "m7", "m8"]
    assert {r["message_id"]: r["reason"] for r in rejected.collect()} == {
        "m3": "unknown role",
        "m4": "conversation not owned by sender",
        "m5": "conversation not owned by sender",
        "m6": "empty content",
    }
    acc = CH.accepted_messages(messages, threads)
    index = {r["conversation_id"]: r for r in CH.conversation_index(threads, acc).collect()}
    assert index["c1"]["title"] == "  " and index["c1"]["updated_at"] == dt.datetime(2025, 1, 1, 9, 2)
    assert index["c2"]["title"] == "é" * 50
    assert index["c3"]["title"] == "New Conversation" and index["c3"]["rank"] == 1
    assert (index["c1"]["rank"], index["c2"]["rank"]) == (1, 2)
    context = CH.conversation_context(acc, 1).where(F.col("conversation_id") == "c2").collect()
    assert [r["message_id"] for r in context] == ["m8"]


def test_schema_usage_counts_whole_words_once_per_valid_message(spark):
    from platewise.operators.chat import schema_usage

    # Made up for the test: logged queries, one of them not read-only.
    texts = [
        ("SELECT Total_Amount, total_amount FROM ai_orders", 1),
        ("select total_amounts, status from ai_orders", 2),
        ("DELETE FROM ai_orders", 3),
        (None, 4),
    ]
    rows = [((sql, None), dt.datetime(2025, 1, day)) for sql, day in texts]
    messages = spark.createDataFrame(rows, "metadata struct<sql: string, chart: string>, created_at timestamp")
    found = {(r["kind"], r["name"]): (r["in_gold"], r["queries"], r["last_used"]) for r in schema_usage(messages).collect()}
    assert found["table", "ai_orders"] == (True, 2, dt.datetime(2025, 1, 2))
    assert found["field", "total_amount"] == (True, 1, dt.datetime(2025, 1, 1))
    assert found["field", "status"][1] == 1
    assert found["table", "orders"] == (False, 0, None)
    assert len([name for kind, name in found if kind == "table"]) == 5


def test_items_of_one_product_meet_across_vendors(spark):
    from platewise.operators.catalog import cross_vendor_item_match

    generated = [
        ("square", "V1", "Café Latte", "Coffee"), ("doordash", "D1", "CAFE LATTE", "Drinks"), ("toast", "T1", "Latte", "Drinks"),
        ("toast", "T2", "French Fries", "Sides"), ("doordash", "D2", "!!", "Sides"),
    ]
    curated = [("toast", "T1", "Cafe latte", "Coffee"), ("toast", "T2", "", None)]
    columns = "source_name string, source_item_id string, name string, category string"
    found = cross_vendor_item_match(spark.createDataFrame(generated, columns), spark.createDataFrame(curated, columns))
    got = {r["product_key"]: (r["vendors"], r["n_items"], [i["source_item_id"] for i in r["items"]]) for r in found.collect()}
    assert got == {"cafelatte": (["doordash", "square", "toast"], 3, ["D1", "V1", "T1"]), "frenchfries": (["toast"], 1, ["T2"])}


def test_alerts_fire_by_rule(spark):
    from platewise.streaming.alerts import alert_rules

    orders = [
        ("big", "L", 50_000, "completed", True), ("small", "L", 49_999, "completed", True), ("back", "L", -5, "completed", True),
        ("off", "L", 90_000, "cancelled", True), ("lost", None, 90_000, "completed", False),
    ]
    table = spark.createDataFrame(orders, "source_order_id string, location_id string, total_amount long, status string, accepted boolean").selectExpr(
        "*", "'toast' AS source_name", "'x' AS location_name", "timestamp '2025-01-01' AS created_at", "'f' AS export_file", "0L AS export_pos"
    )
    got = sorted((r["source_order_id"], r["rule"]) for r in alert_rules(table).collect())
    assert got == [("back", "negative_total"), ("big", "large_order"), ("lost", "unknown_location"), ("off", "cancelled_order"), ("off", "large_order")]
