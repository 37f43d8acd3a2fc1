"""Column expressions on hand-written values: cleaning, maps, times, money, keys, SQL rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platewise.functions import normalize as N
from platewise.functions.keys import surrogate_id
from platewise.functions.money import cents_to_dollars, floor_div
from platewise.functions.sql_audit import audit_label
from platewise.functions.text import clean_category, clean_item_name, variation_suffix
from platewise.functions.times import parse_instant, period_bounds


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


ITEM_NAMES = [
    (None, ""),
    ("", ""),
    ("   ", ""),
    ("Griled Chiken Sandwhich", "Grilled Chicken Sandwich"),
    ("  griled chiken  ", "Griled Chiken"),  # typo fixes are case-sensitive and run before casing
    ("Mac & Cheese", "Mac and Cheese"),
    ("Mac&Cheese", "Mac and Cheese"),
    ("Half-Pound Burger", "Half Pound Burger"),
    ("lg fries", "Large Fries"),
    ("fries", "French Fries"),
    ("Fries basket", "French Fries Basket"),
    ("Wings 12PCS", "Wings 12pc"),
    ("Wings 12PC", "Wings 12PC"),
    ("wings 12Pc", "Wings 12pc"),
    ("BBQ pulled pork", "BBQ Pulled Pork"),
    ("lg coke", "Coca Cola Large"),
    ("Coke Coca Cola", "Coke Coca Cola"),
    ("hashbrowns", "Hash Browns"),
    ("dbl shot expresso", "Double Shot Espresso"),
    ("DBL espresso", "Double Espresso"),
    ("cup of coffe", "Cup of Coffee"),
    ("the works", "The Works"),
    ("reg soda", "Regular Soda"),
    ("regular soda", "Regular Soda"),
    ("a", "A"),
    ("Chips\tand Salsa", "Chips and Salsa"),
]


def test_clean_item_name(spark):
    got = _one_col(spark, [raw for raw, _ in ITEM_NAMES], clean_item_name)
    assert got == [want for _, want in ITEM_NAMES]


CATEGORIES = [
    (None, "Unknown"),
    ("", "Unknown"),
    ("🍔 Burgers", "Burgers"),
    ("🍔🍟", ""),
    ("ENTREES", "Entrees"),
    (" Appitizers ", "Appetizers"),
    ("Sides  &   Apps", "Sides & Apps"),
    ("☕ Coffee", "☕ Coffee"),
    ("Hot 🍕 Pizza", "Hot Pizza"),
    ("entrees", "entrees"),
]


def test_clean_category(spark):
    got = _one_col(spark, [raw for raw, _ in CATEGORIES], clean_category)
    assert got == [want for _, want in CATEGORIES]


def test_clean_category_is_idempotent(spark):
    once = _one_col(spark, [raw for raw, _ in CATEGORIES if raw], clean_category)
    twice = _one_col(spark, [c for c in once if c], clean_category)
    assert twice == [c for c in once if c]


SUFFIXES = [
    ("Regular", "Smash Burger", ""),
    (None, "Smash Burger", ""),
    ("", "Smash Burger", ""),
    ("Double", "Smash Burger", " Double"),
    ("Double", "Espresso", " Double"),
    ("Double", "French Fries", ""),
    ("6 piece", "Wings", " 6pc"),
    ("10piece box", "Wings", " 10pc"),
    ("6 Piece", "Wings", ""),
    ("Large", "French Fries", " Large"),
    ("Large", "Soda", ""),
]


def test_variation_suffix(spark):
    df = spark.createDataFrame([(v, n) for v, n, _ in SUFFIXES], "v string, n string")
    got = [r[0] for r in df.select(variation_suffix(F.col("v"), F.col("n"))).collect()]
    assert got == [s for _, _, s in SUFFIXES]


def test_order_status_maps(spark):
    df = spark.createDataFrame(
        [("DELIVERED",), ("PICKED_UP",), ("CANCELLED",), ("CONFIRMED",), ("",), (None,), ("delivered",)], "v string"
    )
    got = [r[0] for r in df.select(N.order_status("doordash", F.col("v"))).collect()]
    assert got == ["completed", "completed", "cancelled", "confirmed", "completed", "completed", "delivered"]
    sq = [r[0] for r in df.select(N.order_status("square", F.col("v"))).collect()]
    assert sq[2] == "cancelled"  # square spells it CANCELED; CANCELLED is just lower-cased
    assert sq[0] == "delivered"


def test_toast_status_and_fulfillment(spark):
    df = spark.createDataFrame([(True, True), (None, True), (None, None), (False, False)], "a boolean, b boolean")
    got = [r[0] for r in df.select(N.toast_status(F.col("a"), F.col("b"))).collect()]
    assert got == ["voided", "deleted", "completed", "completed"]
    methods = spark.createDataFrame([("TO_GO",), ("TAKE_OUT",), (None,), ("CURBSIDE",), ("MERCHANT_DELIVERY",)], "v string")
    toast = [r[0] for r in methods.select(N.fulfillment("toast", F.col("v"))).collect()]
    assert toast == ["PICKUP", "PICKUP", "", "CURBSIDE", "MERCHANT_DELIVERY"]
    dd = [r[0] for r in methods.select(N.fulfillment("doordash", F.col("v"))).collect()]
    assert dd == ["TO_GO", "TAKE_OUT", "", "CURBSIDE", "DELIVERY"]


def test_payment_maps(spark):
    df = spark.createDataFrame([("CREDIT", "visa"), ("CASH", ""), (None, None), ("CARD", "Amex")], "t string, b string")
    rows = df.select(N.payment_type("toast", F.col("t")), N.card_brand(F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [("CARD", "VISA"), ("CASH", None), (None, None), ("CARD", "AMEX")]


def test_parse_instant(spark):
    texts = [
        "2025-01-05T01:17:27.942Z",
        "2025-01-05T01:17:27Z",
        "2025-01-05T01:17:27-05:00",
        "2025-01-05T01:17:27.1+02:30",
        "2025/01/05 01:17:27",
        "2025-01-05 01:17:27",
        "",
        None,
        "2025-02-30T00:00:00Z",
    ]
    got = _one_col(spark, texts, parse_instant)
    assert got[0] == dt.datetime(2025, 1, 5, 1, 17, 27, 942000)
    assert got[1] == dt.datetime(2025, 1, 5, 1, 17, 27)
    assert got[2] == dt.datetime(2025, 1, 5, 6, 17, 27)
    assert got[3] == dt.datetime(2025, 1, 4, 22, 47, 27, 100000)
    assert got[4:] == [None] * 5


def test_period_bounds():
    as_of = dt.datetime(2025, 4, 15, 12)
    assert period_bounds("today", as_of) == (dt.datetime(2025, 4, 15), dt.datetime(2025, 4, 16))
    assert period_bounds("yesterday", as_of) == (dt.datetime(2025, 4, 14), dt.datetime(2025, 4, 15))
    assert period_bounds("this_week", as_of) == (dt.datetime(2025, 4, 14), dt.datetime(2025, 4, 21))
    assert period_bounds("last_month", as_of) == (dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1))
    assert period_bounds("last_month", dt.datetime(2025, 1, 3)) == (dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1))
    with pytest.raises(ValueError):
        period_bounds("fortnight", as_of)


def test_floor_div_rounds_down(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (-7, -2), (6, 3), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(floor_div(F.col("a"), F.col("b"))).collect()]
    assert got == [3, -4, -4, 3, 2, None]


def test_cents_to_dollars_exact(spark):
    got = _one_col(spark, [1999, -7, 0, 123456789012], cents_to_dollars, "long")
    assert [str(x) for x in got] == ["19.99", "-0.07", "0.00", "1234567890.12"]


def test_surrogate_id_shape_and_stability(spark):
    df = spark.createDataFrame([("square", "A"), ("square", "A"), ("square", "B"), ("sq", "uareA")], "s string, i string")
    got = [r[0] for r in df.select(surrogate_id("order", F.col("s"), F.col("i"))).collect()]
    assert got[0] == got[1] and len(set(got)) == 3
    assert all(len(x) == 36 and x.count("-") == 4 and x == x.lower() for x in got)
    again = [r[0] for r in df.repartition(3).select(surrogate_id("order", F.col("s"), F.col("i"))).collect()]
    assert sorted(again) == sorted(got)


SQL_TEXTS = [
    ("select * from orders", "valid"),
    ("  \n WITH x AS (SELECT 1) SELECT * FROM x JOIN ai_orders ON true", "valid"),
    ("WITH x AS (VALUES 1) TABLE x", "no_select_in_with"),
    ("update orders set status = 'x'", "not_select"),
    ("SELECT * FROM orders; DROP TABLE orders", "keyword:DROP"),
    ("SELECT 'delete me' FROM orders", "keyword:DELETE"),
    ("SELECT * FROM orders -- then insert", "keyword:INSERT"),
    ("SELECT * FROM orders_archive", "no_allowed_table"),
    ('SELECT * FROM "ai_orders"', "valid"),
    ("SELECT * FROM `order_items` LIMIT 5", "valid"),
    ("SELECT updated_at FROM orders", "valid"),
    ("SELECT created_at FROM accounts", "no_allowed_table"),
    ("SELECT * FROM accounts JOIN locations USING (account_id)", "valid"),
    ("SELECT 1", "no_allowed_table"),
    ("SELECTED", "no_allowed_table"),
]


def test_sql_audit_labels(spark):
    got = _one_col(spark, [t for t, _ in SQL_TEXTS], audit_label)
    assert got == [want for _, want in SQL_TEXTS]


def test_rank_within_matches_row_number_on_a_skewed_group(spark):
    from pyspark.sql import Window

    from platewise.operators.ranking import rank_within

    # one group holds a third of the rows; ties in the first ordering column
    rows = [("hot" if i % 3 == 0 else f"g{i % 17}", i % 50, f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, score int, id string")
    ordering = [F.col("score").desc(), F.col("id").asc()]
    got = rank_within(df, "grp", ordering, partitions=7).select("grp", "id", "rank")
    w = Window.partitionBy("grp").orderBy(*ordering)
    want = df.withColumn("rank", F.row_number().over(w).cast("int")).select("grp", "id", "rank")
    assert got.count() == 3000
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
