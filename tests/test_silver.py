"""Silver rules on small hand-made exports, odd rows included.

All ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from platewise.operators.silver import Silver
from platewise.sources.exports import SCHEMAS, Exports, schema_of


def frame(spark, table, rows):
    schema = schema_of(table)
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    return spark.createDataFrame(full, schema)


def money(amount):
    return {"amount": amount, "currency": "USD"}


def exports_of(spark, **tables):
    given = {name: frame(spark, name, rows) for name, rows in tables.items()}
    for name in SCHEMAS:
        given.setdefault(name, spark.createDataFrame([], schema_of(name)))
    return Exports(spark, "/nonexistent", given)


ADDR_SQ = {"address_line_1": "1 Main St", "locality": "Springfield", "administrative_district_level_1": "IL", "postal_code": "62701", "country": "US"}
ADDR_DD = {"street": "1 Main St", "city": "Springfield", "state": "IL", "zip_code": "62701", "country": "US"}
ADDR_TO = {"line1": "1 Main St", "city": "Springfield", "state": "IL", "zip": "62701", "country": "US"}


def line(uid, key, qty, gross):
    return {"uid": uid, "catalog_object_id": key, "quantity": qty, "gross_sales_money": money(gross)}


@pytest.fixture(scope="module")
def silver(spark):
    sq_orders = [
        # accepted, two lines, old version then a newer cancelled version
        {"id": "S1", "location_id": "L1", "created_at": "2025-01-01T10:00:00Z", "closed_at": "2025-01-01T10:30:00Z",
         "state": "COMPLETED", "line_items": [line("u1", "V1", "2", 700), line("u2", "V2", " 1 ", 333)],
         "fulfillments": [{"type": "SHIPMENT"}], "total_money": money(1100), "total_tax_money": None,
         "export_file": "square/orders/2025-01-01/export-000.json", "export_pos": 0},
        {"id": "S1", "location_id": "L1", "created_at": "2025-01-01T10:00:00Z", "closed_at": "2025-01-01T10:30:00Z",
         "state": "CANCELED", "line_items": [line("u1", "V1", "2", 700)], "fulfillments": [],
         "total_money": money(700), "export_file": "square/orders/2025-01-05/export-000.json", "export_pos": 3},
        # exact repeat of the first element (same file and position)
        # bad line: quantity "1.5" -> header accepted, lines dropped
        {"id": "S2", "location_id": "L1", "created_at": "2025-01-02T10:00:00+01:00", "closed_at": "2025-01-02T11:00:00Z",
         "state": "", "line_items": [line("u3", "V1", "1.5", 350), line("u4", "V2", "1", 100)],
         "total_money": money(450), "export_file": "square/orders/2025-01-02/export-000.json", "export_pos": 1},
        # unknown location -> rejected
        {"id": "S3", "location_id": "NOPE", "created_at": "2025-01-02T10:00:00Z", "closed_at": "2025-01-02T11:00:00Z",
         "state": "OPEN", "export_file": "square/orders/2025-01-02/export-000.json", "export_pos": 2},
        # slash time -> rejected; null line array -> subtotal 0
        {"id": "S4", "location_id": "L1", "created_at": "2025/01/02 10:00:00", "closed_at": "2025-01-02T11:00:00Z",
         "state": "COMPLETED", "export_file": "square/orders/2025-01-02/export-000.json", "export_pos": 3},
        # empty id -> skipped entirely
        {"id": "", "location_id": "L1", "created_at": "2025-01-02T10:00:00Z", "closed_at": "2025-01-02T11:00:00Z",
         "state": "COMPLETED", "export_file": "square/orders/2025-01-02/export-000.json", "export_pos": 4},
        # negative total, quantity -2, unit price from floor division (no list price for V9)
        {"id": "S5", "location_id": "L1", "created_at": "2025-01-03T10:00:00Z", "closed_at": "2025-01-03T11:00:00Z",
         "state": "COMPLETED", "line_items": [line("u5", "V9", "-2", -7)], "total_money": money(-7),
         "export_file": "square/orders/2025-01-03/export-000.json", "export_pos": 0},
    ]
    sq_orders.append(dict(sq_orders[0]))
    catalog = [
        {"type": "ITEM", "id": "I1", "item_data": {"name": "Burger", "category_id": "C1", "variations": [
            {"id": "V1", "item_variation_data": {"name": "Regular", "price_money": money(350)}},
            {"id": "V2", "item_variation_data": {"name": "Large", "price_money": money(0)}}]},
         "export_file": "square/catalog.json", "export_pos": 0},
        {"type": "CATEGORY", "id": "C1", "category_data": {"name": "🍔 Burgers"}, "export_file": "square/catalog.json", "export_pos": 1},
    ]
    curated = [
        {"source_name": "square", "source_item_id": "_comment", "name": "note", "category": None},
        {"source_name": "square", "source_item_id": "V1", "name": "Burger", "category": "Burgers"},
        {"source_name": "doordash", "source_item_id": "D1", "name": "Taco", "category": "Mains"},
    ]
    payments = [
        {"id": "P1", "order_id": "S1", "status": "FAILED", "source_type": "CARD",
         "card_details": {"entry_method": "KEYED", "card": {"card_brand": "visa"}},
         "export_file": "square/payments/2025-01-01/export-000.json", "export_pos": 0},
        {"id": "P2", "order_id": "S2", "status": "COMPLETED", "source_type": "CASH",
         "card_details": {"entry_method": "KEYED", "card": {"card_brand": "visa"}},
         "export_file": "square/payments/2025-01-02/export-000.json", "export_pos": 0},
        {"id": "P3", "order_id": "", "status": "COMPLETED", "source_type": "CARD",
         "export_file": "square/payments/2025-01-02/export-000.json", "export_pos": 1},
    ]
    dd_orders = [
        {"external_delivery_id": "D-1", "store_id": "DS1", "created_at": "2025-01-01T12:00:00Z", "pickup_time": "",
         "delivery_time": "2025-01-01T12:40:00Z", "order_status": "DELIVERED", "order_fulfillment_method": "MERCHANT_DELIVERY",
         "order_subtotal": 1000, "tax_amount": 80, "dasher_tip": None, "total_charged_to_consumer": 1080,
         "delivery_fee": 0, "service_fee": None, "commission": 150, "contains_alcohol": False,
         "order_items": [{"item_id": "D1", "name": "taco", "quantity": 2, "unit_price": 500},
                         {"item_id": "D1", "name": "taco", "quantity": 1, "unit_price": 0}],
         "export_file": "doordash/orders/2025-01-01/export-000.json", "export_pos": 0},
        {"external_delivery_id": "D-2", "store_id": "DS1", "created_at": "2025-01-01T12:00:00Z",
         "order_status": None, "order_subtotal": 1, "tax_amount": 1, "total_charged_to_consumer": 2,
         "export_file": "doordash/orders/2025-01-01/export-000.json", "export_pos": 1},
        {"external_delivery_id": "D-3", "store_id": "DS1", "created_at": "2025-01-01T12:00:00Z",
         "pickup_time": "bad", "order_status": "confirmed", "order_subtotal": 1, "tax_amount": 1, "total_charged_to_consumer": 2,
         "order_items": [{"item_id": None, "quantity": 1, "unit_price": 1}],
         "export_file": "doordash/orders/2025-01-01/export-000.json", "export_pos": 2},
    ]
    to_orders = [
        {"guid": "T1", "restaurantGuid": "TL1", "openedDate": "2025-01-01T18:00:00Z", "closedDate": None,
         "paidDate": "2025-01-01T19:00:00Z", "businessDate": "20250101", "voided": None, "deleted": True,
         "diningOption": {"behavior": "TO_GO"},
         "checks": [
             {"amount": 900, "taxAmount": 90, "tipAmount": None, "totalAmount": 990,
              "payments": [{"type": "CREDIT", "cardType": "mastercard"}],
              "selections": [{"guid": "sel1", "quantity": 3, "price": 1000, "item": {"guid": "G1"}},
                             {"guid": "sel2", "quantity": 0, "price": 50, "item": {"guid": ""}}]},
             None,
             {"amount": 100, "taxAmount": None, "tipAmount": 20, "totalAmount": 120, "payments": [],
              "selections": [{"guid": "sel3", "quantity": 0, "price": -50, "item": {"guid": "G2"}}]}],
         "export_file": "toast/orders/2025-01-01/export-000.json", "export_pos": 0},
    ]
    exports = exports_of(
        spark,
        square_locations=[
            {"id": "L1", "name": "Harbor ", "timezone": None, "address": ADDR_SQ, "export_file": "square/locations/2025-01-01.json", "export_pos": 0},
            {"id": "L2", "name": "No Address", "address": None, "export_file": "square/locations/2025-01-01.json", "export_pos": 1},
        ],
        doordash_stores=[{"store_id": "DS1", "name": "Harbor", "timezone": "America/Chicago", "address": ADDR_DD, "export_file": "d.json", "export_pos": 0}],
        toast_locations=[{"guid": "TL1", "name": "Harbor", "timezone": "", "address": ADDR_TO, "export_file": "t.json", "export_pos": 0}],
        square_orders=sq_orders,
        square_payments=payments,
        square_catalog=catalog,
        item_catalog=curated,
        doordash_orders=dd_orders,
        toast_orders=to_orders,
    )
    return Silver(exports)


def by_key(rows, *cols):
    return {tuple(r[c] for c in cols): r for r in rows}


def test_locations(silver):
    locs = by_key(silver.locations.collect(), "source_name", "source_location_id")
    assert set(locs) == {("square", "L1"), ("doordash", "DS1"), ("toast", "TL1")}
    assert locs[("square", "L1")]["name"] == "Harbor " and locs[("square", "L1")]["timezone"] == ""
    rejects = silver.location_rejects.collect()
    assert [(r["source_entity_id"]) for r in rejects] == ["L2"]


def test_orders(silver):
    orders = by_key(silver.orders.collect(), "source_name", "source_order_id")
    assert set(orders) == {("square", "S1"), ("square", "S2"), ("square", "S5"), ("doordash", "D-1"), ("doordash", "D-3"), ("toast", "T1")}
    s1 = orders[("square", "S1")]
    assert s1["status"] == "cancelled" and s1["fulfillment_method"] == "" and s1["subtotal"] == 700
    assert s1["tax_amount"] == 0 and s1["total_amount"] == 700
    assert s1["payment_type"] == "CARD" and s1["card_brand"] == "VISA" and s1["entry_method"] == "KEYED"
    s2 = orders[("square", "S2")]
    assert s2["status"] == "completed" and s2["created_at"] == dt.datetime(2025, 1, 2, 9, 0)
    assert s2["payment_type"] == "CASH" and s2["card_brand"] is None and s2["entry_method"] is None
    assert orders[("square", "S5")]["payment_type"] is None
    d1 = orders[("doordash", "D-1")]
    assert d1["fulfillment_method"] == "DELIVERY" and d1["tip_amount"] == 0
    assert d1["closed_at"] == dt.datetime(2025, 1, 1, 12, 40)
    assert (d1["delivery_fee"], d1["service_fee"], d1["commission"], d1["contains_alcohol"]) == (0, None, 150, False)
    assert d1["pickup_time"] is None and d1["delivery_time"] == "2025-01-01T12:40:00Z"
    d3 = orders[("doordash", "D-3")]
    assert d3["status"] == "confirmed" and d3["closed_at"] == dt.datetime(2025, 1, 1, 12, 0)
    t1 = orders[("toast", "T1")]
    assert t1["status"] == "deleted" and t1["fulfillment_method"] == "PICKUP"
    assert (t1["subtotal"], t1["tax_amount"], t1["tip_amount"], t1["total_amount"]) == (1000, 90, 20, 1110)
    assert t1["closed_at"] == dt.datetime(2025, 1, 1, 19, 0)
    assert (t1["payment_type"], t1["card_brand"], t1["business_date"]) == ("CARD", "MASTERCARD", "20250101")


def test_lines(silver):
    items = by_key(silver.order_items.collect(), "source_name", "source_order_id", "line_pos")
    assert set(items) == {("square", "S1", 0), ("square", "S5", 0), ("doordash", "D-1", 0), ("doordash", "D-1", 1),
                          ("toast", "T1", 0), ("toast", "T1", 2)}
    s1 = items[("square", "S1", 0)]
    assert (s1["quantity"], s1["unit_price"], s1["total_price"], s1["item_name"], s1["category"]) == (2, 350, 700, "Burger", "Burgers")
    s5 = items[("square", "S5", 0)]
    assert (s5["quantity"], s5["unit_price"], s5["item_name"], s5["category"]) == (-2, 3, "", "Unknown")
    d1 = items[("doordash", "D-1", 1)]
    assert d1["source_order_item_id"] == "D-1_D1" and d1["total_price"] == 0 and d1["item_name"] == "Taco"
    t_last = items[("toast", "T1", 2)]
    assert (t_last["quantity"], t_last["unit_price"], t_last["total_price"]) == (0, 0, -50)
    assert items[("toast", "T1", 0)]["unit_price"] == 333


def test_rejects_balance(silver):
    rejects = silver.rejects.collect()
    steps = {}
    for r in rejects:
        steps.setdefault(r["step"], set()).add((r["source_name"], r["source_entity_id"]))
    assert steps["orders"] == {("square", "S3"), ("square", "S4"), ("doordash", "D-2")}
    assert steps["metadata"] == steps["orders"]
    assert steps["order_items"] == steps["orders"] | {("square", "S2"), ("doordash", "D-3")}
    assert all(r["reason"] for r in rejects)
    newest = silver.all_candidates.count()
    assert silver.orders.count() + len(steps["orders"]) == newest


def test_gold_views(silver):
    gold = silver.gold_orders.collect()
    assert len(gold) == silver.orders.count()
    assert all(r["server_name"] is None and r["revenue_center"] is None for r in gold)
    lines = silver.gold_order_items.collect()
    assert len(lines) == silver.order_items.count()
    assert {r["location_name"] for r in lines} == {"Harbor ", "Harbor"}
