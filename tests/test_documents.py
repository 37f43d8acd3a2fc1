"""Vendor export documents and the nested catalog, on JSON made up for these tests."""

from __future__ import annotations

import json

import pytest

from platewise.plans.catalog_jobs import update_catalog

ADDRESS = {"street": "1 Main St", "city": "Reno", "state": "NV", "zip_code": "89501", "country": "US"}
STORE = {"store_id": "S1", "name": "Reno", "timezone": "", "address": ADDRESS}


def order(name: str, **changes) -> dict:
    fields = {
        "external_delivery_id": name, "store_id": "S1", "created_at": "2025-01-02T10:00:00Z", "order_status": "DELIVERED",
        "order_subtotal": 900, "tax_amount": 80, "total_charged_to_consumer": 980, "order_items": [{"item_id": "i1", "name": "Fries", "quantity": 2, "unit_price": 450}],
    }
    return fields | changes


@pytest.fixture
def documents(tmp_path):
    """Two good documents, the later one with new versions, one cut off and one with another shape."""
    folder = tmp_path / "doordash"
    folder.mkdir()
    first = {"stores": [STORE], "orders": [order("a"), order("b", loyalty={"tier": "gold", "é": [1.5, None]}), order("c"), order(" "), {"store_id": "S1"}]}
    later = {"orders": [order("b", total_charged_to_consumer="n/a"), order("c", order_items="none"), order("d", order_subtotal=1.5)]}
    (folder / "2025-01-02.json").write_text(json.dumps(first, indent=2, ensure_ascii=False), encoding="utf-8")
    (folder / "2025-01-03.json").write_text(json.dumps(later), encoding="utf-8")
    (folder / "2025-01-04.json").write_text('{"orders": [{"external_delivery_id": "e"', encoding="utf-8")
    (folder / "2025-01-05.json").write_text('{"orders": "closed"}', encoding="utf-8")
    return {"doordash": str(folder)}


def test_catalog_document_survives_an_update(spark, tmp_path):
    catalog = {
        "square": {"_comment": "By \"hand\",\nkept", "V1": {"name": "Café  au lait", "category": None}, "V2": {"name": "Tea", "category": "Drinks"}},
        "toast": {"_comment": "{not an item}", "G\"1": {"name": "", "category": "🍟 Sides"}},
    }
    (tmp_path / "catalog.json").write_text(json.dumps(catalog, ensure_ascii=False), encoding="utf-8")
    sold = [("square", "V2", "TEA", "Hot"), ("square", "V3", "Pie", "Desserts"), ("doordash", "D1", "Fries", "Sides")]
    generated = spark.createDataFrame(sold, "source_name string, source_item_id string, name string, category string")
    first = update_catalog(spark, str(tmp_path / "catalog.json"), generated, str(tmp_path / "new"))
    want = {
        ("doordash", "D1", "Fries", "Sides", "added"), ("square", "V1", "Café  au lait", None, "stale"), ("square", "V2", "Tea", "Drinks", "kept"),
        ("square", "V3", "Pie", "Desserts", "added"), ("toast", 'G"1', "", "🍟 Sides", "stale"),
    }
    assert set(map(tuple, first.collect())) == want
    text = spark.read.text(str(tmp_path / "new/document"), wholetext=True).first()[0]
    written = json.loads(text)
    assert written["square"]["_comment"] == catalog["square"]["_comment"]
    assert written["toast"] == catalog["toast"]
    again = update_catalog(spark, str(tmp_path / "new/document"), generated, str(tmp_path / "newer"))
    assert set(map(tuple, again.drop("change").collect())) == {row[:4] for row in want}
    assert again.where("change = 'added'").count() == 0
