"""Orphan counts and merged products, against plain loops over the same rows."""

from __future__ import annotations

from stockyard.plans import master_data, references
from stockyard.plans.loads import new_ods
from stockyard.sources import Tables
from tests.oracle import duck


def test_orphans_per_reference(spark, small_dir):
    found = {r["reference"]: tuple(r)[1:] for r in references.source_reference_report(spark, small_dir).collect()}
    assert len(found) == 22
    for (target, key), names in references.REFERENCES.items():
        known = {r[0] for r in duck(small_dir, f"SELECT {key} FROM {target}")[1]}
        for name in names:
            table, column = name.split(".")
            values = [r[0] for r in duck(small_dir, f"SELECT {column} FROM (SELECT DISTINCT * FROM {table})")[1]]
            lost = [v for v in values if v is not None and v not in known]
            assert found[name] == (len(values), values.count(None), len(lost), len(set(lost)))


def test_merged_products_match_by_name_and_load_once(spark, small_dir):
    t, db = Tables(spark, small_dir), new_ods(spark, "merged_test")
    first = master_data.load_merged_products(spark, t, db).collect()
    again = master_data.load_merged_products(spark, t, db).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    own = [r for r in first if r["source"] == "own"]
    by_name: dict[str, int] = {}
    for r in own:
        key = r["product_name"].strip().lower()
        by_name[key] = min(r["stock_item_id"], by_name.get(key, r["stock_item_id"]))
    products = t.acquired_products.collect()
    alone = {r["acquired_product_id"] for r in products if r["product_name"].strip().lower() not in by_name}
    assert {r["source_id"] for r in first if r["source"] == "acquired"} == alone and len({r["stock_item_id"] for r in first}) == len(first)
    colors = {r["stock_item_id"]: r["colors"] for r in own}
    for key, item in by_name.items():
        assert colors[item] == sorted({r["color"] for r in products if r["product_name"].strip().lower() == key and r["color"] is not None})
