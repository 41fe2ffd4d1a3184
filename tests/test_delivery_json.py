"""Delivery JSON documents: keys against a reference query, contents against the tables."""

from __future__ import annotations

import datetime as dt
import json
import os


from stockyard.plans import delivery_json as dj
from stockyard.plans.loads import new_ods
from tests.conftest import data_root
from tests.oracle import assert_same, duck


def test_customer_run_keys(spark):
    folder = os.path.join(data_root(), "odd")
    out = dj.customer_delivery_json_run(spark, folder)
    assert_same(out.select("id", "date"), folder, dj.CUSTOMER_DELIVERY_KEYS_SQL)


def test_document_contents_match_tables(spark, sf_dir):
    out = dj.delivery_json_day_run(spark, sf_dir, "2016-03-01").collect()
    assert out
    cols, invoices = duck(sf_dir, "SELECT * FROM invoices WHERE CAST(confirmed_delivery_time AS DATE) = DATE '2016-03-01'")
    by_id = {r[cols.index("invoice_id")]: dict(zip(cols, r)) for r in invoices}
    assert sorted(by_id) == sorted(r.id for r in out)
    lcols, lines = duck(sf_dir, "SELECT DISTINCT * FROM order_lines")
    lines_by_order = {}
    for r in lines:
        d = dict(zip(lcols, r))
        lines_by_order.setdefault(d["order_id"], []).append(d)
    for row in out:
        doc = json.loads(row.value)
        inv = by_id[row.id]
        assert row.date == dt.date(2016, 3, 1)
        for k, v in inv.items():
            if v is None:
                assert k not in doc
            elif isinstance(v, (dt.datetime, dt.date)):
                assert doc[k].startswith(v.isoformat()[:19])
            elif isinstance(v, bool) or isinstance(v, (int, str)):
                assert doc[k] == v, k
        want = sorted(lines_by_order.get(inv["order_id"], []), key=lambda d: d["order_line_id"])
        assert [l["order_line_id"] for l in doc["lines"]] == [w["order_line_id"] for w in want]
        for got, w in zip(doc["lines"], want):
            assert got["quantity"] == w["quantity"]
            assert ("unit_price" in got) == (w["unit_price"] is not None)


def test_day_reload_adds_nothing(spark, sf_dir):
    db = new_ods(spark, "dj")
    dj.load_delivery_day(spark, sf_dir, db, "2016-03-01")
    n = spark.table(f"`{db}`.`{dj.TABLE}`").count()
    dj.load_delivery_day(spark, sf_dir, db, "2016-03-01")
    assert spark.table(f"`{db}`.`{dj.TABLE}`").count() == n
