"""Property: every purchase-order record is accepted or quarantined, exactly once.

The files are generated (made up for the test): bodies that are not JSON, JSON without
a PurchaseOrders array, and arrays of records whose fields are missing, null, of the
wrong type, or nested where a scalar is expected.
"""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from stockyard.plans.purchase_docs import FIELDS, REQUIRED, shred

KEYS = [k for k, _, _ in FIELDS] + ["OuterPackageId"]
VALUES = st.one_of(
    st.none(),
    st.integers(-5, 99999),
    st.sampled_from(["12", " 7 ", "x1", "2016-05-01", "2016-13-45", "1.25", "Mug", ""]),
    st.lists(st.integers(1, 9), max_size=3),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 3), max_size=2),
)
RECORD = st.dictionaries(st.sampled_from(KEYS), VALUES, max_size=len(KEYS))
VALID = {"StockItemName": "Mug", "Supplier": "12", "OrderDate": "2016-05-01", "OuterPackageId": [1, 2]}
BODY = st.one_of(
    st.sampled_from(["not json", "{", '{"Other": 1}', '{"PurchaseOrders": 5}']),
    st.lists(RECORD, max_size=4).map(lambda recs: json.dumps({"PurchaseOrders": recs + [VALID]})),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(BODY, min_size=1, max_size=5))
def test_each_record_lands_once(spark, bodies):
    docs = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "doc_id bigint, body string")
    records, unreadable = shred(docs)
    required = [column for key, column, _ in FIELDS if key in REQUIRED]
    rec_rows = records.select("doc_id", "record_index", "reason", *required).collect()
    bad_docs = {r.doc_id for r in unreadable.collect()}
    for i, body in enumerate(bodies):
        try:
            parsed = json.loads(body)
        except ValueError:
            parsed = None
        recs = parsed.get("PurchaseOrders") if isinstance(parsed, dict) else None
        if not isinstance(recs, list):
            assert i in bad_docs
            assert not [r for r in rec_rows if r.doc_id == i]
            continue
        assert i not in bad_docs
        got = sorted(r.record_index for r in rec_rows if r.doc_id == i)
        assert got == list(range(len(recs)))
    accepted = [r for r in rec_rows if r.reason is None]
    assert all(r[c] is not None for r in accepted for c in required)
    arrays = sum(1 for b in bodies if b.startswith('{"PurchaseOrders": ['))
    assert len(accepted) >= arrays
