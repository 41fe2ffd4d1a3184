"""JSON and XML exports of the year-by-group pivot, against an independent reference.

The reference pivot comes from DuckDB (the as-written year-by-group SQL with group ids
as columns); the expected JSON and XML documents are built from it in plain Python.
"""

from __future__ import annotations

import json
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from stockyard.plans import pivots
from tests.conftest import data_root
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _reference(folder):
    cols, rows = duck(folder, pivots.YEAR_BY_GROUP_SQL)
    groups = pq.read_table(os.path.join(folder, "stock_groups.parquet")).to_pylist()
    names = {g["stock_group_id"]: g["stock_group_name"] for g in groups}
    out = []
    for row in sorted(rows, key=lambda r: r[0]):
        cells = [(gid, names[gid], row[cols.index(f"group{gid}")]) for gid in pivots.PIVOT_GROUP_IDS if gid in names]
        out.append((row[0], cells))
    return out


def test_pivot_json(spark, folder):
    [row] = pivots.pivot_json(spark, folder).collect()
    expected = []
    for year, cells in _reference(folder):
        obj = {"Year": year}
        present = {name: value for _, name, value in cells if value is not None}
        if present:
            obj["StockGroup"] = present
        expected.append(obj)
    assert json.loads(row.json) == expected


def test_pivot_xml(spark, folder):
    [row] = pivots.pivot_xml(spark, folder).collect()
    root = ET.fromstring(f"<root>{row.xml}</root>")
    got = [(int(e.get("Year")), [(c.tag, int(c.text)) for c in e]) for e in root]
    expected = [
        (year, [(name.replace(" ", ""), value) for _, name, value in cells if value is not None])
        for year, cells in _reference(folder)
    ]
    assert all(e.tag == "StockItems" for e in root)
    assert got == expected


def test_saved_export_reads_back_and_is_never_replaced(spark, folder, tmp_path):
    target = str(tmp_path / "pivot_json")
    saved = pivots.save_pivot_json(spark, folder, target)
    assert [r.json for r in saved.collect()] == [r.json for r in pivots.pivot_json(spark, folder).collect()]
    with pytest.raises(Exception):
        pivots.save_pivot_json(spark, folder, target)
    xml_saved = pivots.save_pivot_xml(spark, folder, str(tmp_path / "pivot_xml"))
    assert [r.xml for r in xml_saved.collect()] == [r.xml for r in pivots.pivot_xml(spark, folder).collect()]
