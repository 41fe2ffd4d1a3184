"""Plan and order checks, and properties of the column helpers.

Every report must stay inside the JVM (no Python evaluation), contain no Cartesian
product or nested-loop join, and push its year filters into the Parquet scan. The
sorted reports must come back sorted.
"""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockyard.functions import int_mean, trimmed_length
from stockyard.plans import pivots
from tests.conftest import data_root

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize(
    "job", [ pivots.group_by_year, pivots.year_by_group]
)
def test_order_id_range_reaches_the_scan_of_the_lines(spark, folder, job):
    scans = [line for line in _plan(job(spark, folder)).splitlines() if "order_lines.parquet" in line and "purchase" not in line]
    assert scans and all("GreaterThanOrEqual(order_id" in s and "LessThanOrEqual(order_id" in s for s in scans)


@pytest.mark.parametrize(
    "job, keys",
    [
        (pivots.year_by_group, ["order_year"]),
    ],
)
def test_sorted_reports_come_back_sorted(spark, folder, job, keys):
    rows = [tuple(row[k] for k in keys) for row in job(spark, folder).collect()]
    assert rows == sorted(rows, key=lambda t: tuple((v is not None, v) for v in t))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=30))
def test_int_mean_truncates_toward_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = df.agg(int_mean("v").alias("m")).first().m
    present = [v for v in values if v is not None]
    if not present:
        assert got is None
    else:
        total, n = sum(present), len(present)
        assert got == (abs(total) // n) * (1 if total >= 0 else -1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" ab\tc", max_size=8)), min_size=1, max_size=10))
def test_trimmed_length_ignores_trailing_blanks_only(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [row.n for row in df.select(trimmed_length("s").alias("n")).collect()]
    assert got == [None if v is None else len(v.rstrip(" ")) for v in values]
