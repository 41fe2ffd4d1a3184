"""The SQL surface: the order-total functions and the pivot views."""

from __future__ import annotations

from stockyard.plans import pivots, totals
from tests.oracle import norm_rows


def _rows(df):
    return norm_rows(map(tuple, df.collect()))


def test_order_total_functions_match_invoice_totals(spark, sf_dir):
    totals.register_sql_functions(spark, sf_dir)
    totals.invoice_totals(spark, sf_dir).createOrReplaceTempView("expected_invoice_totals")
    spark.read.parquet(f"{sf_dir}/invoices.parquet").createOrReplaceTempView("invoices")
    scalar = spark.sql("SELECT invoice_id, order_total(order_id) AS order_total FROM invoices")
    expected = spark.sql("SELECT invoice_id, order_total FROM expected_invoice_totals")
    assert _rows(scalar) == _rows(expected)
    lateral = spark.sql("SELECT i.invoice_id, t.order_total FROM invoices i, LATERAL order_total_table(i.order_id) t")
    assert _rows(lateral) == _rows(expected)
    plan = scalar._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "HashAggregate" in plan


def test_pivot_views(spark, sf_dir):
    names = pivots.define_views(spark, sf_dir)
    assert _rows(spark.table("year_by_group")) == _rows(pivots.year_by_group(spark, sf_dir))
    assert _rows(spark.sql("SELECT * FROM group_by_year")) == _rows(pivots.group_by_year(spark, sf_dir))
    assert set(names) == {"group_by_year", "year_by_group", "year_by_group_named"}
