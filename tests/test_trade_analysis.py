"""Costs, retention and forecast: reference SQL, unit by unit matching, and the error of the forecast."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal as D
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F

from stockyard.operators import running_total
from stockyard.plans import trade_analysis as ta
from stockyard.sources import Tables
from tests.conftest import data_root
from tests.oracle import assert_same, duck


def unit_by_unit(folder: str) -> dict:
    """Every picked line's costed units, cost and margin, from one list of unit costs per item."""
    _, receipts = duck(folder, """SELECT stock_item_id, expected_unit_price_per_outer, received_outers, quantity_per_outer FROM (SELECT DISTINCT * FROM purchase_order_lines)
        JOIN (SELECT DISTINCT stock_item_id, quantity_per_outer FROM stock_items WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999999') USING (stock_item_id)
        WHERE last_receipt_date IS NOT NULL AND received_outers > 0 ORDER BY last_receipt_date, purchase_order_line_id""")
    units: dict = {}
    for item, price, outers, size in receipts:
        units.setdefault(item, []).extend([None if price is None else Fraction(price) / size] * (outers * size))
    _, lines = duck(folder, """SELECT order_line_id, stock_item_id, picked_quantity, unit_price FROM (SELECT DISTINCT order_line_id, stock_item_id, picked_quantity, unit_price, picking_completed_when FROM order_lines)
        WHERE picking_completed_when IS NOT NULL AND picked_quantity > 0 ORDER BY picking_completed_when, order_line_id""")
    at: dict = {}
    rows = {}
    for line, item, quantity, price in lines:
        start = at.get(item, 0)
        at[item] = start + quantity
        costs = [c for c in units.get(item, [])[start : start + quantity] if c is not None]
        exact = sum(costs, Fraction(0))
        cost = D(int(exact * 100 + Fraction(1, 2))) / 100
        rows[line] = (item, quantity, len(costs), cost, None if price is None or len(costs) < quantity else (quantity * price - cost).quantize(D("0.01"), ROUND_HALF_UP))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_costs_equal_a_unit_by_unit_match(spark, scale):
    folder = os.path.join(data_root(), scale)
    found = ta.stock_cost_fifo(spark, folder).collect()
    assert {r.order_line_id: tuple(r)[1:] for r in found} == unit_by_unit(folder)
    assert len(found) == len({r.order_line_id for r in found}) > 0 and any(r.margin is not None for r in found)


def test_running_total_over_periods(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), "id", (F.col("id") * 7 % 11).alias("v"))
    found = {r.id: r.total for r in running_total(rows, ["k"], F.floor(F.col("id") / 100), ["id"], "v", "total").collect()}
    assert found == {i: sum(j * 7 % 11 for j in range(i % 3, i + 1, 3)) for i in range(1000)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retention_matches_reference_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(ta.customer_retention(spark, folder), folder, ta.CUSTOMER_RETENTION_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_the_last_month(spark, scale):
    folder = os.path.join(data_root(), scale)
    forecast = ta.demand_forecast(spark, folder).toPandas()
    assert (forecast["forecast"] >= 0).all() and not forecast.duplicated(["stock_item_id", "month"]).any()
    assert sorted(forecast["month"].unique()) == [dt.date(2017, m, 1) for m in (3, 4, 5)]
    con = duckdb.connect()
    con.register("forecast", forecast)
    demand = f"""SELECT stock_item_id, date_trunc('month', order_date)::DATE AS month, sum(quantity) AS demand
        FROM (SELECT DISTINCT order_id, order_line_id, stock_item_id, quantity FROM '{folder}/order_lines.parquet') JOIN '{folder}/sales_orders.parquet' USING (order_id) GROUP BY ALL"""
    ours, naive = con.execute(f"""WITH d AS ({demand}) SELECT sum((f.forecast - coalesce(d.demand, 0)) ** 2), sum((coalesce(l.demand, 0) - coalesce(d.demand, 0)) ** 2)
        FROM forecast f LEFT JOIN d ON d.stock_item_id = f.stock_item_id AND d.month = f.month::DATE LEFT JOIN d l ON l.stock_item_id = f.stock_item_id AND l.month = DATE '2017-02-01'""").fetchone()
    assert ours <= 0.8 * naive


def test_forecast_ignores_later_orders(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    earlier = t.with_frames(sales_orders=t.sales_orders.where(F.col("order_date") < F.lit(dt.date(2017, 3, 1))))
    assert sorted(ta.demand_forecast(spark, t).collect()) == sorted(ta.demand_forecast(spark, earlier).collect())
    assert ta.demand_forecast(spark, t.with_frames(sales_orders=t.sales_orders.limit(0))).isEmpty()
