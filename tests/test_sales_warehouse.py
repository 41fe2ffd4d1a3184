"""The sales warehouse against reference queries, and its behaviour on a second load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockyard.plans import sales_warehouse as sales
from stockyard.plans.loads import new_ods
from stockyard.plans.warehouse import DIM_ITEM, table_name
from tests.conftest import data_root
from tests.oracle import assert_same

KEYS = ["customer_key", "city_key", "salesperson_key", "stock_item_key"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_order_fact_and_second_load(spark, folder):
    database = new_ods(spark, "salestest")
    sales.run_sales_warehouse(spark, folder, database)
    fact = spark.table(table_name(database, sales.FACT))
    assert_same(fact.drop(*KEYS), folder, sales.ORDER_FACT_NO_KEY_SQL)
    for name, key in zip([sales.DIM_CUSTOMER, sales.DIM_CITY, sales.DIM_SALESPERSON, DIM_ITEM], KEYS, strict=True):
        known = spark.table(table_name(database, name))
        assert known.select(key).distinct().count() == known.count()
        assert fact.where(F.col(key).isNotNull()).join(known, key, "left_anti").count() == 0
    loaded = fact.count()
    sales.run_sales_warehouse(spark, folder, database)
    spark.catalog.refreshTable(table_name(database, sales.FACT))
    assert spark.table(table_name(database, sales.FACT)).count() == loaded


def test_stock_movements(spark, folder):
    assert_same(sales.stock_movements(spark, folder), folder, sales.STOCK_MOVEMENTS_SQL)


def test_items_ordered_together(spark, folder):
    assert_same(sales.items_ordered_together(spark, folder), folder, sales.ITEMS_ORDERED_TOGETHER_SQL)
