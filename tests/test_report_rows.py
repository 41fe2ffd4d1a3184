"""Reports over small hand-made tables, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockyard.functions import CURRENT_VALID_TO
from stockyard.operators import top_ranks
from stockyard.plans import pivots
from stockyard.plans.loads import new_ods
from stockyard.sources import Tables


@pytest.fixture(scope="module")
def shop(spark):
    """Three items: pens are bought by the dozen, rugs never sell, and lamps have an old version."""
    old, day = dt.datetime(2013, 1, 1), dt.date
    make = spark.createDataFrame
    items = [(1, "Pen", 12, CURRENT_VALID_TO), (2, "Rug", 1, CURRENT_VALID_TO), (3, "Lamp", 1, CURRENT_VALID_TO), (3, "Lamp (old)", 1, old)]
    line = [(1, 1, 1, 30, 30), (2, 1, 3, 2, 2), (2, 1, 3, 2, 2), (3, 2, 3, 1, 0), (4, 2, 1, 5, 5), (5, 9, 2, 7, 7)]  # line 2 is stored twice, order 9 is missing
    at = lambda year, month, d: dt.datetime(year, month, d, 23)
    invoices = [(1, 1, at(2015, 5, 4)), (2, 1, None), (3, 2, at(2016, 4, 30)), (4, 2, at(2016, 4, 29)), (5, 9, at(2016, 5, 9)), (6, None, at(2016, 5, 9))]
    frames = {
        "stock_items": make(items, "stock_item_id long, stock_item_name string, quantity_per_outer int, valid_to timestamp_ntz"),
        "stock_groups": make([(1, "Desk"), (2, "Home"), (3, "None")], "stock_group_id long, stock_group_name string"),
        "stock_item_groups": make([(1, 1), (3, 1), (3, 2), (3, 2)], "stock_item_id long, stock_group_id long"),
        "purchase_orders": make([(1, day(2015, 3, 1)), (2, day(2016, 3, 1))], "purchase_order_id long, order_date date"),
        "purchase_order_lines": make([(1, 1, 1, 4, 4), (2, 1, 2, 3, 3), (3, 2, 3, 5, 5)], "purchase_order_line_id long, purchase_order_id long, stock_item_id long, ordered_outers int, received_outers int"),
        "sales_orders": make([(1, 1, day(2015, 5, 1)), (2, 2, day(2016, 5, 1))], "order_id long, customer_id long, order_date date"),
        "order_lines": make(line, "order_line_id long, order_id long, stock_item_id long, quantity int, picked_quantity int"),
        "customers": make([(1, 1, "Ann"), (2, 2, "Bo"), (3, 3, "Cy")], "customer_id long, delivery_city_id long, customer_name string"),
        "cities": make([(1, "Avon", 1), (2, "Bray", 1), (3, "Cove", 1)], "city_id long, city_name string, country_id long").withColumn("state_province_name", F.when(F.col("city_id") == 1, "Ohio").otherwise("Utah")),
        "invoices": make(invoices, "invoice_id long, order_id long, confirmed_delivery_time timestamp_ntz"),
    }
    return Tables(spark, frames=frames)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ranks_share_ties_and_skip_none(spark):
    scores = spark.createDataFrame([("a", 1, 9), ("a", 2, 9), ("a", 3, 7), ("a", 4, 5), ("a", 5, 5), ("a", 6, 1), ("b", 7, -1), ("b", 8, None)], "k string, id int, score int")
    assert rows(top_ranks(scores, ["k"], "score", 3).select("id", "rank")) == [(1, 1), (2, 1), (3, 2), (4, 3), (5, 3), (7, 1)]


def test_bestsellers_in_a_permanent_view(spark, shop):
    database = new_ods(spark, "views_test")
    names = pivots.save_views(spark, shop, database, ranks=1)
    view = spark.newSession().table(f"`{database}`.group_bestsellers")
    assert rows(view.select("stock_group_name", "order_year", "item_rank", "stock_item_name", "quantity")) == [("Desk", 2015, 1, "Pen", 30), ("Desk", 2016, 1, "Pen", 5), ("Home", 2015, 1, "Lamp", 2), ("Home", 2016, 1, "Lamp", 1)]
    assert all(spark.newSession().table(f"`{database}`.`{name}`").columns for name in names)
