"""Warehouse load: dimensions and fact against reference queries (keys checked separately)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockyard.plans import warehouse as wh
from stockyard.plans.loads import new_ods
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(spark, request):
    folder = os.path.join(data_root(), request.param)
    db = new_ods(spark, "dwtest")
    wh.run_purchase_warehouse(spark, folder, db)
    return folder, db


def _t(spark, db, name):
    return spark.table(f"`{db}`.`{name}`")


def test_date_dimension(spark, built):
    folder, db = built
    assert_same(_t(spark, db, wh.DIM_DATE), folder, wh.DATE_DIMENSION_SQL)


def test_country_dimension(spark, built):
    folder, db = built
    dim = _t(spark, db, wh.DIM_COUNTRY)
    assert dim.select("country_key").distinct().count() == dim.count()
    assert_same(dim.drop("country_key"), folder, wh.COUNTRY_DIMENSION_NO_KEY_SQL)


def test_item_dimension(spark, built):
    folder, db = built
    dim = _t(spark, db, wh.DIM_ITEM)
    assert dim.select("stock_item_key").distinct().count() == dim.count()
    assert_same(dim.drop("stock_item_key"), folder, wh.STOCK_ITEM_DIMENSION_NO_KEY_SQL)


def test_staging(spark, built):
    folder, db = built
    st = _t(spark, db, wh.STAGING)
    assert st.select("staging_key").distinct().count() == st.count()
    assert_same(st.drop("ingested_at", "staging_key"), folder, wh.STAGING_NO_KEY_SQL)


def test_fact_and_rerun(spark, built):
    folder, db = built
    fact = _t(spark, db, wh.FACT)
    shaped = fact.select(
        "purchase_order_line_id", "purchase_order_id", "date_key", "supplier_id",
        F.col("stock_item_key").isNotNull().alias("has_item"), "ordered_outers", "received_outers",
        "ordered_units", "expected_unit_price_per_outer", "is_order_line_finalized",
    )
    assert_same(shaped, folder, wh.PURCHASE_FACT_NO_KEY_SQL)
    # Keys point into the dimensions.
    items = _t(spark, db, wh.DIM_ITEM).where("is_current").select("stock_item_key")
    countries = _t(spark, db, wh.DIM_COUNTRY).select("country_key")
    keyed = fact.where(F.col("stock_item_key").isNotNull())
    assert keyed.join(items, "stock_item_key", "left_anti").count() == 0
    assert keyed.join(countries, "country_key", "left_anti").count() == 0
    assert fact.where(F.col("stock_item_key").isNull() & F.col("country_key").isNotNull()).count() == 0
    n = fact.count()
    wh.run_purchase_warehouse(spark, folder, db)
    assert _t(spark, db, wh.FACT).count() == n
    assert _t(spark, db, wh.STAGING).count() == n
