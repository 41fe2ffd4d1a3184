"""Loads into the ODS: read-back against reference queries, guards, re-runs and rejections."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockyard.operators.validate import ConstraintViolation
from stockyard.plans import loads as ld
from stockyard.sources import Tables
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_entry_run_matches_reference(spark, folder):
    assert_same(ld.load_orders_entry_run(spark, folder), folder, ld.LOAD_ORDERS_ENTRY_RUN_SQL)


def test_loaded_day_is_refused_and_target_unchanged(spark, folder):
    db = ld.new_ods(spark, "guard")
    ld.load_orders_entry_run(spark, folder, db)
    before = ld.read_orders(spark, db).count()
    loaded = sorted({r[0] for r in ld.read_orders(spark, db).select("order_date").collect()})
    assert loaded
    with pytest.raises(ld.DateExists, match="Date Exists"):
        ld.load_orders_day(spark, folder, db, loaded[0])
    with pytest.raises(ld.DateExists):
        ld.backfill_orders(spark, folder, db, ["2013-01-20", loaded[-1]])
    assert ld.read_orders(spark, db).count() == before


def test_backfill_equals_daily_calls(spark, folder):
    days = [dt.date(2013, 1, d) for d in (6, 7, 8, 8)]
    a = ld.new_ods(spark, "bf")
    ld.backfill_orders(spark, folder, a, days)
    b = ld.new_ods(spark, "daily")
    for d in sorted(set(days)):
        ld.load_orders_day(spark, folder, b, d)
    ra = sorted(map(tuple, ld.read_orders(spark, a).collect()))
    rb = sorted(map(tuple, ld.read_orders(spark, b).collect()))
    assert ra == rb and ra


def test_backfill_entry_run(spark, folder):
    assert_same(ld.backfill_entry_run(spark, folder), folder, ld.BACKFILL_ENTRY_RUN_SQL)


def test_purge_keeps_later_and_undated_rows(spark, folder):
    db = ld.new_ods(spark, "purge")
    ld.load_orders_entry_run(spark, folder, db)
    # A row without a date, written for the test only.
    spark.createDataFrame(
        [(999999999, None, 5, None)], "order_id bigint, order_total decimal(18,2), customer_id bigint, order_date date"
    ).write.insertInto(f"`{db}`.`orders`")
    ld.purge_orders_before(spark, db, "2013-01-03")
    ld.purge_orders_before(spark, db, "2013-01-03")
    rows = ld.read_orders(spark, db)
    assert rows.where(F.col("order_date") < F.lit(dt.date(2013, 1, 3))).count() == 0
    assert rows.where(F.col("order_date").isNull()).count() == 1
    assert_same(rows.where(F.col("order_date").isNotNull()), folder, ld.PURGE_ENTRY_RUN_SQL)


def test_roll_window_and_rerun(spark, folder):
    db = ld.new_ods(spark, "roll")
    ld.load_orders_entry_run(spark, folder, db)
    ld.roll_orders_window(spark, folder, db, "2013-01-03", 7)
    first = sorted(map(tuple, ld.read_orders(spark, db).collect()))
    ld.roll_orders_window(spark, folder, db, "2013-01-03", 7)
    assert sorted(map(tuple, ld.read_orders(spark, db).collect())) == first
    assert_same(ld.read_orders(spark, db), folder, ld.ROLL_WINDOW_ENTRY_RUN_SQL)


def test_repair_restores_partial_day(spark, folder):
    db = ld.new_ods(spark, "repair")
    ld.load_orders_entry_run(spark, folder, db)
    full = sorted(map(tuple, ld.read_orders(spark, db).collect()))
    per_day = {}
    for r in full:
        per_day.setdefault(r[1], []).append(r)
    day = max(per_day, key=lambda d: len(per_day[d]))
    assert len(per_day[day]) >= 2
    # Simulate a stop during the write: the day keeps all but its last order.
    kept = sorted(per_day[day])[:-1]
    spark.createDataFrame(
        [(r[0], r[2], r[3], r[1]) for r in kept],
        "order_id bigint, order_total decimal(18,2), customer_id bigint, order_date date",
    ).write.mode("overwrite").insertInto(f"`{db}`.`orders`", overwrite=True)
    assert ld.read_orders(spark, db).count() < len(full)
    ld.repair_orders_day(spark, folder, db, day)
    ld.repair_orders_day(spark, folder, db, day)
    assert sorted(map(tuple, ld.read_orders(spark, db).collect())) == full


def test_migrate_stock_items_insert_only(spark, folder):
    db = ld.new_ods(spark, "items")
    n = ld.migrate_stock_items(spark, folder, db)
    assert n > 0
    assert ld.migrate_stock_items(spark, folder, db) == 0
    assert_same(spark.table(f"`{db}`.`stock_items`"), folder, ld.MIGRATE_STOCK_ITEMS_ENTRY_RUN_SQL)


def test_migrate_rejects_bad_batch_without_writing(spark, folder):
    t = Tables(spark, folder)
    items = t.stock_items
    # Made-up violation for the test: a current item with a name over 100 characters.
    bad = items.withColumn("stock_item_name", F.when(F.col("stock_item_id") == 1, F.lit("x" * 101)).otherwise(F.col("stock_item_name")))
    db = ld.new_ods(spark, "bad")
    with pytest.raises(ConstraintViolation, match="length:stock_item_name"):
        ld.migrate_stock_items(spark, t.with_frames(stock_items=bad), db)
    assert spark.table(f"`{db}`.`stock_items`").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_constraint_report(spark, scale):
    f = os.path.join(data_root(), scale)
    df = ld.stock_items_constraint_report(spark, f)
    assert df.count() == 18
    assert_same(df, f, ld.STOCK_ITEMS_CONSTRAINT_REPORT_SQL)


def test_a_load_that_stops_leaves_no_half_loaded_day(spark, folder, monkeypatch):
    t = Tables(spark, folder)
    day = t.sales_orders.agg(F.min("order_date")).first()[0]
    orders = t.sales_orders.where(F.col("order_date") == F.lit(day))
    twice = t.with_frames(sales_orders=orders.union(orders.limit(1)))  # made up for the test: a repeated key
    db = ld.new_ods(spark, "stopped")
    with pytest.raises(ConstraintViolation, match="duplicate_key"):
        ld.load_orders_day(spark, twice, db, day)
    assert ld.read_orders(spark, db).isEmpty()

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(ld, "_attach", stop)
    with pytest.raises(InterruptedError):
        ld.load_orders_day(spark, t, db, day)
    assert ld.read_orders(spark, db).isEmpty()
    monkeypatch.undo()
    ld.load_orders_day(spark, t, db, day)
    assert ld.read_orders(spark, db).count() == orders.count() > 0


def test_each_date_gets_one_file(spark, folder):
    db = ld.new_ods(spark, "files")
    ld.backfill_orders(spark, folder, db, [dt.date(2013, 1, d) for d in range(1, 11)])
    rows = ld.read_orders(spark, db)
    assert len(rows.inputFiles()) == rows.select("order_date").distinct().count() > 5
