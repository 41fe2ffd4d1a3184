"""Sources that change between loads, tables stored as folders, and clocks in other zones."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from stockyard.operators import new_id
from stockyard.operators.validate import count_violations, not_null
from stockyard.plans import warehouse
from stockyard.plans.loads import new_ods
from stockyard.sources import Tables
from stockyard.streaming import jobs


def test_a_feed_stored_as_a_folder_streams_whole_and_alone(spark, tmp_path):
    rows = spark.range(40).withColumnRenamed("id", "order_id")
    rows.repartition(4).write.parquet(f"{tmp_path}/orders.parquet")
    rows.coalesce(1).write.parquet(f"{tmp_path}/part")
    part = next(p for p in os.listdir(tmp_path / "part") if p.endswith(".parquet"))
    os.link(tmp_path / "part" / part, tmp_path / "invoices.parquet")
    os.link(tmp_path / "part" / part, tmp_path / "invoices_old.parquet")
    for name in ("orders", "invoices"):
        stream = jobs.table_stream(spark, str(tmp_path), name)
        query = stream.writeStream.format("memory").queryName(f"seen_{name}").trigger(availableNow=True).start()
        query.awaitTermination(60)
        assert spark.table(f"seen_{name}").count() == 40


def test_a_new_item_version_closes_the_old_one_and_lines_load_once(spark, small_dir):
    t = Tables(spark, small_dir)
    db = new_ods(spark, "changed_items")
    warehouse.run_purchase_warehouse(spark, t, db)
    keys = spark.table(f"`{db}`.dim_stock_item").select("stock_item_id", "valid_from", "stock_item_key").toPandas()
    current, changed = F.col("valid_to").cast("string").startswith("9999"), F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")
    closed = t.stock_items.withColumn("valid_to", F.when(current, changed).otherwise(F.col("valid_to")))
    newer = t.stock_items.where(current).withColumns({"valid_from": changed, "custom_fields": F.lit(None).cast("string")})
    lines = t.purchase_order_lines
    more = lines.withColumn("purchase_order_line_id", F.col("purchase_order_line_id") + 10_000_000)
    second = t.with_frames(stock_items=closed.unionByName(newer), purchase_order_lines=lines.union(more))
    warehouse.run_purchase_warehouse(spark, second, db)
    fact, items = spark.table(f"`{db}`.fact_purchase"), spark.table(f"`{db}`.dim_stock_item")
    assert fact.count() == fact.select("purchase_order_line_id").distinct().count() == 2 * lines.select("purchase_order_line_id").distinct().count()
    assert items.where("is_current").groupBy("stock_item_id").count().where("count > 1").count() == 0
    merged = items.select("stock_item_id", "valid_from", "stock_item_key").toPandas().merge(keys, on=["stock_item_id", "valid_from"])
    assert len(merged) == len(keys) and (merged["stock_item_key_x"] == merged["stock_item_key_y"]).all()
    countries = spark.table(f"`{db}`.dim_country_of_manufacture")
    assert fact.where("country_key IS NOT NULL").join(countries, "country_key", "left_anti").count() == 0


def test_new_ids_do_not_collide_or_meet_source_ids(spark):
    ids = spark.range(3_000_000).select(new_id(F.concat(F.lit("item "), "id")).alias("id"))
    assert ids.agg(F.count_distinct("id"), F.max("id") < 0).first() == (3_000_000, True)


def test_rules_count_zero_on_an_empty_table(spark):
    found = count_violations(spark.createDataFrame([], "a int"), [not_null("a")]).collect()
    assert [(r["rule"], r["violations"]) for r in found] == [("null:a", 0)]


def test_timestamps_mean_the_same_in_every_time_zone(small_dir):
    code = (
        "import sys; from stockyard.session import build_session; from stockyard.functions import moment; import datetime as dt; "
        "s = build_session('local[1]', **{'spark.ui.enabled': 'false'}); "
        "print(s.range(1).select(moment(dt.datetime(2015, 1, 1)).cast('string')).first()[0])"
    )
    done = subprocess.run([sys.executable, "-c", code], env={**os.environ, "TZ": "America/New_York"}, capture_output=True, text=True, timeout=120)
    assert done.stdout.strip() == str(dt.datetime(2015, 1, 1))
