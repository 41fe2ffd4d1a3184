"""Streaming loads: whole-feed results, restarts from the checkpoint, repeated files.

Each feed is the table split into several Parquet files; the first files are streamed,
the query stops, the rest arrive (with a file repeated) and the query restarts from its
checkpoint. The final state must equal the batch result over the whole table.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockyard.plans import purchase_docs
from stockyard.plans.loads import new_ods, read_orders
from stockyard.session import new_workspace
from stockyard.sources import Tables
from stockyard.streaming import jobs
from tests.conftest import data_root
from tests.oracle import assert_same, norm_rows


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def _write_parts(table, feed: str, name: str, parts: range, count: int) -> None:
    size = -(-table.num_rows // count)
    for i in parts:
        pq.write_table(table.slice(i * size, size), os.path.join(feed, f"{name}-{i:03d}.parquet"))


def _feed(folder: str, name: str, late_first: str | None = None):
    """The table, rows in an order where later edits arrive first when ``late_first``."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    if late_first:
        table = table.take(pc.sort_indices(table, sort_keys=[(late_first, "descending")]))
    return table


def _write_frame(df, schema, path: str) -> None:
    """Write a Spark DataFrame as one Parquet file of the feed's schema."""
    staging = tempfile.mkdtemp(prefix="feed-staging-") + "/rows"
    df.write.parquet(staging)
    pq.write_table(pq.read_table(staging).select(schema.names).cast(schema), path)


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_ods_orders_stream_restarts_without_loss_or_repeats(spark, odd):
    feed = tempfile.mkdtemp(prefix="feed-orders-")
    table = _feed(odd, "sales_orders", late_first="last_edited_when")
    db, checkpoint = new_ods(spark, "stream_test"), new_workspace(spark, "stream-test-ck")
    t = Tables(spark, odd)
    _write_parts(table, feed, "sales_orders", range(0, 2), 4)
    _run(jobs.ods_orders_stream(spark, t, db, checkpoint, feed=jobs.table_stream(spark, feed)))
    spark.catalog.refreshTable(f"`{db}`.`orders`")
    first = read_orders(spark, db).count()
    assert 0 < first < table.num_rows
    _write_parts(table, feed, "sales_orders", range(2, 4), 4)
    _write_parts(table, feed, "sales_orders-again", range(0, 1), 4)
    for _ in range(2):
        _run(jobs.ods_orders_stream(spark, t, db, checkpoint, feed=jobs.table_stream(spark, feed)))
    spark.catalog.refreshTable(f"`{db}`.`orders`")
    assert_same(read_orders(spark, db), odd, jobs.STREAM_ODS_ORDERS_SQL)


def test_order_stream_adds_one_file_to_each_date(spark, tmp_path):
    days = "date_add(DATE '2013-01-01', CAST(id % 10 AS INT)) AS order_date"
    spark.range(400).selectExpr("id AS order_id", "id % 7 AS customer_id", days).write.parquet(f"{tmp_path}/sales_orders.parquet")
    lines = spark.range(800).selectExpr("id AS order_line_id", "id % 400 AS order_id", "2 AS quantity", "CAST(1.5 AS DECIMAL(18,2)) AS unit_price")
    lines.write.parquet(f"{tmp_path}/order_lines.parquet")
    db = new_ods(spark, "stream_files")
    _run(jobs.ods_orders_stream(spark, Tables(spark, str(tmp_path)), db, new_workspace(spark, "stream-files-ck")))
    spark.catalog.refreshTable(f"`{db}`.`orders`")
    found = read_orders(spark, db)
    assert found.where("order_total = 6").count() == 400
    assert len(found.inputFiles()) == 10


def test_replayed_order_batch_adds_nothing(spark, odd):
    db = new_ods(spark, "replay")
    write = jobs._ods_orders_writer(spark, Tables(spark, odd), db)
    batch = spark.read.parquet(os.path.join(odd, "sales_orders.parquet")).limit(300)
    write(batch, 0)
    write(batch, 0)
    spark.catalog.refreshTable(f"`{db}`.`orders`")
    orders = read_orders(spark, db)
    assert orders.count() == orders.select("order_id").distinct().count() == 300


def test_order_line_totals_stream_counts_repeats_once(spark, odd):
    feed = tempfile.mkdtemp(prefix="feed-lines-")
    table = _feed(odd, "order_lines", late_first="last_edited_when")
    db, checkpoint = new_ods(spark, "totals_test"), new_workspace(spark, "totals-test-ck")
    _write_parts(table, feed, "order_lines", range(0, 3), 5)
    _run(jobs.order_line_totals_stream(spark, db, checkpoint, jobs.table_stream(spark, feed, max_files_per_trigger=1)))
    log = f"`{db}`.`{jobs.ORDER_TOTALS_LOG}`"
    snap1 = jobs.compact_update_log(spark, log, ["order_id"], f"`{db}`.`totals_snapshot_1`")
    _write_parts(table, feed, "order_lines", range(3, 4), 5)
    _run(jobs.order_line_totals_stream(spark, db, checkpoint, jobs.table_stream(spark, feed, max_files_per_trigger=1)))
    snap2 = jobs.compact_update_log(spark, log, ["order_id"], f"`{db}`.`totals_snapshot_2`", previous=snap1)
    _write_parts(table, feed, "order_lines", range(4, 5), 5)
    _write_parts(table, feed, "order_lines-again", range(1, 3), 5)
    _run(jobs.order_line_totals_stream(spark, db, checkpoint, jobs.table_stream(spark, feed, max_files_per_trigger=2)))
    current = jobs.order_line_totals_current(spark, db)
    assert_same(current, odd, jobs.STREAM_ORDER_LINE_TOTALS_SQL)
    for snap in (snap1, snap2):
        from_snapshot = jobs.order_line_totals_current(spark, db, snapshot=snap)
        assert_same(from_snapshot, odd, jobs.STREAM_ORDER_LINE_TOTALS_SQL)
        assert "GreaterThan(batch_id" in from_snapshot._jdf.queryExecution().executedPlan().toString()
    log_rows = spark.table(f"`{db}`.`{jobs.ORDER_TOTALS_LOG}`").count()
    _run(jobs.order_line_totals_stream(spark, db, checkpoint, jobs.table_stream(spark, feed)))
    spark.catalog.refreshTable(f"`{db}`.`{jobs.ORDER_TOTALS_LOG}`")
    assert spark.table(f"`{db}`.`{jobs.ORDER_TOTALS_LOG}`").count() == log_rows


def test_purchase_docs_stream_ingests_each_file_once(spark, odd):
    feed = tempfile.mkdtemp(prefix="feed-docs-")
    table = _feed(odd, "purchase_order_docs")
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    db, checkpoint = new_ods(spark, "docs_test"), new_workspace(spark, "docs-test-ck")
    t = Tables(spark, odd)
    _write_parts(table, feed, "docs", range(0, 2), 3)
    _run(jobs.purchase_docs_stream(spark, t, db, checkpoint, feed=jobs.table_stream(spark, feed)))
    _write_parts(table, feed, "docs", range(2, 3), 3)
    _write_parts(table, feed, "docs-again", range(0, 3), 3)
    _run(jobs.purchase_docs_stream(spark, t, db, checkpoint, feed=jobs.table_stream(spark, feed)))

    def rows(name):
        spark.catalog.refreshTable(f"`{db}`.`{purchase_docs.TABLES[name]}`")
        return spark.table(f"`{db}`.`{purchase_docs.TABLES[name]}`")

    accepted = rows("records").select(*purchase_docs.ACCEPTED_COLUMNS)
    expected = purchase_docs.accepted_records(spark, odd)
    assert norm_rows(map(tuple, accepted.collect())) == norm_rows(map(tuple, expected.collect()))
    rejects = rows("rejects")
    assert norm_rows(map(tuple, rejects.collect())) == norm_rows(map(tuple, purchase_docs.rejected_records(spark, odd).collect()))
    assert rows("files").count() == table.select(["doc_id"]).to_pandas()["doc_id"].nunique()


def test_edited_order_arriving_again_is_not_inserted_twice(spark, odd):
    db = new_ods(spark, "edits")
    write = jobs._ods_orders_writer(spark, Tables(spark, odd), db)
    orders = spark.read.parquet(os.path.join(odd, "sales_orders.parquet"))
    first = orders.limit(50)
    write(first, 0)
    # The same orders again, edited later and moved to another date.
    edited = first.withColumn("order_date", F.date_add("order_date", 40)).withColumn(
        "last_edited_when", F.col("last_edited_when") + F.expr("INTERVAL 40 DAYS")
    )
    write(edited.unionByName(first), 1)
    spark.catalog.refreshTable(f"`{db}`.`orders`")
    got = read_orders(spark, db)
    assert got.count() == got.select("order_id").distinct().count() == 50
    before = {r.order_id: r.order_date for r in first.collect()}
    assert {r.order_id: r.order_date for r in got.collect()} == before
