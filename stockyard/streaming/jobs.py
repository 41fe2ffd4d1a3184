"""Streaming loads: ods orders, running order totals, delivery days, purchase files.

Every job reads its feed with the file source, keeps its progress in a checkpoint
folder in shared storage and writes through ``foreachBatch``. Two write patterns make
a replayed micro-batch harmless after a restart:

* insert-only targets (ods orders, the purchase-file tables) add only keys not yet
  present, so a batch that is run again adds nothing;
* running aggregates (order totals, delivery days) are kept in Spark's state store and
  each batch appends the rows it changed, tagged with its batch id, to an update log.
  The current value of a key is its row of the highest batch id; a replayed batch
  writes the same rows again under the same id, which changes nothing.
  ``compact_update_log`` folds the log into a snapshot table so that readers scan only
  the batches written since.

Inside ``foreachBatch`` every table is read and written through the micro-batch's own
session (``batch.sparkSession``): it sees the batch's writes, which the session that
started the query may not until it refreshes the table.

No job drops late rows: the feeds carry no event-time bound that the results could be
cut at, so state is kept for every key. Use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that this state lives on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard.functions import days_between, int_mean_of, line_value, money
from stockyard.plans import purchase_docs
from stockyard.plans.loads import ensure_orders_table, orders_with_totals
from stockyard.sources import as_tables

ORDER_TOTALS_LOG = "order_line_totals_log"
DELIVERY_DAYS_LOG = "delivery_days_log"


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of a feed.

    With ``name`` the feed is the table ``<folder>/<name>.parquet``: that one file, or
    every file in it where the table is a folder of part files. Without ``name`` it is
    every Parquet file in ``folder``. The schema is taken from the files already there
    (footers only).
    """
    reader = spark.readStream
    if name is None:
        reader = reader.schema(spark.read.parquet(folder).schema)
    else:
        path = f"{folder.rstrip('/')}/{name}.parquet"
        present = spark.read.parquet(path)
        reader = reader.schema(present.schema)
        if present.inputFiles()[0].endswith(f"/{name}.parquet"):
            reader = reader.option("pathGlobFilter", f"{name}.parquet")
        else:
            folder = path
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(stream: DataFrame, write_batch, checkpoint: str, name: str, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(write_batch).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _log_writer(spark: SparkSession, table: str):
    """A foreachBatch function appending a batch's changed rows to ``table`` with its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if batch.sparkSession.catalog.tableExists(table):
            rows.write.insertInto(table)
        else:
            rows.write.format("parquet").saveAsTable(table)

    return write


def latest_rows(spark: SparkSession, table: str, keys: list[str], snapshot: str | None = None) -> DataFrame:
    """The current value of every key of an update log: its row with the highest batch id.

    With ``snapshot`` (a table written by ``compact_update_log``) only the log rows of
    later batches are read besides it; every micro-batch writes its own files, so the
    batch id filter skips the older files through their Parquet statistics.
    """
    spark.catalog.refreshTable(table)
    log = spark.table(table)
    if snapshot is not None:
        snap = spark.table(snapshot)
        upto = snap.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            log = snap.select(*log.columns).unionByName(log.where(F.col("batch_id") > F.lit(upto)))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), "batch_id").alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_update_log(spark: SparkSession, table: str, keys: list[str], snapshot: str, previous: str | None = None) -> str:
    """Write the current row of every key, with its batch id, to the new table ``snapshot``.

    Readers then pass ``snapshot`` to ``latest_rows`` and read only the log rows written
    after it. Building on a ``previous`` snapshot reads only the log rows written since
    that one. Nothing is deleted; ``snapshot`` must not exist yet.
    """
    spark.catalog.refreshTable(table)
    log = spark.table(table)
    if previous is not None:
        snap = spark.table(previous)
        upto = snap.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            log = snap.select(*log.columns).unionByName(log.where(F.col("batch_id") > F.lit(upto)))
    values = [c for c in log.columns if c not in keys]
    latest = F.max_by(F.struct(*values), "batch_id").alias("v")
    current = log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
    current.write.format("parquet").saveAsTable(snapshot)
    return snapshot


# ---------------------------------------------------------------------------
# ods orders from a stream of sales orders
# ---------------------------------------------------------------------------


def _first_versions(batch: DataFrame) -> DataFrame:
    """One row per order id of a micro-batch: its earliest edit when edits are recorded."""
    if "last_edited_when" not in batch.columns:
        return batch.select("order_id", "customer_id", "order_date").dropDuplicates(["order_id"])
    first = F.min_by(F.struct("customer_id", "order_date"), "last_edited_when").alias("o")
    return batch.groupBy("order_id").agg(first).select("order_id", "o.customer_id", "o.order_date")


def _ods_orders_writer(spark: SparkSession, t, database: str):
    table = ensure_orders_table(spark, database)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        orders = _first_versions(batch).persist()
        try:
            lo, hi = orders.agg(F.min("order_id"), F.max("order_id")).first()
            if lo is None:
                return
            # An order may come again after an edit, possibly with another date, so its
            # id is looked up across all dates; the batch's id range reaches the Parquet
            # scan of the target and skips files and row groups outside it.
            existing = session.table(table).where(F.col("order_id").between(F.lit(lo), F.lit(hi))).select("order_id")
            new = orders.join(existing, "order_id", "left_anti")
            # All rows of a date come together, so that a batch adds few files to each date.
            orders_with_totals(t, new).hint("rebalance", "order_date").write.insertInto(table)
        finally:
            orders.unpersist()

    return write


def ods_orders_stream(
    spark: SparkSession,
    source,
    database: str,
    checkpoint: str,
    feed: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the ods orders target of ``database`` filled from a stream of sales orders.

    ``feed`` is the streaming sales orders (default: the sales_orders files of
    ``source``); order lines are read as a table. Each order id is inserted once with
    its total, whenever it arrives; late orders are loaded like any other.
    """
    t = as_tables(spark, source)
    feed = table_stream(spark, t.folder, "sales_orders") if feed is None else feed
    return _start(feed, _ods_orders_writer(spark, t, database), checkpoint, f"ods_orders_{database}", available_now=available_now)


# ---------------------------------------------------------------------------
# Running order totals from a stream of order lines
# ---------------------------------------------------------------------------


def order_line_totals_stream(
    spark: SparkSession,
    database: str,
    checkpoint: str,
    feed: DataFrame,
    available_now: bool = True,
) -> StreamingQuery:
    """Running order_total and line_count per order id from a stream of order lines.

    A repeated line (same order id and line id) counts once whenever it arrives: the
    de-duplication state is keyed by order id first, so it shares the aggregation's
    partitioning. The update log ``order_line_totals_log`` of ``database`` holds the
    changes; ``order_line_totals_current`` reads the current totals.
    """
    lines = feed.select("order_id", "order_line_id", "quantity", "unit_price").dropDuplicates(["order_id", "order_line_id"])
    totals = lines.groupBy("order_id").agg(
        money(F.sum(line_value("quantity", "unit_price"))).alias("order_total"),
        F.count("order_line_id").alias("line_count"),
    )
    log = f"`{database}`.`{ORDER_TOTALS_LOG}`"
    return _start(totals, _log_writer(spark, log), checkpoint, f"order_totals_{database}", "update", available_now)


def order_line_totals_current(spark: SparkSession, database: str, snapshot: str | None = None) -> DataFrame:
    """The current running totals; ``snapshot`` as in ``latest_rows``."""
    return latest_rows(spark, f"`{database}`.`{ORDER_TOTALS_LOG}`", ["order_id"], snapshot).select(
        "order_id", money("order_total").alias("order_total"), F.col("line_count").cast("bigint").alias("line_count")
    )


# ---------------------------------------------------------------------------
# Delivery days per state from a stream of invoices
# ---------------------------------------------------------------------------


def delivery_days_stream(
    spark: SparkSession,
    source,
    database: str,
    checkpoint: str,
    feed: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-state sum and count of delivery days, kept up to date from streaming invoices.

    Each micro-batch of invoices is joined to the orders, customers and cities tables
    (stream-static joins) and the per-state sums are kept in the state store; the mean
    is taken when the current values are read, so late invoices simply add to the sums.
    An invoice that arrives again is counted once.
    """
    t = as_tables(spark, source)
    feed = table_stream(spark, t.folder, "invoices") if feed is None else feed
    orders = t.sales_orders.select("order_id", "customer_id", "order_date")
    cust = t.customers.select("customer_id", "delivery_city_id")
    cities = t.cities.select(F.col("city_id").alias("delivery_city_id"), "state_province_name")
    # An invoice delivered again (a repeated file, a re-sent row) counts once: its id is
    # kept in the state store, keyed the same way as the order lines' de-duplication.
    days = (
        feed.select("invoice_id", "order_id", "confirmed_delivery_time")
        .dropDuplicates(["invoice_id"])
        .join(orders, "order_id", "inner")
        .join(cust, "customer_id", "inner")
        .join(cities, "delivery_city_id", "inner")
        .select("state_province_name", days_between("order_date", "confirmed_delivery_time").alias("days"))
    )
    sums = days.groupBy("state_province_name").agg(
        F.sum("days").cast("bigint").alias("total"), F.count("days").cast("bigint").alias("n")
    )
    log = f"`{database}`.`{DELIVERY_DAYS_LOG}`"
    return _start(sums, _log_writer(spark, log), checkpoint, f"delivery_days_{database}", "update", available_now)


def delivery_days_current(spark: SparkSession, database: str, snapshot: str | None = None) -> DataFrame:
    """The current per-state delivery days; ``snapshot`` as in ``latest_rows``."""
    current = latest_rows(spark, f"`{database}`.`{DELIVERY_DAYS_LOG}`", ["state_province_name"], snapshot)
    return current.select("state_province_name", int_mean_of(F.col("total"), F.col("n")).alias("average_process_dates"))


# ---------------------------------------------------------------------------
# Delivery days where an invoice can arrive again in a later version
# ---------------------------------------------------------------------------

INVOICE_VERSIONS = "delivery_invoice_versions"
DELIVERY_DELTAS = "delivery_days_deltas"


def _append(session: SparkSession, df: DataFrame, table: str, bucket_keys: list[str] | None = None) -> None:
    if not session.catalog.tableExists(table):
        writer = df.limit(0).write.format("parquet")
        if bucket_keys:
            writer = writer.bucketBy(int(session.conf.get("spark.sql.shuffle.partitions")), *bucket_keys)
        writer.saveAsTable(table)
    df.write.insertInto(table)


def _latest_delivery_writer(t, database: str):
    versions_table = f"`{database}`.`{INVOICE_VERSIONS}`"
    deltas_table = f"`{database}`.`{DELIVERY_DELTAS}`"
    orders = t.sales_orders.select("order_id", "customer_id", "order_date")
    cust = t.customers.select("customer_id", "delivery_city_id")
    cities = t.cities.select(F.col("city_id").alias("delivery_city_id"), "state_province_name")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest = F.max_by(F.struct("order_id", "confirmed_delivery_time", "last_edited_when"), "last_edited_when").alias("v")
        invoices = batch.groupBy("invoice_id").agg(newest).select("invoice_id", "v.*")
        rows = (
            invoices.join(orders, "order_id", "left")
            .join(cust, "customer_id", "left")
            .join(cities, "delivery_city_id", "left")
            .select(
                "invoice_id", "state_province_name",
                days_between("order_date", "confirmed_delivery_time").alias("days"), "last_edited_when",
            )
            .persist()
        )
        try:
            lo, hi = rows.agg(F.min("invoice_id"), F.max("invoice_id")).first()
            if lo is None:
                return
            bid = F.lit(batch_id).cast("bigint")
            if session.catalog.tableExists(versions_table):
                # Versions written by earlier batches only, so a replayed batch sees the
                # same history as its first attempt.
                prior = (
                    session.table(versions_table)
                    .where((F.col("batch_id") < bid) & F.col("invoice_id").between(F.lit(lo), F.lit(hi)))
                    .join(rows.select("invoice_id"), "invoice_id", "left_semi")
                    .groupBy("invoice_id")
                    .agg(F.max_by(F.struct("state_province_name", "days", "last_edited_when"), F.struct("last_edited_when", "batch_id")).alias("p"))
                    .select("invoice_id", F.col("p.state_province_name").alias("p_state"), F.col("p.days").alias("p_days"), F.col("p.last_edited_when").alias("p_edited"))
                )
                joined = rows.join(prior, "invoice_id", "left")
            else:
                joined = rows.select(
                    "*", F.lit(None).cast("string").alias("p_state"), F.lit(None).cast("int").alias("p_days"),
                    F.lit(None).cast("timestamp_ntz").alias("p_edited"),
                )
            newer = joined.where(F.col("p_edited").isNull() | (F.col("last_edited_when") > F.col("p_edited")))
            added = newer.select(
                "state_province_name", F.col("days").cast("bigint").alias("d_total"),
                F.col("days").isNotNull().cast("bigint").alias("d_n"), F.lit(1).cast("bigint").alias("d_rows"),
            )
            removed = newer.where(F.col("p_edited").isNotNull()).select(
                F.col("p_state").alias("state_province_name"), (-F.col("p_days")).cast("bigint").alias("d_total"),
                (-F.col("p_days").isNotNull().cast("bigint")).alias("d_n"), F.lit(-1).cast("bigint").alias("d_rows"),
            )
            deltas = added.unionByName(removed).groupBy("state_province_name").agg(
                F.sum("d_total").alias("d_total"), F.sum("d_n").alias("d_n"), F.sum("d_rows").alias("d_rows")
            ).withColumn("batch_id", bid)
            _append(session, deltas, deltas_table)
            _append(session, newer.select("invoice_id", "state_province_name", "days", "last_edited_when").withColumn("batch_id", bid), versions_table, ["invoice_id"])
        finally:
            rows.unpersist()

    return write


def delivery_days_latest_stream(
    spark: SparkSession,
    source,
    database: str,
    checkpoint: str,
    feed: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-state delivery days where an invoice may arrive again in a later version.

    Only the latest version of an invoice (by ``last_edited_when``) counts: each
    micro-batch compares its invoices with the versions seen before, appends the changed
    versions, and appends per-state deltas (the new contribution minus the replaced
    one). An older version arriving late is ignored. The versions table is bucketed on
    the invoice id and the lookup is limited to the batch's id range, so a batch never
    reads the whole history. Rows written by a replayed batch repeat under the same
    batch id and are counted once by ``delivery_days_latest_current``.
    """
    t = as_tables(spark, source)
    feed = table_stream(spark, t.folder, "invoices") if feed is None else feed
    return _start(feed, _latest_delivery_writer(t, database), checkpoint, f"delivery_days_latest_{database}", available_now=available_now)


def delivery_days_latest_current(spark: SparkSession, database: str) -> DataFrame:
    """Current per-state delivery days from the delta table, each batch's deltas once."""
    table = f"`{database}`.`{DELIVERY_DELTAS}`"
    spark.catalog.refreshTable(table)
    once = spark.table(table).where("state_province_name IS NOT NULL").dropDuplicates(["state_province_name", "batch_id"])
    sums = once.groupBy("state_province_name").agg(
        F.sum("d_total").alias("total"), F.sum("d_n").alias("n"), F.sum("d_rows").alias("rows")
    )
    return sums.where(F.col("rows") > 0).select(
        "state_province_name", int_mean_of(F.col("total"), F.col("n")).alias("average_process_dates")
    )


# ---------------------------------------------------------------------------
# Purchase-order files as they arrive
# ---------------------------------------------------------------------------


def purchase_docs_stream(
    spark: SparkSession,
    source,
    database: str,
    checkpoint: str,
    feed: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest arriving purchase-order files with the batch ingest's rules, once each.

    Every micro-batch runs the batch ingest on the files it brings: files already in
    the database's files table are skipped, so a file arriving twice, or a batch run
    again after a restart, is ingested once.
    """
    t = as_tables(spark, source)
    feed = table_stream(spark, t.folder, "purchase_order_docs") if feed is None else feed

    def write(batch: DataFrame, batch_id: int) -> None:
        purchase_docs.ingest(batch.sparkSession, t, database, docs=batch)

    return _start(feed, write, checkpoint, f"purchase_docs_{database}", available_now=available_now)


# ---------------------------------------------------------------------------
# Runs over a folder of tables: stream everything there, then read the result
# ---------------------------------------------------------------------------


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _fresh(spark: SparkSession, label: str) -> tuple[str, str]:
    from stockyard.plans.loads import new_ods
    from stockyard.session import new_workspace

    return new_ods(spark, label), new_workspace(spark, f"{label}-checkpoint")


def stream_ods_orders_run(spark: SparkSession, source) -> DataFrame:
    """Stream every sales order of ``source`` into a fresh ods orders target; return it."""
    from stockyard.plans.loads import read_orders

    database, checkpoint = _fresh(spark, "stream_orders")
    _run_to_end(ods_orders_stream(spark, source, database, checkpoint))
    spark.catalog.refreshTable(f"`{database}`.`orders`")
    return read_orders(spark, database)


def stream_order_line_totals_run(spark: SparkSession, source) -> DataFrame:
    """Stream every order line of ``source``; return the running totals at the end."""
    t = as_tables(spark, source)
    database, checkpoint = _fresh(spark, "stream_totals")
    _run_to_end(order_line_totals_stream(spark, database, checkpoint, table_stream(spark, t.folder, "order_lines")))
    return order_line_totals_current(spark, database)


def stream_delivery_days_run(spark: SparkSession, source) -> DataFrame:
    """Stream every invoice of ``source``; return the per-state delivery days at the end."""
    database, checkpoint = _fresh(spark, "stream_delivery")
    _run_to_end(delivery_days_stream(spark, source, database, checkpoint))
    return delivery_days_current(spark, database)


def _streamed_purchase_docs(spark: SparkSession, source, name: str) -> DataFrame:
    database, checkpoint = _fresh(spark, "stream_purchase_docs")
    _run_to_end(purchase_docs_stream(spark, source, database, checkpoint))
    table = f"`{database}`.`{purchase_docs.TABLES[name]}`"
    spark.catalog.refreshTable(table)
    return spark.table(table)


def stream_delivery_days_latest_run(spark: SparkSession, source) -> DataFrame:
    """Stream every invoice of ``source`` (latest versions counting); return per-state days."""
    database, checkpoint = _fresh(spark, "stream_delivery_latest")
    _run_to_end(delivery_days_latest_stream(spark, source, database, checkpoint))
    return delivery_days_latest_current(spark, database)


def stream_purchase_docs_run(spark: SparkSession, source) -> DataFrame:
    """Stream every purchase-order file of ``source``; return the accepted records."""
    return _streamed_purchase_docs(spark, source, "records").select(*purchase_docs.ACCEPTED_COLUMNS)


def stream_purchase_docs_rejects_run(spark: SparkSession, source) -> DataFrame:
    """Stream every purchase-order file of ``source``; return the quarantine."""
    return _streamed_purchase_docs(spark, source, "rejects").select("doc_id", "record_index", "reason")


# Reference results of the streams once their whole feed has arrived, in DuckDB SQL.

STREAM_ODS_ORDERS_SQL = """
WITH l AS (SELECT DISTINCT order_id, order_line_id, quantity, unit_price FROM order_lines),
tot AS (SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS order_total FROM l GROUP BY order_id)
SELECT o.order_id, o.order_date, tot.order_total, o.customer_id
FROM sales_orders o LEFT JOIN tot ON tot.order_id = o.order_id
"""

STREAM_ORDER_LINE_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT order_id, order_line_id, quantity, unit_price FROM order_lines)
SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS order_total, count(*)::BIGINT AS line_count
FROM l GROUP BY order_id
"""

