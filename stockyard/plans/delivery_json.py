"""Confirmed deliveries as JSON documents: each invoice nested with its order lines.

The ODS table ``confirmed_delivery_json`` holds ``(id, date, value)``: the invoice id,
the calendar date of its confirmed delivery and one JSON object with every invoice
column (nulls omitted) plus a ``lines`` array of the order's lines sorted by line id.

The per-date procedure of the legacy system is kept as ``load_delivery_day``; loading
all the dates on which a customer had a delivery is *one* job over the set of dates
(a semi-join), not one job per date. Lines are gathered per order, which is bounded by
the size of an order, and only for the orders of the selected invoices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions import moment
from stockyard.plans.common import as_date, distinct_lines
from stockyard.sources import Tables, as_tables

TABLE = "confirmed_delivery_json"
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}


def delivery_documents(t: Tables, invoices: DataFrame) -> DataFrame:
    """``(id, date, value)`` for the given invoices (which must have a delivery time)."""
    lines = t.order_lines
    wanted = invoices.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    per_order = (
        distinct_lines(lines.join(wanted, "order_id", "left_semi"))
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in lines.columns]))).alias("lines"))
    )
    # array_sort orders the structs by their first field, order_line_id.
    first = lines.columns[0]
    if first != "order_line_id":
        per_order = per_order.withColumn(
            "lines", F.array_sort("lines", lambda a, b: F.when(a["order_line_id"] < b["order_line_id"], -1).when(a["order_line_id"] > b["order_line_id"], 1).otherwise(0))
        )
    inv_cols = invoices.columns
    joined = invoices.join(per_order, "order_id", "left")
    doc = F.struct(
        *[F.col(c) for c in inv_cols],
        F.coalesce(F.col("lines"), F.array().cast(per_order.schema["lines"].dataType)).alias("lines"),
    )
    return joined.select(
        F.col("invoice_id").alias("id"),
        F.col("confirmed_delivery_time").cast("date").alias("date"),
        F.to_json(doc, JSON_OPTIONS).alias("value"),
    )


def ensure_table(spark: SparkSession, database: str) -> str:
    table = f"`{database}`.`{TABLE}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (id BIGINT, date DATE, value STRING) USING parquet")
    return table


def _insert_new(spark: SparkSession, docs: DataFrame, table: str) -> None:
    existing = spark.table(table).select("id")
    docs.join(existing, "id", "left_anti").select("id", "date", "value").write.insertInto(table)


def _delivered_on(invoices: DataFrame, days: DataFrame) -> DataFrame:
    keyed = invoices.where(F.col("confirmed_delivery_time").isNotNull()).withColumn(
        "_day", F.col("confirmed_delivery_time").cast("date")
    )
    return keyed.join(days.select(F.col("day").alias("_day")), "_day", "left_semi").drop("_day")


def load_delivery_day(spark: SparkSession, source, database: str, day) -> None:
    """Insert the documents of invoices delivered on ``day``, skipping ids already present."""
    t = as_tables(spark, source)
    d = as_date(day)
    start = moment(dt.datetime(d.year, d.month, d.day))
    end = moment(dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1))
    inv = t.invoices.where((F.col("confirmed_delivery_time") >= start) & (F.col("confirmed_delivery_time") < end))
    _insert_new(spark, delivery_documents(t, inv), ensure_table(spark, database))


def load_customer_delivery_days(spark: SparkSession, source, database: str, customer_id: int = 1) -> None:
    """Run the per-date load for every date on which ``customer_id`` had a delivery, in one job."""
    t = as_tables(spark, source)
    days = (
        t.invoices.where((F.col("customer_id") == customer_id) & F.col("confirmed_delivery_time").isNotNull())
        .select(F.col("confirmed_delivery_time").cast("date").alias("day"))
        .distinct()
    )
    inv = _delivered_on(t.invoices, days)
    _insert_new(spark, delivery_documents(t, inv), ensure_table(spark, database))


def delivery_json_day_run(spark: SparkSession, source, day="2016-03-01") -> DataFrame:
    """Load one day into a fresh ODS table and return it."""
    from stockyard.plans.loads import new_ods

    db = new_ods(spark, "delivery_day")
    load_delivery_day(spark, source, db, day)
    return spark.table(f"`{db}`.`{TABLE}`")


def customer_delivery_json_run(spark: SparkSession, source, customer_id: int = 1) -> DataFrame:
    """Fill a fresh ODS table for every delivery date of ``customer_id`` and return it."""
    from stockyard.plans.loads import new_ods

    db = new_ods(spark, "delivery_json")
    load_customer_delivery_days(spark, source, db, customer_id)
    return spark.table(f"`{db}`.`{TABLE}`")


# Reference: the (id, date) pairs of the table after the customer run.
CUSTOMER_DELIVERY_KEYS_SQL = """
WITH days AS (SELECT DISTINCT CAST(confirmed_delivery_time AS DATE) AS d FROM invoices
              WHERE customer_id = 1 AND confirmed_delivery_time IS NOT NULL)
SELECT invoice_id AS id, CAST(confirmed_delivery_time AS DATE) AS date FROM invoices
WHERE CAST(confirmed_delivery_time AS DATE) IN (SELECT d FROM days)
"""
