"""Analyses for running the business: what sold goods cost, whether customers stay, and what to buy next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions import line_value, money
from stockyard.operators import running_total
from stockyard.plans.common import as_date, current_items, distinct_lines, distinct_po_lines, order_line_totals
from stockyard.session import shared_dir
from stockyard.sources import as_tables

#: Units of an item that are matched together. Receipts and picked lines are cut at its multiples.
_STRETCH = 1000


def _stretches(rows: DataFrame) -> DataFrame:
    """Cut each row's units, ``end - units`` to ``end``, into the stretches that they touch."""
    start = F.col("end") - F.col("units")
    cut = rows.withColumn("stretch", F.explode(F.sequence(F.floor(start / _STRETCH), F.floor((F.col("end") - 1) / _STRETCH))))
    return cut.withColumn("from", F.greatest(start, F.col("stretch") * _STRETCH)).withColumn("to", F.least("end", (F.col("stretch") + 1) * _STRETCH))


def stock_cost_fifo(spark: SparkSession, source) -> DataFrame:
    """What the goods on every picked order line cost, first in, first out, and the margin they made.

    An item's units are numbered as they are received and as they are picked, and equal
    numbers belong together. Numbers are cut into short stretches, so that a best seller's
    lines meet only the few receipts around them. Costs are added up in whole cents per
    pack and divided once, so rounding is exact. The margin is null while some unit has no
    known cost or the line no price.
    """
    t = as_tables(spark, source)
    packs = current_items(t).select("stock_item_id", "quantity_per_outer").dropDuplicates(["stock_item_id"])
    received = distinct_po_lines(t.purchase_order_lines).where("last_receipt_date IS NOT NULL AND received_outers > 0").join(packs, "stock_item_id")
    received = received.withColumn("units", F.col("received_outers").cast("bigint") * F.col("quantity_per_outer")).where("units > 0")
    received = running_total(received, ["stock_item_id"], F.trunc("last_receipt_date", "month"), ["last_receipt_date", "purchase_order_line_id"], "units", "end")
    receipts = _stretches(received.select("stock_item_id", "units", "end", (F.col("expected_unit_price_per_outer") * 100).cast("bigint").alias("pack_cents")))

    picked = distinct_lines(t.order_lines).where("picking_completed_when IS NOT NULL AND picked_quantity > 0")
    picked = picked.select("order_line_id", "stock_item_id", "picked_quantity", "unit_price", "picking_completed_when", F.col("picked_quantity").cast("bigint").alias("units"))
    picked = running_total(picked, ["stock_item_id"], F.to_date("picking_completed_when"), ["picking_completed_when", "order_line_id"], "units", "end")
    a, b = _stretches(picked).alias("a"), receipts.alias("b")
    meets = (F.col("a.stock_item_id") == F.col("b.stock_item_id")) & (F.col("a.stretch") == F.col("b.stretch")) & (F.col("a.from") < F.col("b.to")) & (F.col("b.from") < F.col("a.to"))
    shared = F.when(F.col("b.stretch").isNotNull(), F.least("a.to", "b.to") - F.greatest("a.from", "b.from"))
    line = ["order_line_id", "stock_item_id", "picked_quantity", "unit_price"]
    costed = a.join(b.where("pack_cents IS NOT NULL"), meets, "left").groupBy(*[F.col(f"a.{c}").alias(c) for c in line]).agg(
        F.coalesce(F.sum(shared), F.lit(0)).alias("costed_units"), F.coalesce(F.sum(shared * F.col("b.pack_cents")), F.lit(0)).alias("pack_cents")
    )
    cents = F.expr("cast(sign(pack_cents) AS bigint) * ((2 * abs(pack_cents) + quantity_per_outer) div (2 * quantity_per_outer))")  # halves away from zero
    costed = costed.join(packs, "stock_item_id", "left").withColumn("cost", money(F.coalesce(cents, F.lit(0)).cast("decimal(20,0)") / 100))
    margin = F.when(F.col("costed_units") == F.col("picked_quantity"), line_value("picked_quantity") - F.col("cost"))
    return costed.select("order_line_id", "stock_item_id", "picked_quantity", "costed_units", "cost", money(margin).alias("margin"))


def customer_retention(spark: SparkSession, source) -> DataFrame:
    """How many customers still order, and for how much, in each month after that of their first order.

    Every cohort has a row for each month up to the latest one with an order, also where
    nobody of it ordered.
    """
    t = as_tables(spark, source)
    orders = t.sales_orders.select("order_id", "customer_id", F.trunc("order_date", "month").alias("month"))
    valued = orders.join(order_line_totals(t.order_lines), "order_id", "left")
    active = valued.groupBy("customer_id", "month").agg(F.sum("order_total").alias("order_total"))
    cohorts = orders.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = lambda month: F.months_between(month, F.col("cohort_month")).cast("int").alias("months_since")
    kept = active.join(cohorts, "customer_id").groupBy("cohort_month", since(F.col("month"))).agg(F.count("*").alias("active_customers"), F.sum("order_total").alias("order_total"))
    last = F.lit(orders.agg(F.max("month")).first()[0]).cast("date")
    grid = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    grid = grid.select("cohort_month", F.explode(F.sequence(F.lit(0), since(last))).alias("months_since"), "cohort_size")
    return grid.join(kept, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        money(F.coalesce("order_total", F.lit(0))).alias("order_total"),
    )


CUSTOMER_RETENTION_SQL = """
WITH value AS (SELECT order_id, sum(quantity * unit_price) AS total FROM (SELECT DISTINCT order_id, order_line_id, quantity, unit_price FROM order_lines) GROUP BY order_id),
first AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM sales_orders GROUP BY customer_id),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month),
latest AS (SELECT date_trunc('month', max(order_date))::DATE AS month FROM sales_orders),
grid AS (SELECT cohort_month, cohort_size, unnest(range(datediff('month', cohort_month, month) + 1))::INTEGER AS months_since FROM size, latest),
busy AS (SELECT f.cohort_month, datediff('month', f.cohort_month, o.order_date) AS months_since, count(DISTINCT o.customer_id) AS active, sum(v.total) AS total
         FROM sales_orders o JOIN first f USING (customer_id) LEFT JOIN value v USING (order_id) GROUP BY ALL)
SELECT g.cohort_month, g.months_since, g.cohort_size::BIGINT AS cohort_size, coalesce(b.active, 0)::BIGINT AS active_customers, coalesce(b.total, 0)::DECIMAL(18,2) AS order_total
FROM grid g LEFT JOIN busy b USING (cohort_month, months_since)
"""


def demand_forecast(spark: SparkSession, source, first_month="2017-03-01", months: int = 3, history: int = 12) -> DataFrame:
    """The units of every item that customers are expected to order in each of ``months`` months.

    An item sells too irregularly from month to month to carry its last month forward. Its
    mean over the last ``history`` months is used, raised or lowered by how all demand in
    the last quarter compares with that mean. Orders from ``first_month`` on are not read.
    """
    shared_dir(spark)
    t, start = as_tables(spark, source), as_date(first_month).replace(day=1)
    back = lambda n: dt.date((start.year * 12 + start.month - 1 - n) // 12, (start.month - 1 - n) % 12 + 1, 1)
    orders = t.sales_orders.where(F.col("order_date") < F.lit(start)).select("order_id", "order_date")
    sold = distinct_lines(t.order_lines.select("order_id", "order_line_id", "stock_item_id", "quantity")).join(orders, "order_id")
    recent = lambda n: F.coalesce(F.sum(F.when(F.col("order_date") >= F.lit(back(n)), F.col("quantity"))), F.lit(0))
    items = sold.groupBy("stock_item_id").agg(recent(history).alias("recent"), recent(3).alias("quarter"), F.min("order_date").alias("since")).checkpoint()
    total, quarter, since = items.agg(F.sum("recent"), F.sum("quarter"), F.min("since")).first()
    known = 1 if since is None else max(1, min(history, (start.year - since.year) * 12 + start.month - since.month))
    level = (quarter / min(3, known)) / (total / known) if total and quarter and total > 0 and quarter > 0 else 1.0
    ahead = F.explode(F.sequence(F.lit(start), F.lit(back(1 - months)), F.expr("INTERVAL 1 MONTH"))).alias("month")
    return items.select("stock_item_id", ahead, F.greatest(F.lit(0.0), F.col("recent") / F.lit(float(known)) * F.lit(float(level))).alias("forecast"))
