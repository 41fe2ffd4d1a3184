"""Order totals: the value of an order without tax, as a table and per order.

The legacy system computes an order's total with a scalar function called once per
invoice or order. On Spark the same value is one aggregation of the order lines by
order id, joined where it is needed; Catalyst never has to run anything per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions import line_value, money
from stockyard.plans.common import distinct_lines, order_line_totals
from stockyard.sources import as_tables


def order_totals(spark: SparkSession, source) -> DataFrame:
    """Every sales order with its total (decimal(18,2), null without priced lines) and line count."""
    t = as_tables(spark, source)
    totals = order_line_totals(t.order_lines)
    return (
        t.sales_orders.select("order_id")
        .join(totals, "order_id", "left")
        .select("order_id", "order_total", F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"))
    )


ORDER_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT order_id, order_line_id, quantity, unit_price FROM order_lines)
SELECT o.order_id, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(18,2)) AS order_total,
       count(l.order_line_id)::BIGINT AS line_count
FROM sales_orders o LEFT JOIN l ON l.order_id = o.order_id
GROUP BY o.order_id
"""


def order_total_for_order(spark: SparkSession, source, order_id: int = 1) -> DataFrame:
    """The total of one order: always exactly one row, null total when nothing is priced."""
    t = as_tables(spark, source)
    lines = distinct_lines(
        t.order_lines.where(F.col("order_id") == F.lit(order_id).cast("bigint")).select(
            "order_id", "order_line_id", "quantity", "unit_price"
        )
    )
    return lines.agg(money(F.sum(line_value())).alias("order_total")).select(
        F.lit(order_id).cast("bigint").alias("order_id"), "order_total"
    )


ORDER_TOTAL_FOR_ORDER_SQL = """
SELECT 1::BIGINT AS order_id, CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS order_total
FROM (SELECT DISTINCT order_id, order_line_id, quantity, unit_price FROM order_lines WHERE order_id = 1)
"""


def invoice_totals(spark: SparkSession, source) -> DataFrame:
    """Every invoice, all its columns, plus the total of its order (no invoice dropped)."""
    t = as_tables(spark, source)
    totals = order_line_totals(t.order_lines).select("order_id", "order_total")
    inv = t.invoices
    # Invoices without an order have nothing to look up and would all meet in one task.
    with_order = inv.where("order_id IS NOT NULL").join(totals, "order_id", "left").select(*inv.columns, "order_total")
    return with_order.unionByName(inv.where("order_id IS NULL").withColumn("order_total", F.lit(None).cast("decimal(18,2)")))


INVOICE_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT order_id, order_line_id, quantity, unit_price FROM order_lines),
tot AS (SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS order_total FROM l GROUP BY order_id)
SELECT i.*, tot.order_total FROM invoices i LEFT JOIN tot ON tot.order_id = i.order_id
"""


ORDER_TOTAL_BODY = """
SELECT CAST(sum(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,2))) AS DECIMAL(18,2))
FROM (SELECT DISTINCT order_id, order_line_id, quantity, unit_price FROM {lines} WHERE order_id = id)
"""


def register_sql_functions(spark: SparkSession, source, lines_view: str = "order_lines") -> list[str]:
    """Register the order total for SQL users: ``order_total(order_id)`` and ``order_total_table``.

    ``order_total`` is a scalar function and ``order_total_table`` a table function for
    ``LATERAL`` calls; both read the temporary view ``lines_view`` over the order lines of
    ``source``. Spark inlines their body, so ``SELECT order_total(order_id) FROM invoices``
    runs as one aggregation of the lines by order id and a left join, not once per row.
    Returns the names registered.
    """
    t = as_tables(spark, source)
    t.order_lines.createOrReplaceTempView(lines_view)
    body = ORDER_TOTAL_BODY.format(lines=lines_view)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION order_total(id BIGINT) RETURNS DECIMAL(18,2) RETURN {body}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION order_total_table(id BIGINT) RETURNS TABLE(order_total DECIMAL(18,2)) RETURN {body}"
    )
    return ["order_total", "order_total_table"]
