"""Orphan counts before a warehouse load: rows that point to a row which does not exist."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.sources import Tables, as_tables

#: For each referenced table, its key and the columns that point to it.
REFERENCES = {
    ("people", "person_id"): [
        "customers.primary_contact_person_id", "customers.alternate_contact_person_id", "sales_orders.salesperson_person_id",
        "sales_orders.picked_by_person_id", "sales_orders.contact_person_id", "invoices.contact_person_id",
        "invoices.salesperson_person_id", "purchase_orders.contact_person_id",
    ],
    ("customers", "customer_id"): ["customers.bill_to_customer_id", "sales_orders.customer_id", "invoices.customer_id", "invoices.bill_to_customer_id"],
    ("cities", "city_id"): ["customers.delivery_city_id", "customers.postal_city_id"],
    ("sales_orders", "order_id"): ["sales_orders.backorder_order_id", "order_lines.order_id", "invoices.order_id"],
    ("stock_items", "stock_item_id"): ["order_lines.stock_item_id", "purchase_order_lines.stock_item_id", "stock_item_groups.stock_item_id"],
    ("stock_groups", "stock_group_id"): ["stock_item_groups.stock_group_id"],
    ("purchase_orders", "purchase_order_id"): ["purchase_order_lines.purchase_order_id"],
}

#: Tables that can hold a row more than once, and the key by which it then counts once.
ROW_KEYS = {"order_lines": ["order_id", "order_line_id"], "purchase_order_lines": ["purchase_order_id", "purchase_order_line_id"]}


def _values(t: Tables, reference: str) -> DataFrame:
    """How many rows of the referring table hold each value, repeated rows counted once."""
    table, column = reference.split(".")
    rows = t[table]
    if table in ROW_KEYS:
        rows = rows.select(*{*ROW_KEYS[table], column}).dropDuplicates(ROW_KEYS[table])
    return rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")).select(F.lit(reference).alias("reference"), "value", "n")


def source_reference_report(spark: SparkSession, source) -> DataFrame:
    """One row per reference: its rows, those without a value, and those that point nowhere.

    Rows are first counted per value, so the joins see each value once and a value that a
    large share of the rows holds is no burden.
    """
    t = as_tables(spark, source)
    parts = []
    for (target, key), references in REFERENCES.items():
        values = reduce(DataFrame.unionByName, [_values(t, r) for r in references])
        known = t[target].select(F.col(key).alias("value"), F.lit(True).alias("known")).distinct()
        parts.append(values.join(known, "value", "left"))
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
    counted = reduce(DataFrame.unionByName, parts).groupBy("reference").agg(
        total("n").alias("row_count"),
        total(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        total(F.when(orphan, F.col("n"))).alias("orphan_count"),
        F.count_if(orphan).alias("orphan_values"),
    )
    names = spark.createDataFrame([(r,) for rs in REFERENCES.values() for r in rs], "reference string")
    return names.join(counted, "reference", "left").na.fill(0)
