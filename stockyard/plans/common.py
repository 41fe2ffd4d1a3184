"""Derived inputs shared by many jobs.

Order lines and purchase-order lines can hold exact repeated rows (the same line id
twice). Every job counts a line once, so the de-duplication key always *starts with the
order id*: the repeats share it, and when a shuffled join to the order headers has
already hash-partitioned the lines on the order id, Spark removes repeats without a
shuffle of its own. Otherwise the de-duplication is an aggregation that combines
repeats map-side before its shuffle, so even a line copied very many times is sent
once per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import is_current, json_doc, json_string, line_value, money
from stockyard.sources import Tables


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Sales order lines with repeated rows counted once."""
    return lines.dropDuplicates(["order_id", "order_line_id"])


def distinct_po_lines(lines: DataFrame) -> DataFrame:
    """Purchase order lines with repeated rows counted once."""
    return lines.dropDuplicates(["purchase_order_id", "purchase_order_line_id"])


def current_items(t: Tables) -> DataFrame:
    """The current version of every stock item."""
    return t.stock_items.where(is_current("valid_to"))


def item_groups(t: Tables) -> DataFrame:
    """Distinct (stock_item_id, stock_group_id) memberships."""
    return t.stock_item_groups.select("stock_item_id", "stock_group_id").distinct()


def lines_of(orders: DataFrame, lines: DataFrame, key: str = "order_id") -> DataFrame:
    """The lines whose ``key`` lies between the smallest and the largest one of ``orders``.

    The two ids are read first. As a range filter they reach the Parquet scan of the lines,
    where row groups outside it are skipped: orders are numbered over time, so a year's
    report leaves out the lines of other years before it shuffles any.
    """
    lo, hi = orders.agg(F.min(key), F.max(key)).first()
    return lines.where(F.lit(False)) if lo is None else lines.where(F.col(key).between(F.lit(lo), F.lit(hi)))


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per order_id of the lines: order_total (decimal(18,2)) and line_count.

    Both steps combine map-side before they shuffle: the de-duplication keeps one row
    per (order_id, order_line_id) in each task first, so a line copied many times
    crosses the network once per task, and the totals are partial sums per order. An
    order holding a large share of the lines therefore never reaches one task as raw
    rows. order_total is null when no line has both a quantity and a price.
    """
    deduped = distinct_lines(lines.select("order_id", "order_line_id", "quantity", "unit_price"))
    return deduped.groupBy("order_id").agg(
        money(F.sum(line_value("quantity", "unit_price"))).alias("order_total"),
        F.count("order_line_id").alias("line_count"),
    )


def country_of_manufacture(custom_fields: str = "custom_fields"):
    """The CountryOfManufacture custom field when it is a JSON string, else null."""
    return json_string(json_doc(custom_fields), "$.CountryOfManufacture")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
