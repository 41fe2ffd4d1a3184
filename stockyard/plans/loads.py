"""Loads into the operational data store (ODS): orders by day and the stock item copy.

Targets are catalog tables stored as Parquet in a database whose folder lies in the
cluster's shared storage. ``ods orders`` is partitioned by ``order_date``, so every
date-driven step touches only its own partitions:

* the "already loaded?" guard is a partition-pruned lookup;
* retention drops whole expired partitions (``ALTER TABLE ... DROP PARTITION``);
* repairing a day replaces that one partition.

Parquet has no transactions, so order loads write, check and publish: the batch is written
into a folder of its own, the written files are checked, and then the catalog is told that
they are the partitions of their dates. The rows that were checked are the rows that
readers get, and a stop at any point leaves the target as it was. Loads are insert-only on
their key, so running one again adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions import is_current
from stockyard.operators.validate import Rule, check_rules, count_violations, max_length, not_null
from stockyard.plans.common import as_date, lines_of, order_line_totals
from stockyard.functions import json_doc, json_string
from stockyard.session import new_workspace, shared_dir
from stockyard.sources import Tables, as_tables

ORDERS_TABLE = "orders"
STOCK_ITEMS_TABLE = "stock_items"
ORDERS_COLUMNS = ["order_id", "order_date", "order_total", "customer_id"]


class DateExists(RuntimeError):
    """The date is already present in the target; nothing was changed."""

    def __init__(self, days):
        super().__init__("Date Exists")
        self.days = days


# ---------------------------------------------------------------------------
# Database and tables
# ---------------------------------------------------------------------------


def create_ods(spark: SparkSession, database: str, location: str) -> str:
    """Create the ODS database at ``location`` (shared storage) if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


def new_ods(spark: SparkSession, label: str) -> str:
    """A fresh ODS database for one run, in a new folder under the shared folder."""
    name = f"ods_{label}_{uuid.uuid4().hex[:10]}"
    return create_ods(spark, name, new_workspace(spark, label) + "/ods.db")


def ensure_orders_table(spark: SparkSession, database: str) -> str:
    table = f"`{database}`.`{ORDERS_TABLE}`"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} (
              order_id BIGINT, order_total DECIMAL(18,2), customer_id BIGINT, order_date DATE)
            USING parquet PARTITIONED BY (order_date)"""
    )
    return table


def read_orders(spark: SparkSession, database: str) -> DataFrame:
    """The ods orders target in the column order order_id, order_date, order_total, customer_id."""
    return spark.table(f"`{database}`.`{ORDERS_TABLE}`").select(*ORDERS_COLUMNS)


# ---------------------------------------------------------------------------
# Order batches
# ---------------------------------------------------------------------------


def orders_with_totals(t: Tables, orders: DataFrame) -> DataFrame:
    """The given sales orders with their totals, in the target's write order.

    Only the lines of these orders are aggregated, and only lines in the batch's id range
    are read.
    """
    lines = lines_of(orders, t.order_lines).join(orders.select("order_id"), "order_id", "left_semi")
    totals = order_line_totals(lines).select("order_id", "order_total")
    return orders.select("order_id", "customer_id", "order_date").join(totals, "order_id", "left").select(
        "order_id", "order_total", "customer_id", "order_date"
    )


def _selected(t: Tables, days: Column) -> DataFrame:
    """The orders of a batch, read from the source once: later steps use the saved copy."""
    shared_dir(t.spark)
    return t.sales_orders.where(days).select("order_id", "customer_id", "order_date").checkpoint()


def _stage(batch: DataFrame) -> str:
    """Write a batch into a new folder, one folder per date, and check the rows that were written.

    A date's rows come as one file unless they are many. Returns the folder; nothing in it
    belongs to a table yet.
    """
    path = new_workspace(batch.sparkSession, "orders-batch")
    batch.hint("rebalance", "order_date").write.partitionBy("order_date").parquet(path)
    check_rules(batch.sparkSession.read.schema(batch.schema).parquet(path), [not_null("order_id")], key=["order_id"])
    return path


def _partitions(spark: SparkSession, table: str) -> set[str]:
    """The dates that have a partition, as text."""
    found = [re.fullmatch(r"order_date=(\d{4}-\d{2}-\d{2})", row[0]) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return {m.group(1) for m in found if m}


def _attach(spark: SparkSession, table: str, path: str) -> None:
    """Make the staged dates in ``path`` the target's partitions of these dates.

    The catalog is told where the files are; none are moved or rewritten. Readers see a date
    either without the staged rows or with all of them. New dates come in one statement.
    """
    staged = spark.read.schema("order_date date").parquet(path).select("order_date").distinct().collect()
    days, present = sorted(row[0].isoformat() for row in staged), _partitions(spark, table)
    where = {day: f"PARTITION (order_date='{day}')" for day in days}
    new = " ".join(f"{where[day]} LOCATION '{path}/order_date={day}'" for day in days if day not in present)
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {new}")
    for day in days:
        if day in present:
            spark.sql(f"ALTER TABLE {table} {where[day]} SET LOCATION '{path}/order_date={day}'")
    spark.catalog.refreshTable(table)


def _loaded_days(spark: SparkSession, database: str, days: Iterable[dt.date]) -> list[dt.date]:
    days = sorted(set(days))
    if not days:
        return []
    found = (
        read_orders(spark, database)
        .where(F.col("order_date").isin(days))
        .select("order_date")
        .distinct()
        .collect()
    )
    return sorted(r[0] for r in found)


def backfill_orders(spark: SparkSession, source, database: str, days: Iterable) -> int:
    """Load every listed day in one all-or-nothing step; refuse if any day is loaded.

    The rows are written and checked before the target knows of them, so a load that stops
    at any point leaves no day half loaded, and can simply be run again. Raises ``DateExists`` ('Date Exists') without changing the target when a listed day
    already has rows. Returns the number of days requested.
    """
    t = as_tables(spark, source)
    wanted = sorted({as_date(d) for d in days})
    table = ensure_orders_table(spark, database)
    present = _loaded_days(spark, database, wanted)
    if present:
        raise DateExists(present)
    _attach(spark, table, _stage(orders_with_totals(t, _selected(t, F.col("order_date").isin(wanted)))))
    return len(wanted)


def load_orders_day(spark: SparkSession, source, database: str, day) -> None:
    """Load one day's orders with totals; raise ``DateExists`` if the day is already loaded."""
    backfill_orders(spark, source, database, [day])


def purge_orders_before(spark: SparkSession, database: str, cutoff) -> list[dt.date]:
    """Retention: drop the partitions dated before ``cutoff``; rows without a date stay.

    Returns the dropped dates. Re-running drops nothing more.
    """
    table = ensure_orders_table(spark, database)
    expired = sorted(day for day in _partitions(spark, table) if day < as_date(cutoff).isoformat())
    if expired:
        specs = ", ".join(f"PARTITION (order_date='{d}')" for d in expired)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    return [dt.date.fromisoformat(d) for d in expired]


def repair_orders_day(spark: SparkSession, source, database: str, day) -> None:
    """Replace exactly the rows of ``day`` by the complete set for that day.

    Other dates are untouched, and running it twice gives the same target.
    """
    t, d = as_tables(spark, source), as_date(day)
    table = ensure_orders_table(spark, database)
    orders = _selected(t, F.col("order_date") == F.lit(d))
    if orders.isEmpty():
        # Nothing belongs on that day: drop whatever a broken load left there.
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (order_date='{d.isoformat()}')")
        return
    _attach(spark, table, _stage(orders_with_totals(t, orders)))


def roll_orders_window(spark: SparkSession, source, database: str, day="2013-01-03", days: int = 7) -> None:
    """Purge rows dated before ``day``, then add absent orders dated day+1 .. day+days.

    The new contents of every date that gains orders are staged and checked before anything
    changes. Orders already in the target are kept as they are (insert-only), so the job
    can be re-run after a stop.
    """
    t, d = as_tables(spark, source), as_date(day)
    table = ensure_orders_table(spark, database)
    window = (F.col("order_date") > F.lit(d)) & (F.col("order_date") <= F.lit(d + dt.timedelta(days=days)))
    orders = _selected(t, window)
    existing = spark.table(table)
    absent = orders.join(lines_of(orders, existing).select("order_id"), "order_id", "left_anti").checkpoint()
    if absent.isEmpty():
        purge_orders_before(spark, database, d)
        return
    gaining = [row[0] for row in absent.select("order_date").distinct().collect()]
    columns = ["order_id", "order_total", "customer_id", "order_date"]
    path = _stage(orders_with_totals(t, absent).unionByName(existing.where(F.col("order_date").isin(gaining)).select(*columns)))
    purge_orders_before(spark, database, d)
    _attach(spark, table, path)


# ---------------------------------------------------------------------------
# Entry runs: each starts from a fresh ODS in the shared folder
# ---------------------------------------------------------------------------

ENTRY_DAYS = [dt.date(2013, 1, d) for d in range(1, 6)]


def load_orders_entry_run(spark: SparkSession, source, database: str | None = None) -> DataFrame:
    """Create the target and load 2013-01-01 .. 2013-01-05, one call per day; return the target."""
    db = database or new_ods(spark, "orders")
    for day in ENTRY_DAYS:
        load_orders_day(spark, source, db, day)
    return read_orders(spark, db)


def backfill_entry_run(spark: SparkSession, source, days: Iterable | None = None) -> DataFrame:
    """Load every day of January 2013 into an empty target in one run; return the target."""
    db = new_ods(spark, "backfill")
    backfill_orders(spark, source, db, days or [dt.date(2013, 1, d) for d in range(1, 32)])
    return read_orders(spark, db)


def purge_entry_run(spark: SparkSession, source, cutoff="2013-01-03") -> DataFrame:
    """After the five-day entry load, drop rows dated before ``cutoff``; return the target."""
    db = new_ods(spark, "purge")
    load_orders_entry_run(spark, source, db)
    purge_orders_before(spark, db, cutoff)
    return read_orders(spark, db)


def roll_window_entry_run(spark: SparkSession, source, day="2013-01-03", days: int = 7) -> DataFrame:
    """After the five-day entry load, run the rolling window for ``day``; return the target."""
    db = new_ods(spark, "roll")
    load_orders_entry_run(spark, source, db)
    roll_orders_window(spark, source, db, day, days)
    return read_orders(spark, db)


# ---------------------------------------------------------------------------
# Stock items
# ---------------------------------------------------------------------------

STOCK_ITEM_COLUMNS = [
    "stock_item_id", "stock_item_name", "supplier_id", "color_id", "unit_package_id", "outer_package_id",
    "brand", "size", "lead_time_days", "quantity_per_outer", "is_chiller_stock", "barcode", "tax_rate",
    "unit_price", "recommended_retail_price", "typical_weight_per_unit", "marketing_comments",
    "internal_comments",
]
NOT_NULL_COLUMNS = [
    "stock_item_name", "supplier_id", "unit_package_id", "outer_package_id", "lead_time_days",
    "quantity_per_outer", "is_chiller_stock", "tax_rate", "unit_price", "typical_weight_per_unit",
]
# Maximum lengths (characters) of the target's text columns.
MAX_LENGTHS = {
    "stock_item_name": 100, "brand": 50, "barcode": 50, "size": 20,
    "country_of_manufacture": 20, "range": 20, "shelflife": 20,
}


def stock_item_rules() -> list[Rule]:
    """The ODS stock item rules: ten not-null columns and seven length limits."""
    return [not_null(c) for c in NOT_NULL_COLUMNS] + [max_length(c, n) for c, n in MAX_LENGTHS.items()]


def stock_items_for_ods(items: DataFrame) -> DataFrame:
    """Stock item rows in the target's shape: 18 stored columns plus three custom fields."""
    doc = json_doc("custom_fields")
    return items.select(
        *STOCK_ITEM_COLUMNS,
        json_string(doc, "$.CountryOfManufacture").alias("country_of_manufacture"),
        json_string(doc, "$.Range").alias("range"),
        json_string(doc, "$.ShelfLife").alias("shelflife"),
    )


def ensure_stock_items_table(spark: SparkSession, database: str) -> str:
    table = f"`{database}`.`{STOCK_ITEMS_TABLE}`"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} (
              stock_item_id BIGINT, stock_item_name STRING, supplier_id BIGINT, color_id BIGINT,
              unit_package_id BIGINT, outer_package_id BIGINT, brand STRING, size STRING,
              lead_time_days INT, quantity_per_outer INT, is_chiller_stock BOOLEAN, barcode STRING,
              tax_rate DECIMAL(18,3), unit_price DECIMAL(18,2), recommended_retail_price DECIMAL(18,2),
              typical_weight_per_unit DECIMAL(18,3), marketing_comments STRING, internal_comments STRING,
              country_of_manufacture STRING, range STRING, shelflife STRING)
            USING parquet"""
    )
    return table


def migrate_stock_items(spark: SparkSession, source, database: str) -> int:
    """Insert current stock items whose id is absent from the ODS copy; never update.

    The new rows are validated (unique id, not-null and length rules) before anything is
    written; a violation raises ``ConstraintViolation`` and leaves the target unchanged.
    Returns the number of rows inserted.
    """
    t = as_tables(spark, source)
    table = ensure_stock_items_table(spark, database)
    existing = spark.table(table).select("stock_item_id")
    new_rows = stock_items_for_ods(t.stock_items.where(is_current("valid_to"))).join(
        existing, "stock_item_id", "left_anti"
    )
    new_rows = new_rows.persist()
    try:
        check_rules(new_rows, stock_item_rules(), key=["stock_item_id"])
        n = new_rows.count()
        if n:
            new_rows.write.insertInto(table)
        return n
    finally:
        new_rows.unpersist()


def migrate_stock_items_entry_run(spark: SparkSession, source) -> DataFrame:
    """Migrate into a fresh ODS and return the target."""
    db = new_ods(spark, "items")
    migrate_stock_items(spark, source, db)
    return spark.table(f"`{db}`.`{STOCK_ITEMS_TABLE}`")


def stock_items_constraint_report(spark: SparkSession, source) -> DataFrame:
    """Violations of the ODS stock item rules, per rule, in current items and all versions.

    Nothing is loaded. Both sets are counted by the same rule list the migration checks.
    """
    t = as_tables(spark, source)
    rows = t.stock_items.select(*STOCK_ITEM_COLUMNS, "custom_fields", is_current("valid_to").alias("_current"))
    shaped = rows.select(
        *STOCK_ITEM_COLUMNS,
        json_string(json_doc("custom_fields"), "$.CountryOfManufacture").alias("country_of_manufacture"),
        json_string(json_doc("custom_fields"), "$.Range").alias("range"),
        json_string(json_doc("custom_fields"), "$.ShelfLife").alias("shelflife"),
        "_current",
    )
    current = count_violations(shaped.where("_current"), stock_item_rules(), key=["stock_item_id"])
    every = count_violations(shaped, stock_item_rules(), key=["stock_item_id"])
    return current.withColumnRenamed("violations", "current_violations").join(
        every.withColumnRenamed("violations", "all_violations"), "rule", "inner"
    ).select("rule", "current_violations", "all_violations")


def _rule_sql(rule: str, cond: str) -> str:
    return (
        f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE cur AND {cond})::BIGINT AS current_violations, "
        f"count(*) FILTER (WHERE {cond})::BIGINT AS all_violations FROM s"
    )


def _json_str_sql(key: str) -> str:
    d = "(CASE WHEN json_valid(custom_fields) THEN custom_fields END)"
    return f"CASE WHEN json_type({d}, '$.{key}') = 'VARCHAR' THEN json_extract_string({d}, '$.{key}') END"


STOCK_ITEMS_CONSTRAINT_REPORT_SQL = (
    "WITH s AS (SELECT *, valid_to = TIMESTAMP '9999-12-31 23:59:59.999999' AS cur, "
    f"{_json_str_sql('CountryOfManufacture')} AS country_of_manufacture, "
    f"{_json_str_sql('Range')} AS range, {_json_str_sql('ShelfLife')} AS shelflife FROM stock_items)\n"
    "SELECT 'duplicate_key' AS rule,"
    " (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM s WHERE cur GROUP BY stock_item_id HAVING count(*) > 1))::BIGINT AS current_violations,"
    " (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM s GROUP BY stock_item_id HAVING count(*) > 1))::BIGINT AS all_violations\n"
    + "\n".join(
        "UNION ALL " + _rule_sql(f"null:{c}", f"{c} IS NULL") for c in NOT_NULL_COLUMNS
    )
    + "\n"
    + "\n".join(
        "UNION ALL " + _rule_sql(f"length:{c}", f"length({c}) > {n}") for c, n in MAX_LENGTHS.items()
    )
)


def _orders_between_sql(first: str, last: str) -> str:
    return f"""
WITH l AS (SELECT DISTINCT order_id, order_line_id, quantity, unit_price FROM order_lines),
tot AS (SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS order_total FROM l GROUP BY order_id)
SELECT o.order_id, o.order_date, tot.order_total, o.customer_id
FROM sales_orders o LEFT JOIN tot ON tot.order_id = o.order_id
WHERE o.order_date BETWEEN DATE '{first}' AND DATE '{last}'
"""


# The target after each entry run, as reference queries.
LOAD_ORDERS_ENTRY_RUN_SQL = _orders_between_sql("2013-01-01", "2013-01-05")
BACKFILL_ENTRY_RUN_SQL = _orders_between_sql("2013-01-01", "2013-01-31")
PURGE_ENTRY_RUN_SQL = _orders_between_sql("2013-01-03", "2013-01-05")
ROLL_WINDOW_ENTRY_RUN_SQL = _orders_between_sql("2013-01-03", "2013-01-10")

MIGRATE_STOCK_ITEMS_ENTRY_RUN_SQL = (
    "SELECT " + ", ".join(STOCK_ITEM_COLUMNS) + ", "
    + _json_str_sql("CountryOfManufacture") + " AS country_of_manufacture, "
    + _json_str_sql("Range") + " AS range, "
    + _json_str_sql("ShelfLife") + " AS shelflife "
    + "FROM stock_items WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999999'"
)
