"""Purchasing warehouse: ODS staging, dimensions and the purchase fact.

The load runs in three steps, each insert-only and safe to re-run after a stop:

1. **Staging** copies each distinct purchase order line with its order header into the
   ODS, stamped with the load time (``ingested_at``) and a surrogate ``staging_key``.
2. **Dimensions**: a type-2 stock item dimension over every item version, a
   country-of-manufacture dimension built on top of the current items, and a calendar
   dimension spanning the purchase order dates.
3. **Fact**: one row per staged line, with the date key and the surrogate keys of the
   item's current version and of its country, appended only for lines not yet loaded.

The staging table and the fact are bucketed on the purchase order line id, so the
"not loaded yet" anti-join of each load reads them already partitioned on that key.

Surrogate keys are 64-bit hashes of the natural key (``stockyard.operators.keys``): the
same on every run, computed on the executors without a global sequence, and checked for
uniqueness before a table is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions import is_current, moment
from stockyard.operators import assert_unique, hash_key, publish_snapshot
from stockyard.plans.common import country_of_manufacture, distinct_po_lines
from stockyard.sources import Tables, as_tables

STAGING = "purchase_staging"
DIM_ITEM = "dim_stock_item"
DIM_COUNTRY = "dim_country_of_manufacture"
DIM_DATE = "dim_date"
FACT = "fact_purchase"
UNKNOWN_COUNTRY = "Unknown"

ORDER_HEADER = ["supplier_id", "order_date", "expected_delivery_date", "supplier_reference"]


def table_name(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def append_new(spark: SparkSession, df: DataFrame, table: str, keys: list[str], bucketed: bool = False) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet in ``table`` (created if absent).

    With ``bucketed`` the table is created bucketed and sorted on ``keys``, with as many
    buckets as the session's shuffle partitions. The key lookup of every later load then
    reads the table already hash-partitioned on the key: only the new batch is
    shuffled, never the whole (growing) table.
    """
    if not spark.catalog.tableExists(table):
        writer = df.limit(0).write.format("parquet")
        if bucketed:
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            writer = writer.bucketBy(buckets, *keys).sortBy(*keys)
        writer.saveAsTable(table)
    existing = spark.table(table).select(*keys)
    df.join(existing, keys, "left_anti").select(*df.columns).write.insertInto(table)


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------


def staged_lines(t: Tables, ingested_at: dt.datetime) -> DataFrame:
    """Distinct purchase order lines with their header, load time and staging key."""
    lines = distinct_po_lines(t.purchase_order_lines)
    header = t.purchase_orders.select("purchase_order_id", *ORDER_HEADER)
    return lines.join(header, "purchase_order_id", "inner").select(
        *lines.columns,
        *ORDER_HEADER,
        moment(ingested_at).alias("ingested_at"),
        hash_key("purchase_order_line_id").alias("staging_key"),
    )


def stage_purchases(spark: SparkSession, source, database: str, ingested_at: dt.datetime | None = None) -> None:
    """Append to the ODS staging table the lines not yet staged."""
    t = as_tables(spark, source)
    batch = staged_lines(t, ingested_at or dt.datetime.now())
    append_new(spark, batch, table_name(database, STAGING), ["purchase_order_line_id"], bucketed=True)


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------


def stock_item_dimension(t: Tables) -> DataFrame:
    """Every stock item version with its surrogate key and country of manufacture."""
    versions = t.stock_items.dropDuplicates(["stock_item_id", "valid_from"])
    return versions.select(
        hash_key("stock_item_id", "valid_from").alias("stock_item_key"),
        "stock_item_id",
        "stock_item_name",
        "unit_price",
        "quantity_per_outer",
        country_of_manufacture().alias("country_of_manufacture"),
        "valid_from",
        "valid_to",
        is_current("valid_to").alias("is_current"),
    )


def update_dimension(spark: SparkSession, fresh: DataFrame, database: str, name: str, key: str, natural: list[str], left: dict[str, Column]) -> None:
    """Publish a version of the dimension ``name`` with the rows in ``fresh`` and its other rows.

    The other rows get the columns in ``left`` anew. Each version is a table of its own and
    ``name`` a view on the last one, so a stop in the middle loses no row and running queries
    go on undisturbed. A version whose ``key`` is not unique is never shown.
    """
    table = table_name(database, name)
    if spark.catalog.tableExists(table):
        others = spark.table(table).join(fresh.select(key), key, "left_anti").withColumns(left)
        fresh = fresh.unionByName(others.select(*fresh.columns))
    publish_snapshot(fresh, database, name, lambda rows: assert_unique(rows, key, natural))


def build_stock_item_dimension(spark: SparkSession, source, database: str) -> None:
    """Bring the item dimension up to date: new versions are added, closed ones get their end.

    Keys never change. A version that the source no longer holds stays, as a past one.
    """
    dim = stock_item_dimension(as_tables(spark, source))
    update_dimension(spark, dim, database, DIM_ITEM, "stock_item_key", ["stock_item_id", "valid_from"], {"is_current": F.lit(False)})


def country_key(country) -> Column:
    return hash_key(F.lit("country"), country)


def country_dimension(t: Tables) -> DataFrame:
    """One row per country of the current items, plus 'Unknown' for items without one."""
    current = t.stock_items.where(is_current("valid_to")).select(
        F.coalesce(country_of_manufacture(), F.lit(UNKNOWN_COUNTRY)).alias("country_of_manufacture")
    )
    counts = current.groupBy("country_of_manufacture").agg(F.count(F.lit(1)).alias("item_count"))
    return counts.select(country_key(F.col("country_of_manufacture")).alias("country_key"), "country_of_manufacture", "item_count")


def build_country_dimension(spark: SparkSession, source, database: str) -> None:
    """Write the country dimension; keys are hashes of the name, so they never change.

    Item counts are recomputed on every run (the table is small: one row per country). A
    country that no current item has any more stays with a count of 0, as facts may name it.
    """
    dim = country_dimension(as_tables(spark, source))
    update_dimension(spark, dim, database, DIM_COUNTRY, "country_key", ["country_of_manufacture"], {"item_count": F.lit(0).cast("bigint")})


def date_dimension(t: Tables) -> DataFrame:
    """Every calendar day from the first to the last purchase order date."""
    bounds = t.purchase_orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    d = F.col("date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("iso_week"),
        (F.weekday(d) + 1).alias("day_of_week"),
    )


def build_date_dimension(spark: SparkSession, source, database: str) -> None:
    append_new(spark, date_dimension(as_tables(spark, source)), table_name(database, DIM_DATE), ["date_key"])


# ---------------------------------------------------------------------------
# Fact
# ---------------------------------------------------------------------------

FACT_COLUMNS = [
    "purchase_order_line_id", "purchase_order_id", "date_key", "supplier_id", "stock_item_key", "country_key",
    "ordered_outers", "received_outers", "ordered_units", "expected_unit_price_per_outer", "is_order_line_finalized",
]


def purchase_fact(staged: DataFrame, item_dim: DataFrame) -> DataFrame:
    """Fact rows from staged lines and the current rows of the item dimension."""
    current = item_dim.where("is_current").select(
        "stock_item_id",
        "stock_item_key",
        F.coalesce("country_of_manufacture", F.lit(UNKNOWN_COUNTRY)).alias("_country"),
        "quantity_per_outer",
    )
    d = F.col("order_date")
    return staged.join(current, "stock_item_id", "left").select(
        "purchase_order_line_id",
        "purchase_order_id",
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        "supplier_id",
        "stock_item_key",
        F.when(F.col("stock_item_key").isNotNull(), country_key(F.col("_country"))).alias("country_key"),
        "ordered_outers",
        "received_outers",
        (F.col("ordered_outers").cast("bigint") * F.col("quantity_per_outer")).alias("ordered_units"),
        "expected_unit_price_per_outer",
        "is_order_line_finalized",
    )


def load_purchase_fact(spark: SparkSession, database: str) -> None:
    """Append fact rows for staged lines not yet in the fact."""
    staged = spark.table(table_name(database, STAGING))
    item_dim = spark.table(table_name(database, DIM_ITEM))
    append_new(spark, purchase_fact(staged, item_dim), table_name(database, FACT), ["purchase_order_line_id"], bucketed=True)


def run_purchase_warehouse(spark: SparkSession, source, database: str) -> None:
    """The whole load: staging, the three dimensions, then the fact."""
    stage_purchases(spark, source, database)
    build_stock_item_dimension(spark, source, database)
    build_country_dimension(spark, source, database)
    build_date_dimension(spark, source, database)
    load_purchase_fact(spark, database)


# ---------------------------------------------------------------------------
# Runs into a fresh warehouse database
# ---------------------------------------------------------------------------


def _fresh(spark: SparkSession, label: str) -> str:
    from stockyard.plans.loads import new_ods

    return new_ods(spark, label)


def purchase_star_run(spark: SparkSession, source) -> DataFrame:
    db = _fresh(spark, "dw")
    run_purchase_warehouse(spark, source, db)
    return spark.table(table_name(db, FACT)).select(*FACT_COLUMNS)


def staging_run(spark: SparkSession, source) -> DataFrame:
    db = _fresh(spark, "staging")
    stage_purchases(spark, source, db)
    return spark.table(table_name(db, STAGING))


def stock_item_dimension_run(spark: SparkSession, source) -> DataFrame:
    db = _fresh(spark, "dim_item")
    build_stock_item_dimension(spark, source, db)
    return spark.table(table_name(db, DIM_ITEM))


def country_dimension_run(spark: SparkSession, source) -> DataFrame:
    db = _fresh(spark, "dim_country")
    build_country_dimension(spark, source, db)
    return spark.table(table_name(db, DIM_COUNTRY))


def date_dimension_run(spark: SparkSession, source) -> DataFrame:
    db = _fresh(spark, "dim_date")
    build_date_dimension(spark, source, db)
    return spark.table(table_name(db, DIM_DATE))


DATE_DIMENSION_SQL = """
WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM purchase_orders),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT (year(date) * 10000 + month(date) * 100 + day(date))::INTEGER AS date_key, date,
       year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month,
       day(date)::INTEGER AS day_of_month, weekofyear(date)::INTEGER AS iso_week, isodow(date)::INTEGER AS day_of_week
FROM d
"""

_JSON_COUNTRY = (
    "CASE WHEN json_type((CASE WHEN json_valid(custom_fields) THEN custom_fields END), '$.CountryOfManufacture') = 'VARCHAR' "
    "THEN json_extract_string(custom_fields, '$.CountryOfManufacture') END"
)

# The dimensions and the fact without their surrogate key values, which are open.
COUNTRY_DIMENSION_NO_KEY_SQL = f"""
SELECT coalesce({_JSON_COUNTRY}, 'Unknown') AS country_of_manufacture, count(*)::BIGINT AS item_count
FROM stock_items WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999999' GROUP BY 1
"""

STOCK_ITEM_DIMENSION_NO_KEY_SQL = f"""
SELECT DISTINCT ON (stock_item_id, valid_from) stock_item_id, stock_item_name, unit_price, quantity_per_outer,
       {_JSON_COUNTRY} AS country_of_manufacture, valid_from, valid_to,
       valid_to = TIMESTAMP '9999-12-31 23:59:59.999999' AS is_current
FROM stock_items
"""

PURCHASE_FACT_NO_KEY_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_order_lines),
cur AS (SELECT * FROM stock_items WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999999')
SELECT l.purchase_order_line_id, l.purchase_order_id,
       (year(p.order_date) * 10000 + month(p.order_date) * 100 + day(p.order_date))::INTEGER AS date_key,
       p.supplier_id, cur.stock_item_id IS NOT NULL AS has_item,
       l.ordered_outers, l.received_outers, (l.ordered_outers * cur.quantity_per_outer)::BIGINT AS ordered_units,
       l.expected_unit_price_per_outer, l.is_order_line_finalized
FROM l JOIN purchase_orders p ON p.purchase_order_id = l.purchase_order_id
LEFT JOIN cur ON cur.stock_item_id = l.stock_item_id
"""

STAGING_NO_KEY_SQL = """
SELECT l.*, p.supplier_id, p.order_date, p.expected_delivery_date, p.supplier_reference
FROM (SELECT DISTINCT * FROM purchase_order_lines) l JOIN purchase_orders p ON p.purchase_order_id = l.purchase_order_id
"""
