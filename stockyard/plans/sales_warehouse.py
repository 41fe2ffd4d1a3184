"""Sales side of the warehouse: the order fact with its dimensions, stock movements, baskets.

The order fact has one row per sales order line. Customers, cities and salespeople are
dimensions with one row each; the item key is that of the item version valid on the order
date. Keys are hashes of the natural keys, so they are the same on every run. Facts are
appended only if they are not yet loaded, so a load can be repeated after a stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.functions import line_value, money
from stockyard.operators import hash_key
from stockyard.plans.common import current_items, distinct_lines, distinct_po_lines
from stockyard.plans.loads import new_ods
from stockyard.plans.warehouse import DIM_ITEM, append_new, build_stock_item_dimension, table_name, update_dimension
from stockyard.sources import Tables, as_tables

DIM_CUSTOMER = "dim_customer"
DIM_CITY = "dim_city"
DIM_SALESPERSON = "dim_salesperson"
FACT = "fact_order"


def _latest(rows: DataFrame, id_column: str, key: str, columns: list[str]) -> DataFrame:
    """One row per id, the latest by ``valid_from``, with its surrogate key."""
    latest = rows.groupBy(id_column).agg(F.max(F.struct("valid_from", *columns)).alias("row"))
    return latest.where(F.col(id_column).isNotNull()).select(hash_key(F.lit(key), id_column).alias(key), id_column, "row.*")


def customer_dimension(t: Tables) -> DataFrame:
    return _latest(t.customers, "customer_id", "customer_key", ["customer_name", "customer_category", "buying_group", "delivery_city_id"])


def city_dimension(t: Tables) -> DataFrame:
    return _latest(t.cities, "city_id", "city_key", ["city_name", "state_province_name", "country_name"])


def salesperson_dimension(t: Tables) -> DataFrame:
    """Everybody who can be named on an order; ``is_salesperson`` is today's role."""
    return _latest(t.people, "person_id", "salesperson_key", ["full_name", "is_salesperson"])


def build_sales_dimensions(spark: SparkSession, source, database: str) -> None:
    """Bring the three dimensions up to date; a row that the source no longer holds stays."""
    t = as_tables(spark, source)
    for name, dimension, key, natural in [
        (DIM_CUSTOMER, customer_dimension(t), "customer_key", "customer_id"),
        (DIM_CITY, city_dimension(t), "city_key", "city_id"),
        (DIM_SALESPERSON, salesperson_dimension(t), "salesperson_key", "person_id"),
    ]:
        update_dimension(spark, dimension, database, name, key, [natural], {})


def _version_at(day: Column) -> Column:
    """The latest of an item's ``versions`` that is valid at the start of ``day``."""
    at = day.cast("timestamp_ntz")
    return F.array_max(F.filter("versions", lambda v: (v["valid_from"] <= at) & (at < v["valid_to"])))


def order_fact(t: Tables, customers: DataFrame, cities: DataFrame, salespeople: DataFrame, items: DataFrame) -> DataFrame:
    """One row per sales order line whose order exists.

    The order headers get their keys first, as there are fewer of them than lines. All
    versions of an item come as one row, so the join can neither drop nor double a line.
    """
    headers = (
        t.sales_orders.select("order_id", "order_date", "customer_id", "salesperson_person_id")
        .join(customers.select("customer_id", "customer_key", F.col("delivery_city_id").alias("city_id")), "customer_id", "left")
        .join(cities.select("city_id", "city_key"), "city_id", "left")
        .join(salespeople.select(F.col("person_id").alias("salesperson_person_id"), "salesperson_key"), "salesperson_person_id", "left")
    )
    versions = items.groupBy("stock_item_id").agg(F.collect_list(F.struct("valid_from", "valid_to", "stock_item_key")).alias("versions"))
    lines = distinct_lines(
        t.order_lines.select("order_id", "order_line_id", "stock_item_id", "quantity", "picked_quantity", "unit_price", "tax_rate")
    )
    day, net = F.col("order_date"), money(line_value())
    tax = F.round(net * F.col("tax_rate").cast("decimal(12,3)") * F.lit("0.01").cast("decimal(2,2)"), 2)
    priced = lines.join(headers, "order_id").join(versions, "stock_item_id", "left").withColumns(
        {"version": _version_at(day), "total_excluding_tax": net, "tax_amount": money(tax)}
    )
    return priced.select(
        "order_line_id",
        "order_id",
        (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int").alias("date_key"),
        "customer_id",
        "city_id",
        "salesperson_person_id",
        "stock_item_id",
        F.col("version.valid_from").alias("item_valid_from"),
        "customer_key",
        "city_key",
        "salesperson_key",
        "version.stock_item_key",
        "quantity",
        "picked_quantity",
        "unit_price",
        "total_excluding_tax",
        "tax_amount",
        money(F.col("total_excluding_tax") + F.col("tax_amount")).alias("total_including_tax"),
    )


def run_sales_warehouse(spark: SparkSession, source, database: str) -> None:
    """Build the dimensions, then append the order lines that are not yet in the fact."""
    build_stock_item_dimension(spark, source, database)
    build_sales_dimensions(spark, source, database)
    dimensions = [spark.table(table_name(database, d)) for d in (DIM_CUSTOMER, DIM_CITY, DIM_SALESPERSON, DIM_ITEM)]
    fact = order_fact(as_tables(spark, source), *dimensions)
    append_new(spark, fact, table_name(database, FACT), ["order_line_id"], bucketed=True)


def order_star_run(spark: SparkSession, source) -> DataFrame:
    """The order fact after a load into a new warehouse."""
    database = new_ods(spark, "sales_dw")
    run_sales_warehouse(spark, source, database)
    return spark.table(table_name(database, FACT))


def stock_movements(spark: SparkSession, source) -> DataFrame:
    """Units received and picked per item and day, with the running balance of the item.

    Both sides are summed per item and day before anything is joined, so the window over
    an item sees at most one row per calendar day.
    """
    t = as_tables(spark, source)
    received = distinct_po_lines(
        t.purchase_order_lines.where("last_receipt_date IS NOT NULL AND received_outers <> 0")
        .select("purchase_order_id", "purchase_order_line_id", "stock_item_id", "received_outers", "last_receipt_date")
    )
    picked = distinct_lines(
        t.order_lines.where("picking_completed_when IS NOT NULL AND picked_quantity <> 0")
        .select("order_id", "order_line_id", "stock_item_id", "picked_quantity", F.to_date("picking_completed_when").alias("date"))
    )
    none = F.lit(0).cast("bigint")
    moves = received.groupBy("stock_item_id", F.col("last_receipt_date").alias("date")).agg(F.sum("received_outers").alias("outers"), none.alias("units_out"))
    moves = moves.unionByName(picked.groupBy("stock_item_id", "date").agg(none.alias("outers"), F.sum("picked_quantity").alias("units_out")))
    moves = moves.groupBy("stock_item_id", "date").agg(F.sum("outers").alias("outers"), F.sum("units_out").alias("units_out"))
    items = current_items(t).groupBy("stock_item_id").agg(F.max("quantity_per_outer").alias("per_outer"))
    units_in = F.col("outers") * F.coalesce("per_outer", F.lit(0))
    days = moves.join(items, "stock_item_id").select("stock_item_id", "date", units_in.alias("units_in"), "units_out")
    so_far = Window.partitionBy("stock_item_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum(F.col("units_in") - F.col("units_out")).over(so_far))


def items_ordered_together(spark: SparkSession, source, min_orders: int = 2) -> DataFrame:
    """Pairs of items that share at least ``min_orders`` orders, more than chance would give.

    Items in fewer orders than that cannot be in such a pair and are left out before
    items are paired. ``lift`` is the number of shared orders over the number expected if
    items were ordered independently; only pairs above 1 are returned.
    """
    lines = as_tables(spark, source).order_lines
    baskets = lines.where("order_id IS NOT NULL").select("order_id", "stock_item_id").distinct()
    orders = lines.where("order_id IS NOT NULL AND stock_item_id IS NOT NULL").agg(F.count_distinct("order_id").alias("orders"))
    items = baskets.where("stock_item_id IS NOT NULL").groupBy("stock_item_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
    frequent = baskets.join(items.select("stock_item_id"), "stock_item_id", "left_semi")
    a = frequent.select("order_id", F.col("stock_item_id").alias("item_a"))
    b = frequent.select("order_id", F.col("stock_item_id").alias("item_b"))
    together = a.join(b, "order_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together"))
    pairs = (
        together.where(F.col("orders_together") >= min_orders)
        .join(items.toDF("item_a", "orders_a"), "item_a")
        .join(items.toDF("item_b", "orders_b"), "item_b")
        .withColumn("orders", F.lit(orders.first()["orders"]))
    )
    exact = lambda x, y: F.col(x).cast("decimal(19,0)") * F.col(y).cast("decimal(19,0)")
    shared, expected = exact("orders_together", "orders"), exact("orders_a", "orders_b")
    return pairs.where(shared > expected).select(
        "item_a", "item_b", "orders_together", "orders_a", "orders_b", (shared.cast("double") / expected.cast("double")).alias("lift")
    )


ORDER_FACT_NO_KEY_SQL = """
WITH l AS (SELECT DISTINCT ON (order_line_id) * FROM order_lines),
priced AS (
  SELECT l.*, o.order_date, o.customer_id, o.salesperson_person_id, (l.quantity * l.unit_price)::DECIMAL(18,2) AS net,
         (SELECT max(c.delivery_city_id) FROM customers c WHERE c.customer_id = o.customer_id) AS city_id,
         (SELECT max(i.valid_from) FROM stock_items i WHERE i.stock_item_id = l.stock_item_id
            AND i.valid_from <= o.order_date AND o.order_date < i.valid_to) AS item_valid_from
  FROM l JOIN sales_orders o ON o.order_id = l.order_id)
SELECT order_line_id, order_id, strftime(order_date, '%Y%m%d')::INTEGER AS date_key, customer_id, city_id, salesperson_person_id,
       stock_item_id, item_valid_from, quantity, picked_quantity, unit_price, net AS total_excluding_tax,
       round(net::DECIMAL(20,2) * tax_rate::DECIMAL(9,3) * 0.01, 2)::DECIMAL(18,2) AS tax_amount,
       (net + round(net::DECIMAL(20,2) * tax_rate::DECIMAL(9,3) * 0.01, 2))::DECIMAL(18,2) AS total_including_tax
FROM priced
"""

STOCK_MOVEMENTS_SQL = """
WITH cur AS (SELECT DISTINCT stock_item_id, quantity_per_outer FROM stock_items WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59.999999'),
moves AS (
  SELECT p.stock_item_id, p.last_receipt_date AS date, p.received_outers * cur.quantity_per_outer AS units_in, 0 AS units_out
  FROM (SELECT DISTINCT * FROM purchase_order_lines) p JOIN cur USING (stock_item_id)
  WHERE p.last_receipt_date IS NOT NULL AND p.received_outers <> 0
  UNION ALL
  SELECT l.stock_item_id, l.picking_completed_when::DATE, 0, l.picked_quantity
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN cur USING (stock_item_id)
  WHERE l.picking_completed_when IS NOT NULL AND l.picked_quantity <> 0),
days AS (SELECT stock_item_id, date, sum(units_in)::BIGINT AS units_in, sum(units_out)::BIGINT AS units_out FROM moves GROUP BY ALL)
SELECT *, (sum(units_in - units_out) OVER (PARTITION BY stock_item_id ORDER BY date))::BIGINT AS balance FROM days
"""

ITEMS_ORDERED_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, stock_item_id AS item FROM order_lines WHERE order_id IS NOT NULL AND stock_item_id IS NOT NULL),
n AS (SELECT item, count(*) AS orders FROM b GROUP BY item),
pairs AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS orders_together
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.item < y.item GROUP BY ALL HAVING count(*) >= 2)
SELECT item_a, item_b, orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM b)::DOUBLE / (na.orders * nb.orders) AS lift
FROM pairs JOIN n na ON na.item = item_a JOIN n nb ON nb.item = item_b
WHERE orders_together * (SELECT count(DISTINCT order_id) FROM b) > na.orders * nb.orders
"""
