"""Units sold per stock group and year: long form, cross-tabs, and their JSON/XML exports.

Order lines are summed per (item, year) first; only that reduced table meets the
item-to-group bridge, so a best-selling item is collapsed map-side before any join and
an item in several groups is repeated once per group, not once per order line. The
cross-tabs list their column values, so each is planned as a single aggregation.

The exports turn the small year-by-group pivot (one row per year) into one JSON or XML
text and save it. Only that final pivot, bounded by the number of years, is gathered
into a single value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions import in_years
from stockyard.operators import dense_pivot, publish_snapshot, sparse_pivot, top_ranks
from stockyard.plans.common import current_items, distinct_lines, item_groups, lines_of
from stockyard.plans.loads import new_ods
from stockyard.session import new_workspace
from stockyard.sources import Tables, as_tables

FIRST_YEAR, LAST_YEAR = 2013, 2017
# The group ids that get their own column in the year-by-group cross-tab.
PIVOT_GROUP_IDS = list(range(1, 11))

CURRENT = "valid_to = TIMESTAMP '9999-12-31 23:59:59.999999'"


def units_by_item_year(t: Tables, first: int | None = None, last: int | None = None) -> DataFrame:
    """Units sold per (stock_item_id, order_year), over orders in [first, last] if given."""
    orders, lines = t.sales_orders, t.order_lines
    if first is not None:
        orders = orders.where(in_years("order_date", first, last))
        lines = lines_of(orders, lines)
    orders = orders.select("order_id", F.year("order_date").cast("int").alias("order_year"))
    lines = lines.select("order_id", "order_line_id", "stock_item_id", "quantity")
    return (
        distinct_lines(lines)
        .join(orders, "order_id", "inner")
        .groupBy("stock_item_id", "order_year")
        .agg(F.sum("quantity").alias("quantity"))
    )


def units_by_group_year(t: Tables, first: int | None = None, last: int | None = None, current_only: bool = False) -> DataFrame:
    per_item = units_by_item_year(t, first, last)
    if current_only:
        per_item = per_item.join(current_items(t).select("stock_item_id"), "stock_item_id", "left_semi")
    return (
        per_item.join(item_groups(t), "stock_item_id", "inner")
        .groupBy("stock_group_id", "order_year")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )


def group_year_quantities(spark: SparkSession, source) -> DataFrame:
    """Units sold per stock group and order year, long form, all years."""
    t = as_tables(spark, source)
    groups = t.stock_groups.select("stock_group_id", "stock_group_name")
    return units_by_group_year(t).join(groups, "stock_group_id", "left").select(
        "stock_group_id", "stock_group_name", "order_year", "quantity"
    )


GROUP_YEAR_QUANTITIES_SQL = """
WITH l AS (SELECT DISTINCT ol.order_id, ol.order_line_id, ol.stock_item_id, ol.quantity,
                  year(o.order_date)::INTEGER AS order_year
           FROM order_lines ol JOIN sales_orders o ON o.order_id = ol.order_id),
g AS (SELECT DISTINCT stock_item_id, stock_group_id FROM stock_item_groups)
SELECT g.stock_group_id, sg.stock_group_name, l.order_year, sum(l.quantity)::BIGINT AS quantity
FROM l JOIN g ON g.stock_item_id = l.stock_item_id
LEFT JOIN stock_groups sg ON sg.stock_group_id = g.stock_group_id
GROUP BY 1, 2, 3
"""


def group_by_year(spark: SparkSession, source) -> DataFrame:
    """Units sold per stock group (rows) by year 2013-2017 (columns); every group, 0 when empty."""
    t = as_tables(spark, source)
    groups = t.stock_groups.select("stock_group_id", "stock_group_name")
    long_df = units_by_group_year(t, FIRST_YEAR, LAST_YEAR, current_only=True).join(groups, "stock_group_id", "inner")
    years = list(range(FIRST_YEAR, LAST_YEAR + 1))
    out = dense_pivot(long_df, groups, "stock_group_name", "order_year", years, F.sum("quantity"), fill=0)
    return out.select("stock_group_name", *[F.col(f"`{y}`").cast("bigint").alias(str(y)) for y in years])


GROUP_BY_YEAR_SQL = f"""
WITH l AS (SELECT DISTINCT ol.order_id, ol.order_line_id, ol.stock_item_id, ol.quantity,
                  year(o.order_date)::INTEGER AS order_year
           FROM order_lines ol JOIN sales_orders o ON o.order_id = ol.order_id
           WHERE year(o.order_date) BETWEEN 2013 AND 2017
             AND ol.stock_item_id IN (SELECT stock_item_id FROM stock_items WHERE {CURRENT})),
g AS (SELECT DISTINCT stock_item_id, stock_group_id FROM stock_item_groups),
q AS (SELECT sg.stock_group_name, l.order_year, sum(l.quantity) AS q
      FROM l JOIN g ON g.stock_item_id = l.stock_item_id JOIN stock_groups sg ON sg.stock_group_id = g.stock_group_id
      GROUP BY 1, 2),
n AS (SELECT DISTINCT stock_group_name FROM stock_groups)
SELECT n.stock_group_name,
       coalesce(sum(q.q) FILTER (WHERE q.order_year = 2013), 0)::BIGINT AS "2013",
       coalesce(sum(q.q) FILTER (WHERE q.order_year = 2014), 0)::BIGINT AS "2014",
       coalesce(sum(q.q) FILTER (WHERE q.order_year = 2015), 0)::BIGINT AS "2015",
       coalesce(sum(q.q) FILTER (WHERE q.order_year = 2016), 0)::BIGINT AS "2016",
       coalesce(sum(q.q) FILTER (WHERE q.order_year = 2017), 0)::BIGINT AS "2017"
FROM n LEFT JOIN q ON q.stock_group_name = n.stock_group_name
GROUP BY n.stock_group_name
"""


def year_by_group(spark: SparkSession, source) -> DataFrame:
    """As written: units per order year (rows) and group id 1-10 (columns group1..group10),
    null in empty cells, years without any grouped sale left out; sorted by year."""
    t = as_tables(spark, source)
    long_df = units_by_group_year(t, FIRST_YEAR, LAST_YEAR)
    out = sparse_pivot(
        long_df, ["order_year"], "stock_group_id", PIVOT_GROUP_IDS, F.sum("quantity"),
        names=[f"group{g}" for g in PIVOT_GROUP_IDS],
    )
    return out.select(
        F.col("order_year").cast("int").alias("order_year"),
        *[F.col(f"group{g}").cast("bigint").alias(f"group{g}") for g in PIVOT_GROUP_IDS],
    ).orderBy("order_year")


YEAR_BY_GROUP_SQL = """
WITH l AS (SELECT DISTINCT ol.order_id, ol.order_line_id, ol.stock_item_id, ol.quantity,
                  year(o.order_date)::INTEGER AS order_year
           FROM order_lines ol JOIN sales_orders o ON o.order_id = ol.order_id
           WHERE year(o.order_date) BETWEEN 2013 AND 2017),
g AS (SELECT DISTINCT stock_item_id, stock_group_id FROM stock_item_groups),
q AS (SELECT g.stock_group_id, l.order_year, sum(l.quantity) AS q
      FROM l JOIN g ON g.stock_item_id = l.stock_item_id GROUP BY 1, 2)
SELECT order_year,
""" + ",\n".join(
    f"  sum(q) FILTER (WHERE stock_group_id = {g})::BIGINT AS group{g}" for g in PIVOT_GROUP_IDS
) + """
FROM q GROUP BY order_year ORDER BY order_year
"""


def _pivot_group_names(t: Tables) -> list[tuple[int, str]]:
    """(id, name) of the pivot's groups, in id order; a catalogue read of at most ten rows."""
    rows = (
        t.stock_groups.where(F.col("stock_group_id").isin(PIVOT_GROUP_IDS))
        .select("stock_group_id", "stock_group_name")
        .orderBy("stock_group_id")
        .collect()
    )
    return [(int(r[0]), r[1]) for r in rows]


def year_by_group_named(spark: SparkSession, source) -> DataFrame:
    """Units per order year by stock group 1-10, one column per group named after the group."""
    t = as_tables(spark, source)
    named = _pivot_group_names(t)
    long_df = units_by_group_year(t, FIRST_YEAR, LAST_YEAR)
    ids = [g for g, _ in named]
    out = sparse_pivot(long_df, ["order_year"], "stock_group_id", ids, F.sum("quantity"))
    return out.select(
        F.col("order_year").cast("int").alias("order_year"),
        *[F.col(f"`{g}`").cast("bigint").alias(name) for g, name in named],
    ).orderBy("order_year")


def bestsellers(t: Tables, ranks: int = 3) -> DataFrame:
    """The items of each stock group and order year with the ``ranks`` largest quantities, ties included.

    An item counts in each of its groups. Items and groups without a row of their own keep
    their place, with a null name.
    """
    per_group = units_by_item_year(t).join(item_groups(t), "stock_item_id").withColumn("quantity", F.col("quantity").cast("bigint"))
    ranked = top_ranks(per_group, ["stock_group_id", "order_year"], "quantity", ranks, "item_rank")
    items = current_items(t).select("stock_item_id", "stock_item_name").dropDuplicates(["stock_item_id"])
    named = ranked.join(t.stock_groups.select("stock_group_id", "stock_group_name"), "stock_group_id", "left").join(items, "stock_item_id", "left")
    return named.select("stock_group_id", "stock_group_name", "order_year", "item_rank", "stock_item_id", "stock_item_name", "quantity")


GROUP_BESTSELLERS_SQL = f"""
WITH line AS (SELECT DISTINCT order_id, order_line_id, stock_item_id, quantity FROM order_lines),
member AS (SELECT DISTINCT stock_group_id, stock_item_id FROM stock_item_groups),
sold AS (SELECT stock_group_id, year(order_date)::INTEGER AS order_year, stock_item_id, sum(quantity)::BIGINT AS quantity
         FROM line JOIN sales_orders USING (order_id) JOIN member USING (stock_item_id) GROUP BY ALL),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY stock_group_id, order_year ORDER BY quantity DESC)::INTEGER AS item_rank FROM sold)
SELECT r.stock_group_id, g.stock_group_name, r.order_year, r.item_rank, r.stock_item_id, i.stock_item_name, r.quantity
FROM ranked r LEFT JOIN stock_groups g USING (stock_group_id)
LEFT JOIN (SELECT DISTINCT stock_item_id, stock_item_name FROM stock_items WHERE {CURRENT}) i ON i.stock_item_id = r.stock_item_id
WHERE item_rank <= 3
"""


def save_views(spark: SparkSession, source, database: str, ranks: int = 3) -> list[str]:
    """Save the pivots and the best sellers as permanent views in ``database``.

    Other sessions on the same catalog can query them. Each view shows a saved table, so
    reading it does not scan the order lines; another run brings it up to date.
    """
    t = as_tables(spark, source)
    jobs = {
        "group_by_year": group_by_year(spark, t), "year_by_group": year_by_group(spark, t), "year_by_group_named": year_by_group_named(spark, t),
        "group_year_quantities": group_year_quantities(spark, t), "group_bestsellers": bestsellers(t, ranks),
    }
    for name, rows in jobs.items():
        publish_snapshot(rows, database, name)
    return list(jobs)


def group_bestsellers_run(spark: SparkSession, source, ranks: int = 3) -> DataFrame:
    """The best sellers, read from a permanent view in a new database."""
    database = new_ods(spark, "bestsellers")
    publish_snapshot(bestsellers(as_tables(spark, source), ranks), database, "group_bestsellers")
    return spark.table(f"`{database}`.group_bestsellers")


def define_views(spark: SparkSession, source) -> list[str]:
    """Register the pivots as temporary views for SQL users: ``group_by_year``,
    ``year_by_group`` and ``year_by_group_named``. Each view is the job's plan, so a
    query on it is optimised together with the job."""
    views = {
        "group_by_year": group_by_year,
        "year_by_group": year_by_group,
        "year_by_group_named": year_by_group_named,
    }
    for name, job in views.items():
        job(spark, source).createOrReplaceTempView(name)
    return list(views)


def _pivot_json(pivot: DataFrame) -> DataFrame:
    names = [c for c in pivot.columns if c != "order_year"]
    group = F.struct(*[F.col(f"`{n}`").alias(n) for n in names])
    any_value = F.coalesce(*[F.col(f"`{n}`") for n in names]).isNotNull() if names else F.lit(False)
    row = F.struct(F.col("order_year").alias("Year"), F.when(any_value, group).alias("StockGroup"))
    return pivot.agg(F.to_json(F.array_sort(F.collect_list(row))).alias("json"))


def pivot_json(spark: SparkSession, source) -> DataFrame:
    """The year-by-group pivot as one JSON array: [{"Year": y, "StockGroup": {name: n}}, ...]."""
    return _pivot_json(year_by_group_named(spark, source))


def _element(name: str, value):
    tag = name.replace(" ", "")
    return F.when(value.isNotNull(), F.concat(F.lit(f"<{tag}>"), value.cast("string"), F.lit(f"</{tag}>")))


def _pivot_xml(pivot: DataFrame) -> DataFrame:
    names = [c for c in pivot.columns if c != "order_year"]
    body = F.concat_ws("", *[_element(n, F.col(f"`{n}`")) for n in names])
    element = F.concat(F.lit('<StockItems Year="'), F.col("order_year").cast("string"), F.lit('">'), body, F.lit("</StockItems>"))
    per_year = pivot.select(F.struct(F.col("order_year").alias("y"), element.alias("x")).alias("r"))
    return per_year.agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("r")), lambda r: r["x"]), "").alias("xml")
    )


def pivot_xml(spark: SparkSession, source) -> DataFrame:
    """The year-by-group pivot as XML: one <StockItems Year="y"> element per year, no root."""
    return _pivot_xml(year_by_group_named(spark, source))


def _save_text(spark: SparkSession, df: DataFrame, column: str, path: str) -> DataFrame:
    """Write the one-row export to ``path``, which must not exist yet (nothing is replaced)."""
    df.select(column).coalesce(1).write.text(path)
    return spark.read.text(path).select(F.col("value").alias(column))


def save_pivot_json(spark: SparkSession, source, path: str | None = None) -> DataFrame:
    """Write the pivot JSON text to a new folder ``path`` (default: a fresh folder under the
    shared folder) and read it back; an existing ``path`` is an error, never replaced."""
    target = path or new_workspace(spark, "pivot-json") + "/pivot_json"
    return _save_text(spark, pivot_json(spark, source), "json", target)


def save_pivot_xml(spark: SparkSession, source, path: str | None = None) -> DataFrame:
    """Write the pivot XML text to a new folder ``path`` (default: a fresh folder under the
    shared folder) and read it back; an existing ``path`` is an error, never replaced."""
    target = path or new_workspace(spark, "pivot-xml") + "/pivot_xml"
    return _save_text(spark, pivot_xml(spark, source), "xml", target)
