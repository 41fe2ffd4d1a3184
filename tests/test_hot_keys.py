"""Hot keys: one order holding a third of all lines, one line copied many times.

The results must stay exact, and the plans must combine rows map-side before they
shuffle, so that the hot order never reaches a single task as raw rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from stockyard.operators import top_per_group
from stockyard.plans.common import order_line_totals


def _lines(spark, n=30000):
    # Order 1 gets a third of the lines; line 5 of order 2 is stored 2000 times.
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 2).cast("bigint").alias("order_id"),
        F.col("id").alias("order_line_id"),
        (F.col("id") % 5 + 1).cast("int").alias("quantity"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.lit(Decimal("1.25"))).cast("decimal(18,2)").alias("unit_price"),
    )
    copies = spark.range(2000).select(
        F.lit(2).cast("bigint").alias("order_id"),
        F.lit(n + 5).cast("bigint").alias("order_line_id"),
        F.lit(3).alias("quantity"),
        F.lit(Decimal("2.00")).cast("decimal(18,2)").alias("unit_price"),
    )
    return base.unionByName(copies)


def test_order_totals_exact_with_hot_order_and_copies(spark):
    lines = _lines(spark)
    got = {r.order_id: (r.order_total, r.line_count) for r in order_line_totals(lines).collect()}
    rows = lines.distinct().collect()
    expected = {}
    for r in rows:
        total, count = expected.get(r.order_id, (None, 0))
        if r.quantity is not None and r.unit_price is not None:
            total = (total or Decimal("0")) + r.quantity * r.unit_price
        expected[r.order_id] = (total, count + 1)
    assert got == expected
    assert got[1][1] == 10000


def test_order_totals_plan_combines_before_shuffle(spark):
    plan = order_line_totals(_lines(spark))._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    assert "RoundRobinPartitioning" not in plan
    # Repeats are dropped by an aggregation that also runs before its shuffle.
    assert plan.count("HashAggregate(keys=[order_id") >= 3


def test_top_per_group_on_counts_of_hot_city(spark):
    facts = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50).alias("city"),
        (F.col("id") % 7).alias("item"),
    )
    counts = facts.groupBy("city", "item").agg(F.count(F.lit(1)).alias("n"))
    best = top_per_group(counts, ["city"], "n").collect()
    pdf = counts.toPandas()
    top = pdf[pdf["n"] == pdf.groupby("city")["n"].transform("max")]
    assert sorted((r.city, r.item, r.n) for r in best) == sorted(map(tuple, top[["city", "item", "n"]].itertuples(index=False)))
