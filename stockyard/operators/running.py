"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: Sequence[str], period: Column, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys`` up to and including this one.

    A plain window would sort all rows of a group in one task. Here the group is cut by
    ``period``, which must rise with ``order``: the sums of whole periods are added up
    first, and each period's rows are then summed on their own. Keys, period and order
    must not be null.
    """
    rows = df.withColumn("_period", period)
    by = [*keys, "_period"]
    before = rows.groupBy(*by).agg(F.sum(value).alias("_sum"))
    before = before.withColumn("_before", F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_period")) - F.col("_sum")).drop("_sum")
    within = F.sum(value).over(Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("_within", within).join(before, by).withColumn(name, F.col("_before") + F.col("_within")).drop("_period", "_before", "_within")
