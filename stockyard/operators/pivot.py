"""Cross-tabs with a fixed list of columns.

``sparse_pivot`` keeps only the rows that occur and leaves empty cells null;
``dense_pivot`` starts from a dimension so that every row appears and fills empty cells
with a default. Both give the value list to ``pivot`` so Spark plans a single
aggregation (one shuffle) instead of first finding the distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sparse_pivot(
    df: DataFrame,
    row_keys: Sequence[str],
    pivot_col: str,
    values: Sequence,
    value: "Column",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per observed ``row_keys``; a column per listed ``values``; null when empty."""
    out = df.groupBy(*row_keys).pivot(pivot_col, list(values)).agg(value)
    if names is not None:
        for v, name in zip(values, names):
            out = out.withColumnRenamed(str(v), name)
    return out


def dense_pivot(
    long_df: DataFrame,
    dimension: DataFrame,
    row_key: str,
    pivot_col: str,
    values: Sequence,
    value: "Column",
    fill=0,
) -> DataFrame:
    """Every row of ``dimension`` (by ``row_key``) with a column per listed value.

    Cells without data hold ``fill``.
    """
    piv = sparse_pivot(long_df, [row_key], pivot_col, values, value)
    cols = [str(v) for v in values]
    out = dimension.select(row_key).distinct().join(piv, row_key, "left")
    return out.select(row_key, *[F.coalesce(F.col(f"`{c}`"), F.lit(fill)).alias(c) for c in cols])
