"""Best rows per group, keeping ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Rows whose ``score`` equals the highest ``score`` of their group, ties kept.

    Meant for aggregated input, such as counts per (item, city): a group then holds at
    most one row per member (per item), however many raw rows fed the counts. The
    group maximum is a window over the group's hash partitioning, so the input is
    computed once and shuffled once; a self-join with a grouped maximum would compute
    the input twice. Null scores never win; null keys form one group.
    """
    best = F.max(score).over(Window.partitionBy(*keys))
    return df.withColumn("_best_score", best).where(F.col(score) == F.col("_best_score")).drop("_best_score")


def top_ranks(df: DataFrame, keys: Sequence[str], score: str, ranks: int, name: str = "rank") -> DataFrame:
    """Rows with one of the ``ranks`` highest scores of their group, numbered from 1 in column ``name``.

    Equal scores share a rank and no rank is skipped, so a group can have more rows than
    ranks. Like ``top_per_group`` it is meant for aggregated input. Spark drops rows beyond
    the last rank before it shuffles them.
    """
    place = F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.desc(score)))
    return df.where(F.col(score).isNotNull()).withColumn(name, place).where(F.col(name) <= ranks)
