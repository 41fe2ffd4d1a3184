"""Deterministic surrogate keys.

A surrogate key is the 64-bit xxHash of the natural key. It is the same on every run
and every cluster, needs no global sequence (a ``row_number`` over the whole table would
run in one task) and can be computed independently on each executor. Collisions are
astronomically unlikely but are still checked before a table is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_key(*cols: "str | Column") -> Column:
    """A stable bigint key for the natural key ``cols``."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def new_id(*cols: "str | Column") -> Column:
    """A hashed id below zero, so that it never meets an id the source gives out.

    Source ids are positive and keep growing; negative ids leave the hash 63 bits.
    """
    return -F.shiftrightunsigned(hash_key(*cols), 1) - F.lit(1)


class DuplicateKey(ValueError):
    pass


def assert_unique(df: DataFrame, key: str, natural: list[str]) -> None:
    """Fail when two different natural keys share a surrogate ``key``."""
    clash = (
        df.groupBy(key)
        .agg(F.count_distinct(F.struct(*natural)).alias("n"))
        .where(F.col("n") > 1)
        .limit(1)
        .collect()
    )
    if clash:
        raise DuplicateKey(f"surrogate key {key} is not unique for {natural}")
