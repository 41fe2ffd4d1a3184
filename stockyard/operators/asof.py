"""Point-in-time lookup into a history table with validity intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: "Column",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    how: str = "inner",
) -> DataFrame:
    """Join each fact to the versions of its ``key`` valid at ``at``.

    A version is valid when ``valid_from <= at < valid_to``. The key equality lets
    Spark plan a hash or sort-merge join and evaluate the interval as a join filter;
    overlapping versions give one row each. ``at`` is an expression over ``facts``.
    """
    cond = (
        (facts[key] == versions[key])
        & (versions[valid_from] <= at)
        & (at < versions[valid_to])
    )
    return facts.join(versions, cond, how)
