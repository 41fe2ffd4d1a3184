"""Declarative row rules, checked in one pass before anything is written.

Parquet tables accept any row, so key, not-null and length rules of a target are checked
as an aggregate over the batch. All rules are evaluated in a single job; the key rule
needs its own grouping on the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A batch breaks a rule of its target; nothing was written."""


@dataclass(frozen=True)
class Rule:
    name: str
    violated: Column  # true for a row that breaks the rule


def not_null(col: str) -> Rule:
    return Rule(f"null:{col}", F.col(col).isNull())


def max_length(col: str, n: int) -> Rule:
    return Rule(f"length:{col}", F.char_length(F.col(col)) > n)


def count_violations(df: DataFrame, rules: Sequence[Rule], key: Sequence[str] | None = None) -> DataFrame:
    """One row per rule: ``rule`` and ``violations`` (rows breaking it).

    With ``key``, a ``duplicate_key`` rule counts the rows whose key occurs more than once.
    """
    sums = [F.coalesce(F.sum(F.when(r.violated, 1).otherwise(0)), F.lit(0)).cast("bigint").alias(r.name) for r in rules]
    per_rule = df.agg(*sums) if sums else None
    spark = df.sparkSession
    parts = []
    if key:
        dup = (
            df.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"))
            .select(F.lit("duplicate_key").alias("rule"), "violations")
        )
        parts.append(dup)
    if per_rule is not None:
        stack = ", ".join(f"'{r.name}', `{r.name}`" for r in rules)
        parts.append(per_rule.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], "rule string, violations bigint")


def check_rules(df: DataFrame, rules: Sequence[Rule], key: Sequence[str] | None = None) -> None:
    """Raise ``ConstraintViolation`` naming every broken rule; return when all hold."""
    broken = [
        (r["rule"], r["violations"])
        for r in count_violations(df, rules, key).collect()
        if r["violations"]
    ]
    if broken:
        detail = ", ".join(f"{name}={n}" for name, n in broken)
        raise ConstraintViolation(f"batch rejected: {detail}")
