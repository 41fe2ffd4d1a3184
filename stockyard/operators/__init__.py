"""Reusable DataFrame transforms used by the jobs."""

from stockyard.operators.asof import asof_join
from stockyard.operators.components import connect
from stockyard.operators.keys import assert_unique, hash_key, new_id
from stockyard.operators.pivot import dense_pivot, sparse_pivot
from stockyard.operators.publish import publish_snapshot
from stockyard.operators.ranking import top_per_group, top_ranks
from stockyard.operators.running import running_total
from stockyard.operators.validate import ConstraintViolation, Rule, check_rules, count_violations

__all__ = [
    "ConstraintViolation",
    "Rule",
    "asof_join",
    "assert_unique",
    "check_rules",
    "connect",
    "count_violations",
    "dense_pivot",
    "hash_key",
    "new_id",
    "publish_snapshot",
    "running_total",
    "sparse_pivot",
    "top_per_group",
    "top_ranks",
]
