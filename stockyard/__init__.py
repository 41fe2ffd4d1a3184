"""stockyard: sales, purchasing and inventory analytics for a wholesale trader, on Spark.

The package is organised by the part of a data team's work it serves:

* ``sources``    -- reading the trading tables and the raw purchase-order files;
* ``functions``  -- column expressions whose Spark default differs from what the
                    reports need (integer means, trimmed lengths, typed JSON fields);
* ``operators``  -- reusable DataFrame transforms (top-per-group with ties, pivots,
                    as-of joins, insert-only merges, validated writes, exports);
* ``plans``      -- the reports, loads and warehouse jobs themselves;
* ``streaming``  -- the incremental, checkpointed versions of the loads.

Every job is a function that builds a DataFrame plan; nothing is computed until an
action runs, so Catalyst can push filters into the Parquet scans and prune columns.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
