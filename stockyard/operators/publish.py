"""Replace the contents of a catalog table without a moment in which they are missing.

Parquet tables are not overwritten in place: a stop in the middle would lose their rows,
and so would reading them in the job that replaces them. Each version is a table of its
own, and the name that readers use is a view on the last complete one. Changing the view
is a single step of the catalog. Jobs that started before it go on reading the version
they began with, so older versions stay until somebody drops them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame


def publish_snapshot(rows: DataFrame, database: str, name: str, check: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``rows`` as a new version of ``name``, then let ``name`` show it; returns the version's table.

    ``check`` gets the version as it was written. If it raises, that version is dropped and
    readers keep the one before. ``rows`` may be computed from the current version.
    """
    spark = rows.sparkSession
    version = f"`{database}`.`{name}_{dt.datetime.now():%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}`"
    rows.write.format("parquet").saveAsTable(version)
    if check:
        try:
            check(spark.table(version))
        except Exception:
            spark.sql(f"DROP TABLE {version}")
            raise
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM {version}")
    return version
