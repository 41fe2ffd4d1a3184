"""Session settings and the shared folder that load jobs write into.

Load jobs (the ODS targets, the warehouse tables, streaming checkpoints) need a folder
that every executor and the driver can reach. The cluster names one in
``spark.checkpoint.dir``; jobs read it from the session. On a cluster they never fall back
to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and shuffle
# partitions from runtime sizes and splits skewed join partitions; coalescing aims at
# the advisory partition size rather than at keeping every core busy, so small
# shuffles do not turn into thousands of tiny tasks on a large cluster. Streaming state
# lives in RocksDB on local disk instead of the executors' heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "stockyard", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir`` (conf or context).

    Checkpoints go there too. A local session without the setting gets a new temporary
    folder, as its driver and executors are one process; a cluster never does.
    """
    context = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not found:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: load jobs need a folder shared by the cluster")
        found = tempfile.mkdtemp(prefix="stockyard-shared-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(found)
    return found.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's targets."""
    return f"{shared_dir(spark)}/stockyard-{label}-{uuid.uuid4().hex[:12]}"
