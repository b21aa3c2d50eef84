"""Session settings the jobs are designed for.

The jobs set nothing on the caller's session; these are the settings to start
a session with on a cluster.  They let adaptive execution size shuffle
partitions from the actual data, split skewed join partitions (a hot ticker or
client), and keep scan splits at a size that fits executor memory.  On a
single machine use a few shuffle partitions (about twice the cores) and the
default state store instead: stateful streams keep one state store per
shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Session key for the broadcast bound used by ``operators.joins.bounded_broadcast``.
BROADCAST_ROWS_KEY = "spark.lendmark.maxBroadcastRows"

CLUSTER_CONF = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # Start from many shuffle partitions and let adaptive execution merge them.
    "spark.sql.shuffle.partitions": "4000",
    # Scan splits of Parquet files.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Text keys and timestamps are compared as written, in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (de-duplication) lives on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "lendmark", checkpoint_dir: str | None = None, **overrides: str) -> SparkSession:
    """A session with ``CLUSTER_CONF`` applied (overridable).

    ``checkpoint_dir`` must be a folder every executor can reach (HDFS, object
    storage); jobs write their tables and checkpoints under it.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_CONF, **overrides}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
