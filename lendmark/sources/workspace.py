"""Where jobs put the tables they write when the caller names no location.

Written tables and checkpoints must live in storage every executor can reach,
so the default is the folder the cluster configures as ``spark.checkpoint.dir``
(read from the running session).  The library never falls back to a
machine-local temporary folder: if the setting is absent the caller must pass
a location, or register a callback (``when_unset``) that sets one, as a local
test harness may.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


_when_unset = None


def when_unset(callback) -> None:
    """Register ``callback(spark)``, called once when a job needs the shared
    folder and the session has none; it may set one (e.g. a local test run)."""
    global _when_unset
    _when_unset = callback


def _configured_root(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings."""
    root = _configured_root(spark)
    if not root and _when_unset is not None:
        _when_unset(spark)
        root = _configured_root(spark)
    if not root:
        raise RuntimeError(
            "No output location: pass one explicitly or set spark.checkpoint.dir "
            "to a folder shared by the cluster"
        )
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared folder, e.g. ``shared_path(spark, "collateral_status")``."""
    return os.path.join(shared_root(spark), "lendmark", *parts)


def output_dir_for(spark: SparkSession, job: str, source: str) -> str:
    """Default output folder of ``job`` run on the tables at ``source``.

    Keyed by a digest of the source location, so reruns on the same inputs
    reuse (and prove idempotent on) the same tables, while other inputs never
    mix into them.
    """
    # A path in a store of its own, such as s3a://, is absolute already.
    place = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return shared_path(spark, job, digest)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written under the shared folder and read back, so that it is worked out once.

    Any executor can read the files, so losing one costs no earlier work.  They are
    deleted when the session ends.
    """
    spark = df.sparkSession
    path = shared_path(spark, "stored", name, uuid.uuid4().hex)
    df.write.parquet(path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(place)
    return spark.read.schema(df.schema).parquet(path)
