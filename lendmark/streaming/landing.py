"""Streams over landing folders, and the plumbing shared by the streaming jobs.

Pledges and quotes land as Parquet files in a folder; a stream reads new files
in landing order, a bounded amount of data per micro-batch.  Every job keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off:
the file source remembers which files it has read, and each sink either is
Spark's exactly-once file sink or writes per-batch outputs that a retried
batch overwrites.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lendmark.sources.schemas import PLEDGES_SCHEMA, QUOTES_SCHEMA

# Enough for a cluster to work on at once; small files share a micro-batch.
BATCH_BYTES = 64 << 30


def landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder or a glob) in landing
    order with the declared schema, as many files at a time as fit the size."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(path)


def pledge_stream(spark: SparkSession, path: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    return landing_stream(spark, path, PLEDGES_SCHEMA, max_bytes_per_trigger)


def quote_stream(spark: SparkSession, path: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    return landing_stream(spark, path, QUOTES_SCHEMA, max_bytes_per_trigger)


def table_glob(tables_dir: str, name: str) -> str:
    """A glob that selects exactly the stored table ``name`` inside
    ``tables_dir`` (stream sources need a folder or a pattern, not a file)."""
    return os.path.join(tables_dir, f"{name}[.]parquet")


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger to finish;
    re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def checkpoint_dir(output_dir: str, job: str) -> str:
    return os.path.join(output_dir, "_checkpoints", job)


def progress_dir(spark: SparkSession, base: str, source: str) -> str:
    """The folder under ``base`` for results of the files now at ``source``.

    Files that were only added continue the latest results.  If a file that was
    read before is gone or has changed, the results start afresh in a new folder,
    so rows of replaced tables never mix with those of the new ones.
    """
    here = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source).select("path", "modificationTime", "length")
    run_number = 0
    while True:
        folder = os.path.join(base, f"run={run_number}")
        seen = os.path.join(folder, "_inputs")
        try:
            known = spark.read.schema(here.schema).parquet(seen)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            here.write.parquet(seen)
            return folder
        if known.join(here, here.columns, "left_anti").isEmpty():
            here.join(known, here.columns, "left_anti").write.mode("append").parquet(seen)
            return folder
        run_number += 1


def fixed_inputs_key(spark: SparkSession, *sources: str) -> str:
    """A short text that changes when any file of the tables at ``sources`` is added, replaced or gone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(sources))
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return f"{int(files.agg(F.sum(mark)).first()[0] or 0) & (1 << 64) - 1:016x}"
