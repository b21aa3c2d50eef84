"""Tables that micro-batches add their partial results to, and that stay quick to read.

Each batch's rows are a partition of their own, so a retried batch replaces exactly its
own contribution.  After every ``MERGE_EVERY`` batches a new generation begins: all earlier
rows are merged into one partition of it, and only the latest generation is read.  However
many batches a stream has had, a reader meets at most ``MERGE_EVERY + 1`` partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"  # partition column: the micro-batch id, or MERGED
MERGED = -1
MERGE_EVERY = 16
ROWS_PER_TASK = 500_000


def dealt(rows: DataFrame, *keys: str, count: int | None = None) -> DataFrame:
    """``rows`` dealt out by ``keys``, about ``ROWS_PER_TASK`` to a task, for grouping by these keys.

    Stored partial results pack tightly: a file split of usual size can hold tens of millions of
    groups, which grouping before the shuffle would all keep in one task's memory.  Unless their
    ``count``, or a number not much above it, is given, the rows are worked out once more to count them.
    """
    return rows.repartition((rows.count() if count is None else count) // ROWS_PER_TASK + 1, *keys)


def sums_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A merge that adds up all columns but ``keys``, keeping their types."""

    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in rows.schema if f.name not in keys]
        return dealt(rows, *keys).groupBy(*keys).agg(*sums)

    return merge


class Partials:
    """The table at ``path``; ``merge`` turns rows of many batches into fewer that say the same.

    A generation's merged partition appears in one step and before any batch of that generation,
    so a stop at any moment leaves a whole table.  Generations that this object began are
    deleted once two later ones exist; those of earlier runs stay, unread.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY):
        self.path, self.merge, self.merge_every = path, merge, merge_every
        self._begun: list[str] = []

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation={generation}"

    def _latest(self, spark: SparkSession) -> int | None:
        """The latest generation with a finished partition."""
        place = spark._jvm.org.apache.hadoop.fs.Path
        files = place(self.path).getFileSystem(spark._jsc.hadoopConfiguration())
        found = [int(x.getPath().getName().split("=")[1]) for x in files.globStatus(place(f"{self.path}/generation=*")) or []]
        return next((g for g in sorted(found, reverse=True) if files.globStatus(place(f"{self._folder(g)}/{BATCH}=*"))), None)

    def _write(self, rows: DataFrame, generation: int, batch_id: int) -> None:
        marked = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        writer = marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BATCH).parquet(self._folder(generation))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows, in place of any that an earlier try of it has stored."""
        spark, generation = rows.sparkSession, batch_id // self.merge_every
        latest = self._latest(spark)
        if latest is not None and latest > generation:
            raise ValueError(f"{self.path} already holds later batches; a stream that starts anew needs a folder of its own")
        if latest is None or latest < generation:
            if latest is not None:
                self._write(self.merge(spark.read.parquet(self._folder(latest)).drop(BATCH)), generation, MERGED)
            self._begun.append(self._folder(generation))
            self._delete_old(spark)
        self._write(rows, generation, batch_id)

    def _delete_old(self, spark: SparkSession) -> None:
        """Keep the generation before the latest, for readers that are at work on it."""
        place = spark._jvm.org.apache.hadoop.fs.Path
        while len(self._begun) > 2:
            old = place(self._begun.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All rows so far, with the ``batch`` they came with, or None if there are none."""
        latest = self._latest(spark)
        return None if latest is None else spark.read.parquet(self._folder(latest))


class DistinctRows:
    """The table at ``path``, holding each distinct row of a stream once (NULLs equal).

    Each batch adds the rows that no earlier one brought, as a partition of its own, so a retried
    batch replaces exactly its own contribution.  Rows may come again any time later, so all of
    them are kept: in files, where their number is not bounded by the executors' memory.
    """

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema

    def add(self, rows: DataFrame, batch_id: int, count: int | None = None) -> DataFrame:
        """Store the new rows of one micro-batch and return them; ``count`` is as in ``dealt``."""
        spark, names, own = rows.sparkSession, self.schema.fieldNames(), f"{self.path}/{BATCH}={batch_id}"
        new = dealt(rows.select(*names), *names, count=count).distinct()
        if batch_id > 0:
            stored = spark.read.schema(StructType([*self.schema.fields, StructField(BATCH, LongType())])).parquet(self.path)
            earlier = stored.where(F.col(BATCH) < batch_id).alias("earlier")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in names]
            new = new.alias("new").join(earlier, same, "left_anti")
        new.write.mode("overwrite").parquet(own)
        return spark.read.schema(self.schema).parquet(own)
