"""The lending job end to end: load the client, pledge and quote feeds, audit
them, value every position with its quote move, and write the collateral
status table.

Feeds are read with their declared types (``sources.files.read_feed``); a
missing input, an empty path or an unsupported format fails the job before any
work starts.  The status table is replaced on every run, so a rerun on the
same inputs leaves the same table.  A second writer keeps the table
partitioned by valuation day, so a rerun for some days replaces only those
days.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from lendmark import lending
from lendmark.operators.relational import row_counts
from lendmark.sources.files import overwrite_parquet, read_feed
from lendmark.sources.schemas import (
    BORROWERS_SCHEMA,
    COLLATERAL_STATUS_SCHEMA,
    PLEDGE_FEED_SCHEMA,
    QUOTE_FEED_SCHEMA,
)

log = logging.getLogger(__name__)

STATUS_TABLE = "collateral_status"
# Partition column of the per-day table: the day text with a one-letter
# prefix, so an empty day text keeps a partition of its own; NULL days go to
# Spark's default partition.
DAY_PARTITION = "valuation_day"
DAY_MARK = "marks_day"  # true in rows that only mark a day as written


def load_feeds(
    spark: SparkSession,
    borrowers_path: str,
    pledges_path: str,
    quotes_path: str,
    formats: tuple[str | None, str | None, str | None] = (None, None, None),
    line_breaks: bool = True,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the three feeds with their declared types; formats default to the
    path's extension.  ``line_breaks`` tells whether CSV cells may hold any."""
    return (
        read_feed(spark, borrowers_path, BORROWERS_SCHEMA, formats[0], line_breaks=line_breaks),
        read_feed(spark, pledges_path, PLEDGE_FEED_SCHEMA, formats[1], line_breaks=line_breaks),
        read_feed(spark, quotes_path, QUOTE_FEED_SCHEMA, formats[2], line_breaks=line_breaks),
    )


def audit(borrowers: DataFrame, pledges: DataFrame, quotes: DataFrame) -> dict[str, int]:
    """Row count of each feed, computed in one job and logged."""
    counts = {
        r.table_name: r.row_count
        for r in row_counts({"borrowers": borrowers, "pledges": pledges, "quotes": quotes}).collect()
    }
    for name, n in counts.items():
        log.info("loaded %s: %d rows", name, n)
    return counts


def run(
    spark: SparkSession,
    borrowers_path: str,
    pledges_path: str,
    quotes_path: str,
    output_dir: str,
    *,
    formats: tuple[str | None, str | None, str | None] = (None, None, None),
    audit_inputs: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Run the job and return the written collateral status table.

    For large CSV feeds without line breaks inside cells, pass ``line_breaks=False``, so
    that several tasks read each file.
    """
    b, p, q = load_feeds(spark, borrowers_path, pledges_path, quotes_path, formats, line_breaks)
    if audit_inputs:
        audit(b, p, q)
    target = os.path.join(output_dir, STATUS_TABLE)
    overwrite_parquet(lending.collateral_fluctuation(b, p, q), target)
    return spark.read.schema(COLLATERAL_STATUS_SCHEMA).parquet(target)


def write_status_by_day(status: DataFrame, table_path: str, days: list[str] | None = None) -> None:
    """Write status rows partitioned by valuation day.

    Without ``days`` the whole table is replaced.  With ``days`` exactly their
    partitions are; a row that only marks the day takes the place of what a day
    without pledges had, and is never read back.

    Rows should come day by day, as from ``status_for_days``, or each task
    writes a file for every day.
    """
    rows = status.withColumn(DAY_PARTITION, F.concat(F.lit("d"), F.col("date"))).withColumn(DAY_MARK, F.lit(False))
    if days:
        marks = status.sparkSession.createDataFrame([(f"d{day}", True) for day in days], f"{DAY_PARTITION} string, {DAY_MARK} boolean")
        rows = rows.unionByName(marks, allowMissingColumns=True)
    (
        rows.write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "static" if days is None else "dynamic")
        .partitionBy(DAY_PARTITION)
        .parquet(table_path)
    )


def read_status_by_day(spark: SparkSession, table_path: str, days: list[str] | None = None) -> DataFrame:
    """The per-day status table (optionally some days only, pruned to their
    partitions), with the 17 status columns."""
    extra = [StructField(DAY_MARK, BooleanType(), True), StructField(DAY_PARTITION, StringType(), True)]
    df = spark.read.schema(StructType(COLLATERAL_STATUS_SCHEMA.fields + extra)).parquet(table_path)
    if days is not None:
        df = df.where(F.col(DAY_PARTITION).isin([f"d{d}" for d in days]))
    return df.where(~F.coalesce(DAY_MARK, F.lit(False))).select(*COLLATERAL_STATUS_SCHEMA.fieldNames())


def status_for_days(
    borrowers: DataFrame, pledges: DataFrame, quotes: DataFrame, days: list[str] | None = None
) -> DataFrame:
    """Collateral status rows, restricted to some valuation days if given (the
    filter reaches the pledge scan).

    Rows are rebalanced by day: adaptive execution splits a day that is too
    large for one task (a hot day) and merges small ones, so each day gets a
    few files near the advisory size instead of one file per task.
    """
    if days is None:
        return lending.collateral_fluctuation(borrowers, pledges, quotes, together="date")
    p = pledges.where(F.col("date").isin(days))
    return lending.collateral_fluctuation(borrowers, p, quotes, together="date").where(F.col("date").isin(days))
