"""A quote table holding one current quote per symbol and day, kept current by
upserts of newly landed quotes and restatements.

The table is Parquet, partitioned by day.  An upsert only adds files: the new
rows that win over what is stored (the latest landed wins, see
``lending.latest_quotes``).  Reading picks the current row of each symbol and
day.  Nothing stored is ever replaced, so a stop at any moment loses nothing,
and upserting the same rows again, or in another order, gives the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendmark.lending import latest_quotes
from lendmark.sources.schemas import QUOTE_COLUMNS, QUOTES_SCHEMA

# Partition column: the day text with a one-letter prefix, so that an empty
# day text still gets a partition of its own (a NULL day uses Spark's default
# partition).
DAY_PARTITION = "quote_day"
_STORED_SCHEMA = StructType(QUOTES_SCHEMA.fields + [StructField(DAY_PARTITION, StringType(), True)])


def day_partition(column: str = "date"):
    return F.concat(F.lit("d"), F.col(column))


def read_quote_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current quotes, or None when the table does not exist yet."""
    try:
        df = spark.read.schema(_STORED_SCHEMA).parquet(table_path)
        df.schema  # resolve now so a missing table is reported here
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return latest_quotes(df.select(*QUOTE_COLUMNS))


def upsert_quotes(spark: SparkSession, updates: DataFrame, table_path: str) -> DataFrame:
    """Merge ``updates`` into the quote table at ``table_path`` and return the table."""
    new = latest_quotes(updates.select(*QUOTE_COLUMNS))
    current = read_quote_table(spark, table_path)
    if current is not None:
        new = latest_quotes(new.unionByName(current)).select(*QUOTE_COLUMNS).subtract(current.select(*QUOTE_COLUMNS))
    new = new.withColumn(DAY_PARTITION, day_partition())
    new.hint("rebalance", DAY_PARTITION).write.mode("append").partitionBy(DAY_PARTITION).parquet(table_path)
    return read_quote_table(spark, table_path)
