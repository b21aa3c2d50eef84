"""Loading the stored tables from a folder that holds one Parquet dataset per table.

Columns are selected and cast to the declared schema so that every job sees the
same types whatever the writer used; Catalyst prunes the columns a job does not
use down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmark.sources.schemas import (
    AREA_PRICES_SCHEMA,
    AREA_VOLUMES_SCHEMA,
    BORROWERS_SCHEMA,
    COUNCIL_LIST_SCHEMA,
    LOANS_SCHEMA,
    PLEDGED_LOTS_SCHEMA,
    PLEDGES_SCHEMA,
    QUOTES_SCHEMA,
)

# The four council lists, in the order the councils report stacks them.
COUNCIL_LISTS = (
    "district_councils",
    "london_boroughs",
    "metropolitan_districts",
    "unitary_authorities",
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "borrowers": BORROWERS_SCHEMA,
    "pledges": PLEDGES_SCHEMA,
    "pledged_lots": PLEDGED_LOTS_SCHEMA,
    "loans": LOANS_SCHEMA,
    "quotes": QUOTES_SCHEMA,
    **{name: COUNCIL_LIST_SCHEMA for name in COUNCIL_LISTS},
    "area_prices": AREA_PRICES_SCHEMA,
    "area_volumes": AREA_VOLUMES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; known tables are conformed to their schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def load_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]
