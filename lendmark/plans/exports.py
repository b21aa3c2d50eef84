"""Export jobs: write a stored table in a feed format and read it back with
the declared schema, proving the format loses and changes nothing.

Outputs go under ``output_dir`` (default: the cluster's shared folder) and
are replaced on every run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendmark.sources.files import read_feed, read_json_arrays, write_csv, write_json_arrays
from lendmark.sources.schemas import PLEDGES_SCHEMA, QUOTES_SCHEMA
from lendmark.sources.tables import load_table
from lendmark.sources.workspace import output_dir_for

PLEDGES_CSV_ROUNDTRIP_SQL = "SELECT * FROM pledges"
QUOTES_JSON_ROUNDTRIP_SQL = "SELECT * FROM quotes"

# Exported files hold about an eighth of the table, within these bounds, so a
# table always spans several files and large tables get files of bounded size.
MIN_ROWS_PER_FILE = 500
MAX_ROWS_PER_FILE = 1_000_000
TARGET_FILES = 8


def rows_per_file(df: DataFrame) -> int:
    """File size (in rows) for exporting ``df``: one count, cheap on Parquet."""
    n = df.count()
    return max(MIN_ROWS_PER_FILE, min(MAX_ROWS_PER_FILE, -(-n // TARGET_FILES)))


def pledges_csv_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export pledges as headed CSV over several files and read them back."""
    target = os.path.join(output_dir or output_dir_for(spark, "exports", tables_dir), "pledges_csv")
    pledges = load_table(spark, tables_dir, "pledges")
    write_csv(pledges, target, max_rows_per_file=rows_per_file(pledges))
    return read_feed(spark, target, PLEDGES_SCHEMA, "csv")


def quotes_json_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export quotes as JSON array files and read them back by field name."""
    target = os.path.join(output_dir or output_dir_for(spark, "exports", tables_dir), "quotes_json")
    quotes = load_table(spark, tables_dir, "quotes")
    write_json_arrays(quotes, target, rows_per_file=rows_per_file(quotes))
    return read_json_arrays(spark, target, QUOTES_SCHEMA)
