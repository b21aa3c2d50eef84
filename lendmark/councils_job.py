"""The councils job on files: four council-list CSV files and the two area
CSV files, as they arrive (byte-order mark, header names, no final newline),
to the council report.

Types are inferred file by file, so the council and county columns of the
lists are cast to text before the lists are stacked by position: a list whose
county column happens to look numeric, or is empty, must not change the
stacked column's type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmark import councils
from lendmark.sources.files import read_csv_inferred


def read_council_list(spark: SparkSession, path: str) -> DataFrame:
    """A council list file: its first two columns, as text, named council and county."""
    raw = read_csv_inferred(spark, path)
    first, second = raw.columns[:2]
    return raw.select(F.col(first).cast("string").alias("council"), F.col(second).cast("string").alias("county"))


def read_area_file(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """An area file with header names and inferred types; keeps ``columns``."""
    return read_csv_inferred(spark, path).select(*columns)


def run(
    spark: SparkSession,
    list_paths: Mapping[str, str],
    area_prices_path: str,
    area_volumes_path: str,
) -> DataFrame:
    """The council report from files.  ``list_paths`` maps each list name
    (district_councils, london_boroughs, metropolitan_districts,
    unitary_authorities) to its file."""
    lists = {name: read_council_list(spark, path) for name, path in list_paths.items()}
    stacked = councils.extract_councils(lists)
    prices = read_area_file(spark, area_prices_path, ["local_authority", "avg_price_nov_2019"])
    volumes = read_area_file(spark, area_volumes_path, ["local_authority", "sales_volume_sep_2019"])
    return councils.councils_report(stacked, prices, volumes)
