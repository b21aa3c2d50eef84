"""Approximate pledge statistics over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmark import analytics, sketches
from lendmark.sources.tables import load_tables

# The heavy-symbol counts are exact, so they have an exact statement too.
APPROX_HEAVY_SYMBOLS_SQL = sketches.APPROX_HEAVY_SYMBOLS_SQL


def approx_distinct_clients_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clients per stock."""
    (p,) = load_tables(spark, tables_dir, "pledges")
    return sketches.distinct_clients_per_symbol(p)


def approx_daily_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clients per valuation day."""
    (p,) = load_tables(spark, tables_dir, "pledges")
    return sketches.daily_distinct_clients(p)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of position value per stock."""
    b, p, q = load_tables(spark, tables_dir, "borrowers", "pledges", "quotes")
    return sketches.value_quantiles(analytics.valued_pledges(b, p, q))


def approx_heavy_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stocks carrying at least one percent of all pledge rows."""
    (p,) = load_tables(spark, tables_dir, "pledges")
    return sketches.heavy_symbols(p)
