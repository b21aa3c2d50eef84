"""Stand-in data generators and a load-test run of the lending job, driven by
the ids of a stored client master and the tickers of a stored quote table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendmark import lending_job, synthetic
from lendmark.sources.files import write_csv, write_json_arrays
from lendmark.sources.tables import load_tables
from lendmark.sources.workspace import output_dir_for


def synth_clients(spark: SparkSession, tables_dir: str, seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Stand-in clients, one per borrower id."""
    (b,) = load_tables(spark, tables_dir, "borrowers")
    return synthetic.synth_clients(b, seed)


def synth_collaterals(spark: SparkSession, tables_dir: str, seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Stand-in positions: every client, lot size and day."""
    b, q = load_tables(spark, tables_dir, "borrowers", "quotes")
    return synthetic.synth_collaterals(b, q, seed)


def synth_quotes(spark: SparkSession, tables_dir: str, seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Stand-in daily quotes for every ticker over the default days."""
    (q,) = load_tables(spark, tables_dir, "quotes")
    return synthetic.synth_quotes(q, seed)


def synthetic_lending_run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    seed: int = synthetic.DEFAULT_SEED,
) -> DataFrame:
    """Generate stand-in clients, positions and quotes, write them in the feed
    formats (headed CSV, JSON arrays), and run the lending job on the files."""
    b, q = load_tables(spark, tables_dir, "borrowers", "quotes")
    base = output_dir or output_dir_for(spark, "synthetic", tables_dir)
    clients_path = os.path.join(base, "clients_csv")
    positions_path = os.path.join(base, "positions_csv")
    quotes_path = os.path.join(base, "quotes_json")
    write_csv(synthetic.synth_clients(b, seed), clients_path)
    write_csv(synthetic.synth_collaterals(b, q, seed), positions_path)
    write_json_arrays(synthetic.synth_quotes(q, seed), quotes_path)
    return lending_job.run(
        spark, clients_path, positions_path, quotes_path, base, formats=("csv", "csv", "json")
    )
