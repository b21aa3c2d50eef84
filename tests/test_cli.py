"""The command line lists every job and runs one into a Parquet folder."""

from __future__ import annotations

import os

from lendmark.__main__ import jobs, main
from tests.sql_check import assert_same_rows, spark_rows


def test_lists_every_job(capsys):
    registry = jobs()
    assert {"collateral_fluctuation", "councils_report", "streaming_quote_moves", "synth_quotes"} <= set(registry)
    assert not any(name.startswith("_") for name in registry)
    assert main(["list"]) == 0
    assert "collateral_fluctuation" in capsys.readouterr().out


def test_run_writes_the_result(spark, sf_small, scratch_dir):
    from lendmark.plans import councils

    out = os.path.join(scratch_dir, "report")
    assert main(["run", "councils_report", sf_small, "--output", out]) == 0
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(councils.councils_report(spark, sf_small)))
