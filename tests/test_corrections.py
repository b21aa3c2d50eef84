"""Cases built by hand: withdrawn days, calls across unpriced days, exact file layouts."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from lendmark import analytics, lending_job
from lendmark.quote_store import upsert_quotes
from lendmark.sources.files import read_csv_inferred, write_csv_with_bom, write_json_arrays
from lendmark.sources.schemas import COLLATERAL_STATUS_SCHEMA, QUOTES_SCHEMA


def _status(spark, days):
    day = F.col("day")
    columns = [day.alias(f.name) if f.name == "date" else F.lit(None).cast(f.dataType).alias(f.name) for f in COLLATERAL_STATUS_SCHEMA]
    return spark.createDataFrame([(d,) for d in days], "day string").select(*columns)


def test_withdrawn_days_leave_the_status_table(spark, scratch_dir):
    table = os.path.join(scratch_dir, "status")
    stored = lambda: sorted(r.date for r in lending_job.read_status_by_day(spark, table).collect())
    lending_job.write_status_by_day(_status(spark, ["2024-01-01", "2024-01-02", "2024-01-03"]), table)
    lending_job.write_status_by_day(_status(spark, ["2024-01-03"]), table, ["2024-01-02", "2024-01-03"])
    assert stored() == ["2024-01-01", "2024-01-03"]
    lending_job.write_status_by_day(_status(spark, ["2024-01-03"]), table)
    assert stored() == ["2024-01-03"]


def test_margin_call_reaches_past_an_unpriced_day(spark):
    rows = [(1, "AAA", "2024-01-05", 100.0), (1, "AAA", "2024-01-06", None), (1, "AAA", "2024-01-08", 50.0)]
    valued = spark.createDataFrame(rows, "client_id bigint, symbol string, date string, collateral_value double")
    (call,) = analytics.margin_calls(valued).collect()
    assert (call.date, call.prev_date, call.value_change) == ("2024-01-08", "2024-01-05", -50.0)


def test_json_rows_keep_null_keys(spark, scratch_dir):
    write_json_arrays(spark.createDataFrame([(1, None)], "a int, b string"), scratch_dir)
    (path,) = glob.glob(os.path.join(scratch_dir, "shard=*", "part-*"))
    with open(path) as f:
        assert json.load(f) == [{"a": 1, "b": None}]


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_single_csv_file_lands_where_spark_reads_it(spark, scratch_dir, prefix):
    path = f"{prefix}{scratch_dir}/areas/areas.csv"
    write_csv_with_bom(spark.createDataFrame([("x", 1)], "name string, n int"), path)
    assert read_csv_inferred(spark, path).collect() == [("x", 1)]


def test_upserts_only_add_files(spark, scratch_dir):
    table = os.path.join(scratch_dir, "quotes")
    files = lambda: set(glob.glob(f"{table}/**/*.parquet", recursive=True))
    quote = lambda price, hour: spark.sql(
        f"SELECT 'AAA' symbol, {price}D price, '2024-01-05' date, 1D open, 1D high, 1D low, 1D volume, TIMESTAMP'2024-01-05 {hour}:00:00' received_at"
    ).select(*QUOTES_SCHEMA.fieldNames())
    upsert_quotes(spark, quote(1, 10), table)
    first = files()
    assert [r.price for r in upsert_quotes(spark, quote(2, 11), table).collect()] == [2.0]
    second = files()
    assert first < second
    upsert_quotes(spark, quote(1, 10), table)
    assert {f for f in files() if spark.read.parquet(f).count()} == {f for f in second if spark.read.parquet(f).count()}
