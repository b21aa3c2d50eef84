"""End-to-end lending job, per-day status table, quote upserts, as-of
valuation, export round trips, and the feed readers' edge cases."""

from __future__ import annotations

import os

import pytest

from lendmark import lending, lending_job
from lendmark.operators.relational import sanitize_columns, sanitized_names
from lendmark.plans import exports, lending as plans
from lendmark.quote_store import upsert_quotes
from lendmark.sources import files
from lendmark.sources.schemas import BORROWERS_SCHEMA, QUOTE_FEED_SCHEMA
from lendmark.sources.tables import load_table, load_tables
from tests.sql_check import assert_matches_sql, assert_same_rows, spark_rows


def test_lending_job_writes_and_reruns(spark, odd_dir, scratch_dir):
    first = plans.lending_collateral_status(spark, odd_dir, scratch_dir)
    assert_matches_sql(first, plans.LENDING_COLLATERAL_STATUS_SQL, odd_dir, "lending job")
    n_first = first.count()
    again = plans.lending_collateral_status(spark, odd_dir, scratch_dir)
    assert again.count() == n_first  # replaced, never appended


def test_lending_job_rejects_bad_inputs(spark, sf_small, scratch_dir):
    good = os.path.join(sf_small, "quotes.parquet")
    for bad, err in [("", ValueError), ("x.txt", ValueError), (os.path.join(scratch_dir, "absent.csv"), FileNotFoundError)]:
        with pytest.raises(err):
            lending_job.run(spark, bad, good, good, scratch_dir)
    with pytest.raises(ValueError):
        files.read_feed(None, good, QUOTE_FEED_SCHEMA)


def test_status_by_day_replaces_only_processed_days(spark, sf_small, scratch_dir):
    full = plans.collateral_status_by_day(spark, sf_small, scratch_dir)
    assert_matches_sql(full, plans.COLLATERAL_STATUS_BY_DAY_SQL, sf_small, "by day")
    before = spark_rows(full)
    days = sorted({r.date for r in full.select("date").distinct().collect() if r.date})[:3]
    # Rerun for three days on pledges with every quantity doubled for those days.
    b, p, q = load_tables(spark, sf_small, "borrowers", "pledges", "quotes")
    from pyspark.sql import functions as F

    p2 = p.withColumn("quantity", F.col("quantity") * 2)
    target = os.path.join(scratch_dir, "collateral_status_by_day")
    lending_job.write_status_by_day(lending_job.status_for_days(b, p2, q, days), target, days)
    after = lending_job.read_status_by_day(spark, target)
    untouched = [r for r in before if r[1] not in days]
    assert_same_rows(spark_rows(after.where(~F.coalesce(F.col("date").isin(days), F.lit(False)))), untouched)
    changed = spark_rows(lending_job.status_for_days(b, p2, q, days))
    assert_same_rows(spark_rows(after.where(F.col("date").isin(days))), changed)


def test_quote_upsert_idempotent_and_order_free(spark, odd_dir, scratch_dir):
    quotes = load_table(spark, odd_dir, "quotes")
    once = upsert_quotes(spark, quotes, os.path.join(scratch_dir, "a"))
    assert_matches_sql(once, plans.LATEST_QUOTES_UPSERT_SQL, odd_dir, "upsert")
    once_rows = spark_rows(once)
    twice = upsert_quotes(spark, quotes, os.path.join(scratch_dir, "a"))
    assert_same_rows(spark_rows(twice), once_rows)
    late, early = quotes.randomSplit([0.5, 0.5], seed=7)
    split = os.path.join(scratch_dir, "b")
    upsert_quotes(spark, late, split)
    assert_same_rows(spark_rows(upsert_quotes(spark, early, split)), once_rows)


def test_asof_valuation_matches_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_matches_sql(plans.collateral_value_asof(spark, folder), plans.COLLATERAL_VALUE_ASOF_SQL, folder, "asof")


def test_asof_hand_cases(spark):
    b = spark.createDataFrame([(1, "n", "e")], BORROWERS_SCHEMA)
    p = spark.createDataFrame(
        [
            (1, "stock", "A", 1, 1.0, "2024-01-06"),  # Saturday: Friday's quotes (two of them)
            (1, "stock", "A", 1, 1.0, "2024-01-01"),  # before the first quote
            (1, "stock", "A", 1, 1.0, "2024/01/06"),  # other layout: no quote
            (1, "stock", "B", 1, 1.0, "2030-01-01"),  # no look-back limit
        ],
        "client_id long, collateral_type string, symbol string, quantity int, collateral_price double, date string",
    )
    q = spark.createDataFrame(
        [
            ("A", 10.0, "2024-01-05", 1.0, 1.0, 1.0, 1.0),
            ("A", 11.0, "2024-01-05", 1.0, 1.0, 1.0, 1.0),
            ("A", 12.0, "2024-01-08", 1.0, 1.0, 1.0, 1.0),
            ("B", 5.0, "2024-12-31", 1.0, 1.0, 1.0, 1.0),
        ],
        QUOTE_FEED_SCHEMA,
    )
    got = sorted(
        ((r.date, r.symbol, r.price, r.quote_date) for r in lending.collateral_value_asof(b, p, q).collect()),
        key=str,
    )
    assert got == sorted(
        [
            ("2024-01-06", "A", 10.0, "2024-01-05"),
            ("2024-01-06", "A", 11.0, "2024-01-05"),
            ("2024-01-01", "A", None, None),
            ("2024/01/06", "A", None, None),
            ("2030-01-01", "B", 5.0, "2024-12-31"),
        ],
        key=str,
    )


def test_csv_and_json_round_trips(spark, odd_dir, scratch_dir):
    csv_back = exports.pledges_csv_roundtrip(spark, odd_dir, scratch_dir)
    assert_matches_sql(csv_back, exports.PLEDGES_CSV_ROUNDTRIP_SQL, odd_dir, "csv")
    assert len([f for f in os.listdir(os.path.join(scratch_dir, "pledges_csv")) if f.endswith(".csv")]) > 1
    json_back = exports.quotes_json_roundtrip(spark, odd_dir, scratch_dir)
    assert_matches_sql(json_back, exports.QUOTES_JSON_ROUNDTRIP_SQL, odd_dir, "json")


def test_csv_reader_binds_by_position_and_nulls_bad_cells(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rows.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up, deliberately malformed rows: a non-number, a short row, a long row.
        fh.write("id, label, extra_header_name\n1,a\nzz,b\n3\n4,d,e\n")
    df = files.read_feed(spark, path, spark.createDataFrame([], "id int, label string").schema)
    assert sorted(spark_rows(df), key=str) == sorted([(1, "a"), (None, "b"), (3, None), (4, "d")], key=str)


def test_csv_round_trip_keeps_text_exact(spark, scratch_dir):
    # Made-up text with the characters a CSV writer tends to damage.
    rows = [("", " lead", "trail ", 'quo"te', "com,ma", "ünï", None), (None, "a\nb", "x", "y", "z", "w", "v")]
    schema = "a string, b string, c string, d string, e string, f string, g string"
    df = spark.createDataFrame(rows, schema).repartition(2)
    path = os.path.join(scratch_dir, "text")
    files.write_csv(df, path, max_rows_per_file=1)
    back = files.read_feed(spark, path, df.schema, "csv")
    assert sorted(spark_rows(back), key=str) == sorted(rows, key=str)


def test_extension_is_case_insensitive(spark, scratch_dir):
    path = os.path.join(scratch_dir, "X.CSV")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("client_id,name,email\n5,Ann,a@x\n")  # a made-up client
    assert spark_rows(files.read_feed(spark, path, BORROWERS_SCHEMA)) == [(5, "Ann", "a@x")]


def test_json_reader_binds_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "q.json")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up quotes: reordered, missing, extra and mistyped fields.
        fh.write('[\n {"date": "2024-01-02", "symbol": "A", "price": 1.5, "extra": 1},\n'
                 ' {"symbol": "B", "price": "oops", "volume": 10}\n]')
    got = sorted(spark_rows(files.read_feed(spark, path, QUOTE_FEED_SCHEMA)), key=str)
    assert got == sorted([("A", 1.5, "2024-01-02", None, None, None, None), ("B", None, None, None, None, None, 10.0)], key=str)


def test_sanitizer_renames_and_rejects_clashes(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a b", "c  d", " e"])
    assert sanitize_columns(df).columns == ["a_b", "c__d", "_e"]
    with pytest.raises(ValueError, match="a_b"):
        sanitized_names(["a b", "a_b"])


def test_json_lines_round_trip(spark, odd_dir, scratch_dir):
    from lendmark.sources.schemas import QUOTES_SCHEMA

    quotes = load_table(spark, odd_dir, "quotes")
    path = os.path.join(scratch_dir, "quotes_jsonl")
    files.write_json_lines(quotes, path)
    back = files.read_feed(spark, path, QUOTES_SCHEMA, "jsonl")
    assert_same_rows(spark_rows(back), spark_rows(quotes), "jsonl")


def test_councils_job_on_arriving_files(spark, sf_small, scratch_dir):
    from lendmark import councils_job
    from lendmark.plans import councils as council_plans
    from lendmark.sources.tables import COUNCIL_LISTS

    paths = {}
    for name in (*COUNCIL_LISTS, "area_prices", "area_volumes"):
        paths[name] = os.path.join(scratch_dir, name, f"{name}.csv")
        files.write_csv_with_bom(load_table(spark, sf_small, name), paths[name])
    report = councils_job.run(
        spark, {n: paths[n] for n in COUNCIL_LISTS}, paths["area_prices"], paths["area_volumes"]
    )
    assert report.columns == ["council", "county", "council_type", "avg_price_nov_2019", "sales_volume_sep_2019"]
    assert_same_rows(spark_rows(report), spark_rows(council_plans.councils_report(spark, sf_small)), "councils files")


def test_large_csv_without_line_breaks_is_split(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rows.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("client_id,name,email\n" + "".join(f"{i},Ann,a@x\n" for i in range(50_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        parts = {flag: files.read_feed(spark, path, BORROWERS_SCHEMA, line_breaks=flag).rdd.getNumPartitions() for flag in (True, False)}
        rows = files.read_feed(spark, path, BORROWERS_SCHEMA, line_breaks=False)
        assert rows.count() == 50_000 and rows.where("client_id IS NULL").isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts[True] == 1 and parts[False] > 3


def test_status_by_day_shuffles_no_derived_columns(spark, sf_small):
    b, p, q = load_tables(spark, sf_small, "borrowers", "pledges", "quotes")
    plan = lending_job.status_for_days(b, p, q)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RebalancePartitions")
    for column in ("collateral_value", "collateral_fluctuation", "price_change"):
        assert column in above and column not in below
