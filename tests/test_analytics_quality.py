"""Exposure analytics and data-quality jobs against their SQL statements, plus
hand-built cases for the checks."""

from __future__ import annotations

import datetime as dt

import pytest

from lendmark import quality
from lendmark.plans import analytics as ap
from lendmark.plans import quality as qp
from lendmark.sources.schemas import BORROWERS_SCHEMA, PLEDGES_SCHEMA, QUOTES_SCHEMA
from tests.sql_check import assert_matches_sql

JOBS = [
    (ap.client_daily_collateral, ap.CLIENT_DAILY_COLLATERAL_SQL),
    (ap.symbol_daily_exposure, ap.SYMBOL_DAILY_EXPOSURE_SQL),
    (ap.client_position_summary, ap.CLIENT_POSITION_SUMMARY_SQL),
    (ap.client_symbol_value_change, ap.CLIENT_SYMBOL_VALUE_CHANGE_SQL),
    (ap.top_clients_by_day, ap.TOP_CLIENTS_BY_DAY_SQL),
    (ap.client_top_symbol_share, ap.CLIENT_TOP_SYMBOL_SHARE_SQL),
    (ap.symbol_price_change_stats, ap.SYMBOL_PRICE_CHANGE_STATS_SQL),
    (ap.pledge_price_deviation, ap.PLEDGE_PRICE_DEVIATION_SQL),
    (ap.symbol_value_change, ap.SYMBOL_VALUE_CHANGE_SQL),
    (ap.collateral_by_type, ap.COLLATERAL_BY_TYPE_SQL),
    (ap.quote_coverage_by_symbol, ap.QUOTE_COVERAGE_BY_SYMBOL_SQL),
    (qp.orphan_pledges, qp.ORPHAN_PLEDGES_SQL),
    (qp.clients_without_pledges, qp.CLIENTS_WITHOUT_PLEDGES_SQL),
    (qp.unpriced_positions, qp.UNPRICED_POSITIONS_SQL),
    (qp.duplicate_quote_keys, qp.DUPLICATE_QUOTE_KEYS_SQL),
    (qp.quote_calendar_gaps, qp.QUOTE_CALENDAR_GAPS_SQL),
    (qp.repeated_pledge_rows, qp.REPEATED_PLEDGE_ROWS_SQL),
    (qp.pledges_deduplicated, qp.PLEDGES_DEDUPLICATED_SQL),
    (qp.pledge_quality_report, qp.PLEDGE_QUALITY_REPORT_SQL),
    (qp.pledges_validated, qp.PLEDGES_VALIDATED_SQL),
    (qp.shared_emails, qp.SHARED_EMAILS_SQL),
    (qp.late_pledge_arrivals, qp.LATE_PLEDGE_ARRIVALS_SQL),
    (qp.quote_sanity_violations, qp.QUOTE_SANITY_VIOLATIONS_SQL),
    (qp.load_audit_counts, qp.LOAD_AUDIT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_match_sql(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        assert_matches_sql(job(spark, folder), sql, folder, job.__name__)


T0 = dt.datetime(2024, 3, 1, 12, 0, 0, 123456)


def _pledges(spark):
    # Made-up pledges, several deliberately broken, for the test.
    rows = [
        (1, "stock", "AAA", 1000, 10.0, "2024-03-01", T0),
        (1, "stock", "AAA", 1000, 10.0, "2024-03-01", T0),  # exact repeat
        (1, "stock ", "AAA", 1000, 10.0, "2024-03-01", T0),  # untrimmed type
        (None, "stock", "AAA", 1000, 10.0, "2024-03-01", T0),  # null client
        (7, "stock", "AAA", 1000, 10.0, "2024-03-01", T0),  # unknown client
        (1, "stock", None, 1000, 10.0, "2024-03-01", T0),  # null symbol
        (1, "stock", "ZZZ", 0, None, "2024-03-01", T0),  # unquoted, zero qty, null price
        (1, "bond", "AAA", None, 10.0, "2024/03/01", T0),  # null qty, bad date, not stock
        (1, None, "AAA", 5, 10.0, "2024-02-30", T0),  # impossible day
        (1, None, "AAA", 5, 10.0, "2024-03-02", T0 + dt.timedelta(days=3)),  # late, null type
    ]
    return spark.createDataFrame(rows, PLEDGES_SCHEMA)


def test_quality_report_counts(spark):
    # Made-up client and quote for the test.
    borrowers = spark.createDataFrame([(1, "A", "a@x")], BORROWERS_SCHEMA)
    quotes = spark.createDataFrame([("AAA", 1.0, "2024-03-01", 1.0, 1.0, 1.0, 1.0, T0)], QUOTES_SCHEMA)
    got = {r.check: (r.failing, r.total_rows) for r in quality.pledge_quality_report(borrowers, _pledges(spark), quotes).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        "null_client": 1, "unknown_client": 1, "null_symbol": 1, "unquoted_symbol": 1,
        "untrimmed_text": 1, "null_quantity": 1, "non_positive_quantity": 1, "null_price": 1,
        "bad_date": 2, "not_stock": 2, "repeated_row": 1,
    }
    assert {v[1] for v in got.values()} == {10}


def test_validation_split_is_exact(spark):
    # Made-up client for the test.
    borrowers = spark.createDataFrame([(1, "A", "a@x")], BORROWERS_SCHEMA)
    pledges = _pledges(spark)
    flagged = quality.flag_pledges(borrowers, pledges)
    reasons = sorted((r.reason or "") for r in flagged.collect())
    assert reasons == sorted(["", "", "", "unknown_client", "unknown_client", "null_symbol",
                              "bad_quantity", "bad_quantity", "bad_date", "null_type"])
    ok = quality.accepted(flagged)
    bad = quality.quarantined(flagged).drop("reason")
    assert ok.unionByName(bad).exceptAll(pledges).count() == 0
    assert pledges.exceptAll(ok.unionByName(bad)).count() == 0


def test_late_arrivals_boundary(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [
        (1, "stock", "A", 1, 1.0, "2024-03-01", day + dt.timedelta(days=2) - dt.timedelta(microseconds=1)),
        (1, "stock", "A", 1, 1.0, "2024-03-01", day + dt.timedelta(days=2)),  # exactly at the boundary: late
        (1, "stock", "A", 1, 1.0, "01-03-2024", day),  # other layout: ignored
    ]
    out = quality.late_pledge_arrivals(spark.createDataFrame(rows, PLEDGES_SCHEMA)).collect()
    assert [(r.date, r.pledge_rows, r.late_rows, r.max_delay_hours) for r in out] == [("2024-03-01", 2, 1, 48.0)]


def test_quote_rules_ignore_nulls(spark):
    rows = [
        ("A", 5.0, "2024-01-02", 6.0, 4.0, 7.0, 1.0, T0),  # high < low, high < open, high < price, low > open, low > price
        ("B", None, "2024-01-02", None, None, 1.0, -1.0, T0),  # only negative volume
        ("C", 0.0, "2024-01-02", 1.0, 2.0, 0.5, 1.0, T0),  # zero price, also below the low
        ("D", None, "2024-01-02", None, None, None, None, T0),  # nothing to break
    ]
    out = {r.symbol: r.violations for r in quality.quote_sanity_violations(spark.createDataFrame(rows, QUOTES_SCHEMA)).collect()}
    assert out == {
        "A": ["high_below_low", "high_below_open", "high_below_price", "low_above_open", "low_above_price"],
        "B": ["negative_volume"],
        "C": ["low_above_price", "non_positive_price"],
    }


def test_exact_stats_agree_with_float_moments(spark, sf_medium):
    import math

    from pyspark.sql import functions as F

    from lendmark import analytics, lending
    from lendmark.sources.tables import load_table

    quotes = load_table(spark, sf_medium, "quotes")
    got = {r.symbol: r for r in analytics.symbol_price_change_stats(quotes).collect()}
    moves = lending.quote_price_change(lending.latest_quotes(quotes))
    ref = moves.groupBy("symbol").agg(F.avg("price_change").alias("m"), F.stddev_samp("price_change").alias("s"))
    for r in ref.collect():
        assert math.isclose(got[r.symbol].mean_change, r.m, rel_tol=1e-9, abs_tol=1e-12)
        if r.s is None:
            assert got[r.symbol].stddev_change is None
        else:
            assert math.isclose(got[r.symbol].stddev_change, r.s, rel_tol=1e-9, abs_tol=1e-12)


def test_margin_calls_match_sql_and_brute_force(spark, sf_small, odd_dir):
    from lendmark import analytics

    for folder in (sf_small, odd_dir):
        assert_matches_sql(ap.pledge_margin_calls(spark, folder), ap.PLEDGE_MARGIN_CALLS_SQL, folder, "margin calls")
    # Made-up holding values: 100 -> 89 (call), 89 -> 80.1 (exactly 10%: call), 80.1 -> 80 (no call).
    rows = [(1, "A", d, v) for d, v in [("2024-01-01", 100.0), ("2024-01-02", 89.0), ("2024-01-03", 80.1), ("2024-01-04", 80.0)]]
    valued = spark.createDataFrame(rows, "client_id long, symbol string, date string, collateral_value double")
    got = sorted((r.date, r.prev_date) for r in analytics.margin_calls(valued).collect())
    assert got == [("2024-01-02", "2024-01-01"), ("2024-01-03", "2024-01-02")]
