"""Lending valuation: the stored tables against the SQL statements, and
hand-built edge cases whose expected values are worked out by hand."""

from __future__ import annotations

import pytest
from lendmark import lending
from lendmark.plans import lending as plans
from lendmark.sources.schemas import BORROWERS_SCHEMA, PLEDGE_FEED_SCHEMA, QUOTE_FEED_SCHEMA
from tests.sql_check import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.quote_price_change, plans.QUOTE_PRICE_CHANGE_SQL),
        (plans.collateral_value, plans.COLLATERAL_VALUE_SQL),
        (plans.collateral_fluctuation, plans.COLLATERAL_FLUCTUATION_SQL),
        (plans.collateral_status_clean_quotes, plans.COLLATERAL_STATUS_CLEAN_QUOTES_SQL),
    ],
)
def test_lending_jobs_match_sql(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        assert_matches_sql(job(spark, folder), sql, folder, job.__name__)


def _golden_inputs(spark):
    # Made-up clients, quotes and pledges with hand-worked results.
    clients = spark.createDataFrame(
        [(1, "Ann A", "a@x"), (2, "Bob B", "b@x"), (3, "Cy C", "c@x")], BORROWERS_SCHEMA
    )

    def q(sym, day, price, low, vol):
        return (sym, float(price), day, float(price), float(price) + 1,
                None if low is None else float(low), None if vol is None else float(vol))

    quotes = spark.createDataFrame(
        [
            q("A", "2024-02-01", 10, 8, 100),
            q("A", "2024-02-02", 12, 10, 100),
            q("A", "2024-02-05", 11, 5, None),
            q("A", "2024-02-06", 9, 0, 100),
            q("A", "2024-02-07", 7, 4, 100),
            q("B", "2024-02-01", 20, None, 100),
            q("B", "2024-02-02", 22, 18, 100),
        ],
        QUOTE_FEED_SCHEMA,
    )
    pledges = spark.createDataFrame(
        [
            (1, "stock", "A", 10, 1.0, "2024-02-01"),
            (1, "stock", "A", 10, 1.0, "2024-02-02"),
            (1, "stock", "A", 10, 1.0, "2024-02-05"),
            (1, "stock", "A", 10, 1.0, "2024-02-06"),
            (1, "stock", "A", 10, 1.0, "2024-02-07"),
            (2, "stock", "A", 5, 1.0, "2024-02-03"),
            (2, "stock", "B", 5, 1.0, "2024-02-01"),
            (2, "stock", "B", 5, 1.0, "2024-02-02"),
            (9, "stock", "A", 1, 1.0, "2024-02-01"),  # unknown client: dropped
            (None, "stock", "A", 1, 1.0, "2024-02-01"),  # null client: dropped
        ],
        PLEDGE_FEED_SCHEMA,
    )
    return clients, pledges, quotes


def test_quote_moves_golden(spark):
    _, _, quotes = _golden_inputs(spark)
    got = {
        (r.symbol, r.date): (r.prev_close, r.price_change)
        for r in lending.quote_price_change(quotes).collect()
    }
    assert got == {
        ("A", "2024-02-01"): (0.0, 0.0),  # first row: zero divisor
        ("A", "2024-02-02"): (8.0, 0.25),  # lags the low
        ("A", "2024-02-05"): (10.0, -0.5),  # date gap: previous row however old
        ("A", "2024-02-06"): (5.0, -1.0),
        ("A", "2024-02-07"): (0.0, 0.0),  # real zero divisor
        ("B", "2024-02-01"): (0.0, 0.0),  # null low
        ("B", "2024-02-02"): (0.0, 0.0),  # null predecessor
    }


def test_collateral_fluctuation_golden(spark):
    clients, pledges, quotes = _golden_inputs(spark)
    out = lending.collateral_fluctuation(clients, pledges, quotes)
    assert out.columns == lending.COLLATERAL_STATUS_COLUMNS
    got = [
        (r.client_id, r.symbol, r.date, r.quantity, r.collateral_value, r.prev_close,
         r.price_change, r.collateral_fluctuation)
        for r in out.collect()
    ]
    expected = [
        (1, "A", "2024-02-01", 10, 100.0, 0.0, 0.0, 100.0),
        (1, "A", "2024-02-02", 10, 120.0, 8.0, 0.25, 112.0),
        (1, "A", "2024-02-05", 10, 110.0, None, None, None),  # null volume never matches
        (1, "A", "2024-02-06", 10, 90.0, 5.0, -1.0, 85.0),
        (1, "A", "2024-02-07", 10, 70.0, 0.0, 0.0, 70.0),
        (2, "A", "2024-02-03", 5, None, None, None, None),  # no quote that day
        (2, "B", "2024-02-01", 5, 100.0, None, None, None),  # null low never matches
        (2, "B", "2024-02-02", 5, 110.0, 0.0, 0.0, 110.0),
        (3, None, None, None, None, None, None, None),  # client without positions
    ]
    assert_same_rows(got, expected, "golden")


def test_identical_quotes_fan_out_squared(spark):
    clients = spark.createDataFrame([(1, "n", "e")], BORROWERS_SCHEMA)
    pledges = spark.createDataFrame([(1, "stock", "A", 2, 1.0, "2024-02-01")], PLEDGE_FEED_SCHEMA)
    quotes = spark.createDataFrame(
        [("A", 5.0, "2024-02-01", 5.0, 6.0, 4.0, 10.0)] * 2, QUOTE_FEED_SCHEMA
    )
    assert lending.collateral_fluctuation(clients, pledges, quotes).count() == 4
    assert lending.collateral_value(clients, pledges, quotes).count() == 2


def test_quotes_meet_their_moves_in_one_pass(spark):
    nan = float("nan")
    rows = [
        ("A", 5.0, "2024-02-01", 5.0, 6.0, 4.0, 10.0), ("A", 7.0, "2024-02-02", 5.0, 6.0, 3.0, 10.0),
        *[("A", 5.0, "2024-02-02", 5.0, 6.0, 4.0, 10.0)] * 3, *[("A", 5.0, "2024-02-03", 5.0, 6.0, 4.0, None)] * 2,
        *[("B", nan, "2024-02-01", 5.0, 6.0, 2.0, 10.0)] * 2, ("B", 1.0, None, 5.0, 6.0, 4.0, 10.0),
        *[(None, 5.0, "2024-02-01", 5.0, 6.0, 4.0, 10.0)] * 2, ("", 0.0, "", 0.0, 0.0, 0.0, 0.0),
    ]
    reads = spark.sparkContext.accumulator(0)
    quotes = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(lambda row: (reads.add(1), row)[1]), QUOTE_FEED_SCHEMA)
    got = lending.quotes_with_moves(quotes).collect()
    assert reads.value == len(rows)
    plain = spark.createDataFrame(rows, QUOTE_FEED_SCHEMA)
    joined = plain.join(lending.quote_price_change(plain), lending.MOVE_KEY, "left")
    assert sorted(str(r.asDict()) for r in got) == sorted(str(r.asDict()) for r in joined.collect())
    assert len(got) == 1 + 1 + 9 + 2 + 4 + 1 + 2 + 1


def test_same_result_with_and_without_broadcast(spark, sf_small):
    from lendmark.sources.tables import load_tables

    b, p, q = load_tables(spark, sf_small, "borrowers", "pledges", "quotes")
    small = lending.collateral_fluctuation(b, p, q)
    shuffled = lending.collateral_fluctuation(b, p, q, broadcast_rows=None)
    assert_same_rows([tuple(r) for r in small.collect()], [tuple(r) for r in shuffled.collect()])


def test_latest_quotes_keeps_last_landed(spark):
    import datetime as dt

    from lendmark.sources.schemas import QUOTES_SCHEMA

    t0 = dt.datetime(2024, 1, 2, 9, 0)
    rows = [
        ("A", 1.0, "2024-01-02", 1.0, 1.0, 1.0, 1.0, t0),
        ("A", None, "2024-01-02", 2.0, 2.0, 2.0, 2.0, t0 + dt.timedelta(hours=1)),
        ("A", None, "2024-01-02", 2.0, 2.0, 2.0, 2.0, t0 + dt.timedelta(hours=1)),
        ("B", 3.0, "2024-01-02", 3.0, 3.0, 3.0, 3.0, t0),
    ]
    out = lending.latest_quotes(spark.createDataFrame(rows, QUOTES_SCHEMA))
    got = sorted((r.symbol, r.price, r.open) for r in out.collect())
    assert got == [("A", None, 2.0), ("B", 3.0, 3.0)]
    assert out.columns == ["symbol", "price", "date", "open", "high", "low", "volume", "received_at"]
