"""Hand-built edge cases for the quality and analytics rules."""

from __future__ import annotations

import datetime as dt

from lendmark import analytics, quality
from lendmark.sources.schemas import BORROWERS_SCHEMA, PLEDGES_SCHEMA, QUOTES_SCHEMA

T = dt.datetime(2024, 3, 4, 10, 0)


def test_duplicate_quote_keys_treat_nulls_as_equal(spark):
    rows = [
        ("A", 1.0, "2024-03-04", None, 2.0, 0.5, 10.0, T),
        ("A", 1.0, "2024-03-04", None, 2.0, 0.5, 10.0, T + dt.timedelta(hours=1)),  # same values, later
        ("A", 1.5, "2024-03-04", None, 2.0, 0.5, 10.0, T + dt.timedelta(hours=2)),  # restated
        ("a", 1.0, "2024-03-04", None, 2.0, 0.5, 10.0, T),  # another symbol text
        ("B", 1.0, "2024-03-04", 1.0, 1.0, 1.0, 1.0, T),
    ]
    out = quality.duplicate_quote_keys(spark.createDataFrame(rows, QUOTES_SCHEMA)).collect()
    assert [(r.symbol, r.date, r.quote_rows, r.distinct_rows, r.first_received, r.last_received) for r in out] == [
        ("A", "2024-03-04", 3, 2, T, T + dt.timedelta(hours=2))
    ]


def test_unpriced_reasons(spark):
    quotes = spark.createDataFrame([("A", 1.0, "2024-03-04", 1.0, 1.0, 1.0, 1.0, T)], QUOTES_SCHEMA)
    pledges = spark.createDataFrame(
        [
            (1, "stock", "A", 1, 1.0, "2024-03-04", T),  # priced: not listed
            (1, "stock", "A", 1, 1.0, "2024-03-03", T),  # weekend day
            (1, "stock", "a", 1, 1.0, "2024-03-04", T),  # differently cased ticker
            (1, "stock", "A ", 1, 1.0, "2024-03-04", T),  # trailing space
            (1, "stock", None, 1, 1.0, "2024-03-04", T),
            (1, "stock", "A", 1, 1.0, None, T),
        ],
        PLEDGES_SCHEMA,
    )
    got = sorted((r.symbol or "", r.date or "", r.reason) for r in quality.unpriced_positions(pledges, quotes).collect())
    assert got == sorted(
        [
            ("A", "2024-03-03", "no_quote_that_day"),
            ("a", "2024-03-04", "symbol_never_quoted"),
            ("A ", "2024-03-04", "symbol_never_quoted"),
            ("", "2024-03-04", "null_key"),
            ("A", "", "null_key"),
        ]
    )


def test_shared_emails_normalised(spark):
    # Made-up clients and mailboxes for the test.
    rows = [
        (1, "a", " Pip@Example "),
        (2, "b", "pip@example"),
        (3, "c", "PIP@EXAMPLE"),
        (3, "c", "pip@example"),  # the same client twice counts once
        (4, "d", "solo@example"),
        (5, "e", None),
    ]
    out = quality.shared_emails(spark.createDataFrame(rows, BORROWERS_SCHEMA)).collect()
    assert [(r.email, r.clients, r.client_ids) for r in out] == [("pip@example", 3, [1, 2, 3])]


def test_calendar_gaps_skip_weekends_and_ends(spark):
    days = ["2024-03-01", "2024-03-05", "2024-03-08"]  # a Friday, a Tuesday, a Friday
    rows = [("A", 1.0, d, 1.0, 1.0, 1.0, 1.0, T) for d in days] + [("B", 1.0, "2024-03-04", 1.0, 1.0, 1.0, 1.0, T)]
    out = sorted((r.symbol, r.missing_date) for r in quality.quote_calendar_gaps(spark.createDataFrame(rows, QUOTES_SCHEMA)).collect())
    assert out == [("A", "2024-03-04"), ("A", "2024-03-06"), ("A", "2024-03-07")]


def test_position_summary_counts_only_known_clients(spark):
    borrowers = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], BORROWERS_SCHEMA)
    pledges = spark.createDataFrame(
        [
            (1, "stock", "ABC", 1, 1.0, "2024-03-04", T),
            (1, "stock", "abc", 1, 1.0, "2024-03-05", T),  # another symbol text
            (1, "stock", "ABC", 1, 1.0, "2024-03-04", T),  # repeat
            (1, "stock", None, 1, 1.0, None, T),
            (9, "stock", "ABC", 1, 1.0, "2024-03-04", T),  # unknown client
            (None, "stock", "ABC", 1, 1.0, "2024-03-04", T),
        ],
        PLEDGES_SCHEMA,
    )
    got = sorted(tuple(r) for r in analytics.client_position_summary(borrowers, pledges).collect())
    assert got == [(1, 4, 2, 2, "2024-03-04", "2024-03-05"), (2, 0, 0, 0, None, None)]
