"""Risk jobs against their SQL statements, and against small cases worked out by hand."""

from __future__ import annotations

import pytest

from lendmark import loans, risk
from tests.sql_check import spark_rows


def _quotes(spark, rows):
    made = [(s, p, d, low, f"{d} 18:00:00") for s, d, low, p in rows]
    df = spark.createDataFrame(made, "symbol string, price double, date string, low double, at string")
    return df.selectExpr("symbol", "price", "date", "low AS open", "low AS high", "low", "1D AS volume", "timestamp(at) AS received_at")


def _lots(spark, rows):
    made = [(1, 7, "stock", "AAA", quantity, 1.0, day, f"{day} {hour}:00:00") for day, quantity, hour in rows]
    columns = "position_id long, client_id long, collateral_type string, symbol string, quantity int, collateral_price double, date string, at string"
    return spark.createDataFrame(made, columns).selectExpr("* EXCEPT (at)", "timestamp(at) AS received_at")


def test_replayed_losses(spark):
    quotes = _quotes(spark, [("AAA", "2024-01-01", 10.0, 10.0), ("AAA", "2024-01-02", 8.0, 8.0), ("AAA", "2024-01-03", 12.0, 12.0)])
    clients = spark.createDataFrame([(7,)], "client_id long")
    pledges = _lots(spark, [("2024-01-01", 10, 20), ("2024-01-03", 10, 20)])
    found = sorted(spark_rows(risk.book_value_at_risk(clients, pledges, quotes)))
    assert [r[:3] for r in found] == [("2024-01-01", 100.0, 1), ("2024-01-03", 120.0, 3)]
    assert [r[3:] for r in found] == [(0.0, 0.0), (pytest.approx(24.0), pytest.approx(24.0))]


def test_lot_periods_and_margin_calls(spark):
    lots = _lots(spark, [("2024-01-01", 10, 20), ("2024-01-02", 99, 20), ("2024-01-02", 10, 21), ("2024-01-04", 4, 20), ("2024-01-05", 10, 20)] * 2)
    periods = [(r.period, r.quantity, r.first_date, r.last_date, r.reports, r.is_latest) for r in risk.lot_history(lots).orderBy("period").collect()]
    assert periods == [
        (1, 10, "2024-01-01", "2024-01-02", 2, False), (2, 4, "2024-01-04", "2024-01-04", 1, False), (3, 10, "2024-01-05", "2024-01-05", 1, True)
    ]
    quotes = _quotes(spark, [("AAA", "2024-01-01", 5.0, 5.0), ("AAA", "2024-01-04", 5.0, 5.0), ("AAA", "2024-01-05", 5.0, 5.0)])
    (call,) = risk.margin_calls_by_position(spark.createDataFrame([(7,)], "client_id long"), lots, quotes).collect()
    assert (call.date, call.prev_date, call.value, call.prev_value, call.fall) == ("2024-01-04", "2024-01-01", 20.0, 50.0, 0.6)


def test_weekends_neither_begin_nor_split_stretches(spark):
    quotes = _quotes(spark, [("AAA", "2024-01-04", 1.0, 1.0), ("AAA", "2024-01-10", 1.0, 1.0), ("BBB", "2024-01-12", 1.0, 1.0)])
    lots = _lots(spark, [("2024-01-06", 5, 20), ("2024-01-20", 5, 20)])
    found = [(r.from_date, r.to_date, r.weekdays) for r in risk.lots_held_without_quotes(lots, quotes).orderBy("from_date").collect()]
    assert found == [("2024-01-08", "2024-01-09", 2), ("2024-01-11", "2024-01-12", 2)]


def test_calls_open_escalate_and_close(spark):
    days = [("2024-01-01", 0.9), ("2024-01-02", None), ("2024-01-03", 1.2), ("2024-01-05", 0.8), ("2024-01-06", 0.81), ("2024-01-13", 2.0)]
    df = spark.createDataFrame([(1, *day) for day in days] + [(2, "2024-01-10", 3.0), (3, "2024-01-10", 0.1)], "client_id long, date string, loan_to_value double")
    found = sorted(map(tuple, loans.margin_calls(df, "2024-01-13").collect()))
    assert found == [
        (1, 1, "2024-01-01", None, "2024-01-05", 1.2), (1, 2, "2024-01-06", "2024-01-13", None, 2.0), (2, 1, "2024-01-10", None, None, 3.0)
    ]
