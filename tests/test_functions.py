"""Column expressions and small operators on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendmark.functions.draws import capitals, choice, integer_between, uniform
from lendmark.functions.expressions import (
    date_spine,
    is_iso_date,
    money_sum,
    percent_text_value,
    relative_change,
)
from lendmark.operators.relational import preview, row_counts, stack


def test_relative_change_never_divides_by_zero(spark):
    df = spark.createDataFrame([(10.0, 8.0), (5.0, 0.0), (None, 2.0), (3.0, None)], "cur double, prev double")
    got = [r[0] for r in df.select(relative_change("cur", "prev")).collect()]
    assert got == [0.25, 0.0, 0.0, 0.0]


def test_iso_dates(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-2-01", "2024/02/01", "01-02-2024", "", None, " 2024-02-01"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    assert [r[0] for r in df.select(is_iso_date("d")).collect()] == [True, False, False, False, False, False, False, False]


def test_percent_text(spark):
    texts = ["-1.30%", " 2% ", "+0.5", ".5%", "5.%", "1e3%", "%", "1%%", None, "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(percent_text_value("t")).collect()]
    assert got == [-1.3, 2.0, 0.5, 0.5, 5.0, None, None, None, None, None]


def test_money_sum_ignores_order(spark):
    values = [0.1, 0.2, 0.3, 1e7 + 0.123456789, -0.3, 1234.5678] * 50
    df = spark.createDataFrame([(i % 7, v) for i, v in enumerate(values)], "g int, v double")
    one = df.coalesce(1).agg(money_sum("v")).first()[0]
    many = df.repartition(13).agg(money_sum("v")).first()[0]
    assert one == many
    assert spark.createDataFrame([(None,)], "v double").agg(money_sum("v")).first()[0] is None


def test_date_spine_bounds(spark):
    row = spark.range(1).select(
        date_spine("2024-02-27", "2024-03-01").alias("a"), date_spine("2024-03-01", "2024-02-27").alias("b")
    ).first()
    assert row.a == ["2024-02-27", "2024-02-28", "2024-02-29", "2024-03-01"]
    assert row.b == []


def test_draws_are_seeded_and_in_range(spark):
    ids = spark.range(2000).withColumnRenamed("id", "k")
    drawn = ids.select(
        "k",
        uniform(1, "u", F.col("k")).alias("u"),
        integer_between(4, 7, 1, "n", F.col("k")).alias("n"),
        choice(["a", "b", "c"], 1, "c", F.col("k")).alias("c"),
        capitals(4, 7, 1, "w", F.col("k")).alias("w"),
    )
    rows = drawn.collect()
    assert all(0 <= r.u < 1 and 4 <= r.n <= 7 and r.c in "abc" and 4 <= len(r.w) <= 7 and r.w.isupper() for r in rows)
    assert {r.n for r in rows} == {4, 5, 6, 7} and {r.c for r in rows} == {"a", "b", "c"}
    assert 0.45 < sum(r.u for r in rows) / len(rows) < 0.55
    again = sorted(drawn.repartition(5).collect())
    assert again == sorted(rows)


def test_preview_stack_and_counts(spark):
    a = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(1, "a")], "id int, label string")
    stacked = stack([a, b])
    assert stacked.columns == ["k", "v"] and stacked.count() == 4  # positional, repeats kept
    assert [r.k for r in preview(stacked, 2, [F.col("k"), F.col("v")]).collect()] == [1, 1]
    counts = {r.table_name: r.row_count for r in row_counts({"a": a, "b": b}).collect()}
    assert counts == {"a": 3, "b": 1}
