"""A hot client with a third of all pledges: with broadcasts off, the shuffled
joins must let adaptive execution split the hot partition, and the result
must equal the broadcast plan's."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from lendmark import analytics, lending
from lendmark.operators import joins
from tests.sql_check import assert_same_rows, spark_rows


@contextmanager
def session_conf(spark, **conf):
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _hot_tables(spark):
    # Made-up tables: client 0 holds a third of the pledges, ticker HOT half of them.
    n = 60_000
    pledges = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 997).cast("long").alias("client_id"),
        F.lit("stock").alias("collateral_type"),
        F.when(F.col("id") % 2 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("T"), (F.col("id") % 50).cast("string"))).alias("symbol"),
        ((F.col("id") % 9 + 1) * 1000).cast("int").alias("quantity"),
        F.lit(1.0).alias("collateral_price"),
        F.date_format(F.date_add(F.lit("2024-01-01"), (F.col("id") % 20).cast("int")), "yyyy-MM-dd").alias("date"),
    )
    borrowers = spark.range(1000).select(
        F.col("id").alias("client_id"), F.concat(F.lit("C"), F.col("id").cast("string")).alias("name"), F.lit("x@y").alias("email")
    )
    syms = spark.range(51).select(
        F.when(F.col("id") == 50, F.lit("HOT")).otherwise(F.concat(F.lit("T"), F.col("id").cast("string"))).alias("symbol")
    )
    quotes = syms.crossJoin(spark.range(20).withColumnRenamed("id", "d")).select(
        "symbol",
        (F.col("d") + 10.0).alias("price"),
        F.date_format(F.date_add(F.lit("2024-01-01"), F.col("d").cast("int")), "yyyy-MM-dd").alias("date"),
        (F.col("d") + 10.0).alias("open"),
        (F.col("d") + 11.0).alias("high"),
        (F.col("d") + 9.0).alias("low"),
        F.lit(100.0).alias("volume"),
    )
    return borrowers, pledges, quotes


def test_hot_client_is_split_not_funnelled(spark):
    borrowers, pledges, quotes = _hot_tables(spark)
    expected = spark_rows(lending.collateral_fluctuation(borrowers, pledges, quotes))
    with session_conf(
        spark,
        **{
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        shuffled = lending.collateral_fluctuation(borrowers, pledges, quotes, broadcast_rows=None)
        got = spark_rows(shuffled)
        final_plan = shuffled._jdf.queryExecution().executedPlan().toString()
        semi = analytics.known_client_pledges(borrowers, pledges, broadcast_rows=None)
        assert len(spark_rows(semi)) == 60_000  # every made-up client is in the master
        semi_plan = semi._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(got, expected, "skewed")
    assert "SortMergeJoin" in final_plan and "skew=true" in final_plan
    assert "skew=true" in semi_plan


def test_lookups_of_few_but_long_rows_are_not_broadcast(spark, monkeypatch):
    lookup = spark.createDataFrame([(i, "x" * 1000, None) for i in range(50)], "id int, name string, note string")
    assert joins.measured_size(lookup) == (50, 50 * (1000 + 3 * 8))
    assert joins.measured_size(lookup.limit(0)) == (0, 0)
    assert joins.bounded_broadcast(lookup) is not lookup
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 50_000)
    assert joins.bounded_broadcast(lookup) is lookup
