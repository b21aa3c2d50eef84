"""Properties of the operators on generated inputs, invariance to
partitioning, and the shape of the physical plans."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from lendmark import analytics, lending
from lendmark.operators.joins import asof_keys, keep_all_left
from lendmark.plans import analytics as analytics_plans
from lendmark.plans import lending as lending_plans
from lendmark.plans import quality as quality_plans
from lendmark.sources.tables import load_tables
from tests.sql_check import assert_same_rows, spark_rows

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(0, 4))
dims = st.lists(st.tuples(keys, st.sampled_from(["a", "b", None])), max_size=6)
facts = st.lists(st.tuples(keys, st.integers(-3, 3)), max_size=12)


@SETTINGS
@given(dims, facts)
def test_keep_all_left_is_a_left_join(spark, dim_rows, fact_rows):
    dim = spark.createDataFrame(dim_rows, "k int, label string")
    fact = spark.createDataFrame(fact_rows, "k int, v int")
    got = spark_rows(keep_all_left(dim, fact, "k"))
    expected = spark_rows(dim.join(fact, "k", "left").select("k", "label", "v"))
    assert_same_rows(got, expected, "keep_all_left")


day = st.integers(1, 28).map(lambda d: f"2024-02-{d:02d}")


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["A", "B"]), day), max_size=10),
    st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), day), max_size=10),
)
def test_asof_keys_match_brute_force(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "s string, d string")
    right = spark.createDataFrame(right_rows, "s string, d string")
    got = spark_rows(asof_keys(left, right, "s", "d", "m"))
    expected = []
    for s, d in set(left_rows):
        earlier = [rd for rs, rd in right_rows if rs == s and rd <= d]
        expected.append((s, d, max(earlier) if earlier else None))
    assert_same_rows(got, expected, "asof")


def test_valuation_ignores_input_partitioning(spark, sf_small):
    b, p, q = load_tables(spark, sf_small, "borrowers", "pledges", "quotes")
    one = lending.collateral_fluctuation(b.coalesce(1), p.coalesce(1), q.coalesce(1))
    many = lending.collateral_fluctuation(b.repartition(5), p.repartition(11), q.repartition(3))
    assert_same_rows(spark_rows(one), spark_rows(many), "partitioning")
    daily_one = spark_rows(
        analytics.client_daily_collateral(analytics.valued_pledges(b.coalesce(1), p.coalesce(1), q.coalesce(1)))
    )
    daily_many = spark_rows(
        analytics.client_daily_collateral(analytics.valued_pledges(b.repartition(4), p.repartition(9), q))
    )
    assert sorted(daily_one, key=str) == sorted(daily_many, key=str)  # exact sums: bit-identical


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_plans_stay_in_the_jvm_and_broadcast_lookups(spark, sf_small):
    jobs = [
        lending_plans.collateral_fluctuation,
        lending_plans.collateral_value_asof,
        analytics_plans.symbol_daily_exposure,
        analytics_plans.top_clients_by_day,
        quality_plans.pledge_quality_report,
    ]
    for job in jobs:
        plan = _plan(job(spark, sf_small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__
    flagship = _plan(lending_plans.collateral_fluctuation(spark, sf_small))
    assert "BroadcastHashJoin" in flagship and "SortMergeJoin" not in flagship
    ranked = analytics_plans.top_clients_by_day(spark, sf_small)
    assert "WindowGroupLimit" in _formatted(spark, ranked)


def test_pledge_scan_is_pruned_and_filtered(spark, sf_small):
    text = _formatted(spark, lending_plans.collateral_fluctuation(spark, sf_small))
    pledge_scans = [block for block in text.split("Scan parquet") if "pledges.parquet" in block.split("\n\n")[0]]
    assert pledge_scans
    first = pledge_scans[0].split("\n\n")[0]
    assert "received_at" not in first  # the landing time is never read
    assert "IsNotNull(client_id)" in text
