"""Sketch estimates within their error allowances, and the generators'
ranges, cardinalities, reproducibility and the load-test run's laws."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lendmark import analytics, synthetic
from lendmark.functions.expressions import is_iso_date
from lendmark.plans import sketches as sp
from lendmark.plans import synthetic as gp
from lendmark.sources.tables import load_tables


def test_distinct_estimates_within_bounds(spark, sf_medium, odd_dir):
    for folder in (sf_medium, odd_dir):
        (p,) = load_tables(spark, folder, "pledges")
        exact = dict(
            p.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.countDistinct("client_id")).collect()
        )
        est = dict(sp.approx_distinct_clients_per_symbol(spark, folder).collect())
        assert est.keys() == exact.keys()
        for sym, n in exact.items():
            assert est[sym] == n if n <= 100 else abs(est[sym] - n) <= 0.05 * n, (sym, n, est[sym])
        exact_d = dict(p.where(is_iso_date("date")).groupBy("date").agg(F.countDistinct("client_id")).collect())
        est_d = dict(sp.approx_daily_distinct_clients(spark, folder).collect())
        assert est_d.keys() == exact_d.keys()
        assert all(abs(est_d[d] - n) <= 0.05 * n for d, n in exact_d.items())


def test_quantiles_within_rank_error(spark, sf_medium):
    b, p, q = load_tables(spark, sf_medium, "borrowers", "pledges", "quotes")
    values = analytics.valued_pledges(b, p, q).where(
        F.col("symbol").isNotNull() & F.col("collateral_value").isNotNull()
    )
    groups: dict = {}
    for r in values.select("symbol", "collateral_value").collect():
        groups.setdefault(r.symbol, []).append(r.collateral_value)
    out = {r.symbol: r for r in sp.approx_value_quantiles(spark, sf_medium).collect()}
    assert out.keys() == groups.keys()
    for sym, vals in groups.items():
        n = len(vals)
        for qv, v in ((0.5, out[sym].p50), (0.9, out[sym].p90), (0.99, out[sym].p99)):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert v in vals
            assert below <= qv * n + 0.01 * n and at_or_below >= qv * n - 0.01 * n


def test_heavy_symbols_exact_threshold(spark, odd_dir):
    (p,) = load_tables(spark, odd_dir, "pledges")
    counts = dict(p.where(F.col("symbol").isNotNull()).groupBy("symbol").count().collect())
    total = sum(counts.values())
    got = dict(sp.approx_heavy_symbols(spark, odd_dir).collect())
    assert got == {s: c for s, c in counts.items() if c * 100 >= total}
    from tests.sql_check import assert_matches_sql

    assert_matches_sql(sp.approx_heavy_symbols(spark, odd_dir), sp.APPROX_HEAVY_SYMBOLS_SQL, odd_dir, "heavy")


NAME = re.compile(r"^(John|Javier|Thomas|Wright|Electra|Pip|Shadowman) [A-Z]{4,7}$")
EMAIL = re.compile(r"^(john|javier|thomas|wright|electra|pip|shadowman)[a-z]{4,7}@(gmail|yahoo|hotmail|aol)$")


def test_synthetic_clients_and_quotes(spark, sf_small):
    clients = gp.synth_clients(spark, sf_small).collect()
    (b,) = load_tables(spark, sf_small, "borrowers")
    assert len(clients) == b.select("client_id").distinct().count()
    assert all(NAME.match(r.name) and EMAIL.match(r.email) for r in clients)
    quotes = gp.synth_quotes(spark, sf_small).collect()
    assert all(95 <= r.open <= 150 and r.price == r.open and r.open <= r.high <= r.open + 8 for r in quotes)
    assert all(r.open - 30 <= r.low <= r.open and 10000 <= r.volume <= 20000 and r.volume == int(r.volume) for r in quotes)
    assert len({(r.symbol, r.date) for r in quotes}) == len(quotes)
    assert {r.date for r in quotes} == {f"2024-02-0{d}" for d in range(1, 7)}


def test_generation_ignores_partitioning(spark, sf_small):
    b, q = load_tables(spark, sf_small, "borrowers", "quotes")
    one = synthetic.synth_collaterals(b.coalesce(1), q.coalesce(1), seed=3).collect()
    many = synthetic.synth_collaterals(b.repartition(7), q.repartition(5), seed=3).collect()
    assert sorted(one, key=str) == sorted(many, key=str)
    other_seed = synthetic.synth_collaterals(b, q, seed=4).collect()
    assert sorted(one, key=str) != sorted(other_seed, key=str)
    assert all(r.quantity * 10000 <= r.collateral_price <= r.quantity * 10000 + 10.545 for r in one)


def test_empty_day_range(spark, sf_small):
    b, q = load_tables(spark, sf_small, "borrowers", "quotes")
    assert synthetic.synth_collaterals(b, q, first_day="2024-03-01", last_day="2024-02-27").count() == 0
    assert synthetic.synth_quotes(q, first_day="2024-02-27", last_day="2024-03-01").select("date").distinct().count() == 4


def test_synthetic_lending_run_laws(spark, sf_small, scratch_dir):
    out = gp.synthetic_lending_run(spark, sf_small, scratch_dir)
    (b,) = load_tables(spark, sf_small, "borrowers")
    ids = b.select("client_id").distinct().count()
    rows = out.collect()
    assert len(rows) == ids * 9 * 6
    assert all(r.price is not None and r.collateral_value == r.quantity * r.price for r in rows)
    first = [r for r in rows if r.date == "2024-02-01"]
    assert all(r.prev_close == 0 and r.price_change == 0 and r.collateral_fluctuation == r.collateral_value for r in first)
    lows = {(r.symbol, r.date): r.low for r in rows}
    later = [r for r in rows if r.date == "2024-02-03"]
    assert all(r.prev_close == lows[(r.symbol, "2024-02-02")] for r in later if (r.symbol, "2024-02-02") in lows)
