"""Streaming jobs: final tables equal their batch definitions, whatever the
batching, and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lendmark.plans import streaming as sp
from lendmark.sources.schemas import BORROWERS_SCHEMA, LOANS_SCHEMA, PLEDGES_SCHEMA, QUOTES_SCHEMA
from lendmark.sources.tables import load_table, load_tables
from lendmark.streaming import jobs, partials
from lendmark.streaming.landing import checkpoint_dir, pledge_stream, quote_stream, run
from lendmark.streaming.live_valuation import LiveValuation
from lendmark.streaming.partials import Partials, sums_by
from tests.sql_check import assert_matches_sql, assert_same_rows, spark_rows

FILES = 6


def _land(df, folder, parts):
    """Write ``df`` into ``folder`` as ``parts`` files, one append each, in row order."""
    pos = df.withColumn("_pos", F.monotonically_increasing_id())
    cuts = pos.select(F.percentile_approx("_pos", [i / parts for i in range(1, parts)], 100000)).first()[0]
    bounds = [-1] + list(cuts) + [2**62]
    for lo, hi in zip(bounds, bounds[1:]):
        pos.where((F.col("_pos") > lo) & (F.col("_pos") <= hi)).drop("_pos").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def landing(spark, odd_dir, tmp_path_factory):
    """The odd-row pledges and quotes split into landing files, in two waves."""
    root = str(tmp_path_factory.mktemp("landing"))
    for name in ("pledges", "quotes"):
        df = load_table(spark, odd_dir, name)
        _land(df, os.path.join(root, f"{name}_all"), FILES)
    return root


def _two_waves(spark, landing, name, start, out):
    """Run a job on the first half of the landing files, then restart it from
    its checkpoint with the rest present."""
    src = os.path.join(landing, f"{name}_all")
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    wave = os.path.join(out, "landing")
    os.makedirs(wave)
    for f in files[: len(files) // 2]:
        os.link(os.path.join(src, f), os.path.join(wave, f))
    start(wave)
    for f in files[len(files) // 2:]:
        os.link(os.path.join(src, f), os.path.join(wave, f))
    start(wave)


def test_status_stream_restarts_exactly(spark, landing, odd_dir, scratch_dir):
    b, q = load_tables(spark, odd_dir, "borrowers", "quotes")
    out = os.path.join(scratch_dir, "status")
    ck = checkpoint_dir(scratch_dir, "status")
    _two_waves(spark, landing, "pledges", lambda src: run(jobs.start_collateral_status(pledge_stream(spark, src), b, q, out, ck)), scratch_dir)
    assert_matches_sql(spark.read.parquet(out), sp.STREAMING_COLLATERAL_STATUS_SQL, odd_dir, "status stream")


def test_dedup_stream_passes_each_row_once(spark, landing, odd_dir, scratch_dir):
    out = os.path.join(scratch_dir, "dedup")
    ck = checkpoint_dir(scratch_dir, "dedup")
    _two_waves(spark, landing, "pledges", lambda src: run(jobs.start_pledge_dedup(pledge_stream(spark, src), out, ck)), scratch_dir)
    assert_matches_sql(spark.read.parquet(out), sp.STREAMING_PLEDGE_DEDUP_SQL, odd_dir, "dedup stream")


def test_day_exposure_any_batching(spark, landing, odd_dir, scratch_dir):
    job = jobs.DayExposure(os.path.join(scratch_dir, "exposure"))
    ck = checkpoint_dir(scratch_dir, "exposure")
    _two_waves(spark, landing, "pledges", lambda src: run(job.start(pledge_stream(spark, src), ck)), scratch_dir)
    assert_matches_sql(job.read(spark), sp.STREAMING_SYMBOL_DAY_EXPOSURE_SQL, odd_dir, "exposure stream")
    late = sum(r.late_rows for r in job.late_rows(spark).collect())
    assert late > 0


def test_client_totals_any_batching(spark, landing, odd_dir, scratch_dir):
    b, q = load_tables(spark, odd_dir, "borrowers", "quotes")
    job = jobs.ClientDailyTotals(os.path.join(scratch_dir, "totals"), b, q)
    ck = checkpoint_dir(scratch_dir, "totals")
    _two_waves(spark, landing, "pledges", lambda src: run(job.start(pledge_stream(spark, src), ck)), scratch_dir)
    assert_matches_sql(job.read(spark), sp.STREAMING_CLIENT_DAILY_TOTALS_SQL, odd_dir, "client totals stream")


def test_quote_moves_any_batching(spark, landing, odd_dir, scratch_dir):
    job = jobs.QuoteMoves(os.path.join(scratch_dir, "moves"))
    ck = checkpoint_dir(scratch_dir, "moves")
    _two_waves(spark, landing, "quotes", lambda src: run(job.start(quote_stream(spark, src), ck)), scratch_dir)
    assert_matches_sql(job.read(spark), sp.STREAMING_QUOTE_MOVES_SQL, odd_dir, "quote moves stream")


@pytest.mark.parametrize(
    "runner,sql",
    [
        (sp.streaming_collateral_status, sp.STREAMING_COLLATERAL_STATUS_SQL),
        (sp.streaming_pledge_dedup, sp.STREAMING_PLEDGE_DEDUP_SQL),
        (sp.streaming_symbol_day_exposure, sp.STREAMING_SYMBOL_DAY_EXPOSURE_SQL),
        (sp.streaming_quote_moves, sp.STREAMING_QUOTE_MOVES_SQL),
        (sp.streaming_client_daily_totals, sp.STREAMING_CLIENT_DAILY_TOTALS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_table_runners_and_rerun(spark, sf_small, scratch_dir, runner, sql):
    first = runner(spark, sf_small, scratch_dir)
    assert_matches_sql(first, sql, sf_small, runner.__name__)
    rows = spark_rows(first)
    assert_same_rows(spark_rows(runner(spark, sf_small, scratch_dir)), rows, "rerun")


def test_retried_batch_counts_once(spark, scratch_dir):
    table = Partials(os.path.join(scratch_dir, "partials"), sums_by("k"))
    for batch_id, n in [(0, 1), (1, 3), (1, 3), (2, 7)]:  # batch 1 is delivered again after a failure
        table.add(spark.createDataFrame([("a", n)], "k string, n bigint"), batch_id)
    assert table.read(spark).agg(F.sum("n")).first()[0] == 11


def test_many_batches_leave_few_partitions(spark, scratch_dir):
    path, kept = os.path.join(scratch_dir, "partials"), {}
    table = Partials(path, sums_by("k"), merge_every=3)
    assert table.read(spark) is None
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 5, 6, 7, 8, 9, 9, 10]:  # some are delivered twice
        if batch_id == 7:
            table = Partials(path, sums_by("k"), merge_every=3)  # a restart
        rows = [] if batch_id in (0, 4) else [("a", batch_id, None), (None, 1, 2)]
        table.add(spark.createDataFrame(rows, "k string, n int, m bigint"), batch_id)
        kept[batch_id] = rows
    every = [row for rows in kept.values() for row in rows]
    stored = table.read(spark)
    assert stored.select("batch").distinct().count() == 3  # the merged one, 9 and 10
    assert stored.schema["n"].dataType.simpleString() == "int"
    found = {r.k: (r.n, r.m) for r in stored.groupBy("k").agg(F.sum("n").alias("n"), F.sum("m").alias("m")).collect()}
    assert found == {"a": (sum(n for k, n, _ in every if k), None), None: (len(every) // 2, len(every))}
    with pytest.raises(ValueError):
        table.add(spark.createDataFrame([("a", 1, 1)], "k string, n int, m bigint"), 0)


@pytest.mark.parametrize("kind", ["exposure", "totals", "moves"])
def test_totals_stay_right_when_batches_are_merged(spark, landing, odd_dir, scratch_dir, kind):
    b, q = load_tables(spark, odd_dir, "borrowers", "quotes")
    job, stream, sql = {
        "exposure": lambda: (jobs.DayExposure(scratch_dir), pledge_stream, sp.STREAMING_SYMBOL_DAY_EXPOSURE_SQL),
        "totals": lambda: (jobs.ClientDailyTotals(scratch_dir, b, q), pledge_stream, sp.STREAMING_CLIENT_DAILY_TOTALS_SQL),
        "moves": lambda: (jobs.QuoteMoves(scratch_dir), quote_stream, sp.STREAMING_QUOTE_MOVES_SQL),
    }[kind]()
    table = job.quotes if kind == "moves" else job.partials
    table.merge_every = 2
    source = os.path.join(landing, "quotes_all" if kind == "moves" else "pledges_all")
    run(job.start(stream(spark, source, 1), checkpoint_dir(scratch_dir, kind)))  # one file a batch
    assert table.read(spark).where("batch = -1").count() > 0
    assert_matches_sql(job.read(spark), sql, odd_dir, f"{kind} stream, merged")


def _pledges(spark, rows):
    """Made-up pledges from (client_id, quantity, date, received_at)."""
    made = [(c, "stock", "AAA", q, 1.0, d, datetime.fromisoformat(r)) for c, q, d, r in rows]
    return spark.createDataFrame(made, PLEDGES_SCHEMA)


def test_exposure_has_open_days_and_starts_afresh_with_replaced_input(spark, scratch_dir):
    tables, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "out")
    folder = os.path.join(tables, "pledges.parquet")
    read = lambda: {(r.date, r.positions) for r in sp.streaming_symbol_day_exposure(spark, tables, out).collect()}
    _pledges(spark, [(1, 5, "2024-03-01", "2024-03-01 09:00"), (1, 5, "2024-03-08", "2024-03-08 09:00")]).write.parquet(folder)
    assert read() == {("2024-03-01", 1), ("2024-03-08", 1)}
    _pledges(spark, [(2, 5, "2024-03-08", "2024-03-08 10:00")]).write.mode("append").parquet(folder)
    assert read() == {("2024-03-01", 1), ("2024-03-08", 2)}
    _pledges(spark, [(3, 5, "2024-03-09", "2024-03-09 10:00")]).write.mode("overwrite").parquet(folder)
    assert read() == {("2024-03-09", 1)}


def test_small_files_share_a_batch(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    _land(_pledges(spark, [(i, 5, "2024-03-01", "2024-03-01 09:00") for i in range(40)]), folder, 4)
    batches = []
    stream = pledge_stream(spark, folder).writeStream.foreachBatch(lambda df, i: batches.append(df.count()))
    run(stream.option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(availableNow=True).start())
    assert batches == [40]


def test_margin_calls_survive_a_restart(spark, landing, odd_dir, scratch_dir):
    fixed = load_tables(spark, odd_dir, "borrowers", "quotes", "loans")
    job = jobs.LoanMarginCalls(os.path.join(scratch_dir, "calls"), *fixed)
    ck = checkpoint_dir(scratch_dir, "calls")
    _two_waves(spark, landing, "pledges", lambda src: run(job.start(pledge_stream(spark, src), ck)), scratch_dir)
    assert_matches_sql(job.read(spark), sp.STREAMING_LOAN_MARGIN_CALLS_SQL, odd_dir, "margin calls")


def test_live_valuation_survives_a_restart(spark, landing, odd_dir, scratch_dir):
    """Half of the pledges and all but the last quotes come first; the rest finds its partners later."""
    job = LiveValuation(os.path.join(scratch_dir, "valued"), *load_tables(spark, odd_dir, "borrowers"))
    waves = {name: os.path.join(scratch_dir, name) for name in ("pledges", "quotes")}
    for half in (0, 1):
        for name, folder in waves.items():
            os.makedirs(folder, exist_ok=True)
            src = os.path.join(landing, f"{name}_all")
            for f in sorted(f for f in os.listdir(src) if f.endswith(".parquet"))[half::2]:
                os.link(os.path.join(src, f), os.path.join(folder, f))
        streams = pledge_stream(spark, waves["pledges"]), quote_stream(spark, waves["quotes"])
        run(job.start(*streams, checkpoint_dir(scratch_dir, "valued")))
    assert_matches_sql(job.read(spark), sp.STREAMING_VALUE_AS_QUOTES_LAND_SQL, odd_dir, "live valuation")


def test_live_valuation_settles_pledges_whose_wait_is_over(spark, scratch_dir):
    job = LiveValuation(scratch_dir, spark.createDataFrame([(1,)], "client_id long"), disorder_days=1)
    columns = "is_pledge boolean, client_id long, symbol string, date string, quantity int, received_at string, price double"
    batches = [
        [(True, 1, "A", "d", 2, "2024-01-01", None), (True, 1, "B", "d", 3, "2024-01-01", None), (True, 9, "A", "d", 3, "2024-01-01", None)],
        [(False, None, "A", "d", None, "2024-01-03", 5.0), (False, None, "B", "d", None, "2024-01-04", 7.0)],
        [(True, 1, "A", "d", 4, "2024-02-01", None)],
    ]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, columns).withColumn("received_at", F.col("received_at").cast("timestamp"))
        for _ in range(2):  # a repeated batch changes nothing
            job.process(df, i)
    assert sorted((r.symbol, r.quantity, r.collateral_value) for r in job.read(spark).collect()) == [("A", 2, 10.0), ("A", 4, 20.0), ("B", 3, None)]
    assert job._stored_pledges(spark).count() == 3 and spark.read.parquet(job.results).count() == 3


def test_totals_follow_replaced_quotes(spark, odd_dir, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    for name in ("borrowers", "pledges", "quotes"):
        load_table(spark, odd_dir, name).write.parquet(os.path.join(tables, f"{name}.parquet"))
    total = lambda: sp.streaming_client_daily_totals(spark, tables, os.path.join(scratch_dir, "out")).agg(F.sum("total_value")).first()[0]
    before = total()
    load_table(spark, odd_dir, "quotes").withColumn("price", 2 * F.col("price")).write.mode("overwrite").parquet(os.path.join(tables, "quotes.parquet"))
    assert total() == pytest.approx(2 * before)


def test_grouping_stored_rows_is_spread_by_their_number(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(partials, "ROWS_PER_TASK", 10)
    rows = spark.range(100).selectExpr("CAST(NULL AS STRING) AS day", "'A' AS symbol", "'2024-01-01' AS date", "id AS client_id", "1 AS n", "2 AS q", "1 AS qn")
    assert partials.dealt(rows, "client_id").rdd.getNumPartitions() == 11
    totals = jobs.DayExposure._totals(rows)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan.split("HashAggregate")[-1]  # dealt out before any grouping
    assert [tuple(r)[1:] for r in totals.collect()] == [("A", "2024-01-01", 100, 200, 100)]


def test_distinct_rows_of_batches(spark, scratch_dir):
    frame = lambda *rows: spark.createDataFrame(rows, "a long, b string")
    table = partials.DistinctRows(os.path.join(scratch_dir, "seen"), frame((1, "x")).schema)
    new = lambda batch_id, *rows: sorted(map(str, table.add(frame(*rows), batch_id).collect()))
    said = lambda *rows: sorted(map(str, frame(*rows).collect()))
    assert new(0, (1, "x"), (1, "x"), (2, None)) == said((1, "x"), (2, None))
    for _ in range(2):  # the second time as after a stop
        assert new(1, (2, None), (None, None), (1, "y"), (1, "x")) == said((None, None), (1, "y"))
    assert new(2, (None, None), (1, "y")) == []
    assert new(3, (None, None), (3, "z")) == said((3, "z"))


def test_margin_calls_keep_seen_pledges_in_files(spark, landing, odd_dir, scratch_dir):
    job = jobs.LoanMarginCalls(os.path.join(scratch_dir, "calls"), *load_tables(spark, odd_dir, "borrowers", "quotes", "loans"))
    ck = checkpoint_dir(scratch_dir, "calls")
    _two_waves(spark, landing, "pledges", lambda src: run(job.start(pledge_stream(spark, src), ck)), scratch_dir)
    assert os.path.exists(os.path.join(scratch_dir, "calls", "pledges_seen"))
    assert not os.path.exists(os.path.join(ck, "state"))  # no state in the executors' memory
    assert_matches_sql(job.read(spark), sp.STREAMING_LOAN_MARGIN_CALLS_SQL, odd_dir, "margin calls stream")


def test_day_exposure_reads_landed_rows_twice(spark, scratch_dir):
    rows = [(1, 5, "2024-03-01", "2024-03-01 09:00"), (1, None, "2024-03-01", "2024-03-02 09:00"), (None, 2, "2024-03-01", "2024-03-03 09:00"),
            (2, 5, "2024-03-01", "2024-03-04 00:00"), (2, 5, "2024-02-30", "2024-03-01 09:00"), (2, 5, None, "2024-03-01 09:00"), (3, 7, "2024-03-04", "2024-03-04 09:00")]
    made, reads = _pledges(spark, rows).collect(), spark.sparkContext.accumulator(0)
    job = jobs.DayExposure(scratch_dir)
    job.process(spark.createDataFrame(spark.sparkContext.parallelize(made, 2).map(lambda row: (reads.add(1), row)[1]), PLEDGES_SCHEMA), 0)
    assert reads.value == 2 * len(rows)
    exposure = lambda: sorted(tuple(r) for r in job.read(spark).collect())
    assert exposure() == [("AAA", "2024-03-01", 3, 7, 1), ("AAA", "2024-03-04", 1, 7, 1)]
    assert [tuple(r) for r in job.late_rows(spark).collect()] == [("2024-03-01", 1)]
    assert [r.date for r in spark.read.parquet(job.result).collect()] == ["2024-03-01"]  # the other day is open
    job.process(_pledges(spark, [(4, 1, "2024-03-01", "2024-03-03 10:00")]), 1)  # counted, though its day is closed
    assert exposure() == [("AAA", "2024-03-01", 4, 8, 2), ("AAA", "2024-03-04", 1, 7, 1)]
    job.process(_pledges(spark, []), 2)
    assert len(exposure()) == 2


def test_margin_calls_read_quotes_once_a_batch(spark, scratch_dir):
    made, reads = [("AAA", 1.0, "2024-03-01", 1.0, 1.0, 1.0, 1.0, datetime(2024, 3, 1)), ("AAA", 2.0, "2024-03-01", 1.0, 1.0, 1.0, 1.0, datetime(2024, 3, 2))], spark.sparkContext.accumulator(0)
    quotes = spark.createDataFrame(spark.sparkContext.parallelize(made, 1).map(lambda row: (reads.add(1), row)[1]), QUOTES_SCHEMA)
    borrowers = spark.createDataFrame([(1, "Ann", "a@x")], BORROWERS_SCHEMA)  # a made-up client
    loans = spark.createDataFrame([(1, 1, 90.0, "2024-03-01", None)], LOANS_SCHEMA)
    job = jobs.LoanMarginCalls(scratch_dir, borrowers, quotes, loans)
    calls = lambda: [tuple(r) for r in job.read(spark).collect()]
    job.process(_pledges(spark, [(1, 50, "2024-03-01", "2024-03-01 09:00"), (1, 50, "2024-02-30", "2024-03-01 09:00"), (1, 50, "2024-03-01", "2024-03-04 00:00")]), 0)
    assert calls() == [(1, 1, "2024-03-01", None, None, 0.9)]
    job.process(_pledges(spark, [(1, 50, "2024-03-01", "2024-03-01 09:00"), (1, 50, "2024-03-01", "2024-03-01 10:00")]), 1)  # the first is sent again
    assert calls() == []
    assert reads.value == 3 * len(made)  # once to check their size, and once a batch
