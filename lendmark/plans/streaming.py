"""Streaming jobs over a folder of stored tables: the ``pledges`` (or
``quotes``) table is read as a landing stream, the other tables are fixed.

Each job runs until the available input is consumed (available-now trigger),
keeps its checkpoint under ``output_dir`` (default: the cluster's shared
folder), and returns its output table.  Rerunning a job on the same inputs
resumes from its checkpoint and finds nothing new, so the table stays as it
was; when an input table was replaced, the job starts afresh.  The ``*_SQL`` constants state each final table in plain SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendmark.plans.analytics import CLIENT_DAILY_COLLATERAL_SQL
from lendmark.plans.lending import COLLATERAL_FLUCTUATION_SQL, LATEST_QUOTES_SQL, QUOTE_PRICE_CHANGE_SQL
from lendmark.plans.quality import ISO_DATE_SQL, PLEDGES_DEDUPLICATED_SQL
from lendmark.plans.risk import LOAN_TO_VALUE_BY_CLIENT_SQL
from lendmark.sources.schemas import COLLATERAL_STATUS_SCHEMA, PLEDGES_SCHEMA
from lendmark.sources.tables import load_tables, table_path
from lendmark.sources.workspace import output_dir_for
from lendmark.streaming import jobs
from lendmark.streaming.landing import checkpoint_dir, fixed_inputs_key, pledge_stream, progress_dir, quote_stream, run, table_glob
from lendmark.streaming.live_valuation import LiveValuation

STREAMING_COLLATERAL_STATUS_SQL = COLLATERAL_FLUCTUATION_SQL.replace(
    "LEFT JOIN pledges p ON p.client_id = b.client_id", "JOIN pledges p ON p.client_id = b.client_id", 1
)

STREAMING_PLEDGE_DEDUP_SQL = PLEDGES_DEDUPLICATED_SQL

STREAMING_SYMBOL_DAY_EXPOSURE_SQL = f"""
SELECT symbol, date, count(*) AS positions, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT client_id) AS clients
FROM pledges
WHERE symbol IS NOT NULL AND date IS NOT NULL AND {ISO_DATE_SQL.format(c='date')}
  AND epoch_us(received_at) <
      (CAST(CAST(try_strptime(date, '%Y-%m-%d') AS DATE) - DATE '1970-01-01' AS BIGINT) + 3) * 86400000000
GROUP BY symbol, date
"""

STREAMING_QUOTE_MOVES_SQL = f"WITH quotes AS ({LATEST_QUOTES_SQL}) {QUOTE_PRICE_CHANGE_SQL}"

STREAMING_CLIENT_DAILY_TOTALS_SQL = CLIENT_DAILY_COLLATERAL_SQL

STREAMING_VALUE_AS_QUOTES_LAND_SQL = """
SELECT p.client_id, p.symbol, p.date, p.quantity, p.received_at, q.price, q.received_at AS quote_received_at,
       CASE WHEN q.received_at IS NOT NULL THEN greatest(p.received_at, q.received_at) END AS valued_at, p.quantity * q.price AS collateral_value
FROM pledges p LEFT JOIN quotes q ON q.symbol = p.symbol AND q.date = p.date
  AND q.received_at BETWEEN p.received_at - INTERVAL 90 DAY AND p.received_at + INTERVAL 2 DAY
WHERE p.client_id IN (SELECT client_id FROM borrowers)
"""

# Pledges that count land before midnight UTC three days after their date.
STREAMING_LOAN_MARGIN_CALLS_SQL = f"""
WITH pledges AS (
  SELECT * FROM main.pledges WHERE {ISO_DATE_SQL.format(c='date')} AND received_at < CAST(try_strptime(date, '%Y-%m-%d') AS TIMESTAMP) + INTERVAL 3 DAY
), d AS (
  SELECT client_id, date, loan_to_value AS r, loan_to_value > 0.8 AS above FROM ({LOAN_TO_VALUE_BY_CLIENT_SQL}) WHERE loan_to_value IS NOT NULL
), o AS (
  SELECT *, above AND NOT coalesce(lag(above) OVER (PARTITION BY client_id ORDER BY date), false) AS opens FROM d
), n AS (SELECT *, CAST(count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY date) AS INTEGER) AS call FROM o),
c AS (
  SELECT client_id, call, min(date) AS opened_date, min(date) FILTER (NOT above) AS closed_date, max(r) FILTER (above) AS peak,
         strftime(CAST(min(date) AS DATE) + INTERVAL 7 DAY, '%Y-%m-%d') AS due
  FROM n WHERE call > 0 GROUP BY ALL
)
SELECT client_id, call, opened_date, CASE WHEN (closed_date IS NULL OR closed_date > due) AND due <= (SELECT max(date) FROM pledges) THEN due END AS escalated_date,
       closed_date, peak
FROM c
"""


def _base(spark: SparkSession, tables_dir: str, output_dir: str | None, job: str, table: str = "pledges", fixed: tuple[str, ...] = ()) -> str:
    """Where a job keeps its results for the tables as they are now: those it streams and the ``fixed`` ones it looks up."""
    base = os.path.join(output_dir or output_dir_for(spark, "streaming", tables_dir), job)
    if fixed:
        base = os.path.join(base, fixed_inputs_key(spark, *[table_path(tables_dir, name) for name in fixed]))
    return progress_dir(spark, base, table_path(tables_dir, table))


def streaming_collateral_status(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Value pledges as they land, appending collateral status rows."""
    base = _base(spark, tables_dir, output_dir, "collateral_status", fixed=("borrowers", "quotes"))
    b, q = load_tables(spark, tables_dir, "borrowers", "quotes")
    out = os.path.join(base, "collateral_status")
    stream = pledge_stream(spark, table_glob(tables_dir, "pledges"))
    run(jobs.start_collateral_status(stream, b, q, out, checkpoint_dir(base, "collateral_status")))
    return spark.read.schema(COLLATERAL_STATUS_SCHEMA).parquet(out)


def streaming_pledge_dedup(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pass each distinct landing pledge row on once."""
    base = _base(spark, tables_dir, output_dir, "pledge_dedup")
    out = os.path.join(base, "pledges_distinct")
    stream = pledge_stream(spark, table_glob(tables_dir, "pledges"))
    run(jobs.start_pledge_dedup(stream, out, checkpoint_dir(base, "pledge_dedup")))
    return spark.read.schema(PLEDGES_SCHEMA).parquet(out)


def streaming_symbol_day_exposure(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-stock, per-day pledge totals, open days included."""
    base = _base(spark, tables_dir, output_dir, "symbol_day_exposure")
    job = jobs.DayExposure(os.path.join(base, "symbol_day_exposure"))
    run(job.start(pledge_stream(spark, table_glob(tables_dir, "pledges")), checkpoint_dir(base, "symbol_day_exposure")))
    return job.read(spark)


def streaming_quote_moves(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current quotes and their moves, maintained as quotes land."""
    base = _base(spark, tables_dir, output_dir, "quote_moves", "quotes")
    job = jobs.QuoteMoves(os.path.join(base, "quote_moves"))
    run(job.start(quote_stream(spark, table_glob(tables_dir, "quotes")), checkpoint_dir(base, "quote_moves")))
    return job.read(spark)


def streaming_client_daily_totals(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each client's daily totals, kept current as pledges land."""
    base = _base(spark, tables_dir, output_dir, "client_daily_totals", fixed=("borrowers", "quotes"))
    b, q = load_tables(spark, tables_dir, "borrowers", "quotes")
    job = jobs.ClientDailyTotals(os.path.join(base, "client_daily_totals"), b, q)
    run(job.start(pledge_stream(spark, table_glob(tables_dir, "pledges")), checkpoint_dir(base, "client_daily_totals")))
    return job.read(spark)


def streaming_loan_margin_calls(spark: SparkSession, tables_dir: str, output_dir: str | None = None, limit: float = 0.8, escalate_after: int = 7) -> DataFrame:
    """Margin calls on clients whose loans outgrow their pledged value, kept current as pledges land."""
    base = _base(spark, tables_dir, output_dir, f"loan_margin_calls_{limit}_{escalate_after}", fixed=("borrowers", "quotes", "loans"))
    fixed = load_tables(spark, tables_dir, "borrowers", "quotes", "loans")
    job = jobs.LoanMarginCalls(os.path.join(base, "loan_margin_calls"), *fixed, limit=limit, escalate_after=escalate_after)
    run(job.start(pledge_stream(spark, table_glob(tables_dir, "pledges")), checkpoint_dir(base, "loan_margin_calls")))
    return job.read(spark)


def streaming_value_as_quotes_land(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, wait_days: int = 2, look_back_days: int = 90
) -> DataFrame:
    """Value pledges while both pledges and quotes are landing, each waiting for its day's quote."""
    # Quotes are streamed too; results start afresh only if a quote file was replaced.
    base = _base(spark, tables_dir, output_dir, f"value_as_quotes_land_{wait_days}_{look_back_days}", fixed=("borrowers",))
    base = progress_dir(spark, os.path.join(base, "quotes"), table_path(tables_dir, "quotes"))
    (borrowers,) = load_tables(spark, tables_dir, "borrowers")
    job = LiveValuation(base, borrowers, wait_days=wait_days, look_back_days=look_back_days)
    streams = pledge_stream(spark, table_glob(tables_dir, "pledges")), quote_stream(spark, table_glob(tables_dir, "quotes"))
    run(job.start(*streams, checkpoint_dir(base, "value_as_quotes_land")))
    return job.read(spark)
