"""Exposure analytics jobs over a folder of stored tables.

The ``*_SQL`` constants state the same results in plain SQL over tables of
the same names, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmark import analytics
from lendmark.plans.lending import COLLATERAL_VALUE_SQL, LATEST_QUOTES_SQL, QUOTE_PRICE_CHANGE_SQL
from lendmark.sources.tables import load_tables

CLIENT_DAILY_COLLATERAL_SQL = f"""
SELECT client_id, date, count(*) AS positions, count(collateral_value) AS priced_positions,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(CAST(CAST(collateral_value AS VARCHAR) AS DECIMAL(38, 9))) AS DOUBLE) AS total_value
FROM ({COLLATERAL_VALUE_SQL}) cv
WHERE date IS NOT NULL
GROUP BY client_id, date
"""

SYMBOL_DAILY_EXPOSURE_SQL = f"""
SELECT symbol, date, count(DISTINCT client_id) AS clients, count(*) AS positions,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(CAST(CAST(collateral_value AS VARCHAR) AS DECIMAL(38, 9))) AS DOUBLE) AS total_value
FROM ({COLLATERAL_VALUE_SQL}) cv
WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date
"""

CLIENT_POSITION_SUMMARY_SQL = """
SELECT b.client_id, count(p.client_id) AS pledge_rows, count(DISTINCT p.symbol) AS symbols,
       count(DISTINCT p.date) AS days, min(p.date) AS first_date, max(p.date) AS last_date
FROM borrowers b LEFT JOIN pledges p ON p.client_id = b.client_id
GROUP BY b.client_id
"""

CLIENT_SYMBOL_VALUE_CHANGE_SQL = f"""
WITH d AS (
  SELECT client_id, symbol, date, CAST(sum(CAST(CAST(collateral_value AS VARCHAR) AS DECIMAL(38, 9))) AS DOUBLE) AS day_value
  FROM ({COLLATERAL_VALUE_SQL}) cv
  WHERE client_id IS NOT NULL AND symbol IS NOT NULL AND date IS NOT NULL
  GROUP BY client_id, symbol, date
)
SELECT client_id, symbol, date, day_value,
       lag(date) OVER w AS prev_date, lag(day_value) OVER w AS prev_value,
       day_value - lag(day_value) OVER w AS value_change
FROM d
WINDOW w AS (PARTITION BY client_id, symbol ORDER BY date)
"""

TOP_CLIENTS_BY_DAY_SQL = f"""
SELECT date, CAST(value_rank AS INTEGER) AS value_rank, client_id, total_value FROM (
  SELECT date, client_id, total_value,
         row_number() OVER (PARTITION BY date ORDER BY total_value DESC, client_id ASC) AS value_rank
  FROM ({CLIENT_DAILY_COLLATERAL_SQL}) d
  WHERE total_value IS NOT NULL
) t WHERE value_rank <= 10
"""

CLIENT_TOP_SYMBOL_SHARE_SQL = f"""
WITH s AS (
  SELECT client_id, date, symbol, sum(CAST(CAST(collateral_value AS VARCHAR) AS DECIMAL(38, 9))) AS v
  FROM ({COLLATERAL_VALUE_SQL}) cv
  WHERE client_id IS NOT NULL AND symbol IS NOT NULL AND date IS NOT NULL
    AND collateral_value IS NOT NULL
  GROUP BY client_id, date, symbol
), r AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, date ORDER BY v DESC, symbol ASC) AS rn,
         sum(v) OVER (PARTITION BY client_id, date) AS total_value
  FROM s
)
SELECT client_id, date, symbol AS top_symbol, CAST(v AS DOUBLE) AS top_value,
       CAST(total_value AS DOUBLE) AS total_value, CAST(v AS DOUBLE) / CAST(total_value AS DOUBLE) AS share
FROM r WHERE rn = 1 AND total_value > 0
"""

SYMBOL_PRICE_CHANGE_STATS_SQL = f"""
WITH quotes AS ({LATEST_QUOTES_SQL}),
m AS ({QUOTE_PRICE_CHANGE_SQL}),
mm AS (
  SELECT *, CAST(sum(CAST(CAST(price_change AS VARCHAR) AS DECIMAL(38, 18))) OVER (PARTITION BY symbol) AS DOUBLE)
            / count(price_change) OVER (PARTITION BY symbol) AS mu
  FROM m
)
SELECT symbol, count(*) AS quotes, min(mu) AS mean_change,
       CASE WHEN count(price_change) > 1 THEN sqrt(
         CAST(sum(CAST(CAST((price_change - mu) * (price_change - mu) AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE)
         / (count(price_change) - 1)) END AS stddev_change,
       min(price_change) AS min_change, max(price_change) AS max_change
FROM mm
GROUP BY symbol
"""

PLEDGE_PRICE_DEVIATION_SQL = """
SELECT p.symbol, count(*) AS pairs,
       CAST(sum(CAST(CAST(p.collateral_price / q.price AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) / count(*) AS mean_ratio,
       min(p.collateral_price / q.price) AS min_ratio, max(p.collateral_price / q.price) AS max_ratio
FROM pledges p JOIN quotes q ON q.symbol = p.symbol AND q.date = p.date
WHERE p.collateral_price IS NOT NULL AND q.price IS NOT NULL AND q.price <> 0
GROUP BY p.symbol
"""

SYMBOL_VALUE_CHANGE_SQL = f"""
SELECT symbol, date, total_value, lag(date) OVER w AS prev_date,
       lag(total_value) OVER w AS prev_value, total_value - lag(total_value) OVER w AS value_change
FROM ({SYMBOL_DAILY_EXPOSURE_SQL}) e
WHERE total_value IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""

COLLATERAL_BY_TYPE_SQL = """
SELECT p.collateral_type, count(*) AS positions, CAST(sum(p.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(CAST(p.quantity * q.price AS VARCHAR) AS DECIMAL(38, 9))) AS DOUBLE) AS total_value
FROM pledges p LEFT JOIN quotes q ON q.symbol = p.symbol AND q.date = p.date
WHERE p.client_id IN (SELECT client_id FROM borrowers)
GROUP BY p.collateral_type
"""

QUOTE_COVERAGE_BY_SYMBOL_SQL = """
SELECT symbol, count(*) AS pledge_rows, CAST(sum(CASE WHEN quoted THEN 1 ELSE 0 END) AS BIGINT) AS quoted_rows,
       CAST(sum(CASE WHEN quoted THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS coverage
FROM (
  SELECT p.symbol, EXISTS (SELECT 1 FROM quotes q WHERE q.symbol = p.symbol AND q.date = p.date) AS quoted
  FROM pledges p WHERE p.symbol IS NOT NULL
) t
GROUP BY symbol
"""


def _valued(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, p, q = load_tables(spark, tables_dir, "borrowers", "pledges", "quotes")
    return analytics.valued_pledges(b, p, q)


def client_daily_collateral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's pledged collateral value per valuation day."""
    return analytics.client_daily_collateral(_valued(spark, tables_dir))


def symbol_daily_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pledged quantity, value and clients per stock and day."""
    return analytics.symbol_daily_exposure(_valued(spark, tables_dir))


def client_position_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client's pledge profile: rows, stocks, days, first and last day."""
    b, p = load_tables(spark, tables_dir, "borrowers", "pledges")
    return analytics.client_position_summary(b, p)


def client_symbol_value_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day value change of each client's holding of each stock."""
    return analytics.client_symbol_value_change(_valued(spark, tables_dir))


def top_clients_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten clients with the largest collateral value each day."""
    return analytics.top_clients_by_day(client_daily_collateral(spark, tables_dir))


def client_top_symbol_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and day, the stock carrying the largest share of value."""
    return analytics.client_top_symbol_share(_valued(spark, tables_dir))


def symbol_price_change_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of daily relative quote moves per stock."""
    (q,) = load_tables(spark, tables_dir, "quotes")
    return analytics.symbol_price_change_stats(q)


def pledge_price_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded pledge price against the day's quote, per stock."""
    p, q = load_tables(spark, tables_dir, "pledges", "quotes")
    return analytics.pledge_price_deviation(p, q)


def symbol_value_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change in total pledged value per stock."""
    return analytics.symbol_value_change(symbol_daily_exposure(spark, tables_dir))


def collateral_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pledged quantity and value per collateral type as written."""
    return analytics.collateral_by_type(_valued(spark, tables_dir))


def quote_coverage_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each stock's pledge rows that find a quote on their day."""
    p, q = load_tables(spark, tables_dir, "pledges", "quotes")
    return analytics.quote_coverage_by_symbol(p, q)


# Holdings whose value fell by 10% or more since their previous valued day.
# The same changes over days with a price only.
PRICED_VALUE_CHANGE_SQL = CLIENT_SYMBOL_VALUE_CHANGE_SQL.replace(
    "AND date IS NOT NULL\n  GROUP BY", "AND date IS NOT NULL AND collateral_value IS NOT NULL\n  GROUP BY"
)

PLEDGE_MARGIN_CALLS_SQL = f"""
SELECT client_id, symbol, date, prev_date, prev_value, day_value, value_change,
       CAST(100 AS DOUBLE) * (value_change / prev_value) AS change_pct
FROM ({PRICED_VALUE_CHANGE_SQL}) c
WHERE prev_value > 0 AND value_change IS NOT NULL
  AND CAST(CAST(value_change AS VARCHAR) AS DECIMAL(38, 9))
      <= -0.1 * CAST(CAST(prev_value AS VARCHAR) AS DECIMAL(38, 9))
"""


def pledge_margin_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client holdings of a stock whose value fell 10% or more since the
    previous day they were valued: the margin-call list."""
    return analytics.margin_calls(_valued(spark, tables_dir))
