"""Lending valuation jobs over a folder of stored tables.

Each job reads ``borrowers``, ``pledges`` and/or ``quotes`` from
``tables_dir`` and returns a lazy DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over tables of the same names; the test-suite runs
them in DuckDB as an independent check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendmark import lending, lending_job
from lendmark.quote_store import upsert_quotes
from lendmark.sources.tables import load_tables, table_path, table_path
from lendmark.sources.workspace import output_dir_for
from lendmark.streaming.landing import progress_dir

# Previous low per symbol by date text (ties ordered by the values), 0 when absent.
QUOTE_PRICE_CHANGE_SQL = """
SELECT symbol, price, date, open, high, low, volume, prev_close,
       CASE WHEN low IS NULL OR prev_close = 0 THEN 0.0
            ELSE (low - prev_close) / prev_close END AS price_change
FROM (
  SELECT symbol, price, date, open, high, low, volume,
         coalesce(lag(low) OVER (
           PARTITION BY symbol
           ORDER BY date ASC NULLS FIRST, price ASC NULLS FIRST, open ASC NULLS FIRST,
                    high ASC NULLS FIRST, low ASC NULLS FIRST, volume ASC NULLS FIRST), 0.0) AS prev_close
  FROM quotes
) t
"""

# Clients left-joined to their pledges, then to the quote of the exact symbol and day.
COLLATERAL_VALUE_SQL = """
SELECT p.symbol, p.date, b.client_id, b.name, b.email, p.collateral_type,
       p.quantity, p.collateral_price, q.price, q.open, q.high, q.low, q.volume,
       p.quantity * q.price AS collateral_value
FROM borrowers b
LEFT JOIN pledges p ON p.client_id = b.client_id
LEFT JOIN quotes q ON q.symbol = p.symbol AND q.date = p.date
"""

# Valued positions left-joined to the quote moves on all seven quote values.
COLLATERAL_FLUCTUATION_SQL = f"""
WITH cv AS ({COLLATERAL_VALUE_SQL}), pc AS ({QUOTE_PRICE_CHANGE_SQL})
SELECT cv.symbol, cv.date, cv.high, cv.low, cv.open, cv.price, cv.volume,
       cv.client_id, cv.name, cv.email, cv.collateral_type, cv.quantity,
       cv.collateral_price, cv.collateral_value, pc.prev_close, pc.price_change,
       cv.collateral_value - pc.prev_close AS collateral_fluctuation
FROM cv LEFT JOIN pc
  ON cv.symbol = pc.symbol AND cv.date = pc.date AND cv.high = pc.high
 AND cv.low = pc.low AND cv.open = pc.open AND cv.price = pc.price
 AND cv.volume = pc.volume
"""

# One quote per symbol and day: the latest landed, ties broken by the largest values.
LATEST_QUOTES_SQL = """
SELECT symbol, price, date, open, high, low, volume, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY received_at DESC NULLS LAST, price DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM quotes
) t WHERE rn = 1
"""


def collateral_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions valued at the exact day's quote, clients without positions kept."""
    b, p, q = load_tables(spark, tables_dir, "borrowers", "pledges", "quotes")
    return lending.collateral_value(b, p, q)


def quote_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote with its previous low and relative move."""
    (q,) = load_tables(spark, tables_dir, "quotes")
    return lending.quote_price_change(q)


def collateral_fluctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collateral status rows: valued positions with quote move and fluctuation."""
    b, p, q = load_tables(spark, tables_dir, "borrowers", "pledges", "quotes")
    return lending.collateral_fluctuation(b, p, q)


def collateral_status_clean_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collateral status valued against merged quotes, one per symbol and day,
    so repeated or restated quotes cannot multiply positions."""
    b, p, q = load_tables(spark, tables_dir, "borrowers", "pledges", "quotes")
    return lending.collateral_fluctuation(b, p, lending.latest_quotes(q))


COLLATERAL_STATUS_CLEAN_QUOTES_SQL = COLLATERAL_FLUCTUATION_SQL.replace(
    "WITH cv AS", f"WITH quotes AS ({LATEST_QUOTES_SQL}), cv AS", 1
)


# As-of valuation: the latest quote date not after each pledge's day, per symbol.
COLLATERAL_VALUE_ASOF_SQL = """
WITH p AS (
  SELECT b.client_id, b.name, b.email, pl.collateral_type, pl.symbol, pl.quantity,
         pl.collateral_price, pl.date
  FROM borrowers b LEFT JOIN pledges pl ON pl.client_id = b.client_id
), m AS (
  SELECT DISTINCT k.symbol, k.date,
         (SELECT max(q.date) FROM quotes q WHERE q.symbol = k.symbol AND q.date <= k.date) AS quote_date
  FROM p k
  WHERE k.symbol IS NOT NULL AND regexp_matches(k.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
)
SELECT p.symbol, p.date, p.client_id, p.name, p.email, p.collateral_type, p.quantity,
       p.collateral_price, q.price, q.open, q.high, q.low, q.volume,
       p.quantity * q.price AS collateral_value, q.date AS quote_date
FROM p
LEFT JOIN m ON m.symbol = p.symbol AND m.date = p.date
LEFT JOIN quotes q ON q.symbol = m.symbol AND q.date = m.quote_date
"""

LENDING_COLLATERAL_STATUS_SQL = COLLATERAL_FLUCTUATION_SQL
COLLATERAL_STATUS_BY_DAY_SQL = COLLATERAL_FLUCTUATION_SQL
LATEST_QUOTES_UPSERT_SQL = LATEST_QUOTES_SQL


def collateral_value_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions valued at the latest quote on or before their day."""
    b, p, q = load_tables(spark, tables_dir, "borrowers", "pledges", "quotes")
    return lending.collateral_value_asof(b, p, q)


def lending_collateral_status(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The lending job end to end on the stored tables: read the three feeds
    with their declared types, audit them, compute collateral status and
    overwrite the ``collateral_status`` table; returns the table as written."""
    return lending_job.run(
        spark,
        table_path(tables_dir, "borrowers"),
        table_path(tables_dir, "pledges"),
        table_path(tables_dir, "quotes"),
        output_dir or output_dir_for(spark, "lending", tables_dir),
    )


def collateral_status_by_day(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, days: list[str] | None = None
) -> DataFrame:
    """Write collateral status partitioned by valuation day, replacing only the
    days processed (all days by default); returns the table as written."""
    b, p, q = load_tables(spark, tables_dir, "borrowers", "pledges", "quotes")
    target = os.path.join(output_dir or output_dir_for(spark, "lending", tables_dir), "collateral_status_by_day")
    lending_job.write_status_by_day(lending_job.status_for_days(b, p, q, days), target, days)
    return lending_job.read_status_by_day(spark, target)


def latest_quotes_upsert(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert every stored quote into the current-quote table (one per symbol
    and day, latest landed wins); returns the table."""
    (q,) = load_tables(spark, tables_dir, "quotes")
    base = os.path.join(output_dir or output_dir_for(spark, "lending", tables_dir), "latest_quotes")
    target = os.path.join(progress_dir(spark, base, table_path(tables_dir, "quotes")), "quotes")
    return upsert_quotes(spark, q, target)
