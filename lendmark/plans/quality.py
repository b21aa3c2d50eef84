"""Data-quality jobs over a folder of stored tables.

Jobs that quarantine rows write them as Parquet tables under ``output_dir``
(default: the cluster's shared folder, see ``sources.workspace``) and return
the rows read back from what was written.  The ``*_SQL`` constants state the
returned rows in plain SQL, as an independent check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendmark import quality
from lendmark.operators.relational import row_counts
from lendmark.sources.files import overwrite_parquet, read_parquet
from lendmark.sources.tables import COUNCIL_LISTS, load_table, load_tables
from lendmark.sources.workspace import output_dir_for

PLEDGE_COLS_SQL = "client_id, collateral_type, symbol, quantity, collateral_price, date, received_at"
EDGE_SPACE_SQL = "'^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$'"
ISO_DATE_SQL = "(regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"

ORPHAN_PLEDGES_SQL = f"""
SELECT {PLEDGE_COLS_SQL}, 'null_client' AS reason FROM pledges WHERE client_id IS NULL
UNION ALL
SELECT {PLEDGE_COLS_SQL}, 'unknown_client' FROM pledges p
WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM borrowers b WHERE b.client_id = p.client_id)
"""

CLIENTS_WITHOUT_PLEDGES_SQL = """
SELECT client_id, name, email FROM borrowers b
WHERE NOT EXISTS (SELECT 1 FROM pledges p WHERE p.client_id = b.client_id)
"""

UNPRICED_POSITIONS_SQL = f"""
SELECT {PLEDGE_COLS_SQL},
       CASE WHEN symbol IS NULL OR date IS NULL THEN 'null_key'
            WHEN NOT EXISTS (SELECT 1 FROM quotes q WHERE q.symbol = p.symbol) THEN 'symbol_never_quoted'
            ELSE 'no_quote_that_day' END AS reason
FROM pledges p
WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.symbol = p.symbol AND q.date = p.date)
"""

DUPLICATE_QUOTE_KEYS_SQL = """
WITH v AS (
  SELECT symbol, price, date, open, high, low, volume, count(*) AS n,
         min(received_at) AS f, max(received_at) AS l
  FROM quotes GROUP BY symbol, price, date, open, high, low, volume
)
SELECT symbol, date, CAST(sum(n) AS BIGINT) AS quote_rows, count(*) AS distinct_rows,
       min(f) AS first_received, max(l) AS last_received
FROM v GROUP BY symbol, date HAVING sum(n) > 1
"""

QUOTE_CALENDAR_GAPS_SQL = f"""
WITH b AS (
  SELECT symbol, min(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS lo,
         max(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS hi
  FROM quotes WHERE {ISO_DATE_SQL.format(c='date')}
  GROUP BY symbol
), d AS (
  SELECT symbol, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM b WHERE hi - lo >= 2
)
SELECT symbol, strftime(day, '%Y-%m-%d') AS missing_date FROM d
WHERE dayofweek(day) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM quotes q WHERE q.symbol = d.symbol AND q.date = strftime(d.day, '%Y-%m-%d'))
"""

REPEATED_PLEDGE_ROWS_SQL = f"""
SELECT {PLEDGE_COLS_SQL}, count(*) AS copies FROM pledges
GROUP BY {PLEDGE_COLS_SQL} HAVING count(*) > 1
"""

PLEDGES_DEDUPLICATED_SQL = f"SELECT DISTINCT {PLEDGE_COLS_SQL} FROM pledges"

PLEDGE_QUALITY_REPORT_SQL = f"""
WITH p AS (
  SELECT *, EXISTS (SELECT 1 FROM borrowers b WHERE b.client_id = pledges.client_id) AS known,
         EXISTS (SELECT 1 FROM quotes q WHERE q.symbol = pledges.symbol) AS quoted
  FROM pledges
), c AS (
  SELECT 'null_client' AS chk, count(*) FILTER (WHERE client_id IS NULL) AS failing FROM p
  UNION ALL SELECT 'unknown_client', count(*) FILTER (WHERE client_id IS NOT NULL AND NOT known) FROM p
  UNION ALL SELECT 'null_symbol', count(*) FILTER (WHERE symbol IS NULL) FROM p
  UNION ALL SELECT 'unquoted_symbol', count(*) FILTER (WHERE symbol IS NOT NULL AND NOT quoted) FROM p
  UNION ALL SELECT 'untrimmed_text', count(*) FILTER (
      WHERE symbol <> regexp_replace(symbol, {EDGE_SPACE_SQL}, '', 'g')
         OR collateral_type <> regexp_replace(collateral_type, {EDGE_SPACE_SQL}, '', 'g')) FROM p
  UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM p
  UNION ALL SELECT 'non_positive_quantity', count(*) FILTER (WHERE quantity <= 0) FROM p
  UNION ALL SELECT 'null_price', count(*) FILTER (WHERE collateral_price IS NULL) FROM p
  UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE date IS NULL OR NOT {ISO_DATE_SQL.format(c='date')}) FROM p
  UNION ALL SELECT 'not_stock', count(*) FILTER (WHERE collateral_type <> 'stock') FROM p
  UNION ALL SELECT 'repeated_row',
      (SELECT count(*) FROM pledges) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pledges) d)
)
SELECT chk AS "check", CAST(failing AS BIGINT) AS failing, (SELECT count(*) FROM pledges) AS total_rows FROM c
"""

PLEDGES_VALIDATED_SQL = f"""
SELECT {PLEDGE_COLS_SQL} FROM pledges p
WHERE EXISTS (SELECT 1 FROM borrowers b WHERE b.client_id = p.client_id)
  AND symbol IS NOT NULL AND quantity IS NOT NULL AND quantity > 0
  AND date IS NOT NULL AND {ISO_DATE_SQL.format(c='date')} AND collateral_type IS NOT NULL
"""

SHARED_EMAILS_SQL = f"""
WITH e AS (
  SELECT DISTINCT lower(regexp_replace(email, {EDGE_SPACE_SQL}, '', 'g')) AS email, client_id
  FROM borrowers WHERE email IS NOT NULL AND client_id IS NOT NULL
)
SELECT email, count(*) AS clients, list_sort(list(client_id)) AS client_ids
FROM e GROUP BY email HAVING count(*) > 1
"""

LATE_PLEDGE_ARRIVALS_SQL = f"""
WITH p AS (
  SELECT date, epoch_us(received_at) AS r,
         CAST(CAST(try_strptime(date, '%Y-%m-%d') AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400000000 AS d0
  FROM pledges WHERE date IS NOT NULL AND {ISO_DATE_SQL.format(c='date')}
)
SELECT date, count(*) AS pledge_rows, count(*) FILTER (WHERE r >= d0 + 2 * 86400000000) AS late_rows,
       max(CAST(r - d0 AS DOUBLE) / CAST(3600000000 AS DOUBLE)) AS max_delay_hours
FROM p GROUP BY date
"""

QUOTE_SANITY_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT symbol, price, date, open, high, low, volume, received_at,
         list_filter([
           CASE WHEN high < low THEN 'high_below_low' END,
           CASE WHEN high < open THEN 'high_below_open' END,
           CASE WHEN high < price THEN 'high_below_price' END,
           CASE WHEN low > open THEN 'low_above_open' END,
           CASE WHEN low > price THEN 'low_above_price' END,
           CASE WHEN price <= 0 OR open <= 0 OR high <= 0 OR low <= 0 THEN 'non_positive_price' END,
           CASE WHEN volume < 0 THEN 'negative_volume' END
         ], lambda x: x IS NOT NULL) AS violations
  FROM quotes
) t WHERE len(violations) > 0
"""

AUDITED_TABLES = ("borrowers", "pledges", "quotes", *COUNCIL_LISTS, "area_prices", "area_volumes")

LOAD_AUDIT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in AUDITED_TABLES
)


def orphan_pledges(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine pledges whose client is missing or unknown; returns the
    quarantine table as written."""
    b, p = load_tables(spark, tables_dir, "borrowers", "pledges")
    target = os.path.join(output_dir or output_dir_for(spark, "quality", tables_dir), "orphan_pledges")
    overwrite_parquet(quality.orphan_pledges(b, p), target)
    return read_parquet(spark, target)


def clients_without_pledges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients with no pledged position at all."""
    b, p = load_tables(spark, tables_dir, "borrowers", "pledges")
    return quality.clients_without_pledges(b, p)


def unpriced_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pledges that find no quote on their exact symbol and day, with the reason."""
    p, q = load_tables(spark, tables_dir, "pledges", "quotes")
    return quality.unpriced_positions(p, q)


def duplicate_quote_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-days carrying more than one quote."""
    (q,) = load_tables(spark, tables_dir, "quotes")
    return quality.duplicate_quote_keys(q)


def quote_calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays without a quote inside each stock's quoted period."""
    (q,) = load_tables(spark, tables_dir, "quotes")
    return quality.quote_calendar_gaps(q)


def repeated_pledge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pledge rows delivered more than once, with their copy count."""
    (p,) = load_tables(spark, tables_dir, "pledges")
    return quality.repeated_pledge_rows(p)


def pledges_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct pledge row."""
    (p,) = load_tables(spark, tables_dir, "pledges")
    return quality.pledges_deduplicated(p)


def pledge_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pledge rows failing each validity check."""
    b, p, q = load_tables(spark, tables_dir, "borrowers", "pledges", "quotes")
    return quality.pledge_quality_report(b, p, q)


def pledges_validated(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write pledges fit for valuation to a validated table and the rest, with
    their first failed check, to a quarantine table; returns the validated
    table as written."""
    b, p = load_tables(spark, tables_dir, "borrowers", "pledges")
    base = output_dir or output_dir_for(spark, "quality", tables_dir)
    flagged = quality.flag_pledges(b, p)
    valid_path = os.path.join(base, "pledges_validated")
    overwrite_parquet(quality.accepted(flagged), valid_path)
    overwrite_parquet(quality.quarantined(flagged), os.path.join(base, "pledges_quarantine"))
    return read_parquet(spark, valid_path)


def shared_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses used by more than one client."""
    (b,) = load_tables(spark, tables_dir, "borrowers")
    return quality.shared_emails(b)


def late_pledge_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-landing pledge rows per valuation day."""
    (p,) = load_tables(spark, tables_dir, "pledges")
    return quality.late_pledge_arrivals(p)


def quote_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes whose prices contradict each other or are not positive."""
    (q,) = load_tables(spark, tables_dir, "quotes")
    return quality.quote_sanity_violations(q)


def load_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every input table."""
    return row_counts({t: load_table(spark, tables_dir, t) for t in AUDITED_TABLES})
