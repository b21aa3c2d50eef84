"""Council report jobs over a folder of stored tables.

Each job reads the four council lists and/or the two area tables from
``tables_dir``.  The ``*_SQL`` constants state the same results in plain SQL
over tables of the same names, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmark import councils
from lendmark.sources.tables import COUNCIL_LISTS, load_table

# The four lists stacked, each tagged with its label.
STACKED_COUNCILS_SQL = """
SELECT council, county, 'District Council' AS council_type FROM district_councils
UNION ALL SELECT council, county, 'london borough' FROM london_boroughs
UNION ALL SELECT council, county, 'metropolitan district' FROM metropolitan_districts
UNION ALL SELECT council, county, 'unitary authority' FROM unitary_authorities
"""

COUNCILS_EXTRACT_SQL = STACKED_COUNCILS_SQL

AREA_PRICE_LOOKUP_SQL = "SELECT local_authority AS council, avg_price_nov_2019 FROM area_prices"

AREA_VOLUME_LOOKUP_SQL = "SELECT local_authority AS council, sales_volume_sep_2019 FROM area_volumes"

COUNCILS_REPORT_SQL = f"""
SELECT s.council, s.county, s.council_type, p.avg_price_nov_2019, v.sales_volume_sep_2019
FROM ({STACKED_COUNCILS_SQL}) s
LEFT JOIN area_prices p ON p.local_authority = s.council
LEFT JOIN area_volumes v ON v.local_authority = s.council
"""

COUNCILS_REPORT_LOOSE_MATCH_SQL = f"""
SELECT s.council, s.county, s.council_type, p.avg_price_nov_2019, v.sales_volume_sep_2019
FROM ({STACKED_COUNCILS_SQL}) s
LEFT JOIN area_prices p
  ON lower(regexp_replace(p.local_authority, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'))
   = lower(regexp_replace(s.council, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'))
LEFT JOIN area_volumes v
  ON lower(regexp_replace(v.local_authority, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'))
   = lower(regexp_replace(s.council, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'))
"""

COUNCIL_MATCH_AUDIT_SQL = f"""
SELECT council, council_type, county, missing_price, missing_volume FROM (
  SELECT s.council, s.council_type, max(s.county) AS county,
         NOT EXISTS (SELECT 1 FROM area_prices p WHERE p.local_authority = s.council) AS missing_price,
         NOT EXISTS (SELECT 1 FROM area_volumes v WHERE v.local_authority = s.council) AS missing_volume
  FROM ({STACKED_COUNCILS_SQL}) s
  GROUP BY s.council, s.council_type
) t WHERE missing_price OR missing_volume
"""

UNMATCHED_AREA_ROWS_SQL = f"""
SELECT source, local_authority, area_rows FROM (
  SELECT 'area_prices' AS source, local_authority, count(*) AS area_rows FROM area_prices GROUP BY local_authority
  UNION ALL
  SELECT 'area_volumes', local_authority, count(*) FROM area_volumes GROUP BY local_authority
) a
WHERE NOT EXISTS (SELECT 1 FROM ({STACKED_COUNCILS_SQL}) s WHERE s.council = a.local_authority)
"""

COUNCIL_TYPE_SUMMARY_SQL = f"""
SELECT council_type, count(*) AS report_rows, count(DISTINCT council) AS councils,
       count(avg_price_nov_2019) AS priced_rows, avg(avg_price_nov_2019) AS avg_price,
       CAST(sum(sales_volume_sep_2019) AS BIGINT) AS total_sales_2019
FROM ({COUNCILS_REPORT_SQL}) r GROUP BY council_type
"""

COUNTY_PROPERTY_SUMMARY_SQL = f"""
SELECT county, count(DISTINCT council) AS councils, avg(avg_price_nov_2019) AS avg_price,
       CAST(sum(sales_volume_sep_2019) AS BIGINT) AS total_sales_2019
FROM ({COUNCILS_REPORT_SQL}) r GROUP BY county
"""

COUNTY_PRICE_RANKING_SQL = f"""
SELECT council, county, council_type, avg_price_nov_2019,
       CAST(rank() OVER (PARTITION BY county ORDER BY avg_price_nov_2019 DESC) AS INTEGER) AS price_rank
FROM ({COUNCILS_REPORT_SQL}) r WHERE avg_price_nov_2019 IS NOT NULL
"""

AREA_PRICE_CHANGE_SQL = """
SELECT local_authority, avg_price_nov_2019, avg_price_nov_2018, difference,
       CASE WHEN regexp_matches(b, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST(b AS DOUBLE) END AS difference_pct,
       CAST(100 AS DOUBLE) * (avg_price_nov_2019 / NULLIF(avg_price_nov_2018, 0) - CAST(1 AS DOUBLE)) AS computed_pct
FROM (
  SELECT *, regexp_replace(regexp_replace(difference, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '%$', '') AS b
  FROM area_prices
) t
"""

COUNCIL_VOLUME_CHANGE_SQL = f"""
SELECT s.council, s.council_type, v.sales_volume_sep_2019, v.sales_volume_sep_2018,
       v.sales_volume_sep_2019 - v.sales_volume_sep_2018 AS volume_change,
       CAST(100 AS DOUBLE) * (v.sales_volume_sep_2019 - v.sales_volume_sep_2018)
         / NULLIF(CAST(v.sales_volume_sep_2018 AS DOUBLE), 0) AS pct_change
FROM ({STACKED_COUNCILS_SQL}) s
JOIN area_volumes v ON v.local_authority = s.council
"""


def _lists(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, tables_dir, name) for name in COUNCIL_LISTS}


def _inputs(spark: SparkSession, tables_dir: str):
    stacked = councils.extract_councils(_lists(spark, tables_dir))
    return stacked, load_table(spark, tables_dir, "area_prices"), load_table(spark, tables_dir, "area_volumes")


def councils_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four council lists stacked, each row tagged with its list."""
    return councils.extract_councils(_lists(spark, tables_dir))


def area_price_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """November 2019 average price per area, keyed by council name."""
    return councils.price_lookup(load_table(spark, tables_dir, "area_prices"))


def area_volume_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """September 2019 sales volume per area, keyed by council name."""
    return councils.volume_lookup(load_table(spark, tables_dir, "area_volumes"))


def councils_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The councils job end to end: stacked lists with 2019 price and volume."""
    return councils.councils_report(*_inputs(spark, tables_dir))


def councils_report_loose_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The council report matching names regardless of case and edge spaces."""
    return councils.councils_report_loose(*_inputs(spark, tables_dir))


def council_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Councils with no exact-name price row, volume row, or either."""
    return councils.match_audit(*_inputs(spark, tables_dir))


def unmatched_area_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area names that equal no council name, with their row counts."""
    return councils.unmatched_area_rows(*_inputs(spark, tables_dir))


def council_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The council report summarised per council type."""
    return councils.type_summary(councils_report(spark, tables_dir))


def county_property_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The council report summarised per county."""
    return councils.county_summary(councils_report(spark, tables_dir))


def county_price_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced councils ranked by 2019 average price within their county."""
    return councils.county_price_ranking(councils_report(spark, tables_dir))


def area_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded price change text beside the change computed from the prices."""
    return councils.area_price_change(load_table(spark, tables_dir, "area_prices"))


def council_volume_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year sales volume change per council."""
    stacked, _, volumes = _inputs(spark, tables_dir)
    return councils.volume_change(stacked, volumes)


def council_name_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area name mapped to the council it denotes, with the kind of match."""
    return councils.name_reconciliation(*_inputs(spark, tables_dir))


def councils_report_reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The council report with differently written area names recovered."""
    return councils.councils_report_reconciled(*_inputs(spark, tables_dir))
