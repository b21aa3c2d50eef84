"""Approximate pledge statistics built on mergeable sketches.

Every sketch is a partial aggregate: each task folds its rows into a small
summary (an HLL sketch, a quantile summary) and only summaries are shuffled, so
cost does not depend on how skewed the groups are.

* distinct clients: Apache DataSketches HLL (``hll_sketch_agg``).  With
  ``lgConfigK=14`` the relative standard error is about 0.8%, and below a
  few thousand distinct values the sketch keeps exact coupons, so small counts
  come out exact.
* quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary) with a
  rank error of 1/accuracy; returned values are values of the group.
* heavy symbols: per-symbol row counts are exact -- partial aggregation keeps
  at most one row per symbol per task -- so the 1% threshold is applied to
  true counts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmark.functions.expressions import is_iso_date

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-NULL values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def distinct_clients_per_symbol(pledges: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct clients per non-NULL symbol (exact text)."""
    return (
        pledges.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(distinct_estimate("client_id", lg_k).alias("clients"))
    )


def daily_distinct_clients(pledges: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct clients per valuation day written yyyy-MM-dd."""
    return (
        pledges.where(is_iso_date("date"))
        .groupBy("date")
        .agg(distinct_estimate("client_id", lg_k).alias("clients"))
    )


def value_quantiles(valued: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of position value per symbol."""
    qs = F.percentile_approx("collateral_value", [0.5, 0.9, 0.99], accuracy)
    return (
        valued.where(F.col("symbol").isNotNull() & F.col("collateral_value").isNotNull())
        .groupBy("symbol")
        .agg(qs.alias("_q"))
        .select(
            "symbol",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


APPROX_HEAVY_SYMBOLS_SQL = """
WITH c AS (SELECT symbol, count(*) AS "rows" FROM pledges WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT symbol, "rows" FROM c WHERE "rows" >= 0.01 * (SELECT sum("rows") FROM c)
"""


def heavy_symbols(pledges: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``min_share`` of the pledge rows with a symbol,
    with their row counts.

    The per-symbol counts are a partial aggregate (one row per symbol per
    task), and so is their total, so no task handles all symbols.
    """
    counts = pledges.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").cast("decimal(20,0)")).scalar()
    return counts.where(F.col("rows").cast("decimal(20,0)") >= F.lit(Decimal(str(min_share))) * total)
