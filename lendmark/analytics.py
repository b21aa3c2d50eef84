"""Exposure analytics over valued positions: per-client and per-stock daily
totals, day-over-day changes, top clients, quote coverage and price checks.

Every job aggregates with partial (map-side) aggregation first, so a hot
ticker or client collapses to one row per task before any shuffle; distinct
counts are planned by Spark as a two-level aggregation keyed on the distinct
value, which spreads a hot group across tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lendmark import lending
from lendmark.functions.expressions import exact_mean, market_value, money_decimal, money_sum
from lendmark.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, lookup_left
from lendmark.operators.relational import top_k_per_group
from lendmark.sources.schemas import PLEDGE_FEED_COLUMNS, QUOTE_FEED_COLUMNS


def known_client_pledges(borrowers: DataFrame, pledges: DataFrame, *, broadcast_rows=DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Pledges whose client_id is in the client master (semi join, pledges streamed)."""
    ids = borrowers.select("client_id")
    return pledges.join(bounded_broadcast(ids, broadcast_rows), "client_id", "left_semi")


def valued_pledges(borrowers: DataFrame, pledges: DataFrame, quotes: DataFrame, *, broadcast_rows=DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The collateral-value rows that come from a pledge (clients without
    pledges left out): known-client pledges, each with every quote of the
    exact symbol and day, and ``collateral_value``."""
    p = known_client_pledges(borrowers, pledges.select(*PLEDGE_FEED_COLUMNS), broadcast_rows=broadcast_rows)
    q = quotes.select(*QUOTE_FEED_COLUMNS)
    return lookup_left(p, q, lending.QUOTE_KEY, broadcast_rows=broadcast_rows).withColumn(
        "collateral_value", market_value()
    )


def client_daily_collateral(valued: DataFrame) -> DataFrame:
    """Per (client_id, date text): positions, priced positions, quantity, value."""
    return (
        valued.where(F.col("date").isNotNull())
        .groupBy("client_id", "date")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.count("collateral_value").alias("priced_positions"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            money_sum("collateral_value").alias("total_value"),
        )
    )


def symbol_daily_exposure(valued: DataFrame) -> DataFrame:
    """Per (symbol, date): distinct clients, positions, quantity and value."""
    return (
        valued.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(
            F.countDistinct("client_id").alias("clients"),
            F.count(F.lit(1)).alias("positions"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            money_sum("collateral_value").alias("total_value"),
        )
    )


def client_position_summary(borrowers: DataFrame, pledges: DataFrame) -> DataFrame:
    """Every client with its pledge count, distinct stocks and days, and first
    and last day (date text).  Pledges are aggregated per client before the
    join, so the join sees one row per client.  A client's stocks and days are
    gathered as sets, which repeats no pledge row and stays small."""
    found = pledges.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("pledge_rows"), F.collect_set("symbol").alias("symbols"), F.collect_set("date").alias("dates")
    )
    per_client = found.select(
        "client_id",
        "pledge_rows",
        F.size("symbols").alias("symbols"),
        F.size("dates").alias("days"),
        F.array_min("dates").alias("first_date"),
        F.array_max("dates").alias("last_date"),
    )
    return borrowers.select("client_id").join(per_client, "client_id", "left").select(
        "client_id",
        F.coalesce("pledge_rows", F.lit(0)).cast("bigint").alias("pledge_rows"),
        F.coalesce("symbols", F.lit(0)).cast("bigint").alias("symbols"),
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        "first_date",
        "last_date",
    )


def client_symbol_value_change(valued: DataFrame) -> DataFrame:
    """Day-over-day change of each client's holding value per stock."""
    daily = (
        valued.where(F.col("client_id").isNotNull() & F.col("symbol").isNotNull() & F.col("date").isNotNull())
        .groupBy("client_id", "symbol", "date")
        .agg(money_sum("collateral_value").alias("day_value"))
    )
    w = Window.partitionBy("client_id", "symbol").orderBy("date")
    return (
        daily.withColumn("prev_date", F.lag("date").over(w))
        .withColumn("prev_value", F.lag("day_value").over(w))
        .withColumn("value_change", F.col("day_value") - F.col("prev_value"))
        .select("client_id", "symbol", "date", "day_value", "prev_date", "prev_value", "value_change")
    )


def top_clients_by_day(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the largest total value per day (ties: smaller id)."""
    ranked = top_k_per_group(
        daily.where(F.col("total_value").isNotNull()),
        ["date"],
        [F.col("total_value").desc(), F.col("client_id").asc()],
        k,
        "value_rank",
    )
    return ranked.select("date", "value_rank", "client_id", "total_value")


def client_top_symbol_share(valued: DataFrame) -> DataFrame:
    """Per client and day, the stock with the largest summed value (ties: the
    smallest symbol text), its value, the day's total and the share."""
    per_symbol = (
        valued.where(
            F.col("client_id").isNotNull() & F.col("symbol").isNotNull()
            & F.col("date").isNotNull() & F.col("collateral_value").isNotNull()
        )
        .groupBy("client_id", "date", "symbol")
        .agg(F.sum(money_decimal("collateral_value")).alias("v"))
    )
    # min over (-value, symbol) picks the largest value, then the smallest symbol.
    best = F.min(F.struct((-F.col("v")).alias("nv"), F.col("symbol").alias("s")))
    return (
        per_symbol.groupBy("client_id", "date")
        .agg(best.alias("_best"), F.sum("v").alias("total_value"))
        .where(F.col("total_value") > 0)
        .select(
            "client_id",
            "date",
            F.col("_best.s").alias("top_symbol"),
            (-F.col("_best.nv")).cast("double").alias("top_value"),
            F.col("total_value").cast("double").alias("total_value"),
        )
        .withColumn("share", F.col("top_value") / F.col("total_value"))
    )


def symbol_price_change_stats(quotes: DataFrame) -> DataFrame:
    """Distribution of daily relative moves per stock, over merged quotes.

    The mean and the sample standard deviation are computed in two passes
    from exact decimal sums (the mean first, then the squared deviations from
    it), so they do not depend on the order Spark adds rows in.  One symbol's
    moves are bounded by its trading days.
    """
    moves = lending.quote_price_change(lending.latest_quotes(quotes))
    per_symbol = Window.partitionBy("symbol")
    exact = DecimalType(38, 18)
    mean = F.sum(F.col("price_change").cast(exact)).over(per_symbol).cast("double") / F.count(
        "price_change"
    ).over(per_symbol)
    dev = F.col("price_change") - F.col("_mean")
    n = F.count("price_change")
    stddev = F.when(n > 1, F.sqrt(F.sum((dev * dev).cast(exact)).cast("double") / (n - 1)))
    return (
        moves.withColumn("_mean", mean)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.min("_mean").alias("mean_change"),
            stddev.alias("stddev_change"),
            F.min("price_change").alias("min_change"),
            F.max("price_change").alias("max_change"),
        )
    )


def pledge_price_deviation(pledges: DataFrame, quotes: DataFrame, *, broadcast_rows=DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Ratio of the price recorded with each pledge to that day's quote, per stock."""
    q = quotes.select("symbol", "date", "price").where(F.col("price").isNotNull() & (F.col("price") != 0))
    pairs = (
        pledges.select("symbol", "date", "collateral_price")
        .where(F.col("collateral_price").isNotNull())
        .join(bounded_broadcast(q, broadcast_rows), ["symbol", "date"], "inner")
        .withColumn("ratio", F.col("collateral_price") / F.col("price"))
    )
    return pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("pairs"),
        exact_mean("ratio").alias("mean_ratio"),
        F.min("ratio").alias("min_ratio"),
        F.max("ratio").alias("max_ratio"),
    )


def symbol_value_change(exposure: DataFrame) -> DataFrame:
    """Day-over-day change of the total pledged value per stock."""
    valued = exposure.where(F.col("total_value").isNotNull()).select("symbol", "date", "total_value")
    w = Window.partitionBy("symbol").orderBy("date")
    return (
        valued.withColumn("prev_date", F.lag("date").over(w))
        .withColumn("prev_value", F.lag("total_value").over(w))
        .withColumn("value_change", F.col("total_value") - F.col("prev_value"))
    )


def collateral_by_type(valued: DataFrame) -> DataFrame:
    """Quantity and value per collateral type as written (NULL its own group)."""
    return valued.groupBy("collateral_type").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("collateral_value").alias("total_value"),
    )


def quote_coverage_by_symbol(pledges: DataFrame, quotes: DataFrame, *, broadcast_rows=DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Share of each stock's pledge rows that find a quote on their exact day."""
    keys = quotes.select("symbol", "date").distinct().withColumn("_q", F.lit(1))
    flagged = pledges.select("symbol", "date").where(F.col("symbol").isNotNull()).join(
        bounded_broadcast(keys, broadcast_rows), ["symbol", "date"], "left"
    )
    return (
        flagged.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("pledge_rows"), F.count("_q").alias("quoted_rows"))
        .withColumn("coverage", F.col("quoted_rows") / F.col("pledge_rows"))
    )


def margin_calls(valued: DataFrame, max_drop: float = 0.10) -> DataFrame:
    """Holdings (client and stock) whose value fell by at least ``max_drop``
    (a fraction) since the previous day the holding was valued.

    Built on ``client_symbol_value_change``: rows with a positive previous
    value and ``value_change / prev_value <= -max_drop``, with that ratio as
    ``change_pct`` in percent.  Compared exactly as decimals, so the threshold
    does not wobble with floating-point rounding.
    """
    # Days without any price are no valuation, so the comparison reaches past them.
    changes = client_symbol_value_change(valued.where(F.col("collateral_value").isNotNull()))
    ratio = F.try_divide(F.col("value_change"), F.col("prev_value"))
    return (
        changes.where((F.col("prev_value") > 0) & F.col("value_change").isNotNull())
        .where(
            F.col("value_change").cast(DecimalType(38, 9))
            <= F.lit(Decimal(str(-max_drop))) * F.col("prev_value").cast(DecimalType(38, 9))
        )
        .withColumn("change_pct", F.lit(100.0) * ratio)
        .select("client_id", "symbol", "date", "prev_date", "prev_value", "day_value", "value_change", "change_pct")
    )
