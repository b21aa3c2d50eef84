"""Valuation of clients' pledged stock positions at daily quotes.

The jobs here take DataFrames and return DataFrames; they trigger no Spark job
except the row counts that decide whether a lookup is small enough to
broadcast.  Column names follow the feeds: borrowers ``(client_id, name,
email)``, pledges ``(client_id, collateral_type, symbol, quantity,
collateral_price, date)`` and quotes ``(symbol, price, date, open, high, low,
volume)``.  Keys are compared as exact text: case, spaces and date layout
matter.

Scale notes.  Pledges are the large, skewed table.  Quotes are lookup data
bounded by tickers x trading days, so everything computed on quotes alone (the
day-over-day move, the pairing of quotes with their moves) is done before the
single join against pledges, and the result is broadcast when a count proves
it small.  The client master grows with the data; it is joined with the
pledges on the streamed side (see ``operators.joins.keep_all_left``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmark.functions.expressions import ISO_DATE_PATTERN, difference, market_value, relative_change
from lendmark.operators.joins import DEFAULT_BROADCAST_ROWS, asof_keys, keep_all_left, lookup_left
from lendmark.sources.schemas import BORROWER_COLUMNS, PLEDGE_FEED_COLUMNS, QUOTE_FEED_COLUMNS
from lendmark.sources.workspace import stored

QUOTE_KEY = ["symbol", "date"]
QUOTE_MEASURES = ["high", "low", "open", "price", "volume"]
# The move is matched back to valued positions on the quote's full identity.
MOVE_KEY = QUOTE_KEY + QUOTE_MEASURES

COLLATERAL_VALUE_COLUMNS = [
    "symbol", "date", "client_id", "name", "email", "collateral_type", "quantity",
    "collateral_price", "price", "open", "high", "low", "volume", "collateral_value",
]
QUOTE_MOVE_COLUMNS = QUOTE_FEED_COLUMNS + ["prev_close", "price_change"]
COLLATERAL_STATUS_COLUMNS = [
    "symbol", "date", "high", "low", "open", "price", "volume", "client_id", "name",
    "email", "collateral_type", "quantity", "collateral_price", "collateral_value",
    "prev_close", "price_change", "collateral_fluctuation",
]


def quote_order(prefix: list | None = None) -> list:
    """Ordering of a symbol's quotes: by date text, then by the values so that
    quotes sharing a date get a fixed, reproducible order."""
    cols = [F.col("date").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in ("price", "open", "high", "low", "volume")
    ]
    return (prefix or []) + cols


def quote_price_change(quotes: DataFrame, prev_column: str = "low") -> DataFrame:
    """Every quote with ``prev_close`` and ``price_change``.

    ``prev_close`` is the previous quote's ``low`` within the symbol, ordered
    by date text (the feed has no close price, so the previous low stands in
    for it), however many days back; 0 on a symbol's first quote or after a
    NULL low.  ``price_change = (low - prev_close) / prev_close`` as a
    fraction, 0 when undefined.

    One window partitioned by symbol over the quotes alone: parallelism is the
    ticker count, and quotes are bounded lookup data.
    """
    q = quotes.select(*QUOTE_FEED_COLUMNS)
    w = Window.partitionBy("symbol").orderBy(*quote_order())
    prev_close = F.coalesce(F.lag(prev_column).over(w), F.lit(0.0))
    return (
        q.withColumn("prev_close", prev_close)
        .withColumn("price_change", relative_change(prev_column, "prev_close"))
        .select(*QUOTE_MOVE_COLUMNS)
    )


def quotes_with_moves(quotes: DataFrame) -> DataFrame:
    """Each quote paired with every move row of identical symbol, date and
    measures (plain equality: a NULL measure never matches, leaving the move
    NULL).  Identical quotes therefore pair with each other, as valuing
    positions twice against the quotes would.  Bounded by the quote table.

    A move row holds its own quote, so k identical quotes are k move rows, each
    of them repeated k times: quotes are read and shuffled once, without a join."""
    complete = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in MOVE_KEY))
    identical = F.count(F.lit(1)).over(Window.partitionBy(*MOVE_KEY)).cast("int")
    return (
        quote_price_change(quotes)
        .withColumn("_copies", F.when(complete, identical).otherwise(1))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
        .select(*MOVE_KEY, *[F.when(complete, F.col(c)).alias(c) for c in ("prev_close", "price_change")])
    )


def positions(borrowers: DataFrame, pledges: DataFrame, *, broadcast_rows=DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every borrower with each of its pledges; a borrower with none keeps one
    NULL-padded row.  Pledges of NULL or unknown clients drop out."""
    b = borrowers.select(*BORROWER_COLUMNS)
    p = pledges.select(*PLEDGE_FEED_COLUMNS)
    return keep_all_left(b, p, "client_id", broadcast_rows=broadcast_rows)


def collateral_value(
    borrowers: DataFrame,
    pledges: DataFrame,
    quotes: DataFrame,
    *,
    broadcast_rows=DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every client's positions valued at the quote of the exact symbol and day.

    k quotes for one symbol and day give k rows; no quote leaves the quote
    columns and the value NULL (nothing carries forward).
    """
    pos = positions(borrowers, pledges, broadcast_rows=broadcast_rows)
    q = quotes.select(*QUOTE_FEED_COLUMNS)
    return (
        lookup_left(pos, q, QUOTE_KEY, broadcast_rows=broadcast_rows)
        .withColumn("collateral_value", market_value())
        .select(*COLLATERAL_VALUE_COLUMNS)
    )


def collateral_fluctuation(
    borrowers: DataFrame,
    pledges: DataFrame,
    quotes: DataFrame,
    *,
    broadcast_rows=DEFAULT_BROADCAST_ROWS,
    together: str | None = None,
) -> DataFrame:
    """Valued positions with their quote's move and the collateral fluctuation.

    Rows equal valuing the positions (``collateral_value``) and then matching
    each valued row to the quote moves on symbol, date and all five measures.
    A NULL measure never matches, so ``prev_close``, ``price_change`` and the
    fluctuation stay NULL although the quote is known; k identical quotes give
    k x k rows per position.

    ``collateral_fluctuation = collateral_value - prev_close`` subtracts a
    per-share price from a whole-position value: on a symbol's first day it
    equals the value.  It is a drift indicator, not profit and loss.

    Plan: the quote-with-move table is computed on the bounded quotes, then
    joined once to the positions on (symbol, date).  With ``together``, rows of
    equal values in that column are brought together, for a table partitioned by
    it; what follows from other columns is worked out after that shuffle.
    """
    pos = positions(borrowers, pledges, broadcast_rows=broadcast_rows)
    qm = quotes_with_moves(quotes)
    valued = lookup_left(pos, qm, QUOTE_KEY, broadcast_rows=broadcast_rows)
    if together:
        move = F.when(F.col("prev_close").isNotNull(), relative_change("low", "prev_close"))
        valued = valued.drop("price_change").hint("rebalance", together).withColumn("price_change", move)
    return (
        valued.withColumn("collateral_value", market_value())
        .withColumn("collateral_fluctuation", difference("collateral_value", "prev_close"))
        .select(*COLLATERAL_STATUS_COLUMNS)
    )


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per (symbol, date): the one that landed last.

    A later row replaces an earlier one whatever its values.  When different
    rows share the latest landing time the largest by (price, open, high, low,
    volume) is kept, so the result is reproducible.  ``max`` of a struct is a
    partial (map-side) aggregate: hot symbols cost one row per task before the
    shuffle.
    """
    ordered = ["received_at", "price", "open", "high", "low", "volume"]
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    return (
        quotes.groupBy("symbol", "date")
        .agg(best)
        .select(
            "symbol",
            F.col("_best.price").alias("price"),
            "date",
            *[F.col(f"_best.{c}").alias(c) for c in ("open", "high", "low", "volume", "received_at")],
        )
    )


ASOF_VALUE_COLUMNS = COLLATERAL_VALUE_COLUMNS + ["quote_date"]


def collateral_value_asof(
    borrowers: DataFrame,
    pledges: DataFrame,
    quotes: DataFrame,
    *,
    broadcast_rows=DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Positions valued at the latest quote on or before their day.

    For a pledge with a symbol and a date written yyyy-MM-dd, every quote of
    the same symbol on the latest quote date not after the pledge's date is
    taken (k quotes give k rows); dates compare as text and there is no
    look-back limit.  Otherwise the quote columns and ``quote_date`` stay NULL.

    Plan: the as-of match is resolved on the distinct (symbol, date) keys of
    the pledges -- bounded by tickers x days however many pledges there are --
    then joined back to the positions with one equi-join, like the exact-day
    valuation.  No range join and no per-pledge window.  The matched keys are
    stored, so that checking their size does not read the pledges again.
    """
    pos = positions(borrowers, pledges, broadcast_rows=broadcast_rows)
    q = quotes.select(*QUOTE_FEED_COLUMNS)
    wanted = pledges.select("symbol", "date").where(
        F.col("symbol").isNotNull() & F.col("date").rlike(ISO_DATE_PATTERN)
    )
    quote_keys = q.select("symbol", "date").where(F.col("date").isNotNull())
    matched = stored(
        asof_keys(wanted, quote_keys, "symbol", "date", "quote_date").where(F.col("quote_date").isNotNull()),
        "asof_keys",
    )
    asof_quotes = matched.join(
        q.withColumnRenamed("date", "quote_date"), ["symbol", "quote_date"], "inner"
    )
    return (
        lookup_left(pos, asof_quotes, QUOTE_KEY, broadcast_rows=broadcast_rows)
        .withColumn("collateral_value", market_value())
        .select(*ASOF_VALUE_COLUMNS)
    )
