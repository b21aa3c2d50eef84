"""Past days' quote moves replayed on the pledged book, as products of matrix blocks.

On every valuation day the book is a vector of values per stock, and replaying a past day
multiplies it with that day's moves.  Stocks and valuation days are dealt out in blocks of
bounded size; a task holds the moves of its stocks up to its last day as a matrix and
multiplies it with all of its days at once.  What travels between tasks is one number per
valuation day, past day and block of stocks, not one per stock.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256  # stocks, and valuation days, in a block


class Replay:
    """``value(symbol, date, value)`` of the book and ``moves(symbol, date, move)`` of the quotes over all ``days``.

    ``days`` are the distinct quote days, compared as text: a calendar that fits in memory.  A
    stock without a move on a day did not move.  Values on other days are left out.
    """

    def __init__(self, value: DataFrame, moves: DataFrame, days: DataFrame) -> None:
        self.days = sorted(r[0] for r in days.select("date").distinct().collect())
        # Made twice, as Spark can't tell the columns of grouped tables apart that stem from the same one.
        calendar, again = (F.broadcast(value.sparkSession.createDataFrame([(day, i) for i, day in enumerate(self.days)], "date string, at int")) for _ in range(2))
        self.stock_blocks = max(1, ceil(value.select("symbol").distinct().count() / BLOCK))
        self.calendar = calendar
        stock_block = F.pmod(F.xxhash64("symbol"), F.lit(self.stock_blocks)).cast("int").alias("stocks")
        self.held = value.join(calendar, "date").select(stock_block, F.floor(F.col("at") / BLOCK).cast("int").alias("period"), "symbol", "at", "value")
        # A move is replayed on its own day and all later ones.
        periods = F.sequence(F.floor(F.col("at") / BLOCK).cast("int"), F.lit(max(len(self.days) - 1, 0) // BLOCK))
        self.moves = moves.join(again, "date").select(stock_block, F.explode(periods).alias("period"), "symbol", "at", "move")

    def book_moves(self) -> DataFrame:
        """``at, replays``: what each quote day up to day number ``at`` would change in that day's book."""

        def multiply(held: pd.DataFrame, moves: pd.DataFrame) -> pd.DataFrame:
            days, day = np.unique(held["at"], return_inverse=True)
            stock, table = _move_table(held["symbol"], moves, days.max(initial=-1) + 1)
            book = np.zeros((len(days), len(table)))
            book[day, stock] = held["value"]
            changed = book @ table
            return pd.DataFrame({"at": days, "stocks": held["stocks"].iloc[:1].repeat(len(days)).to_numpy(), "replays": [row[: at + 1] for at, row in zip(days, changed)]})

        keys = ["stocks", "period"]
        parts = self.held.groupBy(*keys).cogroup(self.moves.groupBy(*keys)).applyInPandas(multiply, "at int, stocks int, replays array<double>")
        ordered = parts.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("stocks", "replays"))).alias("parts"))
        added = F.aggregate(F.slice("parts", 2, self.stock_blocks), F.get("parts", F.lit(0))["replays"], lambda total, x: F.zip_with(total, x["replays"], lambda a, b: a + b))
        return ordered.select("at", added.alias("replays"))

    def contributions(self) -> DataFrame:
        """``date, symbol, value, book_correlation, risk_share``: how each stock's moves go with those of the whole book."""

        def compare(mixed: pd.DataFrame, moves: pd.DataFrame) -> pd.DataFrame:
            held = mixed[mixed["symbol"].notna()]
            books = {at: np.asarray(replays) for at, replays in mixed.loc[mixed["symbol"].isna(), ["at", "replays"]].itertuples(index=False)}
            stock, table = _move_table(held["symbol"], moves, max(books, default=-1) + 1)
            correlation, share = np.full(len(held), np.nan), np.full(len(held), np.nan)
            for at, rows in held.reset_index(drop=True).groupby("at").indices.items():
                own, book = table[stock[rows], : at + 1], books[at]
                apart = book - book.mean()
                variance, together = (apart**2).mean(), own @ apart / len(book)
                if np.ptp(book) > 1e-12 * np.abs(book).max():
                    share[rows] = held["value"].to_numpy()[rows] * together / variance
                    moved = np.ptp(own, axis=1) > 0
                    correlation[rows[moved]] = together[moved] / (own[moved].std(axis=1) * np.sqrt(variance))
            found = held[["at", "symbol", "value"]].assign(book_correlation=correlation, risk_share=share)
            return found.astype({"book_correlation": object, "risk_share": object}).where(found.notna(), None)

        # Each block of stocks needs the whole book's moves.
        every = F.explode(F.sequence(F.lit(0), F.lit(self.stock_blocks - 1))).alias("stocks")
        books = self.book_moves().select(every, F.floor(F.col("at") / BLOCK).cast("int").alias("period"), "at", "replays")
        keys = ["stocks", "period"]
        mixed = self.held.unionByName(books, allowMissingColumns=True)
        kinds = "at int, symbol string, value double, book_correlation double, risk_share double"
        found = mixed.groupBy(*keys).cogroup(self.moves.groupBy(*keys)).applyInPandas(compare, kinds)
        return found.join(self.calendar, "at").select("date", "symbol", "value", "book_correlation", "risk_share")


def _move_table(symbols: pd.Series, moves: pd.DataFrame, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's stock number, and the moves of these stocks by day."""
    stock, known = pd.factorize(symbols)
    table = np.zeros((len(known), days))
    place = pd.Index(known).get_indexer(moves["symbol"]) if len(known) else np.full(len(moves), -1)
    used = (place >= 0) & (moves["at"].to_numpy() < days)
    table[place[used], moves["at"].to_numpy()[used]] = moves["move"].to_numpy()[used]
    return stock, table
