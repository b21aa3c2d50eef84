"""Risk on the pledged book: what it could lose in a day, how concentrated it
is, how reported values were revised, and the history of single lots.

Pledges and lot reports are reduced to one row per key in each task before any
shuffle.  What is joined to them (quotes, and what is worked out per ticker and
day) is reference data that does not grow with the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmark.analytics import known_client_pledges, valued_pledges
from lendmark.functions.expressions import is_iso_date, market_value, money_decimal, money_sum, relative_change
from lendmark.operators.joins import bounded_broadcast, broadcast_bound
from lendmark.replay import Replay

QUOTE_KEY = ["symbol", "date"]
LOT_VALUES = ["quantity", "symbol", "client_id", "collateral_type"]


def _landing_order(values: list[str]) -> Column:
    """Smallest for the row received last, then for the smallest values, nulls last."""
    received = F.unix_micros("received_at")
    order = [received.isNull().alias("undated"), (-received).alias("age")]
    for name in values:
        order += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    return F.struct(*order)


def last_received(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``keys`` and ``values`` of the row received last per key; ties go to the
    smallest values, compared in the order given, nulls last."""
    best = df.groupBy(*keys).agg(F.min(_landing_order(values)).alias("best"))
    return best.select(*keys, *[F.col(f"best.{name}").alias(name) for name in values])


def _replay(borrowers: DataFrame, pledges: DataFrame, quotes: DataFrame) -> tuple[DataFrame, Replay]:
    """The book's value by stock and day, and past moves replayed on it."""
    counted = last_received(quotes, QUOTE_KEY, ["low", "price"])
    by_day = Window.partitionBy("symbol").orderBy("date")
    move = relative_change(F.col("low"), F.coalesce(F.lag("low").over(by_day), F.lit(0.0)))
    moves = counted.select("symbol", "date", move.alias("move")).where("move <> 0")

    held = known_client_pledges(borrowers, pledges.select("client_id", "symbol", "date", "quantity").where("quantity IS NOT NULL"))
    held = held.groupBy(*QUOTE_KEY).agg(F.sum("quantity").alias("quantity"))
    # One row per ticker and day; used several times, so pledges are read once.
    value = held.join(counted.where("price IS NOT NULL"), QUOTE_KEY).select("symbol", "date", market_value().alias("value")).checkpoint()
    return value, Replay(value, moves, quotes)


def book_value_at_risk(borrowers: DataFrame, pledges: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per valuation day the book's value and the losses that replaying every quote
    day up to it would bring: the largest, and the one that 1% of the days reach.

    Quantities are added up per ticker and day first, so the replay doesn't depend on
    the number of positions.  A replayed day without any move of a held ticker loses 0.
    """
    value, replay = _replay(borrowers, pledges, quotes)
    losses = F.sort_array(F.transform("replays", lambda x: -x), asc=False)
    ranked = replay.book_moves().join(replay.calendar, "at").select("date", (F.col("at") + 1).cast("bigint").alias("scenarios"), losses.alias("ranked"))
    book = value.groupBy("date").agg(money_sum("value").alias("book_value")).join(ranked, "date")
    return book.select(
        "date", "book_value", "scenarios",
        F.element_at("ranked", F.ceil(F.col("scenarios") / 100).cast("int")).alias("var_99"),
        F.element_at("ranked", 1).alias("worst_loss"),
    )


def stock_risk_contribution(borrowers: DataFrame, pledges: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per valuation day and stock held: its value, how its moves go with the whole book's,
    and its share of the book's variance; a negative share offsets the others.

    Both are null where the book never moves, the correlation also where the stock doesn't.
    """
    return _replay(borrowers, pledges, quotes)[1].contributions()


def collateral_concentration(borrowers: DataFrame, pledges: DataFrame, quotes: DataFrame, limit: float = 0.5) -> DataFrame:
    """Per client and day, the shares of value in the client's largest stock and in the
    whole book's largest stock, and whether each exceeds ``limit``.

    Ties go to the smallest ticker text; client-days without positive value are left out.
    """
    priced = valued_pledges(borrowers, pledges, quotes).where("collateral_value IS NOT NULL")
    held = priced.groupBy("client_id", "date", "symbol").agg(F.sum(money_decimal("collateral_value")).alias("value"))
    largest = F.min(F.struct((-F.col("value")).alias("minus"), "symbol"))

    by_stock = held.groupBy("date", "symbol").agg(F.sum("value").alias("value"))
    hot = by_stock.groupBy("date").agg(largest.alias("hot")).select("date", F.col("hot.symbol").alias("hot_symbol"))
    # One row per quoted day at most, so counting the days bounds it.
    if quotes.select("date").distinct().count() <= broadcast_bound(quotes):
        hot = F.broadcast(hot)

    in_hot = F.sum(F.when(F.col("symbol") == F.col("hot_symbol"), F.col("value")))
    clients = held.join(hot, "date").groupBy("client_id", "date", "hot_symbol").agg(
        F.sum("value").alias("total"), largest.alias("top"), F.coalesce(in_hot.cast("double"), F.lit(0.0)).alias("hot_value")
    )
    shares = clients.where("total > 0").select(
        "client_id", "date", F.col("total").cast("double").alias("total_value"),
        F.col("top.symbol").alias("top_symbol"), (-F.col("top.minus")).cast("double").alias("top_value"),
        "hot_symbol", "hot_value",
    )
    share = lambda name: F.col(f"{name}_value") / F.col("total_value")
    return shares.select(
        "client_id", "date", "total_value",
        "top_symbol", "top_value", share("top").alias("top_share"), (share("top") > limit).alias("top_over_limit"),
        "hot_symbol", "hot_value", share("hot").alias("hot_share"), (share("hot") > limit).alias("hot_over_limit"),
    )


def reported_in_time(days: int) -> Column:
    """Received before midnight UTC ``days`` days after the row's date, for rows whose date ``is_iso_date``."""
    end = (F.unix_date(F.col("date").try_cast("date")).cast("bigint") + days) * 86400
    return F.coalesce(F.unix_seconds("received_at") < end, F.lit(False))


def collateral_value_revisions(borrowers: DataFrame, pledges: DataFrame, quotes: DataFrame, days: int = 2) -> DataFrame:
    """Client-days whose value changed after it was first reported.

    The first report knows the pledges and quotes received before midnight UTC ``days``
    days after their date, the final one knows all.  Both are worked out in one pass.
    """
    order = _landing_order(["price"])
    dated = quotes.where(is_iso_date("date"))
    prices = dated.groupBy(*QUOTE_KEY).agg(
        F.min(F.when(reported_in_time(days), order)).alias("first"), F.min(order).alias("final")
    ).select(*QUOTE_KEY, F.col("first.price").alias("first_price"), F.col("final.price").alias("final_price"))

    known = known_client_pledges(borrowers, pledges.where(is_iso_date("date")))
    seen = known.select("client_id", "symbol", "date", "quantity", reported_in_time(days).alias("in_time"))
    priced = seen.join(bounded_broadcast(prices), QUOTE_KEY, "left")
    repriced = F.col("in_time") & ~F.col("first_price").eqNullSafe(F.col("final_price"))
    totals = priced.groupBy("client_id", "date").agg(
        money_sum(F.when(F.col("in_time"), market_value(price="first_price"))).alias("first_value"),
        money_sum(market_value(price="final_price")).alias("final_value"),
        F.count_if(~F.col("in_time")).alias("late_positions"),
        F.count_if(repriced).alias("repriced_positions"),
    )
    revision = F.coalesce("final_value", F.lit(0.0)) - F.coalesce("first_value", F.lit(0.0))
    return totals.where("late_positions > 0 OR repriced_positions > 0").select(
        "client_id", "date", "first_value", "final_value", revision.alias("revision"), "late_positions", "repriced_positions"
    )


def lot_reports(lots: DataFrame) -> DataFrame:
    """The report that counts per lot and date text: the one received last."""
    return last_received(lots.where("date IS NOT NULL"), ["position_id", "date"], LOT_VALUES)


def lot_history(lots: DataFrame) -> DataFrame:
    """One row per period in which a lot's owner, type, stock and quantity stayed the same.

    Days without a report do not end a period; dates other than valid yyyy-MM-dd are left out.
    """
    by_day = Window.partitionBy("position_id").orderBy("date")
    state = F.struct("client_id", "collateral_type", "symbol", "quantity")
    reports = lot_reports(lots.where(is_iso_date("date"))).withColumn("state", state)
    begins = reports.withColumn("begins", (~F.col("state").eqNullSafe(F.lag("state").over(by_day))).cast("int"))
    periods = (
        begins.withColumn("period", F.sum("begins").over(by_day).cast("int"))
        .groupBy("position_id", "period")
        .agg(F.first("state").alias("state"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("reports"))
    )
    latest = F.col("period") == F.max("period").over(Window.partitionBy("position_id"))
    return periods.select(
        "position_id", "period", "state.client_id", "state.collateral_type", "state.symbol", "state.quantity",
        "first_date", "last_date", "reports", latest.alias("is_latest"),
    )


def margin_calls_by_position(borrowers: DataFrame, lots: DataFrame, quotes: DataFrame, max_drop: float = 0.10) -> DataFrame:
    """Lots whose value fell by at least ``max_drop`` (a fraction) since the previous day
    they were valued, through price or quantity; days without a value are skipped."""
    prices = last_received(quotes, QUOTE_KEY, ["price"])
    reports = known_client_pledges(borrowers, lot_reports(lots))
    valued = reports.join(bounded_broadcast(prices), QUOTE_KEY).withColumn("value", market_value()).where("value IS NOT NULL")
    by_day = Window.partitionBy("position_id").orderBy("date")
    before = [F.lag(name).over(by_day).alias(f"prev_{name}") for name in ("date", "quantity", "value")]
    changes = valued.select("position_id", "date", "client_id", "symbol", "quantity", "value", *before)
    fell = (F.col("prev_value") > 0) & (F.col("value") <= (1 - max_drop) * F.col("prev_value"))
    return changes.where(fell).withColumn("fall", (F.col("prev_value") - F.col("value")) / F.col("prev_value"))


def _weekday_number(day: Column, late: bool) -> Column:
    """Weekdays counted on from a Monday; Saturday and Sunday count as the Monday behind or, if ``late``, the Friday before."""
    since_monday = F.unix_date(day) + 3
    week, place = F.floor(since_monday / 7), F.pmod(since_monday, F.lit(7))
    return (5 * week + F.least(place, F.lit(4 if late else 5))).cast("int")


def _weekday(number: Column) -> Column:
    days = 7 * F.floor(number / 5) + F.pmod(number, F.lit(5)) - 3
    return F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")


def lots_held_without_quotes(lots: DataFrame, quotes: DataFrame) -> DataFrame:
    """Stretches of weekdays on which a lot was held while its stock had no quote.

    Each stock's stretches are gathered in one array: there are at most half as many as
    weekdays in the quoted span, however many lots hold the stock.  Every period of a lot then
    meets them with one join on the stock, and keeps those that it overlaps.
    """
    day = F.to_date("date")
    dated = quotes.where(is_iso_date("date")).select("symbol", _weekday_number(day, False).alias("number"), _weekday_number(day, True).alias("until"))
    # Of a weekend, both numbers lie on the other side, so it is no day of its own.
    span = dated.agg(F.min("number"), F.max("until")).first()
    begin, end = F.lit(span[0]).cast("int"), F.lit(span[1]).cast("int")
    quoted = dated.where("number = until").groupBy("symbol").agg(F.sort_array(F.collect_set("number")).alias("days"))
    gap = lambda first, last: F.struct(first.alias("first"), last.alias("last"))
    edges = F.concat(F.array(begin - 1), "days", F.array(end + 1))
    gaps = F.zip_with(F.slice(edges, 1, F.size("days") + 1), F.slice(edges, 2, F.size("days") + 1), lambda a, b: gap(a + 1, b - 1))
    unquoted = quoted.select("symbol", F.filter(gaps, lambda x: x["first"] <= x["last"]).alias("gaps"))

    held = lot_history(lots).where("symbol IS NOT NULL")
    held = held.withColumn("first", _weekday_number(F.to_date("first_date"), False)).withColumn("last", _weekday_number(F.to_date("last_date"), True))
    met = held.join(unquoted, "symbol", "left").withColumn("gaps", F.coalesce("gaps", F.array(gap(begin, end))))
    shared = F.transform("gaps", lambda x: gap(F.greatest(x["first"], F.col("first")), F.least(x["last"], F.col("last"))))
    found = met.withColumn("gap", F.explode(F.filter(shared, lambda x: x["first"] <= x["last"])))
    return found.select(
        "position_id", "period", "client_id", "symbol", "quantity", _weekday(F.col("gap.first")).alias("from_date"),
        _weekday(F.col("gap.last")).alias("to_date"), (F.col("gap.last") - F.col("gap.first") + 1).cast("bigint").alias("weekdays"),
    )
