"""Loans set against pledged value: loan to value per client and day, and the margin calls that follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmark.functions.expressions import is_iso_date, market_value, money_decimal
from lendmark.operators.joins import bounded_broadcast
from lendmark.risk import QUOTE_KEY, last_received
from lendmark.sources.schemas import PLEDGE_COLUMNS


def latest_prices(quotes: DataFrame) -> DataFrame:
    """The price of each stock and day, for ``daily_pledges``.  Quotes restated later count as restated last."""
    return bounded_broadcast(last_received(quotes, QUOTE_KEY, ["price"]))


def daily_pledges(pledges: DataFrame, prices: DataFrame) -> DataFrame:
    """``client_id, date, value, unpriced``: what a client's pledges of a day are worth, and how many have no value.

    ``pledges`` must not hold resent rows, nor any whose ``date`` is no date.
    """
    valued = pledges.join(prices, QUOTE_KEY, "left").withColumn("value", money_decimal(market_value()))
    return valued.groupBy("client_id", "date").agg(F.sum("value").alias("value"), F.count_if(F.col("value").isNull()).alias("unpriced"))


def loan_to_value(borrowers: DataFrame, daily: DataFrame, loans: DataFrame) -> DataFrame:
    """Per known client and day with a pledge or a new loan: pledged value, amount lent and their ratio.

    ``daily`` is as ``daily_pledges`` returns it.  A loan counts from the day it is paid out to
    the day before it is repaid.  Sums change only on those days, so they are added up over
    one row per client and day, however many pledges or loans there are.
    """
    amount, repaid = money_decimal("amount"), F.when(is_iso_date("repaid_date"), F.col("repaid_date"))
    paid = loans.where(is_iso_date("date") & F.col("amount").isNotNull()).select("client_id", "date", amount.alias("amount"), repaid.alias("repaid"))
    lasting = F.col("repaid").isNull() | (F.col("repaid") > F.col("date"))
    changes = F.array(
        F.struct(F.col("date"), F.when(lasting, F.col("amount")).alias("lent"), F.lit(True).alias("shown")),
        F.struct(F.col("repaid").alias("date"), F.when(lasting, -F.col("amount")).alias("lent"), F.lit(False).alias("shown")),
    )
    changes = paid.select("client_id", F.inline(changes)).where("date IS NOT NULL")
    days = daily.withColumn("shown", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    days = days.join(borrowers.select("client_id").distinct(), "client_id", "left_semi").groupBy("client_id", "date").agg(
        F.sum("value").cast("double").alias("pledged_value"), F.coalesce(F.sum("unpriced"), F.lit(0)).alias("unpriced_positions"),
        F.coalesce(F.sum("lent"), F.lit(0)).alias("lent"), F.max("shown").alias("shown"),
    )
    so_far = F.sum("lent").over(Window.partitionBy("client_id").orderBy("date"))
    ratio = F.when(F.col("pledged_value") > 0, F.col("amount_lent") / F.col("pledged_value"))
    lent = days.withColumn("amount_lent", so_far.cast("double")).where("shown").withColumn("loan_to_value", ratio)
    return lent.select("client_id", "date", "pledged_value", "unpriced_positions", "amount_lent", "loan_to_value")


def loan_to_value_by_client(borrowers: DataFrame, pledges: DataFrame, quotes: DataFrame, loans: DataFrame) -> DataFrame:
    """``loan_to_value`` over all pledges, resent rows counting once."""
    dated = pledges.select(*PLEDGE_COLUMNS).where(is_iso_date("date"))
    return loan_to_value(borrowers, daily_pledges(dated.distinct(), latest_prices(quotes)), loans)


def margin_calls(days: DataFrame, latest: str | None, limit: float = 0.8, escalate_after: int = 7) -> DataFrame:
    """``client_id, call, opened_date, escalated_date, closed_date, peak``: one row per margin call.

    ``days`` has ``client_id``, ``date`` and ``loan_to_value``; days without a ratio are
    skipped.  A call opens above ``limit`` and closes on the next day at or below it.  It
    escalates after ``escalate_after`` days if it is still open then and ``latest``, the last
    day known for any client, has reached that day.
    """
    by_day = Window.partitionBy("client_id").orderBy("date")
    over = days.where("loan_to_value IS NOT NULL").withColumn("over", F.col("loan_to_value") > limit)
    opens = (F.col("over") & ~F.coalesce(F.lag("over").over(by_day), F.lit(False))).cast("int")
    calls = over.withColumn("opens", opens).withColumn("call", F.sum("opens").over(by_day).cast("int")).where("call > 0")
    calls = calls.groupBy("client_id", "call").agg(
        F.min("date").alias("opened_date"), F.min(F.when(~F.col("over"), F.col("date"))).alias("closed_date"), F.max(F.when(F.col("over"), F.col("loan_to_value"))).alias("peak")
    )
    due = F.date_format(F.date_add(F.to_date("opened_date"), escalate_after), "yyyy-MM-dd")
    escalated = F.when((F.col("closed_date").isNull() | (F.col("closed_date") > due)) & (due <= F.lit(latest)), due)
    return calls.select("client_id", "call", "opened_date", escalated.alias("escalated_date"), "closed_date", "peak")
