"""Data-quality jobs for the lending feeds: validation and quarantine of
pledges, repeated rows, missing quotes, inconsistent quotes and late arrivals.

Checks are built-in column expressions.  Lookups against the client master or
the quote symbols are semi/anti joins with the pledges on the streamed side;
row-level repeat detection is a grouping over all columns, which partial
aggregation collapses map-side however many copies a row has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmark.functions.expressions import is_iso_date, iso_date, strip_edges
from lendmark.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from lendmark.operators.relational import distinct_rows, row_copies
from lendmark.sources.schemas import PLEDGE_COLUMNS, QUOTE_COLUMNS

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _client_flag(borrowers: DataFrame, broadcast_rows) -> DataFrame:
    ids = borrowers.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    return bounded_broadcast(ids.withColumn("_known", F.lit(True)), broadcast_rows)


def orphan_pledges(borrowers: DataFrame, pledges: DataFrame, *, broadcast_rows=DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Pledges whose client is NULL ('null_client') or not in the client master
    ('unknown_client'), with all pledge columns and the reason."""
    p = pledges.select(*PLEDGE_COLUMNS)
    null_client = p.where(F.col("client_id").isNull()).withColumn("reason", F.lit("null_client"))
    unknown = (
        p.where(F.col("client_id").isNotNull())
        .join(bounded_broadcast(borrowers.select("client_id"), broadcast_rows), "client_id", "left_anti")
        .select(*PLEDGE_COLUMNS)
        .withColumn("reason", F.lit("unknown_client"))
    )
    return null_client.unionByName(unknown)


def clients_without_pledges(borrowers: DataFrame, pledges: DataFrame) -> DataFrame:
    """Clients that have no pledge at all, as read."""
    pledged = pledges.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    return borrowers.select("client_id", "name", "email").join(pledged, "client_id", "left_anti")


def unpriced_positions(pledges: DataFrame, quotes: DataFrame, *, broadcast_rows=DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Pledges with no quote on their exact symbol and day, with the reason:
    'null_key', 'symbol_never_quoted' or 'no_quote_that_day'."""
    keys = quotes.select("symbol", "date").distinct()
    symbols = quotes.select("symbol").distinct().withColumn("_quoted", F.lit(True))
    missing = pledges.select(*PLEDGE_COLUMNS).join(bounded_broadcast(keys, broadcast_rows), ["symbol", "date"], "left_anti")
    reason = (
        F.when(F.col("symbol").isNull() | F.col("date").isNull(), F.lit("null_key"))
        .when(F.col("_quoted").isNull(), F.lit("symbol_never_quoted"))
        .otherwise(F.lit("no_quote_that_day"))
    )
    return (
        missing.join(bounded_broadcast(symbols, broadcast_rows), "symbol", "left")
        .withColumn("reason", reason)
        .select(*PLEDGE_COLUMNS, "reason")
    )


def duplicate_quote_keys(quotes: DataFrame) -> DataFrame:
    """Symbol-days with more than one quote: row count, distinct value rows
    (NULLs equal, landing time ignored), first and last landing time."""
    values = ["symbol", "price", "date", "open", "high", "low", "volume"]
    per_value_row = quotes.groupBy(*values).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return (
        per_value_row.groupBy("symbol", "date")
        .agg(
            F.sum("n").cast("bigint").alias("quote_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        .where(F.col("quote_rows") > 1)
    )


def quote_calendar_gaps(quotes: DataFrame) -> DataFrame:
    """Weekdays strictly inside each stock's quoted period with no quote.

    The calendar spine is built per symbol from its first and last day, so its
    size is tickers x days, independent of the quote or pledge volume.
    """
    dated = quotes.select("symbol", "date", iso_date("date").alias("_d"))
    bounds = dated.where(F.col("_d").isNotNull()).groupBy("symbol").agg(
        F.min("_d").alias("_lo"), F.max("_d").alias("_hi")
    )
    spine = (
        bounds.where(F.datediff("_hi", "_lo") >= 2)
        .select(
            "symbol",
            F.explode(F.sequence(F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias("_d"),
        )
        .where(~F.dayofweek("_d").isin(1, 7))
        .select("symbol", F.date_format("_d", "yyyy-MM-dd").alias("missing_date"))
    )
    present = quotes.select("symbol", F.col("date").alias("missing_date")).distinct()
    return spine.join(present, ["symbol", "missing_date"], "left_anti")


def repeated_pledge_rows(pledges: DataFrame) -> DataFrame:
    """Distinct pledge rows occurring more than once, with their copy count."""
    return row_copies(pledges.select(*PLEDGE_COLUMNS)).where(F.col("copies") > 1)


def pledges_deduplicated(pledges: DataFrame) -> DataFrame:
    """One row per distinct pledge row (NULLs equal, text exact)."""
    return distinct_rows(pledges.select(*PLEDGE_COLUMNS))


# The eleven pledge checks of the daily quality report, in report order.
QUALITY_CHECKS = [
    "null_client", "unknown_client", "null_symbol", "unquoted_symbol", "untrimmed_text",
    "null_quantity", "non_positive_quantity", "null_price", "bad_date", "not_stock", "repeated_row",
]


def pledge_quality_report(
    borrowers: DataFrame, pledges: DataFrame, quotes: DataFrame, *, broadcast_rows=DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Rows failing each check, with the total row count: ``(check, failing, total_rows)``.

    Pledges are first collapsed to distinct rows with their copy counts, the
    checks are evaluated once per distinct row and weighted by the copies, and
    a single aggregate produces every count.
    """
    rows = row_copies(pledges.select(*PLEDGE_COLUMNS), "_copies")
    symbols = quotes.select("symbol").where(F.col("symbol").isNotNull()).distinct().withColumn("_quoted", F.lit(True))
    flagged = rows.join(_client_flag(borrowers, broadcast_rows), "client_id", "left").join(
        bounded_broadcast(symbols, broadcast_rows), "symbol", "left"
    )
    sym, ctype, qty = F.col("symbol"), F.col("collateral_type"), F.col("quantity")
    conditions = {
        "null_client": F.col("client_id").isNull(),
        "unknown_client": F.col("client_id").isNotNull() & F.col("_known").isNull(),
        "null_symbol": sym.isNull(),
        "unquoted_symbol": sym.isNotNull() & F.col("_quoted").isNull(),
        "untrimmed_text": F.coalesce(sym != strip_edges(sym), F.lit(False))
        | F.coalesce(ctype != strip_edges(ctype), F.lit(False)),
        "null_quantity": qty.isNull(),
        "non_positive_quantity": F.coalesce(qty <= 0, F.lit(False)),
        "null_price": F.col("collateral_price").isNull(),
        "bad_date": ~is_iso_date("date"),
        "not_stock": F.coalesce(ctype != F.lit("stock"), F.lit(False)),
    }
    copies = F.col("_copies")
    sums = [F.sum(F.when(cond, copies).otherwise(0)).cast("bigint").alias(name) for name, cond in conditions.items()]
    sums.append(F.sum(copies - 1).cast("bigint").alias("repeated_row"))
    sums.append(F.sum(copies).cast("bigint").alias("total_rows"))
    totals = flagged.agg(*sums).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_CHECKS + ["total_rows"]]
    )
    return totals.unpivot("total_rows", QUALITY_CHECKS, "check", "failing").select("check", "failing", "total_rows")


# Validation checks in the order they are tried; the first failure is the reason.
VALIDATION_REASONS = ["unknown_client", "null_symbol", "bad_quantity", "bad_date", "null_type"]


def flag_pledges(borrowers: DataFrame, pledges: DataFrame, *, broadcast_rows=DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """All pledge columns plus ``reason``: NULL for rows fit for valuation,
    else the first failed check."""
    p = pledges.select(*PLEDGE_COLUMNS).join(_client_flag(borrowers, broadcast_rows), "client_id", "left")
    qty = F.col("quantity")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_client"))
        .when(F.col("symbol").isNull(), F.lit("null_symbol"))
        .when(qty.isNull() | (qty <= 0), F.lit("bad_quantity"))
        .when(~is_iso_date("date"), F.lit("bad_date"))
        .when(F.col("collateral_type").isNull(), F.lit("null_type"))
    )
    return p.withColumn("reason", reason).select(*PLEDGE_COLUMNS, "reason")


def accepted(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("reason").isNull()).select(*PLEDGE_COLUMNS)


def quarantined(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("reason").isNotNull())


def shared_emails(borrowers: DataFrame) -> DataFrame:
    """Normalised e-mails (edges stripped, lower-cased) held by two or more
    clients, with the sorted distinct client ids."""
    pairs = (
        borrowers.where(F.col("email").isNotNull())
        .select(F.lower(strip_edges("email")).alias("email"), "client_id")
        .where(F.col("client_id").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("email")
        .agg(F.count(F.lit(1)).alias("clients"), F.sort_array(F.collect_list("client_id")).alias("client_ids"))
        .where(F.col("clients") > 1)
    )


def late_pledge_arrivals(pledges: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per valuation day: rows, rows landing at or after midnight UTC
    ``late_after_days`` days after the day, and the largest delay in hours."""
    day = iso_date("date")
    day_start = F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY)
    landed = F.unix_micros("received_at")
    rows = pledges.where(is_iso_date("date")).select(
        "date",
        (landed >= day_start + F.lit(late_after_days * MICROS_PER_DAY)).alias("_late"),
        ((landed - day_start) / F.lit(float(MICROS_PER_HOUR))).alias("_delay"),
    )
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("pledge_rows"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("late_rows"),
        F.max("_delay").alias("max_delay_hours"),
    )


# Quote consistency rules, in the order they are reported.
QUOTE_RULES = [
    "high_below_low", "high_below_open", "high_below_price", "low_above_open",
    "low_above_price", "non_positive_price", "negative_volume",
]


def quote_sanity_violations(quotes: DataFrame) -> DataFrame:
    """Quotes breaking at least one rule among their non-NULL values, with the
    names of the broken rules in a fixed order."""
    c = F.col
    nonpos = F.lit(False)
    for name in ("price", "open", "high", "low"):
        nonpos = nonpos | F.coalesce(c(name) <= 0, F.lit(False))
    rules = {
        "high_below_low": c("high") < c("low"),
        "high_below_open": c("high") < c("open"),
        "high_below_price": c("high") < c("price"),
        "low_above_open": c("low") > c("open"),
        "low_above_price": c("low") > c("price"),
        "non_positive_price": nonpos,
        "negative_volume": c("volume") < 0,
    }
    broken = F.array(*[F.when(F.coalesce(rules[r], F.lit(False)), F.lit(r)) for r in QUOTE_RULES])
    return (
        quotes.select(*QUOTE_COLUMNS)
        .withColumn("violations", F.filter(broken, lambda x: x.isNotNull()))
        .where(F.size("violations") > 0)
    )
