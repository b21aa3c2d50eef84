"""Reproducible stand-in lending data for load tests of the lending job.

Stand-in clients take the ids of a real client master (never its names or
e-mails); stand-in positions cover every client x lot size x day; stand-in
quotes cover every quoted ticker x day.  Every random value is a seeded hash
draw of the row's key (``functions.draws``), so the same seed and inputs give
the same rows on any partitioning.  Rows are produced by exploding per-key
arrays on the executors -- no cross join and no driver-side lists of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmark.functions.draws import capitals, choice, integer_between, uniform, uniform_between
from lendmark.functions.expressions import date_spine, strip_edges
from lendmark.operators.joins import bounded_broadcast

# Default first names and mail-domain words of generated clients.
FIRST_NAMES = ["John", "Javier", "Thomas", "Wright", "Electra", "Pip", "Shadowman"]
MAIL_DOMAINS = ["gmail", "yahoo", "hotmail", "aol"]

# Default lot sizes and valuation days of generated positions and quotes.
LOT_SIZES = list(range(1000, 9001, 1000))
FIRST_DAY = "2024-02-01"
LAST_DAY = "2024-02-06"

DEFAULT_SEED = 42


def client_ids(borrowers: DataFrame) -> DataFrame:
    """Every distinct non-NULL client id."""
    return borrowers.select("client_id").where(F.col("client_id").isNotNull()).distinct()


def quoted_symbols(quotes: DataFrame) -> DataFrame:
    """The ticker list: distinct trimmed, upper-cased quote symbols, NULL and
    empty excluded, numbered 0..n-1 in text order."""
    syms = (
        quotes.select(F.upper(strip_edges("symbol")).alias("symbol"))
        .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
        .distinct()
    )
    # The ticker list is lookup data (thousands of rows), so one ordered
    # window over it is cheap.
    return syms.withColumn("_idx", F.row_number().over(Window.orderBy("symbol")) - 1)


def synth_clients(
    borrowers: DataFrame,
    seed: int = DEFAULT_SEED,
    first_names: Sequence[str] = FIRST_NAMES,
    domains: Sequence[str] = MAIL_DOMAINS,
) -> DataFrame:
    """One stand-in client per distinct borrower id.

    name: a listed first name, a space and 4-7 capitals.  email: a second,
    independently drawn name of that form, without the space and lower-cased,
    then '@' and a listed domain word (no top-level domain).
    """
    cid = F.col("client_id")
    name = F.concat(choice(first_names, seed, "name:first", cid), F.lit(" "), capitals(4, 7, seed, "name:last", cid))
    mailbox = F.lower(F.concat(choice(first_names, seed, "email:first", cid), capitals(4, 7, seed, "email:last", cid)))
    email = F.concat(mailbox, F.lit("@"), choice(domains, seed, "email:domain", cid))
    return client_ids(borrowers).select("client_id", name.alias("name"), email.alias("email"))


def synth_collaterals(
    borrowers: DataFrame,
    quotes: DataFrame,
    seed: int = DEFAULT_SEED,
    lot_sizes: Sequence[int] = LOT_SIZES,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """One stand-in position per (client, lot size, day).

    The symbol is drawn per row from the ticker list; collateral_price is drawn
    from [quantity x 10000, quantity x 10000 + 10.545]; the type is 'stock'.
    """
    symbols = quoted_symbols(quotes)
    n = symbols.count()
    lots = F.array(*[F.lit(int(q)) for q in lot_sizes])
    grid = (
        client_ids(borrowers)
        .select("client_id", F.explode(lots).alias("quantity"))
        .select("client_id", "quantity", F.explode(date_spine(first_day, last_day)).alias("date"))
    )
    key = (F.col("client_id"), F.col("quantity"), F.col("date"))
    base = F.col("quantity").cast("double") * F.lit(10000.0)
    drawn = grid.withColumn(
        "_idx", F.floor(uniform(seed, "position:symbol", *key) * F.lit(max(n, 1))).cast("long")
    ).withColumn("collateral_price", uniform_between(base, base + F.lit(10.545), seed, "position:price", *key))
    return drawn.join(bounded_broadcast(symbols), "_idx", "inner").select(
        "client_id",
        F.lit("stock").alias("collateral_type"),
        "symbol",
        F.col("quantity").cast("int").alias("quantity"),
        "collateral_price",
        "date",
    )


def synth_quotes(
    quotes: DataFrame,
    seed: int = DEFAULT_SEED,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """One stand-in quote per (ticker, day); days are drawn independently.

    open in [95, 150]; price = open; high in [open, open + 8]; low in
    [open - 30, open]; volume a whole number in [10000, 20000], typed double.
    """
    grid = quoted_symbols(quotes).select("symbol", F.explode(date_spine(first_day, last_day)).alias("date"))
    key = (F.col("symbol"), F.col("date"))
    opened = grid.withColumn("open", uniform_between(95.0, 150.0, seed, "quote:open", *key))
    return opened.select(
        "symbol",
        F.col("open").alias("price"),
        "date",
        "open",
        uniform_between(F.col("open"), F.col("open") + F.lit(8.0), seed, "quote:high", *key).alias("high"),
        uniform_between(F.col("open") - F.lit(30.0), F.col("open"), seed, "quote:low", *key).alias("low"),
        integer_between(10000, 20000, seed, "quote:volume", *key).cast("double").alias("volume"),
    )
