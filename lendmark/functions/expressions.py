"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.  They are written to be correct with ANSI
mode on (Spark 4's default): divisions use ``try_divide`` so a zero divisor gives
NULL instead of an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is summed exactly in this decimal type: each value is rounded to 1e-9
# once, and the sum no longer depends on the order Spark adds the rows in, so
# totals (and ties between totals) are the same on any partitioning or retry.
MONEY_SUM_TYPE = DecimalType(38, 9)

# White space removed at either end of a name before loose matching.
_EDGE_SPACE = r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$"

# A calendar date written with four, two and two digits joined by hyphens.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def market_value(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Position value: quantity times unit price, NULL if either is NULL."""
    return col_or_name(quantity) * col_or_name(price)


def money_sum(c: Column | str) -> Column:
    """Order-independent sum of a money column, returned as a double; NULL
    when every value is NULL."""
    return F.sum(col_or_name(c).cast(MONEY_SUM_TYPE)).cast("double")


def exact_mean(c: Column | str, scale: int = 18) -> Column:
    """Mean of a double column from an exact decimal sum (each value rounded
    once to ``10**-scale``), so it does not depend on the order rows are added
    in; NULL when every value is NULL."""
    col = col_or_name(c)
    return F.sum(col.cast(DecimalType(38, scale))).cast("double") / F.count(col)


def money_decimal(c: Column | str) -> Column:
    """A money value in the exact summing type (for sums of sums)."""
    return col_or_name(c).cast(MONEY_SUM_TYPE)


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous as a fraction; 0 when undefined.

    Undefined means a NULL operand or a zero ``previous``.
    """
    cur, prev = col_or_name(current), col_or_name(previous)
    return F.coalesce(F.try_divide(cur - prev, prev), F.lit(0.0))


def difference(a: Column | str, b: Column | str) -> Column:
    """a - b, NULL if either is NULL."""
    return col_or_name(a) - col_or_name(b)


def strip_edges(c: Column | str) -> Column:
    """Remove white space at both ends of a text value."""
    return F.regexp_replace(col_or_name(c), _EDGE_SPACE, "")


def loose_key(c: Column | str) -> Column:
    """Matching key that ignores letter case and surrounding white space."""
    return F.lower(strip_edges(c))


def is_iso_date(c: Column | str) -> Column:
    """True when the text is a valid calendar date written yyyy-MM-dd.

    The pattern check rejects other layouts; ``try_to_date`` then rejects
    impossible days such as 2024-02-30.  Never NULL: a NULL input is False.
    """
    text = col_or_name(c)
    return F.coalesce(
        text.rlike(ISO_DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def iso_date(c: Column | str) -> Column:
    """The date a yyyy-MM-dd text denotes, NULL for any other text."""
    text = col_or_name(c)
    return F.when(is_iso_date(text), F.try_to_date(text, "yyyy-MM-dd"))


def percent_text_value(c: Column | str) -> Column:
    """The number in a text like ' -1.30% ': edges stripped, one trailing '%'
    removed.  NULL unless what remains is an optionally signed decimal."""
    body = F.regexp_replace(strip_edges(c), "%$", "")
    return F.when(
        body.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), body.try_cast("double")
    )


def date_spine(first_day: str, last_day: str) -> Column:
    """Array of every calendar day from ``first_day`` to ``last_day``
    (yyyy-MM-dd, both included) as yyyy-MM-dd text, weekends included; empty
    when the first day is after the last (a plain sequence would count
    backwards)."""
    if dt.date.fromisoformat(first_day) > dt.date.fromisoformat(last_day):
        return F.array().cast("array<string>")
    days = F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    return F.transform(days, lambda d: F.date_format(d, "yyyy-MM-dd"))
