"""Join operators written for skewed, very large fact tables.

The fact tables (pledged positions) grow with the data and are skewed: one
ticker or one client may carry a large share of all rows.  The lookups they
join against are either bounded lookup data (quotes) or another growing
table (the client master).  These operators keep the large side streaming,
broadcast only what is measured to be small, and leave hot keys to Spark's
adaptive skew-join splitting, which is only possible when the large side is
the streamed (left) side of an inner or left-outer join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Broadcast a lookup only when it has at most this many rows and bytes (checked, not assumed).
DEFAULT_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 512 << 20


def broadcast_bound(df: DataFrame) -> int:
    """The session's broadcast row bound (``spark.lendmark.maxBroadcastRows``),
    or ``DEFAULT_BROADCAST_ROWS``."""
    value = df.sparkSession.conf.get("spark.lendmark.maxBroadcastRows", None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and roughly their bytes: the lengths of texts, and eight bytes a column."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
    length = sum(texts, F.lit(8 * len(df.columns))).cast("bigint")
    row = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(length), F.lit(0))).first()
    return row[0], row[1]


def bounded_broadcast(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows (the
    default takes the session's bound, see ``broadcast_bound``) and
    ``MAX_BROADCAST_BYTES`` bytes.

    The size is measured, not assumed.  Nothing is cached, so a large lookup costs one pruned scan
    and is never materialised.  Beyond the bounds ``df`` is returned unchanged
    and the join falls back to a shuffled join that adaptive execution can
    split on skewed keys.  ``max_rows=None`` never broadcasts.
    """
    if max_rows is None or max_rows <= 0:
        return df
    if max_rows == DEFAULT_BROADCAST_ROWS:
        max_rows = broadcast_bound(df)
    rows, size = measured_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= MAX_BROADCAST_BYTES else df


def keep_all_left(
    dimension: DataFrame,
    facts: DataFrame,
    key: str,
    *,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``dimension LEFT JOIN facts USING (key)``, planned so the facts stream.

    Same rows as the left join: each dimension row once per matching fact row,
    or once with NULL fact columns when it has none; facts whose key is NULL or
    absent from the dimension vanish.  Columns: key, dimension's other columns,
    facts' other columns.

    Written as ``facts INNER JOIN dimension`` (the large, skewed side on the
    left, where adaptive skew handling can split it, or no shuffle at all when
    the dimension is small) plus the dimension rows with no fact, found with an
    anti join against the facts' distinct keys.  The distinct keys are
    pre-aggregated map-side, so a hot key costs one row per task.
    """
    dim_cols = [c for c in dimension.columns if c != key]
    fact_cols = [c for c in facts.columns if c != key]
    dim = bounded_broadcast(dimension, broadcast_rows)
    matched = facts.join(dim, key, "inner").select(key, *dim_cols, *fact_cols)
    fact_keys = facts.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = dimension.join(fact_keys, key, "left_anti").select(
        key,
        *dim_cols,
        *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols],
    )
    return matched.unionByName(unmatched)


def lookup_left(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``facts LEFT JOIN lookup USING (keys)`` with plain (NULL-never-equal)
    equality.  The lookup is broadcast when a count proves it small."""
    return facts.join(bounded_broadcast(lookup, broadcast_rows), list(keys), "left")


def asof_keys(
    left_keys: DataFrame,
    right_keys: DataFrame,
    by: str,
    on: str,
    matched_on: str,
) -> DataFrame:
    """For each distinct ``(by, on)`` of ``left_keys``, the largest ``on`` of
    ``right_keys`` with the same ``by`` that is not after it.

    Works on distinct keys only, so its size is bounded by the number of
    (by, on) pairs, never by the fact rows: a hot ``by`` value contributes one
    row per distinct ``on``.  Implemented as a union of both key sets ordered
    within ``by``: a running ``max`` of the right-side values up to each left
    key gives the latest one not after it (right keys sort before equal left
    keys).
    """
    lk = left_keys.select(by, on).distinct().withColumn("_side", F.lit(1))
    rk = (
        right_keys.select(by, F.col(on))
        .distinct()
        .withColumn("_side", F.lit(0))
    )
    both = lk.unionByName(rk)
    w = (
        Window.partitionBy(by)
        .orderBy(F.col(on).asc(), F.col("_side").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = F.max(F.when(F.col("_side") == 0, F.col(on))).over(w)
    return (
        both.withColumn(matched_on, latest)
        .where(F.col("_side") == 1)
        .select(by, on, matched_on)
    )
