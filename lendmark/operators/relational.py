"""Small relational building blocks: tagging and stacking, column-name clean-up,
row de-duplication, row-count audits and top-k per group."""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tag(df: DataFrame, column: str, label: str) -> DataFrame:
    """Append a constant text column naming where the rows came from."""
    return df.withColumn(column, F.lit(label))


def stack(frames: Sequence[DataFrame], by_name: bool = False) -> DataFrame:
    """UNION ALL of the frames, repeats kept.

    By default columns are matched by position, as a stack of files with the
    same layout but differently spelt headers needs; ``by_name=True`` matches
    them by name instead.
    """
    if not frames:
        raise ValueError("nothing to stack")
    if by_name:
        return functools.reduce(lambda a, b: a.unionByName(b), frames)
    return functools.reduce(lambda a, b: a.union(b), frames)


def tag_and_stack(frames: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Tag each frame with its label, then stack them by position."""
    return stack([tag(df, column, label) for label, df in frames.items()])


def sanitized_names(columns: Sequence[str]) -> list[str]:
    """Column names with every space replaced by '_' (nothing else changes).

    Raises ``ValueError`` naming the clashing columns when two names would
    become equal, since the clash would otherwise surface later as a failed
    columnar write.
    """
    renamed = [c.replace(" ", "_") for c in columns]
    clashes = [n for n, k in Counter(renamed).items() if k > 1]
    if clashes:
        sources = [c for c, r in zip(columns, renamed) if r in clashes]
        raise ValueError(f"column names clash after replacing spaces: {sources} -> {clashes}")
    return renamed


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename columns so that no name contains a space; values untouched."""
    return df.toDF(*sanitized_names(df.columns))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULLs equal, text exact).

    Planned as a grouping aggregate over all columns: partial aggregation
    collapses repeated rows map-side, so a row repeated very many times costs
    one row per task before the shuffle.
    """
    return df.distinct()


def row_copies(df: DataFrame, copies_column: str = "copies") -> DataFrame:
    """Every distinct row with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_column))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` per table, every row counted.

    Each count is one aggregate over its own scan; the union runs them as one
    job.
    """
    return stack(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence,
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` is planned with a partial per-task limit before the
    shuffle, so a huge group sends at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= k)


def preview(df: DataFrame, n: int, order_by: Sequence) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, for a look at a table.

    Ordering by a unique key makes the preview reproducible; Spark plans the
    sort and limit together as a per-task top-n, so no full sort happens.
    """
    return df.orderBy(*order_by).limit(n)
