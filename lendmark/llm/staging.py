"""Values and intermediate results that are worked out once and then used several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmark.sources.workspace import stored

__all__ = ["stored", "with_values"]


def with_values(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns``, each worked out once per row.

    Spark may copy the expression of an ordinary column into the functions and filters that
    use it, and then evaluates it again for every element of an array.  It copies nothing
    out of a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
