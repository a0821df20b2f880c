"""Window-style results without single-partition windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import quoted


def partition_count(df: DataFrame, keys: Sequence[str], name: str = "group_rows") -> DataFrame:
    """Put each group's row count on every row of the group; null keys form a group.

    A ``count() OVER (PARTITION BY keys)`` window would gather every row of a
    hot key into one task.  Here each task counts its own rows per key first,
    and only the small count table is joined back: adaptive execution
    broadcasts it when it is measured small, and otherwise splits a skewed
    join partition across tasks.
    """
    key_list = list(keys)
    sides = [f"__key{i}" for i in range(len(key_list))]
    counts = df.groupBy(*[quoted(k).alias(s) for k, s in zip(key_list, sides)]).agg(
        F.count(F.lit(1)).alias(name))
    cond = None
    for k, s in zip(key_list, sides):
        term = quoted(k).eqNullSafe(F.col(s))
        cond = term if cond is None else cond & term
    return df.join(counts, cond, "inner").drop(*sides)


def share_of_total(df: DataFrame, col: str, name: str = "share") -> DataFrame:
    """Each value divided by the column total.

    The total is a scalar subquery, so no window moves all rows to one task.
    """
    total = df.agg(F.sum(quoted(col))).scalar()
    return df.withColumn(name, F.try_divide(quoted(col).cast("double"), total.cast("double")))
