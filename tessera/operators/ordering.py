"""Global order: sorting, top-k, gap-free numbering and exact order statistics.

A single-partition window (``row_number() OVER (ORDER BY …)``) would move a
whole table through one task.  :func:`sequential_id` instead range-partitions
the rows, sorts each partition, cuts the lineage with a reliable checkpoint
(so a lost executor cannot reshuffle rows between the counting and numbering
passes), and adds per-partition offsets taken from a table with one row per
partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import work_root

_PARTITION_BITS = 33
_TIEBREAK = "__tessera_tiebreak"
_POSITION = "__tessera_position"


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def sort_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """Global sort by columns or expressions (use ``F.desc`` for descending)."""
    return df.orderBy(*_cols(order))


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``k`` rows in ``order``; add a unique tie-breaker to ``order``
    for a deterministic answer.  Runs as a per-partition top-k and a merge of
    at most ``k`` rows per partition."""
    return df.orderBy(*_cols(order)).limit(k)


def sequential_id(df: DataFrame, order: Sequence[Column | str], id_col: str = "row_id",
                  start: int = 0) -> DataFrame:
    """Number all rows ``start, start+1, …`` without gaps, in ``order``.

    Rows equal in ``order`` get consecutive numbers in input order.  Works
    for any size and key skew: equal keys are split between partitions by the
    input position, and only one row per partition reaches the driver.
    """
    spark = df.sparkSession
    work_root(spark)
    keys = _cols(order) + [F.col(_TIEBREAK)]
    staged = df.withColumn(_TIEBREAK, F.monotonically_increasing_id())
    # The checkpoint keeps each range partition as one partition, which the
    # numbering relies on; its saving pass reuses the range shuffle's files.
    frozen = staged.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    positioned = frozen.withColumn(_POSITION, F.monotonically_increasing_id())
    part = F.shiftright(F.col(_POSITION), _PARTITION_BITS)
    counts = positioned.groupBy(part.alias("part")).count().collect()
    offsets, running = [], start
    for row in sorted(counts, key=lambda r: r["part"]):
        offsets.append((int(row["part"]), running))
        running += int(row["count"])
    schema = T.StructType([T.StructField("__part", T.LongType()), T.StructField("__offset", T.LongType())])
    offset_df = spark.createDataFrame(offsets, schema)
    local = F.col(_POSITION).bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1))
    numbered = (
        positioned.join(F.broadcast(offset_df), part == F.col("__part"))
        .withColumn(id_col, (F.col("__offset") + local).cast("long"))
    )
    return numbered.select(id_col, *[F.col(f"`{c}`") for c in df.columns])


def rank_rows(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """Rank 1..n without gaps or ties in ``order`` (a global ``row_number``)."""
    ranked = sequential_id(df, order, id_col=rank_col, start=1)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def kth_smallest(df: DataFrame, col: str, k: int, small_k: int = 100_000,
                 relative_error: float = 0.001) -> DataFrame:
    """The exact ``k``-th smallest non-null value of ``col`` (1-based, repeats count).

    Small ``k`` uses a distributed top-k.  Large ``k`` is narrowed first: two
    approximate quantiles around it cut the values into those below, equal to,
    between and above them, and exact counts tell which part holds the answer.
    A part of equal values is the answer, however many copies it has.  Any
    other part lacks at least one value, so the search ends; at most
    ``small_k`` values reach the top-k.  Returns one row ``value``, or no row
    when fewer than ``k`` values exist.
    """
    if k < 1:
        raise ValueError("k starts at 1")
    spark = df.sparkSession
    values = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull())
    out_type = values.schema["value"].dataType
    empty = spark.createDataFrame([], T.StructType([T.StructField("value", out_type)]))
    candidates = values
    remaining = k
    if k > small_k:
        total = values.count()
        if k > total:
            return empty
        n = total
        value = F.col("value")
        while remaining > small_k:
            p = remaining / n
            around = [max(0.0, p - 2 * relative_error), min(1.0, p + 2 * relative_error)]
            # Quantiles leave NaN out, which sorts last; without any there is nothing else left.
            lo, hi = candidates.approxQuantile("value", around, relative_error) or [math.nan, math.nan]
            parts = [value < lo, value == lo, (value > lo) & (value < hi), (value == hi) & (value > lo), value > hi]
            counts = candidates.agg(*[F.count_if(part).alias(f"n{i}") for i, part in enumerate(parts)]).first()
            for i, part in enumerate(parts):
                if remaining <= counts[i]:
                    break
                remaining -= counts[i]
            candidates, n = candidates.where(part), counts[i]
            if i in (1, 3):
                return candidates.limit(1).select(value.cast(out_type).alias("value"))
    picked = candidates.orderBy("value").limit(remaining)
    result = picked.agg(F.max("value").alias("value"), F.count(F.lit(1)).alias("n"))
    return result.where(F.col("n") == remaining).select(F.col("value").cast(out_type).alias("value"))

