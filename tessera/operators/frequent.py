"""Frequent values with exact counts, without shuffling all distinct values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import quoted

BUCKETS_PER_ANSWER = 64


def frequent_values(df: DataFrame, cols: Sequence[str], support: float, count: str = "count") -> DataFrame:
    """Combinations of ``cols`` that make up more than ``support`` of all rows, with their exact counts.

    A first pass counts hashed buckets, of which there are a fixed number
    whatever the number of distinct values.  A value above the threshold lies
    in a bucket above it, and at most ``1 / support`` buckets are.  The second pass counts
    the values of these buckets only.
    """
    if not 0 < support < 1:
        raise ValueError("support lies between 0 and 1")
    columns = [quoted(c) for c in cols]
    bucket = F.pmod(F.xxhash64(*columns), F.lit(math.ceil(BUCKETS_PER_ANSWER / support)))
    counts = df.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    least = support * sum(r.n for r in counts)
    heavy = df.sparkSession.createDataFrame([(r.b,) for r in counts if r.n > least], "__bucket BIGINT")
    rows = df.join(F.broadcast(heavy), bucket == F.col("__bucket"), "left_semi")
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(count)).where(F.col(count) > F.lit(least))
