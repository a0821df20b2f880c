"""Random sampling and splitting.

Every sampler is reproducible: the same input, parameters and seed give the
same rows.  Given ``by``, columns that tell the rows apart, a draw depends on
their values alone and stays the same however the input is split into tasks;
for a table read from files :func:`scan_position` gives such columns.  Without
``by`` it depends on the partitioning.  :func:`hash_split` depends only on row
content, so it gives the same answer after any shuffle, retry or re-partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.layout import freeze
from tessera.operators.relational import quoted

_UNIT_BITS = 53


def scan_position() -> list[Column]:
    """File name and position in the file of each row of a Parquet table, for a table just read."""
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def sample_fraction(df: DataFrame, fraction: float, seed: int, by: Sequence[Column | str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli)."""
    if by is not None:
        return df.where(unit_hash(seed, by) < F.lit(float(fraction)))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def number_copies(df: DataFrame, name: str = "copy", at_once: int = 100_000) -> DataFrame:
    """Number equal rows from 0 in column ``name``, so that every row differs and a draw by values treats each on its own.

    Equal rows are counted, not sorted, and those of a very common row are
    spread over many tasks.  The result does not depend on how ``df`` is stored.
    """
    counted = df.groupBy(*map(quoted, df.columns)).agg(F.count(F.lit(1)).alias("__n"))
    steps = lambda start, stop: F.explode(F.sequence(start, stop))
    few = counted.where(F.col("__n") <= at_once).select(*map(quoted, df.columns), steps(F.lit(0), F.col("__n") - 1).alias(name))
    parts = counted.where(F.col("__n") > at_once).withColumn("__part", steps(F.lit(0), F.floor((F.col("__n") - 1) / at_once)))
    last = F.least(F.col("__n"), (F.col("__part") + 1) * at_once) - 1
    return few.unionByName(parts.repartition(F.col("__part")).select(*map(quoted, df.columns), steps(F.col("__part") * at_once, last).alias(name)))


def _poisson_steps(rate: float) -> list[float]:
    """Probabilities of at most 0, 1, 2, ... events, until more are as good as impossible."""
    steps, total, k = [], 0.0, 0
    while k <= rate or total < 1 - 1e-15:
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if steps and k > rate and total == steps[-1]:
            break
        steps.append(total)
        k += 1
    return steps


def sample_with_replacement(df: DataFrame, rate: float, seed: int,
                            by: Sequence[Column | str] | None = None) -> DataFrame:
    """Each row appears a Poisson(``rate``) number of times; ``rate`` may exceed 1."""
    if by is not None:
        if rate <= 0:
            return df.limit(0)
        drawn = unit_hash(seed, by)
        times = F.size(F.filter(F.array(*map(F.lit, _poisson_steps(rate))), lambda step: step <= drawn))
        return df.withColumn("__tessera_copy", F.explode(F.array_repeat(F.lit(0), times))).drop("__tessera_copy")
    return df.sample(withReplacement=True, fraction=rate, seed=seed)


def sample_n(df: DataFrame, n: int, seed: int, small_n: int = 100_000,
             by: Sequence[Column | str] | None = None) -> DataFrame:
    """Exactly ``min(n, N)`` rows drawn uniformly without replacement.

    Each row gets an independent uniform key and the ``n`` smallest keys win.
    Up to ``small_n`` this is a per-partition top-n followed by one merge of
    at most ``n`` rows per partition.  A larger ``n`` would make that merge a
    single task holding ``n`` rows per partition, so the ``n``-th smallest key
    is found exactly by :func:`tessera.operators.ordering.kth_smallest` and the
    rows are kept by a filter, in parallel.  The keys are recomputed in each
    pass from the same seed and ``by`` (or the input partitioning), so every
    pass sees the same key for each row.
    """
    from tessera.operators.ordering import kth_smallest

    key = "__tessera_draw"
    keyed = df.withColumn(key, F.rand(seed) if by is None else unit_hash(seed, by))
    if n <= small_n:
        return keyed.orderBy(key).limit(n).drop(key)
    cut = kth_smallest(keyed, key, n).first()
    if cut is None:
        return keyed.drop(key)
    below = keyed.where(F.col(key) < F.lit(cut["value"]))
    # Keys equal to the cut are all but impossible for random doubles; if any
    # occur, just enough of them are taken to make exactly n rows.
    short = n - below.count()
    return below.unionByName(keyed.where(F.col(key) == F.lit(cut["value"])).limit(short)).drop(key)


def draw_n(df: DataFrame, n: int, seed: int, by: Sequence[Column | str]) -> DataFrame:
    """Exactly ``n`` independent uniform draws with replacement; no rows from an empty table.

    Every row first appears a Poisson number of times, a little over ``n`` in
    all, and :func:`sample_n` keeps ``n`` of those copies.  Given their number,
    such copies are independent uniform draws, so no row needs a global number.
    In the rare case of too few copies the next seed is tried.
    """
    rows = df.count()
    if n < 1 or not rows:
        return df.limit(0)
    rate = (n + 6 * math.sqrt(n) + 10) / rows
    # A high rate is the sum of several low ones.
    parts = math.ceil(rate / 8)
    keys = [f"__tessera_by{i}" for i in range(len(by))] + ["__tessera_part", "__tessera_copy"]
    placed = df.select("*", *[(quoted(c) if isinstance(c, str) else c).alias(k) for c, k in zip(by, keys)])
    placed = placed.withColumn("__tessera_part", F.explode(F.sequence(F.lit(1), F.lit(parts))))
    steps = F.array(*map(F.lit, _poisson_steps(rate / parts)))
    while True:
        drawn = unit_hash(seed, keys[:-1])
        times = F.size(F.filter(steps, lambda step: step <= drawn))
        copies = placed.where(times > 0).withColumn("__tessera_copy", F.explode(F.sequence(F.lit(1), times)))
        if copies.count() >= n:
            return sample_n(copies, n, seed + 1, by=keys).drop(*keys)
        seed += 2


def unit_hash(seed: int, cols: Sequence[Column | str]) -> Column:
    """A pseudo-random number in [0, 1) determined by ``seed`` and the row's values."""
    h = F.xxhash64(F.lit(seed), *[quoted(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit((1 << _UNIT_BITS) - 1)).cast("double") / F.lit(float(1 << _UNIT_BITS))


def hash_split(df: DataFrame, weights: Sequence[float], seed: int, labels: Sequence[str],
               cols: Sequence[str] | None = None, name: str = "split") -> DataFrame:
    """Label each row with one part of a random split, by a hash of its values.

    Rows must be distinct in ``cols`` (default: all columns) for the parts to
    be independent draws.  The label is a pure function of the row, so task
    retries and re-partitioning never move a row between parts.
    """
    if len(weights) != len(labels):
        raise ValueError("one label per weight")
    total = float(sum(weights))
    u = unit_hash(seed, cols or df.columns)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(labels[-1])
    for bound, label in reversed(list(zip(bounds, labels[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(label)).otherwise(expr)
    return df.withColumn(name, expr)


def random_split(df: DataFrame, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Disjoint random parts of the rows, equal rows drawn separately; the same rows give the same parts however they are stored."""
    labels = [str(i) for i in range(len(weights))]
    parts = freeze(hash_split(number_copies(df, "__copy"), weights, seed, labels, name="__split"))
    return [parts.where(F.col("__split") == label).select(*map(quoted, df.columns)) for label in labels]
