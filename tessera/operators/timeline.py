"""What came before: running totals and as-of joins along each key's timeline.

A window over one key would put a hot key's whole timeline into one task.  Here
rows are laid out by key and time in range partitions, so a long timeline spans
several.  Each partition works on its own stretch; one row for each key and
partition then carries the result of the earlier stretches across the borders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.layout import freeze
from tessera.operators.relational import quoted

_PART, _SIDE, _ROW = "__tessera_part", "__tessera_side", "__tessera_row"


def _stretches(df: DataFrame, *order: str) -> DataFrame:
    """Rows in range partitions by ``order``, written once, with their partition's number."""
    return freeze(df.repartitionByRange(*map(quoted, order)).withColumn(_PART, F.spark_partition_id()))


def totals_before(df: DataFrame, key: str, at: str, totals: Mapping[str, Column]) -> DataFrame:
    """For each ``key`` and time ``at``: each total over the key's rows with a strictly earlier time.

    ``totals`` maps names to additive aggregates (counts, sums).  Rows of the
    same time don't count for each other.  Totals are null before the first time.
    """
    moments = df.groupBy(quoted(key).alias(key), quoted(at).alias(at)).agg(*[c.alias(n) for n, c in totals.items()])
    placed = _stretches(moments, key, at)
    own = Window.partitionBy(_PART, key).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    stretch = placed.groupBy(_PART, key).agg(*[F.sum(n).alias(n) for n in totals])
    carried = stretch.select(_PART, key, *[F.sum(n).over(parts).alias(f"__{n}") for n in totals])
    inside = placed.select(_PART, key, at, *[F.sum(n).over(own).alias(n) for n in totals])
    both = lambda n: F.coalesce(F.col(n) + F.col(f"__{n}"), F.col(n), F.col(f"__{n}")).alias(n)
    return inside.join(carried, [_PART, key]).select(key, at, *map(both, totals))


def with_totals_before(df: DataFrame, key: str, at: str, totals: Mapping[str, Column]) -> DataFrame:
    """Every row with each total over the rows of its key with a strictly smaller ``at``, a whole number.

    ``totals`` are as in :func:`totals_before`; counts may be zero or null where nothing came before.
    Rows are moved, not joined: only a partition's first key can have rows in
    earlier ones, so what is carried over is at most one row for each partition.
    """
    placed = _stretches(df, key, at)
    own = Window.partitionBy(_PART, quoted(key)).orderBy(quoted(at)).rangeBetween(Window.unboundedPreceding, -1)
    stretch = placed.groupBy(_PART, quoted(key).alias("__key")).agg(*[c.alias(n) for n, c in totals.items()])
    parts = Window.partitionBy("__key").orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = stretch.select(F.col(_PART).alias("__part"), "__key", F.count(F.lit(1)).over(parts).alias("__earlier"),
                             *[F.sum(n).over(parts).alias(f"__{n}") for n in totals]).where(F.col("__earlier") > 0)
    inside = placed.select("*", *[c.over(own).alias(n) for n, c in totals.items()])
    joined = inside.join(F.broadcast(carried), (F.col(_PART) == F.col("__part")) & quoted(key).eqNullSafe(F.col("__key")), "left")
    both = lambda n: F.coalesce(F.col(n) + F.col(f"__{n}"), F.col(n), F.col(f"__{n}")).alias(n)
    return joined.select(*map(quoted, df.columns), *map(both, totals))


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_at: str, right_at: str, ties: Sequence[str] = (),
               name: str = "latest") -> DataFrame:
    """Every row of ``left`` with the newest row of ``right`` that has its key and is not later.

    The match comes as a struct ``name``, null if there is none.  ``ties`` are
    columns of ``right`` that order its rows of one time.  Rows with a null key
    or time match nothing.
    """
    asked = left.select(quoted(key).alias("k"), quoted(left_at).alias("t"), F.struct(*map(quoted, left.columns)).alias(_ROW))
    usable = F.col("k").isNotNull() & F.col("t").isNotNull()
    known = right.select(quoted(key).alias("k"), quoted(right_at).alias("t"), F.struct(*map(quoted, [right_at, *ties])).alias("__order"),
                         F.struct(*map(quoted, right.columns)).alias("__found")).where(usable)
    placed = _stretches(known.withColumn(_SIDE, F.lit(0)).unionByName(asked.where(usable).withColumn(_SIDE, F.lit(1)), True), "k", "t", _SIDE)
    newest = Window.partitionBy(_PART, "k").orderBy("t", _SIDE, "__order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = Window.partitionBy("k").orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    last = placed.where(F.col(_SIDE) == 0).groupBy(_PART, "k").agg(F.max_by("__found", "__order").alias("own"))
    # Every partition of a key needs the last match before it, also one without matches of its own.
    stretch = placed.select(_PART, "k").distinct().join(last, [_PART, "k"], "left")
    carried = stretch.select(_PART, "k", F.last("own", ignorenulls=True).over(parts).alias("__carried"))
    inside = placed.withColumn("__inside", F.last("__found", ignorenulls=True).over(newest)).where(F.col(_SIDE) == 1)
    matched = inside.join(carried, [_PART, "k"]).select(_ROW, F.coalesce("__inside", "__carried").alias(name))
    unmatched = asked.where(~usable).select(_ROW, F.lit(None).cast(matched.schema[name].dataType).alias(name))
    return matched.unionByName(unmatched).select(f"{_ROW}.*", name)
