"""Grouped and whole-table aggregates.

All of them use Spark's built-in aggregate functions, so partial
aggregation happens before the shuffle and a hot key costs one partial row
per task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.relational import quoted


def global_agg(df: DataFrame, **aggs: Column) -> DataFrame:
    """One row of named whole-table aggregates."""
    return df.agg(*[expr.alias(name) for name, expr in aggs.items()])


def count_by(df: DataFrame, *keys: Column | str, name: str = "count") -> DataFrame:
    """Rows per group; a key may be an expression."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[Column | str], col: str, name: str = "sum") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(quoted(col)).alias(name))


def sum_count_by(df: DataFrame, keys: Sequence[Column | str], col: str) -> DataFrame:
    """Sum and count per key (the combiner pattern), plus their mean."""
    return df.groupBy(*keys).agg(
        F.sum(quoted(col)).alias("sum"), F.count(quoted(col)).alias("count")
    ).withColumn("mean", F.try_divide(F.col("sum"), F.col("count")))


def collect_by(df: DataFrame, keys: Sequence[Column | str], col: str, name: str = "values") -> DataFrame:
    """All values of ``col`` per key in ascending order, repeats kept (``groupByKey``).

    ``collect_list`` is merged from per-task partial lists, so each task ships
    one list per key it saw; the result row of a key holds all of its values,
    which is the size the caller asked for.
    """
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(quoted(col))).alias(name))


def agg_by(df: DataFrame, keys: Sequence[Column | str], **aggs: Column) -> DataFrame:
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])


def having(df: DataFrame, keys: Sequence[Column | str], aggs: Mapping[str, Column],
           predicate: Column | str) -> DataFrame:
    """Aggregate, then keep the groups satisfying ``predicate``."""
    out = agg_by(df, keys, **aggs)
    return out.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def two_level_agg(df: DataFrame, inner_keys: Sequence[str], inner: Mapping[str, Column],
                  outer_keys: Sequence[str], outer: Mapping[str, Column]) -> DataFrame:
    """An aggregate of group aggregates, e.g. the mean over users of each user's mean."""
    first = agg_by(df, inner_keys, **inner)
    return agg_by(first, outer_keys, **outer) if outer_keys else global_agg(first, **outer)


def pivot_agg(df: DataFrame, keys: Sequence[str], on: str, values: Sequence, agg: Column) -> DataFrame:
    """One column per listed value of ``on``; listing the values avoids an extra scan."""
    return df.groupBy(*keys).pivot(on, list(values)).agg(agg)


def distinct_counts(df: DataFrame, cols: Sequence[str], prefix: str = "distinct_") -> DataFrame:
    """Row count and exact distinct non-null counts, in one aggregate."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_distinct(quoted(c)).alias(f"{prefix}{c}") for c in cols],
    )


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Typed count, mean, sample stddev, min and max; one row per column.

    One pass computes every statistic of every column; ``inline`` then turns
    the single wide row into one row per column.
    """
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(quoted(c)).alias("n"),
            F.avg(quoted(c).cast("double")).alias("mean"),
            F.stddev_samp(quoted(c).cast("double")).alias("stddev"),
            F.min(quoted(c)).cast("double").alias("min"),
            F.max(quoted(c)).cast("double").alias("max"),
        )
        for c in cols
    ]
    return df.agg(F.array(*structs).alias("stats")).select(F.inline("stats"))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def frequent_values(df: DataFrame, col: str, support: float) -> DataFrame:
    """Exact: non-null values whose share of all rows is strictly above ``support``.

    The total is a scalar subquery; nulls count in it but are never returned.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(quoted(col).isNotNull()).groupBy(quoted(col).alias(col)).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(col, (F.col("n") / total).alias("share")).where(F.col("share") > F.lit(support))


def frequent_values_approx(df: DataFrame, col: str, support: float) -> DataFrame:
    """One bounded-memory pass (Karp–Schenker–Papadimitriou via ``freqItems``).

    Every value above ``support`` is listed, with possible false positives.
    """
    name = f"{col}_freq"
    found = df.select(col).where(quoted(col).isNotNull()).stat.freqItems([col], support)
    items = F.col(f"{col}_freqItems")
    return found.select(F.array_distinct(F.filter(items, lambda x: x.isNotNull())).alias(name))


def null_counts(df: DataFrame) -> DataFrame:
    """Real nulls per column (empty text is not null), one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(quoted(c).isNull()).alias("nulls"))
        for c in df.columns
    ]
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s"))


def observe_counts(df: DataFrame, name: str = "counts", **conditions: Column) -> tuple[DataFrame, Observation]:
    """Count rows matching conditions while another job runs (no extra pass).

    The counts are available from the returned ``Observation`` after the
    first action on the returned DataFrame.
    """
    obs = Observation(name)
    observed = df.observe(obs, *[F.count_if(c).alias(k) for k, c in conditions.items()])
    return observed, obs
