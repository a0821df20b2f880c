"""Projection, filtering, cleaning, joins and set operations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numeric import ratio_half_up_units


def quoted(name: str) -> Column:
    """A column reference that treats dots in the name literally."""
    return F.col(f"`{name}`")


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Pick columns; names with dots (``emp.var.rate``) are taken literally."""
    return df.select(*[quoted(c) if isinstance(c, str) else c for c in cols])


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace computed columns."""
    return df.withColumns(exprs)


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename by a name mapping, or give every column a new name by position."""
    if isinstance(mapping, Mapping):
        return df.withColumnsRenamed(dict(mapping))
    names = list(mapping)
    if len(set(names)) != len(names):
        raise ValueError("column names must be unique")
    return df.toDF(*names)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows matching a Column or SQL predicate; text is never trimmed."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def drop_missing(df: DataFrame, subset: Sequence[str], sentinels: Iterable[str] = ("null",)) -> DataFrame:
    """Drop rows with a real null or a sentinel text (exact match) in ``subset``."""
    cond = F.lit(True)
    sentinel_list = list(sentinels)
    for c in subset:
        cond = cond & quoted(c).isNotNull()
        if sentinel_list:
            cond = cond & ~quoted(c).cast("string").isin(sentinel_list)
    return df.where(cond)


def fill_rounded_mean(df: DataFrame, col: str) -> DataFrame:
    """Replace nulls in ``col`` with the column mean rounded half up to a whole number.

    The mean is a scalar subquery computed once by a partial aggregate; no
    data moves to the driver and no join is needed.
    """
    fill = df.agg(
        ratio_half_up_units(F.sum(quoted(col).cast("decimal(38,6)")), F.count(quoted(col)), 0).alias("fill")
    ).scalar()
    target_type = df.schema[col].dataType
    return df.withColumn(col, F.coalesce(quoted(col), fill.cast(target_type)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove identical rows (nulls compare equal)."""
    return df.distinct()


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in ``order_by``; the order makes the choice deterministic."""
    w = Window.partitionBy(*[quoted(k) for k in keys]).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def flat_map(df: DataFrame, array_expr: Column, name: str) -> DataFrame:
    """Zero or more output rows per input row, one per array element."""
    return df.withColumn(name, F.explode(array_expr))


def count_up_to(n: Column | str) -> Column:
    """``[0, 1, …, n-1]``; empty for ``n <= 0`` (``sequence`` alone would count down)."""
    c = F.col(n) if isinstance(n, str) else n
    return F.when(c > 0, F.sequence(F.lit(0).cast("long"), (c - 1).cast("long"))).otherwise(
        F.array().cast("array<bigint>"))


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Promote the fields of a struct column to top-level columns."""
    others = [quoted(c) for c in df.columns if c != col]
    return df.select(*others, f"{col}.*")


def join_using(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on columns that share a name; the key appears once."""
    return left.join(right, list(keys), how)


def join_on(left: DataFrame, right: DataFrame, condition: Column, how: str = "inner") -> DataFrame:
    """Join on an explicit condition, keeping both sides' columns."""
    return left.join(right, condition, how)


def lookup_first(df: DataFrame, lookup: DataFrame, key: str, order_by: Sequence[Column],
                 small: bool = False) -> DataFrame:
    """Attach the first matching lookup row per key; rows without a match keep
    null lookup columns.  Pass ``small=True`` only when the lookup has a known
    size bound; otherwise Spark picks the join strategy from runtime sizes."""
    first = dedupe_by_key(lookup, [key], order_by)
    return df.join(F.broadcast(first) if small else first, key, "left")


def semi_join(df: DataFrame, members: DataFrame | Sequence, key: str) -> DataFrame:
    """Keep rows whose key is among ``members`` (a list literal or a table)."""
    if isinstance(members, DataFrame):
        return df.join(members.select(key).distinct(), key, "left_semi")
    return df.where(quoted(key).isin(list(dict.fromkeys(members))))


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate by position, keeping duplicates."""
    return a.union(b)


def union_by_name(a: DataFrame, b: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Concatenate by column name; Spark widens types such as INT to BIGINT."""
    return a.unionByName(b, allowMissingColumns=allow_missing)


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both."""
    return a.intersect(b)


def subtract_seen(a: DataFrame, b: DataFrame, most_bits: int = 1 << 27) -> DataFrame:
    """The answer of :func:`subtract_rows`, for a table ``a`` of which ``b`` holds only a part.

    Hashes of ``b``'s rows set bits in a bitmap of at most ``most_bits`` (16 MiB),
    merged from all tasks and broadcast.  A row of ``a`` whose bit is unset
    occurs nowhere in ``b``, so only the others go through the join.
    """
    bits = min(most_bits, 1 << max(15, (16 * b.count()).bit_length()))

    def place(df: DataFrame) -> Column:
        # Zeros of either sign are equal, so they must hash alike.
        values = [F.when(quoted(f.name) == 0, F.lit(0).cast(f.dataType)).otherwise(quoted(f.name))
                  if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else quoted(f.name) for f in df.schema.fields]
        return F.pmod(F.xxhash64(*values), F.lit(bits)) + 1

    marked = b.select(place(b).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("__page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("__bits"))
    at = F.bitmap_bit_position(F.col("__place"))
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    perhaps = F.coalesce(F.expr("shiftright(__byte, __bit) & 1") == 1, F.lit(False))
    tested = a.withColumn("__place", place(a)).join(F.broadcast(marked), F.bitmap_bucket_number("__place") == F.col("__page"), "left")
    tested = tested.withColumns({"__byte": byte, "__bit": F.pmod(at, F.lit(8)).cast("int")})
    pick = lambda condition: tested.where(condition).select(*map(quoted, a.columns))
    return pick(~perhaps).union(subtract_rows(pick(perhaps), b))


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` that do not occur in ``b``, keeping ``a``'s duplicates.

    A null-safe anti join on every column: nulls match nulls.
    """
    right = b.distinct().toDF(*[f"__r{i}" for i in range(len(b.columns))])
    cond = None
    for i, c in enumerate(a.columns):
        term = quoted(c).eqNullSafe(F.col(f"__r{i}"))
        cond = term if cond is None else cond & term
    return a.join(right, cond, "left_anti")
