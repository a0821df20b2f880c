"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pluck_first(col: Column | str, field: str) -> Column:
    """``field`` of the first struct in an array; null when the array is empty or null."""
    return F.try_element_at(_col(col), F.lit(1)).getField(field)


def manhattan(a: Column | str, b: Column | str) -> Column:
    """Sum of absolute differences of two equally long numeric arrays."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: F.abs(x - y))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
