"""Feature preparation: LIBSVM parsing and assembling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def libsvm_entries(line: Column | str) -> Column:
    """``label index:value …`` text as an array of ``(slot, value)`` structs, slots from 0."""
    c = F.col(line) if isinstance(line, str) else line
    tokens = F.split(F.trim(c), r"\s+")
    rest = F.filter(F.slice(tokens, F.lit(2), F.size(tokens)), lambda t: t != F.lit(""))

    def entry(t):
        parts = F.split(t, ":")
        return F.struct(
            (F.element_at(parts, 1).cast("int") - F.lit(1)).alias("slot"),
            F.element_at(parts, 2).cast("double").alias("value"),
        )

    return F.transform(rest, entry)


def libsvm_label(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.element_at(F.split(F.trim(c), r"\s+"), 1).cast("double")


def dense_from_entries(entries: Column, num_features: int) -> Column:
    """A dense ``ARRAY<DOUBLE>`` of ``num_features`` slots; absent slots are 0."""
    slots = F.transform(entries, lambda e: e.getField("slot"))
    values = F.transform(entries, lambda e: e.getField("value"))

    def at(i):
        pos = F.array_position(slots, i.cast("int"))
        return F.when(pos > 0, F.element_at(values, pos.cast("int"))).otherwise(F.lit(0.0))

    return F.transform(F.sequence(F.lit(0), F.lit(num_features - 1)), at)


def assemble_features(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Numeric columns as one vector; rows with a null or NaN among them are skipped."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="skip").transform(df)
