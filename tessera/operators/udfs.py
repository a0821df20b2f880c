"""User functions: Arrow-batched scalar UDFs and per-partition pandas maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_udf(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType | str):
    """Register ``fn`` for SQL under ``name`` and return it for DataFrame use.

    Values cross to Python in Arrow batches, not one pickled row at a time.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    spark.udf.register(name, udf)
    return udf


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: T.StructType | str) -> DataFrame:
    """Run ``fn`` over each partition's rows as pandas batches."""
    return df.mapInPandas(fn, schema)
