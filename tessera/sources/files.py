"""File readers for row-oriented text formats.

Each reader declares its schema where the format allows, because inferring
one costs a full extra pass over the input at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import split_text


def read_text(spark: SparkSession, path: str, name: str = "value") -> DataFrame:
    """One row per line; the column can be renamed."""
    return spark.read.text(path).toDF(name)


def read_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = False,
             schema: T.StructType | str | None = None) -> DataFrame:
    """CSV with declared types, or all-string positional columns (``_c0``…) without a schema."""
    reader = spark.read.option("sep", sep).option("header", header).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header and inferred types (an extra pass; prefer :func:`read_csv`)."""
    return (spark.read.option("sep", sep).option("header", True).option("inferSchema", True)
            .option("escape", '"').csv(path))


def read_multichar(spark: SparkSession, path: str, sep: str, schema: T.StructType | str) -> DataFrame:
    """Files whose fields are split by a multi-character separator such as ``::``."""
    return spark.read.option("sep", sep).option("header", False).schema(schema).csv(path)


def read_split_lines(spark: SparkSession, path: str, sep: str, schema: T.StructType) -> DataFrame:
    """Split each text line on a literal separator and cast the fields.

    A field that does not fit its type becomes null instead of failing.
    """
    parts = split_text(F.col("value"), sep)
    lines = spark.read.text(path)
    cols = [
        F.try_element_at(parts, F.lit(i + 1)).try_cast(f.dataType).alias(f.name)
        if not isinstance(f.dataType, T.StringType) else F.try_element_at(parts, F.lit(i + 1)).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return lines.select(*cols)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines; single-quoted strings are accepted and a missing field is null."""
    reader = spark.read.option("allowSingleQuotes", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LIBSVM text (1-based indices in the file) as ``label`` and a sparse ``features`` vector."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def from_records(spark: SparkSession, data, schema: T.StructType | str | None = None) -> DataFrame:
    """A small literal table (a lookup or a list of seeds) as a DataFrame."""
    return spark.createDataFrame(data, schema)


def range_table(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """Integers ``start`` (inclusive) to ``end`` (exclusive) in column ``id``."""
    return spark.range(start, end, 1, partitions)


def apply_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give positional columns names and types; duplicate names are rejected.

    Values that do not fit their type become null.
    """
    names = [f.name for f in schema.fields]
    if len(set(names)) != len(names):
        raise ValueError("schema names must be unique")
    if len(names) != len(df.columns):
        raise ValueError("schema must name every column")
    renamed = df.toDF(*names)
    return renamed.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])
