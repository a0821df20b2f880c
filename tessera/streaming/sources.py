"""Streaming sources: arriving files, stored Kafka records, topics and sockets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.kafka import kafka_stream
from tessera.sources.tables import KAFKA_RECORDS, TABLE_SCHEMAS, table_path

__all__ = ["exact_pattern", "file_stream", "kafka_stream", "records_stream", "socket_stream", "table_stream"]

_GLOB_CHARS = set("*?[]{}\\")


def exact_pattern(path: str) -> str:
    """A glob pattern that matches exactly ``path``, whether file or folder.

    The file stream source treats a plain path as the base folder of the
    files it lists and fails when that path is a single file.  Wrapping the
    last character in a one-character class turns the path into a pattern
    that names the same single entry, which the source accepts either way.
    """
    trimmed = path.rstrip("/")
    if not trimmed or any(ch in _GLOB_CHARS for ch in trimmed):
        return trimmed or path
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def file_stream(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str,
                max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Rows of the files that land in ``path`` (a folder or a pattern).

    Each file is read once; the query's checkpoint records which files were
    taken, so a restart skips them.  A declared schema is required, because
    a stream cannot infer one from files that have not arrived yet.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(str(key), str(value))
    return reader.load(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One of the project's Parquet tables read as a stream of its files."""
    return file_stream(spark, exact_pattern(table_path(tables_dir, name)), "parquet", TABLE_SCHEMAS[name],
                       max_files_per_trigger)


def records_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay Kafka records stored as files (``key``, ``value``, ``topic``,
    ``partition``, ``offset``, ``timestamp``, ``timestampType``).

    The result has the Kafka source's schema, so everything written for a
    live topic (:func:`kafka_stream`) also runs on an archived one.
    """
    return file_stream(spark, exact_pattern(path), fmt, KAFKA_RECORDS, max_files_per_trigger)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket in column ``value`` (no replay after a failure)."""
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
