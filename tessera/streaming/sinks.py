"""Streaming sinks with checkpoints, and idempotent micro-batch writers.

``trigger`` arguments accept ``None`` (the default: a micro-batch every five
seconds), ``"available_now"`` (take everything present, then stop), ``"once"``,
an interval such as ``"10 seconds"``, or a dict of ``DataStreamWriter.trigger``
keywords.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_INTERVAL = "5 seconds"


def trigger_options(trigger: str | dict | None) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``."""
    if trigger is None:
        return {"processingTime": DEFAULT_INTERVAL}
    if isinstance(trigger, dict):
        return dict(trigger)
    if trigger == "available_now":
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


def _writer(stream: DataFrame, checkpoint: str | None, trigger: str | dict | None,
            mode: str = "append", query_name: str | None = None) -> DataStreamWriter:
    writer = stream.writeStream.outputMode(mode).trigger(**trigger_options(trigger))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer


def create_table_at(spark: SparkSession, table: str, schema: T.StructType, location: str,
                    fmt: str = "parquet") -> str:
    """Create (if missing) an external table whose files live at ``location``."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING {fmt} LOCATION '{location}'")
    return table


def stream_to_table(stream: DataFrame, table: str, checkpoint: str, trigger: str | dict | None = None,
                    fmt: str = "parquet", query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a catalog table that batch queries can read.

    The file sink commits each micro-batch to a log beside the data, and
    batch reads of the table list files through that log, so readers never
    see a half-written batch and a replayed batch is not added twice.
    """
    return _writer(stream, checkpoint, trigger, "append", query_name).format(fmt).toTable(table)


def stream_to_console(stream: DataFrame, mode: str = "append", trigger: str | dict | None = None,
                      checkpoint: str | None = None, rows: int = 20) -> StreamingQuery:
    """Print every micro-batch untruncated (for watching a stream, not for results)."""
    return (_writer(stream, checkpoint, trigger, mode).format("console")
            .option("truncate", False).option("numRows", rows).start())


def stream_to_memory(stream: DataFrame, name: str, mode: str = "append", checkpoint: str | None = None,
                     trigger: str | dict | None = "available_now") -> StreamingQuery:
    """Keep results in an in-memory table named ``name`` (small results and tests only)."""
    return _writer(stream, checkpoint, trigger, mode, name).format("memory").start()


def write_batch(batch: DataFrame, batch_id: int, path: str, fmt: str = "parquet",
                id_col: str = "batch_id") -> None:
    """Write one micro-batch under ``id_col=<batch_id>``, replacing only that batch.

    Dynamic partition overwrite touches just the batch's own folder, so a
    batch replayed after a failure replaces its earlier rows, and an empty
    batch writes nothing.
    """
    (batch.withColumn(id_col, F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(id_col).format(fmt).save(path))


def foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: str | dict | None = None, mode: str = "append",
                  query_name: str | None = None) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every micro-batch; ``fn`` must be idempotent."""
    return _writer(stream, checkpoint, trigger, mode, query_name).foreachBatch(fn).start()


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a completed write exists at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query started with a finite trigger; raise its failure if any."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    failure = query.exception()
    if failure is not None:
        raise failure
    return query
