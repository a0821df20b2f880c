"""Stream operators: SQL over a streaming view, per-batch word counts, a
running count, and a job that fires once enough rows have arrived.

All state that matters after a failure lives in the query checkpoint or in
files written per batch id; nothing is kept in Python variables, because a
restarted query (or a replayed batch) must reach the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.layout import persisted
from tessera.operators.relational import quoted
from tessera.plans.text import word_count
from tessera.streaming.sinks import foreach_batch, path_exists, write_batch

BATCH_COUNTS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def stream_word_count(lines: DataFrame, out_path: str, checkpoint: str, trigger: str | dict | None = None,
                      col: str = "value", sep: str = " ") -> StreamingQuery:
    """Count the words of each micro-batch on its own and write them under the batch id.

    Nothing is carried from one batch to the next.  A batch replayed after a
    restart overwrites its own folder, so counts are never added twice.
    """
    def count_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(word_count(batch, col, sep), batch_id, out_path)

    return foreach_batch(lines, count_batch, checkpoint, trigger, query_name=None)


def read_batch_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The per-batch word counts written by :func:`stream_word_count`."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], "batch_id BIGINT, word STRING, count BIGINT")
    return spark.read.schema(BATCH_COUNTS_SCHEMA).parquet(out_path).select("batch_id", "word", "count")


def stream_sql(stream: DataFrame, view: str, query: str) -> DataFrame:
    """Run Spark SQL over a streaming DataFrame registered as ``view``.

    The result is itself a stream: projections and filters stay stateless,
    and an aggregate keeps its running state in the query checkpoint of the
    sink it is written to.  The view is local to the session; pass a unique
    name (see :func:`tessera.session.unique_name`) when several queries run
    side by side.
    """
    stream.createOrReplaceTempView(view)
    return stream.sparkSession.sql(query)


def running_count(stream: DataFrame) -> DataFrame:
    """Rows seen since the stream started, kept in the query's checkpointed state.

    Each task counts its share of a micro-batch before the single-row merge,
    so only one partial count per task crosses the shuffle.
    """
    return stream.groupBy().agg(F.count(F.lit(1)).alias("count"))


def stream_running_count(stream: DataFrame, out_path: str, checkpoint: str,
                         trigger: str | dict | None = None) -> StreamingQuery:
    """Re-emit the complete running count on every trigger, replacing the last one at ``out_path``."""
    return stream_current_rows(running_count(stream), out_path, checkpoint, trigger)


def read_running_count(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest count published by :func:`stream_running_count`."""
    counts = read_current_rows(spark, out_path, T.StructType([T.StructField("count", T.LongType())]))
    return counts if counts.count() else spark.createDataFrame([(0,)], "count BIGINT")


def stream_current_rows(result: DataFrame, out_path: str, checkpoint: str,
                        trigger: str | dict | None = None) -> StreamingQuery:
    """Keep the present rows of a streaming aggregate in a table below ``out_path``.

    The aggregate's state lives in the checkpoint.  Batches write their full
    result into two folders by turns, so a reader always finds a complete one,
    and a replayed batch overwrites only its own.
    """
    def publish(rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_path.rstrip('/')}/{_TURNS[batch_id % 2]}")

    return foreach_batch(result, publish, checkpoint, trigger, mode="complete")


_TURNS = ("even", "odd")


def read_current_rows(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """The newest rows written by :func:`stream_current_rows`; none before the first batch."""
    newest, found = -1, spark.createDataFrame([], schema)
    for turn in _TURNS:
        path = f"{out_path.rstrip('/')}/{turn}"
        if path_exists(spark, path):
            rows = spark.read.parquet(path)
            batch = rows.agg(F.max("batch_id")).first()[0]
            if batch is not None and batch > newest:
                newest, found = batch, rows.drop("batch_id")
    return found


def stream_newest_rows(stream: DataFrame, out_path: str, checkpoint: str, keys: Sequence[str], order: Sequence[str],
                       trigger: str | dict | None = None) -> StreamingQuery:
    """Keep the newest row of every key, by ``order``, in a table below ``out_path``.

    The table is a stack of layers.  A batch adds a layer of its own newest
    rows, merged with the layers on top of the stack that are at most twice
    as large, so it writes in proportion to its rows and not to the table's.
    A manifest for each batch names the layers that make up the table, so readers
    always find a complete one, and a replayed batch starts from the manifest before it.
    """
    root = out_path.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        layers = [r for r in _layers(spark, root, batch_id) if r["rows"]]
        with persisted(newest_rows(batch, keys, order)) as fresh:
            n, merged = fresh.count(), fresh
            if not n:
                return
            while layers and layers[-1]["rows"] <= 2 * n:
                top = layers.pop()
                n, merged = n + top["rows"], merged.unionByName(spark.read.parquet(f"{root}/layers/{top['layer']}"))
            newest_rows(merged, keys, order).write.mode("overwrite").parquet(f"{root}/layers/{batch_id}")
        rows = spark.read.parquet(f"{root}/layers/{batch_id}").count()
        stack = [(r["layer"], r["rows"]) for r in layers] + [(int(batch_id), rows)]
        write_batch(spark.createDataFrame(stack, "layer BIGINT, rows BIGINT").coalesce(1), batch_id, f"{root}/manifests")

    return foreach_batch(stream, merge, checkpoint, trigger)


def newest_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row for each combination of ``keys``: the last by ``order``, all values from that row."""
    newest = rows.groupBy(*map(quoted, keys)).agg(F.max_by(F.struct(*map(quoted, rows.columns)), F.struct(*map(quoted, order))).alias("r"))
    return newest.select("r.*")


def _layers(spark: SparkSession, root: str, before: int | None = None) -> list:
    """The layers of the last manifest, oldest first; of the last one ``before`` a batch if given."""
    if not path_exists(spark, f"{root}/manifests"):
        return []
    manifests = spark.read.parquet(f"{root}/manifests")
    if before is not None:
        manifests = manifests.where(F.col("batch_id") < before)
    last = manifests.agg(F.max("batch_id")).first()[0]
    return [] if last is None else manifests.where(F.col("batch_id") == last).orderBy("layer").collect()


def read_newest_rows(spark: SparkSession, out_path: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The table written by :func:`stream_newest_rows`; no rows before the first batch."""
    root = out_path.rstrip("/")
    layers = _layers(spark, root)
    if not layers:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*[f"{root}/layers/{r['layer']}" for r in layers])
    return (newest_rows(rows, keys, order) if len(layers) > 1 else rows).select(*schema.names)


def run_when_ready(stream: DataFrame, store_path: str, result_path: str, min_rows: int,
                   job: Callable[[DataFrame], DataFrame], checkpoint: str,
                   trigger: str | dict | None = None) -> StreamingQuery:
    """Store arriving rows; once at least ``min_rows`` are stored, run ``job`` on them once.

    Each batch is stored under its batch id together with its row count, so
    the stored total is the sum of one small row per batch rather than a scan
    of everything stored.  The job's result is written to ``result_path`` and
    then a marker beside it; the marker, not a Python flag, records that the
    job has run, so a restart or a replayed batch never runs it twice.
    """
    marker = f"{result_path.rstrip('/')}_done"
    rows_path = f"{store_path.rstrip('/')}/rows"
    counts_path = f"{store_path.rstrip('/')}/counts"

    def store_and_maybe_run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = batch.persist()
        try:
            n = kept.count()
            if n:
                write_batch(kept, batch_id, rows_path)
            write_batch(spark.createDataFrame([(int(n),)], "rows BIGINT"), batch_id, counts_path)
        finally:
            kept.unpersist()
        if path_exists(spark, marker):
            return
        stored = spark.read.parquet(counts_path).agg(F.sum("rows")).first()[0] or 0
        if stored < min_rows:
            return
        stored_schema = T.StructType(batch.schema.fields + [T.StructField("batch_id", T.LongType())])
        rows = spark.read.schema(stored_schema).parquet(rows_path).drop("batch_id")
        job(rows).write.mode("overwrite").parquet(result_path)
        spark.createDataFrame([(int(batch_id), int(stored))], "batch_id BIGINT, stored_rows BIGINT") \
            .write.mode("overwrite").parquet(marker)

    return foreach_batch(stream, store_and_maybe_run, checkpoint, trigger)
