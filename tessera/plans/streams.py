"""Streaming jobs: per-batch word counts, receipt files appended to a table,
track-topic ingestion with a quarantine, a running record count, and a
recommendation that fires once enough catalog tracks have streamed in.

Every job takes its source stream, its output names and a checkpoint
location from the caller, so the same code runs against a live topic or
folder on a cluster.  The ``*_job`` functions bind them to a folder of the
project's tables: the tables are read as file streams, run with an
``availableNow`` trigger until caught up, and the written output is returned
as a batch DataFrame.  Checkpoints and outputs go below the session's shared
checkpoint folder, one fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.retail import clean_receipts, province_daily
from tessera.plans.tracks import (
    DISTANCE_FEATURES, MESSAGE_SCHEMA, _liked, cluster_catalog, decode_messages, nearest_in_clusters, nearest_same_key,
    page_tracks, parse_messages, pick_seeds, popular, split_decoded,
)
from tessera.operators.layout import persisted
from tessera.operators.relational import dedupe_by_key
from tessera.operators.sampling import unit_hash
from tessera.session import new_work_dir, unique_name
from tessera.sources.tables import AUDIO_FEATURES, RECEIPTS, read_table
from tessera.streaming.once import keyed_state, once_ready
from tessera.streaming.operators import (
    read_batch_counts, read_current_rows, read_newest_rows, read_running_count, run_when_ready, stream_current_rows,
    stream_newest_rows, stream_running_count, stream_word_count,
)
from tessera.streaming.sinks import (
    create_table_at, foreach_batch, path_exists, run_until_done, stream_to_table, write_batch,
)
from tessera.streaming.sources import table_stream

# Columns of a recommendation: the seed, the rank, the recommended track and its distance.
RECOMMENDATION_SCHEMA = T.StructType([
    T.StructField("seed_id", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("distance", T.DoubleType()),
])

ACCOUNT_RECOMMENDATIONS = T.StructType([T.StructField("account_id", T.LongType()), *RECOMMENDATION_SCHEMA.fields])
REPUBLISHED_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
])
# Columns that order the records of a topic, newest last.
RECORD_ORDER = ["timestamp", "partition", "offset"]

# ---------------------------------------------------------------- receipts landing in a folder


def append_receipt_files(stream: DataFrame, table: str, checkpoint: str,
                         trigger: str | dict | None = None) -> StreamingQuery:
    """Append receipt rows, exactly as they arrive, to a catalog table.

    Repeated receipts stay repeated (this is a landing table, not a cleaning
    step); the checkpoint records the files already taken, so a restart skips
    them and adds nothing twice.
    """
    return stream_to_table(stream.select(*RECEIPTS.fieldNames()), table, checkpoint, trigger)


# ---------------------------------------------------------------- track topic


def ingest_track_stream(records: DataFrame, good_path: str, bad_path: str, checkpoint: str,
                        trigger: str | dict | None = None) -> StreamingQuery:
    """Decode track messages into the table at ``good_path`` and quarantine the rest at ``bad_path``.

    ``records`` is a Kafka stream (or stored Kafka records).  One query reads
    the topic and decodes each batch once.  Both tables keep rows by batch, and
    a replayed batch replaces its own, so every record lands in exactly one
    table exactly once.  Read them with :func:`read_ingested`.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        with persisted(parse_messages(batch)) as decoded:
            for rows, path in zip(split_decoded(decoded), (good_path, bad_path)):
                write_batch(rows, batch_id, path)

    return foreach_batch(records, split, checkpoint, trigger)


def read_ingested(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of one table written by :func:`ingest_track_stream`; none before the first."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*schema.names)


def keep_latest_tracks(records: DataFrame, out_path: str, checkpoint: str,
                       trigger: str | dict | None = None) -> StreamingQuery:
    """Keep one row per track id, its newest good record, in a table below ``out_path``; read it with :func:`read_latest_tracks`."""
    good, _ = decode_messages(records)
    return stream_newest_rows(good.where(F.col("id").isNotNull()), out_path, checkpoint, ["id"], RECORD_ORDER, trigger)


def read_latest_tracks(spark: SparkSession, out_path: str) -> DataFrame:
    by_id = T.StructType(sorted(GOOD_TRACKS_SCHEMA.fields, key=lambda f: f.name != "id"))
    return read_newest_rows(spark, out_path, by_id, ["id"], RECORD_ORDER)


def keep_province_daily(receipts: DataFrame, out_path: str, checkpoint: str,
                        trigger: str | dict | None = None) -> StreamingQuery:
    """Keep revenue per province and day current while receipts arrive, however late, in a table below ``out_path``."""
    return stream_current_rows(province_daily(clean_receipts(receipts)), out_path, checkpoint, trigger)


def recommend_for_one_seed(catalog: DataFrame, liked: DataFrame, n: int = 10, k: int = 3,
                           random_seed: int = 1) -> DataFrame:
    """Pick one random liked track with complete features, cluster it with the
    catalog, and return its ``n`` nearest catalog tracks of its own cluster."""
    seeds = pick_seeds(liked, random_seed)
    seed = seeds.orderBy(unit_hash(random_seed, ["account_id", "id"]), "account_id").limit(1)
    base = ["id", "name", "artists", *DISTANCE_FEATURES]
    # A redelivered message repeats its track; identical rows are kept once.
    rows = popular(catalog).select(*base, F.lit(False).alias("is_seed")).distinct().unionByName(
        seed.select(*base, F.lit(True).alias("is_seed")))
    clustered = cluster_catalog(catalog, seed, k, random_seed)
    return nearest_in_clusters(clustered, rows, n)


def recommend_when_ready(records: DataFrame, liked: DataFrame, store_path: str, result_path: str,
                         checkpoint: str, n: int = 10, trigger: str | dict | None = None) -> StreamingQuery:
    """Collect the decoded catalog stream; once ``10 * n`` tracks are stored,
    recommend ``n`` tracks for a random liked track, once.

    A track published again counts with its latest record.
    """
    good, _ = decode_messages(records)
    place = ["timestamp", "offset", "partition"]

    def recommend(stored):
        latest = dedupe_by_key(stored, ["id"], [F.col(c).desc() for c in place])
        return recommend_for_one_seed(latest.drop(*place), liked, n)

    return run_when_ready(good, store_path, result_path, 10 * n, recommend, checkpoint, trigger)


def find_republished(pages: DataFrame, records: DataFrame, out_path: str, checkpoint: str, days: int = 30, late: str = "60 days",
                     trigger: str | dict | None = None) -> StreamingQuery:
    """Match saved tracks with good records of the same track published within ``days`` after the save's page was fetched.

    Both inputs are streams and either side of a match may arrive first.  Rows
    wait in checkpointed state until no match can arrive any more; only rows
    more than ``late`` behind the newest one may be missed.  Matches are kept
    by batch at ``out_path``.
    """
    saves = page_tracks(pages).select("account_id", "id", "fetched_at").withWatermark("fetched_at", late)
    saves = saves.dropDuplicates(["account_id", "id", "fetched_at"])
    good, _ = decode_messages(records)
    published = good.where(F.col("id").isNotNull()).select(
        F.col("id").alias("track"), "partition", "offset", F.col("timestamp").alias("published_at")).withWatermark("published_at", late)
    # Days of 24 hours, whatever the session's time zone.
    last = F.col("fetched_at") + F.expr(f"INTERVAL '{24 * days}' HOUR")
    matches = saves.join(published, (F.col("id") == F.col("track")) & F.col("published_at").between(F.col("fetched_at"), last))
    return foreach_batch(matches.drop("track"), lambda batch, batch_id: write_batch(batch, batch_id, out_path), checkpoint, trigger)


def recommend_accounts_once(pages: DataFrame, features: DataFrame, catalog: DataFrame, out_path: str, checkpoint: str, n: int = 10,
                            min_tracks: int = 50, trigger: str | dict | None = None) -> StreamingQuery:
    """While saved-track pages arrive, recommend ``n`` tracks to each account once it has saved ``min_tracks`` usable ones.

    A track is usable if its popularity and all audio features are known.  One
    of the account's usable tracks is the seed; its nearest popular catalog
    tracks of the same key go to the table at ``out_path``.  Who was served is
    part of the query's state.
    """
    known = features.dropna(subset=AUDIO_FEATURES).select("id", *AUDIO_FEATURES).dropDuplicates(["id"])
    usable = page_tracks(pages).where(F.col("popularity").isNotNull()).join(known.select("id"), "id")
    seeds = once_ready(usable, "account_id", "id", "popularity", min_tracks)

    def recommend(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as ready:
            if ready.isEmpty():
                return
            # Accounts may share a seed track but know it with another popularity, so each asks for itself.
            account = F.concat(F.lit("account "), F.col("account_id").cast("string"))
            asked = ready.join(known, "id").select(account.alias("seed_id"), *DISTANCE_FEATURES)
            found = nearest_same_key(asked, catalog, n + 1).withColumnRenamed("seed_id", "account")
            found = found.join(ready.select(account.alias("account"), "account_id", F.col("id").alias("seed_id")), "account")
            order = Window.partitionBy("account_id").orderBy("rank")
            found = found.where(F.col("id") != F.col("seed_id")).withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
            write_batch(found.select(*ACCOUNT_RECOMMENDATIONS.names), batch_id, out_path)

    with keyed_state(pages.sparkSession):
        return foreach_batch(seeds, recommend, checkpoint, trigger)


# ---------------------------------------------------------------- jobs over a folder of tables


def word_count_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "word_count_batches")
    query = stream_word_count(table_stream(spark, tables_dir, "text_lines"), f"{work}/counts",
                              f"{work}/checkpoint", "available_now")
    run_until_done(query)
    return read_batch_counts(spark, f"{work}/counts")


def receipts_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "receipts_landing")
    table = create_table_at(spark, unique_name("receipts_landing"), RECEIPTS, f"{work}/table")
    run_until_done(append_receipt_files(table_stream(spark, tables_dir, "receipts"), table,
                                        f"{work}/checkpoint", "available_now"))
    return spark.table(table)


PROVINCE_DAILY_SCHEMA = T.StructType([
    T.StructField("storeProvince", T.StringType()),
    T.StructField("sale_day", T.DateType()),
    T.StructField("receipts", T.LongType()),
    T.StructField("money", T.DecimalType(18, 2)),
])

# Tables written by the track ingestion: decoded good records and the quarantine.
GOOD_TRACKS_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])


def track_ingest_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run the track ingestion over the stored topic; returns the good and the quarantined rows."""
    work = new_work_dir(spark, "track_ingest")
    run_until_done(ingest_track_stream(table_stream(spark, tables_dir, "track_messages"), f"{work}/good", f"{work}/bad",
                                       f"{work}/checkpoint", "available_now"))
    return (read_ingested(spark, f"{work}/good", GOOD_TRACKS_SCHEMA),
            read_ingested(spark, f"{work}/bad", QUARANTINE_SCHEMA))


def track_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = track_ingest_tables(spark, tables_dir)
    return good


def latest_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "latest_tracks")
    run_until_done(keep_latest_tracks(table_stream(spark, tables_dir, "track_messages"), f"{work}/tracks",
                                      f"{work}/checkpoint", "available_now"))
    return read_latest_tracks(spark, f"{work}/tracks")


def republished_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "republished")
    run_until_done(find_republished(table_stream(spark, tables_dir, "saved_track_pages"), table_stream(spark, tables_dir, "track_messages"),
                                    f"{work}/matches", f"{work}/checkpoint", trigger="available_now"))
    return read_ingested(spark, f"{work}/matches", REPUBLISHED_SCHEMA)


def recommend_accounts_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "recommend_accounts")
    features, catalog = (read_table(spark, tables_dir, name) for name in ("audio_features", "track_catalog"))
    run_until_done(recommend_accounts_once(table_stream(spark, tables_dir, "saved_track_pages"), features, catalog, f"{work}/found",
                                           f"{work}/checkpoint", trigger="available_now"))
    return read_ingested(spark, f"{work}/found", ACCOUNT_RECOMMENDATIONS)


def province_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "province_daily")
    run_until_done(keep_province_daily(table_stream(spark, tables_dir, "receipts"), f"{work}/revenue",
                                       f"{work}/checkpoint", "available_now"))
    return read_current_rows(spark, f"{work}/revenue", PROVINCE_DAILY_SCHEMA)


def track_running_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "track_running_count")
    run_until_done(stream_running_count(table_stream(spark, tables_dir, "track_messages"), f"{work}/count",
                                        f"{work}/checkpoint", "available_now"))
    return read_running_count(spark, f"{work}/count")


def recommend_when_ready_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    work = new_work_dir(spark, "stream_recommend")
    query = recommend_when_ready(table_stream(spark, tables_dir, "track_messages"), _liked(spark, tables_dir),
                                 f"{work}/store", f"{work}/result", f"{work}/checkpoint", n, "available_now")
    run_until_done(query)
    if not path_exists(spark, f"{work}/result"):
        return spark.createDataFrame([], RECOMMENDATION_SCHEMA)
    return spark.read.schema(RECOMMENDATION_SCHEMA).parquet(f"{work}/result")


# ---------------------------------------------------------------- expected results as DuckDB SQL

RECEIPTS_APPEND_SQL = """
SELECT orderID, storeID, storeProvince, receivable, dateTS, payType, productCount, discountRate FROM receipts"""

RUNNING_COUNT_SQL = "SELECT COUNT(*) AS count FROM track_messages"

REPUBLISHED_SQL = """
WITH pages AS (SELECT account_id, fetched_at, body FROM saved_track_pages WHERE json_valid(body) AND json_type(body, '$.items') = 'ARRAY'),
saves AS (SELECT DISTINCT account_id, fetched_at, json_extract_string(item, '$.track.id') AS id
          FROM (SELECT account_id, fetched_at, unnest(json_extract(body, '$.items[*]')) AS item FROM pages))
SELECT account_id, id, fetched_at, g.partition, g."offset", g.timestamp AS published_at FROM saves JOIN good_records g USING (id)
WHERE g.timestamp BETWEEN fetched_at AND fetched_at + INTERVAL 720 HOUR"""
