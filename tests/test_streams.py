"""Streaming jobs: stream results equal batch results, and restarts neither
lose nor repeat rows.

Input files are landed in waves in a fresh folder, and each wave is taken by
a query run with an ``availableNow`` trigger on the same checkpoint, which is
how a stopped and restarted query sees new files.
"""

import csv
import io
import os
import time
from collections import Counter
from unittest.mock import Mock

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from tessera.plans import retail, streams, text
from tessera.plans.tracks import MESSAGE_SCHEMA, decode_messages, page_tracks
from tessera.sources.tables import AUDIO_FEATURES, KAFKA_RECORDS, RECEIPTS, TABLE_SCHEMAS, TEXT_LINES, read_table
from tessera.streaming import once, operators, sinks
from tessera.streaming.sources import exact_pattern, file_stream, records_stream, table_stream


def land_waves(src_path, folder, waves, files_per_wave=2):
    """Split a Parquet table into ``waves`` lists of files written into ``folder``."""
    table = pq.read_table(src_path)
    n = table.num_rows
    pieces = waves * files_per_wave
    bounds = [n * i // pieces for i in range(pieces + 1)]
    os.makedirs(folder, exist_ok=True)
    out = []
    for w in range(waves):
        names = []
        for f in range(files_per_wave):
            i = w * files_per_wave + f
            name = os.path.join(folder, f"part-{i:03d}.parquet")
            names.append((name, table.slice(bounds[i], bounds[i + 1] - bounds[i])))
        out.append(names)
    return out


def write_wave(wave):
    for name, piece in wave:
        pq.write_table(piece, name)


def test_exact_pattern_reads_one_file(spark, sf0001):
    path = os.path.join(sf0001, "receipts.parquet")
    assert exact_pattern(path).endswith(".parque[t]")
    assert exact_pattern(path + "/") == exact_pattern(path)
    ck = spark.sparkContext.getCheckpointDir()
    q = sinks.stream_to_memory(table_stream(spark, sf0001, "receipts"), "receipts_once",
                               checkpoint=f"{ck}/exact-pattern-test")
    sinks.run_until_done(q)
    assert spark.table("receipts_once").count() == read_table(spark, sf0001, "receipts").count()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_receipts_append_job_equals_input(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(streams.receipts_append_job(spark, tables), duck(tables), streams.RECEIPTS_APPEND_SQL)


def test_receipts_append_restarts_without_duplicates(spark, odd, tmp_path):
    waves = land_waves(os.path.join(odd, "receipts.parquet"), str(tmp_path / "landing"), waves=3)
    table = sinks.create_table_at(spark, "receipts_restart_test", RECEIPTS, str(tmp_path / "table"))
    checkpoint = str(tmp_path / "checkpoint")
    for i, wave in enumerate(waves):
        write_wave(wave)
        stream = file_stream(spark, str(tmp_path / "landing"), "parquet", RECEIPTS, max_files_per_trigger=1)
        sinks.run_until_done(streams.append_receipt_files(stream, table, checkpoint, "available_now"))
        if i == 1:
            # A restart with no new files adds nothing.
            stream = file_stream(spark, str(tmp_path / "landing"), "parquet", RECEIPTS)
            sinks.run_until_done(streams.append_receipt_files(stream, table, checkpoint, "available_now"))
    got = Counter(tuple(r) for r in spark.table(table).collect())
    want = Counter(tuple(r) for r in read_table(spark, odd, "receipts").collect())
    assert got == want
    spark.sql(f"DROP TABLE {table}")


def test_word_count_batches_sum_to_word_count(spark, sf0001, tmp_path):
    waves = land_waves(os.path.join(sf0001, "text_lines.parquet"), str(tmp_path / "lines"), waves=2)
    out, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    for wave in waves:
        write_wave(wave)
        lines = file_stream(spark, str(tmp_path / "lines"), "parquet", TEXT_LINES, max_files_per_trigger=1)
        sinks.run_until_done(operators.stream_word_count(lines, out, checkpoint, "available_now"))
    counts = operators.read_batch_counts(spark, out)
    assert counts.select("batch_id").distinct().count() == 4
    assert counts.groupBy("batch_id", "word").count().where("count > 1").count() == 0
    totals = {r.word: r.total for r in counts.groupBy("word").agg(F.sum("count").alias("total")).collect()}
    expected = {r.word: r["count"] for r in text.word_count_job(spark, sf0001).collect()}
    assert totals == expected


def test_replayed_batch_replaces_its_rows(spark, tmp_path):
    out = str(tmp_path / "counts")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count bigint")
    sinks.write_batch(first, 7, out)
    sinks.write_batch(first, 8, out)
    sinks.write_batch(first.where("word = 'a'"), 7, out)
    rows = sorted(tuple(r) for r in operators.read_batch_counts(spark, out).collect())
    assert rows == [(7, "a", 1), (8, "a", 1), (8, "b", 2)]


def test_word_count_batches_job_totals(spark, odd):
    counts = streams.word_count_batches_job(spark, odd)
    totals = Counter()
    for r in counts.collect():
        totals[r.word] += r["count"]
    assert totals == Counter({r.word: r["count"] for r in text.word_count_job(spark, odd).collect()})


def test_running_count_continues_after_restart(spark, sf0001, tmp_path):
    waves = land_waves(os.path.join(sf0001, "track_messages.parquet"), str(tmp_path / "topic"), waves=2)
    out, checkpoint = str(tmp_path / "count"), str(tmp_path / "checkpoint")
    seen = []
    for wave in waves:
        write_wave(wave)
        records = records_stream(spark, str(tmp_path / "topic"), max_files_per_trigger=1)
        sinks.run_until_done(operators.stream_running_count(records, out, checkpoint, "available_now"))
        seen.append(operators.read_running_count(spark, out).first()["count"])
    total = read_table(spark, sf0001, "track_messages").count()
    assert seen[0] == sum(piece.num_rows for _, piece in waves[0])
    assert seen[1] == total


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_running_count_job_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(streams.track_running_count_job(spark, tables), duck(tables), streams.RUNNING_COUNT_SQL)


def _python_decode(value):
    """Brute-force decoding of one payload with the csv module, or None when bad."""
    if value is None:
        return None
    line = bytes(value).decode("utf-8")
    if line == "":
        return None
    fields = next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True), [])
    if len(fields) != len(MESSAGE_SCHEMA.fields):
        return None
    out = []
    for f, raw in zip(MESSAGE_SCHEMA.fields, fields):
        if raw == "":
            out.append(None)
            continue
        kind = f.dataType.typeName()
        try:
            out.append(int(raw) if kind == "integer" else float(raw) if kind == "double" else raw)
        except ValueError:
            return None
        if kind == "integer" and not -2**31 <= out[-1] < 2**31:
            return None
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_track_ingest_splits_every_record_once(spark, request, folder):
    tables = request.getfixturevalue(folder)
    good, bad = streams.track_ingest_tables(spark, tables)
    records = read_table(spark, tables, "track_messages")
    keys = [(r.partition, r.offset) for r in good.select("partition", "offset").collect()] + \
           [(r.partition, r.offset) for r in bad.select("partition", "offset").collect()]
    assert len(keys) == len(set(keys)) == records.count()
    decoded = {(r.partition, r.offset): tuple(r)[:21] for r in good.collect()}
    for r in records.collect():
        want = _python_decode(r.value)
        key = (r.partition, r.offset)
        if want is None:
            assert key not in decoded, key
        else:
            got = decoded[key]
            assert got[:1] == want[:1] and all(
                (a is None and b is None) or (a == pytest.approx(b) if isinstance(b, float) else a == b)
                for a, b in zip(got, want)), (got, want)


def test_track_ingest_restart_is_exactly_once(spark, sf0001, tmp_path):
    waves = land_waves(os.path.join(sf0001, "track_messages.parquet"), str(tmp_path / "topic"), waves=3)
    paths = str(tmp_path / "good"), str(tmp_path / "bad")
    for wave in waves:
        write_wave(wave)
        records = records_stream(spark, str(tmp_path / "topic"), max_files_per_trigger=1)
        sinks.run_until_done(streams.ingest_track_stream(records, *paths, str(tmp_path / "checkpoint"), "available_now"))
    good = streams.read_ingested(spark, paths[0], streams.GOOD_TRACKS_SCHEMA)
    bad = streams.read_ingested(spark, paths[1], streams.QUARANTINE_SCHEMA)
    n_good, n_bad = good.count(), bad.count()
    assert n_good + n_bad == read_table(spark, sf0001, "track_messages").count()
    both = good.select("partition", "offset").union(bad.select("partition", "offset"))
    assert both.distinct().count() == n_good + n_bad


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_latest_tracks_in_any_order_of_arrival(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    newest = {}
    for r in streams.track_ingest_job(spark, tables).where("id IS NOT NULL").collect():
        if r.id not in newest or (r.timestamp, r.partition, r.offset) > (newest[r.id].timestamp, newest[r.id].partition, newest[r.id].offset):
            newest[r.id] = r
    want = {i: r.asDict() for i, r in newest.items()}
    once = streams.latest_tracks_job(spark, tables)
    assert {r.id: r.asDict() for r in once.collect()} == want and once.count() == len(want)
    waves = land_waves(os.path.join(tables, "track_messages.parquet"), str(tmp_path / "topic"), waves=3)
    for wave in reversed(waves):
        write_wave(wave)
        records = records_stream(spark, str(tmp_path / "topic"))
        sinks.run_until_done(streams.keep_latest_tracks(records, str(tmp_path / "out"), str(tmp_path / "ck"), "available_now"))
    got = streams.read_latest_tracks(spark, str(tmp_path / "out")).collect()
    assert {r.id: r.asDict() for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_province_daily_matches_sql_also_after_restarts(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    assert_same_rows(streams.province_daily_job(spark, tables), duck(tables), retail.PROVINCE_DAILY_SQL)
    for wave in land_waves(os.path.join(tables, "receipts.parquet"), str(tmp_path / "in"), waves=2):
        write_wave(wave)
        stream = file_stream(spark, str(tmp_path / "in"), "parquet", RECEIPTS)
        sinks.run_until_done(streams.keep_province_daily(stream, str(tmp_path / "out"), str(tmp_path / "ck"), "available_now"))
    got = operators.read_current_rows(spark, str(tmp_path / "out"), streams.PROVINCE_DAILY_SCHEMA)
    assert_same_rows(got, duck(tables), retail.PROVINCE_DAILY_SQL)


def test_run_when_ready_fires_once(spark, sf0001, tmp_path):
    waves = land_waves(os.path.join(sf0001, "track_messages.parquet"), str(tmp_path / "topic"), waves=2)
    half = sum(piece.num_rows for _, piece in waves[0])
    store, result, checkpoint = str(tmp_path / "store"), str(tmp_path / "result"), str(tmp_path / "ck")
    runs = spark.sparkContext.accumulator(0)

    def job(rows):
        runs.add(1)
        return rows.agg(F.count(F.lit(1)).alias("rows"))

    write_wave(waves[0])
    records = records_stream(spark, str(tmp_path / "topic"))
    sinks.run_until_done(operators.run_when_ready(records, store, result, half + 1, job, checkpoint,
                                                  "available_now"))
    assert not sinks.path_exists(spark, result)
    write_wave(waves[1])
    for _ in range(2):
        records = records_stream(spark, str(tmp_path / "topic"))
        sinks.run_until_done(operators.run_when_ready(records, store, result, half + 1, job, checkpoint,
                                                      "available_now"))
    assert runs.value == 1
    assert spark.read.parquet(result).first()["rows"] == read_table(spark, sf0001, "track_messages").count()


def test_recommend_when_ready_job_laws(spark, sf0001):
    recs = streams.recommend_when_ready_job(spark, sf0001, n=5)
    rows = recs.collect()
    if not rows:
        pytest.skip("fewer than 50 good tracks streamed")
    assert len({r.seed_id for r in rows}) == 1
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    assert len(rows) <= 5 and len({r.id for r in rows}) == len(rows)
    assert all(r.id != r.seed_id for r in rows)
    ordered = sorted(rows, key=lambda r: r.rank)
    assert all(a.distance <= b.distance for a, b in zip(ordered, ordered[1:]))


def test_stream_sql_equals_batch_sql(spark, odd):
    checkpoint = f"{spark.sparkContext.getCheckpointDir()}/stream-sql-test"
    query = ("SELECT storeProvince, COUNT(*) AS receipts, COUNT(payType) AS typed "
             "FROM {view} WHERE receivable < 10000 GROUP BY storeProvince")
    stream = table_stream(spark, odd, "receipts")
    counts = operators.stream_sql(stream, "receipts_arriving", query.format(view="receipts_arriving"))
    q = sinks.stream_to_memory(counts, "receipts_sql_counts", mode="complete", checkpoint=checkpoint)
    sinks.run_until_done(q)
    read_table(spark, odd, "receipts").createOrReplaceTempView("receipts_at_rest")
    want = spark.sql(query.format(view="receipts_at_rest"))
    got = spark.table("receipts_sql_counts")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def in_parts(spark, table, path, order, parts):
    """Write a table as several files, to be read one after another in the given order."""
    rows = table.withColumn("part", F.pmod(F.xxhash64(*table.columns), F.lit(parts))).persist()
    for i in order:
        rows.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.05)
    rows.unpersist()


def test_newest_rows_are_written_in_proportion_to_the_batch(spark, tmp_path):
    """Small batches after a large one leave the large layer alone; repeating a batch changes nothing."""
    schema = "k long, v long, at long"
    large = spark.range(5000).selectExpr("id AS k", "0L AS v", "0L AS at").coalesce(1)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    large.write.parquet(source)
    batches = [large.collect()]

    def run():
        stream = file_stream(spark, source, "parquet", schema, 1)
        sinks.run_until_done(operators.stream_newest_rows(stream, out, str(tmp_path / "ck"), ["k"], ["at", "v"], "available_now"))

    run()
    for i in range(1, 7):
        rows = [(int(k), i, i if k % 2 else -i) for k in range(i, 400, i)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        batches.append(rows)
        run()
    best = {}
    for k, v, at in (tuple(r) for b in batches for r in b):
        best[k] = max(best.get(k, (-100, 0)), (at, v))
    kind = spark.createDataFrame([], schema).schema
    read = lambda: {r.k: (r["at"], r.v) for r in operators.read_newest_rows(spark, out, kind, ["k"], ["at", "v"]).collect()}
    assert read() == best
    layers = operators._layers(spark, out)
    assert layers[0]["layer"] == 0 and layers[0]["rows"] == 5000 and len(layers) < 5


def good_records(con, spark, tables):
    good, _ = decode_messages(read_table(spark, tables, "track_messages"))
    con.register("good_records", good.select("id", "partition", "offset", "timestamp").toPandas().assign(
        timestamp=lambda t: t["timestamp"].dt.tz_localize("UTC")))
    return con


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_republished_tracks(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    con = good_records(duck(tables), spark, tables)
    assert_same_rows(streams.republished_job(spark, tables), con, streams.REPUBLISHED_SQL)
    # In small batches, pages and records taking turns, with restarts between.
    for name in ("saved_track_pages", "track_messages"):
        in_parts(spark, read_table(spark, tables, name), str(tmp_path / name), (2, 0, 1), 3)
    for _ in range(2):
        pages, records = (file_stream(spark, str(tmp_path / n), "parquet", TABLE_SCHEMAS[n], 1) for n in ("saved_track_pages", "track_messages"))
        sinks.run_until_done(streams.find_republished(pages, records, str(tmp_path / "out"), str(tmp_path / "ck"), trigger="available_now"))
    assert_same_rows(streams.read_ingested(spark, str(tmp_path / "out"), streams.REPUBLISHED_SCHEMA), con, streams.REPUBLISHED_SQL)


def test_each_account_is_served_once(spark, sf001, tmp_path):
    pages, features, catalog = (read_table(spark, sf001, n) for n in ("saved_track_pages", "audio_features", "track_catalog"))
    known = features.dropna(subset=AUDIO_FEATURES).select("id").distinct()
    usable = page_tracks(pages).where("popularity IS NOT NULL").join(known, "id").select("account_id", "id").distinct()
    ready = {r.account_id for r in usable.groupBy("account_id").count().where("count >= 30").collect()}
    in_parts(spark, pages, str(tmp_path / "pages"), range(3), 3)
    results = []
    for i in range(2):
        stream = file_stream(spark, str(tmp_path / "pages"), "parquet", TABLE_SCHEMAS["saved_track_pages"], 1)
        sinks.run_until_done(streams.recommend_accounts_once(stream, features, catalog, str(tmp_path / "out"), str(tmp_path / "ck"), 5, 30, "available_now"))
        results.append(sorted(streams.read_ingested(spark, str(tmp_path / "out"), streams.ACCOUNT_RECOMMENDATIONS).collect()))
        pages.where("account_id % 2 = 0").coalesce(1).write.mode("append").parquet(str(tmp_path / "pages"))  # fetched again
    assert results[0] == results[1] and ready
    rows = {}
    for r in results[0]:
        rows.setdefault(r.account_id, []).append(r)
    assert rows.keys() <= ready and len(rows) > len(ready) / 2
    saved = {tuple(r) for r in usable.collect()}
    for account, found in rows.items():
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1)) and len({r.seed_id for r in found}) == 1
        assert (account, found[0].seed_id) in saved and found[0].seed_id not in {r.id for r in found}
        assert [r.distance for r in found] == sorted(r.distance for r in found)


class HeldState:
    """Both kinds of keyed state, held in memory."""

    def __init__(self):
        self.rows, self.value = {}, None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def keys(self):
        return iter(list(self.rows))

    def containsKey(self, key):
        return key in self.rows

    def getValue(self, key):
        return self.rows[key]

    def updateValue(self, key, value):
        self.rows[key] = value

    def clear(self):
        self.rows = {}


def gathered(batches, enough):
    """Rows that come out for one key over ``batches`` of (item, value), the items held afterwards and the calls to the state."""
    gather = once._Gather("k", "item", "value", enough, ("string", "int"))
    items = HeldState()
    gather.items, gather.progress = Mock(wraps=items), Mock(wraps=HeldState())
    out = [gather.handleInputRows((7,), iter([pd.DataFrame(part, columns=["item", "value"]) for part in batch]), None) for batch in batches]
    found = [tuple(r) for frames in out for f in frames for r in f.itertuples(index=False)]
    return found, items.rows, len(gather.items.method_calls + gather.progress.method_calls)


def test_a_key_ready_in_one_batch_costs_few_calls_to_its_state():
    rows = [(f"t{i % 60}", i) for i in range(1000)]
    found, held, calls = gathered([[rows[:500], rows[500:]]], 50)
    assert found == [(7, "t0", 0)] and not held and calls <= 3


def test_a_key_gathers_distinct_items_over_batches():
    first, again, more = [("b", 1), ("a", 2), ("b", 3)], [("a", 4), ("b", 5)], [("a", 6), ("c", 7), ("", 8)]
    for batches, want in (([[first], [again]], []), ([[first], [again], [more]], [(7, "b", 1)]), ([[first, again, more], [more]], [(7, "b", 1)]),
                          ([[first], [again], [more], [[("x", 1), ("y", 2), ("z", 3), ("w", 4)]]], [(7, "b", 1)])):
        found, held, _ = gathered(batches, 4)
        assert found == want and held == ({} if want else {("b",): (1,), ("a",): (2,)})
