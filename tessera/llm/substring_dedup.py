"""Remove passages that repeat anywhere in a corpus, by exact counts of word windows.

A window is a run of ``window`` words of one text.  Its minimiser is the smallest
hash among its short word runs, so equal windows have equal minimisers, and
neighbouring windows mostly share one.  Each run of windows with a common
minimiser travels as one packed string to the minimiser's bucket, which costs
about three times the text instead of ``window`` times.  In its bucket, windows
are sorted by hash and neighbours compared word by word.

Skew is kept out in two ways.  Windows that repeat within one batch of texts
travel once, with a mark, so a passage with very many copies reaches its bucket
at most once per batch.  And word runs that a sample shows to be common rank
last as minimisers, so windows that merely touch a common passage spread over
other buckets.  The sample steers the placement only, never the result.  A
bucket that is still too large for memory is read piece by piece, and its windows
are dealt anew, each by its own 128-bit hash.

Results belong to a text, not to a row: equal texts share them.  Null texts have
no words.  Texts shorter than a window stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import TEXT, map_texts, read_documents, text_chunks
from tessera.operators.layout import freeze
from tessera.operators.relational import quoted

SEED_WORDS = 3
BUCKET_BYTES = 12 << 20
# A bucket is compared in memory up to so many times BUCKET_BYTES.
LARGEST_BUCKET = 3
SAMPLE_ROWS = 2000
COMMON_SHARE = 0.01
HASHED_AT_ONCE = 1 << 17
# A run of windows: its text's key, its first window, how many there are, and whether they are new in their
# batch (0), the first of several in their batch (1) or later ones (2, which travel without their words).
RUN = np.dtype([("key", "V12"), ("start", "<i4"), ("n", "<i4"), ("kind", "u1")])
# A repeated word range has no hash.  A single window with a hash is repeated if another has the same hash, or if one of them is known to be.
PASSAGES = "key binary, start int, end int, hash binary, known boolean"
_LATE = np.uint64(1 << 63)


def _odd_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


# A word's hash is a polynomial over its bytes modulo 2^64, so all words of a text come from one running sum.
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSES = _odd_powers(_BASE, 2 * HASHED_AT_ONCE), _odd_powers(pow(_BASE, -1, 1 << 64), 2 * HASHED_AT_ONCE)
_BYTES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word of ``data``."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        # Words that start within one stretch; a longer word is hashed on its own.
        j = int(np.searchsorted(starts, starts[i] + HASHED_AT_ONCE))
        low, long = starts[i], np.flatnonzero(ends[i:j] - starts[i:j] > HASHED_AT_ONCE)
        high = min(ends[j - 1], low + 2 * HASHED_AT_ONCE)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTES[raw[low:high]] * _POWERS[:high - low], out=sums[1:])
        hashes[i:j] = (sums[np.minimum(ends[i:j], high) - low] - sums[starts[i:j] - low]) * _INVERSES[starts[i:j] - low]
        for k in long + i:
            hashes[k] = xxhash.xxh64_intdigest(data[starts[k]:ends[k]])
        i = j
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return starts, ends, hashes ^ hashes >> np.uint64(32)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes, from the hashes of runs half as long."""
    if len(words) < n:
        return np.zeros(0, np.uint64)

    def joined(step: int) -> np.ndarray:
        out = runs[:len(runs) - step] * np.uint64(0x9E3779B97F4A7C15)
        out += runs[step:]
        out ^= out >> np.uint64(29)
        return out

    runs, width = words, 1
    while 2 * width <= n:
        runs, width = joined(width), 2 * width
    return joined(n - width) if n > width else runs


def smallest_of(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` consecutive values."""
    width = 1
    while 2 * width <= n:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - (n - width)], values[n - width:]) if n > width else values


def repeats(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window start: whether an equal window came before it, and whether there is any other.

    Windows are sorted by hash; neighbours with equal hashes are compared word by word.
    """
    hashes = run_hashes(words, window)[starts]
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = np.flatnonzero(ranked[1:] == ranked[:-1])
    a, b = starts[order[same]], starts[order[same + 1]]
    equal = np.ones(len(same), bool)
    for i in range(window):
        equal &= words[a + i] == words[b + i]
    later, any_other = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    later[order[same[equal] + 1]] = True
    any_other[order[same[equal]]] = any_other[order[same[equal] + 1]] = True
    return later, any_other


def _edges(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal values in all columns start, and the end."""
    n = len(columns[0])
    changed = np.zeros(max(0, n - 1), bool)
    for c in columns:
        changed |= c[1:] != c[:-1]
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [n]]) if n else np.zeros(1, np.int64)


def pack_runs(texts: Sequence[bytes | None], keys: Sequence[bytes], window: int, buckets: int,
              common: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """``(bucket, runs, packed words)`` for all windows of a batch of texts."""
    data = b" ".join(t or b"" for t in texts)
    word_starts, word_ends, codes = word_hashes(data)
    if len(codes) < window:
        return
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    text_of = np.searchsorted(np.cumsum(sizes), word_starts, side="right")
    first = np.searchsorted(text_of, np.arange(len(texts)))
    starts = np.flatnonzero(text_of[window - 1:] == text_of[:len(codes) - window + 1])
    seeds = run_hashes(codes, SEED_WORDS)
    seeds = np.where(np.isin(seeds, common), seeds | _LATE, seeds & ~_LATE) if len(common) else seeds & ~_LATE
    minimiser = smallest_of(seeds, window - SEED_WORDS + 1)[starts]
    later, any_other = repeats(codes, starts, window)
    kind = np.where(later, 2, any_other)
    edges = _edges(starts - np.arange(len(starts)), text_of[starts], minimiser, kind)
    begin, count = edges[:-1], np.diff(edges)
    if not len(begin):
        return
    runs = np.zeros(len(begin), RUN)
    at = starts[begin]
    runs["key"] = np.array(keys, "V12")[text_of[at]]
    runs["start"], runs["n"], runs["kind"] = at - first[text_of[at]], count, kind[begin]
    bucket = ((minimiser[begin] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = _edges(bucket[order])
    low, high = word_starts[at].tolist(), word_ends[at + count + window - 2].tolist()
    sent = (kind[begin] < 2).tolist()
    squeeze = zstandard.ZstdCompressor(level=1)
    for i, j in zip(cuts[:-1], cuts[1:]):
        part = order[i:j]
        strings = [data[low[k]:high[k]] for k in part.tolist() if sent[k]]
        yield int(bucket[part[0]]), runs[part].tobytes(), squeeze.compress(b" ".join(strings))


def _windows(sent: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of runs that travel with their words: its run, its place in the run, and its first word among all words."""
    lengths = sent["n"].astype(np.int64) + window - 1
    offset = np.cumsum(lengths) - lengths
    run_of = np.repeat(np.arange(len(sent)), sent["n"])
    inside = np.arange(len(run_of)) - np.repeat(np.cumsum(sent["n"]) - sent["n"], sent["n"])
    return run_of, inside, offset[run_of] + inside


def repeated_runs(runs: np.ndarray, codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text key, first word and end of each run of repeated windows in one bucket."""
    known, sent = runs[runs["kind"] > 0], runs[runs["kind"] < 2]
    run_of, inside, at = _windows(sent, window)
    if len(sent):
        _, again = repeats(codes, at, window)
        if (sent["kind"] == 1).any():  # a marked window makes its only other occurrence here a repeat as well
            again |= sent["kind"][run_of] == 1
        run_of, inside = run_of[again], inside[again]
    edges = _edges(run_of, inside - np.arange(len(inside)))
    begin, count = edges[:-1], np.diff(edges)
    first = sent["start"][run_of[begin]] + inside[begin]
    return (np.concatenate([sent["key"][run_of[begin]], known["key"]]), np.concatenate([first, known["start"]]),
            np.concatenate([first + count, known["start"] + known["n"]]) + window - 1)


def _passages(keys: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray | None = None, known: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of ``PASSAGES``."""
    n = len(keys)
    return pa.RecordBatch.from_arrays([
        pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(start, pa.int32()), pa.array(end, pa.int32()),
        pa.nulls(n, pa.binary()) if hashes is None else pa.array([h.tobytes() for h in hashes], pa.binary()),
        pa.nulls(n, pa.bool_()) if known is None else pa.array(known, pa.bool_())], ["key", "start", "end", "hash", "known"])


def bucket_passages(batches: Iterator[pa.RecordBatch], window: int, most: int) -> Iterator[pa.RecordBatch]:
    """``PASSAGES`` of one bucket: its repeated word ranges, or all its windows with their hashes if it has over ``most`` bytes.

    At most about ``most`` bytes are held at a time.
    """
    unpack = zstandard.ZstdDecompressor()
    held, size, fits = [], 0, True

    def hashed() -> Iterator[pa.RecordBatch]:
        runs, codes = map(np.concatenate, zip(*held))
        known, sent = runs[runs["kind"] > 0], runs[runs["kind"] < 2]
        run_of, inside, at = _windows(sent, window)
        both = np.stack([run_hashes(codes, window), run_hashes(codes * np.uint64(0xD6E8FEB86659FD93), window)], 1)[at] if len(at) else []
        start = sent["start"][run_of] + inside
        yield _passages(known["key"], known["start"], known["start"] + known["n"] + window - 1)
        yield _passages(sent["key"][run_of], start, start + window, both, sent["kind"][run_of] == 1)

    for batch in batches:
        for r, w in zip(batch.column("runs"), batch.column("words")):
            held.append((np.frombuffer(r.as_buffer(), RUN), word_hashes(unpack.decompress(w.as_buffer()))[2]))
            size += sum(x.nbytes for x in held[-1])
            if size > most:
                yield from hashed()
                held, size, fits = [], 0, False
    if held:
        yield from [_passages(*repeated_runs(*map(np.concatenate, zip(*held)), window))] if fits else hashed()


def common_seeds(docs: DataFrame, text: str, rows: int) -> np.ndarray:
    """Hashes of the word runs that more than ``COMMON_SHARE`` of about ``SAMPLE_ROWS`` texts hold, drawn from all ``rows``.

    Rows are drawn one by one, so a text with very many copies does not crowd out the others.
    """
    sample = docs.sample(min(1.0, SAMPLE_ROWS / max(1, rows)), seed=11)

    def seeds(texts):
        return [[np.unique(run_hashes(word_hashes(t or b"")[2], SEED_WORDS)).view(np.int64) for t in texts]]

    found = map_texts(sample, seeds, [T.StructField("seeds", T.ArrayType(T.LongType()))], text)
    counts = found.select(F.explode("seeds").alias("seed")).groupBy("seed").count()
    common = counts.where(F.col("count") > COMMON_SHARE * SAMPLE_ROWS).select("seed").collect()
    return np.array([r.seed for r in common], np.int64).view(np.uint64)


def repeated_passages(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """``key`` of each text that holds repeated windows, with ``passages``: its word ranges ``start`` to ``end`` they cover.

    ``docs`` has a 12-byte ``key`` for each text, as :func:`text_key` makes it.
    """
    total, rows = docs.agg(F.sum(F.octet_length(quoted(text))), F.count(F.lit(1))).first()
    buckets, common = max(1, 3 * (total or 0) // BUCKET_BYTES), common_seeds(docs, text, rows)
    most = LARGEST_BUCKET * BUCKET_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            rows = pack_runs(chunk.column(TEXT).to_pylist(), chunk.column("key").to_pylist(), window, buckets, common)
            for row in rows:
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["bucket", "runs", "words"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return bucket_passages(batches, window, most)

    packed = (docs.select("key", quoted(text).cast("binary").alias(TEXT))
              .mapInArrow(pack, "bucket long, runs binary, words binary"))
    found = freeze(packed.groupBy("bucket").applyInArrow(count, PASSAGES))
    # A hash comes at most once from each batch of texts, so its list stays short.
    same = found.where("hash IS NOT NULL").groupBy("hash").agg(F.collect_list(F.struct("key", "start", "end")).alias("places"), F.max("known").alias("known"))
    again = same.where((F.size("places") > 1) | F.col("known")).select(F.inline("places"))
    found = found.where("hash IS NULL").select("key", "start", "end").unionAll(again)
    return found.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("passages"))


def text_key(text: str) -> Column:
    """The first 96 bits of the text's SHA-1."""
    return F.substring(F.unhex(F.sha1(F.coalesce(quoted(text), F.lit("")).cast("binary"))), 1, 12)


def cut_words(data: bytes | None, passages: Sequence[dict] | None) -> tuple[int, int, bytes]:
    """How many words a text has, how many lie in ``passages``, and the text without those."""
    words = (data or b"").split()
    if not passages:
        return len(words), 0, data or b""
    kept, end = [], 0
    for p in sorted(passages, key=lambda p: p["start"]):
        kept += words[end:p["start"]]
        end = max(end, p["end"])
    kept += words[end:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def remove_repeated_passages(docs: DataFrame, window: int = 35, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` of every row with ``n_words``, ``n_removed`` and ``kept_text``.

    Removes every word in a window whose words also stand anywhere else, the
    first occurrence included.  ``kept_text`` is the text itself if nothing is
    removed (empty for null), else its other words joined by single spaces.
    """
    made = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]
    carry = [c for c in carry if c not in {f.name for f in made}]
    keyed = docs.select(*(quoted(c).alias(f"c{i}") for i, c in enumerate(carry)), quoted(text).alias(TEXT), text_key(text).alias("key"))
    passages = freeze(repeated_passages(keyed.select("key", TEXT), window, TEXT))
    joined = keyed.join(passages, "key", "left").select(*(f"c{i}" for i in range(len(carry))), F.col(TEXT).cast("binary").alias(TEXT), "passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            rows = list(zip(*map(cut_words, chunk.column(TEXT).to_pylist(), chunk.column("passages").to_pylist())))
            columns = [pa.array(c, k) for c, k in zip(rows, (pa.int64(), pa.int64(), pa.binary()))]
            columns[2] = columns[2].cast(pa.string())
            yield pa.RecordBatch.from_arrays([*(chunk.column(f"c{i}") for i in range(len(carry))), *columns], schema.names)

    schema = T.StructType([T.StructField(c, docs.schema[c].dataType) for c in carry] + made)
    return joined.mapInArrow(cut, schema)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document before and after repeated passages of 35 words or more go, and a digest of the rest."""
    cut = remove_repeated_passages(read_documents(spark, tables_dir))
    words = F.trim(F.regexp_replace("kept_text", r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
