"""Draw the documents of a corpus that look most like a target collection.

Word runs fall into a fixed number of buckets by the CRC-32 of their text.  A
bucket's gain is the log ratio of how likely the target and the corpus hold it;
a document's weight sums the gains of its runs.  Adding noise of a Gumbel
distribution to every weight and keeping the highest sums draws documents
without replacement, in proportion to their weights.  The noise is a function of
the document's key, so a draw can be repeated.

A document is scanned once: its words, one space apart, give a running checksum
at each word's start and end.  The checksum of any run of words follows from two
of these, because appending bytes to a CRC is linear over GF(2): the first,
moved on by the run's length, cancels out of the second.

Null and empty texts have no words and weigh 0.  Repeated rows count and compete
each on their own; an empty corpus gives an empty table, an empty target equal gains.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import TEXT, map_texts, read_documents, text_chunks
from tessera.operators.layout import freeze
from tessera.operators.ordering import sequential_id
from tessera.operators.relational import quoted

BLOCK_BYTES = 4 << 20
# Small letters, digits and bytes of other letters stay; large letters become small, and all else a space.
_NORMAL = bytes(b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _byte_steps() -> np.ndarray:
    """What the low byte of a CRC-32 register turns into as the register takes one byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_STEP = _byte_steps()


def _moved(crcs: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24]


def _shift_tables(bits: int = 32) -> list[np.ndarray]:
    """For each power of two: images of the four bytes of a checksum under that many appended zero bytes."""
    one = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)])
    tables = [one >> 8 ^ _STEP[one & 255]]
    while len(tables) < bits:
        tables.append(_moved(tables[-1], tables[-1]))
    return tables


_SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each checksum moved on by a number of bytes."""
    crcs = crcs.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero(lengths >> bit & 1)
        crcs[rows] = _moved(crcs[rows], _SHIFTS[bit])
    return crcs


def _after_space(crcs: np.ndarray) -> np.ndarray:
    """Each checksum after one more space."""
    register = ~crcs
    return ~(register >> 8 ^ _STEP[(register ^ 32) & 255])


def _blocks(data: bytes) -> Iterator[bytes]:
    """Parts of a normalised text of about ``BLOCK_BYTES``, cut between words."""
    start = 0
    while len(data) - start > BLOCK_BYTES and (cut := data.find(b" ", start + BLOCK_BYTES)) >= 0:
        yield data[start:cut]
        start = cut
    yield data[start:] if start else data


def run_checksums(texts: Sequence[bytes | None], longest: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words: ``(words, text of each run, CRC-32 of each run)``, in bounded parts."""
    words: list[bytes] = []
    owner, sizes, old = [], [], []  # for each part: its text, its words, and how many of them were seen in the part before

    def runs() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        ends = np.fromiter(accumulate(words, lambda crc, word: zlib.crc32(b" " + word, crc), initial=0), np.uint32, len(words) + 1)
        starts, ends = _after_space(ends[:-1]), ends[1:]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        last_byte = np.cumsum(lengths + 1)
        part = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        new = place >= np.array(old)[part]
        for n in range(1, longest + 1):
            last = np.flatnonzero(new & (place >= n - 1))
            first = last - (n - 1)
            size = last_byte[last] - last_byte[first] + lengths[first]
            yield n, np.array(owner)[part[last]], ends[last] ^ shifted(starts[first], size)

    held = 0
    for i, text in enumerate(texts):
        before: list[bytes] = []
        for block in _blocks((text or b"").translate(_NORMAL)):
            split = before + block.split()
            words += split
            owner.append(i)
            sizes.append(len(split))
            old.append(len(before))
            before = split[len(split) - longest + 1:] if longest > 1 else []
            held += len(block)
            if held >= BLOCK_BYTES:
                yield from runs()
                words, owner, sizes, old, held = [], [], [], [], 0
    if words:
        yield from runs()


def bucket_counts(docs: DataFrame, buckets: int, longest: int = 1, text: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket; every task sends at most one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for chunk in text_chunks(batches):
            for _, _, crcs in run_checksums(chunk.column(TEXT).to_pylist(), longest):
                counts += np.bincount(crcs % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = docs.select(quoted(text).cast("string").cast("binary").alias(TEXT)).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    size, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda a, b: float(b + 1) * float(s + size) / (float(a + 1) * float(t + size))
    return np.array([math.floor(1000 * math.log(ratio(a, b))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: str, seed: str) -> Column:
    """Thousandths of a draw from the standard Gumbel distribution, by the SHA-256 of ``seed:key`` (a null key: empty)."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(quoted(key).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h.cast("double") + 0.5) / F.lit(4294967296.0)))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: str, least_words: int = 20, longest: int = 1, buckets: int = 10_000,
             key: str = "doc_id", text: str = "text", target_text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Every document with ``n_words``, ``n_features``, ``weight``, ``score`` and, if drawn, its ``rank`` from 1.

    Draws ``percent`` of the documents with at least ``least_words`` words, by
    descending score, ties by ``key``.  Other columns are ``key`` and ``carry``;
    those named like one of the results are left out.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest, text), bucket_counts(target, buckets, longest, target_text))

    def weigh(texts: list[bytes | None]) -> list[np.ndarray]:
        n_words, n_features, weight = np.zeros((3, len(texts)), np.int64)
        for n, doc, crcs in run_checksums(texts, longest):
            found = np.bincount(doc, minlength=len(texts))
            n_features += found
            if n == 1:
                n_words += found
            sums = np.concatenate([[0], np.cumsum(gains[crcs % buckets])])
            ends = np.cumsum(found)  # runs come in the order of their texts
            weight += sums[ends] - sums[ends - found]
        return [pa.array(c) for c in (n_words, n_features, weight)]

    made = ["n_words", "n_features", "weight", "score", "rank"]
    columns = [c for c in dict.fromkeys([key, *carry]) if c not in made]
    weighed = map_texts(docs, weigh, [T.StructField(c, T.LongType()) for c in made[:3]], text, columns)
    scored = freeze(weighed.withColumn("score", F.col("weight") + gumbel_noise(key, seed)))
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = sequential_id(scored, [F.desc(eligible), F.desc("score"), quoted(key)], "rank", start=1)
    return ranked.select(*map(quoted, columns), *made[:4], F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def benchmark_like_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, with every document's weight and score."""
    target = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    drawn = resample(read_documents(spark, tables_dir), target, percent=10, seed="2024")
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
