import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tessera.llm import importance_resampling
from tessera.llm.importance_resampling import benchmark_like_documents_job, resample, run_checksums

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return words, [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def slow_resample(docs, target, percent, seed, least, longest, buckets):
    count = lambda texts: Counter(zlib.crc32(r) % buckets for t in texts for r in runs(t, longest)[1])
    s, t = count(d[1] for d in docs), count(target)
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    rows = []
    for doc_id, text in docs:
        words, found = runs(text, longest)
        weight = sum(gain(zlib.crc32(r) % buckets) for r in found)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return [(*r, rank.get(r[0])) for r in rows]


# Texts made up for the test.
TEXTS = [f"Some words {i % 7} of the Corpus, café-{i % 5} and {'tail ' * (i % 4)}" for i in range(60)] + [None, "", "...", "A", "é" * 30, "x y " * 40, "x y " * 40]
TARGET = ["words of the café", "x y x y", None, ""]


@pytest.mark.parametrize("longest,block", [(1, 1 << 20), (3, 1 << 20), (3, 20), (1, 5)])
def test_matches_brute_force(spark, monkeypatch, longest, block):
    monkeypatch.setattr(importance_resampling, "BLOCK_BYTES", block)
    docs = list(enumerate(TEXTS))
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, weight int").repartition(4)
    got = resample(table, spark.createDataFrame([(t,) for t in TARGET], "text string"), 30, "s", 5, longest, 50).collect()
    assert sorted(map(tuple, got)) == slow_resample(docs, TARGET, 30, "s", 5, longest, 50)


def test_checksums_of_long_runs():
    text = b"Alpha beta " + b"g" * 70_000 + b"  delta, eps"
    got = {n: crcs.tolist() for n, _, crcs in run_checksums([text], 4)}
    words = WORD.findall(text.lower())
    assert got == {n: [zlib.crc32(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)] for n in range(1, 5)}


def test_documents_like_the_benchmark(spark, odd):
    got = benchmark_like_documents_job(spark, odd).collect()
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    key = lambda r: (r[0] is None, r)
    want = [(r[0], *r[2:5]) for r in slow_resample(docs, target, 10, "2024", 20, 1, 10_000)]
    assert sorted((tuple(r)[:4] for r in got if r.doc_id is not None), key=key) == sorted((r for r in want if r[0] is not None), key=key)
    n = sum(len(runs(t, 1)[0]) >= 20 for _, t in docs)
    assert sorted(r.rank for r in got if r.rank) == list(range(1, n // 10 + 1))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty, 10, "s").count() == 0
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert resample(one, empty, 100, "s").first()["rank"] == 1
