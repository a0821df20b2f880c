import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import substring_dedup
from tessera.llm.substring_dedup import bucket_passages, common_seeds, pack_runs, remove_repeated_passages, run_hashes, smallest_of, word_hashes


def slow_removal(texts, window):
    split = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - window + 1) if counts[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def single_spaced(rows):
    return {r.doc_id: (r.n_words, r.n_removed, b" ".join(r.kept_text.encode().split()).decode()) for r in rows}


def test_smallest_of():
    values = np.random.default_rng(1).integers(0, 1000, 60)
    for n in (1, 2, 3, 7, 33, 60):
        assert smallest_of(values, n).tolist() == [values[i:i + n].min() for i in range(61 - n)]


@pytest.mark.parametrize("at_once", [1 << 17, 8])
def test_word_hashes(monkeypatch, at_once):
    monkeypatch.setattr(substring_dedup, "HASHED_AT_ONCE", at_once)
    data = b"  a b\tab ba a\n" + b"long" * 90_000 + b" \x0b\x0c\r b \x00 \x00\x00 " + " é ß\u00a0x ".encode() + b"ab " * 3000 + b"a" * 20 + b" end"
    starts, ends, hashes = word_hashes(data)
    words = [data[i:j] for i, j in zip(starts, ends)]
    assert words == data.split()
    assert len(set(hashes.tolist())) == len(set(words)) == len(set(zip(words, hashes.tolist())))
    assert all(len(x) == 0 for x in (*word_hashes(b""), *word_hashes(b" \n")))


def corpus():
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    passages = [fresh(n) for n in (9, 10, 11, 14, 30)]
    texts = []
    for i in range(400):
        words = fresh(rng.choice([0, 3, 9, 10, 40, 90]))
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return texts + [texts[3], None, "", "a " * 50, "b " * 10, "b " * 11, " ".join(passages[4]) + " é x", " ".join(fresh(5000))]


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 3000])
def test_matches_brute_force(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", bucket_bytes)
    texts = corpus()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(6)
    got = single_spaced(remove_repeated_passages(docs, 10).collect())
    assert [got[i] for i in range(len(texts))] == slow_removal(texts, 10)


def test_common_passages(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "COMMON_SHARE", 0.0005)
    texts = corpus() * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = single_spaced(remove_repeated_passages(docs, 10).collect())
    assert [got[i] for i in range(len(texts))] == slow_removal(texts, 10)


def test_common_runs_are_found_in_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SAMPLE_ROWS", 100)
    rows = spark.range(0, 8000, 1, 8)
    docs = rows.selectExpr("concat_ws(' ', id, -id, id * 7, if(id < 4000, string(id * 11), 'all rights reserved here')) AS text")
    seeds = run_hashes(word_hashes(b"all rights reserved here")[2], substring_dedup.SEED_WORDS)
    assert set(seeds.tolist()) <= set(common_seeds(docs, "text", 8000).tolist())


def test_large_buckets_are_dealt_anew(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "LARGEST_BUCKET", 0)
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = single_spaced(remove_repeated_passages(docs, 10).collect())
    assert [got[i] for i in range(len(texts))] == slow_removal(texts, 10)


def test_large_buckets_are_not_held_whole():
    taken = []

    def batches():
        for i in range(50):
            taken.append(i)
            text = " ".join(f"{i}-{k}" for k in range(200)).encode()
            rows = list(pack_runs([text], [b"%012d" % i], 10, 1, np.zeros(0, np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "runs", "words"])

    next(bucket_passages(batches(), 10, 10_000))
    assert len(taken) < 10


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
