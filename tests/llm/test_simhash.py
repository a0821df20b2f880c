import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.simhash import fingerprint_links, near_duplicates, near_duplicates_job, simhash


def slow_components(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)] + [(7, 7), (900, 900)]
    links += [(1000, i) for i in range(1001, 1300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = slow_components({n for a, b in links if a != b for n in (a, b)}, [x for x in links if x[0] != x[1]])
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("hot", [64, 2])
def test_links_match_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr("tessera.llm.simhash.HOT_SEGMENT", hot)
    rng = random.Random(2)
    prints = {0, 1, (1 << 64) - 1, 1 << 63}
    for _ in range(40):
        base = rng.getrandbits(64)
        prints |= {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(5)} | {base ^ rng.getrandbits(32)}
    prints |= {(5 << 32) | rng.getrandbits(12) for _ in range(300)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = [(r.a, r.b) for r in fingerprint_links(df).collect()]
    near = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2]
    assert set(found) <= {p for a, b in near for p in ((a, b), (b, a))}
    assert slow_components(signed, found) == slow_components(signed, near)


def test_odd_rows(spark):
    long = " ".join(f"w{i * i}" for i in range(30000))
    rows = [(5, long, "x"), (3, long.upper(), None), (9, None, None), (8, "", "y"), (8, " \n", None), (4, "One two", None), (None, "one  TWO", None), (11, "é É", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()]
    want = {(i, slow_fingerprint(t)) for i, t, _ in rows}
    assert {(i, f) for i, f, _ in got} == want and len(got) == len(rows)
    lowest = {i: c for i, _, c in got}
    assert (lowest[5], lowest[3], lowest[9], lowest[8], lowest[4], lowest[None]) == (3, 3, 8, 8, 4, 4)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_job_digest(spark, tmp_path):
    spark.createDataFrame([(1, "a b c d")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = near_duplicates_job(spark, str(tmp_path)).first()
    assert row.fingerprint == f"{slow_fingerprint('a b c d'):016x}"
    assert simhash(spark.range(2).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))).distinct().count() == 2


def test_near_copies_never_pass_the_driver(spark, tmp_path):
    spark.range(300).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "prints"))
    links = fingerprint_links(spark.read.parquet(str(tmp_path / "prints")))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
