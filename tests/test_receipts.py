import math

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from tessera.operators.ordering import kth_smallest, sequential_id
from tessera.plans import receipts


@pytest.mark.parametrize("job,sql", [
    (receipts.partition_by_store_job, receipts.PARTITION_BY_STORE_SQL),
    (receipts.kth_smallest_job, receipts.KTH_SMALLEST_SQL),
    (receipts.partition_profile_job, receipts.PARTITION_PROFILE_SQL),
])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_sequential_id_matches_sql_up_to_identical_rows(spark, sf001):
    got = receipts.sequential_id_job(spark, sf001)
    rows = got.collect()
    assert sorted(r.row_id for r in rows) == list(range(len(rows)))
    want = duck(sf001).execute(receipts.SEQUENTIAL_ID_SQL).fetchall()
    # Identical repeated receipts may swap numbers; compare numbers with the sort keys only.
    got_keys = sorted((r.row_id, r.dateTS, r.orderID) for r in rows)
    want_keys = sorted((w[0], w[5], w[1]) for w in want)
    assert got_keys == want_keys


def test_sequential_id_under_skew(spark):
    # A third of rows share one key; numbering must still be gap-free and ordered.
    df = spark.range(3000).select((F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id"))).alias("k"),
                                  F.col("id").alias("v")).repartition(6)
    out = sequential_id(df, ["k"], "n").orderBy("n").collect()
    assert [r.n for r in out] == list(range(3000))
    keys = [r.k for r in out]
    assert keys == sorted(keys)


@pytest.mark.parametrize("k", [1, 3, 700, 2999])
def test_kth_smallest_brute_force(spark, k):
    values = [((i * 7919) % 1000) / 10.0 for i in range(3000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = kth_smallest(df, "x", k, small_k=500).collect()
    want = sorted(v for v in values if v is not None)[k - 1]
    assert [r.value for r in got] == [want]


@pytest.mark.parametrize("k", [10, 1000, 1500, 2500, 2990])
def test_kth_smallest_with_a_hot_value(spark, k):
    # A third of the values are one repeated number in the middle of the range.
    values = [50.0 if i % 3 == 0 else float(i % 997) for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    got = kth_smallest(df, "x", k, small_k=100).collect()
    assert [r.value for r in got] == [sorted(values)[k - 1]]


def test_partition_profile_finds_a_hot_store(spark):
    # One store holds a third of the rows, and some store ids are negative.
    rows = [(17 if i % 3 == 0 else (i % 50) - 20,) for i in range(900)]
    df = spark.createDataFrame(rows, "storeID long")
    got = {r.partition: (r.rows, r.min_store, r.max_store) for r in receipts.store_partition_profile(df, 4).collect()}
    want = {}
    for (s,) in rows:
        b = s % 4
        n, lo, hi = want.get(b, (0, s, s))
        want[b] = (n + 1, min(lo, s), max(hi, s))
    assert got == want
    assert got[17 % 4][0] > 300


def test_kth_smallest_beyond_count_gives_no_row(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "x double")
    assert kth_smallest(df, "x", 2).count() == 0


def test_samplers_are_repeatable_and_within_bounds(spark, sf001):
    n = receipts._receipts(spark, sf001).count()
    a = receipts.sample_fraction_job(spark, sf001)
    got = a.count()
    assert abs(got - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert a.exceptAll(receipts.sample_fraction_job(spark, sf001)).count() == 0
    b = receipts.sample_with_replacement_job(spark, sf001).count()
    assert abs(b - 1.5 * n) <= 4 * math.sqrt(1.5 * n)
    c = receipts.sample_n_job(spark, sf001)
    assert c.count() == 1000
    assert c.exceptAll(receipts.sample_n_job(spark, sf001)).count() == 0
    assert c.exceptAll(receipts._receipts(spark, sf001)).count() == 0


def test_buckets_keep_stores_together(spark, sf001):
    out = receipts.partition_by_store_job(spark, sf001)
    per_store = out.groupBy("storeID").agg(F.count_distinct("bucket").alias("b"))
    assert per_store.where(F.col("b") > 1).count() == 0
    assert out.count() == receipts._receipts(spark, sf001).count()


@pytest.mark.parametrize("n", [1, 500, 30_000])
def test_draw_n_is_exact_uniform_and_repeatable(spark, n):
    from tessera.operators.sampling import draw_n

    rows = spark.range(1000)
    got = [r.id for r in draw_n(rows, n, 3, ["id"]).collect()]
    assert len(got) == n and sorted(got) == sorted(r.id for r in draw_n(rows.repartition(7), n, 3, ["id"]).collect())
    for share in (0.1, 0.5):
        assert abs(sum(i < 1000 * share for i in got) - n * share) <= 4 * math.sqrt(n * share * (1 - share))
    # With 500 draws of 1000 rows about 393 different ones are expected.
    assert n != 500 or 350 < len(set(got)) < 435
    assert draw_n(rows.limit(0), n, 3, ["id"]).count() == 0


def test_drawn_receipts_do_not_depend_on_file_splits(spark, sf001):
    want = receipts.draw_n_job(spark, sf001)
    assert want.columns == receipts._receipts(spark, sf001).columns and want.count() == 1000
    want = sorted(map(str, want.collect()))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert sorted(map(str, receipts.draw_n_job(spark, sf001).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_drawn_receipts_do_not_depend_on_files(spark, sf001, tmp_path):
    table = receipts._receipts(spark, sf001)
    table.repartition(5, F.xxhash64("orderID", "receivable")).write.parquet(str(tmp_path / "five"))
    draws = [receipts.draw_receipts(t, 800) for t in (table, spark.read.parquet(str(tmp_path / "five")))]
    assert sorted(map(str, draws[0].collect())) == sorted(map(str, draws[1].collect()))


@pytest.mark.parametrize("at_once", [100_000, 3])
def test_number_copies(spark, at_once):
    from tessera.operators.sampling import number_copies

    rows = [(1, None)] * 10 + [(2, "a")] * 3 + [(3, "b")]
    got = number_copies(spark.createDataFrame(rows, "x int, y string"), "i", at_once).collect()
    assert sorted((r.x, r.i) for r in got) == [(1, i) for i in range(10)] + [(2, i) for i in range(3)] + [(3, 0)]
