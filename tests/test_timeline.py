"""Running totals, as-of joins, stored summaries and frequent values against brute force."""

import random

import pytest
from helpers import assert_same_rows, duck

from tessera.operators.frequent import frequent_values
from tessera.operators.timeline import as_of_join, totals_before, with_totals_before
from tessera.plans import ratings, retail, text
from tessera.sources.tables import read_table
from pyspark.sql import functions as F


def test_as_of_join_across_partitions(spark):
    """A hot key's timeline spans several partitions; some stretches hold no match of their own."""
    rng = random.Random(4)
    key = lambda: rng.choice(["hot", "hot", "hot", "b", "c", None])
    asked = [(i, key(), rng.choice([None, *range(2000)])) for i in range(3000)]
    known = [(key(), rng.choice([None, *range(900, 1000), *range(1900, 2000)]), i) for i in range(150)]
    left, right = spark.createDataFrame(asked, "i int, key string, at int"), spark.createDataFrame(known, "key string, seen int, n int")
    got = {r.i: r.latest and tuple(r.latest) for r in as_of_join(left, right, "key", "at", "seen", ["n"]).collect()}
    fits = lambda k, t: [r for r in known if None not in (k, t, r[1]) and r[0] == k and r[1] <= t]
    assert got == {i: max(fits(k, t), key=lambda r: r[1:], default=None) for i, k, t in asked}


def test_totals_before(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(300), rng.randrange(10)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k int, at int, v int").repartition(5)
    got = {(r.k, r.at): (r.n, r.total) for r in totals_before(df, "k", "at", {"n": F.count("v"), "total": F.sum("v")}).collect()}
    earlier = lambda k, t: [v for a, b, v in rows if a == k and b < t]
    assert got == {(k, t): (len(e), sum(e)) if (e := earlier(k, t)) else (None, None) for k, t, _ in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_known_before(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(ratings.known_before_job(spark, path), duck(path), ratings.KNOWN_BEFORE_SQL)


def test_active_users_month_by_month(spark, sf001, tmp_path):
    exact = dict(duck(sf001).execute(ratings.ACTIVE_USERS_SQL).fetchall())
    near = lambda rows: {r.period: r.active_users for r in rows} if all(
        abs(r.active_users - exact[r.period]) <= max(1, 0.02 * exact[r.period]) for r in rows) else None
    assert near(ratings.active_users_job(spark, sf001).collect()).keys() == exact.keys()
    table = read_table(spark, sf001, "movie_ratings")
    for part in range(3):
        rows = table.where(F.pmod("movie_id", F.lit(3)) == part)
        for _ in range(2):  # a repeated load changes nothing
            ratings.store_active_users(rows, str(tmp_path / "users"))
    assert near(ratings.active_users(spark, str(tmp_path / "users")).collect()).keys() == exact.keys()


def test_dates_that_are_none(spark, tmp_path):
    rows = [(1, "0"), (2, "-5"), (3, ""), (4, None), (5, "99999999999999999999"), (6, "253402300800"), (7, "253402300799"), (8, "12 "), (9, "5\n")]
    ratings.store_active_users(spark.createDataFrame(rows, "user_id long, rated_at string"), str(tmp_path / "u"))
    got = {r.period: r.active_users for r in ratings.active_users(spark, str(tmp_path / "u")).collect()}
    assert got == {"1970-01": 1, "1970": 1, "9999-12": 1, "9999": 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ticket_quantiles(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    amounts = {}
    for r in retail.clean_receipts_job(spark, path).collect():
        amounts.setdefault(r.storeID, []).append(r.receivable)
    rows = retail.ticket_quantiles_job(spark, path).collect()
    assert {r.storeID: r.receipts for r in rows} == {s: len(a) for s, a in amounts.items()}
    for r in rows:
        a = amounts[r.storeID]
        for p, q in ((0.5, r.median_amount), (0.95, r.p95_amount)):
            assert q in a and sum(x < q for x in a) <= (p + 0.01) * len(a) and sum(x <= q for x in a) >= (p - 0.01) * len(a)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_word_pairs(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(text.frequent_word_pairs_job(spark, path), duck(path), text.FREQUENT_WORD_PAIRS_SQL)


def test_frequent_values(spark):
    values = [i % 7 if i % 3 else None for i in range(500)] + list(range(1000, 1400))
    df = spark.createDataFrame([(v,) for v in values], "v int")
    for support in (0.05, 0.5, 0.001):
        want = {v: values.count(v) for v in set(values) if values.count(v) > support * len(values)}
        assert {r.v: r["count"] for r in frequent_values(df, ["v"], support).collect()} == want
    assert frequent_values(df.limit(0), ["v"], 0.1).count() == 0
    with pytest.raises(ValueError):
        frequent_values(df, ["v"], 0)


def test_rows_with_totals_before(spark):
    # Key 0 holds most rows, so that its timeline spans several partitions; many rows share a time.
    rows = [(0 if i % 5 else i % 7, i * 37 % 90, float(i % 4)) for i in range(600)]
    df = spark.createDataFrame(rows, "k long, at long, v double")
    got = with_totals_before(df, "k", "at", {"n": F.count("v"), "total": F.sum("v")}).collect()
    want = []
    for k, at, v in rows:
        before = [w for key, t, w in rows if key == k and t < at]
        want.append((k, at, v, len(before), sum(before) if before else None))
    order = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
