import math

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from tessera.plans import ratings
from tessera.sources.tables import read_table

CASES = [
    (ratings.dedupe_job, ratings.RATINGS_DEDUPE_SQL),
    (ratings.null_counts_job, ratings.NULL_COUNTS_SQL),
    (ratings.mean_of_user_means_job, ratings.MEAN_OF_USER_MEANS_SQL),
    (ratings.mean_of_movie_means_job, ratings.MEAN_OF_MOVIE_MEANS_SQL),
    (ratings.movies_above_mean_job, ratings.MOVIES_ABOVE_MEAN_SQL),
    (ratings.top_fan_job, ratings.TOP_FAN_SQL),
    (ratings.user_stats_job, ratings.USER_STATS_SQL),
    (ratings.most_rated_job, ratings.MOST_RATED_SQL),
    (ratings.best_rated_job, ratings.BEST_RATED_SQL),
    (ratings.fill_missing_ratings_job, ratings.FILL_ROUNDED_MEAN_SQL),
    (ratings.ratings_for_movies_job, ratings.RATINGS_FOR_MOVIE_LIST_SQL),
    (ratings.users_in_two_years_job, ratings.USERS_IN_TWO_YEARS_SQL),
    (ratings.user_movie_lists_job, ratings.USER_MOVIE_LISTS_SQL),
    (ratings.with_titles_job, ratings.WITH_TITLES_SQL),
    (ratings.genre_summary_job, ratings.GENRE_SUMMARY_SQL),
    (ratings.ratings_report_job, ratings.RATINGS_REPORT_SQL),
    (ratings.delimited_table_job, ratings.DELIMITED_TABLE_SQL),
    (ratings.genre_top_movies_job, ratings.GENRE_TOP_MOVIES_SQL),
    (ratings.new_ratings_job, ratings.NEW_RATINGS_SQL),
]
ODD_CASES = [*CASES[:6], *CASES[-2:]]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ratings_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_ratings_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating float, rated_at string")


def test_edge_rows(spark):
    rows = [
        (1, 10, 3.0, "1104537600"), (1, 10, 3.0, "1104537600"),   # identical line
        (1, 10, 4.0, "1104537601"),                                # same movie, other value
        (2, 10, None, ""), (2, 11, None, None),                    # null ratings, empty time
        (3, 11, 3.0, "1262304000"), (3, 12, 5.0, "1104537600"),
        (4, 12, 5.0, "1262304000"),
    ]
    dedup = ratings.dedupe(_ratings(spark, rows))
    assert dedup.count() == 7
    nulls = {r.column_name: r.nulls for r in ratings.null_counts(dedup).collect()}
    assert nulls == {"user_id": 0, "movie_id": 0, "rating": 2, "rated_at": 1}
    stats = {r.user_id: r for r in ratings.user_stats(dedup).collect()}
    assert stats[2].mean_rating is None and stats[2].min_rating is None
    # movie 10 mean 3.5, movie 11 mean 3.0, movie 12 mean 5.0; bar = 3.8333
    assert ratings.movies_above_mean(dedup).first().movies == 1
    fan = ratings.top_fan(dedup).first()
    # well-rated movies 10 and 12: user 1 has 2 rows, user 2 one, users 3 and 4 one each
    assert (fan.user_id, fan.ratings, fan.mean_rating) == (1, 2, 3.5)
    filled = ratings.fill_missing_ratings(dedup)
    assert filled.where(F.col("rating").isNull()).count() == 0
    assert {r.rating for r in filled.where(F.col("user_id") == 2).collect()} == {4.0}
    both = [r.user_id for r in ratings.users_in_two_years(dedup, 2005, 2010).collect()]
    assert both == [3]


def test_split_is_disjoint_complete_and_repeatable(spark, sf001):
    dedup = ratings.dedupe_job(spark, sf001)
    split = ratings.labelled_split(dedup)
    n = split.count()
    assert n == dedup.count()
    test_rows = split.where(F.col("split") == "test").count()
    assert abs(test_rows / n - 0.2) <= 4 * math.sqrt(0.16 / n)
    again = ratings.labelled_split(dedup.repartition(7))
    assert split.exceptAll(again).count() == 0


def test_most_rated_threshold_is_strict(spark):
    rows = [(u, 1, 4.0, str(u)) for u in range(3)] + [(u, 2, 3.0, str(u)) for u in range(2)]
    top = ratings.most_rated(ratings.dedupe(_ratings(spark, rows)), min_count=2, k=10).collect()
    assert [(r.rank, r.movie_id, r.ratings) for r in top] == [(1, 1, 3)]


def test_delimited_table_keeps_any_text(spark):
    texts = [" a ", "\t", "a\nb", "a\r\nb", "\\N", "\\n", "\\", "\\\\n", 'say "x"\\', "", None]
    rows = _ratings(spark, [(i, 1, 1.0, t) for i, t in enumerate(texts)])
    stored = ratings.store_as_delimited_table(spark, rows, "ratings_db", "any_text",
                                              location=f"{spark.sparkContext.getCheckpointDir()}/any_text")
    assert [r.rated_at for r in stored.orderBy("user_id").collect()] == texts


def test_new_ratings_keep_repeats_and_compare_nulls(spark):
    rows = _ratings(spark, [(1, 1, 4.0, "5"), (1, 1, 4.0, "5"), (1, 2, None, None), (1, 2, None, ""), (2, 1, 3.0, "5"), (3, 1, 1.0, "5")])
    seen = _ratings(spark, [(1, 2, None, None), (2, 1, 2.5, "5"), (9, 9, 1.0, "5")])
    got = sorted(tuple(r) for r in ratings.new_ratings(rows, seen, [1, 2, 2]).collect())
    assert got == [(1, 1, 4.0, "5"), (1, 1, 4.0, "5"), (1, 2, None, ""), (2, 1, 3.0, "5")]
    assert ratings.new_ratings(rows, seen.union(ratings.new_ratings(rows, seen))).count() == 0


def test_report_from_text_exports(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("1::10::4.5::100\n1::10::4.5::100\n2::10::::\n2::11::3::7\n")
    (tmp_path / "movies.dat").write_text("10::Lane, The (1999)::Drama|Comedy\n11::Été (2001)::Drama\n")
    rows = ratings.ratings_from_export(spark, str(tmp_path / "ratings.dat"))
    assert sorted(rows.collect(), key=str) == sorted(_ratings(
        spark, [(1, 10, 4.5, "100"), (1, 10, 4.5, "100"), (2, 10, None, ""), (2, 11, 3.0, "7")]).collect(), key=str)
    report = ratings.ratings_report(spark, rows, str(tmp_path / "out")).first()
    assert (report.top_fan_user_id, report.movies_above_mean) == (1, 1)
    side = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    assert {r.column_name: r.nulls for r in side("null_counts").collect()} == {"user_id": 0, "movie_id": 0, "rating": 1, "rated_at": 0}
    assert side("user_stats").count() == 2 and side("most_rated").count() == 0
    top = ratings.genre_top_movies(ratings.dedupe(rows), ratings.movies_from_export(spark, str(tmp_path / "movies.dat")), min_count=0)
    assert sorted((r.genre, r["rank"], r.title) for r in top.collect()) == [
        ("Comedy", 1, "Lane, The (1999)"), ("Drama", 1, "Lane, The (1999)"), ("Drama", 2, "Été (2001)")]


def test_load_damaged_export(spark, tmp_path):
    """Lines made up for the test."""
    sound = {"1::2::3.5::99": (1, 2, 3.5, "99"), "-4::5::::": (-4, 5, None, None), "6::7::1e0::x y": (6, 7, 1.0, "x y")}
    bad = ["", "1::2::3", "1::2::3::4::5", "a::2::3::4", "1.0::2::3::4", " 1::2::3::4", "1::99999999999999999999::3::4", "1::2::NaN::4",
           "1::2::1e99::4", "1::2:::3::4", "::2::3::4", "1::2:: 3::4", "1::2::3d::4"]
    lines = [*sound, "1::2::3.5::99", *bad]
    (tmp_path / "export").write_text("\n".join(lines) + "\n")
    for _ in range(2):
        good = ratings.load_export(spark, str(tmp_path / "export"), str(tmp_path / "good"), str(tmp_path / "bad"))
        assert sorted(map(repr, map(tuple, good.collect()))) == sorted(map(repr, [*sound.values(), sound["1::2::3.5::99"]]))
        assert sorted(r.value for r in spark.read.text(str(tmp_path / "bad")).collect()) == sorted(bad)


def test_export_lines_with_long_numbers_and_colons(spark):
    """Lines made up for the test."""
    top, digits = 2**63 - 1, "9" * 30
    sound = {f"{top}::-{top + 1}::5.::1": (top, -top - 1, 5.0, "1"), f"+{'0' * 30}7::{'9' * 18}::.5::1": (7, 10**18 - 1, 0.5, "1"),
             f"1::2::{digits}::": (1, 2, 1e30, None), "1::2::3:::5": (1, 2, 3.0, ":5"), "1::2::::5:": (1, 2, None, "5:"),
             f"1::2::-0::{'a:' * 50_000}": (1, 2, -0.0, "a:" * 50_000), "1::2::3::\u2028é": (1, 2, 3.0, "\u2028é")}
    bad = [f"{top + 1}::2::3::4", f"1::-{top + 2}::3::4", f"1::2::{'9' * 39}::4", "1::2::1e39::4", "1::2::3::::5", "1::2::3::\u2028::", "1:::2::3::4", "::::::",
           f"1::2::3::{'a:' * 50_000}:"]
    rows, rest = ratings.split_export(spark.createDataFrame([(line,) for line in [*sound, *bad]], "value string"))
    got = sorted((r.user_id, r.movie_id, repr(r.rating and float(f"{r.rating:.6g}")), r.rated_at or "") for r in rows.collect())
    assert got == sorted((u, m, repr(r), t or "") for u, m, r, t in sound.values())
    assert sorted(r.value for r in rest.collect()) == sorted(bad)


def test_export_lines_are_not_split_for_every_check(spark, tmp_path):
    """A filter computes each mention of the split anew, so it may hold one for each number and no more."""
    (tmp_path / "export").write_text("1::2::3.5::99\n")
    for rows, fields in zip(ratings.split_export(spark.read.text(str(tmp_path / "export"))), (4, 0)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") <= 3 + fields


@pytest.mark.parametrize("bits", [1 << 27, 1 << 15])
def test_subtract_seen_gives_the_rows_of_a_plain_join(spark, bits):
    from tessera.operators.relational import subtract_rows, subtract_seen

    rows = [(i % 50, None if i % 7 == 0 else str(i % 11), -0.0 if i % 3 else float(i)) for i in range(2000)]
    a = spark.createDataFrame(rows, "x int, y string, z double")
    b = a.where("x < 20").selectExpr("x", "y", "if(z = 0, 0D, z) AS z").unionByName(spark.createDataFrame([(None, None, None)], a.schema))
    got, want = subtract_seen(a, b, bits), subtract_rows(a, b)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 and got.count() == 1200
    assert subtract_seen(a, b.limit(0)).count() == 2000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_liked_together(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(ratings.liked_together_job(spark, path), duck(path), ratings.LIKED_TOGETHER_SQL)


def test_dedupe_compares_lines_only_after_spreading_them(spark, sf001):
    plan = ratings.dedupe(read_table(spark, sf001, "movie_ratings"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):].split("== Initial Plan ==")[0]


SPREAD_BY_SIZE = [
    ratings.ratings_report_job,
    ratings.best_rated_job,
    ratings.dedupe_job,
    ratings.delimited_table_job,
    ratings.fill_missing_ratings_job,
    ratings.mean_of_movie_means_job,
    ratings.mean_of_user_means_job,
    ratings.most_rated_job,
    ratings.movies_above_mean_job,
    ratings.null_counts_job,
    ratings.labelled_split_job,
    ratings.user_stats_job,
    ratings.with_titles_job,
]


@pytest.mark.parametrize("job", SPREAD_BY_SIZE, ids=lambda job: job.__name__)
def test_more_lines_are_compared_in_more_tasks(spark, sf0001, monkeypatch, job):
    lines = read_table(spark, sf0001, "movie_ratings").count()
    spread, dedupe = [], ratings.dedupe
    monkeypatch.setattr(ratings, "LINES_PER_TASK", 500)
    monkeypatch.setattr(ratings, "dedupe", lambda rows: spread.append(dedupe(rows)) or spread[-1])
    job(spark, sf0001)
    assert [rows.rdd.getNumPartitions() for rows in spread] == [-(-lines // 500)]


NOT_MERGED = [
    ratings.dedupe_job,
    ratings.best_rated_job,
    ratings.delimited_table_job,
    ratings.fill_missing_ratings_job,
    ratings.mean_of_movie_means_job,
    ratings.mean_of_user_means_job,
    ratings.most_rated_job,
    ratings.movies_above_mean_job,
    ratings.null_counts_job,
    ratings.labelled_split_job,
    ratings.user_stats_job,
    ratings.with_titles_job,
]


@pytest.mark.parametrize("job", NOT_MERGED, ids=lambda job: job.__name__)
def test_shares_of_many_lines_are_not_merged(spark, sf0001, monkeypatch, job):
    """Each share is compared on its own, also where a session has more shuffle partitions than there are shares."""
    lines = read_table(spark, sf0001, "movie_ratings").count()
    spread, dedupe, setting = [], ratings.dedupe, "spark.sql.shuffle.partitions"
    monkeypatch.setattr(ratings, "LINES_PER_TASK", 500)
    monkeypatch.setattr(ratings, "dedupe", lambda rows: spread.append(dedupe(rows)) or spread[-1])
    usual = spark.conf.get(setting)
    spark.conf.set(setting, 1000)
    try:
        job(spark, sf0001)
        assert [rows.rdd.getNumPartitions() for rows in spread] == [-(-lines // 500)]
    finally:
        spark.conf.set(setting, usual)
