"""Movie ratings: cleaning and the headline rating figures.

Every figure works on the ratings with identical lines removed.  Per-user
and per-movie figures are grouped aggregates with partial aggregation, so a
movie holding a tenth of all ratings, or a very active user, costs one
partial row per task before the shuffle.  Joins against per-movie tables go
through Spark's adaptive planning, which broadcasts them when their measured
size is small and splits skewed keys otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.temporal import epoch_seconds_year
from tessera.functions.text import escape_lines, split_text, unescape_lines
from tessera.operators.aggregate import collect_by
from tessera.operators.aggregate import null_counts as column_null_counts
from tessera.operators.layout import freeze
from tessera.operators.relational import fill_rounded_mean, semi_join, subtract_seen
from tessera.operators.sampling import hash_split
from tessera.operators.timeline import with_totals_before
from tessera.operators.together import counts_together
from tessera.session import new_work_dir, unique_name
from tessera.sources.catalog import create_delimited_table, list_tables
from tessera.sources.files import read_split_lines, read_text
from tessera.sources.tables import MOVIE_RATINGS, MOVIES, read_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
LINES_PER_TASK = 1_000_000
_YEAR_10000 = 253_402_300_800
# 2 to this power registers: a standard error of 0.3 %.
_SKETCH_BITS = 17


# ---------------------------------------------------------------- raw exports

def ratings_from_export(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from the lines ``user_id::movie_id::rating::rated_at`` of a text export."""
    return read_split_lines(spark, path, "::", MOVIE_RATINGS)


def _export_line(whole: str, number: str) -> str:
    """Pattern of a line of exactly four fields: two whole numbers, a number or nothing, and any text."""
    return rf"(?s)\A{whole}::{whole}::(?:{number})?::(?!.*::)"


_LINE = _export_line(r"[+-]?[0-9]+", r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
# Numbers of up to 18 digits before the point fit their types.
_SHORT_LINE = _export_line(r"[+-]?[0-9]{1,18}", r"[+-]?[0-9]{1,18}(?:\.[0-9]*)?")


def split_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sound ``lines`` of a ratings export as typed rows, and all others unchanged.

    A filter splits a line again for each field that it looks at, which costs
    more than reading it.  So lines are judged by their shape, and only those
    with long numbers are split to see whether these fit their types.
    """
    fields = F.split("value", "::", -1)
    user, movie, rating = (F.get(fields, F.lit(i)).try_cast(t) for i, t in enumerate(("bigint", "bigint", "float")))
    fits = user.isNotNull() & movie.isNotNull() & F.coalesce(F.abs(rating) < F.lit(float("inf")), F.lit(True))
    sound = F.col("value").rlike(_SHORT_LINE) | (F.col("value").rlike(_LINE) & fits)
    rated_at = F.nullif(F.get(fields, F.lit(3)), F.lit(""))
    rows = [c.alias(name) for c, name in zip((user, movie, rating, rated_at), RATING_COLUMNS)]
    return lines.where(sound).select(*rows), lines.where(~sound)


def load_export(spark: SparkSession, path: str, good_path: str, bad_path: str) -> DataFrame:
    """Read a ratings export that may hold damaged lines; returns the stored sound rows.

    A sound line has four fields: two whole numbers, a rating or nothing, and a
    time or nothing.  Sound lines become typed rows at ``good_path``; all others go
    unchanged to ``bad_path``.  Both tables are replaced, so loading a file again doubles nothing.
    """
    sound, damaged = split_export(read_text(spark, path))
    sound.write.mode("overwrite").parquet(good_path)
    damaged.write.mode("overwrite").text(bad_path)
    return spark.read.parquet(good_path)


def movies_from_export(spark: SparkSession, path: str) -> DataFrame:
    """Movies from the lines ``movie_id::title::genres`` of a text export."""
    return read_split_lines(spark, path, "::", MOVIES)


# ---------------------------------------------------------------- steps

def dedupe(ratings: DataFrame) -> DataFrame:
    """Remove identical lines; nulls compare equal and are kept.

    Few lines repeat, so they are spread by their keys before any are compared:
    a task then holds its share of the lines, not all those of a dense input file.
    Lines are counted first, which takes only the footers of Parquet files.  Those of
    larger tables are spread over a given number of tasks, so that adaptive planning
    doesn't merge their shares again and none outgrows ``LINES_PER_TASK``.
    """
    keys = ["user_id", "movie_id", "rated_at"]
    tasks = math.ceil(ratings.count() / LINES_PER_TASK)
    if tasks > 1:
        tasks = max(tasks, ratings.sparkSession.sparkContext.defaultParallelism)
        return ratings.select(*RATING_COLUMNS).repartition(tasks, *keys).distinct()
    return ratings.select(*RATING_COLUMNS).repartition(*keys).distinct()


def null_counts(dedup: DataFrame) -> DataFrame:
    return column_null_counts(dedup.select(*RATING_COLUMNS))


def movie_stats(dedup: DataFrame) -> DataFrame:
    """Per movie: rows (null ratings included), non-null ratings, their sum and mean."""
    return dedup.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("mean_rating"),
    )


def user_means(dedup: DataFrame) -> DataFrame:
    return dedup.groupBy("user_id").agg(F.avg("rating").alias("mean_rating"))


def mean_of_user_means(dedup: DataFrame) -> DataFrame:
    """Unweighted mean over users of each user's mean rating."""
    return user_means(dedup).agg(F.avg("mean_rating").alias("mean_of_user_means"))


def mean_of_movie_means(dedup: DataFrame) -> DataFrame:
    """Unweighted mean over movies of each movie's mean rating."""
    return movie_stats(dedup).agg(F.avg("mean_rating").alias("mean_of_movie_means"))


def movies_above_mean(dedup: DataFrame) -> DataFrame:
    """Movies whose mean is strictly above the mean of movie means.

    The bar is a scalar subquery over the same per-movie table, computed in
    the same job rather than pasted in.
    """
    stats = movie_stats(dedup)
    bar = stats.agg(F.avg("mean_rating")).scalar()
    return stats.agg(F.count_if(F.col("mean_rating") > bar).alias("movies"))


def top_fan(dedup: DataFrame, min_mean: float = 3.0, stats: DataFrame | None = None) -> DataFrame:
    """The user with most rows on well-rated movies (mean > ``min_mean``) and
    that user's mean on them; ties go to the lowest user id.  ``stats`` may
    pass per-movie figures already computed from ``dedup``."""
    stats = movie_stats(dedup) if stats is None else stats
    well = stats.where(F.col("mean_rating") > F.lit(min_mean)).select("movie_id")
    # ``well`` holds each movie once, so an inner join keeps each rating at
    # most once, like a semi join.  Unlike a semi join, the optimizer does not
    # push it below the deduplication, so both branches share one
    # deduplicating shuffle and the second one is reused, not run again.
    per_user = dedup.join(well, "movie_id", "inner").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")
    )
    return per_user.orderBy(F.col("ratings").desc(), F.col("user_id").asc()).limit(1)


def user_stats(dedup: DataFrame) -> DataFrame:
    """Mean, lowest and highest rating of every user."""
    return dedup.groupBy("user_id").agg(
        F.avg("rating").alias("mean_rating"), F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def _ranked_top(eligible: DataFrame, order: list, k: int) -> DataFrame:
    top = eligible.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_rated(dedup: DataFrame, min_count: int = 100, k: int = 10) -> DataFrame:
    """Top ``k`` movies by number of rows among movies with more than ``min_count``."""
    eligible = movie_stats(dedup).where(F.col("ratings") > F.lit(min_count))
    order = [F.col("ratings").desc(), F.col("movie_id").asc()]
    return _ranked_top(eligible, order, k).select("rank", "movie_id", "ratings", "mean_rating")


def best_rated(dedup: DataFrame, min_count: int = 100, k: int = 10) -> DataFrame:
    """Top ``k`` movies by mean rating among movies with more than ``min_count`` rows."""
    eligible = movie_stats(dedup).where(F.col("ratings") > F.lit(min_count))
    order = [F.col("mean_rating").desc_nulls_last(), F.col("movie_id").asc()]
    return _ranked_top(eligible, order, k).select("rank", "movie_id", "mean_rating", "ratings")


def fill_missing_ratings(dedup: DataFrame) -> DataFrame:
    """Null ratings replaced by the overall mean rounded half up to a whole number."""
    return fill_rounded_mean(dedup.select(*RATING_COLUMNS), "rating")


def ratings_for_movies(dedup: DataFrame, movies: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Ratings of the listed movies; the list becomes a pushed-down IN filter."""
    return dedup.where(F.col("movie_id").isin(list(dict.fromkeys(int(m) for m in movies))))


def labelled_split(dedup: DataFrame, weights=(0.8, 0.2), seed: int = 1) -> DataFrame:
    """Every row labelled 'train' or 'test' by a seeded hash of its values."""
    return hash_split(dedup.select(*RATING_COLUMNS), weights, seed, ["train", "test"], RATING_COLUMNS)


def user_movie_lists(dedup: DataFrame) -> DataFrame:
    """Every movie each user rated, as one ascending list per user; a movie
    rated twice with different values appears twice."""
    return collect_by(dedup, ["user_id"], "movie_id", "movie_ids")


def users_in_two_years(dedup: DataFrame, year_a: int = 2005, year_b: int = 2010) -> DataFrame:
    """Users with at least one rating in each of two UTC calendar years."""
    year = epoch_seconds_year("rated_at")
    return dedup.groupBy("user_id").agg(
        F.max((year == F.lit(year_a)).cast("int")).alias("a"),
        F.max((year == F.lit(year_b)).cast("int")).alias("b"),
    ).where((F.col("a") == 1) & (F.col("b") == 1)).select("user_id")


def with_titles(dedup: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating with its movie's title and genres (null for unknown movies)."""
    catalog = movies.select("movie_id", "title", "genres")
    return dedup.join(catalog, "movie_id", "left").select(*RATING_COLUMNS, "title", "genres")


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct non-empty genres per movie from the '|'-separated list."""
    return movies.select("movie_id", F.explode(split_text("genres", "|")).alias("genre")).where(
        F.col("genre") != F.lit("")
    ).distinct()


def genre_summary(dedup: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, rated movies and mean rating per genre.

    Ratings are reduced to one row per movie before the join, so the genre
    expansion multiplies movies, not ratings, and a hot movie is one row.
    """
    per_movie = movie_stats(dedup)
    joined = per_movie.join(movie_genres(movies), "movie_id")
    return joined.groupBy("genre").agg(
        F.sum("ratings").alias("ratings"),
        F.count(F.lit(1)).alias("movies"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).cast("double").alias("mean_rating"),
    )


def genre_top_movies(dedup: DataFrame, movies: DataFrame, min_count: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` best-rated movies of every genre among known movies with more than ``min_count`` rows.

    Ratings are one row per movie before they meet the titles, and each task
    keeps only its best ``k`` of a genre before the ranking shuffle.
    """
    eligible = movie_stats(dedup).where(F.col("ratings") > F.lit(min_count)).select("movie_id", "mean_rating", "ratings")
    titled = eligible.join(movies.select("movie_id", "title").distinct(), "movie_id").join(movie_genres(movies), "movie_id")
    best = Window.partitionBy("genre").orderBy(F.col("mean_rating").desc_nulls_last(), "movie_id", "title")
    ranked = titled.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= F.lit(k))
    return ranked.select("genre", "rank", "movie_id", "title", "mean_rating", "ratings")


def new_ratings(ratings: DataFrame, exported: DataFrame, users: DataFrame | Sequence[int] | None = None) -> DataFrame:
    """Ratings, repeated lines kept, that equal no ``exported`` line in all columns (null equals null).

    ``users`` (ids, or a table with ``user_id``) narrows the export; ``None`` takes every user.
    """
    rows = ratings.select(*RATING_COLUMNS)
    if users is not None:
        rows = semi_join(rows, users, "user_id")
    return subtract_seen(rows, exported.select(*RATING_COLUMNS))


def liked_together(ratings: DataFrame, movies: DataFrame, min_rating: float = 3.0, n: int = 10) -> DataFrame:
    """For every movie the ``n`` others liked most by the same people, with titles where known.

    A user likes a movie with any rating of it above ``min_rating``.  The
    similarity of two movies is the share of those who like both among those who like either.
    """
    likes = freeze(ratings.where(F.col("rating") > F.lit(min_rating)).select("user_id", "movie_id").distinct())
    owners, pairs = counts_together(likes, "user_id", "movie_id", best=n)
    fans = lambda key, name: owners.select(F.col("movie_id").alias(key), F.col("owners").alias(name))
    scored = pairs.join(fans("movie_id", "fans"), "movie_id").join(fans("other", "other_fans"), "other").withColumn(
        "similarity", F.col("both") / (F.col("fans") + F.col("other_fans") - F.col("both")))
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "other")
    top = scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= F.lit(n))
    titles = movies.select(F.col("movie_id").alias("other"), F.col("title").alias("other_title"))
    return top.join(titles, "other", "left").select("movie_id", "rank", F.col("other").alias("other_movie_id"), "other_title",
                                                    F.col("both").alias("both_users"), "similarity")


def whole_seconds(col: str) -> Column:
    """Epoch seconds of a text of digits; null for any other text and for numbers beyond BIGINT."""
    return F.when(F.col(col).rlike(r"\A[0-9]+\z"), F.col(col).try_cast("bigint"))


def known_before(dedup: DataFrame) -> DataFrame:
    """Each rating with the number and mean of the earlier ratings of its movie and of its user.

    Features for training that don't look ahead: ratings of the same second
    don't count for each other.  Rows without a rating or a time neither
    appear nor count.
    """
    rows = dedup.select("user_id", "movie_id", "rating", whole_seconds("rated_at").alias("rated_at")).dropna(subset=["rating", "rated_at"])
    for side in ("movie", "user"):
        rows = with_totals_before(rows, f"{side}_id", "rated_at", {"n": F.count("rating"), "total": F.sum(F.col("rating").cast("double"))})
        rows = rows.withColumns({
            f"{side}_ratings_before": F.coalesce("n", F.lit(0)), f"{side}_mean_before": F.col("total") / F.col("n")}).drop("n", "total")
    return rows.select("user_id", "movie_id", "rating", "rated_at", "movie_ratings_before", "movie_mean_before", "user_ratings_before", "user_mean_before")


def store_active_users(ratings: DataFrame, path: str) -> None:
    """Add the users of each calendar month (UTC) in ``ratings`` to the monthly summaries at ``path``.

    A summary is a distinct-count sketch of bounded size.  Summaries of one
    month merge, and a user counts once however often they are added, so a
    repeated load changes nothing and a new month needs only its own ratings.
    """
    seconds = whole_seconds("rated_at")
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))
    dated = ratings.where(seconds < F.lit(_YEAR_10000)).select("user_id", F.substring(day.cast("string"), 1, 7).alias("month"))
    dated.groupBy("month").agg(F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users")).write.mode("append").parquet(path)


def active_users(spark: SparkSession, path: str) -> DataFrame:
    """Different users active in each month and year, within 2 %, from the summaries at ``path``."""
    months = spark.read.parquet(path).groupBy("month").agg(F.hll_union_agg("users").alias("users"))
    years = months.groupBy(F.substring("month", 1, 4).alias("month")).agg(F.hll_union_agg("users").alias("users"))
    return months.unionByName(years).select(F.col("month").alias("period"), F.hll_sketch_estimate("users").alias("active_users"))


def ratings_report(spark: SparkSession, ratings: DataFrame, out_dir: str, min_mean: float = 3.0,
                   min_count: int = 100, k: int = 10) -> DataFrame:
    """The whole ratings job: one row of headline figures.

    The deduplicated ratings are written once below ``out_dir`` and every
    figure reads them back.  Side outputs: ``null_counts``, ``user_stats`` and
    ``most_rated``.
    """
    dedup_path = f"{out_dir}/ratings_dedupe"
    dedupe(ratings).write.mode("overwrite").parquet(dedup_path)
    dedup = spark.read.parquet(dedup_path)
    null_counts(dedup).write.mode("overwrite").parquet(f"{out_dir}/null_counts")
    user_stats(dedup).write.mode("overwrite").parquet(f"{out_dir}/user_stats")
    most_rated(dedup, min_count, k).write.mode("overwrite").parquet(f"{out_dir}/most_rated")
    stats_path = f"{out_dir}/movie_stats"
    movie_stats(dedup).write.mode("overwrite").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    movie_bar = stats.agg(F.avg("mean_rating")).scalar()
    fan = top_fan(dedup, min_mean, stats).select(F.struct("user_id", "ratings", "mean_rating")).scalar()
    return spark.range(1).select(
        mean_of_user_means(dedup).scalar().alias("mean_of_user_means"),
        movie_bar.alias("mean_of_movie_means"),
        stats.agg(F.count_if(F.col("mean_rating") > movie_bar)).scalar().alias("movies_above_mean"),
        fan.getField("user_id").alias("top_fan_user_id"),
        fan.getField("ratings").alias("top_fan_ratings"),
        fan.getField("mean_rating").alias("top_fan_mean"),
    )


def store_as_delimited_table(spark: SparkSession, dedup: DataFrame, database: str, table: str,
                             location: str | None = None) -> DataFrame:
    """Store ratings as a tab-delimited text table in the catalog and read it back.

    Null is written as ``\\N`` so it stays distinct from empty text.  Backslashes
    and line breaks inside a text are escaped in the files and restored on reading.
    """
    schema = "user_id BIGINT, movie_id BIGINT, rating FLOAT, rated_at STRING"
    name = create_delimited_table(spark, database, table, schema, sep="\t", location=location)
    dedup.select(*RATING_COLUMNS).withColumn("rated_at", escape_lines("rated_at")).write.insertInto(name, overwrite=True)
    if table not in list_tables(spark, database):
        raise RuntimeError(f"table {name} is missing from the catalog")
    return spark.table(name).withColumn("rated_at", unescape_lines("rated_at"))


# ---------------------------------------------------------------- jobs over a folder of tables

def _dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe(read_table(spark, tables_dir, "movie_ratings"))


def dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dedup(spark, tables_dir)


def null_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_counts(_dedup(spark, tables_dir))


def mean_of_user_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_of_user_means(_dedup(spark, tables_dir))


def mean_of_movie_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_of_movie_means(_dedup(spark, tables_dir))


def movies_above_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_above_mean(_dedup(spark, tables_dir))


def top_fan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_fan(_dedup(spark, tables_dir))


def user_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats(_dedup(spark, tables_dir))


def most_rated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_rated(_dedup(spark, tables_dir))


def best_rated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_rated(_dedup(spark, tables_dir))


def fill_missing_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_missing_ratings(_dedup(spark, tables_dir))


def ratings_for_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_for_movies(_dedup(spark, tables_dir))


def labelled_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_split(_dedup(spark, tables_dir))


def user_movie_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_movie_lists(_dedup(spark, tables_dir))


def users_in_two_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_in_two_years(_dedup(spark, tables_dir))


def with_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_titles(_dedup(spark, tables_dir), read_table(spark, tables_dir, "movies"))


def genre_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_summary(_dedup(spark, tables_dir), read_table(spark, tables_dir, "movies"))


def genre_top_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_top_movies(_dedup(spark, tables_dir), read_table(spark, tables_dir, "movies"))


def new_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_ratings(read_table(spark, tables_dir, "movie_ratings"), read_table(spark, tables_dir, "exported_ratings"))


def known_before_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return known_before(_dedup(spark, tables_dir))


def liked_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return liked_together(read_table(spark, tables_dir, "movie_ratings"), read_table(spark, tables_dir, "movies"))


def active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "active_users")
    store_active_users(read_table(spark, tables_dir, "movie_ratings"), path)
    return active_users(spark, path)


def ratings_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = new_work_dir(spark, "ratings_report")
    return ratings_report(spark, read_table(spark, tables_dir, "movie_ratings"), out_dir)


def delimited_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = new_work_dir(spark, "ratings_table")
    return store_as_delimited_table(spark, _dedup(spark, tables_dir), "ratings_db", unique_name("ratings"),
                                    location=location)


# ---------------------------------------------------------------- expected results as DuckDB SQL

_DEDUP_CTE = "d AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings)"
_MOVIE_CTE = _DEDUP_CTE + """,
m AS (SELECT movie_id, COUNT(*) AS ratings, AVG(rating) AS mean_rating FROM d GROUP BY movie_id)"""

RATINGS_DEDUPE_SQL = "WITH " + _DEDUP_CTE + " SELECT * FROM d"

NULL_COUNTS_SQL = "WITH " + _DEDUP_CTE + """
SELECT 'user_id' AS column_name, COUNT(*) FILTER (WHERE user_id IS NULL) AS nulls FROM d
UNION ALL SELECT 'movie_id', COUNT(*) FILTER (WHERE movie_id IS NULL) FROM d
UNION ALL SELECT 'rating', COUNT(*) FILTER (WHERE rating IS NULL) FROM d
UNION ALL SELECT 'rated_at', COUNT(*) FILTER (WHERE rated_at IS NULL) FROM d"""

MEAN_OF_USER_MEANS_SQL = "WITH " + _DEDUP_CTE + """
SELECT AVG(u) AS mean_of_user_means FROM (SELECT user_id, AVG(rating) AS u FROM d GROUP BY user_id)"""

MEAN_OF_MOVIE_MEANS_SQL = "WITH " + _MOVIE_CTE + " SELECT AVG(mean_rating) AS mean_of_movie_means FROM m"

MOVIES_ABOVE_MEAN_SQL = "WITH " + _MOVIE_CTE + """
SELECT COUNT(*) FILTER (WHERE mean_rating > (SELECT AVG(mean_rating) FROM m)) AS movies FROM m"""

TOP_FAN_SQL = "WITH " + _MOVIE_CTE + """
SELECT user_id, COUNT(*) AS ratings, AVG(rating) AS mean_rating
FROM d WHERE movie_id IN (SELECT movie_id FROM m WHERE mean_rating > 3)
GROUP BY user_id ORDER BY ratings DESC, user_id LIMIT 1"""

USER_STATS_SQL = "WITH " + _DEDUP_CTE + """
SELECT user_id, AVG(rating) AS mean_rating, MIN(rating) AS min_rating, MAX(rating) AS max_rating
FROM d GROUP BY user_id"""

MOST_RATED_SQL = "WITH " + _MOVIE_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, ratings, mean_rating
FROM m WHERE ratings > 100 ORDER BY ratings DESC, movie_id LIMIT 10"""

BEST_RATED_SQL = "WITH " + _MOVIE_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mean_rating DESC NULLS LAST, movie_id) AS INTEGER) AS rank,
       movie_id, mean_rating, ratings
FROM m WHERE ratings > 100 ORDER BY mean_rating DESC NULLS LAST, movie_id LIMIT 10"""

FILL_ROUNDED_MEAN_SQL = "WITH " + _DEDUP_CTE + """,
f AS (SELECT (2 * SUM(CAST(rating * 10 AS BIGINT)) + 10 * COUNT(rating)) // (20 * COUNT(rating)) AS fill FROM d)
SELECT user_id, movie_id, CAST(COALESCE(rating, fill) AS FLOAT) AS rating, rated_at FROM d, f"""

RATINGS_FOR_MOVIE_LIST_SQL = "WITH " + _DEDUP_CTE + " SELECT * FROM d WHERE movie_id IN (1, 2, 3)"

USERS_IN_TWO_YEARS_SQL = "WITH " + _DEDUP_CTE + """,
y AS (SELECT user_id,
             year(DATE '1970-01-01' + CAST(FLOOR(TRY_CAST(trim(rated_at) AS BIGINT) / 86400) AS INTEGER)) AS yr
      FROM d)
SELECT user_id FROM y GROUP BY user_id
HAVING COUNT(*) FILTER (WHERE yr = 2005) > 0 AND COUNT(*) FILTER (WHERE yr = 2010) > 0"""

USER_MOVIE_LISTS_SQL = "WITH " + _DEDUP_CTE + """
SELECT user_id, list_sort(list(movie_id)) AS movie_ids FROM d GROUP BY user_id"""

WITH_TITLES_SQL = "WITH " + _DEDUP_CTE + """
SELECT d.user_id, d.movie_id, d.rating, d.rated_at, mv.title, mv.genres
FROM d LEFT JOIN movies mv ON d.movie_id = mv.movie_id"""

GENRE_SUMMARY_SQL = "WITH " + _DEDUP_CTE + """,
g AS (SELECT DISTINCT movie_id, genre
      FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> '')
SELECT genre, COUNT(*) AS ratings, COUNT(DISTINCT d.movie_id) AS movies, AVG(rating) AS mean_rating
FROM d JOIN g ON d.movie_id = g.movie_id GROUP BY genre"""

GENRE_TOP_MOVIES_SQL = "WITH " + _MOVIE_CTE + """,
g AS (SELECT DISTINCT movie_id, genre
      FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> ''),
r AS (SELECT genre, movie_id, title, mean_rating, ratings,
             ROW_NUMBER() OVER (PARTITION BY genre ORDER BY mean_rating DESC NULLS LAST, movie_id, title) AS rank
      FROM m JOIN (SELECT DISTINCT movie_id, title FROM movies) t USING (movie_id) JOIN g USING (movie_id)
      WHERE ratings > 100)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, mean_rating, ratings FROM r WHERE rank <= 10"""

NEW_RATINGS_SQL = "SELECT * FROM movie_ratings r WHERE NOT EXISTS (SELECT 1 FROM exported_ratings e WHERE " + " AND ".join(
    f"e.{c} IS NOT DISTINCT FROM r.{c}" for c in RATING_COLUMNS) + ")"

RATINGS_REPORT_SQL ="WITH " + _MOVIE_CTE + """,
fan AS (SELECT user_id, COUNT(*) AS ratings, AVG(rating) AS mean_rating
        FROM d WHERE movie_id IN (SELECT movie_id FROM m WHERE mean_rating > 3)
        GROUP BY user_id ORDER BY ratings DESC, user_id LIMIT 1)
SELECT (SELECT AVG(u) FROM (SELECT AVG(rating) AS u FROM d GROUP BY user_id)) AS mean_of_user_means,
       (SELECT AVG(mean_rating) FROM m) AS mean_of_movie_means,
       (SELECT COUNT(*) FROM m WHERE mean_rating > (SELECT AVG(mean_rating) FROM m)) AS movies_above_mean,
       fan.user_id AS top_fan_user_id, fan.ratings AS top_fan_ratings, fan.mean_rating AS top_fan_mean
FROM fan"""

DELIMITED_TABLE_SQL = RATINGS_DEDUPE_SQL

KNOWN_BEFORE_SQL = """
WITH r AS (
  SELECT DISTINCT user_id, movie_id, rating, CAST(rated_at AS BIGINT) AS rated_at, rated_at AS line FROM movie_ratings
  WHERE rating IS NOT NULL AND regexp_full_match(rated_at, '[0-9]+') AND TRY_CAST(rated_at AS BIGINT) IS NOT NULL)
SELECT user_id, movie_id, rating, rated_at, COUNT(*) OVER m, AVG(rating) OVER m, COUNT(*) OVER u, AVG(rating) OVER u FROM r
WINDOW m AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

# Exact figures; the job's may differ by 2 %.
ACTIVE_USERS_SQL = """
WITH r AS (
  SELECT user_id, strftime(make_timestamp(CAST(rated_at AS BIGINT) * 1000000), '%Y-%m') AS month FROM movie_ratings
  WHERE regexp_full_match(rated_at, '[0-9]+') AND TRY_CAST(rated_at AS BIGINT) < 253402300800)
SELECT month AS period, COUNT(DISTINCT user_id) AS active_users FROM r GROUP BY month
UNION ALL SELECT month[:4], COUNT(DISTINCT user_id) FROM r GROUP BY month[:4]"""

LIKED_TOGETHER_SQL = """
WITH likes AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating > 3),
fans AS (SELECT movie_id, COUNT(*) AS n FROM likes GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS other, COUNT(*) AS both_users FROM likes a JOIN likes b USING (user_id)
          WHERE a.movie_id <> b.movie_id GROUP BY ALL),
scored AS (SELECT p.*, both_users / (f.n + g.n - both_users) AS similarity FROM pairs p JOIN fans f USING (movie_id) JOIN fans g ON g.movie_id = other),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other) AS rank FROM scored)
SELECT r.movie_id, rank, other, title, both_users, similarity FROM ranked r LEFT JOIN movies m ON m.movie_id = other WHERE rank <= 10"""
