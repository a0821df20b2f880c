import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from tessera.plans import marketing, text

CASES = [
    (marketing.marketing_report_job, marketing.MARKETING_REPORT_SQL),
    (marketing.category_counts_job, marketing.CATEGORY_COUNTS_SQL),
    (marketing.numeric_profile_job, marketing.NUMERIC_PROFILE_SQL),
    (marketing.frequent_education_job, marketing.FREQUENT_EDUCATION_SQL),
    (marketing.by_outcome_job, marketing.BY_OUTCOME_SQL),
    (marketing.by_age_job, marketing.BY_AGE_SQL),
    (marketing.distinct_counts_job, marketing.DISTINCT_COUNTS_SQL),
    (marketing.job_share_job, marketing.JOB_SHARE_SQL),
    (marketing.outcome_by_job_job, marketing.OUTCOME_BY_JOB_SQL),
    (marketing.min_max_scale_job, marketing.MIN_MAX_SCALE_SQL),
    (text.word_count_job, text.WORD_COUNT_SQL),
    (text.char_count_job, text.CHAR_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_approx_frequent_values_cover_exact_ones(spark, sf001):
    exact = {r.education for r in marketing.frequent_education_job(spark, sf001).collect()}
    approx = marketing.frequent_education_approx_job(spark, sf001).first().education_freq
    assert exact <= set(approx)
    assert len(approx) == len(set(approx)) and len(approx) <= 1 / 0.3


def test_word_count_keeps_empty_tokens_and_case(spark):
    lines = spark.createDataFrame([("Spark  spark ",), ("",), ("a\tb",)], "value string")
    got = {r.word: r["count"] for r in text.word_count(lines).collect()}
    assert got == {"Spark": 1, "spark": 1, "": 3, "a\tb": 1}


def test_char_count_counts_code_points(spark):
    lines = spark.createDataFrame([("a😀a",), ("",), (" \t",)], "value string")
    got = {r.ch: r["count"] for r in text.char_count(lines).collect()}
    assert got == {"a": 2, "😀": 1, " ": 1, "\t": 1}


def test_rounding_uses_exact_mean(spark):
    # Means 0.125 and 2.675 are exact ratios; half-up gives 0.13 and 2.68.
    rows = [(30, "x", 1, 0, 0, "no"), (30, "x", 0, 0, 0, "no"), (30, "x", 0, 0, 0, "no"),
            (30, "x", 0, 0, 0, "no"), (30, "x", 0, 0, 0, "no"), (30, "x", 0, 0, 0, "no"),
            (30, "x", 0, 0, 0, "no"), (30, "x", 0, 0, 0, "no")]
    df = spark.createDataFrame(rows, "age bigint, job string, campaign bigint, duration bigint, previous bigint, y string")
    assert marketing.by_outcome(df).first().avg_calls_curr == 0.13
    rows = [(1, "x", 2675, 0, 0, None)] + [(1, "x", 0, 0, 0, None)] * 999
    df = spark.createDataFrame(rows, "age bigint, job string, campaign bigint, duration bigint, previous bigint, y string")
    row = marketing.by_outcome(df).first()
    assert row.avg_calls_curr == 2.68 and row.total_customers == 0


def test_report_from_a_file_with_dotted_header(spark, sf0001, tmp_path):
    contacts = marketing._contacts(spark, sf0001)
    dotted = contacts.toDF(*[c.replace("_", ".") for c in contacts.columns])
    dotted.coalesce(1).write.option("sep", ";").option("header", True).csv(str(tmp_path / "calls"))
    read = marketing.contacts_from_file(spark, str(tmp_path / "calls"))
    assert read.schema == contacts.schema and read.exceptAll(contacts).count() == contacts.exceptAll(read).count() == 0
    assert_same_rows(marketing.marketing_report(spark, read, str(tmp_path / "out")), duck(sf0001), marketing.MARKETING_REPORT_SQL)
    for name, sql in (("category_counts", marketing.CATEGORY_COUNTS_SQL), ("numeric_profile", marketing.NUMERIC_PROFILE_SQL),
                      ("frequent_education", marketing.FREQUENT_EDUCATION_SQL), ("by_age", marketing.BY_AGE_SQL)):
        assert_same_rows(spark.read.parquet(str(tmp_path / "out" / name)), duck(sf0001), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_subscription_scores_rank_subscribers_higher(spark, request, folder, tmp_path):
    contacts = marketing._contacts(spark, request.getfixturevalue(folder))
    rows = marketing.predict_subscription(contacts, str(tmp_path)).collect()
    n = contacts.where("y IN ('yes', 'no')").count()
    assert abs(len(rows) - 0.3 * n) <= 4 * (0.21 * n) ** 0.5
    assert all(0 <= r.probability <= 1 and r.predicted_y == ("yes" if r.probability > 0.5 else "no") for r in rows)
    hit = sum(r.y == r.predicted_y for r in rows) / len(rows)
    report = spark.read.parquet(str(tmp_path / "accuracy")).first()
    assert report.accuracy == pytest.approx(hit) and report.test_error == pytest.approx(1 - hit)
    if n >= 2000:
        yes, no = ([r.probability for r in rows if r.y == y] for y in ("yes", "no"))
        assert sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no)) >= 0.6
