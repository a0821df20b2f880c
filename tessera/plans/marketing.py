"""Bank marketing calls: category counts, numeric profile and campaign summaries.

Every summary is one grouped aggregate over the call records; the per-column
profile and the category counts each take a single pass however many
columns they cover.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numeric import ratio_half_up_double
from tessera.ml.metrics import classification_error
from tessera.operators.aggregate import (
    describe_columns,
    distinct_counts,
    frequent_values,
    frequent_values_approx,
)
from tessera.operators.layout import freeze
from tessera.operators.sampling import random_split
from tessera.session import new_work_dir
from tessera.sources.files import read_csv
from tessera.sources.tables import BANK_CONTACTS, read_table

CATEGORY_COLUMNS = ["marital", "job", "education"]
NUMERIC_COLUMNS = [
    "age", "duration", "campaign", "pdays", "previous",
    "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed",
]
DEFAULT_SUPPORT = 0.3


def category_counts(contacts: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """People per value of each listed column, in one scan; a null is its own value."""
    long = contacts.select(*cols).unpivot([], cols, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("people"))


def numeric_profile(contacts: DataFrame, cols: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric column, typed."""
    return describe_columns(contacts, cols)


def frequent_education(contacts: DataFrame, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Education levels held by more than ``support`` of all people (exact)."""
    return frequent_values(contacts, "education", support)


def frequent_education_approx(contacts: DataFrame, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Candidate frequent education levels from one bounded-memory pass."""
    return frequent_values_approx(contacts, "education", support)


def _campaign_means() -> list:
    return [
        ratio_half_up_double(F.sum("campaign"), F.count("campaign"), 2).alias("avg_calls_curr"),
        ratio_half_up_double(F.sum("duration"), F.count("duration"), 2).alias("avg_dur"),
        ratio_half_up_double(F.sum("previous"), F.count("previous"), 2).alias("avg_calls_prev"),
    ]


def by_outcome(contacts: DataFrame) -> DataFrame:
    """Per outcome ``y``: customers with a known outcome and exact means rounded to cents."""
    return contacts.groupBy("y").agg(F.count("y").alias("total_customers"), *_campaign_means())


def by_age(contacts: DataFrame) -> DataFrame:
    """The same measures per age, ascending by age."""
    return contacts.groupBy("age").agg(F.count(F.lit(1)).alias("total_customers"), *_campaign_means()).orderBy("age")


def category_distinct_counts(contacts: DataFrame) -> DataFrame:
    """Rows and exact distinct counts of age, job, marital and education."""
    return distinct_counts(contacts, ["age", "job", "marital", "education"])


def job_share(contacts: DataFrame) -> DataFrame:
    """Each job's row count and share of all rows (total as a scalar subquery)."""
    total = contacts.agg(F.count(F.lit(1))).scalar()
    counts = contacts.groupBy("job").agg(F.count(F.lit(1)).alias("people"))
    return counts.withColumn("share", F.col("people") / total)


def outcome_by_job(contacts: DataFrame) -> DataFrame:
    """Calls per job with each outcome as its own column (null where none)."""
    return contacts.groupBy("job").pivot("y", ["yes", "no"]).agg(F.count(F.lit(1)))


def min_max_scale(contacts: DataFrame, cols: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Rescale each column to [0, 1] over the rows without nulls; a constant column gives 0.5."""
    assembled = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="skip").transform(
        contacts.select(*cols)
    )
    model = MinMaxScaler(inputCol="features", outputCol="scaled_vec").fit(assembled)
    return model.transform(assembled).select(vector_to_array("scaled_vec").alias("scaled"))


def marketing_report(spark: SparkSession, contacts: DataFrame, out_dir: str,
                     support: float = DEFAULT_SUPPORT) -> DataFrame:
    """The whole marketing job.

    Writes ``category_counts``, ``numeric_profile``, ``frequent_education`` and
    ``by_age`` below ``out_dir`` and returns the summary by outcome.
    """
    category_counts(contacts).write.mode("overwrite").parquet(f"{out_dir}/category_counts")
    numeric_profile(contacts).write.mode("overwrite").parquet(f"{out_dir}/numeric_profile")
    frequent_education(contacts, support).write.mode("overwrite").parquet(f"{out_dir}/frequent_education")
    by_age(contacts).write.mode("overwrite").parquet(f"{out_dir}/by_age")
    return by_outcome(contacts)


def contacts_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Call records from a ``;``-separated file with a header.

    Columns are taken by position, so the header may use other names (``emp.var.rate``).
    The typed rows are written once, and every later summary reads only its columns.
    """
    return freeze(read_csv(spark, path, sep=";", header=True, schema=BANK_CONTACTS))


def predict_subscription(contacts: DataFrame, out_dir: str, seed: int = 1, trees: int = 10) -> DataFrame:
    """Learn from 70% of the calls with a known outcome who subscribes, and score the others.

    Texts are categories and null is one of them; a missing number is marked as
    such.  Writes ``model``, ``accuracy`` (with the test error) and ``scored`` below
    ``out_dir`` and returns the scored calls.
    """
    texts = [f.name for f in BANK_CONTACTS.fields if isinstance(f.dataType, T.StringType) and f.name != "y"]
    known = contacts.where(F.col("y").isin("yes", "no")).select(
        "y", (F.col("y") == "yes").cast("double").alias("label"),
        *[F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("missing")).alias(c) for c in texts],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_COLUMNS],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC_COLUMNS])
    train, test = random_split(known, [0.7, 0.3], seed)
    categories = StringIndexer(inputCols=texts, outputCols=[f"{c}_index" for c in texts], handleInvalid="keep",
                               stringOrderType="alphabetAsc").fit(train)
    columns = [*categories.getOutputCols(), *NUMERIC_COLUMNS, *[f"{c}_missing" for c in NUMERIC_COLUMNS]]
    # Every category needs a bin of its own, and one is for those that the training part lacks.
    bins = max(32, 1 + max(map(len, categories.labelsArray)))
    forest = RandomForestClassifier(numTrees=trees, seed=seed, maxBins=bins)
    model = Pipeline(stages=[categories, VectorAssembler(inputCols=columns, outputCol="features"), forest]).fit(train)
    # The stored model scores without the summary of its training, which would travel to every task with the plan it came from.
    model.write().overwrite().save(f"{out_dir}/model")
    model = PipelineModel.load(f"{out_dir}/model")
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    scored = model.transform(test).select("y", chance.alias("probability")).withColumn(
        "predicted_y", F.when(F.col("probability") > 0.5, "yes").otherwise("no"))
    scored.write.mode("overwrite").parquet(f"{out_dir}/scored")
    stored = contacts.sparkSession.read.parquet(f"{out_dir}/scored")
    classification_error(stored, "y", "predicted_y").write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    return stored


# ---------------------------------------------------------------- jobs over a folder of tables

def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_contacts")


def marketing_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing_report(spark, _contacts(spark, tables_dir), new_work_dir(spark, "marketing_report"))


def predict_subscription_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_subscription(_contacts(spark, tables_dir), new_work_dir(spark, "subscriptions"))


def category_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_counts(_contacts(spark, tables_dir))


def numeric_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numeric_profile(_contacts(spark, tables_dir))


def frequent_education_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_education(_contacts(spark, tables_dir))


def frequent_education_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_education_approx(_contacts(spark, tables_dir))


def by_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_outcome(_contacts(spark, tables_dir))


def by_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_age(_contacts(spark, tables_dir))


def distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_distinct_counts(_contacts(spark, tables_dir))


def job_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_share(_contacts(spark, tables_dir))


def outcome_by_job_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcome_by_job(_contacts(spark, tables_dir))


def min_max_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return min_max_scale(_contacts(spark, tables_dir))


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _mean_sql(col: str) -> str:
    return (f"CAST(SIGN(SUM({col})) * ((2 * ABS(SUM({col})) * 100 + COUNT({col})) // (2 * COUNT({col}))) "
            f"AS DOUBLE) / 100")


_MEANS_SQL = (f"{_mean_sql('campaign')} AS avg_calls_curr, {_mean_sql('duration')} AS avg_dur, "
              f"{_mean_sql('previous')} AS avg_calls_prev")

BY_OUTCOME_SQL = f"SELECT y, COUNT(y) AS total_customers, {_MEANS_SQL} FROM bank_contacts GROUP BY y"

BY_AGE_SQL = f"SELECT age, COUNT(*) AS total_customers, {_MEANS_SQL} FROM bank_contacts GROUP BY age"

MARKETING_REPORT_SQL = BY_OUTCOME_SQL

CATEGORY_COUNTS_SQL = """
SELECT 'marital' AS column_name, marital AS value, COUNT(*) AS people FROM bank_contacts GROUP BY marital
UNION ALL SELECT 'job', job, COUNT(*) FROM bank_contacts GROUP BY job
UNION ALL SELECT 'education', education, COUNT(*) FROM bank_contacts GROUP BY education"""

NUMERIC_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev, "
    f"CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max FROM bank_contacts"
    for c in NUMERIC_COLUMNS
)

FREQUENT_EDUCATION_SQL = """
SELECT education, COUNT(*) / (SELECT COUNT(*) FROM bank_contacts) AS share
FROM bank_contacts WHERE education IS NOT NULL GROUP BY education
HAVING COUNT(*) / (SELECT COUNT(*) FROM bank_contacts) > 0.3"""

DISTINCT_COUNTS_SQL = """
SELECT COUNT(*) AS "rows", COUNT(DISTINCT age) AS distinct_age, COUNT(DISTINCT job) AS distinct_job,
       COUNT(DISTINCT marital) AS distinct_marital, COUNT(DISTINCT education) AS distinct_education
FROM bank_contacts"""

JOB_SHARE_SQL = """
SELECT job, COUNT(*) AS people, COUNT(*) / (SELECT COUNT(*) FROM bank_contacts) AS share
FROM bank_contacts GROUP BY job"""

OUTCOME_BY_JOB_SQL = """
SELECT job, NULLIF(COUNT(*) FILTER (WHERE y = 'yes'), 0) AS yes, NULLIF(COUNT(*) FILTER (WHERE y = 'no'), 0) AS no
FROM bank_contacts GROUP BY job"""


def _scaled_sql(cols: list[str]) -> str:
    kept = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    bounds = ", ".join(f"MIN({c}) AS lo{i}, MAX({c}) AS hi{i}" for i, c in enumerate(cols))
    items = ", ".join(
        f"CASE WHEN hi{i} = lo{i} THEN 0.5 ELSE CAST({c} - lo{i} AS DOUBLE) / CAST(hi{i} - lo{i} AS DOUBLE) END"
        for i, c in enumerate(cols)
    )
    return (f"WITH k AS (SELECT * FROM bank_contacts WHERE {kept}), b AS (SELECT {bounds} FROM k) "
            f"SELECT [{items}] AS scaled FROM k, b")


MIN_MAX_SCALE_SQL = _scaled_sql(NUMERIC_COLUMNS)
