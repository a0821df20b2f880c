"""Labelled sparse points: parsing, categorical slots, trees, forests and clustering.

Lines are parsed into dense vectors by JVM expressions.  Splits are labelled
by a seeded hash of each line and its position in the file scan, so a
retried task or a re-planned stage cannot move a line between parts.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.ml.features import dense_from_entries, libsvm_entries, libsvm_label
from tessera.ml.metrics import classification_error, rmse, silhouette
from tessera.ml.models import fit_forest_classifier, fit_kmeans, fit_tree_regressor
from tessera.operators.layout import freeze
from tessera.operators.sampling import hash_split
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

NUM_FEATURES = 120
MAX_CATEGORIES = 4
SPLIT_SEED = 1
MODEL_SEED = 1


def _parse(lines: DataFrame, num_features: int) -> DataFrame:
    """``pos`` (stable scan position), ``line``, ``label``, ``entries`` and dense ``features``."""
    staged = lines.select(
        F.monotonically_increasing_id().alias("pos"), "line",
        libsvm_label("line").alias("label"), libsvm_entries("line").alias("entries"),
    )
    return staged.withColumn("features", array_to_vector(dense_from_entries(F.col("entries"), num_features)))


def split_points(points: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Label each point 'train' (70%) or 'test' (30%); the result is frozen so
    the model's many passes read it once computed."""
    return freeze(hash_split(points, [0.7, 0.3], seed, ["train", "test"], ["line", "pos"]))


def categorical_slots(lines: DataFrame, num_features: int = NUM_FEATURES,
                      max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Slots (from 0) with at most ``max_categories`` distinct values, and a
    category number per value in ascending order.

    Works on the sparse entries: an absent entry counts as the value 0, which
    a slot holds whenever fewer lines carry it than there are lines.
    """
    spark = lines.sparkSession
    entries = _parse(lines, num_features).select(F.explode("entries").alias("e")).select(
        F.col("e.slot").alias("slot"), F.col("e.value").alias("value")
    )
    total = lines.agg(F.count(F.lit(1))).scalar()
    slots = spark.range(num_features).select(F.col("id").cast("int").alias("slot"))
    carried = entries.groupBy("slot").agg(F.count(F.lit(1)).alias("carried"))
    zeros = slots.join(carried, "slot", "left").where(F.coalesce(F.col("carried"), F.lit(0)) < total).select(
        "slot", F.lit(0.0).alias("value")
    )
    values = entries.union(zeros).distinct()
    small = values.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max_categories)
    kept = values.join(small.select("slot"), "slot")
    ranked = kept.withColumn("category", F.row_number().over(Window.partitionBy("slot").orderBy("value")) - 1)
    return ranked.select(F.col("slot").cast("int"), "value", F.col("category").cast("int"))


def tree_regression(lines: DataFrame, max_depth: int = 5, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Fit a regression tree on 70% of the points; return held-out predictions and their rmse."""
    parts = split_points(_parse(lines, NUM_FEATURES), seed)
    train = parts.where(F.col("split") == "train")
    test = parts.where(F.col("split") == "test")
    model = fit_tree_regressor(train, parts, max_depth, MAX_CATEGORIES, MODEL_SEED)
    predictions = model.transform(test).select("label", F.col("prediction").cast("double"))
    return predictions, rmse(predictions)


def forest_classification(lines: DataFrame, trees: int = 10, seed: int = SPLIT_SEED):
    """Fit a random forest on 70% of the points.

    Returns held-out ``(label, predicted_label)``, their accuracy and error,
    and the fitted pipeline.
    """
    parts = split_points(_parse(lines, NUM_FEATURES), seed)
    train = parts.where(F.col("split") == "train")
    test = parts.where(F.col("split") == "test")
    model = fit_forest_classifier(train, parts, trees, MAX_CATEGORIES, MODEL_SEED)
    scored = model.transform(test)
    predictions = scored.select("label", F.col("predicted_text").cast("double").alias("predicted_label"))
    return predictions, classification_error(predictions, "label", "predicted_label"), model


def forest_rules(spark: SparkSession, model) -> DataFrame:
    """The fitted decision rules, one row per tree (a handful of rows from the model)."""
    forest = model.stages[2]
    rows = [(i, t.numNodes, t.depth, t.toDebugString) for i, t in enumerate(forest.trees)]
    return spark.createDataFrame(rows, "tree INT, nodes INT, depth INT, rules STRING")


def kmeans_points(lines: DataFrame, k: int = 2, seed: int = 1) -> DataFrame:
    """Cluster ids, sizes and centres of the points (labels ignored)."""
    points = freeze(_parse(lines, NUM_FEATURES).select("features"))
    model = fit_kmeans(points, k, seed)
    sizes = model.transform(points).groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size")
    )
    spark = lines.sparkSession
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster INT, center ARRAY<DOUBLE>",
    )
    return sizes.join(centres, "cluster").select("cluster", "size", "center")


def silhouette_by_label(lines: DataFrame) -> DataFrame:
    """Mean silhouette when each point's label is its cluster."""
    points = _parse(lines, NUM_FEATURES).select("features", F.col("label"))
    value = silhouette(points, "features", "label")
    return lines.sparkSession.createDataFrame([(float(value),)], "silhouette DOUBLE")


def rule_predictions(lines: DataFrame, min_entries: int = 19) -> DataFrame:
    """Stand-in predictions: 1 when a line has at least ``min_entries`` entries, else 0."""
    parsed = lines.select(libsvm_label("line").alias("label"), F.size(libsvm_entries("line")).alias("n"))
    return parsed.select("label", F.when(F.col("n") >= min_entries, 1.0).otherwise(0.0).alias("prediction"))


# ---------------------------------------------------------------- jobs over a folder of tables

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_points")


def categorical_slots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categorical_slots(_lines(spark, tables_dir))


def tree_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    predictions, error = tree_regression(_lines(spark, tables_dir))
    error.write.mode("overwrite").parquet(new_work_dir(spark, "tree_rmse"))
    return predictions


def forest_classification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    predictions, accuracy, _ = forest_classification(_lines(spark, tables_dir))
    accuracy.write.mode("overwrite").parquet(new_work_dir(spark, "forest_accuracy"))
    return predictions


def forest_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, model = forest_classification(_lines(spark, tables_dir))
    return forest_rules(spark, model)


def kmeans_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans_points(_lines(spark, tables_dir))


def silhouette_by_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silhouette_by_label(_lines(spark, tables_dir))


def classification_error_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_error(rule_predictions(_lines(spark, tables_dir)))


# ---------------------------------------------------------------- expected results as DuckDB SQL

_ENTRIES_CTE = """l AS (SELECT row_number() OVER () AS rid, line FROM labelled_points),
t AS (SELECT rid, unnest(string_split(trim(line), ' ')[2:]) AS tok FROM l),
e AS (SELECT rid, CAST(split_part(tok, ':', 1) AS INTEGER) - 1 AS slot,
             CAST(split_part(tok, ':', 2) AS DOUBLE) AS value FROM t WHERE tok <> '')"""

CATEGORICAL_SLOTS_SQL = "WITH " + _ENTRIES_CTE + """,
c AS (SELECT s.range AS slot, COUNT(e.rid) AS carried FROM range(120) s LEFT JOIN e ON s.range = e.slot
      GROUP BY s.range),
v AS (SELECT DISTINCT slot, value FROM e
      UNION SELECT slot, 0.0 FROM c WHERE carried < (SELECT COUNT(*) FROM labelled_points)),
k AS (SELECT slot FROM v GROUP BY slot HAVING COUNT(*) <= 4)
SELECT CAST(slot AS INTEGER) AS slot, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY slot ORDER BY value) - 1 AS INTEGER) AS category
FROM v WHERE slot IN (SELECT slot FROM k)"""

CLASSIFICATION_ERROR_RULE_SQL = """
WITH p AS (SELECT CAST(string_split(trim(line), ' ')[1] AS DOUBLE) AS label,
                  CASE WHEN len(list_filter(string_split(trim(line), ' ')[2:], lambda x: x <> '')) >= 19
                       THEN 1.0 ELSE 0.0 END AS prediction
           FROM labelled_points)
SELECT AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       1.0 - AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS test_error
FROM p"""
