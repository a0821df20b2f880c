import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from tessera.plans import points
from tessera.sources.tables import read_table


@pytest.mark.parametrize("job,sql", [
    (points.categorical_slots_job, points.CATEGORICAL_SLOTS_SQL),
    (points.classification_error_rule_job, points.CLASSIFICATION_ERROR_RULE_SQL),
])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def _dense(lines):
    out = []
    for line in lines:
        parts = line.split()
        vec = np.zeros(points.NUM_FEATURES)
        for tok in parts[1:]:
            i, v = tok.split(":")
            vec[int(i) - 1] = float(v)
        out.append((float(parts[0]), vec))
    return out


def test_tree_regression_beats_mean(spark, sf001):
    preds, err = points.tree_regression(read_table(spark, sf001, "labelled_points"))
    rows = preds.collect()
    n_lines = read_table(spark, sf001, "labelled_points").count()
    assert abs(len(rows) / n_lines - 0.3) < 0.08
    assert all(0.0 <= r.prediction <= 1.0 for r in rows)
    labels = np.array([r.label for r in rows])
    baseline = np.sqrt(np.mean((labels - labels.mean()) ** 2))
    assert err.first().rmse < baseline


def test_forest_beats_majority(spark, sf001):
    preds, acc, model = points.forest_classification(read_table(spark, sf001, "labelled_points"))
    rows = preds.collect()
    assert {r.predicted_label for r in rows} <= {0.0, 1.0}
    labels = [r.label for r in rows]
    majority = max(labels.count(0.0), labels.count(1.0)) / len(labels)
    assert acc.first().accuracy > majority
    rules = points.forest_rules(spark, model).collect()
    assert len(rules) == 10 and all("If (feature" in r.rules or "Predict" in r.rules for r in rules)


def test_kmeans_is_a_fixed_point(spark, sf001):
    lines = read_table(spark, sf001, "labelled_points")
    out = points.kmeans_points(lines).collect()
    data = np.array([v for _, v in _dense([r.line for r in lines.collect()])])
    centres = np.array([r.center for r in out])
    assert sum(r.size for r in out) == len(data) and len(out) <= 2
    nearest = np.argmin(((data[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)
    for i, r in enumerate(out):
        members = data[nearest == i]
        assert len(members) == r.size
        assert np.allclose(members.mean(0), centres[i], rtol=1e-4, atol=1e-6)


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    lines = []
    for i in range(60):
        label = i % 2
        entries = sorted(rng.choice(np.arange(1, 121), size=5, replace=False))
        lines.append(f"{label} " + " ".join(f"{j}:{rng.integers(1, 5) + 10 * label}" for j in entries))
    lines.append(lines[0])  # a repeated line counts twice
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = points.silhouette_by_label(df).first().silhouette
    data = _dense(lines)
    y = np.array([d[0] for d in data])
    x = np.array([d[1] for d in data])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    scores = []
    for i in range(len(x)):
        same = (y == y[i])
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, y == c].mean() for c in set(y) if c != y[i])
        scores.append((b - a) / max(a, b))
    assert got == pytest.approx(np.mean(scores), rel=1e-6)
