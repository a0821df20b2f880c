"""Quality classifier learned from trusted good texts and unlabelled web text.

Bad texts are rarely labelled, so none are used.  The risk of calling a text bad
is estimated from unlabelled texts minus the part that good texts contribute,
which is known once the share of good texts among the unlabelled (the class
prior) is.  A flexible model can push that difference below zero, where it means
nothing; the non-negative risk then takes a step back instead.

The prior comes from the data: above a cut that keeps most good texts, the share
of unlabelled texts divided by the share of good ones is at least the prior, and
comes close to it where bad texts fall below the cut.

Scores depend on the text alone.  Null and empty texts are scored as texts
without words.  Repeated rows get equal scores, and an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import bounded_sample, held_out, map_texts, read_documents
from tessera.llm.quality_rules import TextView
from tessera.operators.relational import quoted

TRAIN_TEXTS = 10_000
GOOD = 0.7
_ENDS = b".,;:!?"


def features(data: bytes | None) -> list[float]:
    """Shares of odd words, characters and lines in one text, with small shares spread out."""
    t = TextView(data)
    n, lines = max(1, t.n_words), max(1, len(t.lines))
    count = lambda chars: len(t.data) - len(t.data.translate(None, chars))
    shares = (t.n_symbols / n, count(b"!") / n, count(b"|") / n, count(_ENDS) / n,
              t.n_upper / max(1, t.n_upper + t.n_lower), t.n_repeat_words / n, t.n_stutters / n, t.n_dup_lines / lines,
              1 - t.n_letter_words / n, 1 - len(set(t.words)) / n, t.top_word_count / n)
    length = t.word_chars / n
    return [float(np.log1p(20 * s)) for s in shares] + [abs(length - 6) / 6, np.log1p(t.n_words), 1.0]


@dataclass
class QualityModel:
    """Linear weights over scaled :func:`features`, and the estimated share of good texts."""
    weights: np.ndarray
    scale: np.ndarray
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x / self.scale @ self.weights, -50, 50)))


def fit_nonnegative(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800, rate: float = 0.05,
                    decay: float = 1e-3) -> np.ndarray:
    """Weights that minimise the non-negative risk with the logistic loss."""
    w = np.zeros(good.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    for step in range(1, steps + 1):
        zg, zu = good @ w, unlabelled @ w
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zg).mean()
        to_bad = (sigmoid(zu) @ unlabelled) / len(zu) - prior * (sigmoid(zg) @ good) / len(zg)
        to_good = -prior * (sigmoid(-zg) @ good) / len(zg)
        gradient = (to_good + to_bad if bad_risk >= 0 else -to_bad) + decay * w
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient ** 2 - square)
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, least_kept: float = 0.9) -> float:
    """Upper bound of the share of good texts among the unlabelled, from the scores of both."""
    cuts = np.quantile(good, np.linspace(0, 1 - least_kept, 50))
    kept_good = np.array([(good >= c).mean() for c in cuts])
    kept_all = np.array([(unlabelled >= c).mean() for c in cuts])
    return float(np.clip((kept_all / kept_good).min(), 0.01, 0.99))


def train_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text",
                        train_texts: int = TRAIN_TEXTS) -> QualityModel | None:
    """Fit on at most ``train_texts`` good and as many unlabelled texts; ``None`` if either kind is missing.

    A text is good if all its labels are 1.  Rows that
    :func:`~tessera.llm.batches.held_out` marks by ``key`` are never used.
    """
    marks = labels.groupBy(quoted(key).alias("k")).agg(F.min(quoted(label)).alias("good"), F.count(quoted(label)).alias("n"))
    ids = docs.where(~held_out(key)).select(quoted(key).alias("id")).where("id IS NOT NULL").distinct()
    known = ids.join(marks, F.col("id") == F.col("k"), "left")
    pick = lambda rows, good: bounded_sample(rows.select("id", F.lit(good).alias("good")), "id", train_texts)
    sample = pick(known.where("good = 1"), True).union(pick(known.where("coalesce(n, 0) = 0"), False))
    # The sample's size is bounded, so it can be broadcast.
    texts = docs.select(quoted(key).alias("k"), quoted(text).alias("text")).join(F.broadcast(sample), F.col("k") == F.col("id"))
    rows = map_texts(texts, lambda ts: [list(map(features, ts))], [T.StructField("x", T.ArrayType(T.DoubleType()))], carry=["good"]).collect()
    good, unlabelled = (np.array([r.x for r in rows if r.good is kind]) for kind in (True, False))
    if not len(good) or not len(unlabelled):
        return None
    scale = np.concatenate([good, unlabelled]).std(0) + 0.05
    scale[-1] = 1
    first = fit_nonnegative(good / scale, unlabelled / scale, 0.5)
    prior = estimate_prior(good / scale @ first, unlabelled / scale @ first)
    return QualityModel(fit_nonnegative(good / scale, unlabelled / scale, prior), scale, prior)


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` of every row with ``score``, near 1 for good texts; without a model every text scores 1."""

    def run(texts):
        return [model.scores(np.array(list(map(features, texts)))).tolist() if model else [1.0] * len(texts)]

    return map_texts(docs, run, [T.StructField("score", T.DoubleType())], text, carry)


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model trained on three quarters of the documents."""
    docs = read_documents(spark, tables_dir)
    scored = score_quality(docs, train_quality_model(docs, read_labels(spark, tables_dir)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
