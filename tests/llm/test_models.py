import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.batches import held_out
from tessera.llm.language_id import WINDOW, cut_windows, identify_languages, train, train_language_model
from tessera.llm.quality_classifier import estimate_prior, fit_nonnegative, score_quality, train_quality_model

# Made-up words in the manner of four languages, and the same words spoilt.
SYLLABLES = {"en": "the ing er th ou and sh".split(), "de": "sch ung ein ä ge ich zu".split(), "fr": "eau é oi que è ment".split(), "es": "ción os ñ ar la ez".split()}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def spoil(text):
    return " ".join(w + "###" for w in text.split())


def corpus(spark, n=1200):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        lang, bad = rng.choice(list(SYLLABLES)), rng.random() < 0.2
        text = sentence(rng, lang, rng.choice([8, 40, 300]))
        rows.append((i, spoil(text) if bad else text, lang if rng.random() < 0.8 else None, lang, int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string, quality int")


ODD = [(None, None), (1, ""), (2, " 12 + 3"), (3, "the " * 100_000), (3, "the " * 100_000), (4, "é")]


def test_network_gradients():
    rng = np.random.default_rng(1)
    windows, labels = rng.integers(0, 256, (12, WINDOW)).astype(np.uint8), np.arange(12) % 3
    net = train(windows, [str(x) for x in labels], epochs=1)
    for p in net.parameters():
        p *= 0.5
    loss = lambda: -np.log(net.probabilities(windows)[np.arange(12), labels].astype(float)).mean()
    for p, g in zip(net.parameters(), net.gradients(windows, labels)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old, step = p[at], 1e-2
        p[at] = old + step
        up = loss()
        p[at] = old - step
        slope = (up - loss()) / (2 * step)
        p[at] = old
        assert abs(slope - g[at]) <= 0.1 * abs(g[at]) + 1e-3


def test_languages(spark):
    docs = corpus(spark)
    model = train_language_model(docs)
    found = identify_languages(docs, model, carry=("doc_id", "truth")).where(held_out())
    right, n = found.agg(F.sum((F.col("truth") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right >= 0.98 * n
    odd = identify_languages(spark.createDataFrame([(*r, 1.0) for r in ODD], "doc_id long, text string, score double"), model, carry=("doc_id", "score")).collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False, False, False]
    assert all(0 <= r.score <= 1 for r in odd) and odd[3] == odd[4]
    assert cut_windows(b"A" * (WINDOW + 1)).shape == (2, WINDOW)
    assert train_language_model(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(docs.limit(5), None).collect()} == {"und"}


def test_quality(spark):
    docs = corpus(spark)
    labels = docs.where("doc_id % 3 = 0").select("doc_id", "quality")
    model = train_quality_model(docs, labels.union(labels).union(spark.createDataFrame([(None, 1), (5, None)], "doc_id long, quality int")))
    assert 0.7 < model.prior < 0.9
    found = score_quality(docs, model, carry=("doc_id", "quality")).where(held_out())
    right, n = found.agg(F.sum(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert n > 200 and right >= 0.97 * n
    odd = score_quality(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd) and odd[0].score == odd[1].score
    assert train_quality_model(docs.limit(0), labels) is None and train_quality_model(docs, labels.limit(0)) is None


def test_prior_and_risk():
    rng = np.random.default_rng(2)
    draw = lambda n, at: np.c_[rng.normal(at, 1, n), np.ones(n)]
    good, mixed = draw(3000, 3), np.r_[draw(2100, 3), draw(900, -3)]
    first = fit_nonnegative(good, mixed, 0.5)
    prior = estimate_prior(good @ first, mixed @ first)
    assert abs(prior - 0.7) < 0.05
    calls = mixed @ fit_nonnegative(good, mixed, prior) > 0
    assert calls[:2100].mean() > 0.97 and calls[2100:].mean() < 0.03
