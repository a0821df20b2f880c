"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes.  Filters of several widths slide
over the embedded bytes of a window, each keeps its highest response, and a
softmax over those gives the window's languages.  A text's languages are the mean
over all its windows, so whole texts count.  The network is trained here in
numpy, on random windows of a bounded sample of labelled texts.

Texts that are null or hold no letter have no language.  Repeated rows get equal
results, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import bounded_sample, held_out, map_texts, read_documents
from tessera.operators.relational import quoted

WINDOW = 256
WIDTHS = (2, 3, 5)
FILTERS = 8
EMBEDDING = 8
TRAIN_TEXTS = 4000
WINDOWS_PER_TEXT = 2
UNKNOWN = "und"
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def _patches(embedded: np.ndarray, width: int) -> np.ndarray:
    """Every ``width`` neighbouring positions of ``(windows, positions, size)`` side by side."""
    n, length, size = embedded.shape
    return np.concatenate([embedded[:, i:length - width + 1 + i] for i in range(width)], axis=2).reshape(-1, width * size)


@dataclass
class ByteCnn:
    """Byte embedding, one weight matrix per filter width, and the softmax layer."""
    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def _features(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        embedded = self.embedding[windows]
        responses = [(_patches(embedded, w) @ f).reshape(len(windows), -1, f.shape[1]) for w, f in zip(WIDTHS, self.filters)]
        return np.concatenate([r.max(1) for r in responses], axis=1), responses, embedded

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = np.maximum(features, 0) @ self.output + self.bias
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window (rows of ``WINDOW`` bytes)."""
        parts = [self._softmax(self._features(windows[i:i + 64])[0]) for i in range(0, len(windows), 64)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of :meth:`parameters`.

        Only the position with a filter's highest response has a gradient.
        """
        features, responses, embedded = self._features(windows)
        error = self._softmax(features)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.output.T) * (features > 0)
        to_embedding, to_filters, row = np.zeros_like(self.embedding), [], np.arange(len(windows))[:, None, None]
        for k, (width, weights, response) in enumerate(zip(WIDTHS, self.filters, responses)):
            g = back[:, k * FILTERS:(k + 1) * FILTERS]
            at = response.argmax(1)[:, :, None] + np.arange(width)
            to_filters.append(np.einsum("nf,nfwe->wef", g, embedded[row, at]).reshape(weights.shape))
            np.add.at(to_embedding, windows[row, at], np.einsum("nf,wef->nfwe", g, weights.reshape(width, EMBEDDING, FILTERS)))
        return [to_embedding, *to_filters, np.maximum(features, 0).T @ error, error.sum(0)]

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.output, self.bias]


def train(windows: np.ndarray, labels: Sequence[str], epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 5) -> ByteCnn:
    """Fit a network to labelled windows with Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    normal = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    net = ByteCnn(languages, normal(256, EMBEDDING), [normal(w * EMBEDDING, FILTERS) for w in WIDTHS],
                  normal(len(WIDTHS) * FILTERS, len(languages)), np.zeros(len(languages), np.float32))
    mean = [np.zeros_like(p) for p in net.parameters()]
    square = [np.zeros_like(p) for p in net.parameters()]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), batch):
            part, step = order[i:i + batch], step + 1
            for p, g, m, v in zip(net.parameters(), net.gradients(windows[part], y[part]), mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return net


def cut_windows(data: bytes) -> np.ndarray:
    """The text in rows of ``WINDOW`` bytes, ASCII letters in lower case, the last row filled up with zeros."""
    size = max(1, -(-len(data) // WINDOW)) * WINDOW
    return np.frombuffer(data.lower().ljust(size, b"\0"), np.uint8).reshape(-1, WINDOW)


def has_letter(data: bytes | None) -> bool:
    return bool(data) and (bool(_ASCII_LETTER.search(data)) or any(map(str.isalpha, data.decode("utf-8", "replace"))))


def train_language_model(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                         train_texts: int = TRAIN_TEXTS) -> ByteCnn | None:
    """Fit a network on random windows of at most ``train_texts`` labelled texts; ``None`` if there are none.

    Rows that :func:`~tessera.llm.batches.held_out` marks by ``key`` are never used.
    """
    labelled = docs.where(quoted(label).isNotNull() & (F.length(quoted(text)) > 0) & ~held_out(key))
    sample = bounded_sample(labelled.select(quoted(key).alias("key"), quoted(label).alias("lang"), quoted(text).alias("text")), "key", train_texts)

    def pick(texts):
        picked = []
        for data in texts:
            rng = np.random.default_rng(len(data))
            at = rng.integers(0, max(1, len(data) - WINDOW + 1), WINDOWS_PER_TEXT)
            picked.append([cut_windows(data[i:i + WINDOW])[0].tobytes() for i in at] if has_letter(data) else [])
        return [picked]

    rows = map_texts(sample, pick, [T.StructField("windows", T.ArrayType(T.BinaryType()))], carry=["lang"]).collect()
    pairs = [(w, r.lang) for r in rows for w in r.windows]
    if not pairs:
        return None
    windows = np.frombuffer(b"".join(bytes(w) for w, _ in pairs), np.uint8).reshape(-1, WINDOW)
    return train(windows, [lang for _, lang in pairs])


def identify_languages(docs: DataFrame, model: ByteCnn | None, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` of every row with ``lang_pred`` and its ``score`` from 0 to 1.

    Texts that are null or hold no letter are ``und`` with score 0, as are all
    texts if there is no model.
    """

    def run(texts):
        known = [i for i, t in enumerate(texts) if model and has_letter(t)]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known:
            windows = [cut_windows(texts[i]) for i in known]
            starts = np.cumsum([0, *map(len, windows)])[:-1]
            # Each window counts by the bytes of text in it.
            sizes = np.concatenate([np.minimum(WINDOW, len(texts[i]) - WINDOW * np.arange(len(w))) for i, w in zip(known, windows)])
            shares = np.add.reduceat(model.probabilities(np.concatenate(windows)) * sizes[:, None], starts, axis=0)
            shares /= np.add.reduceat(sizes, starts)[:, None]
            for i, best, score in zip(known, shares.argmax(1), shares.max(1)):
                names[i], scores[i] = model.languages[best], min(1.0, float(score))
        return [names, scores]

    return map_texts(docs, run, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], text, carry)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a network trained on three quarters of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    found = identify_languages(docs, train_language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
