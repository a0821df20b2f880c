"""Main text of web pages, by boosted trees over the nodes of the page.

The trees judge every block and text of a page by its kind, names, size, links,
place and neighbours.  Judged one by one, nodes could contradict each other: a
dropped box with a kept paragraph, say.  So a page is decoded as a whole.  On any
way from the root down, nodes are first outside the article, then inside, then
perhaps cut out of it, and never turn back; the likeliest such labelling is found
from the leaves up.

The trees are trained once per process on composed pages whose parts are known
(:mod:`tessera.llm.page_layouts`).  Null and empty pages have an empty text, and so
have pages without an article.  Repeated rows each give their row; an empty table
gives none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import map_texts
from tessera.llm.boosted_trees import BoostedTrees, fit_trees
from tessera.llm.html_nodes import Nodes, by_depth, features
from tessera.llm.page_layouts import labelled_pages

TRAINING_PAGES = 600
# Log odds that speak against a change between outside, inside and cut out.
CHANGE = 1.0
PAGES_AT_ONCE = 500


@lru_cache(maxsize=1)
def article_model(pages: int = TRAINING_PAGES, seed: int = 7) -> BoostedTrees:
    """Trees trained on composed pages; a node is positive if most characters below it belong to the article."""
    nodes, (htmls, labels) = Nodes(), labelled_pages(pages, seed)
    for page in htmls:
        nodes.add_page(page)
    chars, x = features(nodes)
    of_article = np.zeros(len(x))
    texts = [i for i, t in enumerate(nodes.texts) if t]
    of_article[texts] = np.concatenate([np.array(page, float) for page in labels]) * chars[texts]
    sums = np.concatenate([[0], np.cumsum(of_article)])
    share = (sums[nodes.end] - sums[:-1]) / np.maximum(chars, 1)
    return fit_trees(x[chars > 0], (share > 0.5)[chars > 0].astype(float), trees=40)


def inside_article(nodes: Nodes, chars: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Which nodes lie inside the article, by the likeliest labelling without contradictions."""
    parent, levels = np.array(nodes.parent, np.int64), by_depth(np.array(nodes.depth, np.int64))
    odds = np.where(chars > 0, log_odds, 0)
    # Gain of each state of a node and all below it, against calling them all no part of the article.
    outside, inside = np.zeros(len(odds)), odds.copy()
    for level in reversed(levels[1:]):
        np.add.at(outside, parent[level], np.maximum(outside[level], inside[level] - CHANGE))
        np.add.at(inside, parent[level], np.maximum(inside[level], -CHANGE))
    state = np.zeros(len(odds), np.int8)  # 0 outside, 1 inside, 2 cut out
    for i, level in enumerate(levels):
        above = state[parent[level]] if i else np.zeros(len(level), np.int8)
        enters, stays = inside[level] - CHANGE > outside[level], inside[level] >= -CHANGE
        state[level] = np.where(above == 0, enters, np.where(above == 1, np.where(stays, 1, 2), 2))
    return state == 1


def main_texts(pages: Sequence[str], model: BoostedTrees) -> Iterator[str]:
    """The article of each page: one line for each block, white space as single spaces."""
    nodes = Nodes()
    for page in pages:
        nodes.add_page(page)
    if not pages:
        return
    chars, x = features(nodes)
    kept = inside_article(nodes, chars, model.log_odds(x)).tolist()
    for start, end in zip(nodes.roots, [*nodes.roots[1:], len(kept)]):
        yield "\n".join(t for t, k in zip(nodes.texts[start:end], kept[start:end]) if k and t)


def extract_articles(pages: DataFrame, html: str = "html", carry: Sequence[str] = ("page_id", "url"), name: str = "text") -> DataFrame:
    """Columns ``carry`` of every row with the main text of its page as ``name``."""
    model = article_model()

    def run(texts: list[bytes | None]) -> list[list[str]]:
        decoded = [(t or b"").decode("utf-8", "replace") for t in texts]
        return [[text for i in range(0, len(decoded), PAGES_AT_ONCE) for text in main_texts(decoded[i:i + PAGES_AT_ONCE], model)]]

    return map_texts(pages, run, [T.StructField(name, T.StringType())], html, carry)


def page_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored web page, and its length."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    return extract_articles(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
