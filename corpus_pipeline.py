"""Prepare a text corpus for training: keep good texts, drop copies and repeated passages, pack the rest.

``STAGES`` run in order.  Each takes ``(spark, docs, tables_dir)``, works on all
rows that the stage before it kept, and returns a table that is written as
Parquet and read back for the next one.  All but the last return the columns of
the documents.  ``tables_dir`` holds the ``labels`` that the quality model learns from.

Null and empty texts, like all texts without a letter, go in the language stage at the
latest.  Repeated rows count once after the stage for near copies.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import read_documents
from tessera.llm.bpe import tokenizer_spec
from tessera.llm.language_id import UNKNOWN, identify_languages, train_language_model
from tessera.llm.packing import pack_sequences
from tessera.llm.quality_classifier import GOOD, read_labels, score_quality, train_quality_model
from tessera.llm.simhash import near_duplicates
from tessera.llm.substring_dedup import remove_repeated_passages, text_key
from tessera.session import new_work_dir


def _rows(docs: DataFrame, *without: str) -> DataFrame:
    """Each document as one struct ``row`` beside its ``text``, so that no column clashes with an operator's results."""
    return docs.select(F.struct(*(c for c in docs.columns if c not in without)).alias("row"), "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model scores as good."""
    model = train_quality_model(docs, read_labels(spark, tables_dir))
    return score_quality(_rows(docs), model, carry=["row"]).where(F.col("score") >= GOOD).select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, languages: Collection[str] | None = None) -> DataFrame:
    """Documents predicted to be in one of ``languages``, by default in any that the labelled documents are in.

    Texts without a letter, null texts among them, always go.
    """
    found = identify_languages(_rows(docs), train_language_model(docs), carry=["row"])
    wanted = F.col("lang_pred") != UNKNOWN
    if languages is not None:
        wanted &= F.col("lang_pred").isin(*languages)
    return found.where(wanted).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that repeat an id are told apart by their texts; equal rows count once.
    """
    key = F.struct("doc_id", text_key("text").alias("digest"))
    groups = near_duplicates(docs.select(key.alias("key"), "text"), key="key")
    first = groups.where(F.col("key") == F.col("component_id")).select(F.col("key").alias("kept")).distinct()
    return docs.withColumn("__key", key).join(first.hint("merge"), F.col("__key") == F.col("kept"), "left_semi").dropDuplicates(["__key"]).drop("__key")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that stand anywhere else."""
    cut = remove_repeated_passages(_rows(docs, "text"), carry=["row"]).select("row.*", F.col("kept_text").alias("text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def pack_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return pack_sequences(docs, tokenizer_spec("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_texts),
]


def run(spark: SparkSession, tables_dir: str, languages: Collection[str] | None = None) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; ``languages`` names those to keep, by default all known ones."""
    table = read_documents(spark, tables_dir)
    for _, stage in STAGES:
        if stage is keep_known_languages:
            stage = partial(stage, languages=languages)
        path = new_work_dir(spark, "corpus")
        stage(spark, table, tables_dir).write.parquet(path)
        table = spark.read.parquet(path)
    return table
