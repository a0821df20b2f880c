"""Word and character counts over lines of text.

Tokens are exploded inside the JVM and counted with partial aggregation, so
a very common token or a line of thousands of words costs no more than its
share of the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_text
from tessera.operators.frequent import frequent_values
from tessera.sources.files import read_text
from tessera.sources.tables import read_table


def tokens(lines: DataFrame, col: str = "value", sep: str = " ") -> DataFrame:
    """One row per token of every line, split on a literal separator.

    Empty tokens are kept: a doubled space gives one, an empty line gives one.
    Case, punctuation, tabs and Unicode are left as they are.
    """
    return lines.select(F.explode(split_text(col, sep)).alias("word"))


def word_count(lines: DataFrame, col: str = "value", sep: str = " ") -> DataFrame:
    """Occurrences of each token over all lines, case-sensitive."""
    return tokens(lines, col, sep).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def char_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each Unicode code point over all lines."""
    chars = lines.select(F.explode(F.split(F.col(col), "", -1)).alias("ch")).where(F.col("ch") != F.lit(""))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("count"))


def frequent_word_pairs(lines: DataFrame, support: float = 0.0005, col: str = "value", sep: str = " ") -> DataFrame:
    """Neighbouring words of one line that make up more than ``support`` of all pairs, with exact counts.

    Empty tokens are left out first, so extra spaces don't part two words.
    """
    words = F.filter(split_text(col, sep), lambda w: w != F.lit(""))
    pairs = F.arrays_zip(F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))).alias("word"),
                         F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))).alias("next_word"))
    return frequent_values(lines.select(words.alias("words")).select(F.inline(pairs).alias("word", "next_word")), ["word", "next_word"], support)


def word_count_file(spark: SparkSession, path: str) -> DataFrame:
    """The word-count job over a plain text file or folder."""
    return word_count(read_text(spark, path))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(read_table(spark, tables_dir, "text_lines"))


def char_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return char_count(read_table(spark, tables_dir, "text_lines"))


def frequent_word_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_word_pairs(read_table(spark, tables_dir, "text_lines"))


WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word"""

CHAR_COUNT_SQL = """
SELECT ch, COUNT(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '(?s).')) AS ch FROM text_lines) GROUP BY ch"""

FREQUENT_WORD_PAIRS_SQL = """
WITH lines AS (SELECT [w FOR w IN string_split(value, ' ') IF w <> ''] AS w FROM text_lines),
pairs AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM lines WHERE len(w) > 1)
SELECT word, next_word, COUNT(*) AS count FROM pairs GROUP BY ALL
HAVING COUNT(*) > 0.0005 * (SELECT COUNT(*) FROM pairs)"""
