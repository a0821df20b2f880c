"""Rule-based quality filter that runs its cheapest useful rules first.

Each rule looks at one text and says whether it fails.  A text is kept if no
rule fails it, so the order of the rules never changes the verdict, only the
time it takes.  The order comes from a sample: every rule's cost and share of
rejected texts are measured on the executors, and rules run by rejections per
second, stopping at the first that fails.

Null and empty texts have no words and fail the word-count rule.  Repeated rows
get equal verdicts.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import map_texts, read_documents

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")


# Odd factors that mix the hashes of five words into one.
_MIX = (1, 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)


def _numbered(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each pair of numbers below 2**31, the same for equal pairs only."""
    return pd.factorize(a << 31 | b)[0]


class TextView:
    """Figures of one text (UTF-8 bytes), each computed once, when first asked for.

    Words are runs of anything but ASCII white space.
    """

    def __init__(self, data: bytes | None):
        self.data = data or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.data.translate(None, _SPACE + _CONTINUATION))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside five-word windows that the text holds twice or more."""
        if self.n_words < 6:
            return 0
        hashed = np.fromiter(map(hash, self.words), np.int64, self.n_words)
        mixed = sum(hashed[i:len(hashed) - 4 + i] * m for i, m in enumerate(_MIX))
        mixed.sort()
        if (mixed[1:] != mixed[:-1]).all():  # equal windows have equal sums
            return 0
        known: dict[bytes, int] = {}
        one = np.fromiter((known.setdefault(w, len(known)) for w in self.words), np.int64, self.n_words)
        two = _numbered(one[:-1], one[1:])
        five = _numbered(_numbered(two[:-2], two[2:])[:-1], one[4:])
        repeated = np.flatnonzero(np.bincount(five)[five] > 1)
        return int(np.minimum(np.diff(repeated, append=self.n_words), 5).sum())

    @cached_property
    def n_upper(self) -> int:
        return len(self.data) - len(self.data.translate(None, _UPPER))

    @cached_property
    def n_lower(self) -> int:
        return len(self.data) - len(self.data.translate(None, _LOWER))

    @cached_property
    def n_letter_words(self) -> int:
        return sum(1 for w in self.words if _LETTER.search(w))

    @cached_property
    def n_bullet_lines(self) -> int:
        return sum(line.lstrip().startswith((b"-", b"*", b"\xe2\x80\xa2")) for line in self.lines)

    @cached_property
    def n_ellipsis_lines(self) -> int:
        return sum(line.rstrip().endswith((b"...", b"\xe2\x80\xa6")) for line in self.lines)

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before them."""
        return sum(map(bytes.__eq__, self.words, self.words[1:]))

    @cached_property
    def top_word_count(self) -> int:
        return max(Counter(self.words).values(), default=0)


@dataclass(frozen=True)
class Rule:
    """A named test of one text; ``fails`` is true for texts to reject."""
    name: str
    fails: Callable[[TextView], bool]


def too_few_words(t: TextView) -> bool:
    return t.n_words < 10


def repeated_windows(t: TextView) -> bool:
    return 100 * t.n_repeat_words > 20 * t.n_words


def many_symbols(t: TextView) -> bool:
    return 10 * t.n_symbols > t.n_words


def odd_word_length(t: TextView) -> bool:
    return not 2 * t.n_words <= t.word_chars <= 15 * t.n_words


def shouting(t: TextView) -> bool:
    return t.n_upper > t.n_lower


def repeated_lines(t: TextView) -> bool:
    return t.n_dup_lines > 3 and 10 * t.n_dup_lines > 3 * len(t.lines)


def few_letter_words(t: TextView) -> bool:
    return 2 * t.n_letter_words < t.n_words


def stuttering(t: TextView) -> bool:
    return 10 * t.n_stutters > 3 * t.n_words


def mostly_bullets(t: TextView) -> bool:
    return len(t.lines) > 3 and 10 * t.n_bullet_lines > 9 * len(t.lines)


def mostly_cut_lines(t: TextView) -> bool:
    return len(t.lines) > 3 and 10 * t.n_ellipsis_lines > 3 * len(t.lines)


def one_word_dominates(t: TextView) -> bool:
    return t.n_words >= 50 and 10 * t.top_word_count > 3 * t.n_words


RULES = tuple(Rule(f.__name__, f) for f in (
    too_few_words, repeated_windows, many_symbols, odd_word_length, shouting, repeated_lines, few_letter_words,
    stuttering, mostly_bullets, mostly_cut_lines, one_word_dominates))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = (), text: str = "text",
                sample_rows: int = 1000, seed: int = 7) -> list[Rule]:
    """Order ``rules`` by rejections per second, measured on at most ``sample_rows`` random rows.

    ``measures`` are figures that will be computed for every text anyway; they
    are left out of a rule's cost.
    """
    sample = docs.sample(0.05, seed=seed).limit(sample_rows)
    names = [r.name for r in rules]

    def measure(texts):
        cost, failed = [], []
        for data in texts:
            base = {m: getattr(TextView(data), m) for m in measures}
            for rule in rules:
                view = TextView(data)
                vars(view).update(base)
                start = time.perf_counter_ns()
                failed.append(bool(rule.fails(view)))
                cost.append(time.perf_counter_ns() - start)
        k = len(rules)
        return ([[cost[i:i + k] for i in range(0, len(cost), k)], [failed[i:i + k] for i in range(0, len(failed), k)]])

    timed = map_texts(sample, measure, [T.StructField("cost", T.ArrayType(T.LongType())),
                                        T.StructField("failed", T.ArrayType(T.BooleanType()))], text)
    sums = (timed.select(F.posexplode(F.arrays_zip("cost", "failed")).alias("i", "x")).groupBy("i")
            .agg(F.sum("x.cost").alias("cost"), F.sum(F.col("x.failed").cast("long")).alias("failed")).collect())
    worth = {names[r.i]: r.failed / max(r.cost, 1) for r in sums}
    return sorted(rules, key=lambda r: -worth.get(r.name, 0.0))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = (),
                        text: str = "text", carry: Sequence[str] = ("doc_id",), sample_rows: int = 1000) -> DataFrame:
    """Columns ``carry`` of every row with ``measures`` (figures of :class:`TextView`), ``kept`` and ``failed_rule``.

    ``failed_rule`` names the first failing rule in the measured order (null if
    kept); another sample may put another failing rule first.
    """
    ordered = order_rules(docs, rules, measures, text, sample_rows)

    def judge(texts):
        columns = [[] for _ in range(len(measures) + 2)]
        for data in texts:
            view = TextView(data)
            for column, name in zip(columns, measures):
                column.append(getattr(view, name))
            failed = next((r.name for r in ordered if r.fails(view)), None)
            columns[-2].append(failed is None)
            columns[-1].append(failed)
        return columns

    fields = [T.StructField(m, T.LongType()) for m in measures]
    fields += [T.StructField("kept", T.BooleanType()), T.StructField("failed_rule", T.StringType())]
    return map_texts(docs, judge, fields, text, carry)


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol and repetition figures of every document, and whether the rules keep it."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = apply_quality_rules(read_documents(spark, tables_dir), measures=measures)
    return judged.select("doc_id", *measures,
                         ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
                         .alias("base_failed"), "kept")
