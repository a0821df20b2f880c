"""The values that the jobs return, against plain Python over the same rows."""

import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.bpe import bpe_round_trip_job
from tessera.llm.language_id import language_job
from tessera.llm.packing import packed_sequences_job
from tessera.llm.quality_classifier import quality_scores_job
from tessera.llm.quality_rules import quality_rules_job
from tessera.llm.substring_dedup import repeated_passages_job

WORD = re.compile(r"[^ \t-\r]+")
PASSAGE = " ".join(f"shared{i}" for i in range(40))
# Made-up texts: none, blank, one passage in two texts and twice in a third, repeated lines and words, other scripts, a long text.
TEXTS = [None, "", " \n ", f"a b\t{PASSAGE} c", f"d {PASSAGE}", f"{PASSAGE} x {PASSAGE}", "#one &two\n#one &two\n\n  é",
         "Every morning the baker opens her small shop and sells warm bread to people who walk past it.", "spam egg ham tea jam " * 9,
         "你好 世界 \U0001f600", " ".join(f"n{i}" for i in range(9000))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "s", "y") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, ids string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_token_digests(spark, tables):
    codec = library("byte_bpe_50k.json")
    got = {r.doc_id: tuple(r)[1:] for r in bpe_round_trip_job(spark, tables).collect()}
    for i, text in enumerate(TEXTS):
        ids = codec.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (len(ids), digest(",".join(map(str, ids))), digest(codec.decode(ids, skip_special_tokens=False)))


def test_packed_pieces(spark, tables):
    codec = library("word_bpe_49k.json")
    pieces = packed_sequences_job(spark, tables).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*codec.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and {r.doc_tokens for r in own} == {len(ids)}
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    for sequence in {r.sequence_id for r in pieces}:
        own = sorted((r for r in pieces if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 4096


def test_kept_passages(spark, tables):
    words = [WORD.findall(t or "") for t in TEXTS]
    windows = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages_job(spark, tables).collect()}
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - 34) if windows[tuple(w[k:k + 35])] > 1 for j in range(35)}
        assert got[i] == (len(w), len(gone), digest(" ".join(x for k, x in enumerate(w) if k not in gone)))


def test_quality_figures(spark, tables):
    got = {r.doc_id: r for r in quality_rules_job(spark, tables).collect()}
    for i, text in enumerate(TEXTS):
        w, lines, r = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)], got[i]
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        n = Counter(windows)
        repeated = len({k + j for k, x in enumerate(windows) if n[x] > 1 for j in range(5)})
        figures = len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == figures
        assert r.base_failed == (len(w) < 10 or 100 * repeated > 20 * len(w)) and not (r.base_failed and r.kept)
    assert got[7].kept


@pytest.mark.parametrize("job", [language_job, quality_scores_job])
def test_scores_of_odd_rows(spark, odd, job):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = job(spark, odd).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in docs.select("doc_id").collect())
    for r in got:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert job is language_job or r.predicted == (r.score >= 0.7)
