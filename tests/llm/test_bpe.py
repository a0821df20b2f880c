import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import bpe
from tessera.llm.bpe import BpeCodec, bpe_tokens, tokenizer_spec


@pytest.fixture(scope="module")
def spec():
    return tokenizer_spec("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


# Made-up texts with odd spacing, scripts, special tokens and very long words.
ODD = ["", " ", "  a  b ", "It's  we'll\n\n x", "a\t b  c d", "<|endoftext|>x<|endoftext|> <|endoftext|", "naïve \U0001f600́ 12345",
       "z" * 3000, "ab" * 700 + "é" * 300, "\x1c \x85 q", "a\r\n  b\r\n", "你好 世界"]


def test_matches_library(spec, library):
    own = BpeCodec(spec)
    for text in ODD:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids, text[:40]
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_matches_library_on_generated_texts(spec, library):
    own = BpeCodec(spec)

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.sampled_from(list(" \n\tab's.12é THE<|>")), max_size=40))
    def same(text):
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids

    same()


def test_rows(spark, spec):
    rows = [(1, "Hello world", "x"), (1, "Hello world", "x"), (None, None, None), (3, "", "y")]
    out = bpe_tokens(spark.createDataFrame(rows, "doc_id long, text string, ids string"), spec, carry=("doc_id", "ids")).collect()
    assert sorted((r.doc_id or 0, list(r.ids), r.decoded) for r in out) == [
        (0, [], ""), (1, [15496, 995], "Hello world"), (1, [15496, 995], "Hello world"), (3, [], "")]
    assert bpe_tokens(spark.createDataFrame([], "doc_id long, text string"), spec).count() == 0


def test_cached_words_stay_bounded(monkeypatch):
    """Long chunks without spaces, made up for the test, are never kept whole, but their words are."""
    monkeypatch.setattr(bpe, "CACHED_CHUNKS", 50)
    codec = BpeCodec(tokenizer_spec("byte_bpe_50k.json"))
    for i in range(40):
        text = ",".join(f"{i}x{k}" for k in range(100))
        assert codec.decode(codec.encode(text)) == text
        assert len(codec._words) <= 50
