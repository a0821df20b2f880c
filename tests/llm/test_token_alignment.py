import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import token_alignment
from tessera.llm.bpe import byte_symbols
from tessera.llm.token_alignment import align_tokens, aligned_tokens_job, piece_model, tokenizer_spec

# Texts made up for the test: marks, runs of spaces, odd characters, special tokens' strings, and text that pieces change.
TEXTS = ["The unbelievable cat sat on the mat, didn't it?", "  two  spaces\n\n\tand lines  ", "naïve café 東京 🙂 résumé", "<|endoftext|> <s> </s> <0x41>",
         "a b\x00c\x1fd\x85e", "a ▁ b", None, "", " ", "x", "12345 67.89", "The cat sat on the mat", "The cat sat on the mat", "ABC" * 400,
         "word " * 900 + "end"]


def slow(texts):
    """Tokens with their byte ranges one by one, from the libraries."""
    library = Tokenizer.from_str(tokenizer_spec("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model("piece_bpe_32k.model"))
    symbols = byte_symbols()
    rows, counts = [], Counter()
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text or "")
        ends = []
        for ids, spell in ((a, lambda i: bytes(symbols[c] for c in library.id_to_token(i))),
                           (b, lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())):
            data, at = b"", []
            for i in ids:
                data += spell(i)
                at.append(len(data))
            ends.append(at)
            if text and data != b" " + text.encode():
                a = b = []
        if not a or not b:
            rows.append(([], [], [], []))
            continue
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([i for i, e in zip(a, ends[0]) if lo < e <= hi], [i for i, e in zip(b, ends[1]) if lo < e <= hi]) for lo, hi in zip([0, *cuts], cuts)]
        links = [(x[-1], y[-1]) for x, y in groups]
        counts.update(links)
        rows.append((a, b, groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    text_of = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    return [(len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(text_of(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in rows]


@pytest.mark.parametrize("common", [200_000, 1, 20])
def test_matches_tokens_aligned_one_by_one(spark, tmp_path, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in aligned_tokens_job(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(TEXTS))] == slow(TEXTS)
    assert got[5][0] == 0 and got[0][0] > 0


def test_cutting_long_texts_changes_nothing(monkeypatch):
    align = token_alignment.aligner(tokenizer_spec("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model"))
    whole = list(align.whole([t or "" for t in TEXTS]))
    monkeypatch.setattr(token_alignment, "SEGMENT_CHARS", 7)
    for one, other in zip(whole, align.whole([t or "" for t in TEXTS])):
        assert one[:3] == other[:3] and one[3].tolist() == other[3].tolist()


def test_very_long_runs(spark):
    """Runs of one character that a pattern or a heap could choke on."""
    texts = [" " * 1_500_000, "a" * 100_000, "\n" * 5000 + "x"]
    rows = align_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_spec("byte_bpe_50k.json"),
                        piece_model("piece_bpe_32k.model")).collect()
    assert all(r.n_a and r.n_b and r.links for r in rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(empty, tokenizer_spec("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model")).count() == 0
