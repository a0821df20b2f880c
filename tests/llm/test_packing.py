import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import tokenizer_spec
from tessera.llm.packing import WordTokenizer, fill_windows, pack_sequences, powers_of_two


def test_powers_of_two():
    assert powers_of_two(4096 + 5) == [4096, 4, 1]
    assert powers_of_two(0) == []


def test_windows_keep_the_mixture():
    queues = {"web": [(i, 900) for i in range(600)], "books": [(i, 7000) for i in range(40)], "rare": [(0, 8000)]}
    totals = {s: sum(n for _, n in q) for s, q in queues.items()}
    shares = {s: n / sum(totals.values()) for s, n in totals.items()}
    windows = defaultdict(lambda: defaultdict(int))
    for window, _, source, _, _, n in fill_windows(queues, shares, 4096):
        windows[window][source] += n
    *full, _ = sorted(windows)
    assert all(sum(windows[w].values()) == 4096 for w in full)
    for s, share in shares.items():
        assert all(abs(windows[w][s] - 4096 * share) <= 80 for w in full[1:-2]), s


def test_pieces_rebuild_every_text(spark):
    rng = random.Random(1)
    words = ["alpha", "Beta's", "γάμμα", "12,5", "<|endoftext|>", "é", " x", "##"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 50, 900]))), rng.choice(["a", "a", "b", None]), i) for i in range(200)]
    rows += [(None, None, "b", 0), (7, "alpha " * 9000, "c", 0), (7, "alpha " * 9000, "c", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slice long").withColumn("n", F.monotonically_increasing_id()).repartition(5)
    got = pack_sequences(docs, tokenizer_spec("word_bpe_49k.json"), 2, length=256, carry=("n", "text"), slice_tokens=9000).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length > 0
        texts[r.n, r.text, r.doc_tokens].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(texts) == len(rows)
    for (_, text, n), parts in texts.items():
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(p for _, p in sorted(parts)), "<u4").tolist() == want and n == len(want)
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= 256 and end & (end - 1) == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pack_sequences(docs, tokenizer_spec("word_bpe_49k.json"), 2).count() == 0


def test_words_match_library():
    spec = tokenizer_spec("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    texts = ["Hello, WORLD. it's a.b. x,, é. Été, <|ENDOFTEXT|> <|endoftext|>.", "ΣΑΣ, naïve. İx é. A1. 'S", ""]
    tokenizer, batch = WordTokenizer(spec), pa.array([None, *(t.encode() for t in texts), b" \n"], pa.binary())
    for got in (tokenizer.encode(batch, 2), tokenizer.encode(batch, 2), tokenizer.encode(batch.slice(1), 2)):
        want = [library.encode(t, add_special_tokens=False).ids + [2] for t in ["", *texts, ""]]
        assert [np.frombuffer(g, "<u4").tolist() for g in got.to_pylist()] == want[-len(got):]
    assert len(tokenizer.encode(batch.slice(0, 0), 2)) == 0
