"""Byte-level BPE encoding and decoding of whole texts from a tokenizer file.

A word's parts and the merge ranks of neighbouring parts lie in two short
arrays.  The smallest rank is found by a scan, its boundary is deleted, and
only the two ranks beside it are looked up again.  Words longer than
``LONG_WORD`` bytes take a heap of ranks instead, because repeated scans would
grow with the square of their length.  Both give the same tokens.

Null texts are encoded like empty ones: no tokens.  Special tokens that occur
in a text become their own id, as the ``tokenizers`` library does.  Repeated rows
get equal tokens, and an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import map_texts, read_documents

LONG_WORD = 200
CACHED_CHUNKS = 300_000
_NO_MERGE = 1 << 60
# The split pattern of byte-level BPE with this family of vocabularies.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_PAIRED_SPACE = re.compile(r"(?:^|\s) | (?:\s|$)")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeCodec:
    """Encoder and decoder for one tokenizer file (its JSON text)."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        symbols, vocab = byte_symbols(), parsed["model"]["vocab"]
        self.token_bytes = {i: bytes(symbols[c] for c in token) for token, i in vocab.items()}
        self.byte_ids = [0] * 256
        for i, token in self.token_bytes.items():
            if len(token) == 1:
                self.byte_ids[token[0]] = i
        # ranks[a][b]: rank of merging token a with the token b after it; merged[rank]: the token that this makes.
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 1)]
        self.merged: list[int] = []
        for rank, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]):
            self.ranks[vocab[a]][vocab[b]] = rank
            self.merged.append(vocab[a + b])
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._chunks: dict[str, tuple[int, ...]] = {}
        self._older_chunks: dict[str, tuple[int, ...]] = {}
        self._words: dict[str, list[int]] = {}

    def _rank(self, a: int, b: int) -> int:
        return self.ranks[a].get(b, _NO_MERGE)

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > LONG_WORD:
            return self._encode_long(parts)
        merged, ranks_after = self.merged, self.ranks
        ranks = [ranks_after[a].get(b, _NO_MERGE) for a, b in zip(parts, parts[1:])]
        ranks.append(_NO_MERGE)  # the last part has none after it
        while (best := min(ranks)) != _NO_MERGE:
            i = ranks.index(best)
            made = parts[i] = merged[best]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = ranks_after[parts[i - 1]].get(made, _NO_MERGE)
            if i + 1 < len(parts):
                ranks[i] = ranks_after[made].get(parts[i + 1], _NO_MERGE)
        return parts

    def _encode_long(self, parts: list[int]) -> list[int]:
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(self._rank(parts[i], parts[i + 1]), i, parts[i], parts[i + 1]) for i in range(n - 1)]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            if rank == _NO_MERGE:
                break
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                heapq.heappush(heap, (self._rank(parts[i], parts[after[i]]), i, parts[i], parts[after[i]]))
            if before[i] >= 0:
                h = before[i]
                heapq.heappush(heap, (self._rank(parts[h], parts[i]), h, parts[h], parts[i]))
        return [p for p in parts if p >= 0]

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of a chunk that is not among the latest; chunks met again stay known when the cache is full."""
        if len(self._chunks) >= CACHED_CHUNKS:
            self._older_chunks = dict(self._chunks)
            self._chunks.clear()
            self._words.clear()
        ids = self._older_chunks.get(chunk)
        if ids is None:
            words = [chunk] if chunk.removeprefix(" ").isalpha() else _WORDS.findall(chunk)
            ids = tuple(i for word in words for i in self._word_ids(word))
        if len(chunk) <= LONG_WORD:
            self._chunks[chunk] = ids
        return ids

    def _word_ids(self, word: str) -> list[int]:
        ids = self._words.get(word)
        if ids is None:
            ids = self.encode_word(word.encode())
            if len(self._words) >= CACHED_CHUNKS:
                self._words.clear()
            if len(word) <= LONG_WORD:
                self._words[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; a lone space always starts a word, so the text is cut there and chunks are cached."""
        ids: list[int] = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                first, *rest = _LONE_SPACE.split(part) if _PAIRED_SPACE.search(part) else part.split(" ")
                known = self._chunks.get
                ids.extend(known(first) or self._encode_chunk(first))
                for chunk in rest:
                    chunk = " " + chunk
                    ids.extend(known(chunk) or self._encode_chunk(chunk))
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """Text of token ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> BpeCodec:
    """The codec of a tokenizer file's text, built once in each Python worker."""
    return BpeCodec(spec)


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def bpe_tokens(docs: DataFrame, spec: str, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` of every row with ``ids`` (its text's token ids) and ``decoded`` (the text those ids decode to)."""

    def run(texts):
        bpe = codec(spec)
        ids = [bpe.encode((t or b"").decode("utf-8", "replace")) for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
        flat = np.fromiter((i for doc in ids for i in doc), np.int32, ends[-1])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)), [bpe.decode(i) for i in ids]]

    return map_texts(docs, run, [T.StructField("ids", T.ArrayType(T.IntegerType())),
                                 T.StructField("decoded", T.StringType())], text, carry)


def bpe_round_trip_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    tokens = bpe_tokens(read_documents(spark, tables_dir), tokenizer_spec("byte_bpe_50k.json", tokenizer_dir))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
