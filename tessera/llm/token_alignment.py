"""Align the tokens of two tokenizers over whole texts.

Both token sequences tile the same bytes: a space and the text.  Each token's
start finds the token of the other side that covers it (an as-of merge on byte
offsets within each document); both directions together give every overlap.
Where overlapping tokens end together, the text can be cut for both sides, and
these cuts part it into groups: the smallest runs of tokens that stand for the
same bytes.

Long texts are cut between two words first, where neither tokenizer joins them,
so memory stays bounded.  Null and empty texts, and texts that a tokenizer
changes (so that its tokens no longer spell them), have no tokens.  Repeated
rows each give their row; an empty table gives none.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import TEXT, read_documents, text_chunks
from tessera.llm.bpe import byte_symbols, tokenizer_spec
from tessera.operators.layout import freeze
from tessera.operators.relational import quoted

CHUNK_BYTES = 500_000
SEGMENT_CHARS = 500_000
# At most so many linked pairs are common; the table of common pairs is broadcast.
COMMON_PAIRS = 200_000
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_RUN = 5000
_LONG_SPACE = re.compile(r"\s{%d}" % _LONG_RUN)
_BETWEEN_WORDS = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
_ID_BITS = 32


class ByteLevelTokens:
    """Token ids of a byte-level BPE file (its JSON text); special tokens' strings are plain text."""

    def __init__(self, spec: str):
        import tiktoken
        self._spec, symbols = spec, byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in json.loads(spec)["model"]["vocab"].items()}
        self._encoding = tiktoken.Encoding("byte level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token

    def encode(self, texts: Sequence[str]) -> list[Sequence[int]]:
        return [self._encode(" " + t) for t in texts]

    def _encode(self, text: str) -> Sequence[int]:
        if len(text) > _LONG_RUN and _LONG_SPACE.search(text):  # the fast library's pattern overflows its stack there
            return self._plain.encode(text, add_special_tokens=False).ids
        return self._encoding.encode_ordinary(text)

    @cached_property
    def _plain(self):
        from tokenizers import Tokenizer
        library = Tokenizer.from_str(self._spec)
        library.encode_special_tokens = True
        library.no_truncation()
        library.no_padding()
        return library


class PieceTokens:
    """Token ids of a SentencePiece model (its file's bytes), which puts a space before each text."""

    def __init__(self, model: bytes):
        import sentencepiece
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = ((i, self._model.id_to_piece(i)) for i in range(self._model.get_piece_size()))
        self.token_bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def encode(self, texts: Sequence[str]) -> list[Sequence[int]]:
        return self._model.encode(list(texts), num_threads=1)


@lru_cache(maxsize=2)
def aligner(spec: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers, built once in each Python worker."""
    return Aligner(ByteLevelTokens(spec), PieceTokens(model))


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of overlapping tokens, each once: their positions ``a`` and ``b`` and ends ``end_a`` and ``end_b``.

    Each side has ``doc``, ``start``, ``end`` and its position, sorted by
    ``start``; starts grow from one document to the next.
    """
    a, b = a.rename(columns={"end": "end_a"}), b.rename(columns={"end": "end_b"})
    under_a = pd.merge_asof(a, b, on="start", by="doc")
    # Tokens that start together are paired already.
    under_b = pd.merge_asof(b, a, on="start", by="doc", allow_exact_matches=False)
    under_b = under_b[under_b["end_a"] > under_b["start"]]
    columns = ["a", "b", "end_a", "end_b"]
    return pd.concat([under_a[columns], under_b[columns].astype(np.int64)])


def segments(text: str) -> Iterator[str]:
    """Parts of a text of about ``SEGMENT_CHARS`` characters, cut at single spaces between words (the space goes)."""
    start = 0
    while len(text) - start > SEGMENT_CHARS and (cut := _BETWEEN_WORDS.search(text, start + SEGMENT_CHARS)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:] if start else text


class Aligner:
    """Groups and links of the tokens that two tokenizers give."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.sides = a, b
        self.sizes = [np.array([len(t) for t in s.token_bytes], np.int64) for s in self.sides]
        # Each id as text, followed by a comma or, at the end of its side of a group, by the sign that closes it.
        self.texts = [b"%d%s" % (i, sign) for s, close in zip(self.sides, (b"|", b";")) for i in range(len(s.token_bytes)) for sign in (b",", close)]

    def __call__(self, texts: Sequence[str]) -> list[tuple[int, int, bytes, np.ndarray] | None]:
        """For each text its token counts, its groups as text and its linked id pairs; ``None`` if tokens don't spell it."""
        ids = [s.encode(texts) for s in self.sides]
        spelt = [all(b"".join(map(s.token_bytes.__getitem__, i[k])) == b" " + t.encode() for s, i in zip(self.sides, ids))
                 for k, t in enumerate(texts)]
        kept = [k for k, same in enumerate(spelt) if same]
        results: list = [None] * len(texts)
        if not kept:
            return results
        counts = [np.array([len(i[k]) for k in kept], np.int64) for i in ids]
        flat = [np.concatenate([np.asarray(i[k], np.int64) for k in kept]) for i in ids]
        tokens = []
        for name, ids_, n, size in zip("ab", flat, counts, self.sizes):
            end = np.cumsum(size[ids_])
            tokens.append(pd.DataFrame({"doc": np.repeat(np.arange(len(kept)), n), "start": end - size[ids_], "end": end, name: np.arange(len(ids_))}))
        pairs = overlaps(*tokens)
        links = pairs[pairs["end_a"] == pairs["end_b"]].sort_values("end_a")
        last = [links[name].to_numpy() for name in "ab"]

        # A group's tokens of the first side stand before those of the second.
        order = np.empty(len(flat[0]) + len(flat[1]), np.int64)
        signs = [np.zeros(len(f), np.int64) for f in flat]
        for sign, at in zip(signs, last):
            sign[at] = 1
        before = np.concatenate([[0], last[1] + 1])
        place = np.arange(len(flat[0]))
        order[place + before[np.searchsorted(last[0], place)]] = 2 * flat[0] + signs[0]
        place = np.arange(len(flat[1]))
        order[place + last[0][np.searchsorted(last[1], place)] + 1] = 2 * (flat[1] + len(self.sizes[0])) + signs[1]

        codes = flat[0][last[0]] << _ID_BITS | flat[1][last[1]]
        ends = np.cumsum(counts[0] + counts[1])
        link_ends = np.searchsorted(last[0], np.cumsum(counts[0]))
        start = link = 0
        for i, k in enumerate(kept):
            groups = b"".join(map(self.texts.__getitem__, order[start:ends[i]].tolist()))
            results[k] = int(counts[0][i]), int(counts[1][i]), groups, codes[link:link_ends[i]]
            start, link = ends[i], link_ends[i]
        return results

    def whole(self, texts: Sequence[str]) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
        """As for a call, but of texts of any length; texts without tokens have zeros."""
        short = iter(self([t for t in texts if 0 < len(t) <= SEGMENT_CHARS]))
        for t in texts:
            parts = [] if not t else [next(short)] if len(t) <= SEGMENT_CHARS else [self([s])[0] for s in segments(t)]
            if not parts or None in parts:
                yield 0, 0, b"", np.zeros(0, np.int64)
            else:
                a, b, groups, links = zip(*parts)
                yield sum(a), sum(b), b"".join(groups)[:-1], np.concatenate(links)


def align_tokens(docs: DataFrame, spec: str, model: bytes, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` of every row with ``n_a``, ``n_b``, ``groups`` and ``links``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of both sides, group by group.
    ``links`` has, for each pair of tokens that end together, the first side's
    id times 2^32 plus the second's.  A carried column named like one of these is left out.
    """
    made = T._parse_datatype_string("n_a long, n_b long, groups string, links array<long>").fields
    carry = [c for c in carry if c not in {f.name for f in made}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(spec, model)
        for chunk in text_chunks(batches, CHUNK_BYTES):
            a, b, groups, links = zip(*align.whole([(t or b"").decode("utf-8", "replace") for t in chunk.column(TEXT).to_pylist()]))
            ends = np.cumsum([0, *map(len, links)])
            yield pa.RecordBatch.from_arrays(
                [*(chunk.column(f"c{i}") for i in range(len(carry))), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(groups, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(links))], names)

    names = [f"c{i}" for i in range(len(carry))] + [f.name for f in made]
    schema = T.StructType([T.StructField(n, docs.schema[c].dataType) for n, c in zip(names, carry)] + made)
    rows = docs.select(*(quoted(c).alias(n) for n, c in zip(names, carry)), quoted(text).cast("string").cast("binary").alias(TEXT))
    return rows.mapInArrow(run, schema).toDF(*carry, *(f.name for f in made))


def link_support(aligned: DataFrame, key: str = "row", links: str = "links") -> DataFrame:
    """``key`` of each row with links, with ``n_best`` and ``count_sum``.

    A pair's count is how many links of the whole table hold it.  ``n_best``
    counts the row's links whose pair is the most frequent one of its second
    id, ties included; ``count_sum`` adds up the counts.  Common pairs are
    looked up in a broadcast table; they are at most ``COMMON_PAIRS``, because
    each holds more than that share of all links.  The others meet their counts in a
    shuffle, where no pair is frequent enough to be a hot key.
    """
    pairs = aligned.select(quoted(key).alias("key"), F.explode(quoted(links)).alias("pair"))
    counts = freeze(pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")))
    second = F.col("pair").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    # One row for each id of the second vocabulary.
    highest = counts.groupBy(second.alias("id")).agg(F.max("n").alias("most"))
    judged = freeze(counts.join(F.broadcast(highest), second == F.col("id"))
                    .select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")))
    total = judged.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") > F.lit(total / COMMON_PAIRS)
    common = F.broadcast(judged.where(is_common))
    found = pairs.join(common, "pair").unionByName(
        pairs.join(common.select("pair"), "pair", "left_anti").join(judged.where(~is_common).hint("merge"), "pair"))
    return found.groupBy("key").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum")).withColumnRenamed("key", key)


def piece_model(name: str, folder: str | None = None) -> bytes:
    """Contents of a SentencePiece model in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def aligned_tokens_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document: token, group and link counts, and how usual its links are."""
    aligned = align_tokens(read_documents(spark, tables_dir), tokenizer_spec("byte_bpe_50k.json", tokenizer_dir),
                           piece_model("piece_bpe_32k.model", tokenizer_dir))
    n_links = F.size("links").cast("long")
    rows = freeze(aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", n_links.alias("n_links"), "links",
        F.when(n_links > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")))
    support = link_support(rows)
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    # Each group ends with one link.
    return rows.join(support, "row", "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
