"""Pack tokenised texts into fixed-length training sequences with a steady mixture of sources.

Every source is a queue of documents.  A window of ``length`` tokens is filled
by deficit round-robin: each source earns its share of the window, spends what
it has earned, and carries the rest, so every window comes close to the target
proportions.  Documents are cut where a window or a source's credit ends.

The queues are too long for one task.  Each is cut at equal fractions of its
tokens into slices, and slice ``b`` of all queues is packed together, so every
slice holds the overall mixture however the input was laid out.  What a source
overran in earlier slices follows from its position in the queue and is its
opening deficit in the next slice.

The last window of a slice would be short.  Its tokens are cut into sequences
whose lengths are powers of two, which need no padding.

A null text packs as an empty one (only its end token); null is a source like any other.
"""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict, deque
from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from tessera.llm.batches import TEXT, read_documents, text_chunks
from tessera.llm.bpe import byte_symbols, tokenizer_spec
from tessera.operators.relational import quoted
from tessera.session import new_work_dir

ID_BYTES = 4
SLICE_TOKENS = 2_000_000
SMALLEST_SERVING = 32
CACHED_WORDS = 500_000
BATCH_BYTES = 16 << 20
# ASCII letters and the small letters from ß to ÿ, which normalisation leaves alone.
_LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space.

    Each distinct word of a batch is encoded once, and about ``CACHED_WORDS`` stay
    known for later batches.  Where the tokenizer folds case and splits final
    punctuation off (checked on a probe), a word takes the ids of its
    lower-case stem, and stems of Western letters go straight to its model.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._library = Tokenizer.from_str(spec)
        self._library.no_truncation()
        self._library.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._symbols = {b: symbol for symbol, b in byte_symbols().items()}
        stem, stop, comma, both = self._encode_words(["abß".encode(), b".", b",", "aBß.".encode()])
        self._marks = {b".": stop, b",": comma}
        self._stems = both == stem + stop and stem == self._model_ids("abß".encode())

    def _model_ids(self, word: bytes) -> bytes:
        symbols = word.decode("latin-1")
        if not word.isascii():
            symbols = symbols.translate(self._symbols)
        return _packed([t.id for t in self._library.model.tokenize(symbols)])

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        ids = []
        for i in range(0, len(words), 10_000):
            part = [w.decode("utf-8", "replace") for w in words[i:i + 10_000]]
            ids += [_packed(e.ids) for e in self._library.encode_batch_fast(part, add_special_tokens=False)]
        return ids

    def _word_ids(self, distinct: Sequence[bytes]) -> list[bytes]:
        if len(self._known) > CACHED_WORDS:
            self._known = {}
        known, marks, ids, others = self._known, self._marks, [], []
        for i, word in enumerate(distinct):
            mark = marks.get(word[-1:], b"")
            stem = word[:-1] if mark else word
            if self._stems and (stem.isalpha() or _LETTERS.fullmatch(stem)):
                stem = stem.lower()
                found = known.get(stem)
                if found is None:
                    found = known[stem] = self._model_ids(stem)
                ids.append(found + mark)
            else:
                ids.append(known.get(word, b""))
                if word and not ids[-1]:
                    others.append(i)
        for i, found in zip(others, self._encode_words([distinct[i] for i in others])):
            ids[i] = known[distinct[i]] = found
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Ids of each text (UTF-8 bytes) and the end token, as little-endian unsigned 32-bit integers."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, b"").view(pa.string()))
        met = words.flatten().dictionary_encode()
        ids = self._word_ids(met.dictionary.view(pa.binary()).to_pylist())
        table, sizes = np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // ID_BYTES
        number = met.indices.to_numpy()
        n = sizes[number]
        ends = np.cumsum(n)
        # Each word's ids are copied from the table of distinct words.
        places = np.repeat((np.cumsum(sizes) - sizes)[number] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)
        limits = words.offsets.to_numpy() - words.offsets[0].as_py()
        text_ends = np.concatenate([[0], ends])[limits[1:]]
        flat = np.insert(table[places], text_ends, end_id)
        offsets = np.concatenate([[0], text_ends + np.arange(1, len(texts) + 1)]) * ID_BYTES
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(flat)])


def _packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_tokenizer(spec: str) -> WordTokenizer:
    return WordTokenizer(spec)


def powers_of_two(n: int) -> list[int]:
    """Descending powers of two that sum to ``n``."""
    return [1 << k for k in reversed(range(n.bit_length())) if n >> k & 1]


def fill_windows(queues: Mapping[object, Sequence[tuple[int, int]]], shares: Mapping[object, float], length: int,
                 opening: Mapping[object, float] | None = None):
    """Yield ``(window, offset, source, document, start, n)`` for pieces of the queued documents.

    ``queues`` holds ``(document, tokens)`` in order.  ``opening`` is what each
    source carries in, in tokens.  The last window may be short.
    """
    waiting = {s: deque(q) for s, q in queues.items() if q}
    left = {s: sum(n for _, n in q) for s, q in waiting.items()}
    credit = {s: (opening or {}).get(s, 0.0) for s in waiting}
    served = dict.fromkeys(waiting, 0)
    window = 0
    while waiting:
        room, offset = length, 0
        earning = sum(shares[s] for s in waiting) or 1.0
        for s in waiting:
            credit[s] += length * shares[s] / earning
        order = sorted(waiting, key=credit.__getitem__, reverse=True)
        for last_call in (False, True):
            for s in order:
                if s not in waiting or not room:
                    continue
                take = min(room, left[s], room if last_call else int(credit[s]))
                if take < min(SMALLEST_SERVING, left[s], room):
                    continue
                credit[s] -= take
                left[s] -= take
                room -= take
                while take:
                    document, n = waiting[s][0]
                    part = min(take, n - served[s])
                    yield window, offset, s, document, served[s], part
                    offset += part
                    take -= part
                    served[s] += part
                    if served[s] == n:
                        waiting[s].popleft()
                        served[s] = 0
                if not left[s]:
                    del waiting[s]
        window += 1


def tokenise(docs: DataFrame, spec: str, end_id: int, text: str, source: str, carry: Sequence[str]) -> DataFrame:
    """Ids of every text with its end token, and where the text starts in its partition's queue of its source."""
    schema = T.StructType([docs.schema[c] for c in carry] + [
        T.StructField("source", docs.schema[source].dataType), T.StructField("ids", T.BinaryType()),
        T.StructField("tokens", T.LongType()), T.StructField("part", T.IntegerType()), T.StructField("before", T.LongType())])

    def run(batches):
        part, queued = TaskContext.get().partitionId(), defaultdict(int)
        for chunk in text_chunks(batches, BATCH_BYTES):
            ids = word_tokenizer(spec).encode(chunk.column(TEXT), end_id)
            tokens = (pc.binary_length(ids).to_numpy() // ID_BYTES).tolist()
            before = []
            for s, n in zip(chunk.column("__source").to_pylist(), tokens):
                before.append(queued[s])
                queued[s] += n
            yield pa.RecordBatch.from_arrays(
                [*(chunk.column(c) for c in carry), chunk.column("__source"), ids,
                 pa.array(tokens, pa.int64()), pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64())], schema.names)

    columns = [quoted(c) for c in carry] + [quoted(source).alias("__source"), quoted(text).cast("binary").alias(TEXT)]
    return docs.select(columns).mapInArrow(run, schema)


def pack_sequences(docs: DataFrame, spec: str, end_id: int, length: int = 4096, proportions: Mapping[str, float] | None = None,
                   text: str = "text", source: str = "source", carry: Sequence[str] = ("doc_id",),
                   slice_tokens: int = SLICE_TOKENS) -> DataFrame:
    """One row per piece: ``carry``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit integers.
    Pieces of a sequence lie without gaps from offset 0.  ``proportions`` are
    target shares of tokens by source, by default the shares of the whole input;
    a source that runs dry leaves its share to the others.  ``carry`` names
    other columns than those listed here.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "tokens")
    tokenise(docs, spec, end_id, text, source, carry).write.option("compression", "zstd").parquet(path)
    ids = spark.read.parquet(path)

    # Where each partition's part of a queue starts, and how long the queue is.
    whole = Window.partitionBy("source")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places_path = new_work_dir(spark, "queues")
    (ids.groupBy("source", "part").agg(F.sum("tokens").alias("n"))
     .select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"),
             F.sum("n").over(whole).alias("queue")).write.parquet(places_path))
    places = spark.read.parquet(places_path)
    total = places.groupBy("s").agg(F.first("queue").alias("queue")).agg(F.sum("queue")).first()[0] or 0
    slices = max(1, -(-total // slice_tokens))

    placed = (ids.join(places, ids["source"].eqNullSafe(places["s"]) & (ids["part"] == places["p"]))
              .withColumn("at", F.col("first") + F.col("before"))
              .withColumn("slice", F.floor(F.col("at") / F.col("queue") * slices).cast("long"))
              .select(*map(quoted, carry), "source", "ids", "tokens", "at", "queue", "slice"))
    schema = T.StructType([docs.schema[c] for c in carry] + [
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("at", "ascending")])
        sources, tokens, at, queue = (table.column(c).to_pylist() for c in ("source", "tokens", "at", "queue"))
        number, texts = table.column("slice")[0].as_py(), table.column("ids")
        queues, shares, opening = defaultdict(list), {}, {}
        for i, s in enumerate(sources):
            if s not in queues:
                shares[s] = max(0.0, proportions.get(s, 0.0)) if proportions else queue[i] / total
                opening[s] = number / slices * queue[i] - at[i]
            queues[s].append((i, tokens[i]))
        pieces = list(fill_windows(queues, shares, length, opening))
        last = pieces[-1][0]
        short = powers_of_two(sum(p[5] for p in pieces if p[0] == last))
        starts = [sum(short[:k]) for k in range(len(short) + 1)]
        rows, columns = [], [[] for _ in range(6)]
        for window, offset, _, doc, start, n in pieces:
            data = texts[doc].as_buffer()
            while n:
                sequence, inside, part = window, offset, n
                if window == last:
                    k = next(k for k in range(len(short)) if offset < starts[k + 1])
                    sequence, inside, part = window + k, offset - starts[k], min(n, starts[k + 1] - offset)
                rows.append(doc)
                piece = data[start * ID_BYTES:(start + part) * ID_BYTES].to_pybytes()
                for column, value in zip(columns, (start, part, piece, tokens[doc], (number << 32) + sequence, inside)):
                    column.append(value)
                start, offset, n = start + part, offset + part, n - part
        carried = table.select(list(carry)).take(pa.array(rows))
        made = [pa.array(c, pa.binary() if i == 2 else pa.int64()) for i, c in enumerate(columns)]
        return pa.Table.from_arrays([*carried.columns, *made], names=schema.names)

    return placed.groupBy("slice").applyInArrow(pack, schema)


def packed_sequences_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens: one row per piece, with a checksum of its ids."""
    pieces = pack_sequences(read_documents(spark, tables_dir), tokenizer_spec("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
