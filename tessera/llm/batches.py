"""Run a function over the texts of a table in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.relational import quoted

TEXT = "__text"
CHUNK_BYTES = 8 << 20


def text_chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``chunk_bytes`` of text each; a longer text stands alone."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(TEXT)).to_pylist()
        start = size = 0
        for i, n in enumerate(sizes):
            if size and size + (n or 0) > chunk_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < len(sizes):
            yield batch.slice(start)


def map_texts(df: DataFrame, fn: Callable[[list[bytes | None]], Sequence], fields: Sequence[T.StructField],
              text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Columns ``carry`` of every row, with the columns that ``fn`` computes from its text.

    ``fn`` gets texts as UTF-8 bytes (null: ``None``) and returns one list or
    Arrow array for each of ``fields``.  A carried column named like one of
    ``fields`` is left out.  Whole texts are passed, never prefixes.
    """
    names = {f.name for f in fields}
    carry = [c for c in carry if c not in names]
    schema = T.StructType([df.schema[c] for c in carry] + list(fields))

    def run(batches):
        types = None
        for chunk in text_chunks(batches):
            columns = fn(chunk.column(TEXT).to_pylist())
            types = types or [_arrow_type(f.dataType) for f in fields]
            made = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([chunk.column(c) for c in carry] + made, [*carry, *(f.name for f in fields)])

    rows = df.select(*(quoted(c) for c in carry), quoted(text).cast("string").cast("binary").alias(TEXT))
    return rows.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def held_out(key: str = "doc_id"):
    """True for the quarter of rows kept from training, by the CRC-32 of the key's text."""
    return F.coalesce(F.crc32(quoted(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` rows with the smallest hashes of ``key``.

    A count sets the range of hashes first, so that few more than ``n`` rows
    reach the sort, however many tasks read the input.
    """
    share = min(1.0, (1.2 * n + 100) / max(1, rows.count()))
    draw = F.xxhash64(quoted(key))
    most = (1 << 63) - 1
    return rows.where(draw <= min(most, int((2 * share - 1) * most))).orderBy(draw).limit(n)


def read_documents(spark, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
