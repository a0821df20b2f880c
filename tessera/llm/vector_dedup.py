"""Groups of vectors whose cosine reaches a threshold, found exactly by quantised tile products.

Vectors are scaled to unit length and rounded to 8-bit integers.  How far a
rounded vector lies from its original is known exactly, so each quantised
product gives a lower and an upper bound of the cosine.  Pairs whose bounds lie
on one side of the threshold are decided; the others are computed again in
double precision.  Only the codes travel to every tile; whole vectors are
fetched for those in undecided pairs.

Equal vectors are merged first and counted.  The rest are cut into tiles, and
every pair of tiles is one unit of work that reports, per vector, its number of
links and the group it belongs to within the two tiles, never the pairs
themselves.  All vectors are compared, so the work grows with the square of
their number; it spreads over as many tasks as there are pairs of tiles.

Vectors that are null, empty or zero, or hold nulls or non-finite numbers, link with
nothing.  Vectors of different lengths never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.operators.layout import freeze
from tessera.operators.relational import quoted

TILE_ROWS = 4096
ROWS_AT_ONCE = 512
LEVELS = 127
# Numbers multiplied at once when pairs are computed in double precision.
PAIR_NUMBERS = 8_000_000


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their 8-bit codes, the codes' scale, and the length of what rounding took off."""
    unit = vectors.astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)  # keeps squares of very small or large numbers finite
    unit /= np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
    scale = np.abs(unit).max(axis=1) / LEVELS
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    rest = unit - codes * scale[:, None]
    return unit, codes, scale, np.sqrt(np.einsum("ij,ij->i", rest, rest))


def bounded_links(a: tuple, b: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of ``a`` and ``b`` surely have a cosine of ``threshold`` or more, and which may have.

    Both are the codes, scales and rounding lengths of :func:`quantise`.
    """
    (codes_a, scale_a, off_a), (codes_b, scale_b, off_b) = a, b
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, with |x'| <= 1 + |x - x'|.  A float32 sum of n products
    # is off by at most about n rounding steps of 2^-24; scaling adds a few more.
    product = codes_a.astype(np.float32) @ codes_b.astype(np.float32).T
    product *= scale_b.astype(np.float32)
    product *= scale_a.astype(np.float32)[:, None]
    slack = 1.1 * (codes_a.shape[1] + 8) * 2.0 ** -24
    most = off_a.max(initial=0) + (1 + off_a.max(initial=0)) * off_b.max(initial=0) + slack
    rows, columns = np.nonzero(product >= threshold - most)
    cosine = product[rows, columns].astype(np.float64)
    bound = off_a[rows] + (1 + off_a[rows]) * off_b[columns] + slack
    sure = cosine - bound >= threshold
    maybe = ~sure & (cosine + bound >= threshold)
    out = np.zeros((2, *product.shape), bool)
    out[0, rows[sure], columns[sure]] = True
    out[1, rows[maybe], columns[maybe]] = True
    return out[0], out[1]


def exact_links(a: np.ndarray, b: np.ndarray, maybe: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the pairs marked in ``maybe`` have a cosine of ``threshold`` or more in double precision."""
    unit_a, unit_b, links = quantise(a)[0], quantise(b)[0], np.zeros(maybe.shape, bool)
    rows, columns = np.nonzero(maybe)
    step = max(1, PAIR_NUMBERS // unit_a.shape[1])
    for i in range(0, len(rows), step):
        r, c = rows[i:i + step], columns[i:i + step]
        links[r, c] = np.einsum("ij,ij->i", unit_a[r], unit_b[c]) >= threshold
    return links


def summarise(links: np.ndarray, a: dict, b: dict, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of two tiles that have ``links`` between them, with their link counts and lowest connected node."""
    rows, columns = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
    links = links[np.ix_(rows, columns)]
    counts_a = links @ b["copies"][columns].astype(np.float64)
    low_a, low_b, none = a["nodes"][rows].copy(), b["nodes"][columns].copy(), np.iinfo(np.int64).max
    while len(rows):
        before = low_a.tobytes(), low_b.tobytes()
        for i in range(0, len(rows), ROWS_AT_ONCE):
            part = links[i:i + ROWS_AT_ONCE]
            low_a[i:i + ROWS_AT_ONCE] = np.minimum(low_a[i:i + ROWS_AT_ONCE], np.where(part, low_b, none).min(1))
            low_b = np.minimum(low_b, np.where(part, low_a[i:i + ROWS_AT_ONCE, None], none).min(0))
        if same:
            low_a = low_b = np.minimum(low_a, low_b)
        if before == (low_a.tobytes(), low_b.tobytes()):
            break
    if same:
        return a["nodes"][rows], counts_a, low_a
    counts_b = a["copies"][rows].astype(np.float64) @ links
    return (np.concatenate([a["nodes"][rows], b["nodes"][columns]]), np.concatenate([counts_a, counts_b]),
            np.concatenate([low_a, low_b]))


def _tile(row: dict, side: str) -> dict:
    nodes = np.frombuffer(row[f"nodes{side}"], np.int64)
    return {"nodes": nodes, "copies": np.frombuffer(row[f"copies{side}"], np.int64),
            "codes": (np.frombuffer(row[f"codes{side}"], np.int8).reshape(len(nodes), -1),
                      np.frombuffer(row[f"scale{side}"], np.float64), np.frombuffer(row[f"off{side}"], np.float64))}


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def tile_links(vectors: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """``node``, ``links`` and ``lowest`` for every pair of tiles in which a node has links.

    ``vectors`` holds distinct ``vector`` arrays with their ``node`` number and how many ``copies`` each has.
    A node can have two rows for a pair of tiles: one of links that the codes decide, one of the others.
    """
    tiles = max(1, -(-vectors.count() // tile_rows))
    parts = ("nodes", "copies", "codes", "scale", "off")

    def pack(table: pa.Table) -> pa.Table:
        column = lambda c: table.column(c).to_numpy().astype(np.int64)
        made = (column("node"), column("copies"), *quantise(_matrix(table.column("vector"), table.num_rows))[1:])
        return pa.table({"tile": table.column("tile")[:1], "size": table.column("size")[:1]}
                        | {name: pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for name, x in zip(parts, made)})

    packed = freeze(vectors.withColumn("size", F.size("vector")).withColumn("tile", F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int"))
                    .groupBy("tile", "size").applyInArrow(pack, "tile int, size int, " + ", ".join(f"{p} binary" for p in parts)))
    left = packed.withColumn("other", F.explode(F.sequence("tile", F.lit(tiles - 1))))
    right = packed.select(F.col("tile").alias("other"), "size", *(F.col(c).alias(c + "2") for c in parts))
    pairs = left.join(right, ["other", "size"]).repartition(tiles * (tiles + 1) // 2, "tile", "other")
    summary = "node long, links long, lowest long"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                a, b, same = _tile(row, ""), _tile(row, "2"), row["tile"] == row["other"]
                blocks = [bounded_links(tuple(x[k:k + ROWS_AT_ONCE] for x in a["codes"]), b["codes"], threshold)
                          for k in range(0, len(a["nodes"]), ROWS_AT_ONCE)]
                links, maybe = (np.concatenate(x) for x in zip(*blocks))
                if same:  # rounding may decide a pair one way round only
                    links = links | links.T
                    maybe = (maybe | maybe.T) & ~links
                    np.fill_diagonal(links, False)
                    np.fill_diagonal(maybe, False)
                found = [pa.array(x.astype(np.int64)) for x in summarise(links, a, b, same)]
                empty = [pa.nulls(len(found[0]), kind) for kind in (pa.int32(), pa.int32(), pa.bool_(), pa.int32(), pa.binary())]
                yield pa.RecordBatch.from_arrays(found + empty, names)
                # Each vector in an undecided pair becomes a row; those of the first tile say which of the second they may link with.
                rows, columns = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
                bits = np.packbits(maybe[np.ix_(rows, columns)], axis=1)
                for side, tile, index in ((0, a, rows), (1, b, columns)):
                    n = len(index)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(tile["nodes"][index]), pa.array(tile["copies"][index]), pa.nulls(n, pa.int64()),
                        pa.array(np.full(n, row["tile"], np.int32)), pa.array(np.full(n, row["other"], np.int32)), pa.array(np.full(n, side == 1)),
                        pa.array(np.arange(n, dtype=np.int32)), pa.array([None] * n if side else [x.tobytes() for x in bits], pa.binary())], names)

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("second", "ascending"), ("at", "ascending")])
        cut = table.num_rows - pc.sum(table.column("second")).as_py()
        nodes, copies = (table.column(c).to_numpy().astype(np.int64) for c in ("node", "links"))
        vectors = _matrix(table.column("vector"), table.num_rows)
        bits = np.frombuffer(b"".join(table.column("bits")[:cut].to_pylist()), np.uint8).reshape(cut, -1)
        maybe = np.unpackbits(bits, axis=1, count=table.num_rows - cut).astype(bool)
        a, b = ({"nodes": nodes[part], "copies": copies[part]} for part in (slice(cut), slice(cut, None)))
        same = table.column("tile")[0].as_py() == table.column("other")[0].as_py()
        links = exact_links(vectors[:cut], vectors[cut:], maybe, threshold)
        links = links | links.T if same else links
        return pa.table([pa.array(x.astype(np.int64)) for x in summarise(links, a, b, same)], ["node", "links", "lowest"])

    names = ["node", "links", "lowest", "tile", "other", "second", "at", "bits"]
    compared = freeze(pairs.mapInArrow(compare, summary + ", tile int, other int, second boolean, at int, bits binary"))
    undecided = compared.where("tile IS NOT NULL").join(vectors.select("node", "vector"), "node").withColumn("size", F.size("vector"))
    return (compared.where("tile IS NULL").select("node", "links", "lowest")
            .unionAll(undecided.groupBy("tile", "other", "size").applyInArrow(settle, summary)))


def vector_groups(df: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9,
                  tile_rows: int = TILE_ROWS) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row.

    ``n_links`` counts the other rows whose cosine is ``threshold`` or more,
    ``component_id`` is the smallest key reachable over links, and ``kept`` marks
    the rows that have it.  Null keys are never the smallest, unless a component
    has no other.
    """
    usable = F.coalesce(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = df.select(quoted(key).alias("k"), quoted(vector).cast("array<double>").alias("v")).withColumn("v", F.when(usable, F.col("v")))
    distinct = freeze(rows.where("v IS NOT NULL").groupBy(F.col("v").alias("vector"))
                      .agg(F.min("k").alias("low"), F.count(F.lit(1)).alias("copies")).withColumn("node", F.monotonically_increasing_id()))
    found = freeze(tile_links(distinct.select("node", "vector", "copies"), threshold, tile_rows))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    member = (distinct.join(links, "node", "left").join(groups, "node", "left")
              .select("vector", "low", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component")))
    lowest = member.groupBy("component").agg(F.min("low").alias("component_id"))
    named = member.join(lowest, "component").select("vector", "n_links", "component_id")
    component = F.when(F.col("v").isNull(), F.col("k")).otherwise(F.col("component_id"))
    return (rows.join(named, F.col("v") == F.col("vector"), "left")
            .select(F.col("k").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("k").eqNullSafe(component).alias("kept")))


def vector_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near copies at a cosine of 0.9, and the smallest id of its group."""
    return vector_groups(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
