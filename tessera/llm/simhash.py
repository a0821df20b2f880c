"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints are cut into two segments.  If two differ in at most ``2 r`` bits,
they differ in at most ``r`` bits of one segment, so each fingerprint looks up
all values within ``r`` bits of its own segments in a table of segments, and
the distance of every match is checked in full.

Some segment values belong to very many fingerprints (large groups of near
copies).  Comparing all of those would grow with the square of the group.
There, two fingerprints are linked through a third value within ``r`` bits of
both, which exists exactly if they are within ``2 r`` bits; few fingerprints can
be so near to one value.

Texts without words have fingerprint zero and link like any other.  Null texts
are texts without words.  Equal rows get equal results.

All tables here grow with the number of texts, so they are joined by merging:
small files of such numbers can unpack to far more than a driver holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import map_texts, read_documents
from tessera.llm.components import connected_components
from tessera.operators.layout import freeze
from tessera.operators.relational import quoted

SEGMENT_BITS = 32
HOT_SEGMENT = 64


def shingle_hashes(data: bytes, words: int, seed: int) -> list[int]:
    """XXH64 of every run of ``words`` words, ASCII letters in lower case; fewer words make one run."""
    w = data.lower().split()
    digest = xxhash.xxh64_intdigest
    if len(w) <= words:
        return [digest(b" ".join(w), seed)] if w else []
    return [digest(b" ".join(run), seed) for run in zip(*(w[i:] for i in range(words)))]


def fingerprint(hashes: Sequence[int]) -> int:
    """64-bit value whose bits are those set in more than half of ``hashes``; zero for none."""
    if not hashes:
        return 0
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(octets[i:i + 100_000], axis=1, bitorder="little").sum(0, dtype=np.int64)
               for i in range(0, len(octets), 100_000))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(docs: DataFrame, words: int = 3, seed: int = 42, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` of every row with its text's ``fingerprint`` as a signed 64-bit integer."""

    def run(texts):
        prints = [fingerprint(shingle_hashes(t or b"", words, seed)) for t in texts]
        return [pa.array(np.array(prints, np.uint64).view(np.int64))]

    return map_texts(docs, run, [T.StructField("fingerprint", T.LongType())], text, carry)


def _ball(bits: int, radius: int) -> list[int]:
    """All ``bits``-bit masks with at most ``radius`` ones, as signed 64-bit integers."""
    masks = [sum(1 << b for b in ones) for r in range(radius + 1) for ones in combinations(range(bits), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _each(masks: Sequence[int]) -> Column:
    return F.explode(F.array(*(F.lit(m).cast("long") for m in masks)))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at ``max_bits`` (an even number) or fewer bits.

    Every pair within that distance is linked directly or through others that
    are themselves within it of each other.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    radius, low = max_bits // 2, (1 << SEGMENT_BITS) - 1
    fp = F.col("fingerprint")
    segments = F.array(*(F.struct(F.lit(i).alias("side"), value.alias("value"))
                         for i, value in enumerate((fp.bitwiseAND(F.lit(low)), F.shiftrightunsigned(fp, SEGMENT_BITS)))))
    table = prints.select("fingerprint", F.explode(segments).alias("s")).select("fingerprint", "s.side", "s.value")
    sizes = table.groupBy("side", "value").agg(F.count(F.lit(1)).alias("size"))
    # Of two different segments the smaller value looks up the larger one; each value also looks up itself.
    probes = (table.select("fingerprint", "side", "value", _each(_ball(SEGMENT_BITS, radius)).alias("mask"))
              .select("fingerprint", "side", F.col("value").alias("own"), F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
              .where("value >= own"))
    found = freeze(probes.join(sizes.hint("merge"), ["side", "value"]).where("value <> own OR size > 1"))

    few = found.where(F.col("size") <= HOT_SEGMENT).select(F.col("fingerprint").alias("a"), "side", "value")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    others = table.select(F.col("fingerprint").alias("b"), F.col("side").alias("s"), F.col("value").alias("v"))
    checked = few.join(others.hint("merge"), (F.col("side") == F.col("s")) & (F.col("value") == F.col("v")) & (F.col("a") != F.col("b")) & near)

    hot = found.where(F.col("size") > HOT_SEGMENT)
    crowd = hot.select("fingerprint").union(
        table.join(hot.select("side", "value").distinct().hint("merge"), ["side", "value"]).select("fingerprint")).distinct()
    meeting = crowd.select("fingerprint", _each(_ball(64, radius)).alias("mask")).select(
        F.col("fingerprint").alias("a"), fp.bitwiseXOR(F.col("mask")).alias("between"))
    shared = meeting.withColumn("b", F.min("a").over(Window.partitionBy("between"))).where("a <> b")
    return checked.select("a", "b").union(shared.select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` (smallest key reachable over links, itself included) of every row.

    Null keys take part but are never the smallest, unless a component has no other.
    """
    prints = freeze(simhash(docs, words, text=text, carry=(key,)))
    distinct = freeze(prints.groupBy("fingerprint").agg(F.min(quoted(key)).alias("lowest")))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    member = distinct.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("f"), "lowest", F.coalesce("component", "fingerprint").alias("component"))
    lowest = member.groupBy(F.col("component").alias("c")).agg(F.min("lowest").alias("component_id"))
    named = member.join(lowest.hint("merge"), F.col("component") == F.col("c")).select("f", "component_id")
    return prints.join(named.hint("merge"), F.col("fingerprint") == F.col("f"), "left").drop("f")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document of its group of near copies."""
    found = near_duplicates(read_documents(spark, tables_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
