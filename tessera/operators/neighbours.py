"""Exact k-nearest neighbours under Manhattan (L1) distance.

Queries and candidates of a group are cut into large blocks, and every two
blocks meet in one task.  There both are split at medians into small boxes of
near points.  For each box of queries the boxes of candidates are visited from
the nearest to the farthest, until none left can hold one of the ``n`` best.
Medians follow the data, so a hot spot of nearly equal values is split as well
as any other place.  Only the winners leave a task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.layout import freeze


def l1_distance(cols_a: Sequence[str], cols_b: Sequence[str]):
    """Sum of absolute differences, added in column order."""
    total = F.lit(0.0)
    for a, b in zip(cols_a, cols_b):
        total = total + F.abs(F.col(a).cast("double") - F.col(b).cast("double"))
    return total


FEW_QUERIES = 64
BOX_POINTS = 256
BOX_QUERIES = 64


def nearest(queries: DataFrame, candidates: DataFrame, group_col: str, value_cols: Sequence[str], n: int,
            query_id: str = "seed_id", candidate_id: str = "id") -> DataFrame:
    """As :func:`nearest_in_groups`, but up to ``FEW_QUERIES`` queries take one scan of the candidates instead of a search by blocks."""
    queries = freeze(queries.select(query_id, group_col, *value_cols))
    if queries.count() > FEW_QUERIES:
        return nearest_in_groups(queries, candidates, group_col, value_cols, n, query_id, candidate_id)
    return nearest_by_scan(queries, candidates, group_col, value_cols, n, query_id, candidate_id)


def nearest_by_scan(queries: DataFrame, candidates: DataFrame, group_col: str, value_cols: Sequence[str], n: int,
                    query_id: str = "seed_id", candidate_id: str = "id") -> DataFrame:
    """The answer of :func:`nearest_in_groups` for a small, broadcast table of ``queries``.

    Every candidate meets the queries of its group; each task keeps the ``n`` best of each query before the shuffle.
    """
    asked = [f"__q{i}" for i in range(len(value_cols))]
    few = queries.dropna(subset=list(value_cols)).select(F.col(query_id).alias("__query"), F.col(group_col).alias("__qg"),
                                                         *[F.col(c).alias(a) for c, a in zip(value_cols, asked)])
    met = candidates.dropna(subset=list(value_cols)).join(F.broadcast(few), F.col(group_col) == F.col("__qg"))
    met = met.where(~F.col("__query").eqNullSafe(F.col(candidate_id))).withColumn("distance", l1_distance(asked, value_cols))
    best = Window.partitionBy("__query").orderBy("distance", candidate_id)
    top = met.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= F.lit(n))
    return top.select(F.col("__query").alias(query_id), "rank", "distance", *[c for c in candidates.columns if c not in (group_col, query_id)])


def _boxes(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of ``points`` in boxes of at most ``size`` near points, split at the median of the widest column."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        inside = points[rows]
        widest = np.argmax(np.ptp(inside, axis=0))
        half = len(rows) // 2
        order = np.argpartition(inside[:, widest], half)
        open_ += [rows[order[:half]], rows[order[half:]]]
    return done


def _nearest_rows(queries: np.ndarray, own: np.ndarray, points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, point row and distance of the ``n`` nearest points of each query; ties go to the earlier point.

    ``own`` is the row of the point that a query must not find, or -1.
    """
    boxes = _boxes(points, BOX_POINTS)
    low, high = (np.array([f(points[b], axis=0) for b in boxes]) for f in (np.min, np.max))
    found = []
    for asked in _boxes(queries, BOX_QUERIES):
        here = queries[asked]
        # The margin covers the rounding of sums.
        gap = np.maximum(0, np.maximum(low - here.max(axis=0), here.min(axis=0) - high)).sum(axis=1) * (1 - 1e-9)
        order = np.argsort(gap, kind="stable")
        cut = np.full(len(asked), np.inf)
        rows, cols, far = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for box in order:
            if gap[box] > cut.max():
                break
            some = boxes[box]
            # Added in column order, as by l1_distance.
            distance = np.zeros((len(asked), len(some)))
            for i in range(points.shape[1]):
                distance += np.abs(here[:, i, None] - points[some, i])
            r, c = np.nonzero((distance <= cut[:, None]) & (some != own[asked, None]))
            if not len(r):
                continue
            rows, cols, far = (np.concatenate(x) for x in ((rows, r), (cols, some[c]), (far, distance[r, c])))
            best = np.lexsort((cols, far, rows))
            rows, cols, far = rows[best], cols[best], far[best]
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
            last = rank == n - 1
            cut[rows[last]] = far[last]
            rows, cols, far = (x[rank < n] for x in (rows, cols, far))
        found.append((asked[rows], cols, far))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_in_groups(queries: DataFrame, candidates: DataFrame, group_col: str, value_cols: Sequence[str],
                      n: int, query_id: str = "seed_id", candidate_id: str = "id", query_rows: int = 1 << 15,
                      candidate_rows: int = 1 << 20, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """For each query row, its ``n`` nearest candidates of the same group.

    ``queries`` holds ``query_id``, ``group_col`` and ``value_cols``;
    ``candidates`` holds ``candidate_id``, ``group_col``, ``value_cols`` and any
    payload columns; candidate ids are unique.  A candidate with the query's own id is skipped, and rows
    with a null value are ignored.  Returns ``query_id``, ``rank`` (1..n by
    distance, then candidate id), ``distance`` and the candidate's columns.

    A task holds about ``query_rows`` queries and ``candidate_rows`` candidates
    of one group.  The candidates' other columns are joined to the winners, by a
    broadcast if their text is no longer than ``broadcast_bytes``.
    """
    vals = list(value_cols)
    payload = [c for c in candidates.columns if c != group_col]
    # Copies (candidates equal in group and every value column) are at the
    # same distance from any query and rank among themselves by id, so only
    # their n + 1 smallest ids can be chosen (one may be the query itself).
    copies = Window.partitionBy(group_col, *vals).orderBy(candidate_id)
    cands = freeze(candidates.dropna(subset=[group_col, candidate_id, *vals]).withColumn("__copy", F.row_number().over(copies))
                   .where(F.col("__copy") <= F.lit(n + 1)).drop("__copy"))
    points = [F.col(c).cast("double").alias(f"__v{i}") for i, c in enumerate(vals)]
    asked = freeze(queries.dropna(subset=[group_col, query_id, *vals]).select(F.col(query_id).alias("__query"), F.col(group_col).alias("__group"), *points))
    offered = cands.select(F.col(candidate_id).alias("__candidate"), F.col(group_col).alias("__group"), *points)
    blocks = lambda df, rows, name: df.groupBy("__group").agg(F.ceil(F.count(F.lit(1)) / rows).alias(name))
    cuts = freeze(blocks(asked, query_rows, "__q_blocks").join(blocks(offered, candidate_rows, "__c_blocks"), "__group"))

    def placed(df: DataFrame, key: str, own: str, other: str):
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other)
        return df.join(cuts, "__group").select(*df.columns, F.pmod(F.xxhash64(key), F.col(f"{own}s")).alias(own), every).groupBy(
            "__group", "__q_block", "__c_block")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.take(pc.sort_indices(right["__candidate"])) if right.num_rows else right
        ids = right["__candidate"].combine_chunks()
        if not left.num_rows or not right.num_rows:
            return pa.table([left["__query"].slice(0, 0), ids.slice(0, 0), pa.array([], pa.float64())], ["__query", "__candidate", "distance"])
        q, c = (np.column_stack([t[f"__v{i}"].to_numpy() for i in range(len(vals))]) for t in (left, right))
        own = pc.fill_null(pc.index_in(left["__query"].cast(ids.type), value_set=ids), -1).to_numpy()
        rows, cols, distance = _nearest_rows(q, own, c, n)
        return pa.table([left["__query"].take(pa.array(rows)), ids.take(pa.array(cols)), pa.array(distance)], ["__query", "__candidate", "distance"])

    kinds = (asked.schema["__query"].dataType.simpleString(), offered.schema["__candidate"].dataType.simpleString())
    met = placed(asked, "__query", "__q_block", "__c_block").cogroup(placed(offered, "__candidate", "__c_block", "__q_block")).applyInArrow(
        search, f"__query {kinds[0]}, __candidate {kinds[1]}, distance double")
    best = Window.partitionBy("__query").orderBy("distance", "__candidate")
    winners = freeze(met.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= F.lit(n)))
    details = cands.select(*[F.col(c).alias("__candidate") if c == candidate_id else F.col(c) for c in payload if c != query_id or c == candidate_id])
    size = cands.agg(F.sum(F.octet_length(F.to_json(F.struct(*payload))))).first()[0] or 0
    found = winners.join(F.broadcast(details) if size <= broadcast_bytes else details.hint("merge"), "__candidate")
    return found.select(F.col("__query").alias(query_id), "rank", "distance",
                        *[F.col("__candidate").alias(c) if c == candidate_id else F.col(c) for c in payload if c != query_id])
