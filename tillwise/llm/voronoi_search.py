"""Exact top-k search by inner product as a Voronoi join of queries and data.

With one more component that gives every data vector the same length, the
largest inner product becomes the smallest distance. Pivots then cut the space
into cells. From each cell's summary (its reach, and the smallest distances to
its pivot) follows how far the k-th neighbour of any query in a group can be,
and so which data vectors the group may need. Only those are sent to it. The
data of a group is dealt out in blocks of bounded size, each block is solved on
its own, and the best k of all blocks remain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import cut_lineage, ship_package

from .vectors import matrix

PIVOTS = 64
#: Queries that share a group, and data vectors solved against them at once.
GROUP_QUERIES = 4096
BLOCK_ROWS = 4096


def _lifted(x: np.ndarray, radius: float) -> np.ndarray:
    return np.hstack([x, np.sqrt(np.maximum(0.0, radius**2 - (x**2).sum(axis=1)))[:, None]])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T))


def _in_cells(rows: DataFrame, pivots: np.ndarray, radius: float | None, width: int) -> DataFrame:
    """Add each vector's nearest pivot and the distance to it; queries lie at height 0."""
    shared = rows.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], width)
            d = _distances(np.hstack([x, np.zeros((len(x), 1))]) if radius is None else _lifted(x, radius), shared.value)
            cell = d.argmin(axis=1)
            yield pa.record_batch([batch["id"], batch["vector"], pa.array(cell.astype(np.int32)), pa.array(d[np.arange(len(x)), cell])], ["id", "vector", "cell", "distance"])

    return rows.mapInArrow(assign, "id long, vector array<long>, cell int, distance double")


def _reach(cells: list[tuple], near: list[tuple], between: np.ndarray, k: int) -> list[tuple[int, int, float, float]]:
    """Per query group and data cell: the distances to the pivot between which data may matter.

    ``cells``: (cell, queries, farthest query); ``near``: (cell, smallest
    distances). Everything here has the size of the pivots.
    """
    groups, held = [], GROUP_QUERIES
    for cell, queries, farthest in sorted(cells):
        if held + queries > GROUP_QUERIES:
            groups.append([])
            held = 0
        groups[-1].append((cell, farthest))
        held += queries
    found = []
    for g, members in enumerate(groups):
        lows, highs = np.full(len(between), np.inf), np.zeros(len(between))
        for cell, farthest in members:
            bounds = np.sort(np.concatenate([farthest + between[cell, j] + np.array(d) for j, d in near]))
            limit = bounds[k - 1] if len(bounds) >= k else np.inf
            slack = farthest + limit + 1e-6 * (1 + between.max())
            lows, highs = np.minimum(lows, between[cell] - slack), np.maximum(highs, between[cell] + slack)
        found += [(g, cell, j, float(lows[j]), float(highs[j])) for cell, _ in members[:1] for j, _ in near]
    return [(g, j, low, high) for g, _, j, low, high in found], {cell: g for g, members in enumerate(groups) for cell, _ in members}


def _solve(k: int, width: int):
    def solve(key: tuple, queries: pa.Table, data: pa.Table) -> pa.Table:
        q, x = matrix(queries["vector"], width), matrix(data["vector"], width)
        if (np.abs(q).max(initial=0) * np.abs(x).max(initial=0)) * width >= 2**53:  # beyond exact doubles
            q, x = q.astype(np.int64), x.astype(np.int64)
        q_ids, ids = queries["id"].to_numpy(), data["id"].to_numpy()
        order = np.argsort(ids)
        x, ids = x[order], ids[order]
        out = []
        for a in range(0, len(q), 512):
            scores = (q[a : a + 512] @ x.T).astype(np.int64)
            scores[q_ids[a : a + 512, None] == ids] = np.iinfo(np.int64).min
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k] if len(ids) <= 4 * k else _top(scores, k)
            for row, at in enumerate(best):
                at = at[ids[at] != q_ids[a + row]]
                out.append((np.full(len(at), q_ids[a + row]), ids[at], scores[row, at]))
        columns = [np.concatenate(c) if out else np.zeros(0, np.int64) for c in (zip(*out, strict=True) if out else ((), (), ()))]
        return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))

    return solve


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k largest scores of each row, the leftmost among equals."""
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    found = np.zeros((len(scores), k), np.int64)
    for row, limit in enumerate(least):
        at = np.flatnonzero(scores[row] >= limit)
        found[row] = at[np.argsort(-scores[row, at], kind="stable")[:k]]
    return found


def top_inner_products(queries: DataFrame, data: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` data vectors with the largest inner product for each query.

    Both inputs have ``id long, vector array<long>``, ids unique. Returns
    ``query_id, rank`` (from 1), ``id, score``; equal scores go to the smaller
    id, and a data vector with the query's own id is no candidate. Vectors of
    different length are compared as if the shorter one ended in zeros. With
    fewer than ``k`` candidates all are returned; an empty side gives no rows.
    """
    spark = data.sparkSession
    ship_package(spark)
    square = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v)
    size, longest, width = data.unionByName(queries).agg(F.count("*"), F.sqrt(F.max(square)), F.max(F.size("vector"))).first()
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    rows = data.count()
    share = F.pmod(F.xxhash64("id", F.lit("pivot")), F.lit(1 << 30))
    sample = data.filter(share < int(min(1.0, 8 * PIVOTS / max(rows, 1)) * (1 << 30))).orderBy(share).limit(PIVOTS).toPandas()
    pivots = _lifted(matrix(pa.array(sample["vector"], pa.list_(pa.int64())), width), longest) if len(sample) else np.zeros((1, width + 1))
    placed, asked = (cut_lineage(_in_cells(x, pivots, r, width)) for x, r in ((data, longest), (queries, None)))
    cells = [tuple(r) for r in asked.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()]
    nearest = F.row_number().over(Window.partitionBy("cell", "part").orderBy("distance"))
    parted = placed.select("cell", "distance", F.spark_partition_id().alias("part")).withColumn("n", nearest).filter(F.col("n") <= k + 1)
    near = [(r[0], sorted(r[1])[: k + 1]) for r in parted.groupBy("cell").agg(F.collect_list("distance")).collect()]
    reach, group_of = _reach(cells, near, _distances(pivots, pivots), k + 1)  # one more: the query itself may be in the data
    if not reach:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    needed = F.broadcast(spark.createDataFrame(reach, "grp int, cell int, low double, high double"))
    groups = F.broadcast(spark.createDataFrame(sorted(group_of.items()), "cell int, grp int"))
    blocks = max(1, -(-rows // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    left = asked.join(groups, "cell").select("id", "vector", "grp", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = placed.join(needed, "cell").filter("distance BETWEEN low AND high").select("id", "vector", "grp", block.alias("block"))
    solved = left.groupBy("grp", "block").cogroup(right.groupBy("grp", "block")).applyInArrow(_solve(k, width), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return solved.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
