"""Approximate nearest neighbours by cosine in robust-pruned directed graphs.

Vectors are dealt out to shards of bounded size and every shard becomes one
graph. Starting from random edges, a greedy search for each vector proposes
neighbours; relaxed pruning then keeps near ones in diverse directions: a
candidate is dropped if a kept neighbour is closer to it by some factor. A
query walks every shard's graph with a beam, and the best of all shards are
ranked by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import cut_lineage, ship_package

from .vectors import matrix

SHARD_ROWS = 4096
EDGES = 32
BEAM = 64
RELAX = 1.2
_STEP = 256


def beam_search(x: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes nearest to each query and their distances, nearest first, for all queries in step.

    ``edges`` has one row per node, filled up with the node itself. Places
    that no node has reached hold -1 and an infinite distance.
    """
    n = len(queries)
    rows = np.arange(n)
    ids, dist = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32)
    ids[:, 0], dist[:, 0] = start, 1 - queries @ x[start]
    seen = ids < 0
    while True:
        at = seen.argmin(axis=1)
        live = np.flatnonzero(~seen[rows, at])
        if not len(live):
            return ids, dist
        seen[live, at[live]] = True
        found = edges[ids[live, at[live]]]
        d = 1 - np.einsum("bed,bd->be", x[found], queries[live], optimize=False)
        d[(found[:, :, None] == ids[live][:, None, :]).any(axis=2)] = np.inf
        all_ids, all_dist = np.hstack([ids[live], found]), np.hstack([dist[live], d])
        all_seen = np.hstack([seen[live], np.isinf(d)])
        order = np.argsort(all_dist, axis=1, kind="stable")[:, :beam]
        ids[live], dist[live], seen[live] = (np.take_along_axis(v, order, axis=1) for v in (all_ids, all_dist, all_seen))


def robust_prune(x: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, relax: float) -> np.ndarray:
    """Up to ``EDGES`` diverse neighbours of each node; free places hold the node itself."""
    d = 1 - np.einsum("bcd,bd->bc", x[candidates], x[nodes], optimize=False)
    d[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(d, axis=1, kind="stable")
    candidates, d = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(d, order, axis=1)
    d[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = np.inf
    near = x[candidates]
    kept = np.repeat(nodes[:, None], EDGES, axis=1)
    rows = np.arange(len(nodes))
    for k in range(EDGES):
        at = np.isinf(d).argmin(axis=1)
        live = ~np.isinf(d[rows, at])
        if not live.any():
            break
        kept[live, k] = candidates[rows, at][live]
        between = 1 - np.einsum("bcd,bd->bc", near, near[rows, at], optimize=False)
        d[(relax * between <= d) & live[:, None]] = np.inf
        d[rows, at] = np.inf
    return kept


def build_graph(x: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges of every node, and the node where searches start; ``x`` has unit rows."""
    n = len(x)
    random = np.random.default_rng(seed)
    start = int((x @ x.mean(axis=0)).argmax())
    edges = random.integers(0, n, (n, EDGES))
    for relax in (1.0, RELAX):
        order = random.permutation(n)
        for a in range(0, n, _STEP):
            nodes = order[a : a + _STEP]
            found, _ = beam_search(x, edges, start, x[nodes], BEAM)
            edges[nodes] = robust_prune(x, nodes, np.hstack([found, edges[nodes]]), relax)
        # Edges also lead back: each node chooses anew among its own and the nearest that point to it.
        source, target = np.repeat(np.arange(n), EDGES), edges.ravel()
        source, target = source[source != target], target[source != target]
        by = np.lexsort((-np.einsum("ed,ed->e", x[source], x[target]), target))
        source, counts = source[by], np.bincount(target, minlength=n)
        place = np.arange(len(by)) - np.repeat(np.cumsum(counts) - counts, counts)
        back = np.full((n, 2 * EDGES), -1)
        fits = place < 2 * EDGES
        back[target[by][fits], place[fits]] = source[fits]
        for a in range(0, n, _STEP):
            nodes = np.arange(a, min(n, a + _STEP))
            edges[nodes] = robust_prune(x, nodes, np.hstack([back[nodes], edges[nodes]]), relax)
    return edges, start


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return (x / np.sqrt((x**2).sum(axis=1, keepdims=True))).astype(np.float32)


def build_index(vectors: DataFrame) -> DataFrame:
    """Index every row of ``id long, vector array<double>`` (ids unique, no zero vectors).

    Returns one row per distinct vector of a shard: ``shard, node, vector,
    ids`` (all its ids, ascending), ``edges`` (other nodes of the shard) and
    ``start`` (true where searches begin). Kept in the checkpoint folder.
    """
    ship_package(vectors.sparkSession)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        lengths = rows["vector"].combine_chunks().value_lengths().to_numpy()
        x, ids = matrix(rows["vector"], int(lengths.max())), rows["id"].to_numpy()
        x, of = np.unique(x, axis=0, return_inverse=True)
        by = np.argsort(of.ravel(), kind="stable")
        own = np.split(ids[by], np.flatnonzero(np.diff(of.ravel()[by])) + 1)
        edges, start = build_graph(_unit(x))
        n = len(x)
        return pa.table({"shard": np.full(n, key[0].as_py(), np.int32), "node": np.arange(n, dtype=np.int32), "vector": list(x), "ids": own, "edges": list(edges.astype(np.int32)), "start": np.arange(n) == start})

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    schema = "shard int, node int, vector array<double>, ids array<long>, edges array<int>, start boolean"
    return cut_lineage(vectors.withColumn("shard", shard).groupBy("shard").applyInArrow(build, schema))


def search_index(index: DataFrame, queries: DataFrame, k: int = 5, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest indexed rows found for each query (``id long, vector array<double>``).

    Returns ``query_id, rank`` (from 1), ``id, score`` with the exact cosine of
    the original vectors; ties go to the smaller id. A row with the query's own
    id is no candidate. With fewer than ``k`` other rows all that are found are
    returned. An empty index or query table gives no rows.
    """
    ship_package(index.sparkSession)

    def search(key: tuple, asked: pa.Table, nodes: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if asked.num_rows and nodes.num_rows:
            nodes = nodes.sort_by("node")
            width = max(int(t["vector"].combine_chunks().value_lengths().to_numpy().max()) for t in (asked, nodes))
            x, q = matrix(nodes["vector"], width), matrix(asked["vector"], width)
            edges, ids = np.array(nodes["edges"].to_pylist()), nodes["ids"].to_pylist()
            start = int(np.flatnonzero(nodes["start"].to_numpy())[0])
            found, _ = beam_search(_unit(x), edges, start, _unit(q), max(beam, k + 1))
            for own, vector, at in zip(asked["id"].to_pylist(), q, found, strict=True):
                at = at[at >= 0]
                cosine = (x[at] * vector).sum(axis=1) / (np.sqrt((x[at] ** 2).sum(axis=1)) * np.sqrt((vector**2).sum()))
                best = sorted((-c, i) for c, node in zip(cosine.tolist(), at.tolist(), strict=True) for i in ids[node][: k + 1] if i != own)[:k]
                out["query_id"] += [own] * len(best)
                out["id"] += [i for _, i in best]
                out["score"] += [-c for c, _ in best]
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "id": pa.array(out["id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    blocks = max(1, -(-queries.count() // SHARD_ROWS))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    asked = queries.select("id", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    nodes = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = asked.groupBy("shard", "block").cogroup(nodes.groupBy("shard", "block")).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
