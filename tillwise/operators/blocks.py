"""Block-pair engine for distance computations between point sets.

Points are cut into blocks of bounded size. Blocks are ranges of a
Z-order key, so a block is spatially compact, and the range partitioning
splits even identical points over several blocks (ties are broken by the
point id), so no block is ever hot. A block pair (query block, reference
block) becomes one group: both blocks are routed to it by joining the
points to a small pair table, and a NumPy function computes that group's
distances in bounded memory. Only per-block bounding boxes (one row per
block) reach the driver, to decide which pairs can matter.

Searches within a radius are routed point by point: a query goes only to
the blocks whose boxes its own ball touches, and all queries of a block meet
it in one group (in several groups if they are very many).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.session import cut_lineage, ship_package

DEFAULT_BLOCK_SIZE = 1024
#: Queries that one group compares with a block.
MAX_QUERIES = 8 * DEFAULT_BLOCK_SIZE


def stack(series: pd.Series, dims: int) -> np.ndarray:
    """Array column values of a pandas batch as an (n, dims) float matrix."""
    if len(series) == 0:
        return np.zeros((0, dims))
    return np.stack([np.asarray(v, dtype=float) for v in series.to_numpy()])


def pairwise_distances(q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Exact Euclidean distances, summed dimension by dimension, in slices that fit the cache."""
    out = np.zeros((q.shape[0], r.shape[0]))
    columns = np.ascontiguousarray(r.T)
    for a in range(0, len(q), 32):
        acc, x = out[a : a + 32], q[a : a + 32]
        diff = np.empty_like(acc)
        for j in range(q.shape[1]):
            np.subtract(x[:, j][:, None], columns[j][None, :], out=diff)
            np.multiply(diff, diff, out=diff)
            acc += diff
        np.sqrt(acc, out=acc)
    return out


def _zorder_udf(lows: list[float], highs: list[float], bits: int):
    lo = np.asarray(lows)
    span = np.where(np.asarray(highs) > lo, np.asarray(highs) - lo, 1.0)
    levels = (1 << bits) - 1

    @F.pandas_udf(T.LongType())
    def zkey(vectors: pd.Series) -> pd.Series:
        x = stack(vectors, len(lo))
        if len(x) == 0:
            return pd.Series([], dtype="int64")
        q = np.clip(((x - lo) / span * levels).astype(np.int64), 0, levels)
        key = np.zeros(len(x), dtype=np.int64)
        for b in range(bits - 1, -1, -1):
            for j in range(q.shape[1]):
                key = (key << 1) | ((q[:, j] >> b) & 1)
        return pd.Series(key)

    return zkey


class Blocks:
    """Points cut into compact blocks, with the bounding box of every block."""

    def __init__(self, df: DataFrame, n_blocks: int, lows: np.ndarray, highs: np.ndarray, counts: np.ndarray):
        self.df = df
        self.n_blocks = n_blocks
        self.lows = lows
        self.highs = highs
        self.counts = counts


def make_blocks(
    points: DataFrame,
    vec: str,
    dims: int,
    id_col: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
    spatial: bool = True,
) -> Blocks:
    """Assign every point a ``block`` id; blocks are Z-order ranges of ~block_size points."""
    spark = points.sparkSession
    ship_package(spark)
    aggs = [F.count("*").alias("n")]
    for j in range(dims):
        v = F.element_at(vec, j + 1)
        aggs += [F.min(v).alias(f"lo{j}"), F.max(v).alias(f"hi{j}")]
    row = points.agg(*aggs).first()
    n = int(row["n"])
    n_blocks = max(1, math.ceil(n / block_size))
    if spatial and n > 0:
        lows = [float(row[f"lo{j}"]) for j in range(dims)]
        highs = [float(row[f"hi{j}"]) for j in range(dims)]
        bits = max(1, min(20, 62 // dims))
        keyed = points.withColumn("_z", _zorder_udf(lows, highs, bits)(F.col(vec)))
    else:
        keyed = points.withColumn("_z", F.xxhash64(F.col(id_col)))
    if n_blocks == 1:
        blocked = keyed.withColumn("block", F.lit(0))
    else:
        blocked = keyed.repartitionByRange(n_blocks, "_z", id_col).withColumn("block", F.spark_partition_id())
    blocked = cut_lineage(blocked.drop("_z"))
    aggs = [F.count("*").alias("n")]
    for j in range(dims):
        v = F.element_at(vec, j + 1)
        aggs += [F.min(v).alias(f"lo{j}"), F.max(v).alias(f"hi{j}")]
    rows = blocked.groupBy("block").agg(*aggs).collect()
    size = max([r["block"] for r in rows], default=-1) + 1
    lo = np.full((size, dims), np.inf)
    hi = np.full((size, dims), -np.inf)
    counts = np.zeros(size, dtype=np.int64)
    for r in rows:
        b = r["block"]
        counts[b] = r["n"]
        lo[b] = [r[f"lo{j}"] for j in range(dims)]
        hi[b] = [r[f"hi{j}"] for j in range(dims)]
    return Blocks(blocked, size, lo, hi, counts)


def hash_blocks(points: DataFrame, id_col: str, n: int, block_size: int = DEFAULT_BLOCK_SIZE, seed: int = 17) -> Blocks:
    """Blocks by a hash of the unique id, for work that pairs every block with every block.

    No sort, checkpoint or bounding boxes are needed; ids are unique, so
    blocks are balanced in expectation and none can be hot.
    """
    ship_package(points.sparkSession)
    n_blocks = max(1, math.ceil(n / block_size))
    blocked = points.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(n_blocks)).cast("int"))
    return Blocks(blocked, n_blocks, None, None, np.full(n_blocks, n // n_blocks, dtype=np.int64))


def grid_size(n: int) -> int:
    """Points per block where every block meets every other one.

    Sixteen blocks copy each point 32 times, however many points there are; only
    beyond two million points do blocks stop growing, as a task must hold two.
    """
    return min(1 << 17, max(DEFAULT_BLOCK_SIZE, math.ceil(n / 16)))


def tiles(rows: int, columns: int) -> Iterator[tuple[slice, slice]]:
    """Parts of a distance matrix that are small enough to be held at once."""
    for a in range(0, rows, DEFAULT_BLOCK_SIZE):
        for b in range(0, columns, DEFAULT_BLOCK_SIZE):
            yield slice(a, a + DEFAULT_BLOCK_SIZE), slice(b, b + DEFAULT_BLOCK_SIZE)


def all_pairs(spark: SparkSession, blocks_a: Blocks, blocks_b: Blocks) -> DataFrame:
    """Pair table of every block of ``blocks_a`` with every block of ``blocks_b``."""
    grid = np.array([(i, j) for i in range(blocks_a.n_blocks) for j in range(blocks_b.n_blocks)], dtype=np.int64).reshape(-1, 2)
    return pair_table(spark, grid)


def box_distance_rows(a: Blocks, b: Blocks, rows: np.ndarray) -> np.ndarray:
    """Least possible distance between blocks ``rows`` of ``a`` and every block of ``b``."""
    lo, hi = a.lows[rows], a.highs[rows]
    gap = np.maximum(0.0, np.maximum(lo[:, None, :] - b.highs[None, :, :], b.lows[None, :, :] - hi[:, None, :]))
    out = np.sqrt((gap * gap).sum(axis=2))
    empty = (a.counts[rows][:, None] == 0) | (b.counts[None, :] == 0)
    out[empty] = np.inf
    return out


def box_pairs_within(a: Blocks, b: Blocks, limits: np.ndarray | float, chunk: int = 256) -> np.ndarray:
    """Block pairs (i, j) whose boxes are at most ``limits[i]`` apart, in row chunks.

    Memory stays at ``chunk`` rows of the box-distance matrix at a time.
    """
    limits = np.broadcast_to(np.asarray(limits, dtype=float), (a.n_blocks,))
    found = []
    for start in range(0, a.n_blocks, chunk):
        rows = np.arange(start, min(start + chunk, a.n_blocks))
        d = box_distance_rows(a, b, rows)
        i, j = np.nonzero(d <= limits[rows][:, None])
        found.append(np.stack([rows[i], j], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64)


def box_distances(a: Blocks, b: Blocks) -> np.ndarray:
    """Full box-distance matrix (small block counts only); see ``box_pairs_within``."""
    return box_distance_rows(a, b, np.arange(a.n_blocks))


def pair_table(spark: SparkSession, pairs: np.ndarray) -> DataFrame:
    """The (pair_id, qb, rb) table from an array of block index pairs."""
    pdf = pd.DataFrame(
        {
            "pair_id": np.arange(len(pairs), dtype=np.int64),
            "qb": pairs[:, 0].astype(np.int32) if len(pairs) else np.zeros(0, np.int32),
            "rb": pairs[:, 1].astype(np.int32) if len(pairs) else np.zeros(0, np.int32),
        }
    )
    return spark.createDataFrame(pdf, "pair_id bigint, qb int, rb int")


def apply_to_pairs(
    query: DataFrame,
    reference: DataFrame,
    pairs: DataFrame,
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    broadcast_pairs_below: int = 1_000_000,
) -> DataFrame:
    """Run ``fn(query_block, reference_block)`` once per block pair.

    Both sides carry a ``block`` column. The pair table has one row per
    pair; it is broadcast only below ``broadcast_pairs_below`` rows (its
    size is counted first), else it is joined by shuffle.
    """
    ship_package(query.sparkSession)
    n_pairs = pairs.count()
    small = n_pairs <= broadcast_pairs_below
    qp = pairs.select("pair_id", F.col("qb").alias("block"))
    rp = pairs.select("pair_id", F.col("rb").alias("block"))
    q = query.join(F.broadcast(qp) if small else qp, on="block").drop("block")
    r = reference.join(F.broadcast(rp) if small else rp, on="block").drop("block")
    # Fresh attribute ids, so that a set paired with itself is not ambiguous.
    r = r.select(*[F.col(f"`{c}`").alias(c) for c in r.columns])
    return q.groupBy("pair_id").cogroup(r.groupBy("pair_id")).applyInPandas(fn, schema)


def route_to_blocks(
    queries: DataFrame, reference: Blocks, vec: str, dims: int, radius: str = "radius", visited: dict[int, list[int]] | None = None
) -> DataFrame:
    """One row per query and reference block that may hold points within the query's ``radius``.

    The result's ``block`` is the reference block. ``visited`` lists, by the
    queries' own ``block``, reference blocks to leave out.
    """
    filled = np.flatnonzero(reference.counts > 0)
    lows, highs = reference.lows[filled], reference.highs[filled]

    def fn(batches):
        for pdf in batches:
            for start in range(0, len(pdf), 512):
                part = pdf.iloc[start : start + 512]
                x, limit = stack(part[vec], dims), part[radius].to_numpy(dtype=float)
                own = part["block"].to_numpy() if visited else None
                # Blocks near the box around these queries first, then query by query.
                gap = np.maximum(0.0, np.maximum(lows - np.fmax.reduce(x), np.fmin.reduce(x) - highs))
                near = np.flatnonzero(sum(gap[:, j] ** 2 for j in range(dims)) <= limit.max() ** 2 * (1 + 1e-12))
                apart = np.zeros((len(x), len(near)))
                for j in range(dims):
                    gap = np.maximum(0.0, np.maximum(lows[near, j] - x[:, j][:, None], x[:, j][:, None] - highs[near, j]))
                    apart += gap * gap
                hit = np.sqrt(apart) <= limit[:, None]
                if visited:
                    for b in np.unique(own):
                        hit[np.ix_(own == b, np.isin(filled[near], visited.get(int(b), [])))] = False
                i, j = np.nonzero(hit)
                for a in range(0, len(i), 20_000):
                    yield part.iloc[i[a : a + 20_000]].assign(block=filled[near[j[a : a + 20_000]]].astype(np.int32))

    return queries.mapInPandas(fn, queries.schema)


def search_blocks(routed: DataFrame, reference: DataFrame, fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn(queries, block)`` on the queries routed to each block, at most about ``MAX_QUERIES`` at once.

    ``fn`` gets slices of ``DEFAULT_BLOCK_SIZE`` queries, so its distance matrices stay small.
    """
    ship_package(routed.sparkSession)
    crowded = [(r["block"], math.ceil(r["count"] / MAX_QUERIES)) for r in routed.groupBy("block").count().where(F.col("count") > MAX_QUERIES).collect()]
    parts = F.broadcast(routed.sparkSession.createDataFrame(crowded, "block int, _parts int"))
    one = F.coalesce("_parts", F.lit(1))
    q = routed.join(parts, "block", "left").withColumn("_part", F.pmod(F.xxhash64("id"), one).cast("int")).drop("_parts")
    r = reference.join(parts, "block", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), one - 1))).drop("_parts")
    # Fresh attribute ids, so that a set paired with itself is not ambiguous.
    r = r.select(*[F.col(f"`{c}`").alias(c) for c in r.columns])

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        steps = range(0, max(1, len(queries)), DEFAULT_BLOCK_SIZE)
        found = [fn(queries.iloc[a : a + DEFAULT_BLOCK_SIZE], block) for a in steps]
        return found[0] if len(found) == 1 else pd.concat(found, ignore_index=True)

    return q.groupBy("block", "_part").cogroup(r.groupBy("block", "_part")).applyInPandas(search, schema)
