"""Centroid and medoid clustering.

K-means runs every seeded start (and, for a sweep, every k) together:
one Spark job per Lloyd step computes, partition by partition, the
assignments and per-center partial sums of all starts, so ninety starts
cost one pass per step instead of ninety. Steps continue until the
partition is stable: every point's nearest centroid is its own cluster's
mean, ties going to the lower cluster number. Clusters are renumbered by their
centroids in lexicographic order so labels do not depend on the start.

K-medoids searches swaps: each round one pass of the block-pair engine
scores replacing every medoid by every point, summed over all points;
the best improving swap is applied until none improves (swap-optimal).
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.blocks import all_pairs, apply_to_pairs, grid_size, hash_blocks, pairwise_distances, stack, tiles
from tillwise.functions.columns import seeded_hash
from tillwise.session import cut_lineage, ship_package

log = logging.getLogger(__name__)

#: Distances that are worked on at once, so that they stay in the processor's cache.
_TILE = 1 << 14
#: Rows that a task should pass over in each K-means step; with fewer, starting tasks takes longer than their work.
_TASK_ROWS = 10_000


def _sq_distances(vec: str, centers: np.ndarray) -> Column:
    dims = centers.shape[1]
    return F.array(
        *[
            sum(((F.element_at(vec, j + 1) - F.lit(float(c[j]))) ** 2 for j in range(dims)), F.lit(0.0))
            for c in centers
        ]
    )


def nearest_center(vec: str, centers: np.ndarray) -> tuple[Column, Column]:
    """(index of the nearest center, ties to the lower index; squared distance to it).

    Both expressions read a ``_d`` column; use ``with_center_distances`` first.
    """
    best = F.array_min("_d")
    return (F.array_position(F.col("_d"), best) - 1).cast("int"), best


def with_center_distances(df: DataFrame, vec: str, centers: np.ndarray) -> DataFrame:
    """Add ``_d``: squared distances to every center, computed once per row."""
    return df.withColumn("_d", _sq_distances(vec, centers))


def _plus_plus(sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeding on a bounded sample of distinct vectors."""
    centers = [sample[rng.choice(len(sample), p=weights / weights.sum())]]
    d2 = ((sample - centers[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        mass = d2 * weights
        pick = rng.choice(len(sample), p=mass / mass.sum())
        centers.append(sample[pick])
        d2 = np.minimum(d2, ((sample - sample[pick]) ** 2).sum(axis=1))
    return np.array(centers)


def _local_lloyd(sample: np.ndarray, weights: np.ndarray, centers: np.ndarray, max_iter: int = 300) -> np.ndarray:
    """Lloyd steps on the driver-side sample, to start the full passes close to a fixed point."""
    for _ in range(max_iter):
        idx, _ = _nearest(sample, centers)
        mass = np.bincount(idx, weights=weights, minlength=len(centers))
        sums = np.stack([np.bincount(idx, weights=weights * x, minlength=len(centers)) for x in sample.T], axis=1)
        new = centers.copy()
        new[mass > 0] = sums[mass > 0] / mass[mass > 0, None]
        if np.array_equal(new, centers):
            break
        centers = new
    return centers


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, float]:
    """Each row's nearest center, ties to the lower index, and the summed squared distances."""
    idx, cost = np.empty(len(x), np.int64), 0.0
    columns = np.ascontiguousarray(centers.T)
    rows = max(16, _TILE // len(centers))
    for a in range(0, len(x), rows):
        tile = x[a : a + rows]
        d, diff = np.zeros((len(tile), len(centers))), np.empty((len(tile), len(centers)))
        for j, column in enumerate(columns):
            np.subtract(tile[:, j, None], column, out=diff)
            np.multiply(diff, diff, out=diff)
            d += diff
        idx[a : a + rows] = own = np.argmin(d, axis=1)
        cost += d[np.arange(len(tile)), own].sum()
    return idx, cost


def _partial_sums(dims: int, center_sets: list[np.ndarray]):
    offsets = np.concatenate([[0], np.cumsum([len(c) for c in center_sets])]).astype(int)

    def fn(batches):
        sums = np.zeros((offsets[-1], dims))
        counts = np.zeros(offsets[-1])
        cost = np.zeros(len(center_sets))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, dims)
            if len(x) == 0:
                continue
            for s, c in enumerate(center_sets):
                idx, own_cost = _nearest(x, c)
                own = slice(offsets[s], offsets[s + 1])
                cost[s] += own_cost
                counts[own] += np.bincount(idx, minlength=len(c))
                for j in range(dims):
                    sums[own, j] += np.bincount(idx, weights=x[:, j], minlength=len(c))
        slot = np.arange(offsets[-1])
        owner = np.searchsorted(offsets, slot, side="right") - 1
        yield pa.record_batch(
            [pa.array(slot.astype(np.int64)), pa.array(counts), pa.array(list(sums), pa.list_(pa.float64())), pa.array(cost[owner] * (slot == offsets[owner]))],
            ["slot", "n", "sums", "cost"],
        )

    return fn


def lloyd_many(
    points: DataFrame, vec: str, dims: int, center_sets: list[np.ndarray], tol: float = 1e-12
) -> tuple[list[np.ndarray], list[float]]:
    """Run Lloyd's algorithm for many center sets at once, to a stable partition.

    Each iteration is one Spark job: every partition assigns its points to
    the nearest center of every set (ties to the lower index) and emits
    per-center partial sums; a small aggregation merges them. Only the
    centers travel to and from the driver.
    """
    ship_package(points.sparkSession)
    sets = [c.copy() for c in center_sets]
    active = list(range(len(sets)))
    costs = [float("inf")] * len(sets)
    while active:
        fn = _partial_sums(dims, [sets[s] for s in active])
        sub_off = np.concatenate([[0], np.cumsum([len(sets[s]) for s in active])]).astype(int)
        # Per-partition partial sums (partitions x centers rows) are added on
        # the driver, like a tree aggregate; no shuffle stage is needed.
        parts = points.select(vec).mapInArrow(fn, "slot long, n double, sums array<double>, cost double").collect()
        width = int(sub_off[-1])
        n_acc = np.zeros(width)
        s_acc = np.zeros((width, dims))
        c_acc = np.zeros(width)
        for r in parts:
            n_acc[r["slot"]] += r["n"]
            s_acc[r["slot"]] += np.asarray(r["sums"], dtype=float)
            c_acc[r["slot"]] += r["cost"]
        still = []
        for pos, s in enumerate(active):
            new = sets[s].copy()
            total_cost = 0.0
            for c in range(len(new)):
                slot = int(sub_off[pos] + c)
                total_cost += c_acc[slot]
                if n_acc[slot] > 0:
                    new[c] = s_acc[slot] / n_acc[slot]
            # Every step that moves a point lowers the cost, so this ends.
            if total_cost < costs[s] and not np.allclose(new, sets[s], rtol=0.0, atol=tol):
                still.append(s)
            costs[s] = total_cost
            sets[s] = new
        active = still
    return sets, costs


def kmeans_sweep(
    points: DataFrame,
    ks: list[int],
    vec: str = "scaled",
    dims: int = 6,
    n_init: int = 10,
    seed: int = 42,
    sample_size: int = 20000,
) -> dict[int, tuple[np.ndarray, float]]:
    """Best-of-``n_init`` K-means for every k in ``ks``: {k: (sorted centers, inertia)}.

    Starts are k-means++ seeds drawn from a seeded sample of at most
    ``sample_size`` distinct vectors weighted by their copies (a bounded,
    driver-sized summary), refined on that sample; all starts of all k then iterate together on the full
    data, one Spark job per Lloyd step, until every partition is stable.
    """
    data = points.select(vec).cache()
    sample_rows = (
        points.groupBy(vec)
        .agg(F.count("*").alias("_n"))
        .withColumn("_h", seeded_hash(seed, "kmeans-init", F.to_json(F.col(vec))))
        .orderBy("_h")
        .limit(sample_size)
        .collect()
    )
    sample = np.array([r[vec] for r in sample_rows], dtype=float).reshape(-1, dims)
    weights = np.array([r["_n"] for r in sample_rows], dtype=float)
    rng = np.random.default_rng(seed)
    starts, owners = [], []
    for k in ks:
        k_eff = max(1, min(k, len(sample)))
        for _ in range(n_init):
            starts.append(_local_lloyd(sample, weights, _plus_plus(sample, weights, k_eff, rng)))
            owners.append(k)
    final, costs = lloyd_many(data.coalesce(max(1, -(-data.count() // _TASK_ROWS))), vec, dims, starts)
    out = {}
    for k in ks:
        best = min((i for i, o in enumerate(owners) if o == k), key=lambda i: (costs[i], i))
        centers = final[best]
        centers = centers[np.lexsort(centers.T[::-1])]
        out[k] = (centers, costs[best])
        log.info("k-means k=%d kept inertia %.6f", k, costs[best])
    data.unpersist()
    return out


def kmeans(
    points: DataFrame,
    k: int,
    vec: str = "scaled",
    dims: int = 6,
    n_init: int = 10,
    seed: int = 42,
) -> tuple[np.ndarray, float]:
    """Best-of-``n_init`` K-means centers (lexicographically sorted) and their inertia."""
    return kmeans_sweep(points, [k], vec, dims, n_init, seed)[k]


def assign(points: DataFrame, centers: np.ndarray, vec: str = "scaled", out: str = "cluster") -> DataFrame:
    idx, _ = nearest_center(vec, centers)
    return with_center_distances(points, vec, centers).withColumn(out, idx).drop("_d")


def _swap_fn(vec: str, dims: int, k: int):
    def fn(c: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        if len(c) == 0 or len(p) == 0:
            return pd.DataFrame({"id": pd.Series([], dtype="int64"), "delta": pd.Series([], dtype=object)})
        x, y = stack(c[vec], dims), stack(p[vec], dims)
        d1 = p["d1"].to_numpy(dtype=float)
        d2 = p["d2"].to_numpy(dtype=float)
        onehot = np.zeros((len(p), k))
        onehot[np.arange(len(p)), p["n1"].to_numpy(dtype=np.int64)] = 1.0
        delta = np.zeros((len(c), k))
        for a, b in tiles(len(c), len(p)):
            d = pairwise_distances(x[a], y[b])
            keep = np.minimum(d, d1[b]) - d1[b]
            lose = np.minimum(d, d2[b]) - d1[b]
            delta[a] += keep.sum(axis=1)[:, None] - keep @ onehot[b] + lose @ onehot[b]
        return pd.DataFrame({"id": c["id"].to_numpy(dtype=np.int64), "delta": list(delta)})

    return fn


def _medoid_state(df: DataFrame, vec: str, medoids: np.ndarray) -> DataFrame:
    k, dims = medoids.shape
    dist = F.array(
        *[F.sqrt(sum(((F.element_at(vec, j + 1) - F.lit(float(m[j]))) ** 2 for j in range(dims)), F.lit(0.0))) for m in medoids]
    )
    df = df.withColumn("_d", dist).withColumn("d1", F.array_min("_d"))
    df = df.withColumn("n1", (F.array_position("_d", F.col("d1")) - 1).cast("int"))
    if k > 1:
        rest = F.filter(F.col("_d"), lambda x, i: i != F.col("n1"))
        df = df.withColumn("d2", F.array_min(rest))
    else:
        df = df.withColumn("d2", F.lit(float("inf")))
    return df.drop("_d")


def kmedoids(
    points: DataFrame,
    k: int,
    vec: str = "scaled",
    dims: int = 6,
    id_col: str = "point_id",
    seed: int = 42,
    block_size: int | None = None,
    init_ids: list[int] | None = None,
) -> tuple[DataFrame, float, list[int]]:
    """Swap-optimal K-medoids: (labels, total distance, medoid ids sorted).

    Labels are (point_id, cluster, medoid_id) with clusters numbered by
    medoid id; each point goes to its nearest medoid, ties to the lower
    cluster number.
    """
    spark = points.sparkSession
    base = cut_lineage(points.select(F.col(id_col).cast("long").alias("id"), F.col(vec)))
    n = base.count()
    blocks = hash_blocks(base, "id", n, block_size or grid_size(n))
    data = blocks.df
    k = min(k, n)
    if init_ids is None:
        centers, _ = kmeans(base, k, vec, dims, n_init=1, seed=seed)
        picked = []
        for c in centers:
            _, dist = nearest_center(vec, np.array([c]))
            cand = base.where(~F.col("id").isin(picked)) if picked else base
            row = with_center_distances(cand, vec, np.array([c])).select("id", dist.alias("d")).orderBy("d", "id").first()
            picked.append(int(row["id"]))
        init_ids = picked
    ids = list(init_ids)

    def vectors(id_list):
        rows = {r["id"]: r[vec] for r in data.where(F.col("id").isin(id_list)).select("id", vec).collect()}
        return np.array([rows[i] for i in id_list], dtype=float)

    medoids = vectors(ids)
    pairs = all_pairs(spark, blocks, blocks)
    while True:
        state = cut_lineage(_medoid_state(data, vec, medoids))
        deltas = apply_to_pairs(
            state.select("block", "id", vec),
            state.select("block", "id", vec, "d1", "d2", "n1"),
            pairs,
            _swap_fn(vec, dims, k),
            "id long, delta array<double>",
        )
        summed = deltas.select("id", *[F.col("delta")[m].alias(f"m{m}") for m in range(k)]).groupBy("id").agg(
            *[F.sum(f"m{m}").alias(f"m{m}") for m in range(k)]
        )
        summed = summed.where(~F.col("id").isin(ids))
        best_cols = F.array(*[F.col(f"m{m}") for m in range(k)])
        row = (
            summed.select("id", F.array_min(best_cols).alias("gain"), (F.array_position(best_cols, F.array_min(best_cols)) - 1).alias("slot"))
            .orderBy("gain", "id")
            .first()
        )
        if row is None or row["gain"] >= -1e-9:
            break
        ids[int(row["slot"])] = int(row["id"])
        medoids = vectors(ids)
    order = np.argsort(ids)
    ids = [ids[i] for i in order]
    medoids = medoids[order]
    state = _medoid_state(data, vec, medoids)
    cost = float(state.agg(F.sum("d1")).first()[0] or 0.0)
    id_map = F.create_map(*sum([[F.lit(i), F.lit(m).cast("bigint")] for i, m in enumerate(ids)], []))
    labels = state.select(F.col("id").alias("point_id"), F.col("n1").alias("cluster"), id_map[F.col("n1")].alias("medoid_id"))
    log.info("k-medoids k=%d total cost %.6f", k, cost)
    return labels, cost, ids
