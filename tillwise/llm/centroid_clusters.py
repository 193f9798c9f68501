"""Centroid clustering of whole-number vectors that rescans only vectors whose bounds fail.

Each vector's distances to its nearest and second-nearest centroid are stored
with the step at which they were measured. The driver keeps the centroids of
all steps, so at any later step it knows how far each centroid is, in a
straight line, from where it was at that time. Steps that went back and forth
cancel out, which they would not if their lengths were added up. If the own
centroid cannot have come as far away as any other can have come near, the
vector stays where it is and only three numbers of its row were read.

The other vectors are measured again, and a step changes the stored sums only
by the vectors that moved. Stored bounds are written anew after steps 1, 2, 4,
8 and so on: a long run writes the table few times, and no bound is much older
than half the run. All sums and distances are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import cut_lineage, ship_package

#: Components must be below this, so that squared distances of 64 components fit 64 bits.
LARGEST = 1 << 27
#: Vectors measured at once, times centroids.
_CELLS = 1 << 20


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows to centroids."""
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    kind = np.float64 if 4 * x.shape[1] * largest**2 < 1 << 53 else np.int64
    x, c = x.astype(kind), centroids.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)


def _vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _chunks(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    size = max(1, _CELLS // sum(centroids.shape))
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def _nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid (the first of equals) and the distances to it and to the next one."""
    found = squared_distances(x, centroids)
    own = found.argmin(1)
    rows = np.arange(len(x))
    near = np.sqrt(found[rows, own].astype(np.float64))
    if len(centroids) == 1:
        return own, near, np.full(len(x), np.inf)
    rest = found.astype(np.float64)
    rest[rows, own] = np.inf
    return own, near, np.sqrt(rest.min(1))


def _stale(history: list[np.ndarray]) -> Column:
    """Whether another centroid may now be as near as the stored one."""
    now = history[-1].astype(np.float64)
    moved = np.array([np.sqrt(((now - then) ** 2).sum(1)) for then in history])
    others = np.zeros_like(moved)
    if len(now) > 1:
        top = np.argsort(moved, axis=1)
        steps = np.arange(len(moved))
        others[:] = moved[steps, top[:, -1]][:, None]
        others[steps, top[:, -1]] = moved[steps, top[:, -2]]
    at = F.col("step") * len(now) + F.col("cluster")
    loose = F.get(F.lit((moved + others).ravel().tolist()), at)
    # The last term is far above the rounding error of the stored roots.
    return F.col("near") + loose + F.lit(1e-9) * (F.col("near") + loose + 1) >= F.col("second")


def _store(step: int, centroids: np.ndarray) -> Callable:
    """Rows with fresh bounds where they are stale."""

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches, centroids):
            stale = np.flatnonzero(batch["stale"].to_numpy(zero_copy_only=False))
            columns = {c: batch[c].to_numpy(zero_copy_only=False).copy() for c in ("cluster", "near", "second", "step")}
            if len(stale):
                own, near, second = _nearest(_vectors(batch, centroids.shape[1])[stale], centroids)
                for column, values in (("cluster", own), ("near", near), ("second", second), ("step", step)):
                    columns[column][stale] = values
            yield pa.record_batch([batch["id"], batch["vector"], *(pa.array(v) for v in columns.values())], ["id", "vector", *columns])

    return store


def _changes(centroids: np.ndarray, measure: bool) -> Callable:
    """Per task, what each cluster's count and sums gain (stored rows) or how they change (rows measured again)."""
    k, width = centroids.shape

    def changes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for batch in _chunks(batches, centroids):
            x = _vectors(batch, width).astype(np.int64)
            before = batch["cluster"].to_numpy()
            now = _nearest(x, centroids)[0] if measure else before
            moved = np.flatnonzero(now != before) if measure else slice(None)
            counted = np.column_stack([np.ones(len(x), np.int64), x])[moved]
            for clusters, sign in ((now[moved], 1), (before[moved], -1))[: 1 + measure]:
                order = np.argsort(clusters, kind="stable")
                present, first = np.unique(clusters[order], return_index=True)
                if len(present):
                    sums[present] += sign * np.add.reduceat(counted[order], first, axis=0)
        cluster, place = np.nonzero(sums)
        yield pa.record_batch([pa.array(cluster, pa.int32()), pa.array(place, pa.int32()), pa.array(sums[cluster, place])], ["cluster", "place", "value"])

    return changes


def _totals(rows: DataFrame, centroids: np.ndarray, measure: bool) -> np.ndarray:
    """Count and componentwise sums per cluster, as exact integers of any size."""
    parts = rows.select("cluster", "vector").mapInArrow(_changes(centroids, measure), "cluster int, place int, value long")
    out = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        out[r["cluster"], r["place"]] = int(r["value"])
    return out


def cluster_vectors(vectors: DataFrame, starts: Sequence[Sequence[int]], rounds: int = 10) -> tuple[DataFrame, list[list[int]]]:
    """Assign vectors to the nearest of some centroids, and move these ``rounds`` times.

    ``vectors`` has ``id`` and ``vector``, whole numbers below 2**27 either
    way, as many as each of ``starts`` has. Every row counts, rows that repeat
    an id or a vector too; other columns are ignored. Equally near centroids:
    the first. A centroid becomes the componentwise floor of its vectors'
    mean; one without vectors stays. Returns ``id, cluster, distance``
    (squared) and the last centroids. Without vectors there are no rows and
    the centroids stay; without ``starts`` there is nothing to assign to, so
    vectors raise ValueError.
    """
    if not len(starts):
        if vectors.isEmpty():
            return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
        raise ValueError("vectors need at least one centroid")
    ship_package(vectors.sparkSession)
    history = [np.array(starts, np.int64)]
    width = history[0].shape[1]
    new = {"cluster": F.lit(0), "near": F.lit(0.0), "second": F.lit(0.0), "step": F.lit(0)}
    stored = vectors.select("id", F.col("vector").cast("array<int>").alias("vector")).withColumns(new)
    schema = stored.schema
    for step in range(rounds):
        now = history[-1]
        if step & (step - 1) == 0:
            stale = _stale(history) if step else F.lit(True)
            stored = cut_lineage(stored.withColumn("stale", stale).mapInArrow(_store(step, now), schema))
            totals = base = _totals(stored, now, measure=False)
        else:
            totals = base + _totals(stored.filter(_stale(history)), now, measure=True)
        moved = [[s // own[0] for s in own[1:]] if own[0] else old for own, old in zip(totals.tolist(), now.tolist(), strict=True)]
        history.append(np.array(moved, np.int64))
    last = history[-1]

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches, last):
            x, own = _vectors(batch, width).astype(np.int64), batch["cluster"].to_numpy(zero_copy_only=False).copy()
            stale = np.flatnonzero(batch["stale"].to_numpy(zero_copy_only=False))
            if len(stale):
                own[stale] = _nearest(x[stale], last)[0]
            yield pa.record_batch([batch["id"], pa.array(own), pa.array(((x - last[own]) ** 2).sum(1))], ["id", "cluster", "distance"])

    kind = schema["id"].dataType.simpleString()
    checked = stored.withColumn("stale", _stale(history) if rounds else F.lit(True))
    return checked.mapInArrow(finish, f"id {kind}, cluster int, distance long"), last.tolist()
