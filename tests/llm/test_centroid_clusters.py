"""Clusters against a plain loop that measures every vector in every round."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import centroid_clusters
from tillwise.llm.centroid_clusters import cluster_vectors, squared_distances
from tillwise.llm.jobs import vector_clusters

SCHEMA = "id long, vector array<long>, cluster string, stale string"


def plain(x: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    for _ in range(rounds + 1):
        distances = ((x[:, None, :] - centroids) ** 2).sum(2)
        own = distances.argmin(1)
        last, centroids = centroids, np.array([x[own == j].sum(0) // (own == j).sum() if (own == j).any() else c for j, c in enumerate(centroids)])
    return own, distances.min(1), last


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(8)
    centres = rng.integers(-3000, 3000, size=(6, 5))
    x = np.concatenate([centres[k % 6] + rng.integers(-1200, 1200, size=5) for k in range(900)]).reshape(-1, 5)
    x[300:600] = x[300]
    return x


@pytest.mark.parametrize("rounds", [0, 1, 2, 7, 10])
def test_equals_measuring_everything(spark, points, rounds):
    starts = np.concatenate([points[:5], points[300:302], [[10**6] * 5]])
    table = spark.createDataFrame([(k, v.tolist(), "", "") for k, v in enumerate(points)], SCHEMA).repartition(4)
    found, centroids = cluster_vectors(table, starts.tolist(), rounds)
    own, distances, last = plain(points, starts, rounds)
    rows = sorted(tuple(r) for r in found.collect())
    assert rows == list(zip(range(len(points)), own.tolist(), distances.tolist(), strict=True))
    assert centroids == last.tolist()


def test_settled_vectors_are_not_measured_again(spark, points):
    """Centroids that step away and come back leave all bounds as they were."""
    starts = points[:6]
    table = spark.createDataFrame([(k, v.tolist(), "", "") for k, v in enumerate(points)], SCHEMA)
    rows = table.select("id", "vector").withColumns({"cluster": F.lit(0), "near": F.lit(0.0), "second": F.lit(0.0), "step": F.lit(0), "stale": F.lit(True)})
    stored = rows.mapInArrow(centroid_clusters._store(0, starts), rows.drop("stale").schema).cache()
    back = [starts, starts + 50_000, starts]
    tied = stored.filter("near >= second * 0.999999").count()
    assert stored.filter(centroid_clusters._stale(back)).count() <= tied
    assert stored.filter(centroid_clusters._stale(back[:2])).count() == len(points)


def test_large_numbers_stay_exact():
    x = np.array([[(1 << 27) - 1] * 64, [1 - (1 << 27)] * 64, [0] * 63 + [1]])
    assert squared_distances(x, x[1:]).tolist() == [[sum((a - b) ** 2 for a, b in zip(u, v, strict=True)) for v in x[1:].tolist()] for u in x.tolist()]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(empty, [])[0].count() == 0
    found, centroids = cluster_vectors(empty, [[1, 2]])
    assert found.count() == 0 and centroids == [[1, 2]]
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1], "", "")], SCHEMA), [])
    twice = spark.createDataFrame([(None, [4, -3], "", ""), (7, [4, -3], "", ""), (7, [9, 9], "", "")], SCHEMA)
    assert sorted(r["distance"] for r in cluster_vectors(twice, [[0, 0]], 1)[0].collect()) == [17, 17, 80]


def test_job_leaves_out_unusable_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    good = [(k, rng.normal(size=64).tolist()) for k in range(60)]
    bad = [(100, None), (101, [1.0] * 63), (102, [None] + [1.0] * 63), (103, [float("nan")] * 64), (104, [float("inf")] * 64), (105, [1e30] * 64)]
    for name, rows in {"some": good + bad, "few": good[:3], "none": bad}.items():
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found = vector_clusters(spark, f"{tmp_path}/{name}").collect()
        assert {r["vec_id"] for r in found} == {k for k, _ in rows if k < 100}
        assert {r["inertia"] for r in found} <= {sum(r["distance"] for r in found)}
        for r in found:
            assert r["cluster_inertia"] == sum(o["distance"] for o in found if o["cluster"] == r["cluster"])
