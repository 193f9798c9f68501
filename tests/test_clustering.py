"""Clustering operators on small inputs with known or brute-force answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.operators import  partitioning

LINE = [0.0, 1.0, 3.0, 10.0, 12.0]


@pytest.fixture(scope="module")
def line_points(spark):
    return spark.createDataFrame([(i, [v]) for i, v in enumerate(LINE)], "point_id long, scaled array<double>")


def test_kmeans_two_groups(line_points):
    centers, inertia = partitioning.kmeans(line_points, 2, dims=1, n_init=5)
    assert inertia == pytest.approx(6.6667, abs=1e-4)
    labels = {r["point_id"]: r["cluster"] for r in partitioning.assign(line_points, centers).collect()}
    assert labels == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1}


def test_kmeans_steps_do_not_start_a_task_per_few_rows(line_points, monkeypatch):
    tasks, steps = [], partitioning.lloyd_many

    def watched(points, *args):
        tasks.append(points.rdd.getNumPartitions())
        return steps(points, *args)

    monkeypatch.setattr(partitioning, "lloyd_many", watched)
    _, inertia = partitioning.kmeans(line_points.repartition(5), 2, dims=1, n_init=5)
    assert tasks == [1] and inertia == pytest.approx(6.6667, abs=1e-4)


def test_kmedoids_cost(line_points):
    labels, cost, ids = partitioning.kmedoids(line_points, 2, dims=1, block_size=2)
    assert cost == pytest.approx(5.0)
    assert ids[0] == 1 and ids[1] in (3, 4)


def _brute_knn(x, ids, k):
    out = {}
    for i in range(len(x)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = sorted((d[j], ids[j]) for j in range(len(x)) if j != i)[:k]
        out[ids[i]] = [o[1] for o in order]
    return out


@pytest.fixture(scope="module")
def cloud(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(400, 3)), 1)
    x[100] = x[7]
    x[101] = x[7]
    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(len(x))], "point_id long, scaled array<double>")
    return x, df


def test_kmeans_partition_is_stable(cloud):
    x, df = cloud
    centers, _ = partitioning.kmeans(df, 4, dims=3, n_init=3)
    labels = {r["point_id"]: r["cluster"] for r in partitioning.assign(df, centers).collect()}
    lab = np.array([labels[i] for i in range(len(x))])
    means = np.array([x[lab == c].mean(axis=0) for c in range(4)])
    nearest = np.argmin(((x[:, None, :] - means[None, :, :]) ** 2).sum(-1), axis=1)
    assert (nearest == lab).all()
    assert lab[100] == lab[7] == lab[101]


def test_nearest_centers_of_more_rows_than_a_tile():
    rng = np.random.default_rng(4)
    x = rng.integers(0, 4, (3000, 2)).astype(float)
    centers = np.concatenate([rng.uniform(0, 4, (30, 2)), x[:10], x[:10]])
    d = ((x[:, None] - centers[None]) ** 2).sum(axis=2)
    found, cost = partitioning._nearest(x, centers)
    assert found.tolist() == d.argmin(axis=1).tolist()
    assert cost == pytest.approx(d.min(axis=1).sum())


def test_queries_go_only_to_blocks_that_their_balls_touch(spark):
    from tillwise.operators.blocks import make_blocks, route_to_blocks

    points = spark.range(400).select("id", F.array(F.col("id").cast("double"), F.lit(0.0)).alias("v"))
    blocks = make_blocks(points, "v", 2, "id", block_size=50)
    near = route_to_blocks(blocks.df.withColumn("radius", F.when(F.col("id") == 0, 1000.0).otherwise(0.25)), blocks, "v", 2)
    met = {r["id"]: r["count"] for r in near.groupBy("id").count().collect()}
    # One wide ball in a block does not send the block's other points everywhere.
    assert met.pop(0) == blocks.n_blocks and set(met.values()) == {1}


def test_swap_gains_of_blocks_larger_than_a_tile():
    import pandas as pd

    from tillwise.operators.blocks import grid_size

    assert all(-(-n // grid_size(n)) <= 16 for n in (1, 5_000, 250_000, 2_000_000))
    rng = np.random.default_rng(3)
    x, medoids = rng.normal(size=(1500, 2)), np.array([[0.0, 0.0], [1.0, 1.0]])
    to = np.sqrt(((x[:, None] - medoids) ** 2).sum(axis=2))
    pdf = pd.DataFrame({"id": range(1500), "v": list(x), "d1": to.min(axis=1), "d2": to.max(axis=1), "n1": to.argmin(axis=1)})
    got = np.stack(partitioning._swap_fn("v", 2, 2)(pdf[["id", "v"]], pdf)["delta"])
    for c in (0, 1100, 1499):
        new = np.sqrt(((x - x[c]) ** 2).sum(axis=1))
        wanted = [np.minimum(new, to[:, 1 - m]).sum() - to.min(axis=1).sum() for m in (0, 1)]
        assert got[c] == pytest.approx(wanted)
