"""Long export fields, half-done merges and ties at a cut."""

import pytest
from tillwise.operators.partitioning import kmeans


def test_kmeans_finds_rare_vectors_among_copies(spark):
    rows = [(i, [float(max(0, i - 95))] * 6) for i in range(100)]
    points = spark.createDataFrame(rows, "point_id long, scaled array<double>")
    centers, inertia = kmeans(points, 4)
    assert len(centers) == 4 and inertia == pytest.approx(3.0)
