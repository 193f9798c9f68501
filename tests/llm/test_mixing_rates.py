"""Mixing rates against targets that can be met, and against a plain solver where they cannot."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm.mixing import mixing_rates

TARGETS = {"a": 0.5, "b": 0.2, "c": 0.2, "d": 0.1}


@pytest.fixture(scope="module")
def soft():
    """Documents that belong to several domains at once."""
    rng = np.random.default_rng(6)
    return rng.dirichlet([0.1, 0.2, 0.3, 0.2], 500), rng.integers(1, 900, 500)


def rated(spark, soft, least):
    rows = [(k, int(t), p.tolist()) for k, (p, t) in enumerate(zip(*soft, strict=True))]
    table = spark.createDataFrame([*rows, (9999, 0, [0.25] * 4)], "id long, tokens long, posteriors array<double>").coalesce(2)
    found = mixing_rates(table, list(TARGETS), TARGETS, least).orderBy("id").collect()
    assert found[-1]["rate"] == 1
    return np.array([r["rate"] for r in found[:-1]])


def test_soft_domains_reach_their_targets(spark, soft):
    rates = rated(spark, soft, 0.0)
    totals = (rates * soft[1]) @ soft[0]
    assert rates.min() >= 0
    assert totals / totals.sum() == pytest.approx(list(TARGETS.values()), abs=0.002)


def test_least_rate_comes_close_to_the_optimum(spark, soft):
    p, tokens = soft
    a = p * tokens[:, None]
    wanted = np.array(list(TARGETS.values()))
    total = (a.sum(0) / wanted).max()
    rates = rated(spark, soft, 1.0)
    assert rates.min() >= 1
    # An independent solver: accelerated projected gradient with one step size for all.
    best, ahead, step = np.ones(len(a)), np.ones(len(a)), 1 / np.linalg.norm(a, 2) ** 2
    for k in range(10_000):
        new = np.maximum(1, ahead + step * (a @ (wanted * total - ahead @ a)))
        best, ahead = new, new + k / (k + 3) * (new - best)
    distance = [np.linalg.norm(wanted * total - r @ a) / total for r in (np.ones(len(a)), rates, best)]
    assert distance[1] <= distance[2] + 0.01 and distance[1] < distance[0]


def test_reached_targets_change_nothing(spark):
    table = spark.createDataFrame([(1, 10, [1.0, 0.0]), (2, 10, [0.0, 1.0])], "id long, tokens long, posteriors array<double>")
    assert {r["rate"] for r in mixing_rates(table, ["a", "b"], {"a": 1, "b": 1}).collect()} == {1}
    assert mixing_rates(table.filter(F.lit(False)), ["a", "b"], {"a": 1}).count() == 0
