"""Seeded splits and folds, exact quantiles, and the linear solvers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillwise.operators.ranking import assign_folds, exact_median, exact_quantiles, global_rank, holdout_split


def test_holdout_exact_size_and_partition_independent(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "customer_id")
    a = holdout_split(df, "customer_id", 0.2, 42)
    b = holdout_split(df.repartition(7), "customer_id", 0.2, 42, partitions=3)
    test_a = {r["customer_id"] for r in a.where("is_test").collect()}
    test_b = {r["customer_id"] for r in b.where("is_test").collect()}
    assert len(test_a) == math.ceil(0.2 * 1001) and test_a == test_b


def test_folds_balanced_within_strata(spark):
    df = spark.range(0, 503).select(F.col("id").alias("customer_id"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    folds = assign_folds(df, "customer_id", 5, 42, stratify="y")
    for y in (0, 1):
        sizes = [r["count"] for r in folds.where(F.col("y") == y).groupBy("fold").count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_global_rank_with_heavy_ties(spark):
    df = spark.createDataFrame([(i, 1.0 if i % 3 else float(i)) for i in range(300)], "id long, v double")
    ranks = sorted(r["rank"] for r in global_rank(df, ["v", "id"], partitions=4).collect())
    assert ranks == list(range(300))


def test_exact_quantiles(spark):
    vals = [1.0, 2.0, 2.0, 2.0, 10.0, 7.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    assert exact_median(df, "v") == pytest.approx(np.median(vals))
    lo, hi = exact_quantiles(df, "v", [0.025, 0.975])
    assert lo == pytest.approx(np.percentile(vals, 2.5)) and hi == pytest.approx(np.percentile(vals, 97.5))


@pytest.fixture(scope="module")
def sparse_data(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(300, 5))
    y = 2.0 * x[:, 0] - 1.0 * x[:, 2] + 0.1 * rng.normal(size=300) + 3.0
    df = spark.createDataFrame([(i % 3, x[i].tolist(), float(y[i])) for i in range(300)], "g long, x array<double>, y double")
    return x, y, df
