"""Scaling, neighbourhoods and tier summaries of the segmentation points.

All distance work runs in the block-pair engine: exact, bounded memory
per task, and pruned by block bounding boxes where the question allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import neighbors
from tillwise.operators.features import standardize_array
from tillwise.operators.ranking import global_rank
from tillwise.sources.tables import read_segment_points

DIMS = 6
RADIUS = 0.8
NEIGHBOURS = 5
K_DISTANCE_K = 12

# Standardised segmentation points in DuckDB SQL (population deviation, 0 -> 1).
SCALED_POINTS_CTE = """
stats AS (
  SELECT [avg(features[1]), avg(features[2]), avg(features[3]),
          avg(features[4]), avg(features[5]), avg(features[6])] AS m,
         [stddev_pop(features[1]), stddev_pop(features[2]), stddev_pop(features[3]),
          stddev_pop(features[4]), stddev_pop(features[5]), stddev_pop(features[6])] AS s
  FROM segment_points
),
scaled_points AS (
  SELECT point_id, tier, features,
         list_transform(range(1, 7), lambda j: (features[j] - stats.m[j]) /
             CASE WHEN stats.s[j] IS NULL OR stats.s[j] = 0 THEN 1.0 ELSE stats.s[j] END) AS scaled
  FROM segment_points, stats
)"""


def scaled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segmentation points with their z-scored ``scaled`` vector."""
    return standardize_array(read_segment_points(spark, tables_dir), "features", DIMS, "scaled")


def standardize_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-score each of the six features with the mean and population deviation."""
    return scaled_points(spark, tables_dir).select("point_id", "scaled")


STANDARDIZE_POINTS_SQL = f"""
WITH {SCALED_POINTS_CTE.strip()}
SELECT point_id, scaled FROM scaled_points
"""


def tier_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every unscaled feature per marketing tier (two decimals, half-even)."""
    from tillwise.operators.features import SEGMENT_FEATURES

    pts = read_segment_points(spark, tables_dir).where(F.col("tier").isNotNull())
    aggs = [F.count("*").alias("points")] + [
        F.bround(F.avg(F.element_at("features", j + 1)), 2).alias(name) for j, name in enumerate(SEGMENT_FEATURES)
    ]
    return pts.groupBy("tier").agg(*aggs)


TIER_PROFILES_SQL = """
SELECT tier, count(*) AS points,
       round_even(avg(features[1]), 2) AS frequency, round_even(avg(features[2]), 2) AS total_quantity,
       round_even(avg(features[3]), 2) AS total_spent, round_even(avg(features[4]), 2) AS avg_price,
       round_even(avg(features[5]), 2) AS unique_products, round_even(avg(features[6]), 2) AS spent_per_transaction
FROM segment_points WHERE tier IS NOT NULL GROUP BY tier
"""


def nearest_neighbors(spark: SparkSession, tables_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest other points of every point, ties by neighbour id."""
    return neighbors.knn(scaled_points(spark, tables_dir), None, k)


NEAREST_NEIGHBORS_SQL = f"""
WITH {SCALED_POINTS_CTE.strip()},
d AS (
  SELECT a.point_id, b.point_id AS neighbor_id,
         sqrt(list_sum(list_transform(range(1, 7), lambda j: (a.scaled[j] - b.scaled[j]) * (a.scaled[j] - b.scaled[j])))) AS distance
  FROM scaled_points a JOIN scaled_points b ON a.point_id <> b.point_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY distance, neighbor_id) AS rank FROM d)
SELECT point_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM r WHERE rank <= 5
"""


def approx_nearest_neighbors(spark: SparkSession, tables_dir: str, k: int = NEIGHBOURS, probes: int = 3) -> DataFrame:
    """Approximate k nearest neighbours by an inverted-file search over K-means cells.

    Work per point is bounded by the sub-blocks of ``probes`` cells instead
    of all points; distances are exact, a few true neighbours may be missed.
    """
    return neighbors.approx_knn(scaled_points(spark, tables_dir), k, probes=probes)


def radius_neighbor_pairs(spark: SparkSession, tables_dir: str, eps: float = RADIUS) -> DataFrame:
    """Every ordered pair of distinct points within ``eps`` of each other."""
    return neighbors.radius_pairs(scaled_points(spark, tables_dir), eps)


RADIUS_NEIGHBOR_PAIRS_SQL = f"""
WITH {SCALED_POINTS_CTE.strip()},
d AS (
  SELECT a.point_id, b.point_id AS neighbor_id,
         sqrt(list_sum(list_transform(range(1, 7), lambda j: (a.scaled[j] - b.scaled[j]) * (a.scaled[j] - b.scaled[j])))) AS distance
  FROM scaled_points a JOIN scaled_points b ON a.point_id <> b.point_id
)
SELECT point_id, neighbor_id, distance FROM d WHERE distance <= 0.8
"""


def k_distance_curve(spark: SparkSession, tables_dir: str, k: int = K_DISTANCE_K) -> DataFrame:
    """Sorted distance of every point to its k-th nearest point (itself included)."""
    kd = neighbors.k_distance(scaled_points(spark, tables_dir), k)
    ranked = global_rank(kd, ["k_distance", "point_id"], name="_pos")
    return ranked.select((F.col("_pos") + 1).cast("bigint").alias("position"), "point_id", "k_distance")


K_DISTANCE_CURVE_SQL = f"""
WITH {SCALED_POINTS_CTE.strip()},
d AS (
  SELECT a.point_id,
         sqrt(list_sum(list_transform(range(1, 7), lambda j: (a.scaled[j] - b.scaled[j]) * (a.scaled[j] - b.scaled[j])))) AS distance
  FROM scaled_points a JOIN scaled_points b ON true
),
r AS (SELECT point_id, distance, row_number() OVER (PARTITION BY point_id ORDER BY distance) AS rn,
             count(*) OVER (PARTITION BY point_id) AS n FROM d),
kd AS (SELECT point_id, distance AS k_distance FROM r WHERE rn = least(12, n))
SELECT CAST(row_number() OVER (ORDER BY k_distance, point_id) AS BIGINT) AS position, point_id, k_distance FROM kd
"""
