"""Reports on stored test-set predictions of the fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import evaluation
from tillwise.plans.common import SEED
from tillwise.sources.tables import read_model_scores

REGRESSORS = ["lasso", "ridge", "random_forest", "gradient_boosting"]
CLASSIFIERS = ["svm_rbf", "knn_5", "mlp"]


def scores_of(spark: SparkSession, tables_dir: str, models: list[str]) -> DataFrame:
    """Prediction rows of the given models, each (model, row_id) once."""
    rows = read_model_scores(spark, tables_dir).where(F.col("model").isin(models))
    return rows.dropDuplicates(["model", "row_id"])


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and R2 of every regressor's test predictions."""
    return evaluation.regression_metrics(scores_of(spark, tables_dir, REGRESSORS))


REGRESSION_METRICS_SQL = """
WITH s AS (SELECT DISTINCT ON (model, row_id) * FROM model_scores
           WHERE model IN ('lasso', 'ridge', 'random_forest', 'gradient_boosting')),
a AS (SELECT model, count(*) AS rows, sum((label - prediction) ^ 2) AS rss, var_pop(label) * count(*) AS tss
      FROM s GROUP BY model)
SELECT model, rows, sqrt(rss / rows) AS rmse,
       CASE WHEN tss = 0 THEN (CASE WHEN rss = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - rss / tss END AS r2
FROM a
"""


def classification_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of every classifier's predicted classes."""
    return evaluation.accuracy(scores_of(spark, tables_dir, CLASSIFIERS))


CLASSIFICATION_ACCURACY_SQL = """
WITH s AS (SELECT DISTINCT ON (model, row_id) * FROM model_scores WHERE model IN ('svm_rbf', 'knn_5', 'mlp'))
SELECT model, count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM s GROUP BY model
"""


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of every classifier, from (0, 0) down the distinct scores."""
    return evaluation.roc_curve(scores_of(spark, tables_dir, CLASSIFIERS))


_ROC_GROUPS_SQL = """
WITH s AS (SELECT DISTINCT ON (model, row_id) * FROM model_scores
           WHERE model IN ('svm_rbf', 'knn_5', 'mlp') AND score IS NOT NULL AND NOT isnan(score)),
g AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY model, score),
t AS (SELECT model, sum(pos) AS P, sum(neg) AS N FROM g GROUP BY model HAVING sum(pos) > 0 AND sum(neg) > 0),
c AS (SELECT g.*, t.P, t.N,
             coalesce(sum(pos) OVER w, 0) AS pos_before, coalesce(sum(neg) OVER w, 0) AS neg_before,
             row_number() OVER (PARTITION BY g.model ORDER BY score DESC) AS point
      FROM g JOIN t USING (model)
      WINDOW w AS (PARTITION BY g.model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

ROC_CURVE_POINTS_SQL = (
    _ROC_GROUPS_SQL
    + """
SELECT model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t
UNION ALL
SELECT model, CAST(point AS INTEGER), score, (neg_before + neg) / N, (pos_before + pos) / P FROM c
"""
)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid area under each classifier's ROC curve, exact and rounded."""
    return evaluation.roc_auc(scores_of(spark, tables_dir, CLASSIFIERS))


ROC_AUC_SQL = (
    _ROC_GROUPS_SQL
    + """
SELECT model, sum((neg / N) * (2 * pos_before + pos) / (2 * P)) AS auc,
       round_even(sum((neg / N) * (2 * pos_before + pos) / (2 * P)), 3) AS auc_rounded
FROM c GROUP BY model
"""
)


def bootstrap_r2_interval(spark: SparkSession, tables_dir: str, replicates: int = 1000) -> DataFrame:
    """95% bootstrap interval of each regressor's test R2, without refitting."""
    rows = scores_of(spark, tables_dir, REGRESSORS)
    full = evaluation.regression_metrics(rows).select("model", "r2")
    ci = evaluation.bootstrap_intervals(rows, "r2", replicates, SEED)
    return full.join(ci, on="model").select("model", "r2", "lo", "hi", "replicates")


def bootstrap_accuracy_interval(spark: SparkSession, tables_dir: str, replicates: int = 1000) -> DataFrame:
    """95% bootstrap interval of each classifier's test accuracy."""
    rows = scores_of(spark, tables_dir, CLASSIFIERS)
    full = evaluation.accuracy(rows).select("model", "accuracy")
    ci = evaluation.bootstrap_intervals(rows, "accuracy", replicates, SEED)
    return full.join(ci, on="model").select("model", "accuracy", "lo", "hi", "replicates")


def model_score_report(spark: SparkSession, tables_dir: str, replicates: int = 1000) -> DataFrame:
    """One row per model: kind, rows, headline metric, ROC area and bootstrap interval."""
    reg_rows = scores_of(spark, tables_dir, REGRESSORS)
    cls_rows = scores_of(spark, tables_dir, CLASSIFIERS)
    reg = evaluation.regression_metrics(reg_rows).join(
        evaluation.bootstrap_intervals(reg_rows, "r2", replicates, SEED), on="model"
    ).select(
        "model",
        F.lit("regression").alias("kind"),
        "rows",
        F.lit("r2").alias("metric"),
        F.bround("r2", 4).alias("value"),
        F.lit(None).cast("double").alias("auc"),
        "lo",
        "hi",
    )
    cls = (
        evaluation.accuracy(cls_rows)
        .join(evaluation.roc_auc(cls_rows).select("model", "auc"), on="model", how="left")
        .join(evaluation.bootstrap_intervals(cls_rows, "accuracy", replicates, SEED), on="model")
        .select(
            "model",
            F.lit("classification").alias("kind"),
            "rows",
            F.lit("accuracy").alias("metric"),
            F.bround("accuracy", 4).alias("value"),
            "auc",
            "lo",
            "hi",
        )
    )
    return reg.unionByName(cls)
