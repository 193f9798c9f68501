"""Prediction jobs on the returning-customer table.

The model table is built once per job: the customer table, a K-means
label on the six z-scored clustering features, a seeded 80/20 holdout
(exactly ceil(0.2 n) test rows), five plain and five stratified folds of
the training rows, and the eleven inputs z-scored with training-row
moments. It is checkpointed so every fit reads it without recomputing.

Regression targets log future spend with Lasso, Ridge, a random forest
and gradient boosting; classification predicts the high-value flag with
an RBF SVM, 5-nearest neighbours and a neural network. Fold fits run as
concurrent Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import learners, linear, partitioning
from tillwise.operators.boosting import Trees, fit_boosted_trees
from tillwise.operators.evaluation import accuracy, regression_metrics, roc_auc
from tillwise.operators.features import FEATURE_COLUMNS, SEGMENT_FEATURES, apply_standardizer, fit_standardizer
from tillwise.operators.ranking import assign_folds, holdout_split as holdout_op
from tillwise.plans import saved_models
from tillwise.plans.common import SEED
from tillwise.plans.prepare import customer_baseline
from tillwise.session import cut_lineage, scratch_path

INPUTS = [*FEATURE_COLUMNS, "kmeans_cluster"]
DIMS = len(INPUTS)
ALPHAS = [0.0001, 0.001, 0.01, 0.05, 0.1, 0.5, 1.0]
FOLDS = 5
# Independent fits run as concurrent Spark jobs; each tree fit may hold up to
# maxMemoryInMB of split statistics, so concurrency stays bounded.
MAX_CONCURRENT_FITS = 4
# Networks and SVMs hold no such statistics.
MAX_CONCURRENT_FOLDS = 8
ROWS_PER_PARTITION = 20_000
REGRESSORS = ["lasso", "ridge", "random_forest", "gradient_boosting"]
CLASSIFIERS = ["svm_rbf", "knn_5", "mlp"]


def segment_features(baseline: DataFrame) -> DataFrame:
    """The six clustering features of each customer, z-scored over the table."""
    stats = fit_standardizer(baseline, SEGMENT_FEATURES)
    scaled = apply_standardizer(baseline.select("customer_id", *SEGMENT_FEATURES), stats)
    return scaled.select("customer_id", F.array(*[F.col(c).cast("double") for c in SEGMENT_FEATURES]).alias("scaled"))


def customer_segment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six clustering features per returning customer, z-scored over the cohort."""
    return segment_features(customer_baseline(spark, tables_dir))


@dataclass
class Segments:
    """K-means centres of the clustering features, and the moments that scale them."""

    moments: dict[str, tuple[float, float]]
    centers: np.ndarray

    def label(self, customers: DataFrame) -> DataFrame:
        """``customers`` with the number of the nearest centre as ``kmeans_cluster``."""
        scaled = [(F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in self.moments.items()]
        return partitioning.assign(customers.withColumn("scaled", F.array(*scaled)), self.centers, out="kmeans_cluster").drop("scaled")


def segmented_customers(spark: SparkSession, tables_dir: str, seed: int = SEED) -> tuple[DataFrame, Segments]:
    """The customer table with K-means labels, and what assigns them to further customers."""
    base = cut_lineage(customer_baseline(spark, tables_dir))
    centers, _ = partitioning.kmeans(segment_features(base), 4, n_init=10, seed=seed)
    segments = Segments(fit_standardizer(base, SEGMENT_FEATURES), centers)
    return segments.label(base), segments


def scaled_inputs(customers: DataFrame, moments: dict[str, tuple[float, float]]) -> Column:
    return F.array(*(((F.col(c) - F.lit(moments[c][0])) / F.lit(moments[c][1])).cast("double") for c in INPUTS))


def input_table(customers: DataFrame, seed: int = SEED) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Split, folds and standardised inputs ``x`` of segmented customers, and the moments of the training rows."""
    table = cut_lineage(holdout_op(customers, "customer_id", 0.2, seed))
    train = table.where(~F.col("is_test"))
    folds = assign_folds(train.select("customer_id"), "customer_id", FOLDS, seed)
    strata = assign_folds(train.select("customer_id", "high_value"), "customer_id", FOLDS, seed, stratify="high_value")
    table = table.join(folds, on="customer_id", how="left").join(
        strata.select("customer_id", F.col("fold").alias("sfold")), on="customer_id", how="left"
    )
    moments = fit_standardizer(train, INPUTS)
    out = table.select(
        "customer_id",
        scaled_inputs(table, moments).alias("x"),
        "log_future_spent",
        "high_value",
        "is_test",
        F.coalesce("fold", F.lit(-1)).cast("int").alias("fold"),
        F.coalesce("sfold", F.lit(-1)).cast("int").alias("sfold"),
    )
    table = cut_lineage(out)
    # Fits pass over these rows hundreds of times: few, well-filled partitions keep each pass short.
    return table.coalesce(max(1, -(-table.count() // ROWS_PER_PARTITION))), moments


def model_table(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Customer rows with the K-means label, split, folds and standardised inputs ``x``."""
    return input_table(segmented_customers(spark, tables_dir, seed)[0], seed)[0]


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the returning customers (exactly ceil(0.2 n) test rows)."""
    return holdout_op(customer_baseline(spark, tables_dir).select("customer_id"), "customer_id", 0.2, SEED)


def kfold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five seeded folds of the training customers, sizes within one."""
    split = holdout_split(spark, tables_dir)
    return assign_folds(split.where(~F.col("is_test")).select("customer_id"), "customer_id", FOLDS, SEED)


def stratified_fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five seeded folds of the training customers, sizes within one per class."""
    base = customer_baseline(spark, tables_dir).select("customer_id", "high_value")
    split = holdout_op(base, "customer_id", 0.2, SEED)
    train = split.where(~F.col("is_test")).select("customer_id", "high_value")
    return assign_folds(train, "customer_id", FOLDS, SEED, stratify="high_value").select("customer_id", "high_value", "fold")


# ---------------------------------------------------------------- regression


@dataclass
class RegressionRun:
    table: DataFrame
    alpha: float
    alpha_scores: list[tuple[float, float, list[float]]]
    coefficients: dict[str, tuple[np.ndarray, float]]
    models: dict = field(default_factory=dict)
    predictions: DataFrame | None = None
    cv: dict[str, list[float]] = field(default_factory=dict)


def _linear_fits(table: DataFrame):
    stats = linear.group_stats(table.where(~F.col("is_test")), "x", "log_future_spent", "fold", DIMS)
    train_all = sum(stats.values(), linear.Stats.zero(DIMS))
    return stats, train_all


def select_alpha(stats: dict[int, linear.Stats], alphas: list[float] = ALPHAS):
    """Mean fold R2 per penalty; the best wins, the smallest penalty on ties.

    Each fold walks the penalties from largest to smallest, warm-starting
    from the previous solution.
    """
    per_alpha: dict[float, list[float]] = {a: [0.0] * FOLDS for a in alphas}
    for f in range(FOLDS):
        fit_on = sum((s for g, s in stats.items() if g != f), linear.Stats.zero(DIMS))
        held = stats.get(f, linear.Stats.zero(DIMS))
        w = None
        for a in sorted(alphas, reverse=True):
            w, b = linear.lasso(fit_on, a, start=w)
            per_alpha[a][f] = linear.r2(held, w, b)
    scores = [(a, float(np.mean(per_alpha[a])), per_alpha[a]) for a in alphas]
    best = max(scores, key=lambda t: (t[1], -t[0]))
    return best[0], scores


def linear_prediction(table: DataFrame, w: np.ndarray, b: float) -> DataFrame:
    pred = F.lit(b)
    for j in range(DIMS):
        pred = pred + F.element_at("x", j + 1) * F.lit(float(w[j]))
    return pred


def tree_predictions(model, rows: DataFrame) -> DataFrame:
    """``rows`` with the prediction of a forest or of boosted trees."""
    return model.predict(rows, "x") if isinstance(model, Trees) else learners.predict(model, rows, "x")


def regression_run(
    spark: SparkSession, tables_dir: str, with_trees: bool = True, with_cv: bool = True, table: DataFrame | None = None, with_holdout: bool = True
) -> RegressionRun:
    """Fit the four regressors, score the holdout and cross-validate.

    Without ``with_holdout`` only the fold models are fitted.
    """
    table = model_table(spark, tables_dir) if table is None else table
    stats, train_all = _linear_fits(table)
    alpha, scores = select_alpha(stats)
    lasso_w = linear.lasso(train_all, alpha)
    ridge_w = linear.ridge(train_all, 1.0)
    run = RegressionRun(table, alpha, scores, {"lasso": lasso_w, "ridge": ridge_w})
    test = table.where(F.col("is_test"))
    parts = [
        test.select(F.lit(name).alias("model"), "customer_id", F.col("log_future_spent").alias("label"), linear_prediction(test, w, b).alias("prediction"))
        for name, (w, b) in run.coefficients.items()
    ]
    run.cv["lasso"] = next(s[2] for s in scores if s[0] == alpha)
    ridge_cv = []
    for f in range(FOLDS):
        fit_on = sum((s for g, s in stats.items() if g != f), linear.Stats.zero(DIMS))
        w, b = linear.ridge(fit_on, 1.0)
        ridge_cv.append(linear.r2(stats.get(f, linear.Stats.zero(DIMS)), w, b))
    run.cv["ridge"] = ridge_cv
    if with_trees:
        train = table.where(~F.col("is_test"))
        boosted = fit_boosted_trees(train, "x", "log_future_spent", "fold", FOLDS if with_cv else 0)
        folds = ([None] if with_holdout else []) + (list(range(FOLDS)) if with_cv else [])

        # The forests of all rows and of each fold are independent Spark job
        # sequences; running them concurrently overlaps their stages.
        def forest(f: int | None):
            return f, learners.random_forest(train if f is None else train.where(F.col("fold") != f), "x", "log_future_spent", seed=SEED)

        with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_FITS) as pool:
            forests = dict(pool.map(forest, folds))
        fitted = {"random_forest": forests, "gradient_boosting": {None: boosted[0], **dict(enumerate(boosted[1:]))}}
        for name, models in fitted.items():
            if with_holdout:
                run.models[name] = models[None]
                parts.append(
                    tree_predictions(models[None], test).select(
                        F.lit(name).alias("model"), "customer_id", F.col("log_future_spent").alias("label"), "prediction"
                    )
                )
            if with_cv:
                held = [
                    tree_predictions(models[f], train.where(F.col("fold") == f)).select(
                        F.lit(str(f)).alias("model"), F.col("log_future_spent").alias("label"), "prediction"
                    )
                    for f in range(FOLDS)
                ]
                by_fold = {r["model"]: float(r["r2"]) for r in regression_metrics(reduce(DataFrame.unionByName, held)).collect()}
                run.cv[name] = [by_fold[str(f)] for f in range(FOLDS) if str(f) in by_fold]
    if not with_holdout:
        return run
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    run.predictions = cut_lineage(preds)
    return run


def _regression_table(spark: SparkSession, run: RegressionRun) -> DataFrame:
    metrics = {r["model"]: r for r in regression_metrics(run.predictions).collect()}
    rows = []
    for name in REGRESSORS:
        if name not in metrics:
            continue
        cv = run.cv.get(name)
        rows.append(
            (
                name,
                round(float(metrics[name]["rmse"]), 4),
                round(float(metrics[name]["r2"]), 4),
                None if cv is None else round(float(np.mean(cv)), 4),
            )
        )
    return spark.createDataFrame(rows, "model string, test_rmse double, test_r2 double, cv_r2 double")


def predict_future_spend(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Whole regression job: four regressors compared on the holdout and by fold R2.

    The fitted models, the Lasso scores per penalty and fold and the segmented
    customers are saved under ``output`` (a scratch folder unless given).
    """
    customers, segments = segmented_customers(spark, tables_dir)
    table, moments = input_table(customers)
    run = regression_run(spark, tables_dir, table=table)
    folder = output or scratch_path(spark, "spend-models")
    saved_models.save_customers(customers, segments, moments, folder)
    saved_models.save_regressors(run, folder)
    return _regression_table(spark, run)


def regressor_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE, test R2 and cross-validated R2 of the four regressors, four decimals."""
    return _regression_table(spark, regression_run(spark, tables_dir))


def lasso_alpha_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean five-fold R2 of every Lasso penalty; the best (smallest on ties) is chosen."""
    table = model_table(spark, tables_dir)
    stats, _ = _linear_fits(table)
    alpha, scores = select_alpha(stats)
    rows = [(float(a), float(m), a == alpha) for a, m, _ in scores]
    return spark.createDataFrame(rows, "alpha double, mean_cv_r2 double, chosen boolean")


def lasso_selected_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the chosen Lasso on all training rows and whether each is kept."""
    table = model_table(spark, tables_dir)
    stats, train_all = _linear_fits(table)
    alpha, _ = select_alpha(stats)
    w, _ = linear.lasso(train_all, alpha)
    rows = [(name, float(w[j]), bool(abs(w[j]) > 1e-6)) for j, name in enumerate(INPUTS)]
    return spark.createDataFrame(rows, "feature string, coefficient double, retained boolean")


def ridge_spend_model(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients (penalty 1, unpenalised intercept) on the standardised inputs."""
    table = model_table(spark, tables_dir)
    _, train_all = _linear_fits(table)
    w, b = linear.ridge(train_all, alpha)
    rows = [(name, float(w[j])) for j, name in enumerate(INPUTS)] + [("intercept", float(b))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _tree_model(spark: SparkSession, tables_dir: str, which: str):
    table = model_table(spark, tables_dir)
    train = table.where(~F.col("is_test"))
    if which == "random_forest":
        model = learners.random_forest(train, "x", "log_future_spent", seed=SEED)
    else:
        model = fit_boosted_trees(train, "x", "log_future_spent")[0]
    return table, model


def random_forest_spend_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions of a 200-tree, depth-10 random forest of log future spend."""
    table, model = _tree_model(spark, tables_dir, "random_forest")
    test = table.where(F.col("is_test"))
    return tree_predictions(model, test).select("customer_id", F.col("log_future_spent").alias("label"), "prediction")


def gradient_boosting_spend_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions of 200 boosted depth-4 trees (learning rate 0.1)."""
    table, model = _tree_model(spark, tables_dir, "gradient_boosting")
    test = table.where(F.col("is_test"))
    return tree_predictions(model, test).select("customer_id", F.col("log_future_spent").alias("label"), "prediction")


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each input in the spend forest, ascending."""
    _, model = _tree_model(spark, tables_dir, "random_forest")
    imp = model.featureImportances.toArray()
    ordered = sorted(((float(imp[j]), name) for j, name in enumerate(INPUTS)))
    rows = [(i + 1, name, value) for i, (value, name) in enumerate(ordered)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


# ------------------------------------------------------------ classification


@dataclass
class ClassificationRun:
    table: DataFrame
    predictions: DataFrame
    cv: dict[str, list[float]]
    platt: tuple[float, float]
    models: dict


def _svm(train: DataFrame, gamma: float, seed: int = SEED):
    feats = learners.Nystroem(train, "x", DIMS, gamma, seed=seed)
    model = learners.linear_svm(feats.transform(train), "phi", "high_value")
    return feats, model


def svm_scores(feats, model, rows: DataFrame) -> DataFrame:
    return learners.svm_margins(model, feats.transform(rows), "phi").drop("phi")


def _oof_margins(train: DataFrame, gamma: float) -> DataFrame:
    def one(f: int) -> DataFrame:
        feats, model = _svm(train.where(F.col("sfold") != f), gamma)
        return svm_scores(feats, model, train.where(F.col("sfold") == f)).select("customer_id", "high_value", "margin")

    with ThreadPoolExecutor(max_workers=FOLDS) as pool:
        parts = [cut_lineage(p) for p in pool.map(one, range(FOLDS))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def calibrated(scored: DataFrame, a: float, b: float) -> DataFrame:
    prob = 1.0 / (1.0 + F.exp(-(F.lit(a) * F.col("margin") + F.lit(b))))
    return scored.withColumn("probability", prob).withColumn("prediction", (F.col("margin") > 0).cast("int"))


def mlp_scores(model, rows: DataFrame) -> DataFrame:
    scored = learners.predict(model, rows, "x")
    return scored.withColumn("probability", vector_to_array("probability")[1]).withColumn(
        "prediction", F.col("prediction").cast("int")
    )


def classification_run(spark: SparkSession, tables_dir: str, with_cv: bool = True, models: tuple[str, ...] = tuple(CLASSIFIERS), table: DataFrame | None = None) -> ClassificationRun:
    table = model_table(spark, tables_dir) if table is None else table
    train = table.where(~F.col("is_test"))
    test = table.where(F.col("is_test"))
    gamma = learners.kernel_gamma(train, "x", DIMS)

    # Independent fits run concurrently: the SVM on all training rows, its
    # out-of-fold SVMs for calibration, the network, and (for the fold
    # accuracies) every model again on each set of four folds.
    def svm_fit(rows: DataFrame):
        return _svm(rows, learners.kernel_gamma(rows, "x", DIMS))

    def net_fit(rows: DataFrame):
        return learners.mlp(rows, "x", "high_value", DIMS, seed=SEED)

    tasks = []
    if "svm_rbf" in models:
        tasks += [("svm_rbf", None)] + [("svm_oof", f) for f in range(FOLDS)]
    if "mlp" in models:
        tasks.append(("mlp", None))
    if with_cv:
        tasks += [(m, f) for m in models if m != "knn_5" for f in range(FOLDS)]

    def fit(task):
        name, f = task
        if name == "svm_oof":
            return task, _svm(train.where(F.col("sfold") != f), gamma)
        rows = train if f is None else train.where(F.col("sfold") != f)
        if name == "svm_rbf":
            return task, (_svm(rows, gamma) if f is None else svm_fit(rows))
        return task, net_fit(rows)

    with ThreadPoolExecutor(max_workers=max(1, min(len(tasks), MAX_CONCURRENT_FITS))) as pool:
        fitted = dict(pool.map(fit, tasks))
    cols = ["model", "customer_id", "label", "prediction", "score"]

    def shape(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("model"),
            "customer_id",
            F.col("high_value").cast("double").alias("label"),
            F.col("prediction").cast("double").alias("prediction"),
            F.col("probability").cast("double").alias("score"),
        ).select(*cols)

    parts = []
    platt_ab = (1.0, 0.0)
    kept = {}
    if "svm_rbf" in models:
        oof = None
        for f in range(FOLDS):
            fe, sv = fitted[("svm_oof", f)]
            part = svm_scores(fe, sv, train.where(F.col("sfold") == f)).select("customer_id", "high_value", "margin")
            oof = part if oof is None else oof.unionByName(part)
        platt_ab = learners.platt(cut_lineage(oof), "high_value")
        feats, svm = fitted[("svm_rbf", None)]
        kept["svm_rbf"] = (feats, svm)
        parts.append(shape(calibrated(svm_scores(feats, svm, test), *platt_ab), "svm_rbf"))
    if "knn_5" in models:
        knn_test = learners.knn_classify(train, test, "x", "high_value", DIMS).join(test.select("customer_id", "high_value"), on="customer_id")
        parts.append(shape(knn_test, "knn_5"))
    if "mlp" in models:
        kept["mlp"] = fitted[("mlp", None)]
        parts.append(shape(mlp_scores(kept["mlp"], test), "mlp"))
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    preds = cut_lineage(preds)
    cv: dict[str, list[float]] = {}
    if with_cv:
        for name in models:
            scores = []
            for f in range(FOLDS):
                held = train.where(F.col("sfold") == f)
                if name == "svm_rbf":
                    fe, sv = fitted[(name, f)]
                    scored = svm_scores(fe, sv, held).withColumn("prediction", (F.col("margin") > 0).cast("int"))
                elif name == "mlp":
                    scored = mlp_scores(fitted[(name, f)], held)
                else:
                    fit_rows = train.where(F.col("sfold") != f)
                    scored = learners.knn_classify(fit_rows, held, "x", "high_value", DIMS).join(
                        held.select("customer_id", "high_value"), on="customer_id"
                    )
                scores.append(float(scored.agg(F.avg((F.col("prediction") == F.col("high_value")).cast("double"))).first()[0]))
            cv[name] = scores
    return ClassificationRun(table, preds, cv, platt_ab, kept)


def fold_accuracies(table: DataFrame) -> dict[str, list[float]]:
    """Accuracy of each classifier on every stratified fold, fitted on the other four."""
    train = table.where(~F.col("is_test"))
    rest = [train.where(F.col("sfold") != f) for f in range(FOLDS)]
    held = [train.where(F.col("sfold") == f) for f in range(FOLDS)]

    def scored(task: tuple[str, int]) -> DataFrame:
        name, f = task
        if name == "svm_rbf":
            found = svm_scores(*_svm(rest[f], learners.kernel_gamma(rest[f], "x", DIMS)), held[f]).withColumn("prediction", (F.col("margin") > 0).cast("int"))
        elif name == "mlp":
            found = mlp_scores(learners.mlp(rest[f], "x", "high_value", DIMS, seed=SEED), held[f])
        else:
            found = learners.knn_classify(rest[f], held[f], "x", "high_value", DIMS).join(held[f].select("customer_id", "high_value"), on="customer_id")
        right = (F.col("prediction") == F.col("high_value")).cast("double")
        return found.select(F.lit(name).alias("model"), F.lit(f).alias("fold"), right.alias("right"))

    tasks = [(name, f) for name in CLASSIFIERS for f in range(FOLDS)]
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_FOLDS) as pool:
        rows = reduce(DataFrame.unionByName, pool.map(scored, tasks)).groupBy("model", "fold").agg(F.avg("right").alias("accuracy")).collect()
    found = {(r["model"], r["fold"]): float(r["accuracy"]) for r in rows}
    return {name: [found[name, f] for f in range(FOLDS) if (name, f) in found] for name in CLASSIFIERS}


def _classification_table(spark: SparkSession, run: ClassificationRun) -> DataFrame:
    acc = {r["model"]: r["accuracy"] for r in accuracy(run.predictions).collect()}
    auc = {r["model"]: r["auc"] for r in roc_auc(run.predictions).collect()}
    rows = []
    for name in CLASSIFIERS:
        cv = run.cv.get(name)
        rows.append(
            (
                name,
                round(float(acc.get(name, float("nan"))), 4),
                None if not cv else round(float(np.mean(cv)), 4),
                None if not cv else round(float(np.std(cv)), 4),
                None if auc.get(name) is None else round(float(auc[name]), 4),
            )
        )
    return spark.createDataFrame(rows, "model string, test_accuracy double, cv_accuracy_mean double, cv_accuracy_std double, test_auc double")


def classify_high_value(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Whole classification job: three classifiers compared by accuracy, fold accuracy and ROC area.

    The fitted models, the ROC points of the holdout and the segmented
    customers are saved under ``output`` (a scratch folder unless given).
    """
    customers, segments = segmented_customers(spark, tables_dir)
    table, moments = input_table(customers)
    run = classification_run(spark, tables_dir, table=table)
    folder = output or scratch_path(spark, "class-models")
    saved_models.save_customers(customers, segments, moments, folder)
    saved_models.save_classifiers(run, folder)
    return _classification_table(spark, run)


def classifier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy, fold accuracy mean and deviation and ROC area, four decimals."""
    return _classification_table(spark, classification_run(spark, tables_dir))


def _per_model(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    run = classification_run(spark, tables_dir, with_cv=False, models=(name,))
    return run.predictions.where(F.col("model") == name).select(
        "customer_id",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        F.col("score").alias("probability"),
    )


def rbf_svm_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RBF-kernel SVM (C = 1) predictions with Platt-calibrated probabilities."""
    return _per_model(spark, tables_dir, "svm_rbf")


def knn_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five-nearest-neighbour vote among training customers."""
    table = model_table(spark, tables_dir)
    train = table.where(~F.col("is_test"))
    test = table.where(F.col("is_test"))
    out = learners.knn_classify(train, test, "x", "high_value", DIMS).join(test.select("customer_id", "high_value"), on="customer_id")
    return out.select("customer_id", F.col("high_value").cast("int").alias("label"), "prediction", "probability")


def mlp_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neural network (64 and 32 hidden units) with early stopping."""
    return _per_model(spark, tables_dir, "mlp")


def svm_probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platt scaling of SVM margins fitted on out-of-fold training margins.

    Rows: every training customer's out-of-fold margin and its calibrated
    probability, with the fitted slope and intercept repeated.
    """
    table = model_table(spark, tables_dir)
    train = table.where(~F.col("is_test"))
    gamma = learners.kernel_gamma(train, "x", DIMS)
    margins = _oof_margins(train, gamma)
    a, b = learners.platt(margins, "high_value")
    out = calibrated(margins, a, b)
    return out.select(
        "customer_id", F.col("high_value").cast("int").alias("label"), "margin", "probability", F.lit(a).alias("slope"), F.lit(b).alias("intercept")
    )


def cross_validated_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and fold: R2 (regressors) or accuracy (classifiers), with mean and deviation."""
    table = model_table(spark, tables_dir)
    reg = regression_run(spark, tables_dir, table=table, with_holdout=False)
    cls_scores = fold_accuracies(table)
    rows = []
    for name in REGRESSORS:
        scores = reg.cv.get(name, [])
        for f, s in enumerate(scores):
            rows.append((name, f, "r2", float(s), float(np.mean(scores)), float(np.std(scores))))
    for name in CLASSIFIERS:
        scores = cls_scores.get(name, [])
        for f, s in enumerate(scores):
            rows.append((name, f, "accuracy", float(s), float(np.mean(scores)), float(np.std(scores))))
    return spark.createDataFrame(rows, "model string, fold int, metric string, score double, mean_score double, std_score double")


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fitted model applied to every customer row: one long prediction table."""
    table = model_table(spark, tables_dir)
    reg = regression_run(spark, tables_dir, with_cv=False, table=table)
    cls = classification_run(spark, tables_dir, with_cv=False, table=table)
    rows = reg.table
    parts = [
        rows.select(
            F.lit(name).alias("model"),
            "customer_id",
            linear_prediction(rows, w, b).alias("prediction"),
            F.lit(None).cast("int").alias("predicted_class"),
            F.lit(None).cast("double").alias("probability"),
        )
        for name, (w, b) in reg.coefficients.items()
    ]
    for name, model in reg.models.items():
        parts.append(
            tree_predictions(model, rows).select(
                F.lit(name).alias("model"),
                "customer_id",
                "prediction",
                F.lit(None).cast("int").alias("predicted_class"),
                F.lit(None).cast("double").alias("probability"),
            )
        )
    feats, svm = cls.models["svm_rbf"]
    a, b = cls.platt
    s = calibrated(svm_scores(feats, svm, rows), a, b)
    parts.append(s.select(F.lit("svm_rbf").alias("model"), "customer_id", F.col("margin").alias("prediction"), F.col("prediction").alias("predicted_class"), "probability"))
    m = mlp_scores(cls.models["mlp"], rows)
    parts.append(m.select(F.lit("mlp").alias("model"), "customer_id", F.col("probability").alias("prediction"), F.col("prediction").alias("predicted_class"), "probability"))
    train = rows.where(~F.col("is_test"))
    k = learners.knn_classify(train, rows, "x", "high_value", DIMS)
    parts.append(k.select(F.lit("knn_5").alias("model"), "customer_id", F.col("probability").alias("prediction"), F.col("prediction").alias("predicted_class"), "probability"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
