"""Linear classifiers on the ordinal features, their cross-validation and logit inference.

Training rows are first reduced to distinct (features, label) with a count
weight: the eight ordinal features take few values, so every Newton pass reads
a small table whatever the number of passengers. Scoring is a projection over
the full scoring table with the fitted weights as literals.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import linear, metrics, split
from ..session import scratch_path
from ..sources.passengers import labelled, scoring
from ..sources.sinks import write_predictions, write_table
from .features import (DESIGN_TERMS, ORDINAL_FEATURES, complete_case_rows, ordinal_table)

CV_SEED = 0
Z_975 = 1.959964


def ordinal_frames(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(labelled, scoring) ordinal feature frames, fitted on the labelled rows."""
    frame = ordinal_table(spark, root)
    return frame.where(F.col("split") == "train"), frame.where(F.col("split") == "score")


def _compressed(train: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return linear.compress(train, ORDINAL_FEATURES, "survived", keys=keys).persist()


def _coefficients_frame(spark: SparkSession, model: linear.LinearModel) -> DataFrame:
    rows = sorted(model.coefficients(), key=lambda kv: -kv[1])
    return spark.createDataFrame(rows, "feature string, weight double")


def logistic_regression_model(spark: SparkSession, root: str, out_dir: str | None = None,
                              c: float = 1.0) -> DataFrame:
    """L2 logistic regression (C = 1, intercept unpenalised) on the ordinal features."""
    out_dir = out_dir or scratch_path(spark, "logistic-regression-model")
    train, score = ordinal_frames(spark, root)
    model = linear.fit_linear(_compressed(train), ORDINAL_FEATURES, "survived", "logistic",
                              c=c, l2=1.0, weight="weight")[0]
    prob = model.probability()
    out = score.select("passenger_id", prob.alias("probability"),
                       (prob > 0.5).cast("int").alias("survived"))
    write_table(_coefficients_frame(spark, model), f"{out_dir}/logistic_coefficients")
    write_predictions(out, f"{out_dir}/logistic_predictions")
    return out


def linear_svc_model(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """Squared-hinge linear SVM (C = 1, intercept unpenalised) on the ordinal features."""
    train, score = ordinal_frames(spark, root)
    model = linear.fit_linear(_compressed(train), ORDINAL_FEATURES, "survived",
                              "squared_hinge", c=c, l2=1.0, weight="weight")[0]
    margin = model.margin()
    return score.select("passenger_id", margin.alias("margin"),
                        (margin > 0).cast("int").alias("survived"))


def _fold_models(data: DataFrame, k: int, loss: str, c: float, l2: float, l1: float
                 ) -> list[linear.LinearModel]:
    filters = [F.col("fold") != f for f in range(k)]
    return linear.fit_linear(data, ORDINAL_FEATURES, "survived", loss, c=c, l2=l2, l1=l1,
                             weight="weight", row_filters=filters)


def _held_out_probability(models: list[linear.LinearModel]):
    expr = None
    for f, m in enumerate(models):
        expr = (F.when(F.col("fold") == f, m.probability()) if expr is None
                else expr.when(F.col("fold") == f, m.probability()))
    return expr


def held_out_scores(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Distinct labelled features with a ``weight`` and ``p``, scored by the other folds' model.

    Folds: within each label, the n-th passenger by passenger_id gets fold n mod k.
    """
    train, _ = ordinal_frames(spark, root)
    folded = split.ordered_folds(train, "passenger_id", "survived", k)
    data = _compressed(folded, keys=("fold",))
    models = _fold_models(data, k, "logistic", 1.0, 1.0, 0.0)
    return data.withColumn("p", _held_out_probability(models))


def cross_validated_metrics(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per-fold accuracy, AUC, log loss and squared error of L2 logistic regression."""
    scored = held_out_scores(spark, root, k)
    point = metrics.pointwise_metrics(scored, "survived", "p", by=["fold"], weight="weight")
    auc = metrics.roc_auc(scored, "survived", "p", by=["fold"], weight="weight")
    return (point.join(auc, "fold")
            .select(F.col("fold").cast("int").alias("fold"), "rows", "accuracy", "auc",
                    "log_loss", "mse"))


CUTOFF_PERCENTS = list(range(10, 95, 5))


def cutoff_report(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts and rates of held-out probabilities at each cutoff.

    The table behind the ROC and precision-recall curves. A passenger counts as a predicted
    survivor when the probability is strictly above the cutoff; a ratio without cases is null.
    """
    percent = F.explode(F.array(*map(F.lit, CUTOFF_PERCENTS))).alias("cutoff_percent")
    cases = held_out_scores(spark, root).select("survived", "p", "weight", percent)
    said, was = F.col("p") > F.col("cutoff_percent") / 100, F.col("survived") == 1

    def count(condition):
        return F.sum(F.when(condition, F.col("weight")).otherwise(0)).cast("long")

    counts = cases.groupBy("cutoff_percent").agg(
        count(said & was).alias("true_positives"), count(said & ~was).alias("false_positives"),
        count(~said & ~was).alias("true_negatives"), count(~said & was).alias("false_negatives"))
    tp, fp, tn, fn = (F.col(c) for c in counts.columns[1:])

    def ratio(part, whole):
        return F.when(whole > 0, part / whole)

    return counts.select("*", ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
                         ratio(fp, fp + tn).alias("false_positive_rate"),
                         ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


LOGISTIC_PENALTIES = {"l1": (0.0, 1.0), "l2": (1.0, 0.0), "elasticnet": (0.5, 0.5),
                      "none": (0.0, 0.0)}
LOGISTIC_CS = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0]


def _fold_accuracy(data: DataFrame, models: list[linear.LinearModel]) -> float:
    expr = None
    for f, m in enumerate(models):
        pred = (m.margin() > 0).cast("int")
        expr = (F.when(F.col("fold") == f, pred) if expr is None
                else expr.when(F.col("fold") == f, pred))
    acc = metrics.accuracy(data.withColumn("pred", expr), "survived", "pred", by=["fold"],
                           weight="weight").collect()
    return sum(r["accuracy"] for r in acc) / len(acc)


def logistic_grid_search(spark: SparkSession, root: str, k: int = 5, seed: int = CV_SEED,
                         parallelism: int = 4) -> DataFrame:
    """Mean k-fold accuracy of logistic regression for every (penalty, C)."""
    train, _ = ordinal_frames(spark, root)
    folded = split.stratified_folds(train, "passenger_id", "survived", k, seed)
    data = _compressed(folded, keys=("fold",))

    def score(penalty: str, c: float) -> float:
        l2, l1 = LOGISTIC_PENALTIES[penalty]
        return _fold_accuracy(data, _fold_models(data, k, "logistic", c, l2, l1))

    jobs = [(p, c) for p in ("l1", "l2", "elasticnet") for c in LOGISTIC_CS] + [("none", 1.0)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = dict(zip(jobs, pool.map(lambda j: score(*j), jobs)))
    rows = [(p, c, scores[(p, c)] if p != "none" else scores[("none", 1.0)])
            for p in LOGISTIC_PENALTIES for c in LOGISTIC_CS]
    table = spark.createDataFrame(rows, "penalty string, c double, mean_accuracy double")
    return table.withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_accuracy")))
                            .cast("int"))


# --------------------------------------------------------------------------- logit inference

LOGIT_TERMS = DESIGN_TERMS[1:]  # the intercept is fitted as the model's intercept


def _logit_fit(spark: SparkSession, root: str):
    design = complete_case_rows(labelled(spark, root)).persist()
    data = linear.compress(design, LOGIT_TERMS, "survived")
    model = linear.fit_linear(data, LOGIT_TERMS, "survived", "logistic", c=1.0, l2=0.0,
                              weight="weight")[0]
    return design, model


def _normal_sf2(z: float) -> float:
    """Two-sided standard-normal tail probability."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def logit_summary(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    """Coefficient table and fit statistics of the unpenalised complete-case logit."""
    import numpy as np

    design, model = _logit_fit(spark, root)
    cov = np.linalg.inv(model.hessian)
    betas = [model.intercept, *model.weights]
    rows = []
    for i, term in enumerate(DESIGN_TERMS):
        se = float(math.sqrt(cov[i, i]))
        z = betas[i] / se
        rows.append((term, float(betas[i]), se, float(z), _normal_sf2(z),
                     float(betas[i] - Z_975 * se), float(betas[i] + Z_975 * se)))
    table = spark.createDataFrame(rows, "term string, coef double, std_err double, z double, "
                                        "p_value double, ci_low double, ci_high double")
    counts = design.agg(F.count(F.lit(1)).alias("n"), F.sum("survived").alias("k")).first()
    n, k = counts["n"], counts["k"]
    p0 = k / n
    null_ll = k * math.log(p0) + (n - k) * math.log(1 - p0)
    ll = -model.objective
    stats = {"log_likelihood": ll, "null_log_likelihood": null_ll,
             "pseudo_r_squared": 1.0 - ll / null_ll, "rows": n}
    return table, stats


def logit_inference_report(spark: SparkSession, root: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Estimates, standard errors, z, p-values and 95% intervals of the complete-case logit."""
    out_dir = out_dir or scratch_path(spark, "logit-inference-report")
    table, stats = logit_summary(spark, root)
    write_table(table, f"{out_dir}/logit_coefficients")
    write_table(spark.createDataFrame([stats]), f"{out_dir}/logit_fit")
    write_table(logit_deviance_residuals(spark, root), f"{out_dir}/logit_residuals")
    _, model = _logit_fit(spark, root)
    score = complete_case_rows(scoring(spark, root), require_label=False)
    write_predictions(score.select("passenger_id", (model.margin() > 0).cast("int")
                                   .alias("survived")), f"{out_dir}/logit_predictions")
    return table


def logit_deviance_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Fitted probability and deviance residual of every complete-case passenger."""
    design, model = _logit_fit(spark, root)
    p = model.probability()
    y = F.col("survived").cast("double")
    q = F.when(F.col("survived") == 1, p).otherwise(F.lit(1.0) - p)
    return design.select("passenger_id", "survived", p.alias("fitted"),
                         (F.signum(y - p) * F.sqrt(F.lit(-2.0) * F.log(q))).alias("residual"))


def logit_probability_density(spark: SparkSession, root: str, points: int = 1000) -> DataFrame:
    """Density of the fitted survival probabilities of the complete-case logit, by outcome.

    Gaussian kernel density with the normal reference bandwidth on a grid from
    ``min - range/2`` to ``max + range/2`` of each outcome's fitted probabilities:
    the table behind the plot of predicted probabilities for survivors and others.
    """
    from ..operators.profile import kernel_density

    fitted = logit_deviance_residuals(spark, root).select("survived", "fitted")
    return kernel_density(fitted, "fitted", ["survived"], points=points,
                          bandwidth="normal_reference")
