"""Perceptron and hinge-loss linear models trained by gradient passes, and their searches.

Every pass is one Spark job over the compressed ordinal training rows; all
models of a search (every setting and every held-out fold) take their step in
the same pass, so a search costs as many jobs as its longest-running model.
Updates use the whole training set per pass (full-batch steps), which keeps
the result independent of row order and partitioning.
"""

from __future__ import annotations

from itertools import product

import numpy as np

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import linear, split
from .features import ORDINAL_FEATURES
from .linear_models import CV_SEED, ordinal_frames

PERCEPTRON = linear.StepConfig(loss="perceptron", penalty="none", alpha=0.0,
                               schedule="constant", eta0=1.0, max_iter=1000)
SGD_HINGE = linear.StepConfig(loss="hinge", penalty="l2", alpha=1e-4, schedule="optimal",
                              max_iter=1000, tol=1e-3)


def _fit_one(spark: SparkSession, root: str, cfg: linear.StepConfig) -> DataFrame:
    train, score = ordinal_frames(spark, root)
    data = linear.compress(train, ORDINAL_FEATURES, "survived")
    model = linear.fit_gradient_steps(data, ORDINAL_FEATURES, "survived", [cfg],
                                      weight="weight")[0]["model"]
    return score.select("passenger_id", (model.margin() > 0).cast("int").alias("survived"))


def perceptron_model(spark: SparkSession, root: str) -> DataFrame:
    """Mistake-driven perceptron: rate 1, no penalty, at most 1000 passes."""
    return _fit_one(spark, root, PERCEPTRON)


def sgd_hinge_model(spark: SparkSession, root: str) -> DataFrame:
    """Hinge loss with L2 penalty 1e-4 by gradient passes, stopping when it stops improving."""
    return _fit_one(spark, root, SGD_HINGE)


def _search(spark: SparkSession, root: str, configs: list[linear.StepConfig], caps: list[int],
            k: int, seed: int):
    train, _ = ordinal_frames(spark, root)
    folded = split.stratified_folds(train, "passenger_id", "survived", k, seed)
    data = linear.compress(folded, ORDINAL_FEATURES, "survived", keys=("fold",))
    runs = linear.fit_gradient_steps(data, ORDINAL_FEATURES, "survived", configs,
                                     weight="weight", fold_col="fold", excluded=list(range(k)),
                                     snapshots=caps)
    keys, betas, held_folds = [], [], []
    for run in runs:
        for cap in caps:
            model = run["snapshots"].get(cap, run["model"]) if run["passes"] > cap else run["model"]
            keys.append((run["config"], cap))
            betas.append([model.intercept, *model.weights])
            held_folds.append(run["excluded"])
    acc = _held_out_accuracy(data, np.array(betas), held_folds)
    scores: dict = {}
    for key, a in zip(keys, acc):
        scores.setdefault(key, []).append(a)
    return {key: float(sum(v) / len(v)) for key, v in scores.items()}


def _held_out_accuracy(data: DataFrame, betas: np.ndarray, held_folds: list[int]) -> list[float]:
    """Accuracy of each model on its held-out fold, summed per partition in one Spark pass."""
    import pandas as pd

    folds = np.array(held_folds)

    def run(batches):
        acc = np.zeros((len(betas), 2))
        for pdf in batches:
            x = np.column_stack([np.ones(len(pdf)), pdf[ORDINAL_FEATURES].to_numpy(dtype=float)])
            y, w = pdf["survived"].to_numpy(), pdf["weight"].to_numpy(dtype=float)
            mine = pdf["fold"].to_numpy()[:, None] == folds[None, :]
            pred = (x @ betas.T > 0).astype(int)
            hit = (pred == y[:, None]) * mine * w[:, None]
            acc[:, 0] += hit.sum(axis=0)
            acc[:, 1] += (mine * w[:, None]).sum(axis=0)
        yield pd.DataFrame({"sums": [acc.ravel().tolist()]})

    total = np.zeros((len(betas), 2))
    for r in data.select("fold", "survived", "weight", *ORDINAL_FEATURES).mapInPandas(
            run, "sums array<double>").collect():
        total += np.asarray(r["sums"]).reshape(len(betas), 2)
    return [float(v) for v in total[:, 0] / np.maximum(total[:, 1], 1.0)]


def _ranked(df: DataFrame) -> DataFrame:
    return df.withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_accuracy"))).cast("int"))


PENALTIES = ["l2", "l1", "elasticnet"]
ALPHAS = [0.0001, 0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0]


def perceptron_grid_search(spark: SparkSession, root: str, k: int = 5, seed: int = CV_SEED
                           ) -> DataFrame:
    """Mean five-fold accuracy of the perceptron for every penalty, alpha and pass limit."""
    caps = [1000, 2000, 3000, 4000]
    configs = [linear.StepConfig(loss="perceptron", penalty=p, alpha=a, schedule="constant",
                                 eta0=1.0, max_iter=max(caps)) for p, a in product(PENALTIES, ALPHAS)]
    means = _search(spark, root, configs, caps, k, seed)
    rows = [(cfg.penalty, cfg.alpha, cap, acc) for (cfg, cap), acc in means.items()]
    table = spark.createDataFrame(rows, "penalty string, alpha double, max_iter int, "
                                        "mean_accuracy double")
    return _ranked(table)


SCHEDULES = ["constant", "optimal", "invscaling", "adaptive"]
POWER_TS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 10.0, 100.0]


def sgd_grid_search(spark: SparkSession, root: str, k: int = 5, seed: int = CV_SEED
                    ) -> DataFrame:
    """Mean five-fold accuracy of hinge-loss gradient training over 3,168 settings.

    power_t only changes the 'invscaling' schedule and the pass limit only cuts a
    run short, so distinct runs are trained once and their results shared.
    """
    caps = [1000, 2000, 3000]
    distinct = []
    for p, a, sched in product(PENALTIES, ALPHAS, SCHEDULES):
        for pt in (POWER_TS if sched == "invscaling" else [0.5]):
            distinct.append(linear.StepConfig(loss="hinge", penalty=p, alpha=a, schedule=sched,
                                              eta0=0.01, power_t=pt, max_iter=max(caps)))
    means = _search(spark, root, distinct, caps, k, seed)
    rows = []
    for p, a, cap, sched, pt in product(PENALTIES, ALPHAS, caps, SCHEDULES, POWER_TS):
        cfg = linear.StepConfig(loss="hinge", penalty=p, alpha=a, schedule=sched, eta0=0.01,
                                power_t=pt if sched == "invscaling" else 0.5, max_iter=max(caps))
        rows.append((p, a, cap, sched, pt, means[(cfg, cap)]))
    table = spark.createDataFrame(rows, "penalty string, alpha double, max_iter int, "
                                        "schedule string, power_t double, mean_accuracy double")
    return _ranked(table)

