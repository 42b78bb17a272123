"""Quality floors on held-out passengers and laws of the fitted models.

Models are fitted on labelled passengers whose passenger_id is not a multiple
of five and scored on the others, the held-out check the jobs promise.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifeboat.operators import linear, split
from lifeboat.plans import kernels, step_models
from lifeboat.plans.features import ORDINAL_FEATURES, banded_onehot_table
from lifeboat.plans.linear_models import ordinal_frames
from lifeboat.plans.features import minimal_numeric_features


def _halves(df):
    return df.where(F.col("passenger_id") % 5 != 0), df.where(F.col("passenger_id") % 5 == 0)


def _accuracy(pred, held):
    joined = pred.join(held.select("passenger_id", F.col("survived").alias("_y")), "passenger_id")
    return joined.agg(F.avg((F.col("survived") == F.col("_y")).cast("double"))).first()[0]


@pytest.fixture(scope="module")
def ordinal(spark, sf_dir):
    train, _ = ordinal_frames(spark, sf_dir)
    return _halves(train.persist())


@pytest.fixture(scope="module")
def banded(spark, sf_dir):
    table = banded_onehot_table(spark, sf_dir)
    fit, held = _halves(table.train().persist())
    return table, fit, held


def test_step_models(ordinal):
    fit, held = ordinal
    data = linear.compress(fit, ORDINAL_FEATURES, "survived")
    for cfg, floor in ((step_models.PERCEPTRON, 0.62), (step_models.SGD_HINGE, 0.70)):
        model = linear.fit_gradient_steps(data, ORDINAL_FEATURES, "survived", [cfg],
                                          weight="weight")[0]["model"]
        pred = held.select("passenger_id", (model.margin() > 0).cast("int").alias("survived"))
        assert _accuracy(pred, held) >= floor, cfg


def test_kernel_approximation_and_quality(ordinal):
    fit, held = ordinal
    x = fit.select(*ORDINAL_FEATURES).toPandas().to_numpy(float)
    rng = np.random.default_rng(1)
    a, b = x[rng.integers(0, len(x), 4000)], x[rng.integers(0, len(x), 4000)]
    fmap = kernels.RandomFourier.draw(len(ORDINAL_FEATURES), 0.1)
    exact = np.exp(-0.1 * ((a - b) ** 2).sum(axis=1))
    approx = (fmap(a) * fmap(b)).sum(axis=1)
    assert np.mean(np.abs(exact - approx)) < 0.05
    assert _accuracy(kernels.rbf_svc_predictions(fit, held, 0.1), held) >= 0.72


def test_step_model_search_laws(spark, sf_dir):
    perceptron = step_models.perceptron_grid_search(spark, sf_dir).collect()
    assert len(perceptron) == 96
    assert max(r["mean_accuracy"] for r in perceptron) >= 0.62
    sgd = step_models.sgd_grid_search(spark, sf_dir).collect()
    assert len(sgd) == 3168
    assert max(r["mean_accuracy"] for r in sgd) >= 0.70
    for rows in (perceptron, sgd):
        assert all(0.0 <= r["mean_accuracy"] <= 1.0 for r in rows)
        assert min(r["rank"] for r in rows) == 1
