"""Linear models reach their unique optimum; checks are independent numpy computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifeboat.operators import linear
from lifeboat.plans import linear_models as lm
from lifeboat.plans.features import DESIGN_TERMS, ORDINAL_FEATURES, complete_case_design


@pytest.fixture(scope="module")
def ordinal(spark, sf_dir):
    train, score = lm.ordinal_frames(spark, sf_dir)
    pdf = train.select(*ORDINAL_FEATURES, "survived", "passenger_id").toPandas()
    return train, score, pdf


def _numpy_newton(x, y, grad_hess, d, iters=60):
    beta = np.zeros(d)
    for _ in range(iters):
        g, h = grad_hess(beta)
        beta = beta - np.linalg.solve(h, g)
    return beta


def test_logistic_optimum(spark, sf_dir, ordinal):
    _, _, pdf = ordinal
    x = np.column_stack([np.ones(len(pdf)), pdf[ORDINAL_FEATURES].to_numpy(float)])
    y = pdf["survived"].to_numpy(float)
    pen = np.ones(x.shape[1]); pen[0] = 0

    def gh(b):
        p = 1 / (1 + np.exp(-x @ b))
        return x.T @ (p - y) + pen * b, (x.T * (p * (1 - p))) @ x + np.diag(pen)

    beta = _numpy_newton(x, y, gh, x.shape[1])
    out = lm.logistic_regression_model(spark, sf_dir).toPandas()
    scored = lm.ordinal_frames(spark, sf_dir)[1].select("passenger_id", *ORDINAL_FEATURES).toPandas()
    merged = scored.merge(out, on="passenger_id")
    xs = np.column_stack([np.ones(len(merged)), merged[ORDINAL_FEATURES].to_numpy(float)])
    expect = 1 / (1 + np.exp(-xs @ beta))
    assert np.max(np.abs(expect - merged["probability"].to_numpy())) < 1e-8
    assert ((merged["probability"] > 0.5).astype(int) == merged["survived"]).all()


def test_squared_hinge_optimum(spark, sf_dir, ordinal):
    _, _, pdf = ordinal
    x = np.column_stack([np.ones(len(pdf)), pdf[ORDINAL_FEATURES].to_numpy(float)])
    s = pdf["survived"].to_numpy(float) * 2 - 1
    pen = np.ones(x.shape[1]); pen[0] = 0

    def gh(b):
        r = 1 - s * (x @ b)
        a = r > 0
        g = x.T @ (-2 * s * np.maximum(r, 0)) + pen * b
        h = 2 * (x[a].T @ x[a]) + np.diag(pen)
        return g, h

    beta = _numpy_newton(x, s, gh, x.shape[1], iters=100)
    data = linear.compress(lm.ordinal_frames(spark, sf_dir)[0], ORDINAL_FEATURES, "survived")
    model = linear.fit_linear(data, ORDINAL_FEATURES, "survived", "squared_hinge", weight="weight")[0]
    got = np.concatenate([[model.intercept], model.weights])
    assert np.max(np.abs(got - beta)) < 1e-6
    margins = lm.linear_svc_model(spark, sf_dir).select("margin", "survived").toPandas()
    assert ((margins["margin"] > 0).astype(int) == margins["survived"]).all()


def test_cross_validated_metrics(spark, sf_dir, ordinal):
    _, _, pdf = ordinal
    pdf = pdf.sort_values("passenger_id")
    pdf["fold"] = pdf.groupby("survived").cumcount() % 5
    rows = {r["fold"]: r for r in lm.cross_validated_metrics(spark, sf_dir).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    for f in range(5):
        tr, te = pdf[pdf.fold != f], pdf[pdf.fold == f]
        x = np.column_stack([np.ones(len(tr)), tr[ORDINAL_FEATURES].to_numpy(float)])
        y = tr["survived"].to_numpy(float)
        pen = np.ones(x.shape[1]); pen[0] = 0

        def gh(b):
            p = 1 / (1 + np.exp(-x @ b))
            return x.T @ (p - y) + pen * b, (x.T * (p * (1 - p))) @ x + np.diag(pen)

        beta = _numpy_newton(x, y, gh, x.shape[1])
        xt = np.column_stack([np.ones(len(te)), te[ORDINAL_FEATURES].to_numpy(float)])
        p = 1 / (1 + np.exp(-xt @ beta))
        yt = te["survived"].to_numpy()
        pos, neg = p[yt == 1], p[yt == 0]
        auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (
            len(pos) * len(neg))
        r = rows[f]
        assert r["rows"] == len(te)
        assert abs(r["accuracy"] - ((p > 0.5) == yt).mean()) < 1e-9
        assert abs(r["auc"] - auc) < 1e-5
        assert abs(r["log_loss"] - np.mean(-(yt * np.log(p) + (1 - yt) * np.log(1 - p)))) < 1e-8
        assert abs(r["mse"] - np.mean((yt - p) ** 2)) < 1e-9


def test_logit_inference_matches_irls(spark, sf_dir):
    design = complete_case_design(spark, sf_dir).toPandas()
    x = design[DESIGN_TERMS].to_numpy(float)
    y = design["survived"].to_numpy(float)

    def gh(b):
        p = 1 / (1 + np.exp(-x @ b))
        return x.T @ (p - y), (x.T * (p * (1 - p))) @ x

    beta = _numpy_newton(x, y, gh, x.shape[1], iters=40)
    se = np.sqrt(np.diag(np.linalg.inv(gh(beta)[1])))
    table = {r["term"]: r for r in lm.logit_inference_report(spark, sf_dir).collect()}
    for i, term in enumerate(DESIGN_TERMS):
        r = table[term]
        assert abs(r["coef"] - beta[i]) < 1e-7 and abs(r["std_err"] - se[i]) < 1e-7
        assert abs(r["p_value"] - math.erfc(abs(beta[i] / se[i]) / math.sqrt(2))) < 1e-9
    resid = lm.logit_deviance_residuals(spark, sf_dir)
    deviance = resid.agg(F.sum(F.col("residual") ** 2)).first()[0]
    p = 1 / (1 + np.exp(-x @ beta))
    assert abs(deviance + 2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))) < 1e-6


def test_logistic_grid_laws(spark, sf_dir):
    rows = lm.logistic_grid_search(spark, sf_dir).collect()
    assert len(rows) == 28
    none = {r["mean_accuracy"] for r in rows if r["penalty"] == "none"}
    assert len(none) == 1
    assert max(r["mean_accuracy"] for r in rows) >= 0.72
    assert min(r["rank"] for r in rows) == 1


def test_probability_density_matches_numpy(spark, sf_dir):
    dens = lm.logit_probability_density(spark, sf_dir, points=200).toPandas()
    fitted = lm.logit_deviance_residuals(spark, sf_dir).toPandas()
    for label, grp in dens.groupby("survived"):
        p = fitted.loc[fitted.survived == label, "fitted"].to_numpy()
        sd = p.std(ddof=1)
        q1, q3 = np.quantile(p, [0.25, 0.75])
        h = 1.059 * min(sd, (q3 - q1) / 1.349) * len(p) ** -0.2
        for _, row in grp.sample(5, random_state=0).iterrows():
            expect = np.exp(-((row["fitted"] - p) / h) ** 2 / 2).mean() / (h * math.sqrt(2 * math.pi))
            assert abs(row["density"] - expect) <= 1e-3 * max(1.0, expect)
        xs = grp.sort_values("point")["fitted"].to_numpy()
        ys = grp.sort_values("point")["density"].to_numpy()
        assert abs(np.trapezoid(ys, xs) - 1.0) < 0.02
