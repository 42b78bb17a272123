"""Linear classifiers fitted by (proximal) Newton steps on Spark aggregates.

Objective, with the intercept never penalised::

    l2/2 · ||w||² + l1 · ||w||₁ + C · Σ weight_i · loss(y_i, b + w·x_i)

Each iteration is one Spark job: every partition computes, with numpy over
its Arrow batches, the loss sum, gradient and Hessian of every model being
fitted and returns them as a single row, so only one model-sized row per
partition reaches the driver, which solves the small Newton system (coordinate descent on
the quadratic model when there is an L1 term) and backtracks when a step does
not lower the objective. Several models (for example one per cross-validation
fold) are fitted in the same pass: each has its own row filter and weights.

Rows can be pre-aggregated to distinct (features, label) with a count weight
(:func:`compress`); the objective is unchanged and the per-iteration pass then
reads one row per distinct vector instead of one per passenger.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOSSES = ("logistic", "squared_hinge", "smooth_hinge")
SMOOTH_WIDTH = 0.05  # width of the quadratic zone of the smoothed hinge


@dataclass
class LinearModel:
    features: list[str]
    weights: np.ndarray
    intercept: float
    iterations: int = 0
    objective: float = float("nan")
    hessian: np.ndarray | None = field(default=None, repr=False)

    def margin(self) -> Column:
        expr = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.weights):
            expr = expr + F.lit(float(w)) * F.col(name).cast("double")
        return expr

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def coefficients(self) -> list[tuple[str, float]]:
        return list(zip(self.features, [float(w) for w in self.weights]))


ROWS_PER_PARTITION = 200_000


def compress(df: DataFrame, features: Sequence[str], label: str,
             keys: Sequence[str] = (), weight: str = "weight") -> DataFrame:
    """Distinct (keys, features, label) rows with their count as ``weight``, persisted.

    The result is packed into about one partition per 200,000 distinct rows, so
    the many small passes of an iterative fit start few tasks.
    """
    grouped = df.groupBy(*keys, *features, label).agg(
        F.count(F.lit(1)).cast("double").alias(weight)).persist()
    n = grouped.count()
    parts = max(1, min(grouped.rdd.getNumPartitions(), -(-n // ROWS_PER_PARTITION)))
    packed = grouped.coalesce(parts).persist()
    packed.count()
    grouped.unpersist()
    return packed


@dataclass
class _Slot:
    row_filter: Column
    beta: np.ndarray            # intercept first, then weights
    obj: float = float("inf")
    grad: np.ndarray | None = None
    hess: np.ndarray | None = None
    step: np.ndarray | None = None
    t: float = 1.0
    mu: float = 1e-9
    done: bool = False
    iterations: int = 0


def _row_terms(loss: str, y: np.ndarray, m: np.ndarray):
    """(loss, dloss/dm, d²loss/dm²) per row; y is 0/1."""
    if loss == "logistic":
        p = 1.0 / (1.0 + np.exp(-m))
        value = np.maximum(m, 0.0) + np.log1p(np.exp(-np.abs(m))) - y * m
        return value, p - y, p * (1.0 - p)
    s = y * 2.0 - 1.0
    r = 1.0 - s * m
    if loss == "squared_hinge":
        active = np.maximum(r, 0.0)
        return active * active, -2.0 * s * active, np.where(r > 0, 2.0, 0.0)
    if loss == "smooth_hinge":
        h = SMOOTH_WIDTH
        value = np.where(r <= 0, 0.0, np.where(r < h, r * r / (2 * h), r - h / 2))
        d1 = np.where(r <= 0, 0.0, np.where(r < h, -s * r / h, -s))
        d2 = np.where((r > 0) & (r < h), 1.0 / h, 0.0)
        return value, d1, d2
    raise ValueError(f"unknown loss {loss!r}; expected one of {LOSSES}")


def _partition_sums(loss: str, d: int, betas: list[np.ndarray], raw_dim: int, feature_map=None):
    """Per-partition loss, gradient and Hessian sums for every model, as one array."""
    import pandas as pd

    k = len(betas)
    width = 1 + d + d * d

    def run(batches):
        acc = np.zeros(k * width)
        for pdf in batches:
            if pdf.empty:
                continue
            raw = pdf[[f"_x{j}" for j in range(raw_dim)]].to_numpy(dtype=float)
            x = np.column_stack([np.ones(len(pdf)), feature_map(raw) if feature_map else raw])
            y = pdf["_y"].to_numpy(dtype=float)
            w = pdf["_w"].to_numpy(dtype=float)
            for i, beta in enumerate(betas):
                keep = w * pdf[f"_m{i}"].to_numpy(dtype=float)
                value, d1, d2 = _row_terms(loss, y, x @ beta)
                base = i * width
                acc[base] += float(keep @ value)
                acc[base + 1: base + 1 + d] += x.T @ (keep * d1)
                acc[base + 1 + d: base + width] += ((x.T * (keep * d2)) @ x).ravel()
        yield pd.DataFrame({"sums": [acc.tolist()]})

    return run


def _evaluate(df: DataFrame, features: Sequence[str], label: str, weight: str | None,
              loss: str, slots: list[_Slot], points: list[np.ndarray], feature_map=None,
              map_dim: int | None = None) -> list[tuple]:
    d = (map_dim if feature_map else len(features)) + 1
    inputs = df.select(*[F.col(f).cast("double").alias(f"_x{j}") for j, f in enumerate(features)],
                       F.col(label).cast("double").alias("_y"),
                       (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"),
                       *[F.coalesce(s.row_filter, F.lit(False)).cast("double").alias(f"_m{i}")
                         for i, s in enumerate(slots)])
    parts = inputs.mapInPandas(_partition_sums(loss, d, points, len(features), feature_map),
                               "sums array<double>").collect()
    width = 1 + d + d * d
    total = np.zeros(len(slots) * width)
    for r in parts:
        total += np.asarray(r["sums"], dtype=float)
    out = []
    for i in range(len(slots)):
        base = i * width
        out.append((float(total[base]), total[base + 1: base + 1 + d].copy(),
                    total[base + 1 + d: base + width].reshape(d, d).copy()))
    return out


def _penalty(beta: np.ndarray, l2: float | np.ndarray, l1: float) -> float:
    w = beta[1:]
    return 0.5 * float((l2 * w) @ w) + l1 * float(np.abs(w).sum())


def _newton_direction(beta: np.ndarray, grad: np.ndarray, hess: np.ndarray,
                      l2: float | np.ndarray, l1: float, mu: float = 1e-12) -> np.ndarray:
    d = len(beta)
    pen = np.concatenate([[0.0], np.broadcast_to(l2, d - 1)])
    g = grad + pen * beta
    h = hess + np.diag(pen) + np.eye(d) * mu
    if l1 == 0.0:
        try:
            return -np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            return -np.linalg.lstsq(h, g, rcond=None)[0]
    # Coordinate descent on the quadratic model plus the L1 term.
    z = beta.copy()
    for _ in range(200):
        biggest = 0.0
        for j in range(d):
            hj = h[j, j]
            if hj <= 0:
                continue
            gj = g[j] + h[j] @ (z - beta)
            old = z[j]
            target = old - gj / hj
            if j == 0:
                z[j] = target
            else:
                z[j] = math.copysign(max(abs(target) - l1 / hj, 0.0), target)
            biggest = max(biggest, abs(z[j] - old))
        if biggest < 1e-13:
            break
    return z - beta


def fit_linear(df: DataFrame, features: Sequence[str], label: str, loss: str = "logistic",
               c: float = 1.0, l2: float | np.ndarray = 1.0, l1: float = 0.0, weight: str | None = None,
               row_filters: Sequence[Column] | None = None, max_iter: int = 100,
               tol: float = 1e-10, feature_map=None, map_dim: int | None = None,
               l2s: Sequence[float] | None = None) -> list[LinearModel]:
    """Fit one model per row filter (one model on all rows by default).

    The loss of each row is multiplied by ``c`` and by the row's weight; ``l2``
    (one value, or one per coefficient) and ``l1`` weigh the penalty on the
    coefficients (not the intercept). With a
    ``feature_map`` (a picklable function of a rows × features array returning
    rows × ``map_dim``), the model is linear in the mapped features, which are
    computed inside each partition and never stored as columns. ``l2s`` gives
    each row filter its own L2 weight (for example 1/C for a range of C).
    """
    features = list(features)
    filters = list(row_filters) if row_filters is not None else [F.lit(True)]
    d = (map_dim if feature_map else len(features)) + 1
    slots = [_Slot(row_filter=f, beta=np.zeros(d)) for f in filters]
    pens = list(l2s) if l2s is not None else [l2] * len(slots)
    points = [s.beta for s in slots]
    first = True
    for _ in range(max_iter * 4):
        active = [k for k, s in enumerate(slots) if not s.done]
        if not active:
            break
        results = _evaluate(df, features, label, weight, loss, [slots[k] for k in active],
                            [points[k] for k in active], feature_map, map_dim)
        for k, (lsum, g, h) in zip(active, results):
            s = slots[k]
            obj = c * lsum + _penalty(points[k], pens[k], l1)
            if first or obj <= s.obj + 1e-12 * max(1.0, abs(s.obj)):
                improvement = s.obj - obj
                s.beta, s.obj, s.grad, s.hess = points[k], obj, c * g, c * h
                s.iterations += 1
                s.mu = max(s.mu / 10.0, 1e-12)
                step = _newton_direction(s.beta, s.grad, s.hess, pens[k], l1, s.mu)
                if (np.max(np.abs(step)) < tol or (not first and 0 <= improvement
                                                   < 1e-14 * max(1.0, abs(obj)))
                        or s.iterations >= max_iter):
                    s.done = True
                    continue
                s.step = step
            else:
                # Rejected step: damp the Newton system more (Levenberg-Marquardt)
                # and retry from the last accepted point.
                s.mu *= 10.0
                if s.mu > 1e12:
                    s.done = True
                    continue
                s.step = _newton_direction(s.beta, s.grad, s.hess, pens[k], l1, s.mu)
            points[k] = s.beta + s.step
        first = False
    return [LinearModel(features, s.beta[1:].copy(), float(s.beta[0]), s.iterations, s.obj,
                        s.hess) for s in slots]


# --------------------------------------------------------------------------- gradient steps

@dataclass(frozen=True)
class StepConfig:
    """One linear model trained by full passes of (sub)gradient steps.

    ``loss`` is 'hinge' or 'perceptron'; ``penalty`` is 'l2', 'l1', 'elasticnet'
    (l1 share ``l1_ratio``) or 'none'; ``schedule`` is 'constant', 'optimal',
    'invscaling' or 'adaptive'. Training stops after ``max_iter`` passes, or when
    the objective has not improved by ``tol`` for ``n_no_change`` passes (for
    'adaptive' the rate is divided by five instead, until it is tiny).
    """
    loss: str = "hinge"
    penalty: str = "l2"
    alpha: float = 1e-4
    schedule: str = "optimal"
    eta0: float = 0.01
    power_t: float = 0.5
    max_iter: int = 1000
    tol: float = 1e-3
    n_no_change: int = 5
    l1_ratio: float = 0.15


def _step_sums(kinds: list[str], d: int, betas: np.ndarray, excluded: list[int | None],
               centre: np.ndarray, scale: np.ndarray):
    import pandas as pd

    s_count = len(betas)

    def run(batches):
        acc = np.zeros((s_count, 2 + d))
        for pdf in batches:
            if pdf.empty:
                continue
            raw = pdf[[f"_x{j}" for j in range(d - 1)]].to_numpy(dtype=float)
            x = np.column_stack([np.ones(len(pdf)), (raw - centre) / scale])
            s = pdf["_y"].to_numpy(dtype=float) * 2.0 - 1.0
            w = pdf["_w"].to_numpy(dtype=float)
            fold = pdf["_fold"].to_numpy()
            margin = x @ betas.T                                   # rows × slots
            keep = np.repeat(w[:, None], s_count, axis=1)
            for i, ex in enumerate(excluded):
                if ex is not None:
                    keep[:, i] *= fold != ex
            sm = s[:, None] * margin
            hinge = np.array([k == "hinge" for k in kinds])[None, :]
            loss = np.where(hinge, np.maximum(0.0, 1.0 - sm), np.maximum(0.0, -sm))
            active = np.where(hinge, sm < 1.0, sm <= 0.0)
            coef = -(active * keep) * s[:, None]                   # d loss / d margin
            acc[:, 0] += (keep * loss).sum(axis=0)
            acc[:, 1] += keep.sum(axis=0)
            acc[:, 2:] += (x.T @ coef).T
        yield pd.DataFrame({"sums": [acc.ravel().tolist()]})

    return run


def _penalty_grad(cfg: StepConfig, w: np.ndarray) -> tuple[float, np.ndarray]:
    if cfg.penalty == "l2":
        return 0.5 * float(w @ w), w
    if cfg.penalty == "l1":
        return float(np.abs(w).sum()), np.sign(w)
    if cfg.penalty == "elasticnet":
        r = cfg.l1_ratio
        return r * float(np.abs(w).sum()) + (1 - r) * 0.5 * float(w @ w), r * np.sign(w) + (1 - r) * w
    return 0.0, np.zeros_like(w)


def _rate(cfg: StepConfig, t: int, eta: float) -> float:
    if cfg.schedule == "optimal":
        return 1.0 / (cfg.alpha * (t + 1.0 / cfg.alpha))
    if cfg.schedule == "invscaling":
        return cfg.eta0 / (t ** cfg.power_t)
    return eta


def fit_gradient_steps(df: DataFrame, features: Sequence[str], label: str,
                       configs: Sequence[StepConfig], weight: str | None = None,
                       fold_col: str | None = None, excluded: Sequence[int | None] | None = None,
                       snapshots: Sequence[int] = ()) -> list[dict]:
    """Train every (config, excluded fold) pair together, one Spark pass per step.

    Steps are taken on standardised features (centre and scale from one
    weighted pass; the returned weights are mapped back to the raw features),
    and each model is the running average of its iterates (Polyak averaging),
    which settles the oscillation of full-batch subgradient steps. Returns, per pair,
    the final model and the models at each pass count in
    ``snapshots`` (used to read several iteration caps off one run).
    """
    features = list(features)
    d = len(features) + 1
    folds = list(excluded) if excluded is not None else [None]
    slots = [(cfg, ex) for cfg in configs for ex in folds]
    kinds = [cfg.loss for cfg, _ in slots]
    betas = np.zeros((len(slots), d))
    best = np.full(len(slots), np.inf)
    stale = np.zeros(len(slots), dtype=int)
    eta = np.array([cfg.eta0 for cfg, _ in slots])
    done = np.zeros(len(slots), dtype=bool)
    taken = np.zeros(len(slots), dtype=int)
    snaps: list[dict] = [{} for _ in slots]
    average = np.zeros_like(betas)
    inputs = df.select(*[F.col(f).cast("double").alias(f"_x{j}") for j, f in enumerate(features)],
                       F.col(label).cast("double").alias("_y"),
                       (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"),
                       (F.col(fold_col) if fold_col else F.lit(-1)).cast("int").alias("_fold"))
    moments = inputs.agg(*[F.sum(F.col("_w") * F.col(f"_x{j}")).alias(f"s{j}") for j in range(d - 1)],
                         *[F.sum(F.col("_w") * F.col(f"_x{j}") * F.col(f"_x{j}")).alias(f"q{j}")
                           for j in range(d - 1)], F.sum("_w").alias("n")).first()
    n_rows = max(moments["n"] or 1.0, 1.0)
    centre = np.array([(moments[f"s{j}"] or 0.0) / n_rows for j in range(d - 1)])
    spread = np.array([(moments[f"q{j}"] or 0.0) / n_rows for j in range(d - 1)]) - centre ** 2
    scale = np.where(spread > 1e-12, np.sqrt(np.maximum(spread, 1e-12)), 1.0)
    limit = max(cfg.max_iter for cfg in configs)
    for t in range(1, limit + 1):
        if done.all():
            break
        parts = inputs.mapInPandas(_step_sums(kinds, d, betas, [ex for _, ex in slots],
                                              centre, scale), "sums array<double>").collect()
        total = np.zeros((len(slots), 2 + d))
        for r in parts:
            total += np.asarray(r["sums"], dtype=float).reshape(len(slots), 2 + d)
        for i, (cfg, _) in enumerate(slots):
            if done[i]:
                continue
            n = max(total[i, 1], 1.0)
            w = betas[i, 1:]
            pen, pgrad = _penalty_grad(cfg, w)
            obj = total[i, 0] / n + cfg.alpha * pen
            grad = total[i, 2:] / n
            grad[1:] += cfg.alpha * pgrad
            if obj > best[i] - cfg.tol:
                stale[i] += 1
            else:
                stale[i] = 0
            best[i] = min(best[i], obj)
            if stale[i] >= cfg.n_no_change:
                if cfg.schedule == "adaptive" and eta[i] > 1e-6:
                    eta[i] /= 5.0
                    stale[i] = 0
                else:
                    done[i] = True
                    continue
            betas[i] = betas[i] - _rate(cfg, t, eta[i]) * grad
            taken[i] = t
            average[i] += (betas[i] - average[i]) / t
            if t in snapshots:
                snaps[i][t] = average[i].copy()
            if t >= cfg.max_iter:
                done[i] = True
    def unscaled(b: np.ndarray, passes: int) -> LinearModel:
        w = b[1:] / scale
        return LinearModel(features, w, float(b[0] - w @ centre), passes)

    out = []
    for i, (cfg, ex) in enumerate(slots):
        final = unscaled(average[i], int(taken[i]))
        at = {cap: unscaled(b, cap) for cap, b in snaps[i].items()}
        out.append({"config": cfg, "excluded": ex, "model": final, "snapshots": at,
                    "passes": int(taken[i])})
    return out
