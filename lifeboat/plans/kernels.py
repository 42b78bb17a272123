"""Kernel support vector machines through explicit feature maps.

An RBF kernel ``exp(-γ·||x - z||²)`` is approximated by random Fourier
features (Rahimi & Recht, 2007); the cubic polynomial kernel ``(γ·x·z)³`` has
an exact finite map (the scaled degree-3 monomials). The hinge-loss machine is
then linear in the mapped features and is fitted by the Newton trainer with a
narrowly smoothed hinge, the map being computed inside each partition. Scoring
applies the same map per partition on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import linear, split
from ..session import scratch_path
from .features import complete_case_rows
from .linear_models import ORDINAL_FEATURES, ordinal_frames
from ..sources.passengers import labelled, scoring
from ..sources.sinks import write_predictions, write_table

RFF_DIM = 400
SEED = 0


@dataclass
class RandomFourier:
    """Random Fourier features of the RBF kernel with parameter ``gamma``."""
    weights: np.ndarray
    phase: np.ndarray

    @classmethod
    def draw(cls, inputs: int, gamma: float, dim: int = RFF_DIM, seed: int = SEED):
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0.0, math.sqrt(2.0 * gamma), size=(inputs, dim)),
                   rng.uniform(0.0, 2.0 * math.pi, size=dim))

    @property
    def dim(self) -> int:
        return self.weights.shape[1]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return math.sqrt(2.0 / self.dim) * np.cos(x @ self.weights + self.phase)


@dataclass
class CubicPolynomial:
    """Exact feature map of the kernel (gamma · x·z)³."""
    inputs: int
    gamma: float

    def _terms(self):
        return list(combinations_with_replacement(range(self.inputs), 3))

    @property
    def dim(self) -> int:
        return len(self._terms())

    def __call__(self, x: np.ndarray) -> np.ndarray:
        cols = []
        for t in self._terms():
            counts = np.bincount(t, minlength=self.inputs)
            coef = math.factorial(3) / np.prod([math.factorial(int(c)) for c in counts])
            cols.append(math.sqrt(coef) * self.gamma ** 1.5 * np.prod(x[:, list(t)], axis=1))
        return np.column_stack(cols)


@dataclass
class Identity:
    inputs: int

    @property
    def dim(self) -> int:
        return self.inputs

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return x


@dataclass
class Scaled:
    """A feature map with each output divided by a constant.

    Dividing the L2 weight of each output by the square of its constant gives the same
    machine, fitted on numbers of similar size.
    """
    feature_map: object
    scale: np.ndarray

    @property
    def dim(self) -> int:
        return self.feature_map.dim

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.feature_map(x) / self.scale


@dataclass
class KernelMachine:
    features: list[str]
    feature_map: object
    model: linear.LinearModel

    def decision(self, x: np.ndarray) -> np.ndarray:
        return self.feature_map(x) @ self.model.weights + self.model.intercept


def fit_kernel_svc(train: DataFrame, features: list[str], feature_map, c: float = 1.0,
                   weight: str | None = None, l2: float | np.ndarray = 1.0) -> KernelMachine:
    """Hinge-loss machine ½||w||² + C·Σ hinge in the mapped feature space."""
    model = linear.fit_linear(train, features, "survived", "smooth_hinge", c=c, l2=l2,
                              weight=weight, feature_map=feature_map, map_dim=feature_map.dim,
                              max_iter=200, tol=1e-9)[0]
    return KernelMachine(list(features), feature_map, model)


def decisions(df: DataFrame, machine: KernelMachine, keys: list[str]) -> DataFrame:
    """Decision value of every row, computed per partition on the executors."""
    import pandas as pd

    bc = df.sparkSession.sparkContext.broadcast(machine)
    feats = machine.features

    def run(batches):
        m = bc.value
        for pdf in batches:
            out = pdf[keys].copy()
            out["decision"] = m.decision(pdf[feats].to_numpy(dtype=float))
            yield out

    schema = ", ".join(f"{k} {t}" for k, t in df.select(*keys).dtypes) + ", decision double"
    return df.select(*dict.fromkeys([*keys, *feats])).mapInPandas(run, schema)


def rbf_svc_predictions(train: DataFrame, score: DataFrame, gamma: float, c: float = 1.0
                        ) -> DataFrame:
    data = linear.compress(train, ORDINAL_FEATURES, "survived")
    machine = fit_kernel_svc(data, ORDINAL_FEATURES,
                             RandomFourier.draw(len(ORDINAL_FEATURES), gamma), c, weight="weight")
    scored = decisions(score, machine, ["passenger_id"])
    return scored.select("passenger_id", (F.col("decision") > 0).cast("int").alias("survived"))


def kernel_svc_model(spark: SparkSession, root: str, gamma: float = 0.1, c: float = 1.0
                     ) -> DataFrame:
    """RBF-kernel SVM (C 1, gamma 0.1) on the ordinal features."""
    train, score = ordinal_frames(spark, root)
    return rbf_svc_predictions(train, score, gamma, c)


SURFACE_TERMS = ["class_3", "male"]
SURFACE_GAMMA = 3.0
GRID = 200


def kernel_svm_surface_job(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Linear, RBF and cubic machines on two design terms; signed margin over a 200 × 200 grid.

    The machines train on the first 90% of the complete-case rows in seeded
    hash order (the rest validate, and their accuracy is in the output). The
    grid spans each term's observed range, ends included, and is generated as
    one range of ``GRID²`` ids split into two indices, not as a cross product.
    """
    design = complete_case_rows(labelled(spark, root))
    splitted = split.exact_fraction_split(design, "passenger_id", 0.9, seed).persist()
    train = splitted.where(F.col("split") == "train")
    valid = splitted.where(F.col("split") == "valid")
    bounds = design.agg(*[F.min(t).alias(f"lo_{t}") for t in SURFACE_TERMS],
                        *[F.max(t).alias(f"hi_{t}") for t in SURFACE_TERMS]).first()
    ids = spark.range(GRID * GRID)
    i, j = (F.col("id") / GRID).cast("int"), (F.col("id") % GRID).cast("int")
    t1, t2 = SURFACE_TERMS
    step1 = (bounds[f"hi_{t1}"] - bounds[f"lo_{t1}"]) / (GRID - 1)
    step2 = (bounds[f"hi_{t2}"] - bounds[f"lo_{t2}"]) / (GRID - 1)
    grid = ids.select(F.col("id").alias("point"), i.alias("i"), j.alias("j"),
                      (F.lit(bounds[f"lo_{t1}"]) + i * step1).alias(t1),
                      (F.lit(bounds[f"lo_{t2}"]) + j * step2).alias(t2))
    data = linear.compress(train, SURFACE_TERMS, "survived")
    maps = {"linear": Identity(2), "rbf": RandomFourier.draw(2, SURFACE_GAMMA),
            "poly": CubicPolynomial(2, SURFACE_GAMMA)}
    out = None
    for kernel, fmap in maps.items():
        machine = fit_kernel_svc(data, SURFACE_TERMS, fmap, 1.0, weight="weight")
        held = decisions(valid, machine, ["passenger_id", "survived"])
        acc = held.agg(F.avg(((F.col("decision") > 0).cast("int") == F.col("survived"))
                              .cast("double"))).first()[0]
        surface = decisions(grid, machine, ["point", "i", "j", t1, t2]).select(
            F.lit(kernel).alias("kernel"), "i", "j", t1, t2, "decision",
            (F.col("decision") > 0).cast("int").alias("side"),
            F.lit(acc).alias("valid_accuracy"))
        out = surface if out is None else out.unionByName(surface)
    return out


CUBIC_TERMS = ["age", "male"]


def cubic_machine(design: DataFrame) -> KernelMachine:
    """Machine with the kernel (3 · x·z)³ on age and sex of complete-case rows."""
    data = linear.compress(design, CUBIC_TERMS, "survived")
    cubic = CubicPolynomial(len(CUBIC_TERMS), SURFACE_GAMMA)
    largest = data.agg(*[F.max(F.abs(t)) for t in CUBIC_TERMS]).first()
    scale = cubic(np.array([[v or 1.0 for v in largest]]))[0]
    return fit_kernel_svc(data, CUBIC_TERMS, Scaled(cubic, scale), 1.0, weight="weight",
                          l2=1.0 / scale ** 2)


def polynomial_svm_submission(spark: SparkSession, root: str, seed: int = 0,
                              out_dir: str | None = None) -> DataFrame:
    """Predict survival of every complete scoring passenger by a cubic machine on age and sex.

    Trains on the first 90% of the complete labelled rows in seeded hash order.
    """
    out_dir = out_dir or scratch_path(spark, "polynomial-svm-submission")
    design = complete_case_rows(labelled(spark, root))
    rows = split.exact_fraction_split(design, "passenger_id", 0.9, seed)
    machine = cubic_machine(rows.where(F.col("split") == "train"))
    score = complete_case_rows(scoring(spark, root), require_label=False)
    out = decisions(score, machine, ["passenger_id"]).select(
        "passenger_id", (F.col("decision") > 0).cast("int").alias("survived"))
    write_predictions(out, f"{out_dir}/polynomial_svm_predictions")
    return out


SEARCH_VALUES = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
SEARCH_RFF_DIM = 100


def _fold_accuracies(data: DataFrame, machines: list[KernelMachine], folds: list[int]
                     ) -> list[float]:
    """Held-out accuracy of each machine on its fold, in one per-partition pass."""
    import pandas as pd

    bc = data.sparkSession.sparkContext.broadcast((machines, folds))

    def run(batches):
        ms, fs = bc.value
        acc = np.zeros((len(ms), 2))
        for pdf in batches:
            x = pdf[ORDINAL_FEATURES].to_numpy(dtype=float)
            y, w, fold = pdf["survived"].to_numpy(), pdf["weight"].to_numpy(), pdf["fold"].to_numpy()
            for i, (m, f) in enumerate(zip(ms, fs)):
                mine = fold == f
                if mine.any():
                    pred = (m.decision(x[mine]) > 0).astype(int)
                    acc[i, 0] += (w[mine] * (pred == y[mine])).sum()
                    acc[i, 1] += w[mine].sum()
        yield pd.DataFrame({"sums": [acc.ravel().tolist()]})

    total = np.zeros((len(machines), 2))
    for r in data.mapInPandas(run, "sums array<double>").collect():
        total += np.asarray(r["sums"]).reshape(len(machines), 2)
    return [float(v) for v in total[:, 0] / np.maximum(total[:, 1], 1.0)]


def svc_candidates(data: DataFrame, k: int, parallelism: int = 4) -> list[tuple]:
    """(kernel, C, gamma, mean fold accuracy) for the 42 candidates, in listed order."""
    from concurrent.futures import ThreadPoolExecutor

    filters = [F.col("fold") != f for f in range(k)]
    folds = list(range(k))

    def run(kernel: str, gamma: float | None) -> dict:
        fmap = (RandomFourier.draw(len(ORDINAL_FEATURES), gamma, dim=SEARCH_RFF_DIM)
                if kernel == "rbf" else Identity(len(ORDINAL_FEATURES)))
        slots = [(c, f) for c in SEARCH_VALUES for f in folds]
        models = linear.fit_linear(data, ORDINAL_FEATURES, "survived", "smooth_hinge", c=1.0,
                                   weight="weight", row_filters=[filters[f] for _, f in slots],
                                   l2s=[1.0 / c for c, _ in slots], feature_map=fmap,
                                   map_dim=fmap.dim, max_iter=200, tol=1e-8)
        # C enters as the penalty 1/C with unit loss weight: the same optimum per slot.
        machines = [KernelMachine(list(ORDINAL_FEATURES), fmap, m) for m in models]
        accs = _fold_accuracies(data, machines, [f for _, f in slots])
        out = {}
        for (c, _), a in zip(slots, accs):
            out.setdefault(c, []).append(a)
        return {c: sum(v) / len(v) for c, v in out.items()}

    jobs = [("rbf", g) for g in SEARCH_VALUES] + [("linear", None)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = dict(zip(jobs, pool.map(lambda j: run(*j), jobs)))
    rows = []
    for c in SEARCH_VALUES:
        for g in SEARCH_VALUES:
            rows.append(("rbf", c, g, results[("rbf", g)][c]))
    for c in SEARCH_VALUES:
        rows.append(("linear", c, None, results[("linear", None)][c]))
    return rows


def svc_grid_search(spark: SparkSession, root: str, k: int = 5, seed: int = 0,
                    out_dir: str | None = None) -> DataFrame:
    """Tune kernel, C and gamma by five-fold accuracy, refit the winner, score passengers."""
    out_dir = out_dir or scratch_path(spark, "svc-grid-search")
    train, score = ordinal_frames(spark, root)
    folded = split.stratified_folds(train, "passenger_id", "survived", k, seed)
    data = linear.compress(folded, ORDINAL_FEATURES, "survived", keys=("fold",))
    rows = svc_candidates(data, k)
    best = max(rows, key=lambda r: r[3])  # first in listed order on ties
    kernel, c, gamma, _ = best
    full = linear.compress(train, ORDINAL_FEATURES, "survived")
    fmap = (RandomFourier.draw(len(ORDINAL_FEATURES), gamma, dim=SEARCH_RFF_DIM)
            if kernel == "rbf" else Identity(len(ORDINAL_FEATURES)))
    machine = fit_kernel_svc(full, ORDINAL_FEATURES, fmap, c, weight="weight")
    out = decisions(score, machine, ["passenger_id"]).select(
        "passenger_id", (F.col("decision") > 0).cast("int").alias("survived"))
    write_table(spark.createDataFrame(rows, "kernel string, c double, gamma double, "
                                            "mean_accuracy double"),
                f"{out_dir}/svc_candidates")
    write_table(spark.createDataFrame([best], "kernel string, c double, gamma double, "
                                              "mean_accuracy double"), f"{out_dir}/svc_best")
    write_predictions(out, f"{out_dir}/svc_predictions")
    return out
