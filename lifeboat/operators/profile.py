"""Schema-agnostic profiling aggregates.

Each function takes any DataFrame and column names and returns a small summary
DataFrame. Wide summaries are computed in one aggregation pass and then
unpivoted with ``stack``; grouped summaries rely on partial (map-side)
aggregation, so only per-partition partial results cross the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ranking import global_position


def unpivot(df: DataFrame, pairs: Sequence[tuple[str, Column]], key: str, value: str) -> DataFrame:
    """Rows of (key, value) for each (label, expression) pair; all values share one type."""
    return df.select(F.explode(F.array(*[F.struct(F.lit(lbl).alias(key), c.alias(value))
                                         for lbl, c in pairs])).alias("_kv")).select("_kv.*")


def column_profile(df: DataFrame, nan_as_null: Sequence[str] = ()) -> DataFrame:
    """Type, non-null and null count of every column, from one aggregation pass."""
    nan_cols = set(nan_as_null)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in nan_cols:
            c = F.nanvl(c, F.lit(None).cast("double"))
        aggs.append(F.count(c).alias(f"nn_{f.name}"))
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"nn_{f.name}").alias("non_null"),
                     (F.col("_rows") - F.col(f"nn_{f.name}")).alias("nulls"))
            for f in df.schema.fields]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text column.

    Ties on frequency go to the smallest value in binary string order. Values
    are counted per (column, value) with a partial aggregate; the per-column
    winner is a ``min_by`` aggregate, so no group is ever collected whole.
    """
    long = unpivot(df, [(c, F.col(c).cast("string")) for c in columns], "column_name", "value")
    counts = (long.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("distinct_count"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("top"),
        F.max("n").cast("long").alias("top_freq"),
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each column, in one pass."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n_{c}"), F.avg(v).alias(f"mean_{c}"),
                 F.stddev_samp(v).alias(f"std_{c}"), F.min(v).alias(f"min_{c}"),
                 F.max(v).alias(f"max_{c}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").cast("long").alias("count"),
                     F.col(f"mean_{c}").alias("mean"),
                     F.when(F.col(f"n_{c}") >= 2, F.col(f"std_{c}")).alias("std"),
                     F.col(f"min_{c}").alias("min"), F.col(f"max_{c}").alias("max"))
            for c in columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def target_rate(df: DataFrame, features: Mapping[str, Column], label: str) -> DataFrame:
    """Mean label and row count for each (feature, non-null value), values as text."""
    long = df.select(F.col(label).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), expr.cast("string").alias("value"))
        for name, expr in features.items()])).alias("_kv")).select("_kv.*", "_y")
    return (long.where(F.col("value").isNotNull())
            .groupBy("feature", "value")
            .agg(F.count(F.lit(1)).cast("long").alias("passengers"),
                 F.avg(F.col("_y").cast("double")).alias("survival_rate")))


def group_means(df: DataFrame, by: Sequence[str], columns: Sequence[str],
                count_name: str = "passengers") -> DataFrame:
    """Row count and the mean of each column over non-null values, per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias(count_name),
                               *[F.avg(F.col(c).cast("double")).alias(c) for c in columns])


def value_counts(df: DataFrame, column: Column) -> DataFrame:
    """Frequency of each non-null value, with its place by count desc then value asc."""
    counts = (df.select(column.cast("string").alias("value")).where(F.col("value").isNotNull())
              .groupBy("value").agg(F.count(F.lit(1)).cast("long").alias("passengers")))
    ranked = global_position(counts, [F.col("passengers").desc(), F.col("value").asc()])
    return ranked.select("value", "passengers", F.col("position").cast("int").alias("position"))


def segment_shares(df: DataFrame, segmentation: str, segment: Column, outcome: str) -> DataFrame:
    """Outcome counts per segment and their share of the segment's total."""
    counts = (df.select(segment.alias("segment"), F.col(outcome))
              .groupBy("segment", outcome).agg(F.count(F.lit(1)).cast("long").alias("passengers")))
    totals = counts.groupBy("segment").agg(F.sum("passengers").alias("_total"))
    return (counts.join(totals, "segment")
            .select(F.lit(segmentation).alias("segmentation"), "segment", outcome, "passengers",
                    (F.col("passengers") / F.col("_total")).alias("share")))


def crosstab(df: DataFrame, row: str, col: str, levels: Sequence[str]) -> DataFrame:
    """Zero-filled contingency table with one column per fixed level."""
    return (df.groupBy(row).pivot(col, list(levels)).agg(F.count(F.lit(1)))
            .na.fill(0, subset=list(levels))
            .select(row, *[F.col(lv).cast("long").alias(lv) for lv in levels]))


def facet_histogram(df: DataFrame, value: str, facets: Sequence[str], bins: int = 20) -> DataFrame:
    """Counts in equal-width bins per facet; each facet uses its own min and max.

    Bins are [lo + b·w, lo + (b+1)·w) with the facet maximum in the last bin.
    Facet bounds are a small aggregate joined back on the facet keys.
    """
    bounds = df.groupBy(*facets).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw = F.floor((F.col(value) - F.col("_lo")) / width).cast("int")
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))
    binned = df.join(bounds, list(facets)).withColumn("bin", b)
    return (binned.groupBy(*facets, "bin", "_lo", "_hi")
            .agg(F.count(F.lit(1)).cast("long").alias("passengers"))
            .select(*facets, "bin",
                    (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / bins).alias("bin_lo"),
                    (F.col("_lo") + (F.col("bin") + 1) * (F.col("_hi") - F.col("_lo")) / bins
                     ).alias("bin_hi"),
                    "passengers"))


def kernel_density(df: DataFrame, value: str, by: Sequence[str], points: int = 1000,
                   bandwidth: str = "scott") -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth per group: Scott's rule ``h = s · n^(-1/5)`` with ``s`` the sample
    deviation, or the normal reference rule ``h = 1.059 · min(s, IQR/1.349) ·
    n^(-1/5)`` (``bandwidth='normal_reference'``, IQR from approximate
    quartiles with rank error below 1/10000). The grid runs
    from ``min - range/2`` to ``max + range/2``. The sum over observations is
    first reduced to (group, distinct value, count), so the grid product costs
    ``points × distinct values`` per group rather than ``points × rows``.
    Groups with fewer than two values or zero spread get no rows.
    """
    stats = (df.groupBy(*by).agg(F.count(value).alias("_n"), F.stddev_samp(value).alias("_s"),
                                 F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                                 F.percentile_approx(value, [0.25, 0.75], 10000).alias("_q"))
             .where((F.col("_n") >= 2) & (F.col("_s") > 0)))
    spread = F.col("_s")
    scale = F.lit(1.0)
    if bandwidth == "normal_reference":
        iqr = (F.col("_q")[1] - F.col("_q")[0]) / 1.349
        spread = F.when(iqr > 0, F.least(F.col("_s"), iqr)).otherwise(F.col("_s"))
        scale = F.lit(1.059)
    elif bandwidth != "scott":
        raise ValueError("bandwidth must be 'scott' or 'normal_reference'")
    stats = stats.withColumn("_h", scale * spread * F.pow(F.col("_n").cast("double"),
                                                          F.lit(-0.2)))
    grid = stats.select(*by, "_lo", "_hi", "_h", "_n",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    step = (F.col("_hi") - F.col("_lo")) * 2.0 / F.lit(float(points - 1))
    grid = grid.withColumn("_x", F.col("_lo") - (F.col("_hi") - F.col("_lo")) / 2.0
                           + F.col("point") * step)
    distinct_values = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_a")).agg(
        F.count(F.lit(1)).alias("_c"))
    pairs = grid.join(distinct_values, list(by))
    u = (F.col("_x") - F.col("_a")) / F.col("_h")
    kern = F.exp(-u * u / 2.0) * F.col("_c")
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    return (pairs.groupBy(*by, "point", "_x", "_h", "_n")
            .agg(F.sum(kern).alias("_k"))
            .select(*by, F.col("point").cast("int").alias("point"), F.col("_x").alias(value),
                    (F.col("_k") / (F.col("_n") * F.col("_h")) * F.lit(norm)).alias("density")))


def _poisson_draw(lam: Column, u: Column, u2: Column, exact_below: float = 30.0) -> Column:
    """A Poisson(lam) draw from hashed uniforms.

    Below ``exact_below`` the CDF is inverted term by term (a bounded
    higher-order ``aggregate``); above it the normal approximation
    ``round(lam + sqrt(lam)·z)`` is used, with ``z`` from Box-Muller.
    """
    kmax = F.ceil(lam + F.sqrt(lam) * 12 + 20).cast("int")
    p0 = F.exp(-lam)
    init = F.struct(p0.alias("p"), p0.alias("cdf"),
                    F.when(u < p0, F.lit(0)).otherwise(F.lit(-1)).alias("draw"))

    def step(acc, k):
        p = acc["p"] * lam / k
        cdf = acc["cdf"] + p
        draw = F.when(acc["draw"] >= 0, acc["draw"]).when(u < cdf, k).otherwise(F.lit(-1))
        return F.struct(p.alias("p"), cdf.alias("cdf"), draw.alias("draw"))

    exact = F.aggregate(F.sequence(F.lit(1), kmax), init, step)["draw"]
    exact = F.when(exact < 0, kmax).otherwise(exact)
    z = F.sqrt(-2.0 * F.log(u)) * F.cos(2.0 * math.pi * u2)
    approx = F.greatest(F.lit(0), F.round(lam + F.sqrt(lam) * z)).cast("int")
    return F.when(lam < F.lit(exact_below), exact).otherwise(approx)


def mean_interval_bootstrap(df: DataFrame, value: str, by: Sequence[str], seed: int = 0,
                            resamples: int = 1000, level: float = 0.95) -> DataFrame:
    """Group mean with a percentile bootstrap interval (Poisson bootstrap).

    Resampling a group's rows with replacement is approximated, as is usual on
    distributed data, by giving every row an independent Poisson(1) weight. Rows
    are first reduced to cells of (group, value, count); the summed weight of a
    cell of ``c`` equal rows is one Poisson(c) draw. Each resample therefore
    costs one draw per cell, however many rows the cell holds, and no group is
    ever collected whole. Draws come from hashes of (seed, resample, cell), so
    reruns agree.
    """
    from ..functions.hashing import HASH_RANGE, row_hash

    cells = df.groupBy(*by, F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).cast("double").alias("_c"))
    rep = cells.withColumn("_rep", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))))
    cell_key = F.concat_ws("|", F.col("_rep").cast("string"),
                           *[F.col(c).cast("string") for c in by], F.col("_v").cast("string"))
    u1 = (row_hash(f"{seed}:a", cell_key) + 0.5) / float(HASH_RANGE)
    u2 = (row_hash(f"{seed}:b", cell_key) + 0.5) / float(HASH_RANGE)
    weighted = rep.withColumn("_w", _poisson_draw(F.col("_c"), u1, u2))
    sums = (weighted.groupBy(*by, "_rep")
            .agg(F.sum("_w").alias("_sw"), F.sum(F.col("_w") * F.col("_v")).alias("_swv"))
            .where(F.col("_sw") > 0)
            .withColumn("_m", F.col("_swv") / F.col("_sw")))
    lo_q, hi_q = (1 - level) / 2, 1 - (1 - level) / 2
    bounds = sums.groupBy(*by).agg(F.percentile("_m", lo_q).alias("ci_low"),
                                   F.percentile("_m", hi_q).alias("ci_high"))
    point = df.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("passengers"),
                                F.avg(F.col(value).cast("double")).alias("survival_rate"))
    out = point.join(bounds, list(by), "left")
    return out.select(*by, "passengers", "survival_rate",
                      F.least(F.col("ci_low"), F.col("survival_rate")).alias("ci_low"),
                      F.greatest(F.col("ci_high"), F.col("survival_rate")).alias("ci_high"))


def approx_quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (relative rank error about 1/accuracy)."""
    qs = df.groupBy(*by).agg(
        F.count(value).cast("long").alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("_qs"))
    return qs.select(*by, F.posexplode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_qs").alias("v"))).alias(
        "_i", "_z"), "n").select(*by, F.col("_z.q").alias("q"), "n", F.col("_z.v").alias(value))


def stats_row(df: DataFrame) -> T.Row:
    """Collect a one-row aggregate; used only for model-sized statistics."""
    rows = df.collect()
    if len(rows) != 1:
        raise ValueError(f"expected one statistics row, got {len(rows)}")
    return rows[0]


def first_by_count(df: DataFrame, column: Column) -> DataFrame:
    """Most frequent non-null value (smallest on ties), its count and the non-null total."""
    counts = (df.select(column.alias("value")).where(F.col("value").isNotNull())
              .groupBy("value").agg(F.count(F.lit(1)).alias("n")))
    return counts.agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("value"),
        F.max("n").cast("long").alias("count"),
        F.sum("n").cast("long").alias("known"))

