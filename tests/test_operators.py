"""Distributed ranking, prefix-sum and quantile operators against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lifeboat.operators import quantiles, ranking


def _frame(spark, n=3000, seed=3):
    # Made-up values for the test, with many ties and a skewed group.
    rng = np.random.default_rng(seed)
    rows = [(int(i), int(rng.integers(0, 3) if i % 4 else 0), float(np.round(rng.normal(), 2)))
            for i in range(n)]
    return spark.createDataFrame(rows, "id long, g int, v double").repartition(7), rows


def test_exact_quantiles_with_ties_and_distinct_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "LAST_ROWS", 5)
    probs = [0.0, 0.1, 0.5, 0.77, 1.0]
    rng = np.random.default_rng(3)
    tied = np.concatenate([np.zeros(400), np.full(300, 2.5), rng.integers(0, 4, 301)])
    for values in (tied, rng.permutation(5_000) / 7, np.array([1.0]), np.array([1.0, 9.0])):
        df = spark.createDataFrame([(float(v),) for v in values], "v double")
        got = quantiles.exact_quantiles(df, "v", probs, accuracy=20)
        assert np.allclose(got, np.quantile(values, probs))


def test_exact_quantiles_match_numpy(spark):
    df, rows = _frame(spark)
    vals = np.array([r[2] for r in rows])
    probs = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]
    got = quantiles.exact_quantiles(df, "v", probs, accuracy=50)
    assert np.allclose(got, np.quantile(vals, probs), atol=1e-12)
    assert quantiles.exact_quantiles(df.where("v > 100"), "v", [0.5]) == [None]


def test_quantile_sketches_stay_small(spark, monkeypatch):
    sizes, sketch = [], F.percentile_approx

    def measured(column, shares, accuracy):
        sizes.append(accuracy)
        return sketch(column, shares, accuracy)

    monkeypatch.setattr(F, "percentile_approx", measured)
    assert quantiles.exact_median(spark.range(20_000), "id") == 9_999.5
    # One task merges the sketches of all others, so their size counts as often as there are tasks.
    assert sizes and max(sizes) <= 10_000


def test_global_position_is_total_order(spark):
    df, rows = _frame(spark)
    out = ranking.global_position(df, [F.col("v").desc(), F.col("id").asc()]).collect()
    order = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert [r["id"] for r in sorted(out, key=lambda r: r["position"])] == [r[0] for r in order]


def test_bucketed_rank_within_groups(spark):
    df, rows = _frame(spark)
    bucket = F.floor((F.col("v") + 10) * 3).cast("long")
    out = ranking.bucketed_rank(df, ["g"], bucket, [F.col("v"), F.col("id")], "r").collect()
    expect = {}
    for g in {r[1] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))):
            expect[r[0]] = i
    assert {r["id"]: r["r"] for r in out} == expect


def test_grouped_prefix_sums(spark):
    df, rows = _frame(spark)
    out = ranking.grouped_prefix_sums(df.withColumn("one", F.lit(1.0)), ["g"], "id",
                                      ["one", "v"]).collect()
    for r in out:
        before = [x for x in rows if x[1] == r["g"] and x[0] < r["id"]]
        assert r["one_before"] == len(before)
        assert abs(r["v_before"] - sum(x[2] for x in before)) < 1e-9


def test_label_encoders(spark):
    import pytest

    from lifeboat.operators import encode
    # Made-up values for the test, including an unseen level and a null.
    df = spark.createDataFrame([("male",), ("female",), ("female",), (None,)], "sex string")
    codes = [r[0] for r in df.select(encode.label_codes(df, F.col("sex"))).collect()]
    assert codes == [1, 0, 0, None]
    other = spark.createDataFrame([("x",)], "sex string")
    assert other.select(encode.label_codes(df, F.col("sex"), ["female", "male"])).first()[0] is None
    assert [r[0] for r in df.select(encode.label_binarized(df, F.col("sex"))).collect()][:2] == [1, 0]
    three = spark.createDataFrame([("a",), ("b",), ("c",)], "v string")
    with pytest.raises(ValueError):
        encode.label_binarized(three, F.col("v"))
