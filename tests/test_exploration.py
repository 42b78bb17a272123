"""Exploration jobs agree with their SQL statements on the same tables."""

from __future__ import annotations

import pytest

from lifeboat.plans import exploration as ex

from comparing import assert_same_rows

CASES = [
    ("title_survival_rate", ex.TITLE_SURVIVAL_RATE_SQL),
    ("table_shape", ex.TABLE_SHAPE_SQL),
    ("column_profile", ex.COLUMN_PROFILE_SQL),
    ("describe_categorical", ex.DESCRIBE_CATEGORICAL_SQL),
    ("numeric_summary", ex.NUMERIC_SUMMARY_SQL),
    ("target_rate_by_feature", ex.TARGET_RATE_BY_FEATURE_SQL),
    ("class_group_means", ex.CLASS_GROUP_MEANS_SQL),
    ("value_counts", ex.VALUE_COUNTS_SQL),
    ("segment_outcome_shares", ex.SEGMENT_OUTCOME_SHARES_SQL),
    ("title_sex_crosstab", ex.TITLE_SEX_CROSSTAB_SQL),
    ("group_median_age", ex.GROUP_MEDIAN_AGE_SQL),
    ("port_mode", ex.PORT_MODE_SQL),
    ("age_histogram_facets", ex.AGE_HISTOGRAM_FACETS_SQL),
    ("fare_facet_means", ex.FARE_FACET_MEANS_SQL),
    ("age_outcome_pair_counts", ex.AGE_OUTCOME_PAIR_COUNTS_SQL),
    ("age_density_by_class", ex.AGE_DENSITY_BY_CLASS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(ex, name)(spark, sf_dir), duck, sql)


def test_title_rates_expected_titles(spark, sf_dir):
    rows = {r["title"]: r for r in ex.title_survival_rate(spark, sf_dir).collect()}
    assert {"Mr", "Mrs", "Miss", "Master", "Rare"} <= set(rows)
    assert all(0.0 <= r["survival_rate"] <= 1.0 for r in rows.values())


def test_fare_deciles_are_monotone_and_close(spark, sf_dir, duck):
    rows = ex.fare_quantiles_approx(spark, sf_dir).collect()
    by_class = {}
    for r in rows:
        by_class.setdefault(r["pclass"], []).append((r["q"], r["fare"], r["n"]))
    for pclass, vals in by_class.items():
        vals.sort()
        fares = [v[1] for v in vals]
        assert fares == sorted(fares)
        known = duck.execute(
            ex.DISTINCT_TRAIN_SQL + f"SELECT list(fare ORDER BY fare) FROM d "
            f"WHERE pclass = {pclass} AND fare IS NOT NULL").fetchone()[0]
        n = len(known)
        assert vals[0][2] == n
        for q, fare, _ in vals:
            lo = sum(1 for f in known if f < fare)
            hi = sum(1 for f in known if f <= fare)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_bootstrap_interval_law(spark, sf_dir):
    rows = ex.survival_rate_bootstrap_ci(spark, sf_dir, seed=7).collect()
    assert rows
    for r in rows:
        rate, n = r["survival_rate"], r["passengers"]
        assert 0.0 <= r["ci_low"] <= rate <= r["ci_high"] <= 1.0
        if n >= 100:
            half = 1.96 * (rate * (1 - rate) / n) ** 0.5
            assert abs(r["ci_low"] - (rate - half)) <= 0.02
            assert abs(r["ci_high"] - (rate + half)) <= 0.02
    again = {(r["embarked"], r["pclass"], r["sex"]): (r["ci_low"], r["ci_high"])
             for r in ex.survival_rate_bootstrap_ci(spark, sf_dir, seed=7).collect()}
    assert again == {(r["embarked"], r["pclass"], r["sex"]): (r["ci_low"], r["ci_high"])
                     for r in rows}
