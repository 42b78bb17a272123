"""Feature recipes and splits agree with their SQL statements; split laws hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lifeboat.plans import features as fe
from lifeboat.plans import splits as sp

from comparing import assert_same_rows

CASES = [
    (fe.ordinal_features, fe.ORDINAL_FEATURES_SQL),
    (fe.age_band_survival, fe.AGE_BAND_SURVIVAL_SQL),
    (fe.fare_quartile_survival, fe.FARE_QUARTILE_SURVIVAL_SQL),
    (fe.hierarchical_age_fill, fe.HIERARCHICAL_AGE_FILL_SQL),
    (fe.fare_donor_fill, fe.FARE_DONOR_FILL_SQL),
    (fe.fare_quintile_bins, fe.FARE_QUINTILE_BINS_SQL),
    (fe.ticket_initial_groups, fe.TICKET_INITIAL_GROUPS_SQL),
    (fe.title_groups_five, fe.TITLE_GROUPS_FIVE_SQL),
    (fe.labelled_bands, fe.LABELLED_BANDS_SQL),
    (fe.standardized_numerics, fe.STANDARDIZED_NUMERICS_SQL),
    (fe.one_hot_levels, fe.ONE_HOT_LEVELS_SQL),
    (fe.random_age_fill, fe.RANDOM_AGE_FILL_SQL),
    (fe.minimal_numeric_features, fe.MINIMAL_NUMERIC_FEATURES_SQL),
    (fe.complete_case_design, fe.COMPLETE_CASE_DESIGN_SQL),
    (sp.hash_random_split, sp.HASH_RANDOM_SPLIT_SQL),
    (sp.exact_size_split, sp.EXACT_SIZE_SPLIT_SQL),
    (sp.holdout_last_rows, sp.HOLDOUT_LAST_ROWS_SQL),
    (sp.stratified_folds, sp.STRATIFIED_FOLDS_SQL),
    (sp.training_batches, sp.TRAINING_BATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_eighteen_features_shape(spark, sf_dir):
    table = fe.eighteen_feature_table(spark, sf_dir)
    assert len(table.features) == 18, table.features
    rows = table.frame.groupBy("split").count().collect()
    assert {r["split"] for r in rows} == {"train", "score"}
    nulls = table.frame.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c)
                                 for c in table.features]).first()
    assert all(v == 0 for v in nulls.asDict().values())


def test_banded_onehot_features_standardised(spark, sf_dir):
    table = fe.banded_onehot_table(spark, sf_dir)
    train = table.train()
    stats = train.agg(F.avg("sibsp").alias("m"), F.stddev_pop("sibsp").alias("s")).first()
    assert abs(stats["m"]) < 1e-9 and abs(stats["s"] - 1) < 1e-9
    assert table.frame.select("passenger_id").distinct().count() == table.frame.count()


def test_stratified_fold_sizes_balanced(spark, sf_dir):
    folds = sp.stratified_folds(spark, sf_dir)
    sizes = folds.groupBy("survived", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r["survived"] == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_splits_ignore_partitioning(spark, sf_dir):
    a = {r["passenger_id"]: r["split"] for r in sp.hash_random_split(spark, sf_dir).collect()}
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.8) <= 0.01
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["passenger_id"]: r["split"] for r in sp.exact_size_split(spark, sf_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = {r["passenger_id"]: r["split"] for r in sp.exact_size_split(spark, sf_dir).collect()}
    assert b == c
    assert sum(1 for v in c.values() if v == "train") == int(0.9 * len(c))


def test_batches_are_full(spark, sf_dir):
    batches = sp.training_batches(spark, sf_dir)
    sizes = [r["count"] for r in batches.groupBy("batch").count().collect()]
    n = fe.labelled(spark, sf_dir).count()
    assert len(sizes) == n // 32 and set(sizes) == {32}


def test_ordinal_features_are_written(spark, small_dir, tmp_path):
    features = fe.ordinal_features(spark, small_dir, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/ordinal_features/split=train")
    assert written.count() == features.where("split = 'train'").count() > 0
    assert written.where("survived IS NULL").count() == 0 and features.columns[:3] == ["passenger_id", "split", "survived"]


def test_repeated_loads_are_dropped_by_hashing(spark, sf_dir):
    rows = fe.ordinal_rows(spark, sf_dir)
    assert "SortAggregate" not in rows._jdf.queryExecution().toString()
    assert rows.groupBy("split", "passenger_id").count().where("count > 1").isEmpty()
