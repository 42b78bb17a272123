"""Train/validation splits, folds and mini-batches of the labelled passengers.

All assignments are functions of a seed and ``passenger_id`` (never of file
order or partitioning), so reruns on any cluster agree and repeated rows of one
passenger land together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import split
from ..sources.passengers import labelled
from .features import complete_case_design

DEFAULT_SEED = 0


def hash_random_split(spark: SparkSession, root: str, fraction: float = 0.8,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """About ``fraction`` of the labelled passengers train, the rest validate."""
    ids = labelled(spark, root).select("passenger_id")
    return split.hash_split(ids, "passenger_id", fraction, seed)


HASH_RANDOM_SPLIT_SQL = r"""
SELECT DISTINCT passenger_id,
       CASE WHEN ('0x' || substr(md5('0:' || passenger_id::VARCHAR), 1, 8))::BIGINT
                 < 3435973836 THEN 'train' ELSE 'valid' END AS split
FROM train_passengers
"""


def exact_size_split(spark: SparkSession, root: str, fraction: float = 0.9,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly floor(fraction · n) complete-case passengers train, chosen by hash order."""
    ids = complete_case_design(spark, root).select("passenger_id")
    return split.exact_fraction_split(ids, "passenger_id", fraction, seed)


def holdout_last_rows(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` largest passenger numbers validate; the others train."""
    ids = labelled(spark, root).select("passenger_id")
    return split.holdout_largest(ids, "passenger_id", n)


HOLDOUT_LAST_ROWS_SQL = r"""
WITH ids AS (SELECT DISTINCT passenger_id FROM train_passengers)
SELECT passenger_id,
       CASE WHEN row_number() OVER (ORDER BY passenger_id DESC) <= 100 THEN 'valid'
            ELSE 'train' END AS split
FROM ids
"""


def stratified_folds(spark: SparkSession, root: str, k: int = 5,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Class-balanced folds: within each label, hash order, fold = rank mod k."""
    ids = labelled(spark, root).select("passenger_id", "survived")
    return split.stratified_folds(ids, "passenger_id", "survived", k, seed)


STRATIFIED_FOLDS_SQL = r"""
WITH ids AS (SELECT DISTINCT passenger_id, survived FROM train_passengers),
h AS (SELECT *, ('0x' || substr(md5('0:' || passenger_id::VARCHAR), 1, 8))::BIGINT AS hv FROM ids)
SELECT passenger_id, survived,
       ((row_number() OVER (PARTITION BY survived ORDER BY hv, passenger_id) - 1) % 5)::INTEGER
         AS fold
FROM h
"""


def training_batches(spark: SparkSession, root: str, size: int = 32,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Full mini-batches of ``size`` rows in hash order; the short remainder is dropped."""
    ids = labelled(spark, root).select("passenger_id")
    return split.fixed_batches(ids, "passenger_id", size, seed)


TRAINING_BATCHES_SQL = r"""
WITH ids AS (SELECT DISTINCT passenger_id FROM train_passengers),
h AS (SELECT *, ('0x' || substr(md5('0:' || passenger_id::VARCHAR), 1, 8))::BIGINT AS hv FROM ids),
r AS (SELECT passenger_id, row_number() OVER (ORDER BY hv, passenger_id) - 1 AS rk,
             count(*) OVER () AS n FROM h)
SELECT passenger_id, (rk // 32)::BIGINT AS batch FROM r WHERE rk < (n // 32) * 32
"""

EXACT_SIZE_SPLIT_SQL = r"""
WITH t AS (
  SELECT * REPLACE (CASE WHEN isnan(age) THEN NULL ELSE age END AS age) FROM train_passengers
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at) = 1
), c AS (
  SELECT passenger_id FROM t
  WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    AND sibsp IS NOT NULL AND parch IS NOT NULL AND embarked IS NOT NULL
), h AS (SELECT passenger_id, ('0x' || substr(md5('0:' || passenger_id::VARCHAR), 1, 8))::BIGINT
                AS hv FROM c),
r AS (SELECT passenger_id, row_number() OVER (ORDER BY hv, passenger_id) - 1 AS rk,
             count(*) OVER () AS n FROM h)
SELECT passenger_id, CASE WHEN rk < floor(0.9 * n) THEN 'train' ELSE 'valid' END AS split FROM r
"""

