"""Readers for the passenger tables.

Every job reads Parquet by table name below a root folder. Labelled records can
be loaded more than once (a repeated load is an exact copy of an earlier row
with the same ``passenger_id``), so most jobs start from :func:`distinct_passengers`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRAIN = "train_passengers"
SCORE = "score_passengers"
MANIFEST = "manifest_lines"
RUNS = "model_outputs"

# Columns of the passenger tables in stored order; the scoring table lacks the label.
PASSENGER_COLUMNS = [
    "passenger_id", "voyage_id", "survived", "pclass", "name", "sex", "age", "sibsp",
    "parch", "ticket", "fare", "cabin", "embarked", "recorded_at",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; projections and filters downstream reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def distinct_passengers(df: DataFrame, key: str = "passenger_id") -> DataFrame:
    """Drop repeated loads: one row per key.

    Copies are identical in every column, so keeping any one of them is exact.
    This is a hash aggregate on the key with map-side combining, so repeats that
    sit in the same input split are removed before the shuffle.
    """
    return df.dropDuplicates([key])


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labelled passengers."""
    return distinct_passengers(read_table(spark, root, TRAIN))


def scoring(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled passengers to score (already unique by passenger_id)."""
    return read_table(spark, root, SCORE)


def both_tables(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct labelled and scoring rows in one frame with a ``split`` column.

    ``split`` is ``'train'`` for labelled rows and ``'score'`` for the others;
    scoring rows get a null ``survived``.
    """
    train = labelled(spark, root).withColumn("split", F.lit("train"))
    score = (scoring(spark, root)
             .withColumn("survived", F.lit(None).cast("int"))
             .withColumn("split", F.lit("score")))
    cols = columns or PASSENGER_COLUMNS
    keep = list(dict.fromkeys(["passenger_id", "split", *cols]))
    return train.select(*keep).unionByName(score.select(*keep))


def nan_to_null(column: str | Column) -> Column:
    """A double column with NaN read as missing."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c, F.lit(None).cast("double"))
