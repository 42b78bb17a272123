"""Comparison of the labelled and the scoring table, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import grouped_prefix_sums
from ..sources.passengers import labelled, scoring

NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Names of the columns with one of the given data types."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def _value_counts(train: DataFrame, score: DataFrame, columns: list[str], value) -> DataFrame:
    """(column_name, value, train, score): rows of each table with each value of each column."""

    def long(df: DataFrame, side: str) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value"))
                                    for c in columns]))
        return df.select(pairs.alias("pair")).select(
            "pair.*", F.lit(int(side == "train")).alias("train"), F.lit(int(side == "score")).alias("score"))

    return long(train, "train").unionByName(long(score, "score")).groupBy("column_name", "value").agg(
        F.sum("train").alias("train"), F.sum("score").alias("score"))


def _summary(counts: DataFrame, kind: str, distance: Column) -> DataFrame:
    """One row per column; ``distance`` aggregates the shares ``of_train`` and ``of_score``."""
    known = F.col("value").isNotNull()
    totals = counts.groupBy("column_name").agg(
        *[F.sum(F.when(known, F.col(t)).otherwise(0)).alias(f"{t}_known") for t in ("train", "score")],
        *[(F.sum(F.when(known, 0).otherwise(F.col(t))) / F.sum(t)).alias(f"{t}_missing") for t in ("train", "score")],
        F.sum(F.when(known & (F.col("train") == 0), F.col("score")).otherwise(0)).alias("unseen"))
    if kind == "number":
        before = grouped_prefix_sums(counts.where(known), ["column_name"], "value", ["train", "score"])
        counts = before.select("column_name", *[(F.col(t) + F.col(f"{t}_before")).alias(t) for t in ("train", "score")])
    else:
        counts = counts.where(known)
    shares = counts.join(F.broadcast(totals), "column_name").select("column_name", *[
        F.when(F.col(f"{t}_known") > 0, F.col(t) / F.col(f"{t}_known")).alias(f"of_{t}") for t in ("train", "score")])
    return totals.join(shares.groupBy("column_name").agg(distance.alias("distance")), "column_name", "left").select(
        "column_name", F.lit(kind).alias("kind"), "train_missing", "score_missing", "unseen", "distance")


def compare_tables(train: DataFrame, score: DataFrame, leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Missing shares, unseen values and distance of every number and text column of both tables.

    For numbers the distance is the largest gap between the two cumulative distributions, for
    text half the summed gap between the shares of each value. NaN counts as missing. A table
    without a value in a column gives a null distance.
    """
    gap = F.abs(F.col("of_train") - F.col("of_score"))
    out = []
    for kind, types, distance in (("number", NUMBERS, F.max(gap)), ("text", (T.StringType,), F.sum(gap) / 2)):
        shared = set(columns_of_type(score, *types)) - set(leave_out)
        columns = [c for c in columns_of_type(train, *types) if c in shared]

        def value(c: str) -> Column:
            return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) if kind == "number" else F.col(c)

        if columns:
            out.append(_summary(_value_counts(train, score, columns, value).persist(), kind, distance))
    if not out:
        raise ValueError("the tables share no number or text column")
    return out[0] if len(out) == 1 else out[0].unionByName(out[1])


def table_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether the scoring passengers resemble the labelled ones that a model learns from."""
    return compare_tables(labelled(spark, root), scoring(spark, root), ("passenger_id",))


_SQL_COLUMNS = {"number": ["voyage_id", "pclass", "age", "sibsp", "parch", "fare"],
                "text": ["name", "sex", "ticket", "cabin", "embarked"]}


def _column_sql(column: str, kind: str) -> str:
    value = f"CASE WHEN isnan({column}::DOUBLE) THEN NULL ELSE {column}::DOUBLE END" if kind == "number" else column
    gap = ("max(abs(ct / nt - cs / ns))" if kind == "number" else "sum(abs(t / nt - s / ns)) / 2")
    return f"""
SELECT '{column}' AS column_name, '{kind}' AS kind,
       (SELECT avg((v IS NULL)::INT) FROM (SELECT {value} AS v FROM distinct_train)) AS train_missing,
       (SELECT avg((v IS NULL)::INT) FROM (SELECT {value} AS v FROM score_passengers)) AS score_missing,
       sum(CASE WHEN t = 0 THEN s ELSE 0 END)::BIGINT AS unseen, {gap} AS distance
FROM (SELECT *, sum(t) OVER (ORDER BY v) AS ct, sum(s) OVER (ORDER BY v) AS cs,
             sum(t) OVER () AS nt, sum(s) OVER () AS ns
      FROM (SELECT v, sum(t)::DOUBLE AS t, sum(s)::DOUBLE AS s
            FROM (SELECT {value} AS v, 1 AS t, 0 AS s FROM distinct_train
                  UNION ALL SELECT {value}, 0, 1 FROM score_passengers)
            WHERE v IS NOT NULL GROUP BY v))"""


TABLE_DRIFT_REPORT_SQL = """
WITH distinct_train AS (SELECT * FROM train_passengers
                        QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at) = 1)
""" + " UNION ALL ".join(_column_sql(c, kind) for kind, columns in _SQL_COLUMNS.items() for c in columns)
