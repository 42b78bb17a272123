"""Data-quality checks on labelled passenger records.

Repeated loads are dropped, codes are normalised, and every row carries the
sorted list of rules it breaks, so a data team can both load the cleaned table
and see how many rows break each rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import TITLE_PATTERN, norm_port, norm_sex
from ..session import scratch_path
from ..sources.passengers import labelled, nan_to_null
from ..sources.sinks import write_table

# Rule names, in the sorted order they appear in ``issues``.
RULES = ["age", "embarked", "family", "fare", "name", "pclass", "sex", "survived"]


def validated_records(df: DataFrame) -> DataFrame:
    """Normalised records with an ``issues`` array of broken rules."""
    name = F.trim(F.col("name"))
    clean = (df.withColumn("sex", norm_sex("sex")).withColumn("embarked", norm_port("embarked"))
             .withColumn("age", nan_to_null("age")).withColumn("name", name))
    checks = {
        "age": F.col("age").isNull() | (F.col("age") < 0) | (F.col("age") > 100),
        "embarked": F.col("embarked").isNull() | ~F.col("embarked").isin("S", "C", "Q"),
        "family": (F.col("sibsp") < 0) | (F.col("parch") < 0),
        "fare": F.col("fare").isNull() | (F.col("fare") < 0),
        "name": (F.col("name").isNull() | (F.instr(F.col("name"), ",") == 0)
                 | ~F.col("name").rlike(TITLE_PATTERN)),
        "pclass": F.col("pclass").isNull() | ~F.col("pclass").isin(1, 2, 3),
        "sex": F.col("sex").isNull() | ~F.col("sex").isin("male", "female"),
        "survived": F.col("survived").isNull() | ~F.col("survived").isin(0, 1),
    }
    flags = [F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in RULES]
    return clean.withColumn("issues", F.array_sort(F.array_compact(F.array(*flags))))


def issue_counts(records: DataFrame) -> DataFrame:
    """Rows breaking each rule (rules nobody breaks are listed with 0)."""
    per_rule = [F.count_if(F.array_contains("issues", r)).cast("long").alias(r) for r in RULES]
    wide = records.agg(*per_rule)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("issue"), F.col(r).alias("rows")) for r in RULES])).alias("x")
    ).select("x.*")


def validate_passenger_records(spark: SparkSession, root: str, out_dir: str | None = None
                               ) -> DataFrame:
    """Distinct labelled records, normalised, each with its sorted list of broken rules."""
    out_dir = out_dir or scratch_path(spark, "validate-passenger-records")
    records = validated_records(labelled(spark, root))
    write_table(records, f"{out_dir}/clean_passengers")
    write_table(issue_counts(spark.read.parquet(f"{out_dir}/clean_passengers")),
                f"{out_dir}/issue_counts")
    return records


VALIDATE_PASSENGER_RECORDS_SQL = r"""
WITH t AS (
  SELECT * FROM train_passengers
  QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at) = 1
), c AS (
  SELECT passenger_id, voyage_id, survived, pclass, trim(name) AS name, lower(trim(sex)) AS sex,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sibsp, parch, ticket, fare, cabin,
         upper(trim(embarked)) AS embarked, timezone('UTC', recorded_at) AS recorded_at FROM t
)
SELECT *, list_sort(list_filter([
    CASE WHEN age IS NULL OR age < 0 OR age > 100 THEN 'age' END,
    CASE WHEN embarked IS NULL OR embarked NOT IN ('S', 'C', 'Q') THEN 'embarked' END,
    CASE WHEN sibsp < 0 OR parch < 0 THEN 'family' END,
    CASE WHEN fare IS NULL OR fare < 0 THEN 'fare' END,
    CASE WHEN name IS NULL OR strpos(name, ',') = 0
              OR NOT regexp_matches(name, ' ([A-Za-z]+)\.') THEN 'name' END,
    CASE WHEN pclass IS NULL OR pclass NOT IN (1, 2, 3) THEN 'pclass' END,
    CASE WHEN sex IS NULL OR sex NOT IN ('male', 'female') THEN 'sex' END,
    CASE WHEN survived IS NULL OR survived NOT IN (0, 1) THEN 'survived' END
  ], lambda x: x IS NOT NULL)) AS issues
FROM c
"""
