"""Jobs over saved prediction runs: sizes, pairwise agreement, majority vote, exports.

Saved runs are a long table (run_name, passenger_id, survived) and stay one, however
many runs there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import norm_sex
from ..session import scratch_path
from ..sources.passengers import RUNS, read_table, scoring
from ..sources.sinks import write_csv, write_predictions

DEFAULT_RUN = "forest_t100"


def run_positive_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives and positive share per saved run."""
    runs = read_table(spark, root, RUNS)
    return (runs.groupBy("run_name")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_if(F.col("survived") == 1).cast("long").alias("positives"))
            .withColumn("positive_share", F.col("positives") / F.col("rows")))


RUN_POSITIVE_COUNTS_SQL = r"""
SELECT run_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE survived = 1)::BIGINT AS positives,
       (count(*) FILTER (WHERE survived = 1) / count(*))::DOUBLE AS positive_share
FROM model_outputs GROUP BY run_name
"""


def run_agreement_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Common passengers and agreement share for every ordered pair of distinct runs."""
    runs = read_table(spark, root, RUNS)
    # Each passenger's runs are paired in place, so no run needs a column and the shuffled pairs are counts.
    paired = runs.groupBy("passenger_id").agg(F.array_sort(F.collect_list(F.struct("run_name", "survived"))).alias("all"))
    pairs = (paired.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b"))
             .where("a.run_name < b.run_name").groupBy(F.col("a.run_name").alias("x"), F.col("b.run_name").alias("y"))
             .agg(F.count("*").alias("common"), F.count_if(F.col("a.survived") == F.col("b.survived")).alias("agree")))
    both = F.explode(F.array(*[F.struct(F.col(a).alias("run_a"), F.col(b).alias("run_b")) for a, b in ("xy", "yx")]))
    return (pairs.select(both.alias("runs"), "common", "agree").select("runs.*", "common", "agree")
            .withColumn("agreement", F.col("agree") / F.col("common")))


RUN_AGREEMENT_MATRIX_SQL = r"""
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*)::BIGINT AS common,
       count(*) FILTER (WHERE a.survived = b.survived)::BIGINT AS agree,
       (count(*) FILTER (WHERE a.survived = b.survived) / count(*))::DOUBLE AS agreement
FROM model_outputs a JOIN model_outputs b
  ON a.passenger_id = b.passenger_id AND a.run_name <> b.run_name
GROUP BY 1, 2
"""


def majority_vote_ensemble(spark: SparkSession, root: str, out_dir: str | None = None
                           ) -> DataFrame:
    """One prediction per passenger: 1 when more than half of the runs predict 1."""
    out_dir = out_dir or scratch_path(spark, "majority-vote-ensemble")
    runs = read_table(spark, root, RUNS)
    votes = (runs.groupBy("passenger_id")
             .agg(F.count(F.lit(1)).cast("long").alias("votes"),
                  F.count_if(F.col("survived") == 1).cast("long").alias("positive_votes"))
             .withColumn("survived", (F.col("positive_votes") * 2 > F.col("votes")).cast("int")))
    write_predictions(votes, f"{out_dir}/majority_vote")
    return votes


MAJORITY_VOTE_ENSEMBLE_SQL = r"""
SELECT passenger_id, count(*)::BIGINT AS votes,
       count(*) FILTER (WHERE survived = 1)::BIGINT AS positive_votes,
       (count(*) FILTER (WHERE survived = 1) * 2 > count(*))::INTEGER AS survived
FROM model_outputs GROUP BY passenger_id
"""


def scored_table_export(spark: SparkSession, root: str, run_name: str = DEFAULT_RUN,
                        out_dir: str | None = None) -> DataFrame:
    """Every scoring record with the chosen run's prediction attached (null if absent)."""
    out_dir = out_dir or scratch_path(spark, "scored-table-export")
    runs = (read_table(spark, root, RUNS).where(F.col("run_name") == run_name)
            .select("passenger_id", "survived"))
    scored = scoring(spark, root).join(runs, "passenger_id", "left")
    write_csv(scored.withColumnRenamed("survived", "Survived"), f"{out_dir}/scored_{run_name}")
    return scored


SCORED_TABLE_EXPORT_SQL = r"""
SELECT s.* REPLACE (timezone('UTC', s.recorded_at) AS recorded_at), m.survived
FROM score_passengers s
LEFT JOIN (SELECT passenger_id, survived FROM model_outputs WHERE run_name = 'forest_t100') m
  USING (passenger_id)
"""


def gender_rule_submission(spark: SparkSession, root: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Baseline: female scoring passengers survive, everyone else does not."""
    out_dir = out_dir or scratch_path(spark, "gender-rule-submission")
    rule = scoring(spark, root).select(
        "passenger_id", (norm_sex("sex") == "female").cast("int").alias("survived"))
    rule = rule.withColumn("survived", F.coalesce(F.col("survived"), F.lit(0)))
    write_predictions(rule, f"{out_dir}/gender_rule")
    return rule


GENDER_RULE_SUBMISSION_SQL = r"""
SELECT passenger_id, coalesce((lower(trim(sex)) = 'female')::INTEGER, 0) AS survived
FROM score_passengers
"""
