"""Import of passenger CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.csv import read_passenger_csv
from ..sources.sinks import write_table


def import_passenger_files(spark: SparkSession, labelled_path: str, scoring_path: str, out_dir: str | None = None) -> DataFrame:
    """Passengers of labelled and of scoring CSV files, told apart by ``split``.

    Writes the tables ``train_passengers`` and ``score_passengers`` below ``out_dir`` and reads
    the result from them. Text is kept as it is; empty fields are null.
    """
    out_dir = out_dir or scratch_path(spark, "imported-passengers")
    write_table(read_passenger_csv(spark, labelled_path, multi_line=True), f"{out_dir}/train_passengers")
    write_table(read_passenger_csv(spark, scoring_path, labelled=False, multi_line=True).drop("survived"),
                f"{out_dir}/score_passengers")
    train, score = (spark.read.parquet(f"{out_dir}/{split}_passengers") for split in ("train", "score"))
    both = train.withColumn("split", F.lit("train")).unionByName(score.withColumn("split", F.lit("score")), allowMissingColumns=True)
    return both.select("passenger_id", "split", "survived", *score.columns[1:])
