"""Use of uploaded manifests: score new passengers with a saved model, and retrain on new labels.

The model is the ordinal feature recipe and the logistic regression as one pipeline. Uploaded
ports other than S, C and Q count as missing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import norm_port
from ..operators.stages import NewtonLogisticRegression, OrdinalFeatures
from ..session import scratch_path
from ..sources import manifest
from ..sources.passengers import MANIFEST, labelled, read_table, scoring
from ..sources.sinks import write_predictions
from .features import ORDINAL_FEATURES, PORT_CODES, normalised_rows

MODEL_COLUMNS = ["passenger_id", "split", "survived", "pclass", "name", "sex", "age", "sibsp",
                 "parch", "fare", "embarked"]


def model_rows(passengers: DataFrame, split: str) -> DataFrame:
    """The columns that the model reads; rows without a label get a null one."""
    if "survived" not in passengers.columns:
        passengers = passengers.withColumn("survived", F.lit(None).cast("int"))
    return normalised_rows(passengers.withColumn("split", F.lit(split)).select(*MODEL_COLUMNS))


def uploaded_records(lines: DataFrame) -> DataFrame:
    """Accepted passengers of uploaded files, with ``has_label`` and only known ports."""
    port = norm_port("embarked")
    return manifest.accepted_records(manifest.checked_lines(lines), ("has_label",)).withColumn(
        "embarked", F.when(port.isin(*PORT_CODES), port))


def fit_survival_model(train: DataFrame) -> PipelineModel:
    """Feature statistics and weights fitted on labelled rows of :func:`model_rows`."""
    return Pipeline(stages=[OrdinalFeatures(),
                            NewtonLogisticRegression(featureCols=ORDINAL_FEATURES)]).fit(train)


def score_uploaded_manifests(spark: SparkSession, root: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Survival probability of every passenger in uploaded files without labels.

    The model is fitted on the labelled passengers, saved below ``out_dir`` and loaded again.
    """
    out_dir = out_dir or scratch_path(spark, "score-uploaded-manifests")
    fit_survival_model(model_rows(labelled(spark, root), "train")).write().save(
        f"{out_dir}/survival_model")
    model = PipelineModel.load(f"{out_dir}/survival_model")
    records = uploaded_records(read_table(spark, root, MANIFEST)).where(~F.col("has_label"))
    scored = model.transform(model_rows(records, "score")).select(
        "passenger_id", "probability", F.col("prediction").alias("survived"))
    out = records.select("passenger_id", "file_name").join(scored, "passenger_id").select(
        "passenger_id", "file_name", "probability", "survived")
    write_predictions(out, f"{out_dir}/uploaded_predictions")
    return out


def compare_retrained(train: DataFrame, uploads: DataFrame, score: DataFrame) -> DataFrame:
    """Probabilities of ``score`` by a model of ``train`` and by one that also has ``uploads``.

    Uploaded passengers that are in ``train`` already, or have no label, are ignored.
    """
    fresh = uploads.where(F.col("survived").isNotNull()).join(
        train.select("passenger_id"), "passenger_id", "left_anti")
    old = fit_survival_model(train).transform(score)
    new = fit_survival_model(train.unionByName(fresh)).transform(score)
    before, after = F.col("old_probability"), F.col("new_probability")
    return (old.select("passenger_id", F.col("probability").alias("old_probability"))
            .join(new.select("passenger_id", F.col("probability").alias("new_probability")),
                  "passenger_id")
            .withColumn("changed", (before > 0.5) != (after > 0.5)))


def retrain_on_uploads(spark: SparkSession, root: str) -> DataFrame:
    """How the scoring passengers' predictions change once uploaded labels join the training."""
    uploads = uploaded_records(read_table(spark, root, MANIFEST))
    return compare_retrained(model_rows(labelled(spark, root), "train"),
                             model_rows(uploads, "train"),
                             model_rows(scoring(spark, root), "score"))
