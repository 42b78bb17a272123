"""Scoring and retraining on uploads, cutoffs, the cubic machine and the drift report."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from comparing import assert_same_rows
from lifeboat.plans import drift, kernels, linear_models, uploads
from lifeboat.plans.features import complete_case_design
from lifeboat.sources.passengers import MANIFEST, labelled, read_table, scoring


def test_table_drift_report(spark, sf_dir, duck):
    assert_same_rows(drift.table_drift_report(spark, sf_dir), duck, drift.TABLE_DRIFT_REPORT_SQL)


def test_drift_of_small_tables(spark):
    schema = "n double, t string, only_nulls int"
    a = spark.createDataFrame([(1.0, "x", None), (2.0, "x", None), (float("nan"), None, None)], schema)
    b = spark.createDataFrame([(2.0, "y", None), (3.0, "x", 1)], schema)
    found = {r.column_name: r for r in drift.compare_tables(a, b).collect()}
    assert found["n"].distance == 0.5 and found["n"].unseen == 1
    assert abs(found["n"].train_missing - 1 / 3) < 1e-12
    assert found["t"].distance == 0.5 and found["t"].unseen == 1
    assert found["only_nulls"].distance is None and found["only_nulls"].train_missing == 1.0


def test_cutoff_report(spark, small_dir):
    rows = sorted(linear_models.cutoff_report(spark, small_dir).collect())
    people = labelled(spark, small_dir).count()
    assert [r.cutoff_percent for r in rows] == list(range(10, 95, 5))
    assert all(sum(r[1:5]) == people for r in rows)
    for rate in ("recall", "false_positive_rate"):
        values = [r[rate] for r in rows]
        assert values == sorted(values, reverse=True)


def test_saved_model_scores_uploads(spark, small_dir, tmp_path):
    out = uploads.score_uploaded_manifests(spark, small_dir, str(tmp_path))
    found = {r.passenger_id: r for r in out.collect()}
    written = spark.read.csv(f"{tmp_path}/uploaded_predictions", header=True)
    assert written.columns == ["PassengerId", "Survived"] and written.count() == len(found) > 0
    assert all(r.survived == (r.probability > 0.5) for r in found.values())
    model = PipelineModel.load(f"{tmp_path}/survival_model")
    records = uploads.uploaded_records(read_table(spark, small_dir, MANIFEST)).where("not has_label")
    alone = model.transform(uploads.model_rows(records.where(F.col("passenger_id") == min(found)), "score"))
    assert alone.first().probability == found[min(found)].probability
    job = linear_models.logistic_regression_model(spark, small_dir).select("passenger_id", "probability")
    same = model.transform(uploads.model_rows(scoring(spark, small_dir), "score")).select(
        "passenger_id", F.col("probability").alias("p")).join(job, "passenger_id")
    assert same.agg(F.max(F.abs(F.col("p") - F.col("probability")))).first()[0] < 1e-9


def test_retraining(spark, small_dir):
    changes = uploads.retrain_on_uploads(spark, small_dir)
    assert changes.count() == scoring(spark, small_dir).count()
    assert changes.where("old_probability != new_probability").count() > 0
    train = uploads.model_rows(labelled(spark, small_dir), "train")
    same = uploads.compare_retrained(train, train, uploads.model_rows(scoring(spark, small_dir), "score"))
    assert same.where("abs(old_probability - new_probability) > 1e-9 or changed").count() == 0


def test_cubic_machine(spark, sf_dir):
    design = complete_case_design(spark, sf_dir).persist()
    machine = kernels.cubic_machine(design.where("passenger_id % 5 != 0"))
    held = kernels.decisions(design.where("passenger_id % 5 = 0"), machine, ["passenger_id", "survived"])
    held = held.join(design.select("passenger_id", "male"), "passenger_id")
    right, females = held.agg(F.avg(((F.col("decision") > 0).cast("int") == F.col("survived")).cast("int")),
                              F.avg((F.col("male") + F.col("survived") == 1).cast("int"))).first()
    assert right >= females - 0.02
