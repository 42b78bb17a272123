"""Saved-run jobs and record validation agree with SQL; exports have the promised shape."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from lifeboat.plans import records as rc
from lifeboat.plans import runs as rn

from comparing import assert_same_rows

CASES = [
    (rn.run_positive_counts, rn.RUN_POSITIVE_COUNTS_SQL),
    (rn.run_agreement_matrix, rn.RUN_AGREEMENT_MATRIX_SQL),
    (rn.majority_vote_ensemble, rn.MAJORITY_VOTE_ENSEMBLE_SQL),
    (rn.scored_table_export, rn.SCORED_TABLE_EXPORT_SQL),
    (rn.gender_rule_submission, rn.GENDER_RULE_SUBMISSION_SQL),
    (rc.validate_passenger_records, rc.VALIDATE_PASSENGER_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def _csv_rows(folder):
    rows = []
    header = None
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, newline="") as fh:
            reader = csv.reader(fh)
            h = next(reader, None)
            if h is None:
                continue
            header = h
            rows.extend(reader)
    return header, rows


def test_prediction_files(spark, small_dir, tmp_path):
    out = str(tmp_path)
    rn.gender_rule_submission(spark, small_dir, out_dir=out)
    header, rows = _csv_rows(os.path.join(out, "gender_rule"))
    assert header == ["PassengerId", "Survived"]
    assert len(rows) == spark.read.parquet(f"{small_dir}/score_passengers.parquet").count()
    assert {r[1] for r in rows} <= {"0", "1"}


def test_scored_export_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path)
    df = rn.scored_table_export(spark, small_dir, out_dir=out)
    header, rows = _csv_rows(os.path.join(out, "scored_forest_t100"))
    assert header[-1] == "Survived" and "passenger_id" in header
    assert len(rows) == df.count()
    names = {r[header.index("name")] for r in rows}
    stored = {r["name"] or "" for r in df.select("name").collect()}
    assert names == stored


def test_agreement_of_many_runs(spark, tmp_path):
    # Made-up runs for the test: passenger p is said to survive by every run above p.
    (spark.range(1200).crossJoin(spark.range(3).withColumnRenamed("id", "passenger_id"))
     .selectExpr("concat('run', id) AS run_name", "passenger_id", "CAST(id > passenger_id AS INT) AS survived")
     .write.parquet(f"{tmp_path}/model_outputs.parquet"))
    found = rn.run_agreement_matrix(spark, str(tmp_path))
    assert found.count() == 1200 * 1199 and found.where("common = 3").count() == found.count()
    assert found.where("run_a = 'run0' AND run_b = 'run2'").first()["agree"] == 1


def test_agreement_is_symmetric(spark, sf_dir):
    rows = {(r["run_a"], r["run_b"]): r for r in rn.run_agreement_matrix(spark, sf_dir).collect()}
    for (a, b), r in rows.items():
        other = rows[(b, a)]
        assert (r["common"], r["agree"]) == (other["common"], other["agree"])


def test_issue_counts_written(spark, small_dir, tmp_path):
    out = str(tmp_path)
    records = rc.validate_passenger_records(spark, small_dir, out_dir=out)
    counts = {r["issue"]: r["rows"] for r in spark.read.parquet(f"{out}/issue_counts").collect()}
    assert set(counts) == set(rc.RULES)
    from pyspark.sql import functions as F
    assert counts["age"] == records.where(F.array_contains("issues", "age")).count()


def test_predictions_are_written_without_a_given_folder(spark, small_dir, monkeypatch):
    made = []

    def remember(session, purpose):
        made.append(session_scratch(session, purpose))
        return made[-1]

    session_scratch = rn.scratch_path
    monkeypatch.setattr(rn, "scratch_path", remember)
    expected = {(r.passenger_id, r.survived) for r in rn.gender_rule_submission(spark, small_dir).collect()}
    written = spark.read.option("header", True).csv(f"{made[0]}/gender_rule").collect()
    assert {(int(r.PassengerId), int(r.Survived)) for r in written} == expected
