"""Passenger CSV files: every text comes back as it was written. All rows are made up for the test."""

from __future__ import annotations

import pytest

from lifeboat.plans.imports import import_passenger_files
from lifeboat.sources.csv import read_passenger_csv
from lifeboat.sources.sinks import write_csv, write_predictions

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"

# Text as it stands in a file, and the value that it means.
FIELDS = {
    '"one, two"': "one, two",
    '"say ""when"""': 'say "when"',
    '" both ends "': " both ends ",
    "no quotes ": "no quotes ",
    r"back\slash": r"back\slash",
    "NA": "NA",
    "": None,
    '"two\nlines"': "two\nlines",
}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_text_fields(spark, tmp_path, end):
    lines = [HEADER, *[f"{i},1,2,{field},x,7.25,0,0,t,,,Q" for i, field in enumerate(FIELDS)]]
    (tmp_path / "file.csv").write_bytes((end.join(lines) + end).encode())
    rows = read_passenger_csv(spark, str(tmp_path / "file.csv"), multi_line=True).orderBy("passenger_id").collect()
    assert [r["name"] for r in rows] == list(FIELDS.values())
    assert {(r["age"], r["fare"], r["cabin"], r["embarked"]) for r in rows} == {(7.25, None, None, "Q")}


def test_predictions_are_read_back(spark, tmp_path):
    predicted = spark.createDataFrame([(8, 0), (9, 1)], "passenger_id long, survived int")
    write_predictions(predicted, str(tmp_path / "out"), single_file=True)
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text() == "PassengerId,Survived\n8,0\n9,1\n"


def test_import_of_both_tables(spark, tmp_path):
    kinds = ("PassengerId long, Survived int, Pclass int, Name string, Sex string, Age double, SibSp int, Parch int, "
             "Ticket string, Fare double, Cabin string, Embarked string")
    rows = spark.createDataFrame([(i, 1, 3, name, " x", 0.1, 0, 0, "t", 1 / 3, None, "C\t") for i, name in
                                  enumerate(FIELDS.values())], kinds)
    write_csv(rows.repartition(3), str(tmp_path / "labelled"))
    write_csv(rows.drop("Survived").limit(1), str(tmp_path / "scoring"))
    found = import_passenger_files(spark, str(tmp_path / "labelled"), str(tmp_path / "scoring"), str(tmp_path / "out"))
    both = found.orderBy("split", "passenger_id").collect()
    assert [(r.split, r.survived, r["name"]) for r in both] == [
        ("score", None, FIELDS['"one, two"']), *[("train", 1, name) for name in FIELDS.values()]]
    assert {(r.sex, r.age, r.fare, r.embarked) for r in both} == {(" x", 0.1, 1 / 3, "C\t")}
    assert spark.read.parquet(f"{tmp_path}/out/train_passengers").count() == len(FIELDS)
    assert "survived" not in spark.read.parquet(f"{tmp_path}/out/score_passengers").columns
