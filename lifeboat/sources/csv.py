"""Reading passenger CSV files (the upload format) into the passenger schema.

Files have a header; ``Name`` is quoted with inner quotes doubled, an empty
field is a missing value, and lines may end with a carriage return. Spark's CSV
reader needs ``escape='"'`` for doubled quotes (its default escape is a
backslash, which splits such names wrongly). The schema is given explicitly,
never inferred; with ``keep_corrupt=True`` rows that do not fit it keep their
text in ``_corrupt`` instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_SCHEMA = ("PassengerId long, Survived int, Pclass int, Name string, Sex string, "
                   "Age double, SibSp int, Parch int, Ticket string, Fare double, Cabin string, "
                   "Embarked string")
SCORING_SCHEMA = ("PassengerId long, Pclass int, Name string, Sex string, Age double, "
                  "SibSp int, Parch int, Ticket string, Fare double, Cabin string, "
                  "Embarked string")

# Upload column names and the passenger-table names they map to.
COLUMN_NAMES = {"PassengerId": "passenger_id", "Survived": "survived", "Pclass": "pclass",
                "Name": "name", "Sex": "sex", "Age": "age", "SibSp": "sibsp", "Parch": "parch",
                "Ticket": "ticket", "Fare": "fare", "Cabin": "cabin", "Embarked": "embarked"}


def read_passenger_csv(spark: SparkSession, path: str, labelled: bool = True,
                       keep_corrupt: bool = False, multi_line: bool = False) -> DataFrame:
    """Passenger rows from CSV files, with the passenger tables' column names.

    Unlabelled files get a null ``survived``. A trailing carriage return is
    removed from the last field, and NaN ages or fares become null. With
    ``multi_line`` quoted text may hold line breaks, and each file is read by one task.
    """
    schema = LABELLED_SCHEMA if labelled else SCORING_SCHEMA
    if keep_corrupt:
        schema += ", _corrupt string"
    df = (spark.read.schema(schema)
          .options(header="true", quote='"', escape='"', mode="PERMISSIVE",
                   columnNameOfCorruptRecord="_corrupt", emptyValue=None, nullValue="",
                   multiLine=str(multi_line))
          .csv(path))
    out = df.select(*[F.col(src).alias(dst) for src, dst in COLUMN_NAMES.items()
                      if src in df.columns], *(["_corrupt"] if keep_corrupt else []))
    if not labelled:
        out = out.withColumn("survived", F.lit(None).cast("int"))
    out = (out.withColumn("embarked", F.regexp_replace("embarked", "\r$", ""))
           .withColumn("embarked", F.nullif(F.col("embarked"), F.lit("")))
           .withColumn("age", F.nanvl("age", F.lit(None).cast("double")))
           .withColumn("fare", F.nanvl("fare", F.lit(None).cast("double"))))
    cols = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch",
            "ticket", "fare", "cabin", "embarked"]
    return out.select(*cols, *(["_corrupt"] if keep_corrupt else []))
