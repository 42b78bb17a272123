"""Writers for prediction files, scored tables and typed tables.

Prediction files carry exactly the columns a consumer expects (no row index),
quote any field holding a comma or a quote, and are written by the executors in
parallel; ``single_file`` coalesces to one sorted part only when a consumer
needs one file, which is a choice for small outputs. Nothing that exists is overwritten:
a path that is taken raises an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
               "emptyValue": "", "nullValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              order_by: str | None = None) -> str:
    out = df
    if single_file:
        out = out.coalesce(1)
        if order_by:
            out = out.sortWithinPartitions(order_by)
    out.write.options(**CSV_OPTIONS).csv(path)
    return path


def write_predictions(df: DataFrame, path: str, id_col: str = "passenger_id",
                      label_col: str = "survived", single_file: bool = False) -> str:
    """Write ``PassengerId,Survived`` rows with a header."""
    out = df.select(F.col(id_col).cast("long").alias("PassengerId"),
                    F.col(label_col).cast("int").alias("Survived"))
    return write_csv(out, path, single_file=single_file, order_by="PassengerId")


def write_scored(df: DataFrame, path: str, label_col: str = "survived",
                 single_file: bool = False) -> str:
    """Write every original column plus ``Survived``, with a header and no index."""
    cols = [c for c in df.columns if c != label_col]
    out = df.select(*cols, F.col(label_col).cast("int").alias("Survived"))
    return write_csv(out, path, single_file=single_file)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a typed Parquet table."""
    df.write.mode(mode).parquet(path)
    return path
