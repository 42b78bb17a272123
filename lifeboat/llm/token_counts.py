"""Document lengths of flat token files that have no index.

Such a file is nothing but token ids of fixed width, with an end-of-document id after each
document. Tasks read blocks of a file and search them for that id with whole-array
comparisons. A document may run across blocks: a prefix scan over one summary row per block
gives each block the last end before it and the number of documents before it.

An end id right after another is an empty document. Tokens after a file's last end id form
a last document with ``ended`` false. An empty file has no documents; bytes at the end of a
file that don't fill an id raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path

BLOCK_BYTES = 16 << 20


def token_blocks(spark: SparkSession, path: str, id_bytes: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per block of each file below ``path``, from the files' lengths alone."""
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    step = block_bytes // id_bytes * id_bytes
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))
    return (files.where("length > 0").select("file", "length", F.explode(starts).alias("at"))
            .withColumn("size", F.least(F.lit(step).cast("long"), F.col("length") - F.col("at"))))


def scan_separators(blocks: DataFrame, end_id: int, id_bytes: int) -> DataFrame:
    """Per block the file's token numbers at which ``end_id`` stands."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % id_bytes:
                    raise ValueError(f"{row['file']}: {row['length']} bytes are no whole number of ids")
                store, name = fs.FileSystem.from_uri(row["file"])
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(row["size"], row["at"]), f"<u{id_bytes}")
                ends = np.flatnonzero(ids == end_id) + row["at"] // id_bytes
                yield pa.record_batch({
                    "file": pa.array([row["file"]]), "at": pa.array([row["at"]]),
                    "tokens": pa.array([row["length"] // id_bytes]),
                    "last": pa.array([row["at"] + row["size"] == row["length"]]),
                    "ends": pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), pa.array(ends, pa.int64())),
                })

    # With a stated number of tasks, for planned by their own size these few rows would all go to one.
    return blocks.repartition(blocks.count() or 1, "file", "at").mapInArrow(
        scan, "file string, at long, tokens long, last boolean, ends array<long>")


def token_counts(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document below ``path``: file, document (from 0), start, n_tokens, ended.

    ``n_tokens`` leaves out the end id. The positions of end ids, eight bytes per document,
    are kept in the session's checkpoint folder.
    """
    found = scratch_path(spark, "separators")
    scan_separators(token_blocks(spark, path, id_bytes, block_bytes), end_id, id_bytes).write.parquet(found)
    blocks = spark.read.parquet(found)
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    summaries = blocks.select("file", "at", F.size("ends").alias("n"), F.array_max("ends").alias("end"))
    carried = summaries.select("file", "at",
                               F.coalesce(F.max("end").over(before) + 1, F.lit(0)).alias("carried"),
                               F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # A file's unended tail counts as a document that ends where the file does.
    tail = F.when(F.col("last") & (F.coalesce(F.array_max("ends") + 1, "carried") < F.col("tokens")),
                  F.array("tokens")).otherwise(F.array().cast("array<long>"))
    bounds = F.concat("ends", tail)
    rows = (blocks.join(carried, ["file", "at"])
            .select("file", "tokens", "carried", "earlier", bounds.alias("bounds"))
            .select("file", "tokens", "earlier", F.posexplode(F.arrays_zip(
                F.concat(F.array("carried"), F.transform("bounds", lambda end: end + 1)).alias("start"),
                F.col("bounds").alias("end"))).alias("number", "doc")))
    return rows.where("doc.end is not null").select(
        "file", (F.col("earlier") + F.col("number")).alias("document"), F.col("doc.start").alias("start"),
        (F.col("doc.end") - F.col("doc.start")).alias("n_tokens"), (F.col("doc.end") < F.col("tokens")).alias("ended"))
