"""Restartable ingest of manifest files as they arrive.

Each arriving Parquet file holds whole uploaded files (rows of file_name,
line_no, line). Every micro-batch is checked with the same rules as the batch
ingest; accepted lines and quarantined lines are written into folders named by
the batch id, so a batch replayed after a failure overwrites its own output and
nothing is lost or doubled. The file source's checkpoint records which files
each batch took, so a restart resumes with the next unprocessed file. The
final table keeps, per passenger, the accepted line with the smallest
(file_name, line_no) over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import manifest

MANIFEST_SCHEMA = "file_name string, line_no bigint, line string"


def start_manifest_ingest(spark: SparkSession, source_dir: str, out_dir: str,
                          checkpoint_dir: str, files_per_batch: int = 1
                          ) -> StreamingQuery:
    """Process every file that has arrived in ``source_dir`` and stop (available-now trigger).

    ``checkpoint_dir`` belongs to one source and one ``out_dir``.
    """
    stream = (spark.readStream.schema(MANIFEST_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = manifest.checked_lines(batch).persist()
        name = f"batch_id={batch_id:012d}"
        manifest.accepted_records(checked).write.mode("overwrite").parquet(
            f"{out_dir}/accepted/{name}")
        manifest.rejected_lines(checked).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/{name}")
        checked.unpersist()

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def ingested_passengers(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per passenger over all batches, from the smallest (file_name, line_no)."""
    accepted = spark.read.parquet(f"{out_dir}/accepted").drop("batch_id")
    row = F.struct(*[c for c in manifest.OUTPUT_COLUMNS if c != "passenger_id"])
    firsts = accepted.groupBy("passenger_id").agg(
        F.min_by(row, F.struct("file_name", "line_no")).alias("r"))
    return firsts.select("passenger_id", "r.*").select(*manifest.OUTPUT_COLUMNS)


def run_manifest_ingest(spark: SparkSession, source_dir: str, out_dir: str,
                        checkpoint_dir: str, files_per_batch: int = 1
                        ) -> DataFrame:
    """Ingest everything that has arrived, then return the typed passenger table."""
    query = start_manifest_ingest(spark, source_dir, out_dir, checkpoint_dir, files_per_batch)
    query.awaitTermination()
    return ingested_passengers(spark, out_dir)
