"""Running passenger and survivor counts per voyage over labelled records as a stream.

Records arrive as Parquet files. Repeated loads are dropped with streaming
deduplication on ``passenger_id`` and no watermark, because a copy may arrive
arbitrarily late and must still not count twice; that state lives in the
RocksDB state store, one small key per passenger, and is checkpointed with the
query's progress. Per-voyage counts are a streaming aggregate (partial
aggregation happens before the shuffle, so a voyage holding a large share of
the rows costs one state row). Every micro-batch writes the voyages it changed
into its own folder, so a rerun batch replaces its own output; readers take each
voyage from the newest batch that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import DEFAULT_CONF

TRAIN_SCHEMA = ("passenger_id bigint, voyage_id bigint, survived int, pclass int, name string, "
                "sex string, age double, sibsp int, parch int, ticket string, fare double, "
                "cabin string, embarked string, recorded_at timestamp")

RESULT_COLUMNS = ["voyage_id", "passengers", "survivors", "survival_rate", "first_recorded",
                  "last_recorded"]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def voyage_counts(records: DataFrame) -> DataFrame:
    """Per-voyage distinct passengers, survivors, survival rate and first/last record time."""
    deduped = records.dropDuplicates(["passenger_id"])
    return (deduped.groupBy("voyage_id")
            .agg(F.count(F.lit(1)).cast("long").alias("passengers"),
                 F.sum(F.col("survived").cast("long")).cast("long").alias("survivors"),
                 F.min("recorded_at").alias("first_recorded"),
                 F.max("recorded_at").alias("last_recorded")))


def start_voyage_counts(spark: SparkSession, source_dir: str, out_dir: str,
                        checkpoint_dir: str, files_per_batch: int = 1
                        ) -> StreamingQuery:
    """Process every file that has arrived in ``source_dir`` and stop (available-now trigger).

    ``checkpoint_dir`` belongs to one source and one ``out_dir``.
    """
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    stream = (spark.readStream.schema(TRAIN_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id:012d}")

    return (voyage_counts(stream).writeStream.outputMode("update")
            .foreachBatch(write_changes).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def latest_voyage_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest counts of every voyage."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    counts = F.struct("passengers", "survivors", "first_recorded", "last_recorded")
    newest = changes.groupBy("voyage_id").agg(F.max_by(counts, "batch_id").alias("c"))
    return (newest.select("voyage_id", "c.*")
            .withColumn("survival_rate", F.col("survivors") / F.col("passengers"))
            .select(*RESULT_COLUMNS))


def run_voyage_counts(spark: SparkSession, source_dir: str, out_dir: str,
                      checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Run the stream over everything that has arrived, then return the latest counts."""
    query = start_voyage_counts(spark, source_dir, out_dir, checkpoint_dir, files_per_batch)
    query.awaitTermination()
    return latest_voyage_counts(spark, out_dir)
