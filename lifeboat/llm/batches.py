"""Size of the batches in which texts reach Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 8 << 20
SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches() -> None:
    """Limit Arrow batches of the active session to ``BATCH_BYTES``, unless the session sets a limit.

    Spark's usual limit counts rows, so a batch of long texts takes tens of megabytes several
    times over, in the executor's memory outside the heap and in each Python worker.
    """
    spark = SparkSession.active()
    if spark.conf.get(SETTING, None) is None:
        spark.conf.set(SETTING, BATCH_BYTES)
