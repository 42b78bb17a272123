"""Global and per-group positions without a single-partition window.

A window ordered over a whole table runs in one task. These operators get the
same positions from distributed steps: a range-partitioned sort plus per-partition
offsets for a global order, and hash-prefix buckets plus per-bucket offsets for
ranks inside large groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Number of hash-prefix buckets used to split a large group before ranking.
RANK_BUCKETS = 1 << 16


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order``, which must be a total order.

    The sorted frame is checkpointed to the shared checkpoint folder so the
    offset pass and the numbering pass see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    with_ids = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    sizes = with_ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = with_ids.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return joined.withColumn(name, (F.col("_off") + local + 1).cast("long")).drop(
        "_pid", "_mid", "_off")


def bucketed_rank(df: DataFrame, partition_by: Sequence[str], bucket: Column,
                  order: Sequence[Column], name: str = "rank0") -> DataFrame:
    """0-based rank of each row within ``partition_by`` by ``order``.

    ``bucket`` must be a non-decreasing function of ``order`` (for example the
    high bits of the hash being sorted on). Rows are counted per (group, bucket);
    a row's rank is the count of its group's earlier buckets plus its rank inside
    its own bucket, so no window ever spans a whole group.
    """
    parts = list(partition_by)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_prev = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1) if parts else Window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w_prev), F.lit(0))).drop("_n")
    w_in = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    ranked = b.withColumn("_r", F.row_number().over(w_in) - 1)
    # The offset table has one row per (group, bucket); adaptive execution
    # broadcasts it when its measured size allows and sort-merges otherwise.
    out = ranked.join(offsets, [*parts, "_bucket"])
    rank = (F.col("_off") + F.col("_r")).cast("long").alias(name)
    return out.select(*df.columns, rank)


def grouped_prefix_sums(df: DataFrame, groups: Sequence[str], order: str,
                        values: Sequence[str], suffix: str = "_before") -> DataFrame:
    """For each row, the sums of ``values`` over earlier rows of its group in ``order``.

    ``order`` must be unique within a group. The frame is range-sorted by
    (groups, order) and checkpointed; per-partition totals give each
    partition's offset, and a window inside a single partition adds the rest,
    so no window spans a whole group.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.repartitionByRange(*[F.col(g) for g in groups], F.col(order)).sortWithinPartitions(
        *groups, order).checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    totals = sorted_df.groupBy("_pid", *groups).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    w_prev = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *groups, *[
        F.coalesce(F.sum(f"_t_{v}").over(w_prev), F.lit(0)).alias(f"_o_{v}") for v in values])
    w_in = Window.partitionBy("_pid", *groups).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = sorted_df.select("*", *[F.coalesce(F.sum(v).over(w_in), F.lit(0)).alias(f"_l_{v}")
                                    for v in values])
    joined = local.join(offsets, ["_pid", *groups])
    return joined.select(*df.columns, *[(F.col(f"_o_{v}") + F.col(f"_l_{v}")).alias(f"{v}{suffix}")
                                        for v in values])
