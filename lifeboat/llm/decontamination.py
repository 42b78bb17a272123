"""Documents that contain passages of a benchmark, as a prefix-filtered join.

A window is ``WINDOW`` consecutive words of a benchmark item, or the whole of a shorter item.
Words are ordered by how rare they are in all documents. A document that contains a window
contains the window's rarest word, so only the item positions that are rarest in some window
are joined with document words. Each match aligns an item with a document; the words around
it are compared there, and every run that covers a window counts as hit.

Words are runs of letters a-z, digits and characters beyond ASCII after lower-casing A-Z. A
null text has no words and no hits. Items without words have no windows; items with equal
texts are reported each. Documents are told apart by row, so equal or null ids stay separate.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path

WINDOW = 13
CONTAMINATED_PERCENT = 5

# Up to this many rarest positions (about 200 bytes each) are broadcast; beyond it the join shuffles.
BROADCAST_ROWS = 200_000


def words_of(text: Column) -> Column:
    """Array of the words of a text; empty for null."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _sized(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def rarest_positions(words: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(word, item_id, at, item): item positions whose word is the rarest of some window.

    ``items`` has item_id and the array ``item``; ``words`` has one row per document word.
    """
    vocabulary = items.select(F.explode("item").alias("word")).distinct()
    counts = words.join(_sized(vocabulary), "word").groupBy("word").agg(F.count("*").alias("n"))
    placed = (items.select("item_id", "item", F.posexplode("item").alias("at", "word"))
              .join(counts, "word", "left").fillna(0, ["n"])
              .groupBy("item_id", "item").agg(F.sort_array(F.collect_list(F.struct("at", "n", "word"))).alias("all")))
    starts = F.sequence(F.lit(0), F.greatest(F.size("item") - window, F.lit(0)))
    rarest = F.transform(starts, lambda start: F.array_min(F.transform(
        F.slice("all", start + 1, window), lambda p: F.struct(p["n"], p["word"], p["at"]))))
    return (placed.select("item_id", "item", F.explode(F.array_distinct(rarest)).alias("rare"))
            .select(F.col("rare.word").alias("word"), "item_id", F.col("rare.at").alias("at"), "item"))


def _matching_run(window: int) -> Column:
    """Document words [start, end) equal to item words around a joined pair; null if no window fits.

    Item position ``at`` stands at document position ``pos``. Windows with that position reach
    at most ``window - 1`` words to either side, and no further than the item and the document.
    """
    before = F.least(F.lit(window - 1), F.col("at"), F.col("pos"))
    after = F.least(F.lit(window), F.size("item") - F.col("at"), F.size("words") - F.col("pos"))
    differs = F.zip_with(F.slice("words", F.col("pos") - before + 1, before + after),
                         F.slice("item", F.col("at") - before + 1, before + after), lambda a, b: a != b)
    places = F.filter(F.transform(differs, lambda d, i: F.when(d, i - before)), lambda i: i.isNotNull())
    left = F.coalesce(F.array_max(F.filter(places, lambda i: i < 0)) + 1, -before)
    right = F.coalesce(F.array_min(F.filter(places, lambda i: i > 0)), after)
    return F.when(right - left >= F.least(F.lit(window), F.size("item")),
                  F.struct((F.col("pos") + left).alias("start"), (F.col("pos") + right).alias("end")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",),
                   window: int = WINDOW) -> DataFrame:
    """The columns ``keep`` of each row of ``docs`` with n_words, n_hit, items and contaminated.

    ``items`` are the sorted ids of the items with a window in the text.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             words_of(F.col("text")).alias("item")).where(F.size("item") > 0).distinct()
    found = scratch_path(docs.sparkSession, "rarest-positions")
    rarest_positions(docs.select(F.explode(words_of(F.col("text"))).alias("word")), items, window).write.parquet(found)
    # The empty word after each document's last one matches this row and carries the count of words.
    last = docs.sparkSession.range(1).select(
        F.lit("").alias("word"), F.lit(None).cast("string").alias("item_id"), F.lit(0).alias("at"),
        F.array().cast("array<string>").alias("item"))
    rare = docs.sparkSession.read.parquet(found).unionByName(last)
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), *keep, words_of(F.col("text")).alias("words"))
    placed = rows.select("_row", *keep, "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("pos", "word"))
    # No filter on the runs: the planner would move it into the join, whose condition would then
    # be interpreted, with the words of a document copied for each of them.
    run = F.when(F.col("word") != "", _matching_run(window))
    runs = (placed.join(_sized(rare), "word")
            .select("_row", *keep, F.when(F.col("word") == "", F.col("pos")).alias("n"), "item_id", run.alias("run"))
            .withColumn("item_id", F.when(F.col("run").isNotNull(), F.col("item_id"))))
    hit_words = F.array_distinct(F.flatten(F.transform(
        F.collect_set("run"), lambda run: F.sequence(run["start"], run["end"] - 1))))
    return (runs.groupBy("_row", *keep)
            .agg(F.max("n").cast("long").alias("n_words"), F.size(hit_words).cast("long").alias("n_hit"),
                 F.sort_array(F.collect_set("item_id")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (F.col("n_hit") * 100 >= F.col("n_words") * CONTAMINATED_PERCENT)).drop("_row"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    hits = benchmark_hits(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated; the columns stay as they are.

    Whether a text is contaminated depends on the text alone, so rows are dropped by a digest of it.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = benchmark_hits(docs.select("text", digest.alias("_text")), benchmark, ["_text"])
    dropped = found.where("contaminated").select("_text").distinct()
    return docs.withColumn("_text", digest).join(dropped, "_text", "left_anti").select(*docs.columns)
