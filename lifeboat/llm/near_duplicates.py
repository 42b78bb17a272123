"""Groups of documents with nearly the same words, found through MinHash signatures.

A document's set is its distinct runs of ``SHINGLE`` words, A-Z lower-cased; a shorter text is
one run. Two documents are linked when their sets overlap by ``SIMILAR_PERCENT`` of the union.

1. Documents with equal sets form a class; classes are compared, not their copies.
2. A signature has ``COORDINATES`` minimum hashes. Classes are posted under each coordinate
   and value. Values that occur once are skipped; classes left with fewer than ``MATCHES``
   values can't reach the threshold.
3. Two signatures with ``MATCHES`` equal coordinates share a value among the rarest
   ``values - MATCHES + 1`` of either. Only lists under this prefix are merged. Every class of
   a list is put in the group of the list's most connected class, and lists of near copies
   mostly have the same one, so a class enters few groups.
4. A group is split into tiles of bounded size, and each pair of tiles compares full sets
   exactly. A task returns links to the smallest class of each connected part, never all pairs.
5. Connected components of the links give the groups.

Linked documents share 80 % of coordinates on average; the chance that they share fewer than
``MATCHES`` is below one in a million. Classes are numbered by a 64-bit hash of their set. A null
text, or one without words, has an empty set and is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .batches import bound_batches
from .components import connected_components
from .spans import WordSlice, mix, run_hashes, word_slices

SHINGLE = 5
SIMILAR_PERCENT = 80
COORDINATES = 64
MATCHES = 34

TILE_CLASSES = 1_000
TILE_SHINGLES = 1_500_000

# Ids of group members are marked in so many bits, 8 MB at most, to skip other texts before they are moved.
MARKS = 1 << 26
MARKS_A_ROW = 1 << 15

MULTIPLIERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(part: WordSlice, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, end to end, and the offset of each row's set."""
    counts = part.counts()
    short = np.flatnonzero((counts > 0) & (counts < length))
    starts = np.concatenate([part.windows(length), part.firsts[short]])
    sizes = np.concatenate([np.full(len(starts) - len(short), length), counts[short]])
    rows = part.rows()[starts]
    hashes = run_hashes(part.hashes(), starts, sizes)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(rows[new], minlength=len(counts)))])


def set_numbers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row's set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, n_shingles, class, signature) per row; class and signature are null for empty sets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column("text"), lower=True):
                hashes, offsets = shingle_sets(part, shingle)
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                values = np.empty((len(full), COORDINATES), np.uint64)
                for i, multiplier in enumerate(MULTIPLIERS if len(full) else ()):
                    least = np.minimum.reduceat(hashes * multiplier, offsets[:-1][full])
                    values[:, i] = mix(least + np.uint64(i))
                ends = np.cumsum((sizes > 0) * COORDINATES)
                empty = sizes == 0
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(part.first_row, len(sizes)),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "class": pa.array(set_numbers(hashes, offsets), pa.int64(), mask=empty),
                    "signature": pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values.view(np.int64).ravel())),
                })

    bound_batches()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, class long, signature array<long>")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """(hub, class): groups such that any two classes that may be linked share one."""
    postings = classes.select("class", F.explode("signature").alias("value"))
    shared = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    listed = (postings.join(shared, "value").groupBy("class")
              .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"), F.sum("n").alias("weight"))
              .where(F.size("values") >= MATCHES))
    prefix = listed.select("class", "weight", F.explode(
        F.slice("values", F.lit(1), F.size("values") - MATCHES + 1)).alias("v")).select("class", "weight", "v.value")
    hubs = prefix.groupBy("value").agg(F.max(F.struct("weight", "class")).alias("most"), F.count("*").alias("n"))
    return (prefix.join(hubs.where("n > 1").select("value", F.col("most.class").alias("hub")), "value")
            .select("hub", "class").distinct())


def tiles(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """(hub, low, high, class, doc_id): members of each pair of tiles of each group."""
    members = groups.join(classes.select("class", "doc_id", "n_shingles"), "class")
    parts = F.ceil(F.greatest(F.count("*") / TILE_CLASSES, F.sum("n_shingles") / TILE_SHINGLES)).cast("int")
    sizes = members.groupBy("hub").agg(parts.alias("parts"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    return (members.join(sizes, "hub").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "class", "doc_id"))


def marked_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is among ``members``, and a few more whose hash falls on the same bit."""
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    place = mark % MARKS_A_ROW
    marks = (members.groupBy(F.floor(mark / MARKS_A_ROW).alias("_row"))
             .agg(F.bitmap_construct_agg(place).alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.pow(F.lit(2), place % 8).cast("int")
    return texts.join(F.broadcast(marks), (F.floor(mark / MARKS_A_ROW) == F.col("_row"))
                      & (byte.bitwiseAND(bit) != 0), "left_semi")


def _links(similar: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each item that is linked with a smaller one, with the smallest it can reach."""
    order = np.argsort(numbers)
    similar, numbers = similar[np.ix_(order, order)], numbers[order]
    root = np.full(len(numbers), -1)
    for first in range(len(numbers)):
        if root[first] >= 0:
            continue
        reached = np.zeros(len(numbers), dtype=bool)
        edge = np.zeros(len(numbers), dtype=bool)
        edge[first] = True
        while edge.any():
            reached |= edge
            edge = similar[edge].any(axis=0) & ~reached
        root[reached] = first
    linked = np.flatnonzero(root != np.arange(len(numbers)))
    return numbers[linked], numbers[root[linked]]


def _overlaps(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, from blocks of a 0/1 matrix."""
    values, column, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    dense = np.cumsum(seen > 1) - 1
    kept = seen[column] > 1
    column, rows = dense[column[kept]], rows[kept]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    overlaps = np.zeros((count, count), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        block = np.zeros((count, min(4096, int(column[-1]) + 1 - low)), np.float32)
        block[rows[a:b], column[a:b] - low] = 1
        overlaps += block @ block.T
    return overlaps


def exact_links(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(a, b) links between classes of the same tiles whose full sets are similar enough."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        wanted = np.array(rows.column("class"), np.int64)
        hashes, owners, sizes, numbers = [], [], [], []
        for part in word_slices(rows.column("text").chunk(0), lower=True):
            found, offsets = shingle_sets(part, shingle)
            hashes.append(found)
            owners.append(np.repeat(np.arange(len(offsets) - 1) + part.first_row, np.diff(offsets)))
            sizes.append(np.diff(offsets))
            numbers.append(set_numbers(found, offsets))
        hashes, owners, sizes, numbers = map(np.concatenate, (hashes, owners, sizes, numbers))
        # Rows that repeat an id with another text bring in texts of other classes.
        first = np.zeros(len(wanted), dtype=bool)
        first[np.unique(wanted, return_index=True)[1]] = True
        if (numbers != wanted).any():
            right = np.flatnonzero(numbers == wanted)
            first[:] = False
            first[right[np.unique(wanted[right], return_index=True)[1]]] = True
        place = np.cumsum(first) - 1
        kept = first[owners]
        overlaps = _overlaps(hashes[kept], place[owners[kept]], int(first.sum()))
        sizes = sizes[first].astype(np.float64)
        unions = sizes[:, None] + sizes[None, :] - overlaps
        a, b = _links(overlaps * 100.0 >= percent * unions, wanted[first])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.groupBy("hub", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that links lead to, the document's own included.
    Rows that repeat the smallest id of a group are all kept.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(spark, purpose)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    signed = stored(signatures(docs, shingle), "signatures")
    classes = signed.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("signature").alias("signature"))
    groups = stored(candidate_groups(classes), "candidate-groups")
    # Stored, so that Spark knows their size: few members are sent to the texts, not all texts to them.
    members = stored(tiles(groups, classes.drop("signature")), "group-members")
    texts = marked_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), members)
    components = connected_components(stored(exact_links(
        members.join(texts, "doc_id").select("hub", "low", "high", "class", "text"), shingle, percent), "links"))
    smallest = (classes.select("class", "doc_id").join(components, F.col("class") == F.col("node"))
                .groupBy("component").agg(F.min("doc_id").alias("least")))
    linked = components.join(smallest, "component").select(F.col("node").alias("class"), "least")
    own = classes.select("class", F.col("doc_id").alias("own")).join(linked, "class", "left").select(
        "class", F.coalesce("least", "own").alias("component_id"))
    found = signed.drop("signature").join(own, "class", "left").withColumn(
        "component_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on runs of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates; the columns of ``docs`` stay as they are.

    Only ids that are dropped or repeated are looked up, so other documents stay where they are.
    """
    path = scratch_path(docs.sparkSession, "dropped-or-repeated")
    (near_duplicate_groups(docs).groupBy(F.col("doc_id").alias("_id"))
     .agg(F.bool_or("kept").alias("_kept"), F.count("*").alias("_n")).where("not _kept or _n > 1").write.parquet(path))
    found = docs.sparkSession.read.parquet(path)
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
    repeated = docs.join(found.where("_kept"), same, "left_semi").withColumn("_text", F.xxhash64("text"))
    return docs.join(found, same, "left_anti").unionByName(
        repeated.dropDuplicates(["doc_id", "_text"]).select(*docs.columns))
