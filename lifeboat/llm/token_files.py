"""Token ids of a corpus in Parquet files, one list per document in document order.

The ids are an ordinary list column. Their dictionary of at most one vocabulary bit-packs
them to about two bytes each, row groups have a chosen size, and Spark's writer adds page
indexes, so a reader can fetch the counts alone, or the tokens of a few documents.

Columns: ``doc_id``; ``part``, the number of the range of documents written together, in
document order; ``first``, ids before the document in its part; ``n_tokens``; ``tokens``.
A null or empty text has only the end token. Documents with equal or null ids are kept,
nulls first and equal ids in the order of a hash of the text.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .batches import bound_batches
from .byte_pairs import read_definition
from .pieces import PieceTable

END_ID = 1
ROW_GROUP_BYTES = 32 << 20

# These vocabularies always cut at ASCII white space, and between a letter or digit and a comma or
# full stop. Only letters up to U+00FF count here: some others turn into a letter and a mark when
# normalised. In UTF-8 those above ASCII have two bytes.
STOPS = re.compile(rb"[.,](?:(?<=[a-z0-9].)|(?<=\xc3[\xa0-\xb6\xb8-\xbf].))")

# Chunks that are a single word to the vocabulary, whose last token alone ends in </w>.
WORD = re.compile(r"[a-zà-öø-ÿ]+")


def chunks_of(text: str) -> list[bytes]:
    """UTF-8 pieces of a text that are encoded apart; capitals A-Z, which the vocabulary folds, are folded first."""
    data = text.encode("utf-8", "replace")
    if b"<|" not in data:  # a special token's string is told apart by its case
        data = data.lower()
    return STOPS.sub(rb" \g<0>", data).split()


@functools.lru_cache(maxsize=2)
def word_table(definition: str, special: bool = True) -> PieceTable:
    """Encoder of a vocabulary whose split drops white space, built once per Python worker.

    With ``special`` a special token's string in a text becomes that token, else plain text.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not special

    ends_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Single words are encoded as lines of many words and told apart by their last tokens."""
        chunks = [piece.decode() for piece in pieces]
        single = np.array([WORD.fullmatch(c) is not None for c in chunks], dtype=bool)
        words = [c for c, one in zip(chunks, single) if one]
        lines = [" ".join(words[at:at + 1_000]) for at in range(0, len(words), 1_000)]
        others = [c for c, one in zip(chunks, single) if not one]
        found, sizes = [np.empty(0, np.int32)], np.zeros(len(chunks), np.int64)
        for at in range(0, len(lines), 20):
            found += [np.array(e.ids, np.int32)
                      for e in tokenizer.encode_batch_fast(lines[at:at + 20], add_special_tokens=False)]
        of_words = np.concatenate(found)
        sizes[single] = np.diff(np.flatnonzero(ends_word[of_words]), prepend=-1)
        lists = []
        for at in range(0, len(others), 20_000):
            lists += [e.ids for e in tokenizer.encode_batch_fast(others[at:at + 20_000], add_special_tokens=False)]
        sizes[~single] = [len(ids) for ids in lists]
        ids = np.empty(int(sizes.sum()), np.int32)
        of_single = np.repeat(single, sizes)
        ids[of_single] = of_words
        ids[~of_single] = [i for ids_ in lists for i in ids_]
        return ids, sizes

    return PieceTable(chunks_of, encode)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID,
                      row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Encode ``docs`` (doc_id, text), end each document with ``end_id``, and write ``path``."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, before = word_table(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for ids in table.lists(batch.column("text").to_pylist()):
                ends = np.asarray(ids.offsets)[1:] + np.arange(1, len(ids) + 1)
                tokens = np.insert(np.asarray(ids.values), np.asarray(ids.offsets)[1:], end_id)
                starts = np.concatenate([[0], ends])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(row, len(ids)),
                    "part": pa.array(np.full(len(ids), part, np.int32)),
                    "first": pa.array(before + starts[:-1], pa.int64()),
                    "n_tokens": pa.array(np.diff(starts), pa.int64()),
                    "tokens": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(tokens, pa.int32())),
                })
                row, before = row + len(ids), before + int(starts[-1])

    bound_batches()
    order = ["doc_id", "_tie"]
    ranged = (docs.select(F.col("doc_id").cast("long"), "text").withColumn("_tie", F.xxhash64("text"))
              .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))
    (ranged.mapInArrow(encoded, "doc_id long, part int, first long, n_tokens long, tokens array<int>")
     .write.option("compression", "zstd").option("parquet.block.size", row_group_bytes)
     .option("parquet.enable.dictionary", "true").parquet(path))


def token_starts(files: DataFrame) -> DataFrame:
    """``files`` with ``start``: the ids of all documents before each one.

    Reads only the counts for the offsets of parts. There is one part for each task that
    wrote, so their table is small beside the files and is broadcast.
    """
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("_all"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_before"))
    return (files.join(F.broadcast(offsets), "part")
            .withColumn("start", F.col("_before") + F.col("first")).drop("_before"))


def list_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of a list of ids as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def crc(lists: pa.Array) -> pa.Array:
        data = np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False), "<i4").view(np.uint8)
        ends = np.cumsum(np.array(lists.value_lengths().fill_null(0), np.int64)) * 4
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip([0, *ends[:-1]], ends)], pa.int64())

    return crc(ids)


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents, and report each document as read back from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = out_dir or scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path,
                      read_definition(os.path.join(folder, "word_bpe_49k.json")))
    return token_starts(spark.read.parquet(path)).select(
        "doc_id", "start", "n_tokens", list_crc32(F.col("tokens")).alias("ids_crc32"))
