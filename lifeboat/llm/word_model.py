"""How likely the words of a text are in its language, with counts that grow with the corpus.

The probability of a word follows modified Kneser-Ney smoothing: its count in the language,
less a discount, and what the discounts free is shared out by the spelling of the word given
the characters before it. A text must not vouch for its own words, so texts are halved by a
hash, and each is judged by the counts of the other half; equal texts share a half.

Word counts are never gathered in one place. Texts are read in blocks, the parts in which
Spark reads files. Each block counts its own distinct words, the counts are summed over all
blocks, and each block gets back the totals of its words as arrays sorted by hash. They are
files in the session's checkpoint folder, so a task that is run again finds them there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .spans import word_slices
from .spelling import discounts

PENDING_WORDS = 1 << 20
ROWS_SENT = 1 << 18


def in_blocks(docs: DataFrame) -> DataFrame:
    """doc_id, text, lang, half and block of ``docs``, which must be read straight from files.

    A null language reads as an empty one.
    """
    return docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"),
                       F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"),
                       F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("block"))


def row_groups(*columns: Sequence) -> Iterator[tuple[tuple, np.ndarray]]:
    """Each distinct combination of values with a mask of its rows."""
    numbers: dict[tuple, int] = {}
    group = np.array([numbers.setdefault(key, len(numbers)) for key in zip(*columns)], np.int64)
    for key, number in numbers.items():
        yield key, group == number


class _Tally:
    """Counts of hashes in either half, merged whenever many are pending."""

    def __init__(self):
        self.words, self.counts = np.empty(0, np.int64), np.empty((2, 0), np.int64)
        self.pending: list[tuple[np.ndarray, int]] = []
        self.size = 0

    def add(self, words: np.ndarray, half: int) -> None:
        self.pending.append((words, half))
        self.size += len(words)
        if self.size > PENDING_WORDS:
            self.merge()

    def merge(self) -> None:
        every = [self.words, *(words for words, _ in self.pending)]
        words, at = np.unique(np.concatenate(every), return_inverse=True)
        counts = np.zeros((2, len(words)), np.int64)
        counts[:, at[:len(self.words)]] = self.counts
        done = len(self.words)
        for found, half in self.pending:
            counts[half] += np.bincount(at[done:done + len(found)], minlength=len(words))
            done += len(found)
        self.words, self.counts, self.pending, self.size = words, counts, [], 0


def count_words(blocks: DataFrame) -> DataFrame:
    """(block, lang, word, a, b): how often each block has each word in either half of its texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[tuple[int, str], _Tally] = {}
        for batch in batches:
            keys = [batch.column(name).to_pylist() for name in ("block", "lang", "half")]
            for part in word_slices(batch.column("text"), lower=True):
                here = slice(part.first_row, part.first_row + len(part.firsts) - 1)
                words, rows = part.hashes().view(np.int64), part.rows()
                for (block, lang, half), chosen in row_groups(*(key[here] for key in keys)):
                    tallies.setdefault((block, lang), _Tally()).add(words[chosen[rows]], half)
            for key in [key for key in tallies if key[0] not in keys[0][-1:]]:
                yield from send(key, tallies.pop(key))
        for key, tally in tallies.items():
            yield from send(key, tally)

    def send(key: tuple[int, str], tally: _Tally) -> Iterator[pa.RecordBatch]:
        tally.merge()
        for at in range(0, len(tally.words), ROWS_SENT):
            words, (a, b) = tally.words[at:at + ROWS_SENT], tally.counts[:, at:at + ROWS_SENT]
            yield pa.record_batch({"block": pa.array(np.full(len(words), key[0])), "lang": pa.array([key[1]] * len(words)),
                                   "word": pa.array(words), "a": pa.array(a), "b": pa.array(b)})

    return blocks.mapInArrow(count, "block long, lang string, word long, a long, b long")


class WordModel:
    """Word totals by block, and sums by language, in files that tasks read.

    ``words`` has a folder for each block. ``languages`` has, for each half, the number of words
    and how many distinct words occur once, twice, three times, four times and at all.
    """

    def __init__(self, words: str, languages: str):
        self.words, self.languages = words, languages

    @classmethod
    def fit(cls, blocks: DataFrame) -> WordModel:
        spark = blocks.sparkSession
        model = cls(scratch_path(spark, "words"), scratch_path(spark, "languages"))
        same = Window.partitionBy("lang", "word")
        (count_words(blocks)
         .select("block", "lang", "word", F.sum("a").over(same).alias("a"), F.sum("b").over(same).alias("b"),
                 (F.min("block").over(same) == F.col("block")).alias("first"))
         .repartition("block").sortWithinPartitions("block", "lang", "word")
         .write.partitionBy("block").parquet(model.words))
        schema = "lang string, word long, a long, b long, first boolean, block long"
        sums = [F.array(F.sum(half), *(F.count_if(F.col(half) == i) for i in range(1, 5)),
                        F.count_if(F.col(half) > 0)).alias(half) for half in ("a", "b")]
        # One row of each word is marked as its first, so every word counts once.
        spark.read.schema(schema).parquet(model.words).where("first").groupBy("lang").agg(*sums).write.parquet(
            model.languages)
        return model

    def block(self, block: int) -> dict[str, BlockWords]:
        """The words of one block by language."""
        import pyarrow.parquet as pq
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(self.words)
        table = pq.read_table(f"{path}/block={block}", columns=["lang", "word", "a", "b"], filesystem=store, partitioning=None)
        known = table.column("lang").unique().to_pylist()
        store, path = fs.FileSystem.from_uri(self.languages)
        sums = pq.read_table(path, filesystem=store, filters=[("lang", "in", known)]).to_pylist()
        return {row["lang"]: BlockWords(table.filter(pc.equal(table.column("lang"), row["lang"])), row)
                for row in sums}


class BlockWords:
    """Hashes of the words that one block has in one language, sorted, with their totals."""

    def __init__(self, table: pa.Table, sums: dict):
        self.hashes = table.column("word").to_numpy()
        self.counts = [table.column(half).to_numpy() for half in ("a", "b")]
        self.sums = [np.array(sums[half]) for half in ("a", "b")]

    def log2_of(self, words: np.ndarray, half: int, spelled: np.ndarray) -> np.ndarray:
        """log2 probability of words by the counts of the half other than ``half``.

        ``spelled`` are the log2 probabilities of their spellings.
        """
        total, *few, distinct = self.sums[1 - half]
        if total == 0:
            return spelled
        cuts = discounts(np.array(few))
        counts = self.counts[1 - half][np.searchsorted(self.hashes, words)]
        freed = (few[0] * cuts[1] + few[1] * cuts[2] + (distinct - few[0] - few[1]) * cuts[3]) / total
        with np.errstate(divide="ignore"):
            known = np.log2((counts - cuts[np.minimum(counts, 3)]) / total)
        return np.logaddexp2(known, np.log2(freed) + spelled)
