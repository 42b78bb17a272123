"""Quality rules: repetition inside a text, and its perplexity under a language model.

Perplexity is taken per word, under the word counts of the text's language over all documents
and, for words not seen elsewhere, a model of spelling. A document is rejected when its
perplexity lies outside its language's band, whose limits follow the median and the lower
quartile of all documents of that language. Texts of rare words drawn at random, scrambled
letters and stray signs lie above it. The order of words isn't judged.

Words are runs of characters other than blanks, tabs and line breaks. A null text has no
words. Documents without a language share one model. A text without words has no perplexity
and fails the rule on word counts.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .spans import LOWER, WordSlice, run_hashes, word_slices
from .spelling import KneserNey, fit_spelling, gram_codes
from .word_model import WordModel, in_blocks, row_groups

REPEAT_WORDS = 5      # length of a repeated window
MIN_WORDS = 10        # shorter documents fail
REPEAT_PERCENT = 20   # documents with a larger share of repeated words fail

# A band reaches this many times the distance between median and lower quartile of log2 perplexity
# to either side of the median, and at least BAND_BITS, so that a language of near-equal texts keeps
# a band. The upper quartile isn't used, as junk raises it. The band is wider for a short text, whose
# mean varies more: by SHORT_BITS over the root of its words.
BAND_RANGES = 8.0
BAND_BITS = 0.5
SHORT_BITS = 8.0

SYMBOLS = np.zeros(256, dtype=np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1


def _repeated_words(part) -> np.ndarray:
    """Words per row in windows that occur twice or more in that row."""
    starts = part.windows(REPEAT_WORDS)
    rows = part.rows()
    words = part.hashes()
    keys = run_hashes(words, starts, REPEAT_WORDS) ^ (rows[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    again = order[same[:-1] | same[1:]] if len(order) else order
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts[again], 1)
    np.add.at(change, starts[again] + REPEAT_WORDS, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return np.diff(covered[part.firsts])


def _duplicate_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip("\t\n\v\f\r ")]
    return len(lines) - len(set(lines))


def _per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def _spelled(part: WordSlice, spelling: KneserNey) -> np.ndarray:
    """log2 probability of each word's characters, with the blank after it, given those before."""
    codes, starts = gram_codes(part.data, part.offsets)
    chances = np.concatenate([[0.0], np.cumsum(spelling.log2_of(codes))])
    before = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    ends = np.minimum(before[part.ends] + 1, np.repeat(starts[1:], part.counts()))
    return chances[ends] - chances[before[part.starts]]


FEATURES = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, log2_perplexity double")


def text_features(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each document, and its log2 perplexity per word.

    ``docs`` must be read straight from files, whose parts are the blocks of the word counts.
    """
    blocks = in_blocks(docs)
    shared = docs.sparkSession.sparkContext.broadcast(fit_spelling(docs))
    model = WordModel.fit(blocks)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known = None, {}
        for batch in batches:
            texts = batch.column("text")
            keys = [batch.column(name).to_pylist() for name in ("block", "lang", "half")]
            for part in word_slices(texts):
                rows = len(part.firsts) - 1
                here = slice(part.first_row, part.first_row + rows)
                inside = np.zeros(len(part.data) + 1, np.int64)
                inside[part.starts] = 1
                inside[part.ends] -= 1
                chars = np.cumsum(inside[:-1]) * ((part.data & 0xC0) != 0x80)
                words = dataclasses.replace(part, data=LOWER[part.data]).hashes().view(np.int64)
                owner, spelled, chance = part.rows(), _spelled(part, shared.value), np.empty(len(words))
                for (block, language, half), chosen in row_groups(*(key[here] for key in keys)):
                    chosen = chosen[owner]
                    if chosen.any():
                        if block != current:
                            current, known = block, model.block(block)
                        chance[chosen] = known[language].log2_of(words[chosen], half, spelled[chosen])
                sizes = part.counts()
                mean = np.bincount(owner, chance, minlength=rows) / np.maximum(sizes, 1)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(part.first_row, rows).cast(pa.int64()),
                    "lang": pa.array(keys[1][here], pa.string()),
                    "n_words": pa.array(sizes, pa.int64()),
                    "word_chars": pa.array(_per_row(chars, part.offsets), pa.int64()),
                    "n_symbols": pa.array(_per_row(SYMBOLS[part.data], part.offsets), pa.int64()),
                    "n_dup_lines": pa.array([_duplicate_lines(t.as_py()) for t in texts.slice(part.first_row, rows)],
                                            pa.int64()),
                    "n_repeat_words": pa.array(_repeated_words(part), pa.int64()),
                    "log2_perplexity": pa.array(-mean, pa.float64(), mask=sizes == 0),
                })

    return blocks.mapInArrow(measure, FEATURES)


def judge(features: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    The bands are one row per language, so their table is broadcast.
    """
    quartiles = F.percentile_approx("log2_perplexity", [0.25, 0.5], 10_000).alias("q")
    reach = F.greatest((F.col("q")[1] - F.col("q")[0]) * BAND_RANGES, F.lit(BAND_BITS))
    bands = features.groupBy("lang").agg(quartiles).select(
        "lang", (F.col("q")[1] - reach).alias("lower"), (F.col("q")[1] + reach).alias("upper"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * REPEAT_PERCENT)
    slack = F.lit(SHORT_BITS) / F.sqrt(F.greatest("n_words", F.lit(1)))
    fits = F.coalesce(F.col("log2_perplexity").between(F.col("lower") - slack, F.col("upper") + slack), F.lit(False))
    return features.join(F.broadcast(bands), "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & fits).alias("kept"),
        F.pow(F.lit(2.0), F.col("log2_perplexity")).alias("perplexity"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    measured = scratch_path(spark, "quality")
    text_features(docs).write.parquet(measured)
    return judge(spark.read.parquet(measured))
