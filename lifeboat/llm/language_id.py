"""Language of texts by compression with one raw-content dictionary per language.

The lower-case letters of a text are cut into pieces of a few kilobytes, each piece is
compressed with the dictionary of every language, and the smallest total wins. The score is the share of
bytes that it saves against the runner-up; below ``MIN_MARGIN`` the decision is marked
unreliable.

The dictionaries hold a bounded sample of the labelled rows: up to ``SAMPLES`` excerpts of
``SAMPLE_CHARS`` characters per language, chosen by a hash. A null text, or one without a
letter, gets the language ``und``, the score 0 and isn't reliable. Equal totals go to the
language whose name sorts first.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import bound_batches

UNDETERMINED = "und"
SAMPLES = 200
SAMPLE_CHARS = 400
PIECE_BYTES = 8_192
MIN_MARGIN = 0.002

# Vowel signs and accents belong to the letter before them; signs such as ² or ① are no letters.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")


def language_samples(labelled: DataFrame, samples: int = SAMPLES, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Dictionary content per language from rows of (text, lang); rows with a null are skipped.

    Texts are dealt by hash to ``samples`` slots per language, and the smallest hash of a slot
    gives its excerpt, taken from the text's middle. Copies of a text share a slot.
    """
    key = F.xxhash64("text")
    excerpt = F.substring("text", (F.greatest(F.length("text") - chars, F.lit(0)) / 2).cast("int") + 1, F.lit(chars))
    rows = (labelled.where("text is not null and lang is not null and text != ''")
            .select("lang", excerpt.alias("excerpt"), key.alias("key"))
            .groupBy("lang", F.pmod("key", F.lit(samples)).alias("slot"))
            .agg(F.min_by("excerpt", "key").alias("excerpt")).orderBy("lang", "slot").collect())
    contents: dict[str, bytes] = {}
    for row in rows:
        contents[row.lang] = contents.get(row.lang, b"") + _letters(row.excerpt) + b" "
    return contents


def _letters(text: str) -> bytes:
    return " ".join(LETTERS.findall(text.lower())).encode()


@functools.lru_cache(maxsize=2)
def _compressors(contents: tuple[tuple[str, bytes], ...]) -> list:
    import zstandard

    made = []
    for language, content in contents:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        # Small search tables: they are copied for every piece. Matches of four bytes catch syllables.
        parameters = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=PIECE_BYTES, dict_size=len(content), strategy=zstandard.STRATEGY_LAZY, min_match=4,
            hash_log=14, chain_log=14, search_log=3, write_content_size=False, write_checksum=False,
            write_dict_id=False)
        dictionary.precompute_compress(compression_params=parameters)
        made.append((language, zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)))
    return made


def _decide(text: str | None, compressors: list) -> tuple[str, float]:
    data = _letters(text or "")
    if not data or not compressors:
        return UNDETERMINED, 0.0
    pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), language) for language, c in compressors)
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], (sizes[1][0] - sizes[0][0]) / sizes[1][0]


def language(text: Column, contents: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``reliable`` of a text column."""
    frozen = tuple(sorted(contents.items()))
    bound_batches()

    @F.arrow_udf("lang_pred string, score double, reliable boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _compressors(frozen)
        for texts in batches:
            found = [_decide(text.as_py(), compressors) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[0] != UNDETERMINED and f[1] >= min_margin for f in found], pa.bool_())],
                ["lang_pred", "score", "reliable"])

    return predict(text)


def held_out() -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    contents = language_samples(docs.where(~held_out()).select("text", "lang"))
    found = docs.select("doc_id", held_out().alias("held_out"), language(F.col("text"), contents).alias("_found"))
    return found.select("doc_id", "held_out", "_found.lang_pred", "_found.score", "_found.reliable")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language can be told; the columns stay as they are."""
    contents = language_samples(docs.where(~held_out()).select("text", "lang"))
    return docs.withColumn("_found", language(F.col("text"), contents)).where("_found.reliable").select(*docs.columns)
