"""Byte-pair encoding and decoding with a public byte-level vocabulary.

A short word keeps a contiguous array of its parts and one of the ranks of adjacent parts.
The smallest rank is found by a scan, its boundary is deleted, and the ranks beside it are
looked up again, until no adjacent parts can merge. Words of about equal length stand in one
matrix, so that scan, deletion and refresh run over all of them at once.

Texts are encoded as the ``tokenizers`` library does for the same file without adding
special tokens: a special token's string inside a text becomes that token. A null or empty
text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import bound_batches
from .pieces import PieceTable
from .spans import ragged_take

# Unicode white space, which the split pattern of the vocabulary means by \s.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Runs of non-space with the blank before them; the split pattern never joins two of them.
UNITS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# The split pattern of the byte-level vocabulary.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

SHORT_WORD = 48  # bytes; longer words merge all places of the smallest rank in one pass
NO_RANK = np.int32(2**31 - 1)
DECODED_IDS = 250_000


def printable_bytes() -> dict[str, int]:
    """Characters that stand for the 256 bytes in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """A byte-level vocabulary: merges by rank, and the bytes of each id."""

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        vocabulary, merges = loaded["model"]["vocab"], loaded["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        to_byte = printable_bytes()
        self.size = max([*vocabulary.values(), *(t["id"] for t in loaded["added_tokens"])]) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in to_byte.items():
            self.byte_ids[byte] = vocabulary[char]
        spelled = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items()
                   if all(c in to_byte for c in token)}
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        self.token_bytes = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(self.size)), np.uint8)
        self.token_offsets = np.cumsum([0, *(len(spelled.get(i, b"")) for i in range(self.size))])
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.table = PieceTable(self.units, self.encode_units)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of adjacent ids; a negative id is no part."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == key), self.ranks[at], NO_RANK)

    def merge_short(self, parts: np.ndarray) -> np.ndarray:
        """Merge all words of a matrix of ids, one word a row, padded with -1."""
        done = parts.copy()
        rows = np.arange(len(parts))
        ranks = self.rank_of(parts[:, :-1], parts[:, 1:])
        columns = np.arange(parts.shape[1])
        while len(rows):
            at = ranks.argmin(axis=1)
            line = np.arange(len(rows))
            least = ranks[line, at]
            ended = least == NO_RANK
            if ended.any():
                done[rows[ended]] = parts[ended]
                rows, parts, ranks, at, least = (x[~ended] for x in (rows, parts, ranks, at, least))
                line = np.arange(len(rows))
                if not len(rows):
                    break
            parts[line, at] = self.merged[least]
            # Delete the boundary: what follows it moves one place to the left.
            moved = np.minimum(columns + (columns > at[:, None]), parts.shape[1] - 1)
            parts = np.take_along_axis(parts, moved, axis=1)
            parts[:, -1] = -1
            ranks = np.take_along_axis(ranks, np.minimum(moved[:, :-1], ranks.shape[1] - 1), axis=1)
            ranks[:, -1] = NO_RANK
            before = np.maximum(at - 1, 0)
            ranks[line, before] = self.rank_of(parts[line, before], parts[line, before + 1])
            inside = np.minimum(at, ranks.shape[1] - 1)
            ranks[line, inside] = self.rank_of(parts[line, inside], parts[line, inside + 1])
        return done

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one long word, all non-overlapping places of the smallest rank at a time."""
        while len(parts) > 1:
            ranks = self.rank_of(parts[:-1], parts[1:])
            least = ranks.min()
            if least == NO_RANK:
                break
            places = np.flatnonzero(ranks == least)
            # In a run of touching places only every other one merges, from the left.
            runs = np.cumsum(np.diff(places, prepend=-2) != 1)
            first = np.searchsorted(runs, runs)
            places = places[(np.arange(len(places)) - first) % 2 == 0]
            parts = parts.copy()
            parts[places] = self.merged[least]
            parts = np.delete(parts, places + 1)
        return parts

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words end to end, and the number of ids of each word."""
        sizes = np.array([len(w) for w in words], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        found: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        for low, high in ((1, 1), (2, 4), (5, 8), (9, 12), (13, 20), (21, SHORT_WORD)):
            for chunk in np.array_split(chosen := np.flatnonzero((sizes >= low) & (sizes <= high)),
                                        len(chosen) // 50_000 + 1):
                columns = offsets[chunk][:, None] + np.arange(high + 1)
                inside = np.arange(high + 1) < sizes[chunk][:, None]
                parts = np.where(inside, ids[np.minimum(columns, len(ids) - 1)], -1)
                parts = self.merge_short(parts) if high > 1 else parts
                kept = parts >= 0
                found.append(parts[kept])
                owners.append(np.repeat(chunk, kept.sum(axis=1)))
        for word in np.flatnonzero(sizes > SHORT_WORD):
            found.append(self.merge_long(ids[offsets[word]:offsets[word + 1]]))
            owners.append(np.full(len(found[-1]), word))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(found)[order], np.bincount(owner, minlength=len(words))

    def units(self, text: str) -> list:
        """Pieces of a text; a special token is a piece that holds its id."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return UNITS.findall(text)
        pieces: list = []
        for part in self.special_pattern.split(text):
            pieces += [self.special[part]] if part in self.special else UNITS.findall(part)
        return pieces

    def encode_units(self, units: list) -> tuple[np.ndarray, np.ndarray]:
        words: list[bytes] = []
        counts = []
        for unit in units:
            split = [] if isinstance(unit, int) else WORDS.findall(unit)
            words += [w.encode() for w in split]
            counts.append(len(split))
        ids, sizes = self.encode_words(words) if words else (np.empty(0, np.int64), np.empty(0, np.int64))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        word_ends = np.cumsum([0, *counts])
        per_unit = np.diff(ends[word_ends])
        special = [i for i, unit in enumerate(units) if isinstance(unit, int)]
        if special:
            ids = np.insert(ids, ends[word_ends[special]], [units[i] for i in special])
            per_unit[special] = 1
        return ids, per_unit

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids; bytes that aren't UTF-8 become replacement characters.

        Works on ``DECODED_IDS`` ids at a time, or on one longer list.
        """
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.cumsum(np.array(ids.value_lengths().fill_null(0), np.int64))])
        texts: list[str] = []
        while len(texts) < len(ids):
            row = len(texts)
            end = max(row + 1, int(np.searchsorted(starts, starts[row] + DECODED_IDS, side="right")) - 1)
            data, ends = ragged_take(self.token_bytes, self.token_offsets, flat[starts[row]:starts[end]].astype(np.int64))
            bounds = np.concatenate([[0], ends])[starts[row:end + 1] - starts[row]]
            raw = data.tobytes()
            texts += [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(texts, pa.string())


@functools.lru_cache(maxsize=2)
def byte_pairs(definition: str) -> BytePairs:
    """The vocabulary of a definition, built once per Python worker."""
    return BytePairs(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, definition: str) -> Column:
    """Token ids, an array of ints, of a text column under a vocabulary definition."""

    bound_batches()

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield byte_pairs(definition).table.column(texts)

    return token_ids(text)


def decode(ids: Column, definition: str) -> Column:
    """Text of a column of token ids."""

    bound_batches()

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield byte_pairs(definition).decode(lists)

    return text(ids)


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``; columns of these names are replaced."""
    return (docs.withColumn("token_ids", encode(F.col(text), definition))
            .withColumn("decoded", decode(F.col("token_ids"), definition)))


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the decoded text."""
    coded = encode_and_decode(docs.select("doc_id", "text"), definition)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            read_definition(os.path.join(folder, "byte_bpe_50k.json")))
