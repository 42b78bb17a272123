"""Removal of long passages that occur more than once in a corpus.

A window is ``WINDOW`` consecutive words of one document. Every word inside a window whose
words also stand anywhere else, in the same document or another, is removed.

Hashing every window of a corpus would be wasteful, as most occur once. Shorter runs of words,
the anchors, are hashed at the positions of a difference cover only: residues modulo a period
of which any two positions share an aligned pair within one period. Two equal windows
therefore always hold an equal anchor at the same place. Windows without a repeated anchor are
settled; the others extend their anchors to the full length and are compared by 128-bit hashes.

Which hashes occur twice is asked in two shuffles. Documents are dealt into chunks of a few
megabytes; a chunk sends each distinct hash at most twice, packed by bucket, and gets one bit
back for each. A passage that stands in a third of all documents thus costs a few bytes per
chunk, and no group of copies meets in one task.

Words are runs of characters other than blanks, tabs and line breaks. A null text has no
words. Rows with equal ids are separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import WordSlice, mix, ragged_take, run_hashes, word_slices

WINDOW = 35
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 4 << 20  # text per bucket of hashes

# Perfect difference sets: every residue is the difference of exactly one pair.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

REQUEST = "bucket int, chunk int, keys binary"
ANSWER = "chunk int, bucket int, width int, repeated binary"


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least two fifths of a window."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= 0.4 * window)
    return period, COVERS[period]


class Request:
    """The keys that a chunk asks about: each distinct one, or two copies if it came more often.

    ``keys`` is a matrix with one key of one or two 64-bit words per row. The order depends on
    the set of keys alone, so a chunk can be asked again and match old answers.
    """

    def __init__(self, keys: np.ndarray, buckets: int):
        bucket = (keys[:, 0] % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((*keys.T, bucket))
        ordered = keys[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
        sent = new.copy()
        sent[1:] |= new[:-1]
        self.keys, self.bucket = ordered[sent], bucket[order][sent]
        places = (np.cumsum(sent) - 1)[new]
        self.place = np.empty(len(keys), np.int64)
        self.place[order] = places[np.cumsum(new) - 1]

    def table(self, chunk: int) -> pa.Table:
        found, starts = np.unique(self.bucket, return_index=True)
        ends = [*starts[1:], len(self.keys)]
        return pa.table({
            "bucket": pa.array(found, pa.int32()), "chunk": pa.array([chunk] * len(found), pa.int32()),
            "keys": pa.array([self.keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    def repeated(self, answers: list[dict]) -> np.ndarray:
        """Whether each original key came twice or more in the whole corpus."""
        bits = np.zeros(len(self.keys) + 1, dtype=bool)
        for row in answers:
            a, b = np.searchsorted(self.bucket, [row["bucket"], row["bucket"] + 1])
            bits[a:b] = np.unpackbits(np.frombuffer(row["repeated"], np.uint8), count=b - a)
        return bits[self.place]


def answer_requests(requests: DataFrame, width: int) -> DataFrame:
    """Per chunk and bucket one bit for each key: whether any request holds the key again."""

    def answer(asked: pa.Table) -> pa.Table:
        rows = [np.frombuffer(k.as_py(), np.uint64).reshape(-1, width) for k in asked.column("keys")]
        keys = np.concatenate(rows)
        order = np.lexsort(keys.T)
        ordered = keys[order]
        same = np.zeros(len(keys) + 1, dtype=bool)
        same[1:-1] = (ordered[1:] == ordered[:-1]).all(axis=1)
        repeated = np.empty(len(keys), dtype=bool)
        repeated[order] = same[:-1] | same[1:]
        parts = np.split(repeated, np.cumsum([len(r) for r in rows])[:-1])
        return pa.table({"chunk": asked.column("chunk"), "bucket": asked.column("bucket"),
                         "width": pa.array([width] * len(rows), pa.int32()),
                         "repeated": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})

    return requests.groupBy("bucket").applyInArrow(answer, ANSWER)


class Chunk:
    """The documents of one chunk, and the hashes of their anchors and windows."""

    def __init__(self, docs: pa.Table, window: int, buckets: int):
        self.window, self.buckets = window, buckets
        self.period, self.cover = cover_for(window)
        self.length = window - self.period + 1
        self.docs = docs.combine_chunks()
        texts = self.docs.column("text")
        texts = texts.chunk(0) if texts.num_chunks else pa.array([], pa.string())
        self.parts: list[WordSlice] = list(word_slices(texts))
        self.words = [part.hashes() for part in self.parts]

    def anchor_starts(self, part: WordSlice) -> np.ndarray:
        starts = part.windows(self.length)
        within = starts - part.firsts[part.rows()[starts]]
        return starts[np.isin(within % self.period, self.cover)]

    def anchors(self) -> Request:
        keys = [run_hashes(words, self.anchor_starts(part), self.length)
                for part, words in zip(self.parts, self.words)]
        return Request(np.concatenate([np.empty(0, np.uint64), *keys])[:, None], self.buckets)

    def candidates(self, answers: list[dict]) -> list[np.ndarray]:
        """Starts of the windows of each part that hold a repeated anchor."""
        repeated = self.anchors().repeated([a for a in answers if a["width"] == 1])
        found, at = [], 0
        for part in self.parts:
            anchors = self.anchor_starts(part)
            marks = np.zeros(len(part.starts) + self.period + 1, np.int64)
            marks[anchors[repeated[at:at + len(anchors)]] + 1] = 1
            at += len(anchors)
            seen = np.cumsum(marks)
            starts = part.windows(self.window)
            found.append(starts[seen[starts + self.period] > seen[starts]])
        return found

    def windows(self, candidates: list[np.ndarray]) -> Request:
        keys = [np.column_stack([run_hashes(words, starts, self.window),
                                 run_hashes(mix(~words), starts, self.window)])
                for words, starts in zip(self.words, candidates)]
        return Request(np.concatenate([np.empty((0, 2), np.uint64), *keys]), self.buckets)

    def removed(self, answers: list[dict]) -> Iterator[tuple[WordSlice, np.ndarray]]:
        """Each part with a flag per word that lies in a repeated window."""
        candidates = self.candidates(answers)
        repeated = self.windows(candidates).repeated([a for a in answers if a["width"] == 2])
        at = 0
        for part, starts in zip(self.parts, candidates):
            hit = starts[repeated[at:at + len(starts)]]
            at += len(starts)
            change = np.zeros(len(part.starts) + 1, np.int64)
            change[hit] += 1
            change[hit + self.window] -= 1
            yield part, np.cumsum(change[:-1]) > 0


def kept_texts(part: WordSlice, removed: np.ndarray) -> list[str]:
    """The words of each row that aren't removed, joined by single spaces."""
    kept = np.flatnonzero(~removed)
    data = np.append(part.data, np.uint8(32))
    # A word is taken with the byte after it, which is then made a space.
    bounds = np.column_stack([part.starts[kept], part.ends[kept] + 1]).ravel()
    text, ends = ragged_take(data, np.append(bounds, 0), np.arange(len(kept)) * 2)
    text[ends - 1] = 32
    ends = np.concatenate([[0], ends])[np.searchsorted(kept, part.firsts)]
    whole = text.tobytes()
    return [whole[a:max(a, b - 1)].decode() for a, b in zip(ends[:-1], ends[1:])]


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and kept_text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = size // CHUNK_BYTES + 1, size // BUCKET_BYTES + 1
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")
    dealt = docs.select(chunk.alias("chunk"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def ask_anchors(rows: pa.Table) -> pa.Table:
        return Chunk(rows, window, buckets).anchors().table(rows.column("chunk")[0].as_py())

    def ask_windows(rows: pa.Table, answers: pa.Table) -> pa.Table:
        part = Chunk(rows, window, buckets)
        number = rows.column("chunk")[0].as_py() if len(rows) else 0
        return part.windows(part.candidates(answers.to_pylist())).table(number)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = Chunk(rows, window, buckets)
        n_words, n_removed, texts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
        for part, removed in found.removed(answers.to_pylist()):
            n_words.append(part.counts())
            n_removed.append(np.diff(np.concatenate([[0], np.cumsum(removed)])[part.firsts]))
            texts += kept_texts(part, removed)
        return pa.table({"doc_id": found.docs.column("doc_id"), "n_words": pa.array(np.concatenate(n_words)),
                         "n_removed": pa.array(np.concatenate(n_removed)), "kept_text": pa.array(texts, pa.string())})

    anchors = answer_requests(dealt.groupBy("chunk").applyInArrow(ask_anchors, REQUEST), 1)
    windows = answer_requests(dealt.groupBy("chunk").cogroup(anchors.groupBy("chunk"))
                              .applyInArrow(ask_windows, REQUEST), 2)
    return dealt.groupBy("chunk").cogroup(anchors.unionByName(windows).groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that occur more than once."""
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
