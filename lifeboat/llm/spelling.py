"""How likely the spelling of a text is: a modified Kneser-Ney model over characters.

The model looks at the last ``ORDER`` characters, folded into 32 classes. Its counts come from
all texts, whatever their language. 32 classes bound it to 2^20 n-grams, so it can be sent to
every task; it only serves words that the word counts of ``word_model`` don't know.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import byte_slices

ORDER = 4
CLASS_BITS = 5
CLASSES = 1 << CLASS_BITS


@functools.lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of each code point below 65,536; the last entry stands for all others."""
    classes = np.full(1 << 16, 31, np.uint8)
    for code in range(1 << 16):
        char = chr(code).lower()[:1]
        if char.isspace():
            classes[code] = 0
        elif "a" <= char <= "z":
            classes[code] = ord(char) - 96
        elif char.isalpha():
            classes[code] = 27 + ord(char) % 2
        elif char.isdigit():
            classes[code] = 29
        elif unicodedata.category(char)[0] == "P" and char not in "#*%&":
            classes[code] = 30
    return classes


def gram_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of the n-gram that ends at each character, and the number of characters before each row.

    A row starts after blanks, so that no n-gram spans two rows.
    """
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    classes = character_classes()[np.minimum(points, 0xFFFF)]
    places = np.arange(len(classes)) + np.repeat(np.arange(1, len(offsets)) * (ORDER - 1), np.diff(starts))
    padded = np.zeros(len(classes) + len(offsets) * (ORDER - 1), np.uint32)
    padded[places] = classes
    codes = padded[places]
    for back in range(1, ORDER):
        codes = codes | padded[places - back] << np.uint32(CLASS_BITS * back)
    return codes, starts


def count_grams(docs: DataFrame) -> DataFrame:
    """(code, n) over all texts of ``docs``, summed per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** ORDER, np.int64)
        for batch in batches:
            for _, data, offsets in byte_slices(batch.column("text")):
                total += np.bincount(gram_codes(data, offsets)[0], minlength=len(total))
        codes = np.flatnonzero(total)
        yield pa.record_batch({"code": pa.array(codes, pa.int32()), "n": pa.array(total[codes], pa.int64())})

    return docs.select("text").mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


def discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    ratio = counts[0] / max(counts[0] + 2 * counts[1], 1)
    return np.array([0.0, *(min(max(i - (i + 1) * ratio * counts[i] / max(counts[i - 1], 1), 0.1), i - 0.1)
                            for i in (1, 2, 3))])


class KneserNey:
    """Modified Kneser-Ney probabilities in sorted arrays, one pair of arrays per order.

    ``grams[k]`` are the codes of all observed runs of k + 1 classes with log2 probabilities;
    ``contexts[k]`` are the codes of their first k classes with log2 back-off weights.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.grams, self.contexts = [], []
        levels = []
        for order in range(ORDER, 0, -1):
            levels.append((order, codes, counts))
            # Lower orders count the distinct classes seen before a run, not its occurrences.
            codes, counts = np.unique(codes & (CLASSES ** (order - 1) - 1), return_counts=True)
        for order, codes, counts in reversed(levels):
            cuts = discounts(np.array([(counts == i).sum() for i in range(1, 5)]))
            cut = cuts[np.minimum(counts, 3)]
            contexts, at = np.unique(codes >> CLASS_BITS, return_inverse=True)
            totals = np.bincount(at, counts)
            weight = np.bincount(at, cut) / totals
            lower = (2.0 ** self.log2_of(codes & (CLASSES ** (order - 1) - 1), order - 1)
                     if order > 1 else np.full(len(codes), 1 / CLASSES))
            chance = (counts - cut) / totals[at] + weight[at] * lower
            self.grams.append((codes.astype(np.uint32), np.log2(chance).astype(np.float32)))
            self.contexts.append((contexts.astype(np.uint32), np.log2(weight).astype(np.float32)))

    def log2_of(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """log2 probability of the last class of each run given the ones before it."""
        if order == 0:
            return np.full(len(codes), -float(CLASS_BITS))
        known, chances = self.grams[order - 1]
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        found = chances[at].astype(np.float64)
        missing = np.flatnonzero(known[at] != codes)
        if len(missing):
            rest = codes[missing]
            contexts, weights = self.contexts[order - 1]
            at = np.minimum(np.searchsorted(contexts, rest >> CLASS_BITS), len(contexts) - 1)
            back = np.where(contexts[at] == rest >> CLASS_BITS, weights[at], 0.0)
            found[missing] = back + self.log2_of(rest & (CLASSES ** (order - 1) - 1), order - 1)
        return found


def fit_spelling(docs: DataFrame) -> KneserNey:
    """The model of all texts of ``docs``; at most 2^20 counts reach the driver."""
    counts = count_grams(docs).toPandas().sort_values("code")
    return KneserNey(counts["code"].to_numpy(np.uint32), counts["n"].to_numpy(np.int64))
