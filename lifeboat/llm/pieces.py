"""Token ids of texts from a growing table of encoded pieces.

Tokenizers cut a text into pieces that never influence each other. Natural text repeats its
pieces, so each distinct piece is encoded once per Python worker and texts are assembled
from the table. The table is emptied when it holds ``PIECES_KEPT`` pieces, which bounds its
memory; results don't depend on that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from .spans import ragged_take

PIECES_KEPT = 800_000
BATCH_CHARS = 4 << 20


class _Numbers(dict):
    """Numbers pieces in order of appearance."""

    def __missing__(self, piece):
        self[piece] = number = len(self)
        return number


class PieceTable:
    """Encodes texts by ``split`` into pieces and ``encode`` from pieces to lists of ids."""

    def __init__(self, split: Callable[[str], Sequence], encode: Callable[[list], tuple[np.ndarray, np.ndarray]]):
        self.split, self.encode = split, encode
        self._empty()

    def _empty(self) -> None:
        self.numbers, self.ids, self.sizes = _Numbers(), [], []
        self.flat, self.offsets = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self) -> None:
        known = len(self.offsets) - 1
        if len(self.numbers) > known:
            fresh = list(self.numbers)[known:] if known == 0 else self._tail(len(self.numbers) - known)
            ids, sizes = self.encode(fresh)
            self.flat = np.concatenate([self.flat, ids.astype(np.int32)])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])

    def _tail(self, count: int) -> list:
        newest = reversed(self.numbers)
        return [next(newest) for _ in range(count)][::-1]

    def lists(self, texts: Sequence[str | None]) -> Iterator[pa.Array]:
        """Arrow lists of ids, for a few megabytes of text at a time; a null text gives no ids."""
        at = 0
        while at < len(texts):
            if len(self.numbers) > PIECES_KEPT:
                self._empty()
            rows, chars = [], 0
            while at < len(texts) and (not rows or chars < BATCH_CHARS):
                pieces = self.split(texts[at]) if texts[at] else ()
                rows.append(np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces)))
                chars += len(texts[at] or "")
                at += 1
            self._learn()
            ids, ends = ragged_take(self.flat, self.offsets, np.concatenate(rows))
            bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum([len(r) for r in rows])])]
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))

    def column(self, texts: pa.Array) -> pa.Array:
        parts = list(self.lists(texts.to_pylist()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
