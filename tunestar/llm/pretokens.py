"""Splitting texts into the pieces that byte-pair merges never cross."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex

#: Contractions, letters, digits and other signs with one leading space, and blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_find = regex.compile(PATTERN).findall


class PieceIndex:
    """A number for each distinct piece, worked out once and kept between batches.

    ``learn`` turns new pieces into one number each. After ``limit`` pieces the index
    starts afresh, so its memory stays bounded.
    """

    def __init__(self, learn: Callable[[list[str]], np.ndarray], limit: int = 300_000):
        self.learn, self.limit = learn, limit
        self.slots: dict[str, int] = {}
        self.values = np.zeros(0, np.int64)

    def look_up(self, texts: list[str], split: Callable[[str], list[str]] = _find) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pieces in order, and how many pieces each text has."""
        if len(self.slots) > self.limit:
            self.slots, self.values = {}, self.values[:0]
        pieces: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            found = split(text)
            counts[i] = len(found)
            pieces += found
        coded = pa.array(pieces, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.slots]
        if new:
            learnt = self.learn(new)
            self.slots.update(zip(new, range(len(self.values), len(self.values) + len(new))))
            self.values = np.concatenate([self.values, learnt])
        slots = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))
        return self.values[slots[coded.indices.to_numpy(False)]] if len(pieces) else slots, counts


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
