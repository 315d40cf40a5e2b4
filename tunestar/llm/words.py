"""Words and word shingles of whole Arrow text columns, in numpy.

A word is a maximal run of bytes other than the space and the five control
blanks 0x09-0x0D. Words never span two texts. All functions look at whole
texts; ``text_slices`` only decides how many texts are held at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _factors(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_PLACE = _factors(1 << 12)


@dataclass
class Words:
    """Words of some texts, in order: byte spans and the index of their text."""

    data: np.ndarray  # uint8, the texts one after another
    bounds: np.ndarray  # byte offsets of the texts, one more than texts
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # index of each word's text

    def first_words(self) -> np.ndarray:
        """Index of the first word of each text, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(len(self.bounds)))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        letters = self.data[~_BLANK[self.data]]
        place = np.arange(len(letters), dtype=np.int32)
        place -= np.repeat(first.astype(np.int32), lengths)
        factors = _PLACE if lengths.max() <= len(_PLACE) else _factors(int(lengths.max()))
        terms = factors.take(place)
        terms *= letters
        return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``max_bytes`` together; a longer text stands alone."""
    sizes = np.diff(text_bounds(texts))
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > max_bytes:
            yield start, i
            start, held = i, 0
        held += int(size)
    if len(sizes) > start:
        yield start, len(sizes)


def text_bounds(texts: pa.Array) -> np.ndarray:
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], wide) if len(texts) else np.zeros(1, wide)
    return offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts one after another, and their bounds; a null is empty."""
    texts = texts.fill_null("")
    bounds = text_bounds(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]: bounds[-1]]
    return data, bounds - bounds[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of ``texts``; ``lower`` turns A-Z into a-z first."""
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    solid = ~_BLANK[data]
    begins, closes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] |= solid[inner]
    closes[inner - 1] |= solid[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(data, bounds, starts, np.flatnonzero(closes) + 1,
                 np.searchsorted(bounds, starts, side="right") - 1)


def shingle_hashes(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words and the index of each one's text.

    A text of fewer than ``k`` words has its whole sequence as one shingle;
    a text without words has none.
    """
    h, text = words.hashes(), words.text
    n = len(h)
    if not n:
        return h, text
    total, factors = np.zeros(n, np.uint64), _PLACE[:k]
    for j in range(min(k, n)):
        same = text[j:] == text[: n - j]
        total[: n - j] += np.where(same, h[j:] * factors[j], np.uint64(0))
    full = np.zeros(n, bool)
    full[: max(0, n - k + 1)] = text[k - 1:] == text[: n - k + 1] if n >= k else False
    full[np.flatnonzero(np.diff(text, prepend=-1))] = True
    return mix(total[full]), text[full]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def shingle_sets(texts: pa.Array, k: int, lower: bool = True) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for a, b in text_slices(texts):
        hashes, text = shingle_hashes(split_words(texts.slice(a, b - a), lower), k)
        cuts = np.searchsorted(text, np.arange(b - a + 1))
        for i in range(b - a):
            yield distinct(hashes[cuts[i]: cuts[i + 1]])
