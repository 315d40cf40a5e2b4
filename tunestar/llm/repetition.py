"""Quality rules on repetition, from a suffix array over words.

The suffixes of all texts of a slice are sorted together by prefix doubling; words of
different texts never compare equal. The longest common prefix of neighbours in that
order gives, for every word, the longest passage that starts there and occurs again in
the same text. The union of those passages is the repeated share of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tunestar.llm.words import Words, mix, split_words, text_slices

WINDOW = 5
MAX_COVERED = 0.2
MAX_REPEAT = 100
MIN_WORDS = 10

_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def longest_repeats(words: Words, least: int = WINDOW) -> np.ndarray:
    """For each word, the length of the longest run of words that starts there and occurs
    again in the same text; 0 where that is shorter than ``least`` words.
    """
    n = len(words.starts)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    key = mix(words.hashes() + words.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    rank = np.empty(n, np.int64)
    rank[order] = _first_of_equal(key[order])
    levels, step = [rank], 1
    active = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(active):
        after = active + step
        second = np.where(after < n, rank[np.minimum(after, n - 1)], -1)
        pair = rank[active] * (n + 1) + second + 1
        by = np.argsort(pair)
        active, pair = active[by], pair[by]
        old = rank[active]
        rank = rank.copy()
        rank[active] = old + _first_of_equal(pair) - _first_of_equal(old)
        levels.append(rank)
        step *= 2
        active = active[np.bincount(rank[active], minlength=n)[rank[active]] > 1]
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)

    # Longest common prefixes of neighbours, from the ranks at each power of two.
    near = max(0, least.bit_length() - 1)
    if near >= len(levels):
        return longest
    a, b = order[:-1], order[1:]
    close = levels[near][a] == levels[near][b]
    a, b = a[close], b[close]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = (i < n) & (j < n)
        common += np.where(inside & (levels[k][np.minimum(i, n - 1)] == levels[k][np.minimum(j, n - 1)]), 1 << k, 0)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return np.where(longest >= least, longest, 0)


def _first_of_equal(ordered: np.ndarray) -> np.ndarray:
    """The position of the first of each run of equal values."""
    return np.maximum.accumulate(np.where(np.diff(ordered, prepend=ordered[:1] - 1) != 0, np.arange(len(ordered)), 0))


def repetition_measures(docs: DataFrame) -> DataFrame:
    """Add counts over each whole ``text`` of ``docs``; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (``# * $ % & | < >``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words covered by passages of at least five words that occur again in the text) and
    ``longest_repeat`` (the longest of them, in words). Other columns stay.
    """
    docs = docs.select(*[c for c in docs.columns if c not in _COLUMNS])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            parts = [_measure(texts.slice(a, b - a)) for a, b in text_slices(texts, 2 << 20)]
            found = np.concatenate(parts or [np.zeros((0, len(_COLUMNS)), np.int64)])
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, np.ascontiguousarray(found.T))],
                                             [*batch.schema.names, *_COLUMNS])

    return docs.mapInArrow(measure, StructType([*docs.schema.fields, *(StructField(c, LongType()) for c in _COLUMNS)]))


def _measure(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    first = words.first_words()
    sums = lambda values, cuts: np.diff(np.concatenate([[0], np.cumsum(values)])[cuts])
    letters = (words.data & 0xC0) != 0x80
    before = np.concatenate([[0], np.cumsum(letters)])
    longest = longest_repeats(words)
    at = np.flatnonzero(longest)
    edges = np.bincount(at, minlength=len(longest) + 1) - np.bincount(at + longest[at], minlength=len(longest) + 1)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, words.text[at], longest[at])
    return np.column_stack([
        np.diff(first), sums(before[words.ends] - before[words.starts], first), sums(_SYMBOL[words.data], words.bounds),
        [_repeated_lines(t.as_py()) for t in texts], sums(np.cumsum(edges)[:-1] > 0, first), most]).astype(np.int64)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def judge_repetition(measured: DataFrame, max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT,
                     min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_covered`` of them
    repeated. A text is kept if it passes that and repeats no passage above ``max_repeat`` words.
    """
    covered = F.col("n_repeat_words") * 1000 > F.col("n_words") * round(max_covered * 1000)
    judged = measured.withColumn("base_failed", (F.col("n_words") < min_words) | covered)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("longest_repeat") <= max_repeat))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_repetition(repetition_measures(docs)).drop("text")
