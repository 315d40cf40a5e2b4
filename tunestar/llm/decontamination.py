"""Benchmark items that training documents contain, also when edited or paraphrased.

Runs of three words from each item are seeds. Only rare ones are used, judged by how often
their words occur in the corpus outside of such runs, so a passage that leaked into many
documents still counts as rare. Where a seed occurs in a document, the surrounding words are aligned with the item
by Smith-Waterman. The score is the best local alignment as a share of a perfect copy's.

Items go out in blocks of bounded size against all documents, so any number of them works.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.steps import released
from tunestar.llm.words import Words, shingle_hashes, split_words, text_slices

SEED_WORDS = 3
MIN_SCORE = 0.5
RARE = 1e-7
LEAST_SEEDS = 6
BLOCK_ITEMS = 20_000

_MATCH, _OTHER, _GAP = 2, -1, -1
_RESULT = "doc_id long, item_id long, score double, start_word long, n_words long"


@dataclass
class Seeds:
    """Items of one block with their rare runs of words."""

    ids: np.ndarray
    words: list[np.ndarray]  # word hashes of each item
    hashes: np.ndarray  # sorted seed hashes, with the item and place of each
    item: np.ndarray
    place: np.ndarray


def leaked_items(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``docs(doc_id, text)`` and ``items(item_id, text)`` -> one row per document row and item it holds.

    ``score`` is from ``min_score`` to 1; ``start_word`` and ``n_words`` tell which words of the
    text were aligned. Case of A-Z is ignored. Null and blank texts and items match nothing, nor
    does an item of fewer than three words unless a text consists of just it. Rows with a null
    id keep it. Repeated rows are reported each.
    """
    items = items.where("text is not null").select(F.col("item_id").cast("long"), "text")
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    blocks = max(1, -(-items.count() // block_items))
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = []
    for block in range(blocks):
        table = dealt.where(F.col("block") == block).select("item_id", "text").toPandas()
        seeds = docs.sparkSession.sparkContext.broadcast(_rare_seeds(texts, table["item_id"], pa.array(table["text"], pa.string())))
        found.append(texts.mapInArrow(lambda batches, seeds=seeds: _align_batches(batches, seeds.value, min_score), _RESULT))
    return reduce(DataFrame.unionByName, found)


def _rare_seeds(texts: DataFrame, ids, item_texts: pa.Array) -> Seeds:
    """Runs of words whose chance of turning up at a place in the corpus is below ``RARE``; the
    rarest ``LEAST_SEEDS`` of each item at least. Words within a run of any item do not count,
    as they may be copies."""
    words = split_words(item_texts, lower=True)
    hashes, first = words.hashes(), words.first_words()
    runs, item = shingle_hashes(words, SEED_WORDS)
    known = texts.sparkSession.sparkContext.broadcast(np.unique(hashes))
    copied = texts.sparkSession.sparkContext.broadcast(np.unique(runs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, total = np.zeros(len(known.value) + 1, np.int64), 0
        for batch in released(batches):
            for a, b in text_slices(batch.column("text")):
                found = split_words(batch.column("text").slice(a, b - a), lower=True)
                seen = found.hashes()[~_covered(found, copied.value)]
                times += np.bincount(_find(known.value, seen), minlength=len(times))
                total += len(seen)
        at = np.flatnonzero(times[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(times[at], total))], ["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    times = dict(zip(counted["word"], counted["n"]))
    total = max(1, times.get(-1, 1))
    chance = np.array([times.get(i, 0) + 1 for i in range(len(known.value))])[np.searchsorted(known.value, hashes)] / total

    starts = np.searchsorted(item, np.arange(len(item_texts) + 1))
    keep, place = np.zeros(len(runs), bool), np.zeros(len(runs), np.int64)
    for i in range(len(item_texts)):
        a, b = starts[i], starts[i + 1]
        place[a:b] = np.arange(b - a)
        p = np.array([chance[first[i] + k: min(first[i + 1], first[i] + k + SEED_WORDS)].prod() for k in range(b - a)])
        keep[a:b] = (p < RARE) | (np.argsort(np.argsort(p, kind="stable")) < LEAST_SEEDS)
    order = np.flatnonzero(keep)[np.argsort(runs[keep], kind="stable")]
    return Seeds(np.asarray(ids, np.float64 if ids.isna().any() else np.int64), np.split(hashes, first[1:-1]) if len(item_texts) else [],
                 runs[order], item[order], place[order])


def _covered(words: Words, runs: np.ndarray) -> np.ndarray:
    """Which words lie within one of the sorted ``runs``."""
    hashes, text = shingle_hashes(words, SEED_WORDS)
    begin = np.searchsorted(text, np.arange(len(words.bounds)))
    hit = np.flatnonzero(_find(runs, hashes) < len(runs))
    first = words.first_words()
    at = first[text[hit]] + hit - begin[text[hit]]
    covered = np.zeros(len(words.starts), bool)
    for k in range(SEED_WORDS):
        covered[np.minimum(at + k, first[text[hit] + 1] - 1)] = True
    return covered


def _find(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of ``values`` in the sorted ``known``; its length for those that are not there."""
    if not len(known):
        return np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, len(known))


def _align_batches(batches: Iterator[pa.RecordBatch], seeds: Seeds, min_score: float) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        for a, b in text_slices(batch.column("text")):
            part = batch.slice(a, b - a)
            text, item, score, start, size = _align(split_words(part.column("text"), lower=True), seeds, min_score)
            ids = pa.array(seeds.ids[item], pa.int64(), from_pandas=True)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), ids, *map(pa.array, (score, start, size))],
                                             ["doc_id", "item_id", "score", "start_word", "n_words"])


def _align(words: Words, seeds: Seeds, min_score: float) -> tuple[np.ndarray, ...]:
    """The best alignment of each text and item that share a seed."""
    hashes, first = words.hashes(), words.first_words()
    runs, text = shingle_hashes(words, SEED_WORDS)
    begin = np.searchsorted(text, np.arange(len(first)))
    low, high = np.searchsorted(seeds.hashes, runs, "left"), np.searchsorted(seeds.hashes, runs, "right")
    hit = np.flatnonzero(high > low)
    times = (high - low)[hit]
    seed = np.repeat(low[hit] - np.cumsum(times) + times, times) + np.arange(int(times.sum()))
    hit = np.repeat(hit, times)
    owner, item = text[hit], seeds.item[seed]
    length = np.array([len(w) for w in seeds.words], np.int64)
    # Windows of three item lengths, one for each stretch in which an item could begin.
    stretch = (hit - begin[owner] - seeds.place[seed]) // np.maximum(length[item], 1)
    windows = np.unique(np.column_stack([length[item], owner, item, stretch]), axis=0) if len(hit) else np.zeros((0, 4), np.int64)
    found, start = [], 0
    while start < len(windows):
        longest = windows[min(start + 512, len(windows)) - 1, 0]
        part = windows[start: start + max(1, min(512, (1 << 19) // (3 * longest)))]
        start += len(part)
        size, owner, item, stretch = part.T
        left = np.maximum(first[owner], first[owner] + (stretch - 1) * size)
        right = np.minimum(first[owner + 1], first[owner] + (stretch + 2) * size)
        best, end, begin_ = _smith_waterman([seeds.words[i] for i in item], [hashes[a:b] for a, b in zip(left, right)])
        score = best / (_MATCH * size)
        good = score >= min_score
        found.append(np.column_stack([owner, item, -score, left - first[owner] + begin_, end - begin_])[good])
    rows = np.concatenate(found or [np.zeros((0, 5))])
    rows = rows[np.lexsort(rows.T[::-1])]
    rows = rows[np.any(np.diff(rows[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    return (rows[:, 0].astype(np.int64), rows[:, 1].astype(np.int64), -rows[:, 2], rows[:, 3].astype(np.int64), rows[:, 4].astype(np.int64))


def _smith_waterman(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment score of each pair, and the end and start of the aligned words.

    All pairs advance together, one item word at a time. Gaps within a row follow from a
    running maximum. The start of an alignment travels in the low digits of its score.
    """
    rows, width = max(map(len, items)), max(map(len, texts)) + 1
    unit = np.int64(1 << 32)
    a = np.zeros((len(items), rows), np.uint64)
    b = np.zeros((len(items), width), np.uint64)
    for k, (item, text) in enumerate(zip(items, texts)):
        a[k, : len(item)], b[k, 1: len(text) + 1] = item, text
    inside = np.arange(width) <= np.array([len(t) for t in texts])[:, None]
    column = np.arange(width, dtype=np.int64)
    fresh = width - column  # an alignment that starts after this word; earlier starts win ties
    slope = -_GAP * unit * column
    table = np.broadcast_to(fresh, b.shape).copy()
    best, end = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    for i in range(rows):
        live = (a[:, i] != 0)[:, None] & inside
        step = np.where((b[:, 1:] == a[:, i, None]) & live[:, 1:], _MATCH, _OTHER) * unit
        new = np.maximum(table + _GAP * unit, fresh)
        new[:, 1:] = np.maximum(new[:, 1:], table[:, :-1] + step)
        table = np.maximum(np.maximum.accumulate(new + slope, axis=1) - slope, fresh)
        at = table.argmax(axis=1)
        top = table[np.arange(len(items)), at]
        better = top // unit > best // unit
        best, end = np.where(better, top, best), np.where(better, at, end)
    return best // unit, end, width - best % unit


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaked_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
