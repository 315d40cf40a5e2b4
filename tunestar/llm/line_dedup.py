"""Removal of lines that repeat or nearly repeat an earlier line of the corpus.

An exact set-similarity join over the runs of five words in each line; a shorter line is one
run as a whole:

* A line's shingles are ordered from rare to frequent. Two sets with Jaccard ``percent``
  share a shingle within the first few of that order (the prefix), so only lines that
  meet there are compared. Passages that many lines quote come last and tie nothing.
* Pairs whose sizes or positions rule out enough overlap are dropped. So are those whose
  parity bitmaps differ in more bits than similar sets can differ in shingles. The others are verified.
* Equal lines are one set throughout. Sets too small to be similar to any other, such as those
  of short lines, are only looked up among equal ones. Each other set is first compared with
  the earliest set of each of its prefix shingles, which settles groups of near copies in
  linear work. Only sets that are still unmatched meet all earlier ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.joins import broadcast_if_small
from tunestar.llm.steps import released, unused_names
from tunestar.llm.words import mix, shingle_hashes, split_words, text_slices
from tunestar.session import checkpoint_dir

WORDS = 5
PERCENT = 80
BUCKETS = 1 << 20
PARITY_WORDS = 4  # of 64 bits each
BIN_STARTS = 1 << 19

_NO_ID = (1 << 63) - 1
_PARITY = [f"parity{i}" for i in range(PARITY_WORDS)]
_LINES = ", ".join(["doc_id long, text_key long, line int, set_key long, size int, start array<int>", *(f"{name} long" for name in _PARITY)])
_START = np.dtype([("token", "<u4"), ("at", "<i4"), ("set_key", "<i8")])


def repeated_lines(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, buckets: int = BUCKETS) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, text_key, removed)`` for texts with lines to remove.

    ``removed`` lists line numbers from 0, and ``text_key`` is ``xxhash64(text)``. A line goes
    if an earlier one, in order of id, text key and line number, has at least ``percent``
    hundredths of their joint shingles in common. Case of A-Z is ignored. A line of fewer than
    ``words`` words is one shingle; lines without words always stay. Rows equal in id and text are one
    document; a null id comes last; null and empty texts have no lines to remove.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.where("text is not null").select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    common = spark.sparkContext.broadcast(_shingle_weights(texts, words, buckets))
    lines = texts.mapInArrow(lambda b: _line_sets(b, words, percent, common.value), _LINES).checkpoint(eager=True)

    place = F.struct("doc_id", "text_key", "line")
    sets = lines.groupBy("set_key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    described = lines.groupBy("set_key").agg(F.min(place).alias("first"), *[F.min(c).alias(c) for c in ("size", *_PARITY)])
    matched = _matched_sets(texts, lines, described, words, percent).withColumn("matched", F.lit(True))
    # Few sets repeat, so the lines can mostly stay where they are, however often one of them occurs.
    repeated = sets.join(matched, "set_key", "left").where("matched or n > 1").drop("n").checkpoint(eager=True)
    later = lines.select("doc_id", "text_key", "line", "set_key").join(broadcast_if_small(repeated), "set_key").where(
        F.col("matched") | (place != F.col("first")))
    found = later.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("line")).alias("removed"))
    return found.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))


def _matched_sets(texts: DataFrame, lines: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``set_key`` of each set that is similar to one that first occurs earlier."""
    bins = (lines.agg(F.sum(F.size("start"))).first()[0] or 0) // BIN_STARTS + 1
    shared = lines.where(F.size("start") > 0).select("set_key", "start").mapInArrow(
        lambda b: _binned(b, bins), "bin int, starts binary").groupBy("bin").applyInArrow(_shared, "token int, set_key long, at int")
    met = shared.join(sets, "set_key").checkpoint(eager=True)
    leaders = met.groupBy("token").agg(F.min(F.struct("first", "set_key", "size", "at", *_PARITY)).alias("e")).select("token", "e.*")
    near = _verify(_pairs(met, leaders, percent), texts, words, percent)
    open_ = met.join(broadcast_if_small(near), "set_key", "left_anti")
    return near.unionByName(_verify(_pairs(open_, met, percent), texts, words, percent))


def _pairs(later: DataFrame, earlier: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a prefix shingle and can still overlap enough, with the first line of each."""
    a, b = later.alias("a"), earlier.alias("b")
    col = F.col
    least = (col("a.size") + col("b.size")) * percent / (100 + percent)
    left: Column = F.least(col("a.size") - col("a.at"), col("b.size") - col("b.at")) + F.least("a.at", "b.at")
    differ = sum((F.bit_count(col(f"a.{name}").bitwiseXOR(col(f"b.{name}"))) for name in _PARITY), F.lit(0))
    fits = (F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent) & (left >= least) & (
        differ * (100 + percent) <= (col("a.size") + col("b.size")) * (100 - percent))
    return a.join(b, (col("a.token") == col("b.token")) & (col("b.first") < col("a.first")) & fits).select(
        col("a.set_key").alias("set_key"), col("a.first").alias("first"), col("b.set_key").alias("other"), col("b.first").alias("other_first")).distinct()


def _verify(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The first of each pair whose sets are similar."""
    pairs = pairs.checkpoint(eager=True)
    # Few sets are in a pair: reading their texts again costs less than keeping the shingles of all lines.
    wanted = pairs.select("set_key", "first").unionByName(pairs.select(F.col("other").alias("set_key"), F.col("other_first").alias("first"))).distinct().checkpoint(eager=True)
    places = wanted.select("first.doc_id", "first.text_key").distinct().checkpoint(eager=True)
    tokens = texts.join(broadcast_if_small(places), ["doc_id", "text_key"], "left_semi").select("text").mapInArrow(
        lambda b: _whole_sets(b, words), "set_key long, tokens array<long>").join(
        broadcast_if_small(wanted.select("set_key")), "set_key", "left_semi").dropDuplicates(["set_key"]).checkpoint(eager=True)
    both = tokens.join(broadcast_if_small(pairs.select("set_key", "other")), "set_key").join(
        tokens.select(F.col("set_key").alias("other"), F.col("tokens").alias("others")), "other")
    common = F.size(F.array_intersect("tokens", "others"))
    return both.where(common * (100 + percent) >= (F.size("tokens") + F.size("others")) * percent).select("set_key").distinct().checkpoint(
        eager=True)


def _binned(batches: Iterator[pa.RecordBatch], bins: int) -> Iterator[pa.RecordBatch]:
    """The first shingles of many lines packed into one row for each range of hashes, which takes a fraction of a row each."""
    bounds = np.arange(bins + 1, dtype=np.uint64) * np.uint64(1 << 32) // np.uint64(bins)
    for batch in released(batches):
        lists = batch.column("start")
        length = np.diff(lists.offsets.to_numpy())
        starts = np.empty(int(length.sum()), _START)
        starts["token"] = lists.flatten().to_numpy().view(np.uint32)
        starts["at"] = np.arange(len(starts)) - np.repeat(np.cumsum(length) - length, length)
        starts["set_key"] = np.repeat(batch.column("set_key").to_numpy(), length)
        starts = starts[np.argsort(starts["token"])]
        cuts = np.searchsorted(starts["token"], bounds)
        packed = pa.Array.from_buffers(pa.binary(), bins, [None, pa.py_buffer((cuts * _START.itemsize).astype(np.int32)), pa.py_buffer(starts.tobytes())])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(bins, dtype=np.int32)), packed], ["bin", "starts"]).filter(pa.array(np.diff(cuts) > 0))


def _shared(rows: pa.Table) -> pa.Table:
    """The shingles of one range that several sets start with, once for each of these sets."""
    starts = np.concatenate([np.frombuffer(part.as_buffer(), _START) for part in rows.column("starts").combine_chunks()])
    starts = starts[np.argsort(starts["token"])]
    first = np.flatnonzero(np.diff(starts["token"].astype(np.int64), prepend=-1))
    several = np.minimum.reduceat(starts["set_key"], first) != np.maximum.reduceat(starts["set_key"], first)
    starts = starts[np.repeat(several, np.diff(first, append=len(starts)))]
    starts = starts[np.lexsort((starts["at"], starts["set_key"], starts["token"]))]
    starts = starts[np.append(True, starts[1:] != starts[:-1])[: len(starts)]]
    return pa.table({"token": np.ascontiguousarray(starts["token"]).view(np.int32), "set_key": np.ascontiguousarray(starts["set_key"]),
                     "at": np.ascontiguousarray(starts["at"])})


def _line_shingles(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Shingles of the lines of ``texts``: hash, index of the line among all lines, and the number
    of lines before each text.
    """
    split = pc.split_pattern(texts.fill_null(""), "\n")
    return *shingle_hashes(split_words(split.flatten(), lower=True), words), split.offsets.to_numpy()


def _shingle_weights(texts: DataFrame, words: int, buckets: int) -> np.ndarray:
    """How frequent shingles are, on a logarithmic scale, by the low bits of their hash.

    All shingles are counted. Those of one bucket share a weight, which decides on the number of candidates only.
    """
    parts = texts.select("text").mapInArrow(lambda b: _bucket_counts(b, words, buckets), "part int, counts binary").withColumn(
        "part", F.spark_partition_id()).checkpoint(eager=True)
    while parts.count() > 1:
        parts = parts.withColumn("part", F.expr("cast(part div 16 as int)")).groupBy("part").applyInPandas(_added, parts.schema).checkpoint(eager=True)
    row = parts.first()
    counts = _unpacked(row["counts"]) if row else np.zeros(buckets, np.int64)
    return np.minimum(128 * np.log2(counts + 1), 4095).astype(np.uint64)


def _packed(counts: np.ndarray) -> bytes:
    return zlib.compress(np.minimum(counts, (1 << 32) - 1).astype("<u4").tobytes(), 1)


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts), "<u4").astype(np.int64)


def _bucket_counts(batches: Iterator[pa.RecordBatch], words: int, buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in released(batches):
        for a, b in text_slices(batch.column("text")):
            hashes, _, _ = _line_shingles(batch.column("text").slice(a, b - a), words)
            total += np.bincount((hashes & np.uint64(buckets - 1)).view(np.int64), minlength=buckets)
    if total.any():
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([_packed(total)], pa.binary())], ["part", "counts"])


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"part": parts["part"].iloc[:1], "counts": [_packed(sum(map(_unpacked, parts["counts"])))]})


def _sets(texts: pa.Array, words: int, weigh: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Distinct shingles of the lines, light ones first in each; sizes, keys and line numbers of the sets, and lines before each text."""
    hashes, line, before = _line_shingles(texts, words)
    where, at = np.unique(line, return_inverse=True)
    for start in range(0, len(where), 1 << 20):
        mine = (at >= start) & (at < start + (1 << 20))
        token = hashes[mine]
        place = (at[mine] - start).astype(np.uint64) << np.uint64(12) | weigh(token)
        order = np.lexsort((token, place))
        token, owner = token[order], (place[order] >> np.uint64(12)).astype(np.int64)
        new = (np.diff(token, prepend=~token[:1]) != 0) | (np.diff(owner, prepend=-1) != 0)
        token, owner = token[new], owner[new]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        size = np.diff(first, append=len(owner))
        key = mix(np.add.reduceat(mix(token + np.uint64(1)), first) + size.astype(np.uint64)) if len(first) else token
        yield token, size, key, where[start + owner[first]], before


def _first_of_each(key: np.ndarray) -> np.ndarray:
    once = np.zeros(len(key), bool)
    once[np.unique(key, return_index=True)[1]] = True
    return once


def _lists(token: np.ndarray, size: np.ndarray, chosen: np.ndarray, length: np.ndarray) -> pa.ListArray:
    """The first ``length`` tokens of each chosen set; none of the others."""
    length = np.where(chosen, length, 0)
    inside = np.arange(len(token)) - np.repeat(np.cumsum(size) - size, size)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)),
                                    pa.array(token[inside < np.repeat(length, size)]))


def _parity(token: np.ndarray, size: np.ndarray) -> list[pa.Array]:
    """A bitmap of each set in several numbers. A bit tells whether an odd number of shingles hash to it, so two
    bitmaps never differ in more bits than their sets differ in shingles.
    """
    bit, word = np.uint64(1) << (token & np.uint64(63)), token >> np.uint64(6) & np.uint64(PARITY_WORDS - 1)
    first = np.cumsum(size) - size
    return [pa.array((np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), first) if len(size) else token).view(np.int64))
            for i in range(PARITY_WORDS)]


def _line_sets(batches: Iterator[pa.RecordBatch], words: int, percent: int, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each line, enough to meet any similar line; none if only an equal set is similar.

    Half of each hash is kept. Where halves are equal by chance, that only adds candidates.
    """

    def weigh(token: np.ndarray) -> np.ndarray:
        return weights[(token & np.uint64(len(weights) - 1)).view(np.int64)]

    for batch in released(batches):
        for a, b in text_slices(batch.column("text")):
            for token, size, key, number, before in _sets(batch.column("text").slice(a, b - a), words, weigh):
                text = np.searchsorted(before, number, side="right") - 1
                rows = batch.select(["doc_id", "text_key"]).slice(a, b - a).take(pa.array(text))  # not the text, once for each line
                # Of equal lines nearby, one carries the tokens.
                once = _first_of_each(key) & (size * 100 >= (size + 1) * percent)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), pa.array((number - before[text]).astype(np.int32)),
                     pa.array(key.view(np.int64)), pa.array(size.astype(np.int32)),
                     _lists((token >> np.uint64(32)).astype(np.uint32).view(np.int32), size, once, size + (-size * percent) // 100 + 1), *_parity(token, size)],
                    ["doc_id", "text_key", "line", "set_key", "size", "start", *_PARITY])


def _whole_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """All shingles of each different line, by the line's key."""
    for batch in released(batches):
        for a, b in text_slices(batch.column("text")):
            for token, size, key, _, _ in _sets(batch.column("text").slice(a, b - a), words, lambda token: np.zeros(len(token), np.uint64)):
                once = _first_of_each(key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[once].view(np.int64)), _lists(token.view(np.int64), size, once, size).filter(pa.array(once))], ["set_key", "tokens"])


def without_repeated_lines(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and ``n_removed``, the number of lines cut."""
    docs = docs.select(*[c for c in docs.columns if c != "n_removed"])
    own, key, gone = unused_names(docs, "id", "key", "gone")
    found = repeated_lines(docs, words, percent).withColumnsRenamed({"doc_id": own, "text_key": key, "removed": gone})
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col(own)) & (F.xxhash64("text") == F.col(key)), "left")
    removed = F.coalesce(gone, F.expr("cast(array() as array<int>)"))
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(removed, i)), "\n")
    text = F.when(F.size(removed) > 0, kept).otherwise(F.col("text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns], F.size(removed).alias("n_removed"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that repeat or nearly repeat an earlier line."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return repeated_lines(docs).select("doc_id", F.size("removed").cast("long").alias("n_removed"), "removed")
