"""Keys of all prefixes of many ordered sequences, however long one of them is.

The rows of all sequences are sorted across the cluster, so a long sequence lies in several
tasks. A prefix's key is a polynomial in the hashes of its elements. Each task works out the keys as if
its first sequence started there; one row per task then tells how much of that sequence came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.words import mix
from tunestar.session import checkpoint_dir

#: The key of the empty prefix.
NOTHING = bytes(16)

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd factors of the two polynomials
_LOW = 1 << 12
_LOCAL = "part int, at long, sequence long, place long, own_a long, own_b long, key_a long, key_b long, weight long"


def prefix_keys(elements: DataFrame) -> DataFrame:
    """``elements(sequence long, position, a long, b long, weight long)`` -> one row per element.

    Elements are ordered by ``position``, nulls first, then by their two hashes ``a`` and ``b``.
    Returned are ``sequence``, ``place`` (from 1), ``a``, ``b``, ``weight``, ``node`` (16 bytes that tell the
    sequence up to here, order included) and ``parent`` (the same without this element). Two different
    prefixes share a key with a chance of about 2 ** -128.
    """
    spark = elements.sparkSession
    checkpoint_dir(spark)
    order = [F.col("sequence"), F.col("position").asc_nulls_first(), F.col("a"), F.col("b"), F.col("tie")]
    local = elements.withColumn("tie", F.rand(3)).repartitionByRange(*order).sortWithinPartitions(*order).select(
        "sequence", "a", "b", "weight").mapInArrow(_local_keys, _LOCAL).withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    ends = local.groupBy("part").agg(F.min(F.struct("at", "sequence")).alias("first"),
                                     F.max(F.struct("at", "sequence", "place", "key_a", "key_b")).alias("last")).collect()
    shared = spark.sparkContext.broadcast(_carried(ends))
    return local.drop("at").mapInArrow(lambda batches: _whole_keys(batches, shared.value),
                                       "sequence long, place long, a long, b long, weight long, node binary, parent binary")


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base ** exponents`` modulo 2 ** 64."""
    low = np.array([pow(base, k, 1 << 64) for k in range(_LOW)], np.uint64)
    high, at = np.unique(exponents // _LOW, return_inverse=True)
    return low[exponents % _LOW] * np.array([pow(base, int(k) * _LOW, 1 << 64) for k in high], np.uint64)[at]


def _local_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places and keys within the task; the last sequence of a batch goes on in the next."""
    at, last, count, sums = 0, None, 0, [np.uint64(0)] * 2
    for batch in batches:
        if not len(batch):
            continue
        sequence = batch.column("sequence").to_numpy()
        first = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1]))
        sizes = np.diff(first, append=len(sequence))
        before = np.zeros(len(first), np.int64)
        goes_on = sequence[0] == last
        before[0] = count if goes_on else 0
        place = np.arange(len(sequence)) - np.repeat(first - before, sizes) + 1
        keys = []
        for k, (name, base) in enumerate(zip("ab", _BASES)):
            terms = mix(batch.column(name).to_numpy().view(np.uint64) ^ np.uint64(base)) * _powers(base, place)
            total = np.cumsum(terms, dtype=np.uint64)
            start = np.append(np.uint64(0), total[first[1:] - 1])
            if goes_on:
                start[0] -= sums[k]
            keys.append(total - np.repeat(start, sizes))
            sums[k] = keys[k][-1]
        last, count = sequence[-1], int(place[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.zeros(len(sequence), np.int32)), pa.array(at + np.arange(len(sequence))), batch.column("sequence"), pa.array(place),
             batch.column("a"), batch.column("b"), *[pa.array(x.view(np.int64)) for x in keys], batch.column("weight")],
            ["part", "at", "sequence", "place", "own_a", "own_b", "key_a", "key_b", "weight"])
        at += len(sequence)


def _carried(ends: list) -> dict[int, tuple[int, int, int, int]]:
    """For each task whose first sequence began earlier: that sequence, its elements so far and its two keys so far."""
    found, held = {}, None
    for row in sorted(ends, key=lambda r: r["part"]):
        last = row["last"]
        now = [last["sequence"], last["place"], last["key_a"], last["key_b"]]
        if held and held[0] == row["first"]["sequence"]:
            found[row["part"]] = tuple(held)
            if held[0] == now[0]:
                now = [now[0], held[1] + now[1], *[(held[2 + k] + now[2 + k] * pow(b, held[1], 1 << 64)) % (1 << 64) for k, b in enumerate(_BASES)]]
        held = now
    return found


def _whole_keys(batches: Iterator[pa.RecordBatch], carried: dict[int, tuple[int, int, int, int]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        place = batch.column("place").to_numpy().copy()
        sequence, count, *before = carried.get(batch.column("part")[0].as_py(), (None, 0, 0, 0))
        late = batch.column("sequence").to_numpy() == sequence if count else np.zeros(len(batch), bool)
        place[late] += count
        keys = np.zeros((2, len(batch), 2), np.uint64)
        for k, (name, base) in enumerate(zip("ab", _BASES)):
            key = batch.column("key_" + name).to_numpy().view(np.uint64).copy()
            key[late] = key[late] * np.uint64(pow(base, count, 1 << 64)) + np.uint64(before[k] % (1 << 64))
            keys[0, :, k] = key
            hashed = mix(batch.column("own_" + name).to_numpy().view(np.uint64) ^ np.uint64(base))
            keys[1, :, k] = key - hashed * _powers(base, place)
        ends = pa.py_buffer(np.arange(0, 16 * len(batch) + 1, 16, dtype=np.int32))
        nodes = [pa.Array.from_buffers(pa.binary(), len(batch), [None, ends, pa.py_buffer(np.ascontiguousarray(side))]) for side in keys]
        yield pa.RecordBatch.from_arrays([batch.column("sequence"), pa.array(place), *[batch.column(c) for c in ("own_a", "own_b", "weight")], *nodes],
                                         ["sequence", "place", "a", "b", "weight", "node", "parent"])
