"""Sketches and sampling: distinct counts, quantiles, heavy hitters, MinHash LSH.

All of them are aggregates with partial aggregation on every executor, so a
heavily played song or a busy account is reduced locally before any
shuffle, and sketches from separate runs can be merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 12  # DataSketches HLL with 2^12 buckets: about 1.6% relative standard error


def approx_distinct_by(df: DataFrame, key: str, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``value`` per ``key`` from mergeable HLL sketches.

    Small sets stay in the sketch's exact list mode, so small counts come out exact.
    """
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("double").alias("n"))


def approx_quantiles(df: DataFrame, key: str, value: str, probabilities: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of ``value`` per ``key``: rank error at most 1/accuracy."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probabilities]), accuracy).alias("q"),
    )


def frequent_items(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    Counting per key is one hash aggregate whose output has one row per key.
    The total is a single number taken from that aggregate before filtering.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(min_share * total))


def minhash_signatures(pairs: DataFrame, entity: str, member: str, num_hashes: int) -> DataFrame:
    """Per entity, ``num_hashes`` minima of seeded 64-bit hashes of its members."""
    mins = [F.min(F.xxhash64(F.lit(i), F.col(member))).alias(f"_h{i}") for i in range(num_hashes)]
    return pairs.groupBy(entity).agg(*mins)


def lsh_band_keys(signatures: DataFrame, entity: str, bands: int, rows: int, offset: int = 0) -> DataFrame:
    """One (entity, band, key) row per band: entities sharing a key are candidates.

    Band ``b`` hashes signature columns ``offset + b * rows`` onwards.
    """
    keys: list[Column] = []
    for b in range(bands):
        parts = [F.col(f"_h{offset + b * rows + j}") for j in range(rows)]
        keys.append(F.struct(F.lit(b).alias("band"), F.xxhash64(F.lit(b), *parts).alias("key")))
    return signatures.select(entity, F.explode(F.array(*keys)).alias("_b")).select(
        entity, F.col("_b.band").alias("band"), F.col("_b.key").alias("key")
    )
