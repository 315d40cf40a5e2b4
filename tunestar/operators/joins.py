"""Joins whose strategy follows a checked size, with hot keys split off.

A side is broadcast only after counting proves it holds at most
``max_broadcast_rows`` rows. Otherwise both sides are shuffled, except for
the hot keys of the large side: keys holding at least ``hot_share`` of its
rows (so there are at most ``1 / hot_share`` of them, a proven bound) are
joined against a broadcast of just their records, and only the remaining
rows go through the shuffle join. A heavily played song therefore never
lands in one task. Adaptive execution still splits any skew that remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_HOT_SHARE = 0.001


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows.

    A plain count is a distributed aggregate (from file metadata for a bare
    Parquet scan); a limit would funnel up to ``rows`` rows per partition
    into one task.
    """
    return df.count() <= rows


def hot_keys(big: DataFrame, keys: list[str], hot_share: float) -> DataFrame:
    """Keys of ``big`` holding at least ``hot_share`` of its rows (at most 1 / hot_share keys)."""
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") >= F.lit(max(1.0, hot_share * total))).select(*keys)


def _all_present(keys: list[str]) -> Column:
    present = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        present = present & F.col(k).isNotNull()
    return present


def join_split_hot(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                   hot_share: float = DEFAULT_HOT_SHARE,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Equi-join on ``keys`` with the hot keys of ``big`` joined by broadcast.

    Rows with a null key never match; they skip both joins (and are kept
    as they are for left and anti joins), so they cannot pile up in one task.
    """
    present = big.where(_all_present(keys))
    absent = big.where(~_all_present(keys))
    hot = F.broadcast(hot_keys(present, keys, hot_share).withColumn("_hot", F.lit(True)))
    marked = present.join(hot, keys, "left")
    big_hot = marked.where(F.col("_hot")).drop("_hot")
    big_cold = marked.where(F.col("_hot").isNull()).drop("_hot")
    small_hot = small.join(hot.drop("_hot"), keys, "left_semi")
    small_cold = small.join(hot.drop("_hot"), keys, "left_anti")
    if has_at_most(small_hot, max_broadcast_rows):
        small_hot = F.broadcast(small_hot)
    joined = big_hot.join(small_hot, keys, how).unionByName(big_cold.join(small_cold, keys, how))
    if how == "left_anti":
        return joined.unionByName(absent)
    if how == "left":
        extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in small.schema.fields if f.name not in keys]
        return joined.unionByName(absent.select("*", *extra))
    return joined


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: Column | list[str] | str,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its size is proven small."""
    if max_broadcast_rows > 0 and has_at_most(small, max_broadcast_rows):
        return big.join(F.broadcast(small), on, how)
    if big.isStreaming:  # finding hot keys would need an action on the stream
        return big.join(small, on, how)
    if isinstance(on, (list, str)) and how in ("inner", "left", "left_semi", "left_anti"):
        keys = [on] if isinstance(on, str) else list(on)
        return join_split_hot(big, small, keys, how, max_broadcast_rows=max(max_broadcast_rows, 1))
    return big.join(small, on, how)
