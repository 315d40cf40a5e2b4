"""Exact repeats of rows, told apart from single rows before anything wide is shuffled.

``distinct()`` over all columns shuffles every row whole, although most rows occur once.
Here only a hash of each row is shuffled. Rows whose hash occurs once stay where they are;
the few others go through the usual aggregate, so a clash of hashes changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import checkpoint_dir

MAX_REPEATED = 4_000_000  # hashes to broadcast, 8 bytes each


def split_repeats(rows: DataFrame, max_repeated: int = MAX_REPEATED) -> tuple[DataFrame, DataFrame]:
    """Rows that equal no other row, and all rows that may equal another one.

    Above ``max_repeated`` repeated hashes, all rows are in the second part.
    """
    checkpoint_dir(rows.sparkSession)
    # Hashing skips nulls, so their places are hashed as well.
    row_hash = F.xxhash64(F.array(*[F.col(c).isNull() for c in rows.columns]), *rows.columns)
    repeated = rows.select(row_hash.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        "_hash").checkpoint(eager=True)
    if repeated.count() > max_repeated:
        return rows.where(F.lit(False)), rows
    marked, repeated = rows.withColumn("_hash", row_hash), F.broadcast(repeated)
    return tuple(marked.join(repeated, "_hash", how).select(*rows.columns) for how in ("left_anti", "left_semi"))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """The same rows as ``rows.distinct()``."""
    single, others = split_repeats(rows)
    return single.unionByName(others.distinct())


def counted_rows(rows: DataFrame, name: str) -> DataFrame:
    """Each distinct row once, with its number of copies as ``name``."""
    single, others = split_repeats(rows)
    return single.withColumn(name, F.lit(1).cast("bigint")).unionByName(
        others.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(name)))
