"""Ordered operations inside groups that may be very large.

Gap sessions, level runs and song transitions all need each row's
predecessor within a group (an account or a session) ordered by time. A
window partitioned by the group alone would put a heavily used account into
one task. Here each group is cut into time chunks (hours, or for a group with
very many rows, time slices sized to hold a bounded number of rows each):

1. one window per (group, chunk) finds the predecessor of every row but the
   chunk's first, and counts run boundaries inside the chunk;
2. a small aggregate per (group, chunk) keeps the chunk's first and last
   row; a window over that chunk table (one row per chunk, so bounded by the
   time range, not by the data) hands each chunk the last row of the chunk
   before and the number of runs started before it;
3. one equi-join on (group, chunk) brings that back to the rows; without
   runs to number, only to the first row of each chunk.

The result is exact: the predecessor of a chunk's first row is the last row
of the previous non-empty chunk of the same group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.session import checkpoint_dir

HOUR_MS = 3_600_000
CHUNK_ROWS = 2_000_000

Boundary = Callable[[Column, Column], Column]


def hour_chunk(ts_ms: str) -> Column:
    return F.floor(F.col(ts_ms) / F.lit(HOUR_MS))


def with_balanced_chunks(df: DataFrame, group: list[str], ts_ms: str, target_rows: int | None = None) -> DataFrame:
    """Add ``_chunk``: hours of ``ts_ms``, except in groups with more than
    ``target_rows`` rows, whose time span is cut into slices expected to hold
    about ``target_rows`` rows each.

    The table of such groups has at most (rows / target_rows) entries, a
    proven bound, so it is broadcast and the rows are not shuffled for it.
    """
    target_rows = target_rows or CHUNK_ROWS
    stats = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(ts_ms).alias("_lo"), F.max(ts_ms).alias("_hi")
    )
    busy = stats.where(F.col("_n") > F.lit(target_rows)).select(
        *group, F.greatest(F.lit(1.0), (F.col("_hi") - F.col("_lo") + 1) * F.lit(float(target_rows)) / F.col("_n"))
        .alias("_slice")
    )
    marked = df.join(F.broadcast(busy), group, "left")
    chunk = F.when(F.col("_slice").isNull(), hour_chunk(ts_ms)).otherwise(F.floor(F.col(ts_ms) / F.col("_slice")))
    return marked.withColumn("_chunk", chunk).drop("_slice")


def ordered_runs(
    df: DataFrame,
    group: list[str],
    order: list[str],
    chunk: Column | None,
    boundary: Boundary | None = None,
) -> DataFrame:
    """Add ``prev`` (a struct of ``order`` of the preceding row, null for a
    group's first row) and, when ``boundary`` is given, ``run_no``: 1 for a
    group's first row, increased at every row where ``boundary(prev, cur)``.

    ``order`` must make rows distinct, or list every column that matters, and
    ``chunk`` must not decrease along ``order`` within a group. With
    ``chunk=None`` the first ``order`` column is a time in epoch milliseconds
    and chunks are balanced by ``with_balanced_chunks``.
    """
    checkpoint_dir(df.sparkSession)
    cur = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(*group, "_chunk").orderBy(*[F.col(c) for c in order])
    # The input is read twice when chunks are balanced (group sizes, then the
    # rows); keep it cached until the checkpoint below has materialised.
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if chunk is None else df
    d = with_balanced_chunks(source, group, order[0]) if chunk is None else df.withColumn("_chunk", chunk)
    # Plain columns are shuffled for the window; the structs of them are made after it.
    before = F.struct(*[F.lag(c).over(w).alias(c) for c in order])
    d = d.withColumn("_prev_in", F.when(F.row_number().over(w) > 1, before)).withColumn("_cur", cur)
    if boundary is not None:
        inner = F.when(F.col("_prev_in").isNotNull() & boundary(F.col("_prev_in"), F.col("_cur")), 1).otherwise(0)
        d = d.withColumn("_inner", inner)
        d = d.withColumn("_inner_cum", F.sum("_inner").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    else:
        d = d.withColumn("_inner", F.lit(0))
    # Both the rows and the per-chunk table read this pass; cutting it here
    # keeps the scan, de-duplication and sort from running twice.
    d = d.drop("_cur").checkpoint(eager=True).withColumn("_cur", cur)
    if chunk is None:
        source.unpersist()

    chunks = d.groupBy(*group, "_chunk").agg(
        F.min("_cur").alias("_first"), F.max("_cur").alias("_last"), F.sum("_inner").alias("_inner_n")
    )
    wc = Window.partitionBy(*group).orderBy("_chunk")
    chunks = chunks.withColumn("_prev_last", F.lag("_last").over(wc))
    cols = [*group, "_chunk", "_prev_last"]
    if boundary is not None:
        first_start = F.when(
            F.col("_prev_last").isNull() | boundary(F.col("_prev_last"), F.col("_first")), 1
        ).otherwise(0)
        chunks = chunks.withColumn("_first_start", first_start)
        chunks = chunks.withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_first_start") + F.col("_inner_n")).over(wc.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        cols += ["_first_start", "_offset"]
    if boundary is None:  # only the first row of a chunk looks beyond it
        first = d.where(F.col("_prev_in").isNull()).join(chunks.select(*cols), [*group, "_chunk"], "inner")
        joined = d.where(F.col("_prev_in").isNotNull()).dropna(subset=[*group, "_chunk"]).withColumn("_prev_last", F.col("_prev_in")).unionByName(first)
    else:
        joined = d.join(chunks.select(*cols), [*group, "_chunk"], "inner")
    out = joined.withColumn("prev", F.coalesce(F.col("_prev_in"), F.col("_prev_last")))
    if boundary is not None:
        out = out.withColumn("run_no", (F.col("_offset") + F.col("_first_start") + F.col("_inner_cum")).cast("int"))
    drop = ["_chunk", "_cur", "_prev_in", "_inner", "_inner_cum", "_prev_last", "_first_start", "_offset"]
    return out.drop(*[c for c in drop if c in out.columns])


def gap_boundary(ts: str, gap_ms: int) -> Boundary:
    """A new run starts when a row comes more than ``gap_ms`` after its predecessor."""
    return lambda prev, cur: (cur[ts] - prev[ts]) > F.lit(gap_ms)


def change_boundary(column: str) -> Boundary:
    """A new run starts when ``column`` differs from the predecessor's value."""
    return lambda prev, cur: ~(cur[column].eqNullSafe(prev[column]))
