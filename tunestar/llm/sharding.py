"""Shards of near-equal size by k-d tree partitioning.

The rows are points in a space of metadata columns. Starting from all rows, each node is
cut at a weighted median along its widest column until a leaf holds its share of the bytes.
Neighbours in length, source or id therefore share a shard.

The median comes from histograms of a fixed number of bins, refined inside the bin that
holds it, so the driver sees a few thousand numbers however large the table is. Equal
values are spread by a hash of the id, so a value that many rows share can be cut too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.session import checkpoint_dir

BINS = 1024
TOLERANCE = 0.001
SLOT_ROWS = 250_000


def kd_leaves(rows: DataFrame, columns: list[str], weight: str, leaves: int | None = None, leaf_weight: int | None = None,
              spread_by: list[str] | None = None) -> DataFrame:
    """Add ``leaf`` (from 0) to ``rows`` so that every leaf holds a near-equal sum of ``weight``.

    Give the number of ``leaves``, or the largest ``leaf_weight``. ``columns`` are numeric;
    nulls count as -1. Rows equal in all ``spread_by`` columns stay together. A leaf's weight is
    off its share by the weight of one such row, or by a thousandth of a share for each cut.
    An empty table stays empty.
    """
    checkpoint_dir(rows.sparkSession)
    spread = F.pmod(F.xxhash64(*(spread_by or rows.columns)), F.lit(1 << 20)) / (1 << 20)
    axes = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) + spread for c in columns])
    points = rows.withColumn("_axes", axes).withColumn("_node", F.lit(1)).checkpoint(eager=True)
    total, *ends = points.agg(F.sum(weight), *[f(F.col("_axes")[i]) for i in range(len(columns)) for f in (F.min, F.max)]).first()
    if total is None:
        return rows.withColumn("leaf", F.lit(0))
    whole = [max(hi - lo, 1e-9) for lo, hi in zip(ends[::2], ends[1::2])]
    leaves = leaves or max(1, math.ceil(total / leaf_weight))

    names = {1: (0, leaves)}  # node -> first leaf and number of leaves below it
    while any(n > 1 for _, n in names.values()):
        open_ = [node for node, (_, n) in names.items() if n > 1]
        cuts = _cuts(points.where(F.col("_node").isin(open_)), names, whole, weight, total / leaves * TOLERANCE)
        chosen = F.col("_axes")[_look_up({k: axis for k, (axis, _) in cuts.items()}, "int")]
        below = F.when(chosen < _look_up({k: cut for k, (_, cut) in cuts.items()}, "double"), 0).otherwise(1)
        points = points.withColumn("_node", F.when(F.col("_node").isin(open_), F.col("_node") * 2 + below).otherwise(F.col("_node")))
        for node in open_:
            first, n = names.pop(node)
            names |= {2 * node: (first, n // 2), 2 * node + 1: (first + n // 2, n - n // 2)}
        points = points.checkpoint(eager=True)
    leaf = _look_up({node: first for node, (first, _) in names.items()}, "int")
    return points.withColumn("leaf", leaf).drop("_axes", "_node")


def _look_up(values: dict, kind: str) -> Column:
    """The value for each row's node, from one entry per node."""
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.create_map(*pairs)[F.col("_node")].cast(kind)


def _cuts(points: DataFrame, names: dict, whole: list[float], weight: str, slack: float) -> dict[int, tuple[int, float]]:
    """For each node its widest axis, and the value below which its left side's share of the weight lies."""
    axes = range(len(whole))
    seen = points.groupBy("_node").agg(F.sum(weight), *[f(F.col("_axes")[i]) for i in axes for f in (F.min, F.max)]).collect()
    search, cuts = {}, {node: (0, 0.0) for node, (_, n) in names.items() if n > 1}
    for node, total, *ends in seen:
        axis = max(axes, key=lambda i: (ends[2 * i + 1] - ends[2 * i]) / whole[i])
        n = names[node][1]
        search[node] = [axis, ends[2 * axis], math.nextafter(ends[2 * axis + 1], math.inf), total * (n // 2) / n]
    while search:
        low, high = (_look_up({k: s[i] for k, s in search.items()}, "double") for i in (1, 2))
        value = F.col("_axes")[_look_up({k: s[0] for k, s in search.items()}, "int")]
        inside = points.where(F.col("_node").isin(list(search)) & (value >= low) & (value < high))
        bins = inside.groupBy("_node", F.least(F.floor((value - low) / (high - low) * BINS), F.lit(BINS - 1)).alias("bin")).agg(
            F.sum(weight).alias("held")).collect()
        held = {(r["_node"], r["bin"]): r["held"] for r in bins}
        for node, (axis, low_, high_, wanted) in list(search.items()):
            step, k = (high_ - low_) / BINS, 0
            while k < BINS - 1 and wanted >= held.get((node, k), 0):
                wanted -= held.get((node, k), 0)
                k += 1
            weight_here = held.get((node, k), 0)
            start, end = low_ + k * step, low_ + (k + 1) * step
            if min(wanted, weight_here - wanted) <= slack or end - start <= abs(end) * 1e-15 or step < 1e-7:
                cuts[node] = axis, start if wanted <= weight_here - wanted else end
                del search[node]
            else:
                search[node] = [axis, start, end, wanted]
    return cuts


def with_slots(rows: DataFrame, group: str, order: list[str], slot_rows: int = SLOT_ROWS) -> DataFrame:
    """Add ``slot``, numbering the rows of each ``group`` from 0 without gaps.

    Rows are dealt by a hash of the ``order`` columns into buckets of about ``slot_rows``
    rows, numbered within each bucket, and moved up by the rows of the buckets before.
    """
    n = max(8, math.ceil(rows.count() / slot_rows))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(n)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows")).select(
        group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return dealt.withColumn("_place", place).join(offsets, [group, "_bucket"]).withColumn(
        "slot", (F.col("_offset") + F.col("_place")).cast("long")).select(*rows.columns, "slot")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Eight shards of near-equal bytes over length, source and id, with a place for each document.

    A document weighs the bytes of its text and one more.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.crc32("source").alias("source"))
    placed = kd_leaves(docs, ["size", "source", "doc_id"], "size", shards, spread_by=["doc_id", "text_crc32"])
    slots = with_slots(placed, "leaf", ["doc_id", "text_crc32", "size"])
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("leaf").alias("shard"), "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
