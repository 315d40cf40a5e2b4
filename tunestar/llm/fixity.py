"""Fixity of web archives: find damaged records by comparing hash trees of two replicas.

A replica is a set of archive files, each a sequence of records at known offsets. Records
are hashed with their offset and length. Equal ranges of offsets are hashed together, level
by level, up to one root per file. The audit compares roots and opens only ranges that
differ, so an intact file costs one comparison and a damaged one a few per level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.session import checkpoint_dir

RANGE_BITS = 16
FAN_BITS = 4


def archive_records(pages: DataFrame, pages_per_file: int = 1000) -> DataFrame:
    """``pages(page_id, url, html)`` as archive records: ``file``, ``offset``, ``length``, ``record``.

    A file takes the pages of ``pages_per_file`` consecutive ids in order of id, url and content.
    Records follow the WARC 1.0 format, type resource. A null page is an empty record; a null url
    leaves its header out; pages without an id go to files of their own by url.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    name = F.concat(F.lit("<urn:sha256:"), F.sha2(body, 256), F.lit(">"))
    head = F.concat_ws("\r\n", F.lit("WARC/1.0"), F.lit("WARC-Type: resource"), F.concat(F.lit("WARC-Record-ID: "), name),
                       F.concat(F.lit("WARC-Target-URI: "), F.col("url")), F.lit("Content-Type: text/html"),
                       F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")), F.lit("\r\n"))
    by_url = F.concat(F.lit("unnumbered-"), F.pmod(F.xxhash64("url", "html"), F.lit(1024)))
    file = F.coalesce(F.floor(F.col("page_id") / pages_per_file).cast("string"), by_url)
    records = pages.select(F.concat(F.lit("pages-"), file, F.lit(".warc")).alias("file"), "page_id",
                           F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"))
    before = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    length = F.octet_length("record").cast("long")
    return records.select("file", F.coalesce(F.sum(length).over(before), F.lit(0)).alias("offset"), length.alias("length"), "record")


def damaged_records(replica: DataFrame, other: DataFrame) -> DataFrame:
    """Records in which two replicas differ, as ``(file, offset, length, other_length, state)``.

    Both come as ``(file, offset, length, record)``. ``state`` is ``changed``, ``missing`` (from
    ``other``) or ``added`` (only in ``other``); a length is null where there is no record. Several
    records at one offset are compared as one. Null records count as empty.
    """
    checkpoint_dir(replica.sparkSession)
    one, two = _leaves(replica), _leaves(other)
    ends = [t.agg(F.max("offset")).first()[0] or 0 for t in (one, two)]
    top = max(0, -(-(max(ends).bit_length() - RANGE_BITS) // FAN_BITS))
    trees = [_tree(t, top) for t in (one, two)]
    open_ = None
    for level in range(top, -1, -1):
        a, b = (tree[level] for tree in trees)
        if open_ is not None:
            a, b = (_below(side, open_, F.shiftright("range", FAN_BITS)) for side in (a, b))
        open_ = _differing(a, b, ["file", "range"]).select("file", "range").checkpoint(eager=True)
    a, b = (_below(side, open_, F.shiftright("offset", RANGE_BITS)) for side in (one, two))
    state = F.when(F.col("other_hash").isNull(), "missing").when(F.col("hash").isNull(), "added").otherwise("changed")
    return _differing(a, b, ["file", "offset"]).select("file", "offset", "length", "other_length", state.alias("state"))


def _below(side: DataFrame, ranges: DataFrame, parent: Column) -> DataFrame:
    """The rows of ``side`` whose ``parent`` is one of ``ranges``."""
    named = ranges.withColumnRenamed("range", "_parent")
    return side.withColumn("_parent", parent).join(named, ["file", "_parent"], "left_semi").drop("_parent")


def _joined(hashes: str, order: str) -> Column:
    """One hash of the ``hashes`` of a group, in the order of ``order``."""
    rows = F.array_sort(F.collect_list(F.struct(order, hashes)))
    return F.sha2(F.array_join(F.transform(rows, lambda r: F.concat_ws(":", r[order], r[hashes])), ","), 256)


def _leaves(replica: DataFrame) -> DataFrame:
    hashed = replica.select("file", "offset", "length", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("content"))
    return hashed.groupBy("file", "offset").agg(F.sum("length").alias("length"), _joined("content", "length").alias("hash")).checkpoint(
        eager=True)


def _tree(leaves: DataFrame, top: int) -> list[DataFrame]:
    """Hashes of offset ranges, from the finest level to one range per file."""
    levels = [leaves.groupBy("file", F.shiftright("offset", RANGE_BITS).alias("range")).agg(_joined("hash", "offset").alias("hash"))]
    for _ in range(top):
        below = levels[-1].withColumnRenamed("range", "child")
        levels.append(below.groupBy("file", F.shiftright("child", FAN_BITS).alias("range")).agg(_joined("hash", "child").alias("hash")))
    return levels


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose hashes differ, or that only one side has."""
    other = b.withColumnsRenamed({"hash": "other_hash", "length": "other_length"})
    return a.join(other, keys, "full").where(~F.col("hash").eqNullSafe(F.col("other_hash")))
