"""The prefix trie of conversations: which share how many first turns, and what that sharing saves.

A node is a distinct sequence of first turns. Conversations that start with it are its members. A server
that keeps the state of a prefix works through the node's last turn once instead of once per member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.joins import broadcast_if_small
from tunestar.llm.prefix_keys import NOTHING, prefix_keys
from tunestar.llm.tree_totals import subtree_totals

BUSY = 10_000


def turn_elements(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` -> the elements that ``prefix_keys`` takes; rows without a conv_id go.

    A null role or text counts as empty. An element weighs the characters of its text.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("sequence"), F.col("turn").alias("position"), F.xxhash64(F.lit(1), *said).alias("a"),
        F.xxhash64(F.lit(2), *said).alias("b"), F.length(said[1]).cast("long").alias("weight"))


def prefix_trie(elements: DataFrame, sequences: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``elements`` (see ``prefix_keys``) and where each sequence ends.

    ``sequences(sequence)`` may name sequences without elements; they end at the root. Nodes have ``node``,
    ``parent`` (null for the root), ``first`` (the smallest sequence that starts with it), ``parent_first``,
    ``depth``, ``members``, ``children``, ``leaves`` (childless nodes at or below it) and ``saved`` (summed over
    it and all below it: members but one, times the weight of the last element). Ends have ``node, sequence``.
    Repeated rows are repeated elements. Without any sequence there is no node.
    """
    rows = prefix_keys(elements).checkpoint(eager=True)
    named = rows.select("sequence") if sequences is None else rows.select("sequence").unionByName(sequences.select(F.col("sequence").cast("long")))
    everyone = named.distinct()
    root = everyone.agg(F.min("sequence").alias("first"), F.count("*").alias("members")).where("members > 0").select(
        F.lit(NOTHING).alias("node"), F.lit(None).cast("binary").alias("parent"), "first", F.lit(0).cast("long").alias("depth"), "members", F.lit(0).cast("long").alias("weight"))
    nodes = rows.groupBy("node").agg(F.min("parent").alias("parent"), F.min("sequence").alias("first"), F.min("place").alias("depth"),
                                     F.count("*").alias("members"), F.min("weight").alias("weight")).unionByName(root)
    nodes = nodes.checkpoint(eager=True)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    nodes = nodes.join(children, "node", "left").withColumn("children", F.coalesce("children", F.lit(0))).checkpoint(eager=True)

    totals = subtree_totals(nodes.select("node", "parent", F.col("children").alias("n_children"), (F.col("children") == 0).cast("long").alias("leaves"),
                                         ((F.col("members") - 1) * F.col("weight")).alias("saved")), ["leaves", "saved"])
    # Parents with very many children are few, so their children need not meet in one task.
    parents = nodes.where("children > 0").select(F.col("node").alias("parent"), F.col("first").alias("parent_first"), "children")
    busy = broadcast_if_small(parents.where(F.col("children") > BUSY).drop("children"))
    marked = nodes.join(busy, "parent", "left")
    found = marked.where("parent_first is not null or parent is null").unionByName(
        marked.where("parent_first is null and parent is not null").drop("parent_first").join(parents.where(F.col("children") <= BUSY).drop("children"), "parent"))
    ends = rows.groupBy("sequence").agg(F.max(F.struct("place", "node")).alias("end")).select("sequence", "end.node")
    ends = everyone.join(ends, "sequence", "left").select(F.coalesce("node", F.lit(NOTHING)).alias("node"), "sequence")
    return found.drop("weight").join(totals, "node"), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``ends(node, sequence)`` -> ``(node, digest)``: SHA-256 of the node's ascending sequences, joined by commas.

    A node with very many sequences is written in several tasks first; one task then only reads the joined numbers.
    """
    runs = ends.repartitionByRange("node", "sequence").sortWithinPartitions("node", "sequence").mapInArrow(
        _written, "node binary, first long, numbers string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, digest string")


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, numbers = batch.column("node").to_pylist(), batch.column("sequence").to_pylist()
        starts = [i for i, node in enumerate(nodes) if not i or node != nodes[i - 1]]
        texts = [",".join(map(str, numbers[a:b])) for a, b in zip(starts, [*starts[1:], len(nodes)])]
        yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in starts], pa.binary()), pa.array([numbers[i] for i in starts], pa.int64()),
                                          pa.array(texts, pa.string())], ["node", "first", "numbers"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for now, numbers in zip(batch.column("node").to_pylist(), batch.column("numbers").to_pylist()):
            if now == node:
                digest.update(b"," + numbers.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = now, hashlib.sha256(numbers.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], kind) for k, kind in enumerate((pa.binary(), pa.string()))], ["node", "digest"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "digest"])
