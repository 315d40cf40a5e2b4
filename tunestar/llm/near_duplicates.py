"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

Two documents link when ``100 * |A & B| >= percent * |A | B|``. The result is the
connected component of each document; every link between different texts counts.

1. Documents with equal sets are folded onto one of them.
2. Families. Similar sets differ in few tokens, so when the token space is cut into
   more ranges than that, some range holds the same tokens in both. Every set emits
   one key per range; sets that share a key belong to one family. Keys cover several
   tokens each, so common passages rarely tie unrelated documents together. Large sets
   emit only ``RANGES`` of their ranges. Each of those is equal in both sets with a
   chance above one half, so two similar sets miss each other less than once in 10^9.
3. Each document goes to its one family's task, where a signature tree
   (``signature_tree``) finds the links. A family above ``BLOCK_TOKENS`` is first split
   into those members that bitmaps allow to be similar. What is still as large is
   compared with its smallest member. Documents that link to it are one component
   already; only the others are compared with the whole family, in a grid of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.joins import broadcast_if_small
from tunestar.llm.signature_tree import LEADERS, Sets, link, similar
from tunestar.llm.steps import released
from tunestar.llm.words import distinct, mix, shingle_sets, text_slices
from tunestar.operators.graph import component_links
from tunestar.session import checkpoint_dir

BLOCK_TOKENS = 4_000_000
RANGES = 32
BITS = 2048
BIN_ROWS = 1 << 14
PAIRS = 1 << 15
_RESEEDS = 8
_NO_ID = 1 << 62  # rows without an id get stand-in ids from here on


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, n_shingles, component_id)``, one row per row.

    ``component_id`` is the smallest id that links reach. Upper and lower case of
    A-Z are alike. Fewer than ``words`` words form one shingle; a text that is
    null, empty or blank has no shingles and no links. Rows that share an id are
    one document with several texts. A null id keeps its row and can link, but
    never names a component. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    stand_in = F.lit(_NO_ID) + F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(_NO_ID - 1))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), stand_in).alias("node"), "text")
    keyed = texts.mapInArrow(
        lambda batches: _keys(batches, words, percent), "doc_id long, node long, size long, digest binary, keys array<long>"
    ).checkpoint(eager=True)
    folded = keyed.where("size > 0").groupBy("digest").agg(F.min("node").alias("first"))
    same = keyed.where("size > 0").select("digest", "node").distinct().join(folded, "digest")
    copies = same.where(F.col("node") != F.col("first")).select(F.col("node").alias("src"), F.col("first").alias("dst"))

    # Dealt by key once, for both the grouping and the join.
    chosen = keyed.where("size > 0").join(folded.withColumnRenamed("first", "node"), ["digest", "node"]).select(
        "node", F.explode("keys").alias("key")).repartition("key")
    shared = chosen.groupBy("key").agg(F.min("node").alias("dst"), F.max("node").alias("_last")).where("dst < _last")
    ties = chosen.join(shared, "key").select("node", "key", "dst").checkpoint(eager=True)
    families = component_links(ties.select(F.col("node").alias("src"), "dst").distinct())
    links = _family_links(texts, keyed, folded, ties, families, words, percent, block_tokens)

    reached = component_links(links.unionByName(copies))
    named = keyed.join(reached, keyed.node == reached.src, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("dst", "node").alias("component_id")
    )
    return named.withColumn("component_id", F.when(F.col("component_id") < _NO_ID, F.col("component_id")))


def _family_links(texts: DataFrame, keyed: DataFrame, folded: DataFrame, ties: DataFrame, families: DataFrame, words: int, percent: int,
                  block_tokens: int) -> DataFrame:
    """Links ``(src, dst)`` that connect what is similar within each family."""
    sets = keyed.join(folded.select("digest", F.col("first").alias("node")), ["digest", "node"]).select("node", "digest", "size")
    listed = _members(sets, families).checkpoint(eager=True)
    chained = listed.where(F.col("family_size") > block_tokens).checkpoint(eager=True)
    if chained.limit(1).count():
        rest = listed.where(F.col("family_size") <= block_tokens)
        listed = rest.unionByName(_members(sets, component_links(_possible_links(texts, ties, chained, words, percent)))).checkpoint(eager=True)

    def texts_of(chosen: DataFrame) -> DataFrame:
        return texts.select("node", "text").join(broadcast_if_small(chosen), "node")

    def sets_of(chosen: DataFrame) -> DataFrame:
        return texts_of(chosen).mapInArrow(lambda batches: _sets(batches, words), "family long, node long, size long, tokens binary")

    small = sets_of(listed.where(F.col("family_size") <= block_tokens)).select(
        "family", F.lit(0).alias("part"), "node", "tokens", F.lit(True).alias("open"))
    blocks = small
    large = listed.where(F.col("family_size") > block_tokens)
    led = None
    if large.limit(1).count():
        # One set for each large family, of which there are few.
        leaders = texts.sparkSession.sparkContext.broadcast(
            {r["family"]: r["leader"] for r in sets_of(large.where("node = family")).groupBy("family").agg(F.min("tokens").alias("leader")).collect()})
        marked = texts_of(large).mapInArrow(
            lambda batches: _compare_leader(_sets(batches, words), leaders.value, percent),
            "family long, node long, size long, tokens binary, open boolean").checkpoint(eager=True)
        led = marked.where("not open and node != family").select(F.col("node").alias("src"), F.col("family").alias("dst"))
        grid = marked.groupBy("family").agg(
            F.ceil(F.sum(F.when(F.col("open"), F.col("size"))) / block_tokens).cast("int").alias("rest"),
            F.ceil(F.sum("size") / block_tokens).cast("int").alias("all"),
        ).where("rest > 0")
        placed = marked.join(F.broadcast(grid), "family") if grid.count() < 10_000 else marked.join(grid, "family")
        column = F.pmod(F.xxhash64("node"), F.col("all"))
        row = F.pmod(F.xxhash64("node", F.lit(1)), F.col("rest"))
        across = placed.select("family", F.explode(F.expr("sequence(0, rest - 1)")).alias("r"), column.alias("c"), "node",
                               "tokens", F.lit(False).alias("open"), "all")
        down = placed.where("open").select("family", row.alias("r"), F.explode(F.expr("sequence(0, all - 1)")).alias("c"),
                                           "node", "tokens", "open", "all")
        blocks = small.unionByName(across.unionByName(down).select(
            "family", (F.col("r") * F.col("all") + F.col("c") + 1).cast("int").alias("part"), "node", "tokens", "open"))
    found = blocks.groupBy("family", "part").applyInPandas(lambda frame: _link_block(frame, percent), "src long, dst long")
    return found if led is None else found.unionByName(led)


def _members(sets: DataFrame, families: DataFrame) -> DataFrame:
    """``(node, digest, size, family, family_size)`` of the sets in ``families(src, dst)``."""
    heads = families.select(F.col("dst").alias("node"), F.col("dst").alias("family")).distinct()
    members = families.select(F.col("src").alias("node"), F.col("dst").alias("family")).unionByName(heads)
    listed = sets.join(members, "node").distinct()
    return listed.join(listed.groupBy("family").agg(F.sum("size").alias("family_size")), "family").select("node", "digest", "size", "family", "family_size")


def _possible_links(texts: DataFrame, ties: DataFrame, chained: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(src, dst)`` that connect all members of large families that can be similar.

    Chance keys chain unrelated documents into families that grow with the corpus. Similar sets share a key
    themselves, so here only sets with a key in common are compared, by small bitmaps.
    """
    bitmaps = texts.select("node", "text").join(broadcast_if_small(chained), "node").mapInArrow(
        lambda batches: _bitmaps(_sets(batches, words)), "node long, size long, bits binary")
    tied = ties.select("node", "key").join(broadcast_if_small(chained.select("node").distinct()), "node", "left_semi").distinct().checkpoint(eager=True)
    bins = tied.count() // BIN_ROWS + 1
    return tied.join(bitmaps, "node").groupBy(F.pmod("key", F.lit(bins)).alias("bin")).applyInArrow(
        lambda rows: _compatible(rows, percent), "src long, dst long").distinct()


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A bitmap of each set. A bit tells whether an odd number of tokens hash to it, so two bitmaps never differ in
    more bits than their sets differ in tokens.
    """
    for batch in batches:
        bits = [np.packbits(np.bincount((np.frombuffer(tokens.as_buffer(), np.uint64) & np.uint64(BITS - 1)).view(np.int64), minlength=BITS) & 1 > 0).tobytes()
                for tokens in batch.column("tokens")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("size"), pa.array(bits, pa.binary())], ["node", "size", "bits"])


def _compatible(rows: pa.Table, percent: int) -> pa.Table:
    """Links between sets with a common key whose sizes and bitmaps allow them to be similar, enough to connect all of these."""
    rows = rows.sort_by([("key", "ascending"), ("node", "ascending")])
    key, node, size = (rows.column(c).to_numpy() for c in ("key", "node", "size"))
    bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint64).reshape(len(rows), -1)
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    count = np.diff(first, append=len(key))
    end = np.repeat(first + count, count)
    at, found = np.arange(len(key)), []

    def fitting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fits = np.zeros(len(a), bool)
        for k in range(0, len(a), PAIRS):
            x, y = a[k: k + PAIRS], b[k: k + PAIRS]
            differ = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64)
            fits[k: k + PAIRS] = (differ * (100 + percent) <= (size[x] + size[y]) * (100 - percent)) & (
                np.minimum(size[x], size[y]) * 100 >= np.maximum(size[x], size[y]) * percent)
        found.append(np.unique(np.stack([node[a[fits]], node[b[fits]]], 1), axis=0))
        return a[fits], b[fits]

    # The first few sets of a key that are still alone are compared with all others; that settles groups of near copies.
    label, fresh = at.copy(), np.ones(len(at), bool)
    for _ in range(LEADERS):
        leader = np.repeat(np.minimum.reduceat(np.where(fresh, at, len(at)), first), count)
        fresh &= leader != at
        open_ = np.flatnonzero(fresh)
        a, b = fitting(open_, leader[open_])
        label[a], fresh[a] = b, False
    after = end - at - 1
    for part in np.split(at, np.flatnonzero(np.diff(np.cumsum(after) // PAIRS)) + 1):
        a = np.repeat(part, after[part])
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after[part]) - after[part], after[part])
        apart = label[a] != label[b]
        fitting(a[apart], b[apart])
    links = np.unique(np.concatenate(found), axis=0)
    links = links[links[:, 0] != links[:, 1]]
    return pa.table({"src": links[:, 0], "dst": links[:, 1]})


def _digest(tokens: np.ndarray) -> bytes:
    return blake2b(tokens.tobytes(), digest_size=12).digest()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in pieces of a few megabytes of text, as sets are larger than their texts."""
    for batch in released(batches):
        for a, b in text_slices(batch.column("text")):
            yield batch.slice(a, b - a)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The sets of texts whose digest is the one looked for; an id can have other texts too."""
    for batch in _parts(batches):
        sets = list(shingle_sets(batch.column("text"), words))
        wanted = batch.column("digest").to_pylist()
        tokens = pa.array([s.tobytes() if _digest(s) == d else None for s, d in zip(sets, wanted)], pa.binary())
        out = pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("family", "node", "size")), tokens], ["family", "node", "size", "tokens"])
        yield out.filter(tokens.is_valid())


def _keys(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        sets = list(shingle_sets(batch.column("text"), words))
        digests = [_digest(s) for s in sets]
        keys = [family_keys(s, percent) for s in sets]
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("node"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys or [np.zeros(0, np.int64)])))],
            ["doc_id", "node", "size", "digest", "keys"])


def _class_start(c: int) -> int:
    """The smallest set size of a size class; classes grow by half."""
    return c if c < 4 else int(4 * 1.5 ** (c - 4))


@lru_cache(512)
def _ranges(c: int, percent: int) -> tuple[int, np.ndarray]:
    """How many ranges are equal in similar sets of this class at least, and the bounds of the
    ranges. With 0, the bounds are those of a share of many ranges."""
    differ = (100 - percent) * 2 * (_class_start(c + 1) - 1) // (100 + percent)
    n = differ + 1 + (differ // 8 + 2 if differ else 0)
    if n <= RANGES:
        return n - differ, (np.arange(n) * (2.0 ** 64 / n)).astype(np.uint64)
    return 0, (np.arange(RANGES + 1) * (2.0 ** 64 / (differ * 3 // 2))).astype(np.uint64)


def family_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set, of which any two similar sets share at least one.

    A pair meets in the size class of its larger set, so a set also emits keys for the
    next classes that a similar set can be in. If a set has as many empty ranges as need
    to be equal, those could be the equal ones; it then emits further keys with the tokens
    scrambled anew.
    """
    size = len(tokens)
    if not size:
        return np.zeros(0, np.int64)
    c = 1
    while _class_start(c + 1) <= size:
        c += 1
    keys = []
    while _class_start(c) * percent <= 100 * size:
        equal, bounds = _ranges(c, percent)
        values = tokens
        for seed in range(_RESEEDS):
            first = np.searchsorted(values, bounds)
            if not equal:
                values, first = values[: first[-1]], first[:-1]
            filled = np.diff(first, append=len(values)) > 0
            if filled.any():
                sums = np.add.reduceat(mix(values), first[filled])
                keys.append(mix(sums + mix((np.flatnonzero(filled) << 16 | c << 4 | seed).astype(np.uint64))))
            if not equal or len(bounds) - filled.sum() < equal:
                break
            values = np.sort(mix(values + np.uint64(seed + 1)))
        else:
            keys.append(mix(np.array([c], np.uint64)))
        c += 1
    return distinct(np.concatenate(keys or [tokens[:1]])).view(np.int64)


def _compare_leader(batches: Iterator[pa.RecordBatch], leaders: dict[int, bytes], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        still = []
        for tokens, family in zip(batch.column("tokens"), batch.column("family").to_pylist()):
            a, b = np.frombuffer(tokens.as_buffer(), np.uint64), np.frombuffer(leaders[family], np.uint64)
            still.append(not similar(Sets([a]).common(b, np.zeros(1, np.int64))[0], len(a), len(b), percent))
        yield batch.append_column("open", pa.array(still, pa.bool_()))


def _link_block(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    sets = Sets([np.frombuffer(t, np.uint64) for t in frame["tokens"]])
    nodes = frame["node"].to_numpy()
    label = link(sets, percent, None if frame["open"].all() else frame["open"].to_numpy())
    found = pd.DataFrame({"src": nodes, "dst": nodes[label]})
    return found[found["src"] != found["dst"]].drop_duplicates()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents``: runs of 4 words, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
