"""Token counts of a byte-level BPE vocabulary, without keeping the tokens.

Distinct pieces of a batch lie one after another in one array of symbols. In each
step every piece finds its adjacent pair of lowest rank and merges all occurrences
of it at once; pieces without a known pair are finished. The symbols that survive
are the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import pre_tokenizers

from tunestar.llm.pretokens import PATTERN, PieceIndex, read_bytes
from tunestar.llm.words import text_slices

# The tokenizer library's letter tables are older than those of the regex library.
# Texts with characters outside these long-settled ranges are split by the library itself.
_SETTLED = regex.compile(r"[\u0000-\u0557\u2000-\u2070\u20a0-\u20bf]*")
_find = regex.compile(PATTERN).findall


class MergeRanks:
    """The merges of a tokenizer file as arrays sorted by pair."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.rank, self.merged = keys[order], order, pairs[order, 2]
        # The alphabet of the file: printable bytes stand for themselves, the others for 256, 257, ...
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.bytes = np.array([vocabulary[letters[b]] for b in range(256)], np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    def count(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of each non-empty piece."""
        encoded = [p.encode() for p in pieces]
        sizes = np.array([len(p) for p in encoded])
        symbol = self.bytes[np.frombuffer(b"".join(encoded), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        total = np.zeros(len(pieces), np.int64)
        never = np.int64(len(self.keys))
        while len(symbol):
            pair = symbol[:-1] << 32 | symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), never - 1)
            known = (self.keys[at] == pair) & (piece[:-1] == piece[1:])
            rank = np.append(np.where(known, self.rank[at], never), never)
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            lengths = np.diff(first, append=len(piece))
            lowest = np.minimum.reduceat(rank, first)
            ended = lowest == never
            total[piece[first[ended]]] = lengths[ended]
            # In a run such as "aaaa" every other pair merges, from the left.
            index = np.arange(len(piece))
            hit = (rank == np.repeat(lowest, lengths)) & (rank < never)
            hit &= (index - np.maximum.accumulate(np.where(hit, -1, index))) % 2 == 1
            where = np.flatnonzero(hit)
            symbol[where] = self.merged[at[where]]
            keep = np.repeat(~ended, lengths)
            keep[where + 1] = False
            symbol, piece = symbol[keep], piece[keep]
        return total


_counters: dict[bytes, tuple[MergeRanks, PieceIndex]] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` to ``docs``, counted in the whole ``text``; a null text has none.

    ``tokenizer_path`` is a byte-level BPE definition in JSON, read on the driver. Its
    special tokens count as one token wherever a text spells them. All other columns
    stay; an older ``n_tokens`` is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))
    docs = docs.select(*[c for c in docs.columns if c != "n_tokens"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            parts = [_count(definition.value, texts.slice(a, b - a)) for a, b in text_slices(texts, 1 << 20)]
            counts = np.concatenate(parts or [np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts)], [*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(count, StructType([*docs.schema.fields, StructField("n_tokens", LongType())]))


def _count(definition: bytes, texts: pa.Array) -> np.ndarray:
    if definition not in _counters:
        _counters.clear()
        ranks = MergeRanks(definition)
        _counters[definition] = ranks, PieceIndex(ranks.count)
    ranks, index = _counters[definition]
    own = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    special = regex.compile("|".join(map(regex.escape, sorted(ranks.special, key=len, reverse=True))) or r"(?!)")

    def split(text: str) -> list[str]:
        if _SETTLED.fullmatch(text):
            return _find(text)
        return [text[a:b] for _, (a, b) in own.pre_tokenize_str(text)]

    plain = texts.fill_null("").to_pylist()
    extra = np.array([len(special.findall(t)) for t in plain])
    parts = [special.split(t) if n else [t] for t, n in zip(plain, extra)]
    tokens, pieces = index.look_up([p for part in parts for p in part], split)
    values = np.concatenate([[0], np.cumsum(tokens)])
    ends = np.concatenate([[0], np.cumsum(pieces)])[np.cumsum([0, *map(len, parts)])]
    return np.diff(values[ends]) + extra


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
