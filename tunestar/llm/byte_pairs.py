"""Byte-level BPE encoding and decoding, as recursive queries inside each task.

Spark deals out the texts; a task holds an in-memory DuckDB database with the merge
table. A recursive query keeps one row per token and position of the distinct pieces,
joins neighbours to the merge table and contracts pairs of lowest rank until no piece
has one left. An ordered aggregation of the tokens' bytes decodes ids again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from contextlib import closing

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tunestar.llm.pretokens import PieceIndex, read_bytes
from tunestar.llm.steps import released
from tunestar.llm.words import text_slices

SHORT_PIECE = 64
MEMORY = "400MB"  # of a task's database

# ``spot`` is the piece's number in the high half and the token's byte offset in the low half.
_PAIRS = """
    neighbours AS (SELECT spot, tokens.id, lead(tokens.id) OVER w AS next_id, lead(spot) OVER w AS next_spot
                   FROM tokens WHERE NOT done WINDOW w AS (ORDER BY spot)),
    pairs AS (SELECT n.spot, n.id, n.next_spot, m.id AS merged
              FROM neighbours n LEFT JOIN merges m
              ON m.first_id = n.id AND m.second_id = n.next_id AND n.next_spot >> 32 = n.spot >> 32)"""

# One merge per piece and step: the leftmost pair of lowest rank.
CONTRACT_SHORT_SQL = f"""
WITH RECURSIVE tokens(spot, id, done) AS (
    SELECT spot, id, false FROM symbols
    UNION ALL
    (WITH {_PAIRS},
    best AS (SELECT spot >> 32 AS piece, min(merged::BIGINT << 32 | (spot & 4294967295)) AS pick,
                    arg_min(next_spot, merged::BIGINT << 32 | (spot & 4294967295)) AS gone
             FROM pairs GROUP BY 1)
    SELECT p.spot, CASE WHEN (pick & 4294967295) = (p.spot & 4294967295) THEN (pick >> 32)::INT ELSE p.id END, pick IS NULL
    FROM pairs p JOIN best b ON b.piece = p.spot >> 32 WHERE gone IS DISTINCT FROM p.spot))
SELECT (spot >> 32)::INT AS piece, list(id ORDER BY spot) AS ids FROM tokens WHERE done GROUP BY 1 ORDER BY 1"""

# The same for long pieces: all pairs of lowest rank at once, every other one within a run such as "aaaa".
CONTRACT_LONG_SQL = f"""
WITH RECURSIVE tokens(spot, id, done) AS (
    SELECT spot, id, false FROM symbols
    UNION ALL
    (WITH {_PAIRS},
    best AS (SELECT spot >> 32 AS piece, min(merged) AS pick FROM pairs GROUP BY 1),
    hits AS (SELECT spot, p.id, next_spot, pick, coalesce(merged = pick, false) AS hit
             FROM pairs p JOIN best b ON b.piece = p.spot >> 32),
    taken AS (SELECT *, hit AND (spot - coalesce(max(CASE WHEN NOT hit THEN next_spot END) OVER (ORDER BY spot), 0))
                                // (next_spot - spot) % 2 = 0 AS take FROM hits),
    joined AS (SELECT *, coalesce(lag(take) OVER (ORDER BY spot), false) AS gone FROM taken)
    SELECT spot, CASE WHEN take THEN pick ELSE id END, pick IS NULL FROM joined WHERE NOT gone))
SELECT (spot >> 32)::INT AS piece, list(id ORDER BY spot) AS ids FROM tokens WHERE done GROUP BY 1 ORDER BY 1"""

DECODE_SQL = """
SELECT text, unhex(string_agg(hex, '')) AS bytes
FROM (SELECT text, hex FROM given JOIN vocabulary USING (id) ORDER BY text, place) GROUP BY text ORDER BY text"""


class BytePairs:
    """A rank file loaded into an in-memory database."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        ranks = self.ranks
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY})
        words = pa.table({"id": np.fromiter(ranks.values(), np.int32), "hex": [t.hex() for t in ranks]})
        self.db.register("words", words)
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM words")
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.index = PieceIndex(self._learn)
        self.known = np.zeros(0, np.int32)  # the ids of all pieces in the index, one after another
        self.can_merge = False  # decoding alone needs no merge table

    def close(self) -> None:
        """Free the database and the index, which refers back to this object."""
        self.db.close()
        del self.index, self.known

    def _table(self, name: str, columns: tuple[str, ...], values: np.ndarray) -> None:
        self.db.register("rows", pa.table(dict(zip(columns, values))))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Encode new pieces; the number of each is its place in ``known`` and its length."""
        if not self.can_merge:
            ranks = self.ranks
            merges = np.fromiter((n for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
                                  for n in (ranks[t[:i]], ranks[t[i:]], r)), np.int32)
            self._table("merges", ("first_id", "second_id", "id"), merges.reshape(-1, 3).T)
            self.can_merge = True
        if not len(self.index.values):
            self.known = self.known[:0]
        encoded = [p.encode() for p in pieces]
        sizes = np.array([len(p) for p in encoded])
        span = np.zeros(len(pieces), np.int64)
        for chosen, query in ((sizes <= SHORT_PIECE, CONTRACT_SHORT_SQL), (sizes > SHORT_PIECE, CONTRACT_LONG_SQL)):
            at = np.flatnonzero(chosen)
            if not len(at):
                continue
            n = sizes[at]
            place = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
            ids = self.bytes[np.frombuffer(b"".join([encoded[i] for i in at]), np.uint8)]
            self.db.register("symbols", pa.table({"spot": np.repeat(np.arange(len(at)), n) << 32 | place, "id": ids}))
            found = self.db.sql(query).to_arrow_table()["ids"].combine_chunks()
            cuts = found.offsets.to_numpy().astype(np.int64)
            span[at] = (len(self.known) + cuts[:-1]) << 32 | np.diff(cuts)
            self.known = np.concatenate([self.known, found.values.to_numpy()[: cuts[-1]]])
        return span

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        span, pieces = self.index.look_up(texts)
        start, size = span >> 32, span & 0xFFFFFFFF
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.known[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
        cuts = ends[np.concatenate([[0], np.cumsum(pieces)])]
        return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for."""
        sizes = np.diff(ids.offsets.to_numpy())
        flat = ids.flatten().to_numpy(False)
        self.db.register("given", pa.table({"text": np.repeat(np.arange(len(ids), dtype=np.int32), sizes),
                                            "place": np.arange(len(flat), dtype=np.int32), "id": flat}))
        found = self.db.sql(DECODE_SQL).to_arrow_table()
        whole = np.full(len(ids), None, object)
        whole[:] = b""
        whole[found["text"].to_numpy()] = found["bytes"].to_pylist()
        return pa.array(whole, pa.binary())


def encode_texts(docs: DataFrame, rank_path: str) -> DataFrame:
    """Add ``ids``, the tokens of each whole ``text``; a null or empty text has none.

    ``rank_path`` is a file of base64 tokens and ranks, read on the driver. Strings that
    look like special tokens are ordinary text. Other columns stay; an older ``ids`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_bytes(rank_path))
    docs = docs.select(*[c for c in docs.columns if c != "ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(BytePairs(ranks.value)) as pairs:
            for batch in released(batches):
                for a, b in text_slices(batch.column("text")):
                    part = batch.slice(a, b - a)
                    ids = pairs.encode(part.column("text").fill_null("").to_pylist())
                    yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField("ids", ArrayType(IntegerType()))]))


def decode_ids(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``ids``; null or empty ids give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_bytes(rank_path))
    encoded = encoded.select(*[c for c in encoded.columns if c != "decoded"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(BytePairs(ranks.value)) as pairs:
            for batch in released(batches):
                sizes = pa.compute.fill_null(pa.compute.list_value_length(batch.column("ids")), 0).to_numpy(False)
                start = 0
                while start < len(batch):
                    fits = max(1, int(np.searchsorted(np.cumsum(sizes[start:]), 1 << 19, side="right")))
                    part = batch.slice(start, fits)
                    ids = pa.array(part.column("ids").to_pylist(), pa.list_(pa.int32())) if part.column("ids").null_count else part.column("ids")
                    start += fits
                    yield pa.RecordBatch.from_arrays([*part.columns, pairs.decode(ids)], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        ids = batch.column("ids")
        cuts, flat = ids.offsets.to_numpy(), ids.values.to_numpy(False).astype("<u4")
        digests = [hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(cuts).astype(np.int64)), pa.array(digests, pa.string()), batch.column("decoded_sha256")],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def document_round_trips(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, path).select("doc_id", "ids"), path)
    return coded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256")).mapInArrow(
        _id_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
