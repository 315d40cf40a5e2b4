"""SentencePiece encoding that knows where in the text each token lies, and decoding.

The longest source strings of the model's character map are replaced from left to right, and
every byte written remembers the byte it came from. Merged pieces therefore project back to
exact spans of the original text, whatever normalisation did to it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tunestar.llm.piece_model import PieceModel
from tunestar.llm.pretokens import read_bytes
from tunestar.llm.words import text_slices


def encode_pieces(docs: DataFrame, model_path: str, end: bool = False) -> DataFrame:
    """Add ``piece_ids``, ``piece_starts`` and ``piece_ends`` for each whole ``text``.

    Starts and ends are byte offsets in the UTF-8 text. A character spelled in byte pieces belongs
    to the last of them; the others are empty spans. ``end`` appends the model's end id, an empty
    span after the text. A null text counts as empty. Time grows with n log n for a text of n
    letters without a blank, and memory with the longest text. ``model_path`` is read where the job is
    started. Other columns stay; older ones of the added names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_bytes(model_path))
    added = ["piece_ids", "piece_starts", "piece_ends"]
    docs = docs.select(*[c for c in docs.columns if c not in added])
    schema = StructType([*docs.schema.fields, StructField(added[0], ArrayType(IntegerType())),
                         *[StructField(name, ArrayType(IntegerType())) for name in added[1:]]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model.value)
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                part = batch.slice(a, b - a)
                coded = [pieces.encode(text or "") for text in part.column("text").to_pylist()]
                if end:
                    coded = [(np.append(ids, pieces.end), np.append(s, size), np.append(e, size)) for (ids, s, e), size in
                             zip(coded, pa.compute.binary_length(part.column("text").fill_null("")).to_pylist())]
                columns = [_lists([c[k] for c in coded]) for k in range(3)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    return docs.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` stand for; null or empty ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(read_bytes(model_path))
    encoded = encoded.select(*[c for c in encoded.columns if c != "decoded"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model.value)
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.list_value_length(batch.column("piece_ids")), 0).to_numpy()
            each = np.split(batch.column("piece_ids").flatten().to_numpy(), np.cumsum(sizes)[:-1]) if len(batch) else []
            texts = [pieces.decode(part) for part in each]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows).astype(np.int32)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids in decimal, joined by blanks, and of the decoded text."""
    for batch in batches:
        ids = batch.column("piece_ids")
        each = np.split(ids.flatten().to_numpy(), np.cumsum(pa.compute.list_value_length(ids).to_numpy())[:-1])
        coded = [hashlib.sha256(" ".join(map(str, part.tolist())).encode()).hexdigest() for part in each]
        texts = [hashlib.sha256(text.encode()).hexdigest() for text in batch.column("decoded").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(list(map(len, each)), pa.int64()), pa.array(coded), pa.array(texts)],
                                         ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def document_piece_round_trips(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's piece ids, ended by the end id, and of the text that they decode to."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = decode_pieces(encode_pieces(docs, path, end=True).select("doc_id", "piece_ids"), path)
    return coded.mapInArrow(_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
