"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: a node is a context of up to three
bytes with the counts of the bytes that followed it. A byte seen in a context costs
``-log2(count / (n + d))`` bits, where ``d`` distinct bytes followed ``n`` times. Any
other byte escapes with ``d / (n + d)`` to the next shorter context, which shares out
its probability over the bytes not yet ruled out. The counts are frozen after fitting,
so every code length is tabulated once, and a text's language is the one whose tree
gives it the shortest code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tunestar.llm.steps import released
from tunestar.llm.words import text_bytes, text_slices

SAMPLE_BYTES = 8_000_000
CONTEXTS = 8_192
SLICE_BYTES = 1 << 18  # of text scored at once, which takes many times its size in memory
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_BLANK = 32
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Code lengths in bits by context, next byte and language."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; bytes never seen share one
    context: np.ndarray  # the last three symbols -> row of the longest known context
    bits: np.ndarray  # context, symbol, language

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each text takes under each language."""
        total = np.zeros((len(texts), len(self.languages)))
        for a, b in text_slices(texts, SLICE_BYTES):
            data, bounds = text_bytes(texts.slice(a, b - a))
            if not len(data):
                continue
            symbol = self.symbols[_LOWER[data]].astype(np.int32)
            width, blank = int(symbol.dtype.type(self.bits.shape[1])), int(self.symbols[_BLANK])
            past = np.zeros(len(data), np.int32)
            begins = bounds[:-1]
            for back in (3, 2, 1):
                before = np.full(len(data), blank, np.int32)
                before[back:] = symbol[:-back]
                for k in range(back):
                    at = begins + k
                    before[at[at < len(data)]] = blank
                past = past * width + before
            cost = self.bits.reshape(-1, len(self.languages))[self.context[past] * width + symbol]
            full = np.flatnonzero(np.diff(bounds))
            total[a + full] = np.add.reduceat(cost, bounds[full], axis=0, dtype=np.float64)
        return total


def fit_languages(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES, contexts: int = CONTEXTS) -> LanguageModel:
    """Fit on ``labelled(text, lang)``; rows without a text or label are left out.

    About ``sample_bytes`` of text per language are counted, chosen by a hash of the
    text. The trees keep the ``contexts`` most frequent contexts, so the model has the
    same size whatever the input.
    """
    rows = labelled.where("lang is not null and length(text) > 0").select("lang", "text")
    sizes = rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"))
    share = sizes.select("lang", (F.lit(float(sample_bytes)) / F.col("size")).alias("share"))
    dice = F.pmod(F.xxhash64("text", F.lit("language sample")), F.lit(1_000_003)) / 1_000_003
    sample = rows.join(F.broadcast(share), "lang").where(dice < F.col("share")).select("lang", "text")
    counts = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toPandas()
    return _build(counts, contexts)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among the known ones.

    A text that is null or has no letter, and any text when no language is known, gets
    ``und`` and 0. Ties go to the first language in order of name. Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*kept)
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            names, score = _predict(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, names, score], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    spoken = np.array([t.is_valid and _LETTER.search(t.as_py()) is not None for t in texts], bool)
    if not model.languages or not spoken.any():
        return pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))
    bits = model.code_lengths(texts)
    best = bits.argmin(axis=1)
    sure = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
    names = np.where(spoken, np.array(model.languages, object)[best], UNKNOWN)
    return pa.array(names, pa.string()), pa.array(np.where(spoken, sure, 0.0))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of four bytes, as one number, with their counts by language; texts begin after blanks."""
    for batch in released(batches):
        for lang in batch.column("lang").unique():
            texts = batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("text")
            for a, b in text_slices(texts):
                joined = ("   " + "   ".join(texts.slice(a, b - a).to_pylist())).encode()
                data = _LOWER[np.frombuffer(joined, np.uint8)].astype(np.int64)
                grams, n = np.unique(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(n), pa.string()), pa.array(grams), pa.array(n)],
                                                 ["lang", "gram", "n"])


def _build(counts: pd.DataFrame, contexts: int) -> LanguageModel:
    languages = sorted(counts["lang"].unique())
    gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    speech = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64) if languages else gram
    seen = np.unique(np.concatenate([gram & 255, gram >> 8 & 255, gram >> 16 & 255, gram >> 24, [_BLANK]]))
    symbols = np.full(256, len(seen), np.uint8)
    symbols[seen] = np.arange(len(seen))
    width, many = len(seen) + 1, max(1, len(languages))
    parts = [symbols[gram >> s & 255].astype(np.int64) for s in (24, 16, 8, 0)]

    # The known contexts: of each length, then the most frequent ones overall.
    found = [(np.zeros(1, np.int64), np.array([np.inf]))]
    for length in (1, 2, 3):
        code = sum((parts[3 - k] * width ** (k - 1) for k in range(1, length + 1)), np.zeros(len(gram), np.int64))
        codes, at = np.unique(code, return_inverse=True)
        found.append((codes, np.bincount(at, n, len(codes))))
    floor = np.sort(np.concatenate([f[1] for f in found]))[::-1][: contexts][-1]
    context = np.zeros(width ** 3, np.int32)
    bits = [np.full((1, width, many), 1 / 256)]
    last = np.arange(width ** 3, dtype=np.int64)
    shorter = np.zeros(width ** 3, np.int32)
    rows = 1
    for length, (codes, total) in enumerate(found):
        codes = codes[total >= floor]
        place = np.full(width ** length, -1, np.int64)
        place[codes] = np.arange(len(codes))
        code = sum((parts[3 - k] * width ** (k - 1) for k in range(1, length + 1)), np.zeros(len(gram), np.int64))
        at = place[code] if len(gram) else code
        use = at >= 0
        table = np.bincount((at[use] * width + parts[3][use]) * many + speech[use], n[use], len(codes) * width * many)
        table = table.reshape(len(codes), width, many)
        kinds, times = (table > 0).sum(axis=1, keepdims=True), table.sum(axis=1, keepdims=True)
        before = np.concatenate(bits)[shorter[codes]]  # the longest known shorter context of each
        rest = np.where(table > 0, 0, before).sum(axis=1, keepdims=True)
        escape = np.where(times > 0, kinds / np.maximum(times + kinds, 1), 1)
        bits.append(np.where(table > 0, table / np.maximum(times + kinds, 1), escape * before / np.maximum(rest, 1e-12)))
        known = place[last % width ** length]
        context = np.where(known >= 0, rows + known, context).astype(np.int32)
        shorter = context
        rows += len(codes)
    return LanguageModel(languages, symbols, context, -np.log2(np.maximum(np.concatenate(bits), 1e-12)).astype(np.float32))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a quarter of them held out from fitting."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = fit_languages(docs.where("not held_out"))
    return predict_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
