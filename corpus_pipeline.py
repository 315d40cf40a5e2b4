"""From raw documents to token ids, in five stages.

Each stage reads what the one before it stored, so a lost executor or a stopped run costs
one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.byte_pairs import decode_ids, encode_texts
from tunestar.llm.decontamination import leaked_items
from tunestar.llm.language import UNKNOWN, fit_languages, predict_language
from tunestar.llm.line_dedup import without_repeated_lines
from tunestar.llm.near_duplicates import near_duplicates
from tunestar.llm.steps import stored, unused_names
from tunestar.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without any language, such as empty ones and mere digits; fill in missing labels."""
    labelled = predict_language(docs, fit_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return labelled.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document or line has; drop documents with no word left."""
    cut = without_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Different texts under one id are different documents. A document without an id comes last.
    """
    row, = unused_names(docs, "row")
    named = docs.withColumn(row, F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)))
    groups = near_duplicates(named.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", row).distinct()
    ids = named.select(row, F.col("doc_id").isNull().alias("no_id"), "doc_id").distinct()
    first = groups.where("n_shingles > 0").join(ids, row).groupBy("component_id").agg(
        F.min(F.struct("no_id", "doc_id", row)).alias("first")).select(f"first.{row}")
    kept = first.unionByName(groups.where("n_shingles = 0").select(row))
    return named.join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    row, (leaked,) = F.xxhash64("doc_id", "text"), unused_names(docs, "leaked")
    leaks = leaked_items(docs.select(row.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select(F.col("doc_id").alias(leaked)).distinct(), row == F.col(leaked), "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to exactly its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Stored in between, so that a task holds the tables for encoding or those for decoding, never both.
    encoded = stored(encode_texts(docs, path).select("doc_id", "lang", "source", "text", "ids"), "encoded")
    coded = decode_ids(encoded, path)
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
                        (F.col("decoded") == F.col("text").cast("binary")).alias("round_trip"))


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; every result is stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
