"""Graphs of listening sequences: artist importance and song components.

Both graphs come from the song transitions within sessions. Nodes get dense
integer ids (ordered by their text), so the iterative algorithms join on
numbers and the smallest id of a component is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.graph import connected_components, pagerank
from tunestar.operators.keys import with_dense_id
from tunestar.plans.charts import song_sequence
from tunestar.sources.tables import LOG_TABLE, read_table

DAMPING = 0.85


def artist_rank(log: DataFrame, damping: float = DAMPING) -> DataFrame:
    seq = song_sequence(log)
    artists = seq.select(F.col("artist").alias("name")).where(F.col("name").isNotNull()).distinct()
    nodes = with_dense_id(artists, "id", ["name"])
    moves = seq.where(F.col("prev").isNotNull()).select(F.col("prev.artist").alias("a"), F.col("artist").alias("b"))
    moves = moves.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    weights = moves.groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    ids = nodes.select("id", "name")
    edges = (
        weights.join(ids.select(F.col("id").alias("src"), F.col("name").alias("a")), "a")
        .join(ids.select(F.col("id").alias("dst"), F.col("name").alias("b")), "b")
        .select("src", "dst", "weight")
    )
    scores = pagerank(nodes.select("id"), edges, damping).join(ids, "id").withColumn("_neg", -F.col("score"))
    ranked = with_dense_id(scores, "_rank", ["_neg", "name"], start=1)
    return ranked.select(F.col("name").alias("artist"), "score", F.col("_rank").cast("int").alias("rank"))


def song_components(log: DataFrame) -> DataFrame:
    seq = song_sequence(log)
    songs = seq.select("artist", "song").distinct()
    nodes = with_dense_id(songs, "id", ["artist", "song"])
    pairs = seq.where(F.col("prev").isNotNull()).select(
        F.col("prev.artist").alias("pa"), F.col("prev.song").alias("ps"), "artist", "song"
    ).distinct()
    a = nodes.select(F.col("id").alias("src"), F.col("artist").alias("_a1"), F.col("song").alias("_s1"))
    b = nodes.select(F.col("id").alias("dst"), F.col("artist").alias("_a2"), F.col("song").alias("_s2"))
    edges = (
        pairs.join(a, F.col("pa").eqNullSafe(F.col("_a1")) & F.col("ps").eqNullSafe(F.col("_s1")))
        .join(b, F.col("artist").eqNullSafe(F.col("_a2")) & F.col("song").eqNullSafe(F.col("_s2")))
        .select("src", "dst")
    )
    comp = connected_components(nodes.select("id"), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    heads = nodes.select(F.col("id").alias("component"), F.col("artist").alias("component_artist"),
                         F.col("song").alias("component_song"))
    out = nodes.join(comp, "id").join(sizes, "component").join(heads, "component")
    return out.select("artist", "song", "component_artist", "component_song", "component_size")


def artist_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_rank(read_table(spark, data_dir, LOG_TABLE))


def song_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_components(read_table(spark, data_dir, LOG_TABLE))
