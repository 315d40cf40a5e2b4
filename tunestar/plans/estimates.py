"""Estimates for large scale: distinct listeners, session-length quantiles,
heavy-hitter songs, similar listeners and a stratified sample of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.repeats import counted_rows
from tunestar.operators.sketches import (
    HLL_LG_K,
    approx_distinct_by,
    approx_quantiles,
    frequent_items,
    lsh_band_keys,
    minhash_signatures,
)
from tunestar.plans import activity, star
from tunestar.sources.tables import LOG_TABLE, read_table

QUANTILES = [0.5, 0.9, 0.99]
HEAVY_SHARE = 0.001
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20251103

# MinHash LSH: 32 bands of 3 rows. A pair with Jaccard s becomes a candidate
# with probability 1 - (1 - s^3)^32: above 0.9999 at s = 0.7, 0.58 at s = 0.3.
LSH_BANDS = 40
LSH_ROWS = 5
# 40 bands of 5 hashes: a pair with similarity 0.7 meets in some band with probability 1 - (1 - 0.7^5)^40 = 0.999.
MIN_ARTISTS = 5
REPORT_SIMILARITY = 0.5


def approx_listeners_per_song(fact: DataFrame) -> DataFrame:
    est = approx_distinct_by(fact, "sp_song_id", "sp_user_id")
    return est.select(F.col("sp_song_id").alias("song_id"), F.col("n").alias("listeners"))


def listener_sketches(fact: DataFrame) -> DataFrame:
    """Per song, a mergeable HLL sketch of its listeners, to store and combine
    with the sketches of later data instead of rescanning old plays."""
    return fact.groupBy(F.col("sp_song_id").alias("song_id")).agg(
        F.hll_sketch_agg(F.col("sp_user_id"), HLL_LG_K).alias("sketch")
    )


def merge_listener_sketches(*sketches: DataFrame) -> DataFrame:
    """Union stored sketches per song and estimate the distinct listeners."""
    stacked = sketches[0]
    for more in sketches[1:]:
        stacked = stacked.unionByName(more)
    return stacked.groupBy("song_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("listeners")
    )


def approx_session_length_quantiles(log: DataFrame) -> DataFrame:
    sessions = activity.session_summary(log)
    q = approx_quantiles(sessions, "first_level", "actions", QUANTILES)
    return q.select(
        "first_level",
        F.col("n").alias("sessions"),
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def heavy_hitter_songs(fact: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    hits = frequent_items(fact, "sp_song_id", share)
    return hits.select(F.col("sp_song_id").alias("song_id"), F.col("n").alias("plays"))


def similar_listeners(fact: DataFrame, threshold: float = REPORT_SIMILARITY) -> DataFrame:
    """Account pairs with similar artist sets, found by MinHash LSH, scored exactly.

    Signatures are per-account minima (an aggregate), candidates are accounts
    sharing a band key, and each candidate pair's Jaccard similarity is
    computed exactly from the artist sets before filtering.
    """
    listens = fact.select(F.col("sp_user_id").alias("user"), F.col("sp_artist_id").alias("artist")).distinct()
    degree = listens.groupBy("user").agg(F.count(F.lit(1)).alias("deg")).where(F.col("deg") >= MIN_ARTISTS)
    listens = listens.join(degree.select("user"), "user", "left_semi")
    signatures = minhash_signatures(listens, "user", "artist", LSH_BANDS * LSH_ROWS)
    keys = lsh_band_keys(signatures, "user", LSH_BANDS, LSH_ROWS)
    a = keys.withColumnRenamed("user", "user_a")
    b = keys.withColumnRenamed("user", "user_b")
    candidates = a.join(b, ["band", "key"]).where(F.col("user_a") < F.col("user_b")).select("user_a", "user_b").distinct()
    left = candidates.join(listens.withColumnRenamed("user", "user_a"), "user_a")
    shared = left.join(listens.withColumnRenamed("user", "user_b"), ["user_b", "artist"], "left_semi")
    inter = shared.groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("inter"))
    da = degree.select(F.col("user").alias("user_a"), F.col("deg").alias("deg_a"))
    db = degree.select(F.col("user").alias("user_b"), F.col("deg").alias("deg_b"))
    scored = inter.join(da, "user_a").join(db, "user_b").withColumn(
        "jaccard", F.col("inter") / (F.col("deg_a") + F.col("deg_b") - F.col("inter"))
    )
    return scored.where(F.col("jaccard") >= threshold).select(
        F.col("user_a").cast("int").alias("user_a"), F.col("user_b").cast("int").alias("user_b"), "jaccard"
    )


def stratified_play_sample(log: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Bernoulli sample of NextSong rows with the same fraction in every level.

    A row is taken by a hash of its values, its number among equal rows and the seed,
    so the sample does not depend on how the files are split or ordered.
    """
    plays = log.where((F.col("page") == activity.PLAY_PAGE) & F.col("level").isNotNull())
    counted = counted_rows(plays, "_copies").withColumn("_copies", F.col("_copies").cast("int"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    dice = F.pmod(F.xxhash64(*plays.columns, "_copy", F.lit(seed)), F.lit(1_000_003)) / 1_000_003
    return copies.where(dice < fraction).select(*plays.columns)


# Jobs over a data folder -------------------------------------------------------------


def approx_listeners_per_song_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_listeners_per_song(star.songplay_matches_job(spark, data_dir))


def approx_session_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_session_length_quantiles(read_table(spark, data_dir, LOG_TABLE))


def heavy_hitter_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_songs(star.songplay_matches_job(spark, data_dir))


def similar_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_listeners(star.songplay_matches_job(spark, data_dir))


def stratified_play_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_play_sample(read_table(spark, data_dir, LOG_TABLE))


# Reference SQL (DuckDB): heavy hitters are counted exactly, so the exact answer is the reference.

HEAVY_HITTER_SONGS_SQL = f"""
WITH c AS (SELECT sp_song_id AS song_id, count(*) AS plays FROM ({star.SONGPLAY_MATCHES_SQL}) GROUP BY 1)
SELECT song_id, plays FROM c WHERE plays >= 0.001 * (SELECT sum(plays) FROM c)
"""
