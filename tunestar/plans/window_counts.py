"""Distinct songs, artists and listeners of any span of hours, from stored bitmaps.

Distinct counts of parts cannot be added up, but sets can be joined. Every clock hour therefore keeps
one bitmap per kind and block of numbers, in which each song, artist or listener has a bit of its own.
The bits of a span's hours are joined and counted; no play is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.keys import with_dense_id
from tunestar.plans import star
from tunestar.sources.versions import folder_store, replace_tables

KINDS = {"songs": "sp_song_id", "artists": "sp_artist_id", "listeners": "sp_user_id"}
LENGTHS = (1, 7, 28)


def hour_bitmaps(plays: DataFrame) -> DataFrame:
    """``hour, kind, block, bits`` for the fact ``plays``; nulls take no part, and repeated plays change nothing."""
    values = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("value")) for kind, column in KINDS.items()]))
    heard = plays.select(F.date_trunc("hour", "sp_start_time").cast("timestamp_ntz").alias("hour"), values.alias("v")).select(
        "hour", "v.*").where("value is not null").distinct().checkpoint(eager=True)
    # Numbers without gaps keep the bitmaps short.
    numbers = with_dense_id(heard.select("kind", "value").distinct(), "number", ["kind", "value"])
    return heard.join(numbers, ["kind", "value"]).groupBy("hour", "kind", F.bitmap_bucket_number("number").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))


def distinct_counts(bitmaps: DataFrame, by: list[str]) -> DataFrame:
    """One row per value of ``by`` with the distinct songs, artists and listeners behind its ``bitmaps``."""
    joined = bitmaps.groupBy(*by, "kind", "block").agg(F.bitmap_or_agg("bits").alias("bits"))
    return joined.groupBy(*by).agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.bitmap_count("bits"))), F.lit(0)).cast("bigint").alias(kind) for kind in KINDS])


def counts_between(bitmaps: DataFrame, start: str, end: str) -> DataFrame:
    """The counts from the whole hour ``start`` up to, but without, the whole hour ``end``."""
    hours = [F.lit(t).cast("timestamp_ntz") for t in (start, end)]
    return distinct_counts(bitmaps.where((F.col("hour") >= hours[0]) & (F.col("hour") < hours[1])), [])


def counts_by_day_windows(bitmaps: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """``end_date, days`` and the counts, for every date between the first and last hour and every window length in days."""
    days = bitmaps.groupBy(F.to_date("hour").alias("day"), "kind", "block").agg(F.bitmap_or_agg("bits").alias("bits"))
    length = F.explode(F.array(*[F.lit(n) for n in lengths]))
    dates = bitmaps.agg(F.to_date(F.min("hour")).alias("first"), F.to_date(F.max("hour")).alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("end_date")).select("end_date", length.alias("days"))
    ends = F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1)))
    counted = distinct_counts(days.withColumn("days", length).select("days", "kind", "block", "bits", ends.alias("end_date")), ["end_date", "days"])
    return dates.join(counted, ["end_date", "days"], "left").na.fill(0, list(KINDS))


def distinct_counts_over_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hours' bitmaps of a data folder and answer all day windows from them."""
    bitmaps = hour_bitmaps(star.songplay_matches_job(spark, data_dir))
    stored = replace_tables(spark, folder_store(spark, data_dir, "window_counts"), {"hour_bitmaps": bitmaps})["hour_bitmaps"]
    return counts_by_day_windows(stored)


DISTINCT_COUNTS_OVER_WINDOWS_SQL = f"""
WITH plays AS ({star.SONGPLAY_MATCHES_SQL}),
dates AS (SELECT CAST(unnest(generate_series(min(CAST(sp_start_time AS DATE)), max(CAST(sp_start_time AS DATE)), INTERVAL 1 DAY)) AS DATE) AS end_date FROM plays)
SELECT end_date, days, count(DISTINCT sp_song_id) AS songs, count(DISTINCT sp_artist_id) AS artists, count(DISTINCT sp_user_id) AS listeners
FROM dates CROSS JOIN (SELECT unnest([1, 7, 28]) AS days)
LEFT JOIN plays ON CAST(sp_start_time AS DATE) BETWEEN end_date - (days - 1) AND end_date GROUP BY ALL
"""
