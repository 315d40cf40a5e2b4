"""Further listening insights: artist loyalty week to week, session length by
client, and the free/paid mix of each artist's plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.text import client_family
from tunestar.functions.timefn import week_monday
from tunestar.operators.repeats import distinct_rows
from tunestar.plans import activity, star
from tunestar.sources.tables import LOG_TABLE, read_table


def artist_weekly_retention(fact: DataFrame) -> DataFrame:
    """Per artist and week (Monday start): listeners that week, and how many of
    them play the artist again in the following week.

    Works on distinct (artist, account, week) triples, so a busy account
    counts once per week however much it plays.
    """
    weeks = fact.select(
        F.col("sp_artist_id").alias("artist_id"), F.col("sp_user_id").alias("user_id"),
        week_monday(F.to_date("sp_start_time")).alias("week_start"),
    ).distinct()
    nxt = weeks.select("artist_id", "user_id", F.date_sub("week_start", 7).alias("week_start"),
                       F.lit(1).alias("_back"))
    joined = weeks.join(nxt, ["artist_id", "user_id", "week_start"], "left")
    return joined.groupBy("artist_id", "week_start").agg(
        F.count(F.lit(1)).alias("listeners"), F.count("_back").alias("returning_next_week")
    ).withColumn("retention", F.col("returning_next_week") / F.col("listeners"))


def session_length_by_client_family(log: DataFrame) -> DataFrame:
    """Per client family of a session's first action: sessions, mean actions and
    mean song plays per session (sessions as ``session_summary`` counts them).

    The first action is the one with smallest ts, then itemInSession, then
    user agent text with a missing agent last.
    """
    d = distinct_rows(log)
    per_session = d.groupBy("sessionId").agg(
        F.min(F.struct("ts", "itemInSession", F.col("userAgent").isNull().alias("_none"),
                       F.col("userAgent").alias("ua")))["ua"].alias("_ua"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("page") == activity.PLAY_PAGE).alias("song_plays"),
    )
    return per_session.groupBy(client_family("_ua").alias("family")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("actions").alias("mean_actions"),
        F.avg("song_plays").alias("mean_song_plays"),
    )


def artist_level_mix(fact: DataFrame) -> DataFrame:
    """Per artist: plays at the free and at the paid level and the paid share."""
    return fact.groupBy(F.col("sp_artist_id").alias("artist_id")).agg(
        F.count_if(F.col("sp_level") == "free").alias("free_plays"),
        F.count_if(F.col("sp_level") == "paid").alias("paid_plays"),
        F.avg((F.col("sp_level") == "paid").cast("double")).alias("paid_share"),
    )


def plays_by_weekday_hour_and_level(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Plays per (weekday, hour, level): the weekly pattern of free and paid listening.

    The fact is reduced to (second, level) counts before joining the time dimension.
    """
    per_second = fact.groupBy("sp_start_time", "sp_level").agg(F.count(F.lit(1)).alias("n"))
    joined = per_second.join(time, per_second.sp_start_time == time.t_start_time, "inner")
    return joined.groupBy("t_weekday", "t_hour", "sp_level").agg(F.sum("n").cast("bigint").alias("plays"))


def plays_by_weekday_hour_and_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = star.load_star_inputs(spark, data_dir)
    return plays_by_weekday_hour_and_level(star.match_songplays(events, songs), star.build_time(events))


def artist_weekly_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_weekly_retention(star.songplay_matches_job(spark, data_dir))


def session_length_by_client_family_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_length_by_client_family(read_table(spark, data_dir, LOG_TABLE))


def artist_level_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_level_mix(star.songplay_matches_job(spark, data_dir))


# Reference SQL (DuckDB) ------------------------------------------------------------

ARTIST_WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT sp_artist_id AS artist_id, sp_user_id AS user_id,
                  CAST(date_trunc('week', CAST(sp_start_time AS DATE)) AS DATE) AS week_start
           FROM ({star.SONGPLAY_MATCHES_SQL}))
SELECT a.artist_id, a.week_start, count(*) AS listeners, count(b.user_id) AS returning_next_week,
       count(b.user_id) / count(*) AS retention
FROM w a LEFT JOIN w b ON b.artist_id = a.artist_id AND b.user_id = a.user_id AND b.week_start = a.week_start + 7
GROUP BY a.artist_id, a.week_start
"""

SESSION_LENGTH_BY_CLIENT_FAMILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log),
s AS (SELECT sessionId, min(struct_pack(t := ts, i := itemInSession, n := userAgent IS NULL, u := userAgent)).u AS ua,
             count(*) AS actions,
             count(*) FILTER (WHERE page = 'NextSong') AS song_plays
      FROM d GROUP BY sessionId)
SELECT CASE WHEN ua IS NULL THEN 'unknown'
            WHEN contains(ua, 'iPhone') THEN 'iphone'
            WHEN contains(ua, 'Firefox/') THEN 'firefox'
            WHEN contains(ua, 'Chrome/') THEN 'chrome'
            WHEN contains(ua, 'Safari/') THEN 'safari'
            ELSE 'other' END AS family,
       count(*) AS sessions, avg(actions) AS mean_actions, avg(song_plays) AS mean_song_plays
FROM s GROUP BY 1
"""

PLAYS_BY_WEEKDAY_HOUR_AND_LEVEL_SQL = f"""
SELECT t.t_weekday, t.t_hour, f.sp_level, count(*) AS plays
FROM ({star.SONGPLAY_MATCHES_SQL}) f JOIN ({star.TIME_SQL}) t ON f.sp_start_time = t.t_start_time
GROUP BY t.t_weekday, t.t_hour, f.sp_level
"""

ARTIST_LEVEL_MIX_SQL = f"""
SELECT sp_artist_id AS artist_id, count(*) FILTER (WHERE sp_level = 'free') AS free_plays,
       count(*) FILTER (WHERE sp_level = 'paid') AS paid_plays,
       avg(CASE WHEN sp_level = 'paid' THEN 1.0 ELSE 0.0 END) AS paid_share
FROM ({star.SONGPLAY_MATCHES_SQL}) GROUP BY sp_artist_id
"""
