"""Reviews of single accounts: their listening year, and sessions open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.numbers import user_id_int
from tunestar.operators.repeats import distinct_rows
from tunestar.sources.tables import LOG_TABLE, read_table

DAY_MS = 86_400_000


def _ms_to_ntz(ms: str) -> F.Column:
    return F.expr(f"timestampadd(MILLISECOND, {ms}, TIMESTAMP_NTZ '1970-01-01 00:00:00')")


def yearly_review(log: DataFrame) -> DataFrame:
    """Per account and calendar year (UTC): plays, seconds, favourite artist and song, busiest day.

    Exact repeats in the log count once. The log is reduced to plays per account, day, artist and song
    first; all favourites come from that. Ties go to the smallest name and the earliest day.
    """
    plays = distinct_rows(log.where((F.col("page") == "NextSong") & (F.col("userId") != ""))).select(
        user_id_int("userId").alias("user_id"), _ms_to_ntz("ts").cast("date").alias("day"), "artist", "song", "length")
    key = ["user_id", "year"]
    counts = plays.groupBy("user_id", F.year("day").alias("year"), "day", "artist", "song").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds"))
    days = counts.groupBy(*key, "day").agg(F.sum("n").alias("n"), F.sum("seconds").alias("seconds")).groupBy(*key).agg(
        F.sum("n").alias("plays"), F.sum("seconds").alias("listen_seconds"), F.min(F.struct(-F.col("n"), "day")).alias("_d"))
    songs = counts.where("artist IS NOT NULL").groupBy(*key, "artist", "song").agg(F.sum("n").alias("n"))
    artists = songs.groupBy(*key, "artist").agg(
        F.sum("n").alias("n"), F.min(F.when(F.col("song").isNotNull(), F.struct((-F.col("n")).alias("n"), "artist", "song"))).alias("_s"))
    best = artists.groupBy(*key).agg(F.min(F.struct((-F.col("n")).alias("n"), "artist")).alias("_a"), F.min("_s").alias("_s"))
    return days.join(best, key, "left").select(
        *key, "plays", "listen_seconds",
        F.col("_a.artist").alias("top_artist"), (-F.col("_a.n")).alias("top_artist_plays"),
        F.col("_s.song").alias("top_song"), F.col("_s.artist").alias("top_song_artist"), (-F.col("_s.n")).alias("top_song_plays"),
        F.col("_d.day").alias("busiest_date"))


def simultaneous_sessions(log: DataFrame) -> DataFrame:
    """Accounts with two or more sessions open at one moment: the greatest number, and when it was first reached.

    Sessions open and close as +1 and -1 steps. Steps are summed within each day of an account,
    and the days' totals carry over, so a busy account is spread over many tasks.
    """
    sessions = log.where(F.col("userId") != "").groupBy("userId", "sessionId").agg(F.min("ts").alias("opens"), F.max("ts").alias("closes"))
    steps = sessions.select("userId", F.explode(F.array(
        F.struct(F.col("opens").alias("ts"), F.lit(1).alias("step")),
        F.struct((F.col("closes") + 1).alias("ts"), F.lit(-1).alias("step")))).alias("_e")).groupBy(
        "userId", F.col("_e.ts").alias("ts")).agg(F.sum("_e.step").alias("step"), F.count_if(F.col("_e.step") > 0).alias("opened"))
    steps = steps.withColumn("day", F.floor(F.col("ts") / DAY_MS))
    earlier = Window.partitionBy("userId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("userId", "day").agg(F.sum("step").alias("step")).select(
        "userId", "day", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("userId", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    open_now = steps.withColumn("open", F.sum("step").over(so_far)).join(days, ["userId", "day"])
    peaks = open_now.groupBy("userId").agg(
        F.sum("opened").alias("sessions"), F.min(F.struct((-F.col("open") - F.col("before")).alias("open"), "ts")).alias("_p"))
    return peaks.where("_p.open <= -2").select(
        user_id_int("userId").alias("user_id"), "sessions", (-F.col("_p.open")).alias("peak_sessions"),
        _ms_to_ntz("_p.ts").alias("peak_start"))


def yearly_listening_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_review(read_table(spark, data_dir, LOG_TABLE))


def simultaneous_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return simultaneous_sessions(read_table(spark, data_dir, LOG_TABLE))


# Reference SQL (DuckDB) ------------------------------------------------------------

YEARLY_LISTENING_REVIEW_SQL = """
WITH p AS (SELECT CAST(userId AS INTEGER) AS user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day, artist, song, length
           FROM (SELECT DISTINCT * FROM listen_log) WHERE page = 'NextSong' AND userId <> ''),
y AS (SELECT *, CAST(year(day) AS INTEGER) AS year FROM p),
a AS (SELECT user_id, year, artist, count(*) AS n, row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, artist) AS r
      FROM y WHERE artist IS NOT NULL GROUP BY user_id, year, artist),
s AS (SELECT user_id, year, artist, song, count(*) AS n,
             row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, artist, song) AS r
      FROM y WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY user_id, year, artist, song),
d AS (SELECT user_id, year, day, row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, day) AS r FROM y
      GROUP BY user_id, year, day),
t AS (SELECT user_id, year, count(*) AS plays, coalesce(sum(length), 0.0) AS listen_seconds FROM y GROUP BY ALL)
SELECT t.user_id, t.year, t.plays, t.listen_seconds, a.artist AS top_artist, a.n AS top_artist_plays, s.song AS top_song,
       s.artist AS top_song_artist, s.n AS top_song_plays, d.day AS busiest_date
FROM t LEFT JOIN a ON a.user_id = t.user_id AND a.year = t.year AND a.r = 1
LEFT JOIN s ON s.user_id = t.user_id AND s.year = t.year AND s.r = 1
JOIN d ON d.user_id = t.user_id AND d.year = t.year AND d.r = 1
"""

SIMULTANEOUS_SESSIONS_SQL = """
WITH s AS (SELECT userId, sessionId, min(ts) AS a, max(ts) AS b FROM listen_log WHERE userId <> '' GROUP BY ALL),
o AS (SELECT x.userId, x.a, count(DISTINCT y.sessionId) AS n FROM s x JOIN s y ON x.userId = y.userId AND x.a BETWEEN y.a AND y.b
      GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY n DESC, a) AS r FROM o)
SELECT CAST(userId AS INTEGER) AS user_id, (SELECT count(*) FROM s WHERE s.userId = p.userId) AS sessions, n AS peak_sessions,
       make_timestamp(a * 1000) AS peak_start
FROM p WHERE r = 1 AND n >= 2
"""
