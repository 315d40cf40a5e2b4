"""The four warehouse reports and the time-window questions over the fact.

Every report has a count form (what its title promises) and an ``id_sum``
form that sums identifiers instead of counting rows, kept for reports that
were defined that way. Joins
to dimensions run after the fact is pre-aggregated on the join key, so the
shuffle carries one row per key rather than one per play, and a heavily
used key is reduced on every executor first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.timefn import hour_start
from tunestar.plans import star
from tunestar.sources.tables import CATALOG_TABLE, read_table

WINDOW_START = dt.datetime(2025, 12, 1)
WINDOW_END = dt.datetime(2025, 12, 8)


def _ntz(value: dt.datetime) -> F.Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def count_total_plays(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("plays"))


def sum_fact_ids(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("sp_id").cast("bigint").alias("id_sum"))


def count_plays_by_level(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sp_level").agg(F.count(F.lit(1)).alias("plays"))


def sum_ids_by_level(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sp_level").agg(F.sum("sp_id").cast("bigint").alias("id_sum"))


def _top(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    return df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)


def top_full_names(fact: DataFrame, users: DataFrame, k: int = 5, measure: str = "plays") -> DataFrame:
    """Full names with the most plays (``plays``) or largest sum of user ids (``id_sum``)."""
    per_user = fact.groupBy("sp_user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("sp_user_id").cast("bigint").alias("id_sum")
    )
    joined = per_user.join(users, per_user.sp_user_id == users.u_id, "inner")
    full_name = F.concat(F.col("u_first_name"), F.lit(" "), F.col("u_last_name")).alias("full_name")
    named = joined.groupBy(full_name).agg(F.sum(measure).cast("bigint").alias(measure))
    return _top(named, measure, "full_name", k)


def top_days_of_month(fact: DataFrame, time: DataFrame, k: int = 5, measure: str = "plays") -> DataFrame:
    """Days of the month (pooled across months) with most plays or largest id sum."""
    value = F.count(F.lit(1)) if measure == "plays" else F.sum("sp_id")
    per_second = fact.groupBy("sp_start_time").agg(value.cast("bigint").alias(measure))
    joined = per_second.join(time, per_second.sp_start_time == time.t_start_time, "inner")
    days = joined.groupBy("t_day").agg(F.sum(measure).cast("bigint").alias(measure))
    return _top(days, measure, "t_day", k)


def unique_songs_by_hour(fact: DataFrame) -> DataFrame:
    """Distinct songs per clock hour; the distinct runs as a two-level hash aggregate."""
    return fact.groupBy(hour_start("sp_start_time").alias("hour_start")).agg(
        F.count_distinct("sp_song_id").alias("songs")
    )


def in_window(fact: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return fact.where((F.col("sp_start_time") >= _ntz(start)) & (F.col("sp_start_time") < _ntz(end)))


def unique_artists_between(fact: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Distinct artists with a play in ``[start, end)``; 0 when there is none."""
    return in_window(fact, start, end).agg(
        _ntz(start).alias("window_start"),
        _ntz(end).alias("window_end"),
        F.count_distinct("sp_artist_id").alias("artists"),
    )


def top_artists_between(
    fact: DataFrame, artists_one_per_id: DataFrame, start: dt.datetime, end: dt.datetime, k: int = 1
) -> DataFrame:
    """The ``k`` most played artists in ``[start, end)``, named from the one-per-id artists."""
    counts = in_window(fact, start, end).groupBy("sp_artist_id").agg(F.count(F.lit(1)).alias("plays"))
    top = counts.orderBy(F.col("plays").desc(), F.col("sp_artist_id").asc()).limit(k)
    named = top.join(artists_one_per_id, top.sp_artist_id == artists_one_per_id.a_id, "left")
    return named.select(F.col("sp_artist_id").alias("a_id"), "a_name", "plays")


def peak_hours(fact: DataFrame, time: DataFrame, songs: DataFrame) -> DataFrame:
    """Per title, the hour of day with most plays (ties to the smaller hour).

    Each fact row counts once per distinct title of its song id. The fact is
    first reduced to (song id, second) counts, then to (song id, hour).
    """
    per_second = fact.groupBy("sp_song_id", "sp_start_time").agg(F.count(F.lit(1)).alias("n"))
    with_hour = per_second.join(time, per_second.sp_start_time == time.t_start_time, "inner")
    per_song_hour = with_hour.groupBy("sp_song_id", "t_hour").agg(F.sum("n").alias("n"))
    titles = songs.select(F.col("s_id"), F.col("s_title")).distinct()
    titled = per_song_hour.join(titles, per_song_hour.sp_song_id == titles.s_id, "inner")
    per_title_hour = titled.groupBy("s_title", "t_hour").agg(F.sum("n").cast("bigint").alias("plays"))
    best = per_title_hour.groupBy("s_title").agg(
        F.max(F.struct(F.col("plays"), (-F.col("t_hour")).alias("neg_hour"))).alias("_b")
    )
    return best.select(
        "s_title", (-F.col("_b.neg_hour")).cast("smallint").alias("peak_hour"), F.col("_b.plays").alias("plays")
    )


def peak_time_for_song(fact: DataFrame, time: DataFrame, songs: DataFrame, title: str, part: str = "t_hour",
                       k: int = 1) -> DataFrame:
    """The ``k`` values of a calendar part (hour by default) when ``title`` is played most.

    A semi-join keeps the fact rows of song ids carrying that title; ties go
    to the smaller part value.
    """
    ids = songs.where(F.col("s_title") == F.lit(title)).select(F.col("s_id").alias("sp_song_id")).distinct()
    plays = fact.join(ids, "sp_song_id", "left_semi")
    per_second = plays.groupBy("sp_start_time").agg(F.count(F.lit(1)).alias("n"))
    joined = per_second.join(time, per_second.sp_start_time == time.t_start_time, "inner")
    counts = joined.groupBy(part).agg(F.sum("n").cast("bigint").alias("plays"))
    return counts.orderBy(F.col("plays").desc(), F.col(part).asc()).limit(k)


# Jobs over a data folder -------------------------------------------------------------


def total_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_total_plays(star.songplay_matches_job(spark, data_dir))


def total_plays_id_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sum_fact_ids(star.songplays_job(spark, data_dir))


def plays_by_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_plays_by_level(star.songplay_matches_job(spark, data_dir))


def plays_by_level_id_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sum_ids_by_level(star.songplays_job(spark, data_dir))


def top_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = star.load_star_inputs(spark, data_dir)
    fact = star.match_songplays(events, songs)
    return top_full_names(fact, star.build_users(events), measure="plays")


def top_users_id_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = star.load_star_inputs(spark, data_dir)
    fact = star.match_songplays(events, songs)
    return top_full_names(fact, star.build_users(events), measure="id_sum")


def top_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = star.load_star_inputs(spark, data_dir)
    fact = star.match_songplays(events, songs)
    return top_days_of_month(fact, star.build_time(events), measure="plays")


def top_days_id_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = star.load_star_inputs(spark, data_dir)
    fact = star.build_songplays(events, songs)
    return top_days_of_month(fact, star.build_time(events), measure="id_sum")


def unique_songs_per_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_songs_by_hour(star.songplay_matches_job(spark, data_dir))


def _matches_between(spark: SparkSession, data_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Fact rows of a time window; the bounds on the stored ``ts`` let the scan skip other row groups."""
    events, songs = star.load_star_inputs(spark, data_dir)
    low, high = (int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) for t in (start, end))
    return star.match_songplays(events.where((F.col("ts") >= low) & (F.col("ts") < high)), songs)


def unique_artists_in_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_artists_between(_matches_between(spark, data_dir, WINDOW_START, WINDOW_END), WINDOW_START, WINDOW_END)


def top_artist_in_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _matches_between(spark, data_dir, WINDOW_START, WINDOW_END)
    artists = star.build_artists_one_per_id(read_table(spark, data_dir, CATALOG_TABLE))
    return top_artists_between(fact, artists, WINDOW_START, WINDOW_END, k=1)


def peak_hour_per_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = star.load_star_inputs(spark, data_dir)
    fact = star.match_songplays(events, songs)
    return peak_hours(fact, star.build_time(events), star.build_songs(songs))



# Reference SQL (DuckDB) ------------------------------------------------------------

TOTAL_PLAYS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS plays FROM ({star.SONGPLAY_MATCHES_SQL})"

TOTAL_PLAYS_ID_SUM_SQL = f"SELECT CAST(sum(sp_id) AS BIGINT) AS id_sum FROM ({star.SONGPLAYS_SQL})"

PLAYS_BY_LEVEL_SQL = f"""
SELECT sp_level, CAST(count(*) AS BIGINT) AS plays FROM ({star.SONGPLAY_MATCHES_SQL}) GROUP BY sp_level
"""

PLAYS_BY_LEVEL_ID_SUM_SQL = f"""
SELECT sp_level, CAST(sum(sp_id) AS BIGINT) AS id_sum FROM ({star.SONGPLAYS_SQL}) GROUP BY sp_level
"""

TOP_USERS_SQL = f"""
SELECT u.u_first_name || ' ' || u.u_last_name AS full_name, CAST(count(*) AS BIGINT) AS plays
FROM ({star.SONGPLAY_MATCHES_SQL}) f JOIN ({star.USERS_SQL}) u ON f.sp_user_id = u.u_id
GROUP BY full_name ORDER BY plays DESC, full_name ASC LIMIT 5
"""

TOP_USERS_ID_SUM_SQL = f"""
SELECT u.u_first_name || ' ' || u.u_last_name AS full_name, CAST(sum(f.sp_user_id) AS BIGINT) AS id_sum
FROM ({star.SONGPLAY_MATCHES_SQL}) f JOIN ({star.USERS_SQL}) u ON f.sp_user_id = u.u_id
GROUP BY full_name ORDER BY id_sum DESC, full_name ASC LIMIT 5
"""

TOP_DAYS_SQL = f"""
SELECT t.t_day, CAST(count(*) AS BIGINT) AS plays
FROM ({star.SONGPLAY_MATCHES_SQL}) f JOIN ({star.TIME_SQL}) t ON f.sp_start_time = t.t_start_time
GROUP BY t.t_day ORDER BY plays DESC, t.t_day ASC LIMIT 5
"""

TOP_DAYS_ID_SUM_SQL = f"""
SELECT t.t_day, CAST(sum(f.sp_id) AS BIGINT) AS id_sum
FROM ({star.SONGPLAYS_SQL}) f JOIN ({star.TIME_SQL}) t ON f.sp_start_time = t.t_start_time
GROUP BY t.t_day ORDER BY id_sum DESC, t.t_day ASC LIMIT 5
"""

UNIQUE_SONGS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', sp_start_time) AS hour_start, CAST(count(DISTINCT sp_song_id) AS BIGINT) AS songs
FROM ({star.SONGPLAY_MATCHES_SQL}) GROUP BY hour_start
"""

UNIQUE_ARTISTS_IN_WINDOW_SQL = f"""
SELECT TIMESTAMP '2025-12-01 00:00:00' AS window_start, TIMESTAMP '2025-12-08 00:00:00' AS window_end,
       CAST(count(DISTINCT sp_artist_id) AS BIGINT) AS artists
FROM ({star.SONGPLAY_MATCHES_SQL})
WHERE sp_start_time >= TIMESTAMP '2025-12-01 00:00:00' AND sp_start_time < TIMESTAMP '2025-12-08 00:00:00'
"""

TOP_ARTIST_IN_WINDOW_SQL = f"""
SELECT c.sp_artist_id AS a_id, a.a_name, c.plays
FROM (
  SELECT sp_artist_id, CAST(count(*) AS BIGINT) AS plays FROM ({star.SONGPLAY_MATCHES_SQL})
  WHERE sp_start_time >= TIMESTAMP '2025-12-01 00:00:00' AND sp_start_time < TIMESTAMP '2025-12-08 00:00:00'
  GROUP BY sp_artist_id ORDER BY plays DESC, sp_artist_id ASC LIMIT 1
) c LEFT JOIN ({star.ARTISTS_ONE_PER_ID_SQL}) a ON c.sp_artist_id = a.a_id
"""

PEAK_HOUR_PER_TITLE_SQL = f"""
SELECT s_title, CAST(t_hour AS SMALLINT) AS peak_hour, plays FROM (
  SELECT s_title, t_hour, plays,
         row_number() OVER (PARTITION BY s_title ORDER BY plays DESC, t_hour ASC) AS rn
  FROM (
    SELECT s.s_title, t.t_hour, CAST(count(*) AS BIGINT) AS plays
    FROM ({star.SONGPLAY_MATCHES_SQL}) f
    JOIN ({star.TIME_SQL}) t ON f.sp_start_time = t.t_start_time
    JOIN (SELECT DISTINCT s_id, s_title FROM ({star.SONGS_SQL})) s ON f.sp_song_id = s.s_id
    GROUP BY s.s_title, t.t_hour
  )
) WHERE rn = 1
"""
