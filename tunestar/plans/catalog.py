"""Catalogue quality and match coverage; constraint audits of the star tables.

The checks are single aggregates or anti-joins. Joins from log rows to the
catalogue use only the distinct match keys of the catalogue, so they never
fan out and the catalogue side is small enough to broadcast once counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.numbers import truncate_whole_long, user_id_int
from tunestar.functions.timefn import epoch_ms_to_second_ntz, utc_date
from tunestar.operators.joins import join_checked
from tunestar.operators.quality import (
    duplicate_keys,
    null_counts,
    orphan_counts,
    over_length_counts,
    union_all,
)
from tunestar.plans import star
from tunestar.schemas import ANALYTICAL, SPECS
from tunestar.sources.tables import CATALOG_TABLE, LOG_TABLE, read_table

PLAY_PAGE = "NextSong"


def _catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct (artist, title, whole seconds) keys of the catalogue."""
    return (
        catalog.select(
            F.col("artist_name").alias("_artist"),
            F.col("title").alias("_title"),
            truncate_whole_long("duration").alias("_secs"),
        )
        .where(F.col("_artist").isNotNull() & F.col("_title").isNotNull() & F.col("_secs").isNotNull())
        .distinct()
    )


def _play_keys(log: DataFrame) -> DataFrame:
    return log.where(F.col("page") == PLAY_PAGE).withColumns(
        {"_artist": F.col("artist"), "_title": F.col("song"), "_secs": truncate_whole_long("length")}
    )


def unmatched_song_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    misses = join_checked(_play_keys(log), _catalog_keys(catalog), ["_artist", "_title", "_secs"], "left_anti")
    listener = F.when(F.col("userId") != "", F.col("userId"))
    return misses.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(listener).alias("listeners")
    )


def match_rate_by_day(log: DataFrame, catalog: DataFrame) -> DataFrame:
    keys = _catalog_keys(catalog).withColumn("_hit", F.lit(1))
    marked = join_checked(_play_keys(log), keys, ["_artist", "_title", "_secs"], "left")
    return (
        marked.groupBy(utc_date("ts").alias("play_date"))
        .agg(F.count(F.lit(1)).alias("song_events"), F.count("_hit").alias("matched_events"))
        .withColumn("match_rate", F.col("matched_events") / F.col("song_events"))
    )


def _fold(c: str) -> F.Column:
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def fuzzy_song_match(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Case- and blank-insensitive name match with lengths within one second.

    An equi-join on the folded names, then a band filter on the lengths;
    the folded catalogue side is broadcast when counted small.
    """
    plays = log.where(F.col("page") == PLAY_PAGE).select(
        _fold("artist").alias("_fa"), _fold("song").alias("_fs"), "artist", "song", "length", "ts", "userId"
    )
    records = catalog.select(
        _fold("artist_name").alias("_fa"), _fold("title").alias("_fs"),
        "artist_name", "title", "duration", "song_id", "artist_id",
    )
    pairs = join_checked(plays, records, ["_fa", "_fs"], "inner").where(
        F.abs(F.col("length") - F.col("duration")) < F.lit(1.0)
    )
    exact = (
        (F.col("artist") == F.col("artist_name"))
        & (F.col("song") == F.col("title"))
        & (truncate_whole_long("length") == truncate_whole_long("duration"))
    )
    return pairs.select(
        epoch_ms_to_second_ntz("ts").alias("start_time"),
        user_id_int("userId").alias("user_id"),
        "song_id", "artist_id", "length", "duration",
        F.coalesce(exact, F.lit(False)).alias("exact"),
    )


def catalog_conflicting_songs(catalog: DataFrame) -> DataFrame:
    return (
        catalog.groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.struct("title", "artist_id", "duration", "year")).alias("versions"),
            F.min("duration").alias("min_duration"),
            F.max("duration").alias("max_duration"),
        )
        .where(F.col("versions") >= 2)
    )


def artist_attribute_conflicts(catalog: DataFrame) -> DataFrame:
    return (
        catalog.groupBy("artist_id")
        .agg(
            F.count_distinct(
                F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
            ).alias("tuples"),
            F.count_distinct("song_id").alias("songs"),
        )
        .where(F.col("tuples") >= 2)
    )


def shared_artist_names(catalog: DataFrame) -> DataFrame:
    return (
        catalog.groupBy("artist_name")
        .agg(F.count_distinct("artist_id").alias("artist_ids"))
        .where(F.col("artist_ids") >= 2)
    )


def songs_never_played(catalog: DataFrame, fact: DataFrame) -> DataFrame:
    songs = catalog.groupBy("song_id").agg(F.min("title").alias("title"), F.min("artist_id").alias("artist_id"))
    played = fact.select(F.col("sp_song_id").alias("song_id")).distinct()
    return songs.join(played, "song_id", "left_anti")


def catalog_by_release_year(catalog: DataFrame) -> DataFrame:
    return (
        catalog.distinct()
        .groupBy(F.col("year").cast("int").alias("year"))
        .agg(
            F.count_distinct("song_id").alias("songs"),
            F.count_distinct("artist_id").alias("artists"),
            F.avg("duration").alias("mean_duration"),
        )
    )


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null rows per required column of the five analytical tables."""
    return union_all([null_counts(tables[s.name], s.name, s.required) for s in ANALYTICAL])


def check_max_length(tables: dict[str, DataFrame]) -> DataFrame:
    """Over-long values per limited column of staging and analytical tables."""
    limited = {
        "staging_events": SPECS["staging_events"].limited,
        "staging_songs": SPECS["staging_songs"].limited,
        "songplays": SPECS["songplays"].limited,
        "users": SPECS["users"].limited,
        "songs": SPECS["songs"].limited,
        "artists": SPECS["artists"].limited,
    }
    return union_all([over_length_counts(tables[name], name, cols) for name, cols in limited.items()])


def check_songs_primary_key(songs: DataFrame) -> DataFrame:
    return duplicate_keys(songs, ["s_id", "s_title", "s_duration"], "rows")


def check_foreign_keys(fact: DataFrame, users: DataFrame, time: DataFrame, songs: DataFrame,
                       artists: DataFrame) -> DataFrame:
    return orphan_counts(fact, {
        "users": ("sp_user_id", users, "u_id"),
        "time": ("sp_start_time", time, "t_start_time"),
        "songs": ("sp_song_id", songs, "s_id"),
        "artists": ("sp_artist_id", artists, "a_id"),
    })


# Jobs over a data folder -------------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, LOG_TABLE), read_table(spark, data_dir, CATALOG_TABLE)


def unmatched_song_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_song_plays(*_inputs(spark, data_dir))


def match_rate_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_rate_by_day(*_inputs(spark, data_dir))


def fuzzy_song_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuzzy_song_match(*_inputs(spark, data_dir))


def catalog_conflicting_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_conflicting_songs(read_table(spark, data_dir, CATALOG_TABLE))


def artist_attribute_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_attribute_conflicts(read_table(spark, data_dir, CATALOG_TABLE))


def shared_artist_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_artist_names(read_table(spark, data_dir, CATALOG_TABLE))


def songs_never_played_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs_never_played(read_table(spark, data_dir, CATALOG_TABLE), star.songplay_matches_job(spark, data_dir))


def catalog_by_release_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_by_release_year(read_table(spark, data_dir, CATALOG_TABLE))


def _unchecked_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    log, catalog = _inputs(spark, data_dir)
    events = star.coerce_log(log)
    staged_songs = star.stage_catalog(catalog)
    matches = star.match_songplays(events, staged_songs)
    return {
        "staging_events": events,
        "staging_songs": catalog,
        "songplays": matches,
        "users": star.build_users(events, check=False),
        "songs": star.build_songs(staged_songs),
        "artists": star.build_artists(catalog),
        "time": star.build_time(events, check=False),
    }


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _unchecked_star(spark, data_dir)
    numbered = tables["songplays"].withColumn("sp_id", F.lit(0))  # ids count rows and are never null, so none are made here
    return check_not_null(tables | {"songplays": numbered})


def check_max_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_max_length(_unchecked_star(spark, data_dir))


def check_songs_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_songs_primary_key(star.songs_job(spark, data_dir))


def check_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _unchecked_star(spark, data_dir)
    return check_foreign_keys(t["songplays"], t["users"], t["time"], t["songs"], t["artists"])


# Reference SQL (DuckDB) ------------------------------------------------------------

_KEYS = "(SELECT DISTINCT artist_name, title, trunc(duration) AS secs FROM song_catalog)"

UNMATCHED_SONG_PLAYS_SQL = f"""
SELECT l.artist, l.song, count(*) AS plays, count(DISTINCT NULLIF(l.userId, '')) AS listeners
FROM listen_log l
WHERE l.page = 'NextSong' AND NOT EXISTS (
  SELECT 1 FROM {_KEYS} k WHERE k.artist_name = l.artist AND k.title = l.song AND k.secs = trunc(l.length))
GROUP BY l.artist, l.song
"""

MATCH_RATE_BY_DAY_SQL = f"""
SELECT CAST(make_timestamp(l.ts * 1000) AS DATE) AS play_date, count(*) AS song_events,
       count(k.secs) AS matched_events, count(k.secs) / count(*) AS match_rate
FROM listen_log l LEFT JOIN {_KEYS} k
  ON k.artist_name = l.artist AND k.title = l.song AND k.secs = trunc(l.length)
WHERE l.page = 'NextSong' GROUP BY 1
"""

FUZZY_SONG_MATCH_SQL = """
SELECT make_timestamp((l.ts // 1000) * 1000000) AS start_time,
       CAST(NULLIF(l.userId, '') AS INTEGER) AS user_id, c.song_id, c.artist_id, l.length, c.duration,
       coalesce(l.artist = c.artist_name AND l.song = c.title AND trunc(l.length) = trunc(c.duration), false) AS exact
FROM listen_log l JOIN song_catalog c
  ON lower(regexp_replace(l.artist, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(c.artist_name, '^\\s+|\\s+$', '', 'g'))
 AND lower(regexp_replace(l.song, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(c.title, '^\\s+|\\s+$', '', 'g'))
 AND abs(l.length - c.duration) < 1.0
WHERE l.page = 'NextSong'
"""

CATALOG_CONFLICTING_SONGS_SQL = """
SELECT song_id, count(*) AS records, count(DISTINCT (title, artist_id, duration, year)) AS versions,
       min(duration) AS min_duration, max(duration) AS max_duration
FROM song_catalog GROUP BY song_id HAVING count(DISTINCT (title, artist_id, duration, year)) >= 2
"""

ARTIST_ATTRIBUTE_CONFLICTS_SQL = """
SELECT artist_id, count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS tuples,
       count(DISTINCT song_id) AS songs
FROM song_catalog GROUP BY artist_id
HAVING count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) >= 2
"""

SHARED_ARTIST_NAMES_SQL = """
SELECT artist_name, count(DISTINCT artist_id) AS artist_ids FROM song_catalog
GROUP BY artist_name HAVING count(DISTINCT artist_id) >= 2
"""

SONGS_NEVER_PLAYED_SQL = f"""
SELECT song_id, min(title) AS title, min(artist_id) AS artist_id FROM song_catalog
WHERE song_id NOT IN (SELECT sp_song_id FROM ({star.SONGPLAY_MATCHES_SQL}))
GROUP BY song_id
"""

CATALOG_BY_RELEASE_YEAR_SQL = """
SELECT CAST(year AS INTEGER) AS year, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
       avg(duration) AS mean_duration
FROM (SELECT DISTINCT * FROM song_catalog) GROUP BY year
"""

_NN = "count(*) FILTER (WHERE {c} IS NULL)"


def _null_rows_sql(table: str, source: str, columns: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, {_NN.format(c=c)} AS null_rows FROM ({source})"
             for c in columns]
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join([
    _null_rows_sql("songplays", star.SONGPLAYS_SQL, SPECS["songplays"].required),
    _null_rows_sql("users", star.USERS_SQL, SPECS["users"].required),
    _null_rows_sql("songs", star.SONGS_SQL, SPECS["songs"].required),
    _null_rows_sql("artists", star.ARTISTS_SQL, SPECS["artists"].required),
    _null_rows_sql("time", star.TIME_SQL, SPECS["time"].required),
])


def _over_rows_sql(table: str, source: str, limits: list[tuple[str, int]]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
             f"count(*) FILTER (WHERE length({c}) > {n}) AS over_rows FROM ({source})" for c, n in limits]
    return "\nUNION ALL\n".join(parts)


CHECK_MAX_LENGTH_SQL = "\nUNION ALL\n".join([
    _over_rows_sql("staging_events", star.STAGING_EVENTS_SQL, SPECS["staging_events"].limited),
    _over_rows_sql("staging_songs", "SELECT * FROM song_catalog", SPECS["staging_songs"].limited),
    _over_rows_sql("songplays", star.SONGPLAY_MATCHES_SQL, SPECS["songplays"].limited),
    _over_rows_sql("users", star.USERS_SQL, SPECS["users"].limited),
    _over_rows_sql("songs", star.SONGS_SQL, SPECS["songs"].limited),
    _over_rows_sql("artists", star.ARTISTS_SQL, SPECS["artists"].limited),
])

CHECK_SONGS_PRIMARY_KEY_SQL = f"""
SELECT s_id, s_title, s_duration, count(*) AS "rows" FROM ({star.SONGS_SQL})
GROUP BY s_id, s_title, s_duration HAVING count(*) > 1
"""


def _orphans_sql(link: str, fact_key: str, dim_sql: str, dim_key: str) -> str:
    return (f"SELECT '{link}' AS link, count(*) AS orphan_rows FROM ({star.SONGPLAY_MATCHES_SQL}) f "
            f"WHERE NOT EXISTS (SELECT 1 FROM ({dim_sql}) d WHERE d.{dim_key} = f.{fact_key})")


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join([
    _orphans_sql("users", "sp_user_id", star.USERS_SQL, "u_id"),
    _orphans_sql("time", "sp_start_time", star.TIME_SQL, "t_start_time"),
    _orphans_sql("songs", "sp_song_id", star.SONGS_SQL, "s_id"),
    _orphans_sql("artists", "sp_artist_id", star.ARTISTS_SQL, "a_id"),
])
