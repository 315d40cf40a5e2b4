"""Incremental loads: newly arrived log files and song files merged into the star.

New log lines are parsed, quarantined where they break a rule, matched to
the current catalogue and appended to the fact with ids that continue the
stored ones. Users and songs are merged by key. All of them work on the
store that the warehouse job fills, and each change is one commit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.joins import join_checked
from tunestar.operators.quality import enforce, table_violations
from tunestar.plans import star
from tunestar.plans.warehouse import loaded_files, store_songplays_job
from tunestar.schemas import SONGPLAYS
from tunestar.sources import versions
from tunestar.sources.log_lines import LOAD_STAGING_EVENTS_SQL, load_staging_events
from tunestar.sources.song_files import LOAD_STAGING_SONGS_SQL, load_staging_songs
from tunestar.sources.tables import (
    CATALOG_TABLE,
    JSON_PATHS_TABLE,
    LOG_LINES_TABLE,
    LOG_TABLE,
    SONG_FILES_TABLE,
    read_table,
)

GENDER_LIMIT = 6
SONG_FIELDS = ["song_id", "title", "artist_id", "year", "duration"]


def unloaded_lines(lines: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Lines of files that are not yet loaded (``loaded_files`` has ``file_path``)."""
    return join_checked(lines, loaded_files.select("file_path").distinct(), "file_path", "left_anti")


def latest_songs(staged: DataFrame) -> DataFrame:
    """Per song id, the staged record of its file of greatest path; records without an id are left out."""
    columns = [c for c in staged.columns if c != "path"]
    latest = staged.where("song_id IS NOT NULL").groupBy("song_id").agg(F.max(F.struct("path", *columns)).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in columns])


def current_catalog(catalog: DataFrame, song_files: DataFrame) -> DataFrame:
    """Catalogue records, with each song id found in a well-formed song file
    replaced by the record of its file of greatest path."""
    good, _ = load_staging_songs(song_files)
    from_files = latest_songs(good)
    kept = join_checked(catalog, from_files.select("song_id"), "song_id", "left_anti")
    return kept.select(*from_files.columns).unionByName(from_files)


def accepted_new_lines(lines: DataFrame, paths: DataFrame, loaded_files: DataFrame, songs: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """(accepted staging rows, quarantine) of the lines of files not yet loaded.

    Quarantined besides unparseable lines: a missing ts, a gender over six
    characters, and a play (a line that matches a record) without a user id.
    """
    good, bad = load_staging_events(unloaded_lines(lines, loaded_files), paths)
    flagged = star.with_match_flag(good, songs)
    reason = (
        F.when(F.col("ts").isNull(), F.lit("missing_ts"))
        .when(F.char_length("gender") > F.lit(GENDER_LIMIT), F.lit("over_limit"))
        .when(F.col("_match") & F.col("user_id").isNull(), F.lit("missing_user"))
    )
    flagged = flagged.withColumn("_reason", reason)
    accepted = flagged.where(F.col("_reason").isNull()).select(*good.columns)
    rejected = flagged.where(F.col("_reason").isNotNull()).select("file_path", "line_no", F.col("_reason").alias("reason"))
    return accepted, bad.unionByName(rejected)


def append_new_log_files(spark: SparkSession, root: str, lines: DataFrame, paths: DataFrame,
                         catalog: DataFrame, song_files: DataFrame) -> int:
    """Append the plays of log files that the store of ``root`` has not loaded; returns their number.

    The store already holds ``songplays`` and ``loaded_files``. Ids continue after the
    greatest stored one. One commit makes the plays, the file names and the lines set aside
    visible together, so a stop at any point leaves each file stored once after a rerun.
    """
    loaded = versions.read_current(spark, root, "loaded_files")
    files = unloaded_lines(lines, loaded).select("file_path").distinct().checkpoint(eager=True)
    if files.isEmpty():
        return 0
    songs = star.stage_catalog(current_catalog(catalog, song_files)).checkpoint(eager=True)
    accepted, quarantine = accepted_new_lines(lines, paths, loaded, songs)
    last_id = versions.read_current(spark, root, "songplays").agg(F.max("sp_id")).first()[0]
    fact = star.number_songplays(star.match_songplays(accepted, songs), start=0 if last_id is None else last_id + 1)
    enforce(table_violations(fact, SONGPLAYS, check_limits=False))
    stored = versions.replace_tables(
        spark, root, {}, {"songplays": fact, "loaded_files": files, "quarantined_new_lines": quarantine})
    return stored["songplays"].count()


def incremental_log_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newly arrived log files of a data folder to its stored fact; returns all appended plays.

    A store without a fact first gets the plays of the parsed log.
    """
    root = versions.folder_store(spark, data_dir)
    try:
        versions.current_version(spark, root, "songplays")
    except versions.NoCommittedVersion:
        store_songplays_job(spark, data_dir)
    names = [LOG_LINES_TABLE, JSON_PATHS_TABLE, CATALOG_TABLE, SONG_FILES_TABLE]
    append_new_log_files(spark, root, *[read_table(spark, data_dir, name) for name in names])
    return versions.read_appended(spark, root, "songplays")


# Users and songs merges ---------------------------------------------------------------


def merge_latest_state(state: DataFrame, events: DataFrame) -> DataFrame:
    """Fold new actions into a latest-action state; merging twice changes nothing."""
    return state.unionByName(star.latest_action_state(events)).groupBy("user_id").agg(F.max("_a").alias("_a"))


def upsert_users(spark: SparkSession, root: str, events: DataFrame) -> DataFrame:
    """Merge staged actions into the stored latest-action state of ``root`` and
    commit the result as a new version; merging the same actions again
    stores the same table. Returns the users table of the new version."""
    try:
        state = versions.read_current(spark, root, "user_state")
    except versions.NoCommittedVersion:
        state = None
    merged = star.latest_action_state(events) if state is None else merge_latest_state(state, events)
    version = versions.new_version_id()
    versions.write_tables(root, version, {"user_state": merged})
    stored = spark.read.parquet(versions.version_path(root, version, "user_state"))
    versions.write_tables(root, version, {"users": star.users_from_state(stored)})
    versions.commit(spark, root, version, ["user_state", "users"])
    return spark.read.parquet(versions.version_path(root, version, "users"))


def new_lines_of_folder(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(accepted staging rows, quarantine) of the log lines whose files the parsed log of a data folder lacks."""
    songs = star.stage_catalog(current_catalog(read_table(spark, data_dir, CATALOG_TABLE),
                                               read_table(spark, data_dir, SONG_FILES_TABLE)))
    return accepted_new_lines(read_table(spark, data_dir, LOG_LINES_TABLE), read_table(spark, data_dir, JSON_PATHS_TABLE),
                              loaded_files(read_table(spark, data_dir, LOG_TABLE)), songs)


def upsert_users_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accounts in newly arrived log lines into the stored users; an empty store first gets the parsed log's."""
    root = versions.folder_store(spark, data_dir)
    accepted, _ = new_lines_of_folder(spark, data_dir)
    try:
        versions.current_version(spark, root, "user_state")
    except versions.NoCommittedVersion:
        columns = ["user_id", *star.LATEST_ACTION_ORDER]
        accepted = star.coerce_log(read_table(spark, data_dir, LOG_TABLE)).select(columns).unionByName(accepted.select(columns))
    return upsert_users(spark, root, accepted)


def song_updates(song_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one staged record per song id from its file of greatest path, quarantine)."""
    good, bad = load_staging_songs(song_files)
    lacking = reduce(Column.__or__, [F.col(c).isNull() for c in SONG_FIELDS])
    records = latest_songs(good.where(~lacking))
    return records, bad.unionByName(good.where(lacking).select("path", F.lit("missing_field").alias("reason")))


def merge_songs(songs: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace every songs row of an updated id by its update; idempotent."""
    kept = join_checked(songs, updates.select("s_id"), "s_id", "left_anti")
    return kept.unionByName(updates)


def upsert_songs(spark: SparkSession, root: str, song_files: DataFrame, initial: DataFrame | None = None
                 ) -> DataFrame:
    """Merge song files into the stored songs table of ``root`` (``initial``
    seeds an empty store) and commit a new version; idempotent on rerun."""
    try:
        songs = versions.read_current(spark, root, "songs")
    except versions.NoCommittedVersion:
        if initial is None:
            raise
        songs = initial
    updates, quarantine = song_updates(song_files)
    merged = merge_songs(songs, star.build_songs(updates))
    return versions.replace_tables(spark, root, {"songs": merged, "quarantined_songs": quarantine})["songs"]


def upsert_songs_from_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the song files of a data folder into its stored songs; an empty store starts from the catalogue."""
    return upsert_songs(spark, versions.folder_store(spark, data_dir), read_table(spark, data_dir, SONG_FILES_TABLE),
                        star.songs_job(spark, data_dir))


# Reference SQL (DuckDB) ------------------------------------------------------------

_LATEST_FILES = f"""
good_songs AS ({LOAD_STAGING_SONGS_SQL}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY path DESC) AS rn
                          FROM good_songs) WHERE rn = 1)"""

_ACCEPTED = f"""
staged AS ({LOAD_STAGING_EVENTS_SQL}),
remaining AS (SELECT * FROM staged WHERE file_path NOT IN (SELECT DISTINCT src_file FROM listen_log
                                                           WHERE src_file IS NOT NULL)),
{_LATEST_FILES},
cat AS (SELECT artist_name, title, CAST(trunc(duration) AS DECIMAL(18,0)) AS duration, song_id, artist_id
        FROM song_catalog WHERE song_id NOT IN (SELECT song_id FROM latest WHERE song_id IS NOT NULL)
        UNION ALL SELECT artist_name, title, duration, song_id, artist_id FROM latest WHERE song_id IS NOT NULL),
keys AS (SELECT DISTINCT artist_name, title, duration FROM cat
         WHERE artist_name IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL),
flagged AS (SELECT r.*, EXISTS (SELECT 1 FROM keys k WHERE k.artist_name = r.artist AND k.title = r.song
                                                      AND k.duration = r.length) AS matched
            FROM remaining r),
accepted AS (SELECT * FROM flagged WHERE ts IS NOT NULL AND NOT coalesce(length(gender) > 6, false)
                                       AND NOT (matched AND user_id IS NULL))"""

INCREMENTAL_LOG_LOAD_SQL = f"""
WITH {_ACCEPTED},
m AS (SELECT make_timestamp((a.ts // 1000) * 1000000) AS sp_start_time, CAST(a.user_id AS INTEGER) AS sp_user_id,
             a.level AS sp_level, c.song_id AS sp_song_id, c.artist_id AS sp_artist_id,
             a.session_id AS sp_session_id, a.location AS sp_location, a.user_agent AS sp_user_agent
      FROM accepted a JOIN cat c ON a.artist = c.artist_name AND a.song = c.title AND a.length = c.duration),
n0 AS (SELECT count(*) AS n FROM ({star.SONGPLAY_MATCHES_SQL}))
SELECT CAST(n0.n + row_number() OVER (ORDER BY sp_start_time NULLS LAST, sp_user_id NULLS LAST, sp_level NULLS LAST,
           sp_song_id NULLS LAST, sp_artist_id NULLS LAST, sp_session_id NULLS LAST, sp_location NULLS LAST,
           sp_user_agent NULLS LAST) - 1 AS BIGINT) AS sp_id, m.*
FROM m, n0
"""

UPSERT_USERS_LATEST_SQL = f"""
WITH {_ACCEPTED},
acts AS (SELECT CAST(NULLIF(userId, '') AS BIGINT) AS user_id, ts, sessionId AS session_id, itemInSession,
                firstName AS first_name, lastName AS last_name, gender, level FROM listen_log
         UNION ALL
         SELECT user_id, ts, session_id, itemInSession, first_name, last_name, gender, level FROM accepted)
SELECT CAST(user_id AS INTEGER) AS u_id, first_name AS u_first_name, last_name AS u_last_name, gender AS u_gender,
       level AS u_level
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, session_id DESC NULLS LAST,
             itemInSession DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
             gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
      FROM acts WHERE user_id IS NOT NULL)
WHERE rn = 1
"""

UPSERT_SONGS_FROM_FILES_SQL = f"""
WITH good_songs AS ({LOAD_STAGING_SONGS_SQL}),
usable AS (SELECT * FROM good_songs WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL
                                      AND year IS NOT NULL AND duration IS NOT NULL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY path DESC) AS rn FROM usable)
           WHERE rn = 1)
SELECT song_id AS s_id, title AS s_title, artist_id AS s_artist_id, CAST(year AS INTEGER) AS s_year,
       duration AS s_duration FROM latest
UNION ALL
SELECT * FROM ({star.SONGS_SQL}) s WHERE s.s_id NOT IN (SELECT song_id FROM latest)
"""
