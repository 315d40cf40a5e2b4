"""The four reports kept current by adding each load's plays to stored counts.

Plays are stored as counts per level, account and day of the month, from which all four reports follow. A load
appends the counts of its own plays, the names of its files and the latest actions of its accounts in one
commit, so every file is counted once, also after a stop, and earlier plays are never read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.plans import star
from tunestar.plans.incremental import (
    INCREMENTAL_LOG_LOAD_SQL,
    UPSERT_USERS_LATEST_SQL,
    accepted_new_lines,
    current_catalog,
    merge_latest_state,
    unloaded_lines,
)
from tunestar.plans.warehouse import loaded_files
from tunestar.sources import versions
from tunestar.sources.tables import CATALOG_TABLE, JSON_PATHS_TABLE, LOG_LINES_TABLE, LOG_TABLE, SONG_FILES_TABLE, read_table

TOP = 5


def play_counts(plays: DataFrame) -> DataFrame:
    return plays.groupBy("sp_level", "sp_user_id", F.dayofmonth("sp_start_time").alias("day")).agg(F.count("*").alias("plays"))


def start_counts(spark: SparkSession, root: str, log: DataFrame, catalog: DataFrame) -> None:
    """Fill an empty store from the parsed log."""
    events = star.coerce_log(log).checkpoint(eager=True)
    versions.replace_tables(spark, root, {
        "play_counts": play_counts(star.match_songplays(events, star.stage_catalog(catalog))),
        "user_state": star.latest_action_state(events), "loaded_files": loaded_files(events)})


def add_new_files(spark: SparkSession, root: str, lines: DataFrame, paths: DataFrame, catalog: DataFrame, song_files: DataFrame) -> bool:
    """Count the plays of log files that the store has not seen; False if there are none."""
    loaded = versions.read_current(spark, root, "loaded_files")
    files = unloaded_lines(lines, loaded).select("file_path").distinct().checkpoint(eager=True)
    if files.isEmpty():
        return False
    songs = star.stage_catalog(current_catalog(catalog, song_files)).checkpoint(eager=True)
    accepted = accepted_new_lines(lines, paths, loaded, songs)[0].checkpoint(eager=True)
    state = merge_latest_state(versions.read_current(spark, root, "user_state"), accepted)
    versions.replace_tables(spark, root, {"user_state": state}, {"play_counts": play_counts(star.match_songplays(accepted, songs)), "loaded_files": files})
    return True


def reports_from_counts(counts: DataFrame, users: DataFrame) -> DataFrame:
    """``report, item, plays`` for the rows of all four reports."""
    plays = F.coalesce(F.sum("plays"), F.lit(0)).alias("plays")
    per_user = counts.groupBy("sp_user_id").agg(plays).join(users, F.col("sp_user_id") == F.col("u_id"))
    name = F.concat("u_first_name", F.lit(" "), "u_last_name")
    leading = lambda rows, key: rows.orderBy(F.desc("plays"), key).limit(TOP)
    found = {
        "total_plays": counts.agg(plays).withColumn("item", F.lit("all")),
        "plays_by_level": counts.groupBy(F.col("sp_level").alias("item")).agg(plays),
        "top_users": leading(per_user.groupBy(name.alias("item")).agg(plays), "item"),
        "top_days": leading(counts.groupBy("day").agg(plays), "day").withColumn("item", F.col("day").cast("string")),
    }
    return reduce(DataFrame.unionByName, [rows.select(F.lit(report).alias("report"), "item", "plays") for report, rows in found.items()])


def keep_reports_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the newly arrived files of a data folder to its stored counts and return the four reports."""
    root = versions.folder_store(spark, data_dir, "current_reports")
    try:
        versions.current_version(spark, root, "play_counts")
    except versions.NoCommittedVersion:
        start_counts(spark, root, read_table(spark, data_dir, LOG_TABLE), read_table(spark, data_dir, CATALOG_TABLE))
    add_new_files(spark, root, *[read_table(spark, data_dir, name) for name in (LOG_LINES_TABLE, JSON_PATHS_TABLE, CATALOG_TABLE, SONG_FILES_TABLE)])
    return reports_from_counts(versions.read_current(spark, root, "play_counts"), star.users_from_state(versions.read_current(spark, root, "user_state")))


# The reports computed afresh over all plays, old and new.
KEEP_REPORTS_CURRENT_SQL = f"""
WITH plays AS (SELECT sp_level, sp_user_id, sp_start_time FROM ({star.SONGPLAY_MATCHES_SQL})
               UNION ALL SELECT sp_level, sp_user_id, sp_start_time FROM ({INCREMENTAL_LOG_LOAD_SQL})),
people AS ({UPSERT_USERS_LATEST_SQL})
SELECT 'total_plays' AS report, 'all' AS item, count(*) AS plays FROM plays
UNION ALL SELECT 'plays_by_level', sp_level, count(*) FROM plays GROUP BY sp_level
UNION ALL (SELECT 'top_users', u_first_name || ' ' || u_last_name AS item, count(*) AS n FROM plays JOIN people ON sp_user_id = u_id
           GROUP BY 2 ORDER BY n DESC, item NULLS FIRST LIMIT {TOP})
UNION ALL (SELECT 'top_days', CAST(day(sp_start_time) AS VARCHAR), count(*) AS n FROM plays GROUP BY day(sp_start_time)
           ORDER BY n DESC, day(sp_start_time) LIMIT {TOP})
"""
