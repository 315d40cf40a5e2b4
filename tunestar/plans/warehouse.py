"""The whole warehouse job and the partitioned export of the star.

``run_warehouse_etl`` stages both sources once, builds the five analytical
tables, writes them as one new version, checks every constraint on the written
rows, evaluates the four reports over them, and commits. Only the commit
replaces the previous version, as a whole, so a broken constraint changes no table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.quality import enforce, table_violations, union_all
from tunestar.plans import reports, star
from tunestar.plans.star import with_match_flag
from tunestar.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from tunestar.session import default_warehouse
from tunestar.sources import versions
from tunestar.sources.log_lines import load_staging_events
from tunestar.sources.song_files import load_staging_songs
from tunestar.sources.tables import (
    CATALOG_TABLE,
    JSON_PATHS_TABLE,
    LOG_LINES_TABLE,
    LOG_TABLE,
    SONG_FILES_TABLE,
    read_table,
)

TABLE_ORDER = ["songplays", "users", "songs", "artists", "time"]
SONG_REQUIRED = ["song_id", "title", "artist_id", "artist_name", "year", "duration"]


@dataclass
class WarehouseRun:
    version: str
    root: str
    row_counts: DataFrame
    reports: dict[str, DataFrame]


def build_star(events: DataFrame, songs_staged: DataFrame) -> dict[str, DataFrame]:
    """The five analytical tables, unchecked; the fact carries its dense ids.

    Artists come from the staged songs, which keep the original coordinates.
    """
    return {
        "songplays": star.number_songplays(star.match_songplays(events, songs_staged)),
        "users": star.build_users(events, check=False),
        "songs": star.build_songs(songs_staged),
        "artists": star.build_artists(songs_staged),
        "time": star.build_time(events, check=False),
    }


def star_violations(tables: dict[str, DataFrame]) -> DataFrame:
    specs = {"songplays": SONGPLAYS, "users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME}
    return union_all([table_violations(tables[name], specs[name]) for name in TABLE_ORDER])


def loaded_files(events: DataFrame, file_column: str = "src_file") -> DataFrame:
    """The names of the log files behind ``events``, stored so that incremental loads skip them."""
    return events.select(F.col(file_column).alias("file_path")).where("file_path IS NOT NULL").distinct()


def evaluate_reports(fact: DataFrame, users: DataFrame, time: DataFrame) -> dict[str, DataFrame]:
    """The four reports over stored tables."""
    return {
        "total_plays": reports.count_total_plays(fact),
        "plays_by_level": reports.count_plays_by_level(fact),
        "top_users": reports.top_full_names(fact, users),
        "top_days": reports.top_days_of_month(fact, time),
    }


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


def write_checked(spark: SparkSession, root: str, version: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the tables of a version that is not committed yet, and check its star; returns the star's rows, read back.

    The checks read the written columns, so no table is worked out twice. If one fails, the version is never committed.
    """
    versions.write_tables(root, version, tables)
    written = {name: spark.read.parquet(versions.version_path(root, version, name)) for name in TABLE_ORDER}
    enforce(star_violations(written))
    return written


def run_staged(spark: SparkSession, events: DataFrame, songs_staged: DataFrame, root: str,
               file_column: str = "src_file") -> WarehouseRun:
    """Build, check and store the five tables from staged rows, which are read several times.

    The latest action per account is stored beside users, so that later merges can continue from it.
    """
    state = star.latest_action_state(events).checkpoint(eager=True)
    tables = build_star(events, songs_staged) | {"users": star.users_from_state(state)}
    version = versions.new_version_id()
    kept = tables | {"user_state": state, "loaded_files": loaded_files(events, file_column)}
    stored = write_checked(spark, root, version, kept)
    evaluated = evaluate_reports(stored["songplays"], stored["users"], stored["time"])
    versions.write_tables(root, version, {f"report_{k}": v for k, v in evaluated.items()})
    versions.commit(spark, root, version, [*kept, *(f"report_{k}" for k in evaluated)])
    report_frames = {k: spark.read.parquet(versions.version_path(root, version, f"report_{k}")) for k in evaluated}
    return WarehouseRun(version, root, count_rows(stored), report_frames)


def run_warehouse(spark: SparkSession, log: DataFrame, catalog: DataFrame, root: str) -> WarehouseRun:
    """The whole job from a parsed log and a catalogue; both are staged once and every table reads them."""
    return run_staged(spark, star.coerce_log(log).checkpoint(eager=True), star.stage_catalog(catalog).checkpoint(eager=True), root)


def run_warehouse_etl(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    root = warehouse_dir or versions.folder_store(spark, data_dir)
    run = run_warehouse(spark, read_table(spark, data_dir, LOG_TABLE), read_table(spark, data_dir, CATALOG_TABLE), root)
    return run.row_counts


# One table at a time ------------------------------------------------------------------


def store_songplays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and store the song-play fact of a data folder."""
    events, songs = star.load_star_inputs(spark, data_dir)
    tables = {"songplays": star.build_songplays(events, songs), "loaded_files": loaded_files(events)}
    return versions.replace_tables(spark, versions.folder_store(spark, data_dir), tables)["songplays"]


def store_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and store the users dimension of a data folder."""
    state = star.latest_action_state(star.coerce_log(read_table(spark, data_dir, LOG_TABLE))).checkpoint(eager=True)
    users = star.users_from_state(state)
    enforce(table_violations(users, USERS))
    return versions.replace_tables(spark, versions.folder_store(spark, data_dir), {"users": users, "user_state": state})["users"]


def store_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the songs dimension of a data folder."""
    return versions.replace_tables(spark, versions.folder_store(spark, data_dir), {"songs": star.songs_job(spark, data_dir)})["songs"]


def store_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the artists dimension of a data folder."""
    tables = {"artists": star.artists_job(spark, data_dir)}
    return versions.replace_tables(spark, versions.folder_store(spark, data_dir), tables)["artists"]


def store_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the time dimension of a data folder."""
    return versions.replace_tables(spark, versions.folder_store(spark, data_dir), {"time": star.time_job(spark, data_dir)})["time"]


# From raw files -----------------------------------------------------------------------


def staged_from_json(lines: DataFrame, paths: DataFrame, song_files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(staging events, staging songs, quarantine) of raw log lines and song files that can fill the star.

    Besides what cannot be parsed, a row is set aside if it lacks what a required column needs
    or has a text over its limit. The quarantine has ``source_file, line_no, reason``; song files have no line.
    """
    songs, bad_songs = load_staging_songs(song_files)
    lacking = reduce(Column.__or__, [F.col(c).isNull() for c in SONG_REQUIRED])
    good_songs = songs.where(~lacking).checkpoint(eager=True)
    bad_songs = bad_songs.unionByName(songs.where(lacking).select("path", F.lit("missing_field").alias("reason")))

    events, bad_lines = load_staging_events(lines, paths)
    named = reduce(Column.__and__, [F.col(c).isNotNull() for c in ("first_name", "last_name", "gender", "level")])
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in ("user_id", "level", "session_id")])
    flagged = with_match_flag(events, good_songs).withColumn("reason", (
        F.when(F.col("ts").isNull(), "missing_ts")
        .when(F.col("user_id").isNotNull() & ~named, "missing_profile")
        .when((F.char_length("gender") > 6) | (F.char_length("level") > 6), "over_limit")
        .when(F.col("_match") & ~complete, "missing_user")
        .when(F.col("user_id").try_cast("int").isNull() & F.col("user_id").isNotNull(), "bad_number")
    )).checkpoint(eager=True)
    bad_lines = bad_lines.unionByName(flagged.where("reason IS NOT NULL").select("file_path", "line_no", "reason"))
    quarantine = bad_lines.withColumnRenamed("file_path", "source_file").unionByName(
        bad_songs.select(F.col("path").alias("source_file"), F.lit(None).cast("bigint").alias("line_no"), "reason"))
    return flagged.where("reason IS NULL").select(*events.columns), good_songs, quarantine


def run_warehouse_from_json(spark: SparkSession, lines: DataFrame, paths: DataFrame, song_files: DataFrame, root: str) -> DataFrame:
    """The whole job from raw log lines and song files; returns the rows per stored table."""
    events, songs, quarantine = staged_from_json(lines, paths, song_files)
    staged = versions.replace_tables(
        spark, root, {"staging_events": events, "staging_songs": songs, "quarantine": quarantine})
    run = run_staged(spark, staged["staging_events"], staged["staging_songs"], root, "file_path")
    return count_rows(staged).unionByName(run.row_counts)


def warehouse_from_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = [LOG_LINES_TABLE, JSON_PATHS_TABLE, SONG_FILES_TABLE]
    root = versions.folder_store(spark, data_dir, "from_json", inputs)
    return run_warehouse_from_json(spark, *[read_table(spark, data_dir, name) for name in inputs], root)


def run_warehouse_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_warehouse_etl(spark, data_dir)


def export_star(spark: SparkSession, fact: DataFrame, time: DataFrame, root: str) -> DataFrame:
    """Store fact and time partitioned by year and month of their start time.

    Each export is a new committed version, so rewriting replaces the whole
    output; the result counts rows per partition as read back.
    """
    parts = {
        "songplays": fact.withColumns({"year": F.year("sp_start_time"), "month": F.month("sp_start_time")}),
        "time": time.withColumns({"year": F.year("t_start_time"), "month": F.month("t_start_time")}),
    }
    version = versions.new_version_id()
    versions.write_tables(root, version, parts, {name: ["year", "month"] for name in parts})
    versions.commit(spark, root, version, list(parts))
    frames = []
    for name in parts:
        back = spark.read.parquet(versions.version_path(root, version, name))
        frames.append(
            back.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "year", "month", "row_count")
        )
    return union_all(frames)


def export_star_partitioned(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    root = export_dir or f"{default_warehouse(spark)}/tunestar_export"
    events, songs = star.load_star_inputs(spark, data_dir)
    return export_star(spark, star.build_songplays(events, songs), star.build_time(events), root)


def export_star_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_star_partitioned(spark, data_dir)


# Reference SQL (DuckDB) ------------------------------------------------------------

RUN_WAREHOUSE_ETL_SQL = f"""
SELECT 'songplays' AS table_name, count(*) AS row_count FROM ({star.SONGPLAY_MATCHES_SQL})
UNION ALL SELECT 'users', count(*) FROM ({star.USERS_SQL})
UNION ALL SELECT 'songs', count(*) FROM ({star.SONGS_SQL})
UNION ALL SELECT 'artists', count(*) FROM ({star.ARTISTS_SQL})
UNION ALL SELECT 'time', count(*) FROM ({star.TIME_SQL})
"""

EXPORT_STAR_PARTITIONED_SQL = f"""
SELECT 'songplays' AS table_name, CAST(year(sp_start_time) AS INTEGER) AS year,
       CAST(month(sp_start_time) AS INTEGER) AS month, count(*) AS row_count
FROM ({star.SONGPLAY_MATCHES_SQL}) GROUP BY 2, 3
UNION ALL
SELECT 'time', CAST(year(t_start_time) AS INTEGER), CAST(month(t_start_time) AS INTEGER), count(*)
FROM ({star.TIME_SQL}) GROUP BY 2, 3
"""
