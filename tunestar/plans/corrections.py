"""Changes to stored tables: late song corrections, a strict load of songs, and the daily refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.operators.joins import join_checked
from tunestar.plans import incremental, star, warehouse
from tunestar.schemas import FACT_ORDER, SONGPLAYS
from tunestar.session import checkpoint_dir
from tunestar.sources import parts, versions
from tunestar.sources.song_files import LOAD_STAGING_SONGS_SQL, load_staging_songs
from tunestar.sources.tables import (
    CATALOG_TABLE,
    JSON_PATHS_TABLE,
    LOG_LINES_TABLE,
    LOG_TABLE,
    SONG_FILES_TABLE,
    read_table,
)


def songplay_changes(stored: DataFrame, events: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct plays that the stored fact holds too often or too rarely, given corrected song ``records``.

    Only plays of the corrected songs are compared. ``before`` and ``after`` count the copies.
    """
    old = join_checked(stored, records.select(F.col("song_id").alias("sp_song_id")), "sp_song_id", "left_semi")
    both = old.select(*FACT_ORDER, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        star.match_songplays(events, records).select(*FACT_ORDER, F.lit(0).alias("_b"), F.lit(1).alias("_a")))
    return both.groupBy(*FACT_ORDER).agg(F.sum("_b").alias("before"), F.sum("_a").alias("after")).where("before <> after")


def restate_songplays(spark: SparkSession, root: str, events: DataFrame, song_files: DataFrame) -> DataFrame:
    """Correct the stored fact of ``root`` after song files; returns the changes, which are stored with it.

    The fact is stored by month (``store_songplays_by_month``), and only months with changes are written.
    Unchanged plays keep their ids, added ones get ids above all stored ones. Running it again finds no change.
    """
    checkpoint_dir(spark)
    records = incremental.latest_songs(load_staging_songs(song_files)[0]).checkpoint(eager=True)
    changes = songplay_changes(parts.read_parts(spark, root, "songplays"), events, records).checkpoint(eager=True)
    months = [r["month"] for r in changes.select(parts.month_of("sp_start_time").alias("month")).distinct().collect()]
    stored = parts.read_parts(spark, root, "songplays", months)

    fewer = changes.where("after < before").select(*[F.col(c).alias(f"_{c}") for c in FACT_ORDER], "after")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FACT_ORDER]
    surplus = stored.join(fewer, same).withColumn(
        "_n", F.row_number().over(Window.partitionBy(*FACT_ORDER).orderBy("sp_id"))).where("_n > after").select("sp_id")
    kept = join_checked(stored, surplus.checkpoint(eager=True), "sp_id", "left_anti")
    more = changes.where("after > before").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("after") - F.col("before"))))
    last_id = parts.read_parts(spark, root, "songplays").agg(F.max("sp_id")).first()[0]
    added = star.number_songplays(more.select(*FACT_ORDER), start=0 if last_id is None else last_id + 1)
    report = changes.select(
        F.when(F.col("after") < F.col("before"), "removed").otherwise("added").alias("change"), *SONGPLAYS.names[1:],
        F.abs(F.col("after") - F.col("before")).alias("copies"))
    version = versions.new_version_id()
    rows = kept.select(*SONGPLAYS.names).unionByName(added)
    names = parts.write_parts(root, version, "songplays", rows, parts.month_of("sp_start_time"), months) if months else []
    versions.write_tables(root, version, {"songplay_changes": report})
    versions.commit(spark, root, version, [*names, "songplay_changes"])
    return spark.read.parquet(versions.version_path(root, version, "songplay_changes"))


def store_songplays_by_month(spark: SparkSession, root: str, plays: DataFrame) -> None:
    """Replace the stored fact of ``root`` by ``plays``, in one part for each month."""
    version = versions.new_version_id()
    versions.commit(spark, root, version, parts.write_parts(root, version, "songplays", plays, parts.month_of("sp_start_time")))


def restate_songplays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the plays of a data folder after its song files; a rerun returns the changes made before."""
    root = versions.folder_store(spark, data_dir, "restated", [LOG_TABLE, CATALOG_TABLE, SONG_FILES_TABLE])
    try:
        return versions.read_current(spark, root, "songplay_changes")
    except versions.NoCommittedVersion:
        events, songs = star.load_star_inputs(spark, data_dir)
        store_songplays_by_month(spark, root, star.build_songplays(events, songs))
        return restate_songplays(spark, root, events, read_table(spark, data_dir, SONG_FILES_TABLE))


def load_songs_strict(spark: SparkSession, root: str, songs: DataFrame) -> DataFrame:
    """Replace the stored songs only if no key (id, title, duration) repeats; returns one row with the verdict."""
    keys = songs.groupBy("s_id", "s_title", "s_duration").agg(F.count(F.lit(1)).alias("n"))
    found = keys.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("records"), F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("surplus_records")).first()
    loaded = found["surplus_records"] == 0
    if loaded:
        versions.replace_tables(spark, root, {"songs": songs})
    return spark.createDataFrame([(loaded, *found)], "loaded boolean, records bigint, repeated_keys bigint, surplus_records bigint")


def load_songs_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_songs_strict(spark, versions.folder_store(spark, data_dir), star.songs_job(spark, data_dir))


def refresh_warehouse(spark: SparkSession, root: str, lines: DataFrame, paths: DataFrame, catalog: DataFrame,
                      song_files: DataFrame) -> DataFrame:
    """Bring the five stored tables of ``root`` up to date with new log lines and song files, in one commit.

    Plays and seconds are appended; users, songs and artists are replaced. If a required column would
    hold a null, nothing changes and the job fails. Returns each table's rows before and after.
    """
    old = {name: versions.read_current(spark, root, name) for name in [*warehouse.TABLE_ORDER, "user_state", "loaded_files"]}
    songs = star.stage_catalog(incremental.current_catalog(catalog, song_files)).checkpoint(eager=True)
    accepted, bad_lines = incremental.accepted_new_lines(lines, paths, old["loaded_files"], songs)
    accepted = accepted.checkpoint(eager=True)
    files = incremental.unloaded_lines(lines, old["loaded_files"]).select("file_path").distinct()
    last_id = old["songplays"].agg(F.max("sp_id")).first()[0]
    plays = star.number_songplays(star.match_songplays(accepted, songs), start=0 if last_id is None else last_id + 1)
    seconds = join_checked(star.build_time(accepted, check=False), old["time"].select("t_start_time"), "t_start_time", "left_anti")

    state = incremental.merge_latest_state(old["user_state"], accepted).checkpoint(eager=True)
    updates, bad_songs = incremental.song_updates(song_files)
    updates = updates.checkpoint(eager=True)
    records = join_checked(star.stage_catalog(catalog), updates.select("song_id"), "song_id", "left_anti").unionByName(updates)
    new = {"users": star.users_from_state(state), "artists": star.build_artists(records),
           "songs": incremental.merge_songs(old["songs"], star.build_songs(updates))}
    more = {"songplays": plays, "time": seconds}
    version = versions.new_version_id()
    replaced = new | {"user_state": state, "quarantined_songs": bad_songs}
    appended = more | {"loaded_files": files, "quarantined_new_lines": bad_lines}
    written = warehouse.write_checked(spark, root, version, replaced | appended)
    now = written | {name: old[name].unionByName(written[name]) for name in more}
    reports = {f"report_{k}": v for k, v in warehouse.evaluate_reports(now["songplays"], now["users"], now["time"]).items()}
    before = warehouse.count_rows({name: old[name] for name in now}).withColumnRenamed("row_count", "rows_before")
    counts = before.join(warehouse.count_rows(now).withColumnRenamed("row_count", "rows_after"), "table_name")
    versions.write_tables(root, version, reports | {"refresh_counts": counts})
    versions.commit(spark, root, version, [*replaced, *reports, "refresh_counts"], appended)
    return spark.read.parquet(versions.version_path(root, version, "refresh_counts"))


def daily_warehouse_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse of a data folder with its new lines and song files; a rerun returns the stored counts."""
    inputs = [LOG_TABLE, CATALOG_TABLE, LOG_LINES_TABLE, JSON_PATHS_TABLE, SONG_FILES_TABLE]
    root = versions.folder_store(spark, data_dir, "refreshed", inputs)
    try:
        return versions.read_current(spark, root, "refresh_counts")
    except versions.NoCommittedVersion:
        warehouse.run_warehouse_etl(spark, data_dir, root)
        new = [LOG_LINES_TABLE, JSON_PATHS_TABLE, CATALOG_TABLE, SONG_FILES_TABLE]
        return refresh_warehouse(spark, root, *[read_table(spark, data_dir, name) for name in new])


# Reference SQL (DuckDB) ------------------------------------------------------------

_COLUMNS = ", ".join(FACT_ORDER)

RESTATE_SONGPLAYS_SQL = f"""
WITH good AS ({LOAD_STAGING_SONGS_SQL}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY path DESC) AS rn FROM good
                          WHERE song_id IS NOT NULL) WHERE rn = 1),
cat AS (SELECT -1 AS side, song_id, artist_id, artist_name, title, trunc(duration) AS duration FROM song_catalog
        WHERE song_id IN (SELECT song_id FROM latest)
        UNION ALL SELECT 1, song_id, artist_id, artist_name, title, CAST(duration AS DOUBLE) FROM latest),
m AS (SELECT side, make_timestamp((l.ts // 1000) * 1000000) AS sp_start_time, CAST(NULLIF(l.userId, '') AS INTEGER) AS sp_user_id,
             l.level AS sp_level, c.song_id AS sp_song_id, c.artist_id AS sp_artist_id, l.sessionId AS sp_session_id,
             l.location AS sp_location, l.userAgent AS sp_user_agent
      FROM listen_log l JOIN cat c ON l.artist = c.artist_name AND l.song = c.title AND trunc(l.length) = c.duration)
SELECT CASE WHEN sum(side) < 0 THEN 'removed' ELSE 'added' END AS change, {_COLUMNS}, CAST(abs(sum(side)) AS BIGINT) AS copies
FROM m GROUP BY {_COLUMNS} HAVING sum(side) <> 0
"""

LOAD_SONGS_STRICT_SQL = f"""
WITH k AS (SELECT count(*) AS n FROM ({star.SONGS_SQL}) GROUP BY s_id, s_title, s_duration)
SELECT coalesce(sum(n - 1), 0) = 0 AS loaded, CAST(coalesce(sum(n), 0) AS BIGINT) AS records,
       count(*) FILTER (n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_records FROM k
"""
