"""Plays for readers outside the star: one wide table, matches per length rule, and tables in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.numbers import convert_length
from tunestar.functions.timefn import calendar_parts
from tunestar.operators.joins import join_checked
from tunestar.plans import star
from tunestar.schemas import ANALYTICAL, STAGING_EVENTS, STAGING_SONGS
from tunestar.sources import catalog_tables, versions
from tunestar.sources.tables import CATALOG_TABLE, LOG_TABLE, read_table

LENGTH_RULES = [(scale, rounding) for scale in range(6) for rounding in ("down", "half_up")]


def flat_songplays(fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every play once, with the attributes of its user, song and artist; missing ones are null.

    A song id with several rows gives the one of greatest year, then smallest title.
    ``artists`` has one row per id.
    """
    titles = songs.groupBy("s_id").agg(F.min(F.struct((-F.col("s_year")).alias("year"), F.col("s_title").alias("title"))).alias("_s"))
    parts = calendar_parts("sp_start_time")
    named = join_checked(fact, users.withColumnRenamed("u_id", "sp_user_id"), "sp_user_id", "left")
    titled = join_checked(named, titles.withColumnRenamed("s_id", "sp_song_id"), "sp_song_id", "left")
    full = join_checked(titled, artists.withColumnRenamed("a_id", "sp_artist_id"), "sp_artist_id", "left")
    return full.select(
        "sp_id", "sp_start_time", "sp_level", F.col("u_first_name").alias("first_name"), F.col("u_last_name").alias("last_name"),
        F.col("u_gender").alias("gender"), F.col("_s.title").alias("title"), (-F.col("_s.year")).alias("year"),
        F.col("a_name").alias("artist_name"), F.col("a_location").alias("artist_location"),
        *[parts[f"t_{p}"].cast("smallint").alias(p) for p in ("hour", "weekday", "week")])


def export_flat_songplays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the wide table of a data folder, replacing the earlier one."""
    events, songs = star.load_star_inputs(spark, data_dir)
    flat = flat_songplays(star.build_songplays(events, songs), star.build_users(events, check=False), star.build_songs(songs),
                          star.build_artists_one_per_id(songs))
    return versions.replace_tables(spark, versions.folder_store(spark, data_dir), {"flat_songplays": flat})["flat_songplays"]


def songplays_by_length_rule(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays and matched actions under each scale and rounding of song lengths.

    Both sides are counted per artist, title and length first, so one join of distinct values serves all rules.
    """
    heard = log.groupBy("artist", F.col("song").alias("title"), "length").agg(F.count(F.lit(1)).alias("actions"))
    known = catalog.groupBy(F.col("artist_name").alias("artist"), "title", "duration").agg(F.count(F.lit(1)).alias("records"))
    heard = heard.select("*", *[convert_length("length", *rule).alias(f"l{i}") for i, rule in enumerate(LENGTH_RULES)])
    known = known.select("*", *[convert_length("duration", *rule).alias(f"d{i}") for i, rule in enumerate(LENGTH_RULES)])
    pairs = join_checked(heard, known, ["artist", "title"]).groupBy("artist", "title", "length").agg(
        F.first("actions").alias("actions"),
        *[F.sum(F.when(F.col(f"l{i}") == F.col(f"d{i}"), F.col("records")).otherwise(0)).alias(f"r{i}") for i in range(len(LENGTH_RULES))])
    totals = pairs.agg(F.array(*[
        F.struct(F.lit(scale).alias("scale"), F.lit(rounding).alias("rounding"),
                 F.coalesce(F.sum(F.col("actions") * F.col(f"r{i}")), F.lit(0)).alias("plays"),
                 F.coalesce(F.sum(F.when(F.col(f"r{i}") > 0, F.col("actions"))), F.lit(0)).alias("matched_actions"))
        for i, (scale, rounding) in enumerate(LENGTH_RULES)]).alias("rules"))
    return totals.select(F.inline("rules"))


def songplays_by_length_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return songplays_by_length_rule(read_table(spark, data_dir, LOG_TABLE), read_table(spark, data_dir, CATALOG_TABLE))


def catalog_tables_lifecycle(spark: SparkSession, log: DataFrame, catalog: DataFrame, db: str = "tunestar") -> DataFrame:
    """Create the seven tables in database ``db``, fill them, scan them and drop them; one row per table."""
    catalog_tables.drop_tables(spark, db)
    catalog_tables.create_tables(spark, db)
    catalog_tables.insert_select(star.coerce_log(log), db, STAGING_EVENTS)
    catalog_tables.insert_select(star.stage_catalog(catalog), db, STAGING_SONGS)
    events, songs = (catalog_tables.scan_table(spark, db, spec.name) for spec in (STAGING_EVENTS, STAGING_SONGS))
    built = {
        "songplays": star.build_songplays(events, songs, check=False), "users": star.build_users(events, check=False),
        "songs": star.build_songs(songs), "artists": star.build_artists(songs), "time": star.build_time(events, check=False),
    }
    for spec in ANALYTICAL:
        catalog_tables.insert_select(built[spec.name], db, spec)
    rows = []
    for spec in (STAGING_EVENTS, STAGING_SONGS, *ANALYTICAL):
        table = catalog_tables.scan_table(spark, db, spec.name)
        layer = "staging" if spec in (STAGING_EVENTS, STAGING_SONGS) else "analytical"
        rows.append((spec.name, layer, len(table.columns), table.count()))
    catalog_tables.drop_tables(spark, db)
    listed = {t.name for t in spark.catalog.listTables(db)}
    return spark.createDataFrame([(*row, row[0] not in listed) for row in rows],
                                 "table_name string, layer string, column_count int, row_count bigint, dropped boolean")


def catalog_tables_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_tables_lifecycle(spark, read_table(spark, data_dir, LOG_TABLE), read_table(spark, data_dir, CATALOG_TABLE))


# Reference SQL (DuckDB) ------------------------------------------------------------


def _rule_sql(scale: int, rounding: str) -> str:
    def converted(column: str) -> str:
        number = f"TRY_CAST(CAST({column} AS VARCHAR) AS DECIMAL(38,18))"
        return f"{'trunc' if rounding == 'down' else 'round'}({number} * {10 ** scale})"
    return f"""SELECT CAST({scale} AS INTEGER) AS scale, '{rounding}' AS rounding, count(*) AS plays, count(DISTINCT l.id) AS matched_actions
FROM l JOIN song_catalog c ON l.artist = c.artist_name AND l.song = c.title AND {converted('l.length')} = {converted('c.duration')}"""


SONGPLAYS_BY_LENGTH_RULE_SQL = "WITH l AS (SELECT row_number() OVER () AS id, artist, song, length FROM listen_log)\n" + \
    "\nUNION ALL ".join(_rule_sql(*rule) for rule in LENGTH_RULES)

EXPORT_FLAT_SONGPLAYS_SQL = f"""
SELECT p.sp_id, p.sp_start_time, p.sp_level, u.u_first_name AS first_name, u.u_last_name AS last_name, u.u_gender AS gender,
       s.s_title AS title, s.s_year AS year, a.a_name AS artist_name, a.a_location AS artist_location,
       t.t_hour AS hour, t.t_weekday AS weekday, t.t_week AS week
FROM ({star.SONGPLAYS_SQL}) p
LEFT JOIN ({star.USERS_SQL}) u ON u.u_id = p.sp_user_id
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY s_id ORDER BY s_year DESC, s_title) AS r FROM ({star.SONGS_SQL})) s
       ON s.s_id = p.sp_song_id AND s.r = 1
LEFT JOIN ({star.ARTISTS_ONE_PER_ID_SQL}) a ON a.a_id = p.sp_artist_id
LEFT JOIN ({star.TIME_SQL}) t ON t.t_start_time = p.sp_start_time
"""
