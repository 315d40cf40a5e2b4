"""The star schema: staging, the song-play fact and four dimensions.

Staging gives the log and the catalogue their declared types. The fact
matches log actions to catalogue records on artist name, title and
whole-second length; the dimensions are users (latest action per account),
songs (one row per catalogue record), artists (distinct attribute tuples)
and time (distinct seconds with calendar parts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.numbers import convert_length, round_half_away, user_id_int
from tunestar.functions.timefn import calendar_parts, epoch_ms_to_second_ntz
from tunestar.operators.joins import DEFAULT_BROADCAST_ROWS, join_checked
from tunestar.operators.keys import with_dense_id
from tunestar.operators.quality import enforce, table_violations
from tunestar.schemas import FACT_ORDER, SONGPLAYS, TIME, USERS
from tunestar.sources.tables import CATALOG_TABLE, LOG_TABLE, read_table

# Latest action of an account: greatest ts, then session, position in the
# session, then the profile values themselves (nulls lose).
LATEST_ACTION_ORDER = ["ts", "session_id", "itemInSession", "first_name", "last_name", "gender", "level"]


def coerce_log(log: DataFrame, scale: int = 0, rounding: str = "down") -> DataFrame:
    """The parsed log in staging order and types, one row per log row.

    Strings are unchanged; ``length`` becomes a decimal of ``scale`` places,
    by default truncated toward zero to whole seconds; ``registration`` keeps the whole value of its float; account ids
    are parsed from decimal text, with empty text as null.
    """
    return log.select(
        F.col("artist"),
        F.col("auth"),
        F.col("firstName").alias("first_name"),
        F.col("gender"),
        F.col("itemInSession").cast("smallint").alias("itemInSession"),
        F.col("lastName").alias("last_name"),
        convert_length("length", scale, rounding).alias("length"),
        F.col("level"),
        F.col("location"),
        F.col("method"),
        F.col("page"),
        F.col("registration").cast("long").alias("registration"),
        F.col("sessionId").cast("bigint").alias("session_id"),
        F.col("song"),
        F.col("status").cast("smallint").alias("status"),
        F.col("ts").cast("bigint").alias("ts"),
        F.col("userAgent").alias("user_agent"),
        user_id_int("userId", "bigint").alias("user_id"),
        F.col("src_file"),
    )


def stage_catalog(catalog: DataFrame, scale: int = 0, rounding: str = "down") -> DataFrame:
    """Catalogue records in staging types; durations are converted like the lengths of the log."""
    return catalog.select(
        F.col("num_songs").cast("smallint").alias("num_songs"),
        "artist_id",
        "artist_latitude",
        "artist_longitude",
        "artist_location",
        "artist_name",
        "song_id",
        "title",
        convert_length("duration", scale, rounding).alias("duration"),
        F.col("year").cast("smallint").alias("year"),
    )


def match_songplays(
    events: DataFrame,
    songs: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Fact rows without ids: one per matching (staged event, staged song) pair.

    The join is an exact equi-join on (artist, title, whole seconds); nulls
    never match and duplicates on either side fan out. The catalogue side is
    broadcast only when counted small; otherwise a shuffle join runs with
    adaptive skew splitting for heavily played songs. Event columns named in
    ``keep`` are carried through after the fact columns.
    """
    keep = keep or []
    e = events.where(F.col("artist").isNotNull() & F.col("song").isNotNull() & F.col("length").isNotNull())
    s = songs.select(
        F.col("artist_name").alias("_artist"),
        F.col("title").alias("_title"),
        F.col("duration").alias("_secs"),
        F.col("song_id").alias("sp_song_id"),
        F.col("artist_id").alias("sp_artist_id"),
    ).where(F.col("_artist").isNotNull() & F.col("_title").isNotNull() & F.col("_secs").isNotNull())
    e = e.select(
        F.col("artist").alias("_artist"),
        F.col("song").alias("_title"),
        F.col("length").alias("_secs"),
        epoch_ms_to_second_ntz("ts").alias("sp_start_time"),
        F.col("user_id").cast("int").alias("sp_user_id"),
        F.col("level").alias("sp_level"),
        F.col("session_id").cast("bigint").alias("sp_session_id"),
        F.col("location").alias("sp_location"),
        F.col("user_agent").alias("sp_user_agent"),
        *keep,
    )
    joined = join_checked(e, s, ["_artist", "_title", "_secs"], "inner", max_broadcast_rows)
    return joined.select(*FACT_ORDER, *keep)


def with_match_flag(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Add ``_match``: true where a staged event matches some staged song, else null."""
    keys = (
        songs.select(F.col("artist_name").alias("artist"), F.col("title").alias("song"), F.col("duration").alias("length"))
        .dropna().distinct().withColumn("_match", F.lit(True))
    )
    return join_checked(events, keys, ["artist", "song", "length"], "left")


def number_songplays(matches: DataFrame, start: int = 0, keep: list[str] | None = None) -> DataFrame:
    """Give fact rows dense ids from ``start`` in ascending order of the other columns."""
    return with_dense_id(matches, "sp_id", FACT_ORDER, start=start).select(*SONGPLAYS.names, *(keep or []))


def build_songplays(events: DataFrame, songs: DataFrame, check: bool = True) -> DataFrame:
    """The song-play fact with dense ids; fails on a null required column."""
    fact = number_songplays(match_songplays(events, songs))
    if check:
        enforce(table_violations(fact, SONGPLAYS, check_limits=False))
    return fact


def latest_action_state(events: DataFrame) -> DataFrame:
    """Per account, the ordering key and profile of its latest action.

    ``max(struct(...))`` picks the latest action inside an aggregate, so
    an account with a large share of all rows is reduced on every executor
    before the shuffle instead of being sorted in one task.
    """
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.struct(*LATEST_ACTION_ORDER)).alias("_a"))
    )


def users_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("user_id").cast("int").alias("u_id"),
        F.col("_a.first_name").alias("u_first_name"),
        F.col("_a.last_name").alias("u_last_name"),
        F.col("_a.gender").alias("u_gender"),
        F.col("_a.level").alias("u_level"),
    )


def build_users(events: DataFrame, check: bool = True) -> DataFrame:
    """One row per account from its latest action; every page counts."""
    users = users_from_state(latest_action_state(events))
    if check:
        users = users.checkpoint(eager=True)
        enforce(table_violations(users, USERS))
    return users


def build_songs(songs: DataFrame) -> DataFrame:
    """One row per staged catalogue record, repeats kept."""
    return songs.select(
        F.col("song_id").alias("s_id"),
        F.col("title").alias("s_title"),
        F.col("artist_id").alias("s_artist_id"),
        F.col("year").cast("int").alias("s_year"),
        F.col("duration").alias("s_duration"),
    )


def build_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist tuples (original doubles), then coordinates rounded to degrees."""
    tuples = catalog.select(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    ).distinct()
    return tuples.select(
        F.col("artist_id").alias("a_id"),
        F.col("artist_name").alias("a_name"),
        F.col("artist_location").alias("a_location"),
        round_half_away("artist_latitude").alias("a_latitude"),
        round_half_away("artist_longitude").alias("a_longitude"),
    )


def build_artists_one_per_id(catalog: DataFrame) -> DataFrame:
    """Exactly one row per artist id: the smallest (name, location, lat, long), nulls last.

    Uses ``min`` over a struct whose fields carry a null flag first, so nulls
    sort after every value; a hash aggregate, safe for prolific artists.
    """
    fields = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    key = F.struct(*[x for f in fields for x in (F.col(f).isNull().alias(f"{f}_null"), F.col(f).alias(f))])
    best = catalog.groupBy("artist_id").agg(F.min(key).alias("_t"))
    return best.select(
        F.col("artist_id").alias("a_id"),
        F.col("_t.artist_name").alias("a_name"),
        F.col("_t.artist_location").alias("a_location"),
        round_half_away("_t.artist_latitude").alias("a_latitude"),
        round_half_away("_t.artist_longitude").alias("a_longitude"),
    )


def build_time(events: DataFrame, check: bool = True) -> DataFrame:
    """One row per distinct second with any action, with its calendar parts."""
    if check:
        nulls = events.agg(F.count_if(F.col("ts").isNull()).alias("rows")).select(
            F.lit("time").alias("table_name"), F.lit("t_start_time").alias("column_name"),
            F.lit("not_null").alias("rule"), "rows",
        )
        enforce(nulls)
    seconds = events.select(epoch_ms_to_second_ntz("ts").alias("t_start_time")).distinct()
    parts = calendar_parts("t_start_time")
    return seconds.select("t_start_time", *[parts[c].alias(c) for c in TIME.names[1:]])


def load_star_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staged events and staged songs of a data folder."""
    events = coerce_log(read_table(spark, data_dir, LOG_TABLE))
    songs = stage_catalog(read_table(spark, data_dir, CATALOG_TABLE))
    return events, songs


def songplay_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of a data folder without ids, for reports that need no id."""
    events, songs = load_star_inputs(spark, data_dir)
    return match_songplays(events, songs)


def songplays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = load_star_inputs(spark, data_dir)
    return build_songplays(events, songs)


def users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_users(coerce_log(read_table(spark, data_dir, LOG_TABLE)))


def songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_songs(stage_catalog(read_table(spark, data_dir, CATALOG_TABLE)))


def artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_artists(read_table(spark, data_dir, CATALOG_TABLE))


def artists_one_per_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_artists_one_per_id(read_table(spark, data_dir, CATALOG_TABLE))


def time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_time(coerce_log(read_table(spark, data_dir, LOG_TABLE)))


def coerce_staging_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_log(read_table(spark, data_dir, LOG_TABLE))



# Reference SQL (DuckDB, over views named after the input tables) --------------------
# The tests run these beside the Spark plans and compare the results as bags.

STAGING_EVENTS_SQL = """
SELECT artist, auth, firstName AS first_name, gender,
       CAST(itemInSession AS SMALLINT) AS itemInSession, lastName AS last_name,
       CAST(trunc(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
       CAST(trunc(registration) AS BIGINT) AS registration, CAST(sessionId AS BIGINT) AS session_id,
       song, CAST(status AS SMALLINT) AS status, CAST(ts AS BIGINT) AS ts, userAgent AS user_agent,
       CAST(NULLIF(userId, '') AS BIGINT) AS user_id, src_file
FROM listen_log
"""

SONGPLAY_MATCHES_SQL = """
SELECT make_timestamp((l.ts // 1000) * 1000000) AS sp_start_time,
       CAST(NULLIF(l.userId, '') AS INTEGER) AS sp_user_id,
       l.level AS sp_level, c.song_id AS sp_song_id, c.artist_id AS sp_artist_id,
       CAST(l.sessionId AS BIGINT) AS sp_session_id, l.location AS sp_location,
       l.userAgent AS sp_user_agent
FROM listen_log l
JOIN song_catalog c
  ON l.artist = c.artist_name AND l.song = c.title AND trunc(l.length) = trunc(c.duration)
"""

SONGPLAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sp_start_time NULLS LAST, sp_user_id NULLS LAST,
           sp_level NULLS LAST, sp_song_id NULLS LAST, sp_artist_id NULLS LAST,
           sp_session_id NULLS LAST, sp_location NULLS LAST, sp_user_agent NULLS LAST) - 1 AS BIGINT) AS sp_id,
       *
FROM ({SONGPLAY_MATCHES_SQL}) m
"""

USERS_SQL = """
SELECT CAST(userId AS INTEGER) AS u_id, firstName AS u_first_name, lastName AS u_last_name,
       gender AS u_gender, level AS u_level
FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
            sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, firstName DESC NULLS LAST,
            lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM listen_log WHERE userId IS NOT NULL AND userId <> ''
) WHERE rn = 1
"""

SONGS_SQL = """
SELECT song_id AS s_id, title AS s_title, artist_id AS s_artist_id, CAST(year AS INTEGER) AS s_year,
       CAST(trunc(duration) AS DECIMAL(18,0)) AS s_duration
FROM song_catalog
"""

ARTISTS_SQL = """
SELECT artist_id AS a_id, artist_name AS a_name, artist_location AS a_location,
       CAST(round(artist_latitude) AS DECIMAL(10,0)) AS a_latitude,
       CAST(round(artist_longitude) AS DECIMAL(10,0)) AS a_longitude
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM song_catalog)
"""

ARTISTS_ONE_PER_ID_SQL = """
SELECT artist_id AS a_id, artist_name AS a_name, artist_location AS a_location,
       CAST(round(artist_latitude) AS DECIMAL(10,0)) AS a_latitude,
       CAST(round(artist_longitude) AS DECIMAL(10,0)) AS a_longitude
FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY artist_name NULLS LAST,
            artist_location NULLS LAST, artist_latitude NULLS LAST, artist_longitude NULLS LAST) AS rn
  FROM song_catalog
) WHERE rn = 1
"""

TIME_SQL = """
SELECT t AS t_start_time, CAST(hour(t) AS SMALLINT) AS t_hour, CAST(day(t) AS SMALLINT) AS t_day,
       CAST(weekofyear(t) AS SMALLINT) AS t_week, CAST(month(t) AS SMALLINT) AS t_month,
       CAST(year(t) AS SMALLINT) AS t_year, CAST(dayofweek(t) AS SMALLINT) AS t_weekday
FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS t FROM listen_log)
"""
