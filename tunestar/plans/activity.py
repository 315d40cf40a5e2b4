"""Listener activity over the parsed log: days, sessions, levels, churn, retention.

Every job reads ``listen_log`` only. Where repeated rows must count once,
the log is first reduced by ``operators.repeats``, which shuffles whole rows
only where they repeat. Ordered
per-account logic goes through ``operators.ordered`` so that a shared
account holding a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.numbers import user_id_int
from tunestar.functions.text import client_family, state_codes
from tunestar.functions.timefn import epoch_ms_to_ntz, utc_date, week_monday
from tunestar.operators.joins import join_checked
from tunestar.operators.ordered import change_boundary, gap_boundary, ordered_runs
from tunestar.operators.repeats import counted_rows, distinct_rows
from tunestar.plans import star
from tunestar.sources.tables import LOG_TABLE, read_table

PLAY_PAGE = "NextSong"
SESSION_GAP_MS = 1_800_000


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_TABLE)


def accounts_only(log: DataFrame) -> DataFrame:
    """Rows of accounts (non-empty userId), with the id as ``user_id`` int."""
    return log.where(F.col("userId").isNotNull() & (F.col("userId") != "")).withColumn(
        "user_id", user_id_int("userId")
    )


def is_play() -> F.Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def daily_active_users(log: DataFrame) -> DataFrame:
    per_user_day = (
        accounts_only(log)
        .groupBy(utc_date("ts").alias("activity_date"), "user_id")
        .agg(F.max(is_play().cast("int")).alias("_play"), F.max((F.col("level") == "paid").cast("int")).alias("_paid"))
    )
    return per_user_day.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("_play").cast("bigint").alias("listening_users"),
        F.sum("_paid").cast("bigint").alias("paid_users"),
    )


def session_summary(log: DataFrame) -> DataFrame:
    d = distinct_rows(log)
    return d.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max(user_id_int("userId")).alias("user_id"),
        epoch_ms_to_ntz(F.min("ts")).alias("start_time"),
        epoch_ms_to_ntz(F.max("ts")).alias("end_time"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(is_play()).alias("song_plays"),
        F.coalesce(F.sum(F.when(is_play(), F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.min(F.struct("ts", "itemInSession", "level"))["level"].alias("first_level"),
    )


def gap_sessions(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Accounts' actions numbered into inactivity-gap sessions (``run_no``)."""
    d = accounts_only(distinct_rows(log))
    return ordered_runs(
        d.select("user_id", "ts", "page"),  # the order of actions at one moment cuts no session
        group=["user_id"],
        order=["ts", "page"],
        chunk=None,
        boundary=gap_boundary("ts", gap_ms),
    )


def summarize_gap_sessions(numbered: DataFrame) -> DataFrame:
    return numbered.groupBy("user_id", F.col("run_no").alias("session_no")).agg(
        epoch_ms_to_ntz(F.min("ts")).alias("start_time"),
        epoch_ms_to_ntz(F.max("ts")).alias("end_time"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(is_play()).alias("song_plays"),
    )


def sessionize_by_gap(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    return summarize_gap_sessions(gap_sessions(log, gap_ms))


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """One aggregate per session gives the first view and the last submission."""
    per_session = log.groupBy("sessionId").agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("_view"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("_submit"),
    ).where(F.col("_view").isNotNull())
    return (
        per_session.groupBy(utc_date("_view").alias("view_date"))
        .agg(
            F.count(F.lit(1)).alias("viewed_sessions"),
            F.count_if(F.col("_submit") >= F.col("_view")).alias("converted_sessions"),
        )
        .withColumn("conversion", F.col("converted_sessions") / F.col("viewed_sessions"))
    )


def _level_sequence(log: DataFrame) -> DataFrame:
    d = accounts_only(distinct_rows(log)).select("user_id", "ts", "sessionId", "itemInSession", "level")
    return ordered_runs(
        d,
        group=["user_id"],
        order=["ts", "sessionId", "itemInSession", "level"],
        chunk=None,
        boundary=change_boundary("level"),
    )


def level_changes_per_day(log: DataFrame) -> DataFrame:
    seq = _level_sequence(log).where(F.col("prev").isNotNull() & ~F.col("level").eqNullSafe(F.col("prev.level")))
    return seq.groupBy(utc_date("ts").alias("change_date")).agg(
        F.count_if((F.col("prev.level") == "free") & (F.col("level") == "paid")).alias("upgrades"),
        F.count_if((F.col("prev.level") == "paid") & (F.col("level") == "free")).alias("downgrades"),
    )


def users_level_history(log: DataFrame) -> DataFrame:
    runs = _level_sequence(log).groupBy("user_id", "run_no").agg(
        F.min("ts").alias("_from"), F.first("level").alias("level")
    )
    following = runs.select(
        "user_id", (F.col("run_no") - 1).alias("run_no"), F.col("_from").alias("_to")
    )
    joined = runs.join(following, ["user_id", "run_no"], "left")
    return joined.select(
        "user_id",
        "level",
        epoch_ms_to_ntz("_from").alias("valid_from"),
        epoch_ms_to_ntz("_to").alias("valid_to"),
        F.col("_to").isNull().alias("is_current"),
    )


def churned_users(log: DataFrame) -> DataFrame:
    acc = accounts_only(log)
    churn = (
        acc.where(F.col("page") == "Cancellation Confirmation")
        .groupBy("user_id")
        .agg(F.min(F.struct("ts", "level", "registration")).alias("_c"))
        .select("user_id", F.col("_c.ts").alias("_churn_ts"), F.col("_c.level").alias("level"),
                F.col("_c.registration").alias("_reg"))
    )
    before = (
        join_checked(accounts_only(distinct_rows(log)).select("user_id", "ts", "page"), churn.select("user_id", "_churn_ts"), "user_id")
        .where(F.col("ts") < F.col("_churn_ts"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("actions_before"), F.count_if(is_play()).alias("song_plays_before"))
    )
    out = churn.join(before, "user_id", "left")
    return out.select(
        "user_id",
        epoch_ms_to_ntz("_churn_ts").alias("churn_time"),
        "level",
        F.floor((F.col("_churn_ts") - F.col("_reg")) / F.lit(86_400_000)).cast("int").alias("days_registered"),
        F.coalesce("actions_before", F.lit(0)).cast("bigint").alias("actions_before"),
        F.coalesce("song_plays_before", F.lit(0)).cast("bigint").alias("song_plays_before"),
    )


def weekly_retention_cohorts(log: DataFrame) -> DataFrame:
    user_weeks = accounts_only(log).select("user_id", week_monday(utc_date("ts")).alias("week")).distinct()
    with_cohort = user_weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    sizes = with_cohort.where(F.col("week") == F.col("cohort_week")).groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = with_cohort.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def listening_time_per_user(log: DataFrame) -> DataFrame:
    plays = accounts_only(distinct_rows(log)).where(is_play())
    return plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("length").alias("listen_seconds"),
        F.count_distinct(F.struct("artist", "song")).alias("distinct_songs"),
        F.count_distinct("artist").alias("distinct_artists"),
        epoch_ms_to_ntz(F.min("ts")).alias("first_play"),
        epoch_ms_to_ntz(F.max("ts")).alias("last_play"),
    )


def error_rate_by_page(log: DataFrame) -> DataFrame:
    return log.groupBy("page").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("status").between(400, 599)).alias("errors"),
        F.count_if(F.col("status").between(300, 399)).alias("redirects"),
    ).withColumn("error_rate", F.col("errors") / F.col("actions"))


def first_listens_per_day(log: DataFrame) -> DataFrame:
    firsts = accounts_only(log).where(is_play()).groupBy("user_id", "artist", "song").agg(F.min("ts").alias("_first"))
    return firsts.groupBy(utc_date("_first").alias("play_date")).agg(
        F.count(F.lit(1)).alias("discoveries"), F.count_distinct("user_id").alias("discovering_users")
    )


def repeat_listens(log: DataFrame) -> DataFrame:
    plays = accounts_only(distinct_rows(log)).where(is_play())
    return (
        plays.groupBy("user_id", "artist", "song")
        .agg(F.count(F.lit(1)).alias("plays"), F.min("ts").alias("_a"), F.max("ts").alias("_b"))
        .where(F.col("plays") >= 2)
        .select("user_id", "artist", "song", "plays",
                epoch_ms_to_ntz("_a").alias("first_play"), epoch_ms_to_ntz("_b").alias("last_play"))
    )


def new_vs_returning_listeners(log: DataFrame) -> DataFrame:
    days = accounts_only(log).where(is_play()).select("user_id", utc_date("ts").alias("play_date")).distinct()
    first = days.withColumn("_first", F.min("play_date").over(Window.partitionBy("user_id")))
    return first.groupBy("play_date").agg(
        F.count_if(F.col("play_date") == F.col("_first")).alias("new_listeners"),
        F.count_if(F.col("play_date") != F.col("_first")).alias("returning_listeners"),
    )


def plays_by_client_family(log: DataFrame) -> DataFrame:
    plays = log.where(is_play())
    listener = F.when(F.col("userId") != "", F.col("userId"))
    return plays.groupBy(client_family("userAgent").alias("family")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(listener).alias("listeners")
    )


def late_rows_report(log: DataFrame) -> DataFrame:
    file_date = F.to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1))
    d = log.select("src_file", file_date.alias("file_date"), utc_date("ts").alias("_d"))
    days_late = F.datediff("file_date", "_d")
    return d.groupBy("src_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_d") < F.col("file_date")).alias("late_rows"),
        F.coalesce(F.max(F.when(F.col("_d") < F.col("file_date"), days_late)), F.lit(0)).cast("int").alias("max_days_late"),
    )


def dedupe_log_events(log: DataFrame) -> DataFrame:
    return counted_rows(log, "n_copies")


def plays_by_hour_and_weekday(fact: DataFrame, time: DataFrame) -> DataFrame:
    per_second = fact.groupBy("sp_start_time").agg(F.count(F.lit(1)).alias("n"))
    joined = per_second.join(time, per_second.sp_start_time == time.t_start_time, "inner")
    return joined.groupBy("t_weekday", "t_hour").agg(F.sum("n").cast("bigint").alias("plays"))


def plays_by_state(fact: DataFrame) -> DataFrame:
    per_place = fact.groupBy("sp_location", "sp_user_id").agg(F.count(F.lit(1)).alias("n"))
    exploded = per_place.select(F.explode(state_codes("sp_location")).alias("state"), "sp_user_id", "n")
    return exploded.groupBy("state").agg(
        F.sum("n").cast("bigint").alias("plays"), F.count_distinct("sp_user_id").alias("listeners")
    )


# Jobs over a data folder -------------------------------------------------------------


def daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_users(_log(spark, data_dir))


def session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_summary(_log(spark, data_dir))


def sessionize_by_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize_by_gap(_log(spark, data_dir))


def upgrade_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upgrade_funnel(_log(spark, data_dir))


def level_changes_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_changes_per_day(_log(spark, data_dir))


def users_level_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_level_history(_log(spark, data_dir))


def churned_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churned_users(_log(spark, data_dir))


def weekly_retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_retention_cohorts(_log(spark, data_dir))


def listening_time_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_time_per_user(_log(spark, data_dir))


def error_rate_by_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_rate_by_page(_log(spark, data_dir))


def first_listens_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_listens_per_day(_log(spark, data_dir))


def repeat_listens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_listens(_log(spark, data_dir))


def new_vs_returning_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_vs_returning_listeners(_log(spark, data_dir))


def plays_by_client_family_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_client_family(_log(spark, data_dir))


def late_rows_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rows_report(_log(spark, data_dir))


def dedupe_log_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_log_events(_log(spark, data_dir))


def plays_by_hour_and_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = star.load_star_inputs(spark, data_dir)
    return plays_by_hour_and_weekday(star.match_songplays(events, songs), star.build_time(events))


def plays_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_state(star.songplay_matches_job(spark, data_dir))


# Reference SQL (DuckDB) ------------------------------------------------------------

_ACCOUNT = "userId IS NOT NULL AND userId <> ''"
_DAY = "CAST(make_timestamp(ts * 1000) AS DATE)"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS activity_date, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN userId END) AS listening_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_users
FROM listen_log WHERE {_ACCOUNT} GROUP BY 1
"""

SESSION_SUMMARY_SQL = """
SELECT sessionId AS session_id, max(CAST(NULLIF(userId, '') AS INTEGER)) AS user_id,
       make_timestamp(min(ts) * 1000) AS start_time, make_timestamp(max(ts) * 1000) AS end_time,
       count(*) AS actions, count(*) FILTER (WHERE page = 'NextSong') AS song_plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds,
       min(fl) AS first_level
FROM (SELECT *, first_value(level) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession, level) AS fl
      FROM (SELECT DISTINCT * FROM listen_log))
GROUP BY sessionId
"""

SESSIONIZE_BY_GAP_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE {_ACCOUNT}),
g AS (SELECT CAST(userId AS INTEGER) AS user_id, ts, page,
             CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY userId ORDER BY ts)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no,
       make_timestamp(min(ts) * 1000) AS start_time, make_timestamp(max(ts) * 1000) AS end_time,
       count(*) AS actions, count(*) FILTER (WHERE page = 'NextSong') AS song_plays
FROM n GROUP BY user_id, session_no
"""

UPGRADE_FUNNEL_SQL = """
SELECT CAST(make_timestamp(v * 1000) AS DATE) AS view_date, count(*) AS viewed_sessions,
       count(*) FILTER (WHERE s >= v) AS converted_sessions,
       (count(*) FILTER (WHERE s >= v)) / count(*) AS conversion
FROM (SELECT sessionId, min(ts) FILTER (WHERE page = 'Upgrade') AS v,
             max(ts) FILTER (WHERE page = 'Submit Upgrade') AS s
      FROM listen_log GROUP BY sessionId)
WHERE v IS NOT NULL GROUP BY 1
"""

_LEVEL_SEQUENCE_SQL = f"""
p AS (SELECT *, lag(level) OVER (PARTITION BY u ORDER BY ts, sessionId, itemInSession, level) AS pl
      FROM (SELECT DISTINCT CAST(userId AS INTEGER) AS u, ts, sessionId, itemInSession, level
            FROM listen_log WHERE {_ACCOUNT}))
"""

LEVEL_CHANGES_PER_DAY_SQL = f"""
WITH {_LEVEL_SEQUENCE_SQL}
SELECT {_DAY} AS change_date,
       count(*) FILTER (WHERE pl = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (WHERE pl = 'paid' AND level = 'free') AS downgrades
FROM p WHERE pl IS NOT NULL AND pl IS DISTINCT FROM level GROUP BY 1
"""

USERS_LEVEL_HISTORY_SQL = f"""
WITH {_LEVEL_SEQUENCE_SQL},
r AS (SELECT *, sum(CASE WHEN pl IS NULL OR pl IS DISTINCT FROM level THEN 1 ELSE 0 END)
                OVER (PARTITION BY u ORDER BY ts, sessionId, itemInSession, level ROWS UNBOUNDED PRECEDING) AS run
      FROM p),
runs AS (SELECT u, run, any_value(level) AS level, min(ts) AS f FROM r GROUP BY u, run)
SELECT u AS user_id, level, make_timestamp(f * 1000) AS valid_from,
       make_timestamp(lead(f) OVER (PARTITION BY u ORDER BY run) * 1000) AS valid_to,
       lead(f) OVER (PARTITION BY u ORDER BY run) IS NULL AS is_current
FROM runs
"""

CHURNED_USERS_SQL = f"""
WITH a AS (SELECT *, CAST(userId AS INTEGER) AS u FROM listen_log WHERE {_ACCOUNT}),
c AS (SELECT u, ts AS cts, level, registration AS reg
      FROM (SELECT *, row_number() OVER (PARTITION BY u ORDER BY ts, level NULLS FIRST,
                                         registration NULLS FIRST) AS rn
            FROM a WHERE page = 'Cancellation Confirmation') WHERE rn = 1),
b AS (SELECT c.u, count(*) AS n, count(*) FILTER (WHERE d.page = 'NextSong') AS p
      FROM c JOIN (SELECT DISTINCT * FROM a) d ON d.u = c.u AND d.ts < c.cts GROUP BY c.u)
SELECT c.u AS user_id, make_timestamp(c.cts * 1000) AS churn_time, c.level,
       CAST(floor((c.cts - c.reg) / 86400000) AS INTEGER) AS days_registered,
       coalesce(b.n, 0) AS actions_before, coalesce(b.p, 0) AS song_plays_before
FROM c LEFT JOIN b ON b.u = c.u
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH uw AS (SELECT DISTINCT CAST(userId AS INTEGER) AS u,
                   CAST(date_trunc('week', {_DAY}) AS DATE) AS w
            FROM listen_log WHERE {_ACCOUNT}),
c AS (SELECT u, min(w) AS cw FROM uw GROUP BY u),
s AS (SELECT cw, count(*) AS n FROM c GROUP BY cw)
SELECT c.cw AS cohort_week, CAST((uw.w - c.cw) // 7 AS INTEGER) AS week_offset, s.n AS cohort_size,
       count(*) AS active_users, count(*) / s.n AS retention
FROM uw JOIN c USING (u) JOIN s ON s.cw = c.cw
GROUP BY c.cw, week_offset, s.n
"""

LISTENING_TIME_PER_USER_SQL = f"""
SELECT CAST(userId AS INTEGER) AS user_id, count(*) AS plays, sum(length) AS listen_seconds,
       count(DISTINCT (artist, song)) AS distinct_songs, count(DISTINCT artist) AS distinct_artists,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play
FROM (SELECT DISTINCT * FROM listen_log) WHERE {_ACCOUNT} AND page = 'NextSong' GROUP BY userId
"""

ERROR_RATE_BY_PAGE_SQL = """
SELECT page, count(*) AS actions,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirects,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599)) / count(*) AS error_rate
FROM listen_log GROUP BY page
"""

FIRST_LISTENS_PER_DAY_SQL = f"""
SELECT CAST(make_timestamp(f * 1000) AS DATE) AS play_date, count(*) AS discoveries,
       count(DISTINCT u) AS discovering_users
FROM (SELECT userId AS u, artist, song, min(ts) AS f FROM listen_log
      WHERE {_ACCOUNT} AND page = 'NextSong' GROUP BY userId, artist, song)
GROUP BY 1
"""

REPEAT_LISTENS_SQL = f"""
SELECT CAST(userId AS INTEGER) AS user_id, artist, song, count(*) AS plays,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play
FROM (SELECT DISTINCT * FROM listen_log) WHERE {_ACCOUNT} AND page = 'NextSong'
GROUP BY userId, artist, song HAVING count(*) >= 2
"""

NEW_VS_RETURNING_LISTENERS_SQL = f"""
WITH d AS (SELECT DISTINCT userId AS u, {_DAY} AS dd FROM listen_log WHERE {_ACCOUNT} AND page = 'NextSong'),
f AS (SELECT u, min(dd) AS fd FROM d GROUP BY u)
SELECT dd AS play_date, count(*) FILTER (WHERE dd = fd) AS new_listeners,
       count(*) FILTER (WHERE dd <> fd) AS returning_listeners
FROM d JOIN f USING (u) GROUP BY dd
"""

PLAYS_BY_CLIENT_FAMILY_SQL = """
SELECT CASE WHEN userAgent IS NULL THEN 'unknown'
            WHEN contains(userAgent, 'iPhone') THEN 'iphone'
            WHEN contains(userAgent, 'Firefox/') THEN 'firefox'
            WHEN contains(userAgent, 'Chrome/') THEN 'chrome'
            WHEN contains(userAgent, 'Safari/') THEN 'safari'
            ELSE 'other' END AS family,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM listen_log WHERE page = 'NextSong' GROUP BY 1
"""

LATE_ROWS_REPORT_SQL = """
SELECT src_file, file_date, count(*) AS "rows", count(*) FILTER (WHERE d < file_date) AS late_rows,
       CAST(coalesce(max(file_date - d) FILTER (WHERE d < file_date), 0) AS INTEGER) AS max_days_late
FROM (SELECT src_file, CAST(regexp_extract(src_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
             CAST(make_timestamp(ts * 1000) AS DATE) AS d FROM listen_log)
GROUP BY src_file, file_date
"""

DEDUPE_LOG_EVENTS_SQL = "SELECT *, count(*) AS n_copies FROM listen_log GROUP BY ALL"

PLAYS_BY_HOUR_AND_WEEKDAY_SQL = f"""
SELECT t.t_weekday, t.t_hour, count(*) AS plays
FROM ({star.SONGPLAY_MATCHES_SQL}) f JOIN ({star.TIME_SQL}) t ON f.sp_start_time = t.t_start_time
GROUP BY t.t_weekday, t.t_hour
"""

PLAYS_BY_STATE_SQL = f"""
SELECT state, count(*) AS plays, count(DISTINCT sp_user_id) AS listeners
FROM (SELECT unnest(list_distinct(string_split(trim(regexp_extract(sp_location, ',([^,]*)$', 1)), '-'))) AS state,
             sp_user_id
      FROM ({star.SONGPLAY_MATCHES_SQL}) WHERE sp_location LIKE '%,%')
GROUP BY state
"""
