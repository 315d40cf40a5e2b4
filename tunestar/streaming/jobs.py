"""Structured Streaming versions of the log jobs.

Every query reads a table as a file stream (files in arrival order), keeps
its progress in a checkpoint folder so that a restart resumes exactly, and
writes either to Spark's exactly-once file sink or, for updating results,
through ``foreachBatch`` into a ``BatchStore`` whose replays never
duplicate rows. The ``*_job`` functions run a stream over a data folder to
its end (``availableNow``) and return the final result. Each keeps its progress in a
folder of its own for that data, so a second call goes on where the first one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunestar.functions.numbers import user_id_int
from tunestar.functions.timefn import epoch_ms_to_ntz
from tunestar.plans import star
from tunestar.schemas import FACT_ORDER, STAGING_EVENTS
from tunestar.sources.log_lines import LOAD_STAGING_EVENTS_SQL, load_staging_events
from tunestar.sources.tables import CATALOG_TABLE, JSON_PATHS_TABLE, LOG_LINES_TABLE, LOG_TABLE, read_table, table_path
from tunestar.sources.versions import folder_store
from tunestar.streaming.store import BatchStore
from tunestar.plans.activity import SESSIONIZE_BY_GAP_SQL

PLAY_PAGE = "NextSong"
LATENESS = "72 hours"
LATENESS_MS = 72 * 3_600_000
SESSION_GAP_MS = 1_800_000
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table of a data folder as a file stream, in micro-batches of whole files of about ``batch_bytes``.

    Each micro-batch has fixed costs (state, commits, a broadcast catalogue), so their number
    follows the amount of data, not the number of files it arrives in.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    pattern = path[: -len(".parquet")] + ".[p]arquet"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Song plays: a stream-static join appended to the fact -----------------------------


def songplays_stream(log_stream: DataFrame, catalog: DataFrame) -> DataFrame:
    return star.match_songplays(star.coerce_log(log_stream), star.stage_catalog(catalog)).select(*FACT_ORDER)


def start_songplays(log_stream: DataFrame, catalog: DataFrame, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    writer = songplays_stream(log_stream, catalog).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def stream_songplays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = folder_store(spark, data_dir, "stream_songplays")
    q = start_songplays(stream_table(spark, data_dir, LOG_TABLE), read_table(spark, data_dir, CATALOG_TABLE),
                        f"{root}/songplays", f"{root}/checkpoint")
    run_to_end(q)
    return spark.read.parquet(f"{root}/songplays").select(*FACT_ORDER)


# Exact repeats dropped as they arrive ------------------------------------------------


def _ddl(df: DataFrame, columns: list[str]) -> str:
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def first_seen(batch: DataFrame, batch_id: int, store: BatchStore, columns: list[str] | None = None) -> DataFrame:
    """The rows of ``batch`` that equal no row of this or an earlier batch, however long ago that was.

    Equal rows have the same time, so the store keeps rows by day and a batch is compared with
    the days it holds only. Rows are compared by 128 bits of hash over all columns, nulls included.
    ``columns`` limits what is kept and returned.
    """
    columns = columns or batch.columns
    values = [F.array(*[F.col(c).isNull() for c in batch.columns]), *batch.columns]
    keys = ["event_day", "row_hash", "row_check"]
    marked = batch.select(F.coalesce(F.floor(F.col("ts") / 86_400_000), F.lit(-1)).cast("bigint").alias("event_day"),
                          F.xxhash64(F.lit(1), *values).alias("row_hash"), F.xxhash64(F.lit(2), *values).alias("row_check"), *columns)
    schema = _ddl(marked, [*keys, *columns])
    days = [r["event_day"] for r in marked.select("event_day").distinct().collect()]
    earlier = store.read("rows", schema).where((F.col("batch_id") < batch_id) & F.col("event_day").isin(days)).select(*keys)
    store.write("rows", batch_id, marked.distinct().join(earlier, keys, "left_anti"), ["event_day"])
    return store.read_batch("rows", batch_id, schema).select(*columns)


def start_dedupe(log_stream: DataFrame, store: BatchStore, checkpoint: str) -> StreamingQuery:
    """Store each distinct row once, in the batch that brings it first."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first_seen(batch, batch_id, store)

    return (
        log_stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def distinct_rows(store: BatchStore, log_stream: DataFrame) -> DataFrame:
    """The rows that ``start_dedupe`` has stored so far, with the columns of the log."""
    return store.read("rows", _ddl(log_stream, log_stream.columns)).select(*log_stream.columns)


def stream_dedupe_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = BatchStore(spark, folder_store(spark, data_dir, "stream_dedupe", [LOG_TABLE]))
    stream = stream_table(spark, data_dir, LOG_TABLE)
    run_to_end(start_dedupe(stream, store, f"{store.root}/checkpoint"))
    return distinct_rows(store, stream)


# Parsed log lines with a quarantine ----------------------------------------------------


def start_line_ingest(line_stream: DataFrame, paths: DataFrame, store: BatchStore, checkpoint: str) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = load_staging_events(batch, paths)
        store.write("staging_events", batch_id, good)
        store.write("quarantine", batch_id, bad)

    return (
        line_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


STAGED_SCHEMA = ", ".join(f"{c.name} {c.dtype}" for c in STAGING_EVENTS.columns) + ", file_path string, line_no bigint"


def stream_ingest_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = BatchStore(spark, folder_store(spark, data_dir, "stream_ingest", [LOG_LINES_TABLE, JSON_PATHS_TABLE]))
    paths = read_table(spark, data_dir, JSON_PATHS_TABLE)
    run_to_end(start_line_ingest(stream_table(spark, data_dir, LOG_LINES_TABLE), paths, store,
                                 f"{store.root}/checkpoint"))
    return store.read("staging_events", STAGED_SCHEMA).drop("batch_id")


# Hourly plays and listeners with a lateness bound ------------------------------------


def start_plays_per_hour(log_stream: DataFrame, store: BatchStore, checkpoint: str) -> StreamingQuery:
    """Per (hour, account) play counts under a 72-hour watermark, in update mode.

    Each batch stores the updated cumulative counts; the newest count of a
    key is final once its hour is behind the watermark.
    """
    plays = log_stream.where(F.col("page") == PLAY_PAGE).withColumn("event_time", F.timestamp_millis("ts"))
    counts = (
        plays.withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 hour"), F.col("userId"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.unix_millis(F.col("window.start")).alias("hour_ms"), "userId", "n")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.write("hour_user_counts", batch_id, batch)

    return (
        counts.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def hourly_from_store(store: BatchStore) -> DataFrame:
    deltas = store.read("hour_user_counts", "hour_ms bigint, userId string, n bigint")
    latest = deltas.groupBy("hour_ms", "userId").agg(F.max(F.struct("batch_id", "n")).alias("_l"))
    return latest.groupBy("hour_ms").agg(
        F.sum("_l.n").cast("bigint").alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    ).select(epoch_ms_to_ntz("hour_ms").alias("window_start"), "plays", "listeners")


def stream_plays_per_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = BatchStore(spark, folder_store(spark, data_dir, "stream_hourly", [LOG_TABLE]))
    run_to_end(start_plays_per_hour(stream_table(spark, data_dir, LOG_TABLE), store, f"{store.root}/checkpoint"))
    return hourly_from_store(store)


# Always-current users ---------------------------------------------------------------------


def start_latest_user_state(log_stream: DataFrame, store: BatchStore, checkpoint: str) -> StreamingQuery:
    """Per account, its latest action, last time seen and number of actions (update mode)."""
    accounts = log_stream.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    state = accounts.groupBy("userId").agg(
        F.max(F.struct("ts", "sessionId", "itemInSession", "firstName", "lastName", "gender", "level")).alias("a"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("actions"),
    ).select(
        "userId", F.col("a.firstName").alias("first_name"), F.col("a.lastName").alias("last_name"),
        F.col("a.gender").alias("gender"), F.col("a.level").alias("level"), "last_ts", "actions",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The stored table is replaced per batch: rows of updated accounts
        # take the batch's values, all other rows stay as they were.
        before = store.latest("users", USER_STATE_SCHEMA, before=batch_id)
        current = batch if before is None else before.join(batch.select("userId"), "userId", "left_anti").unionByName(batch)
        store.write("users", batch_id, current)

    return (
        state.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


USER_STATE_SCHEMA = ("userId string, first_name string, last_name string, gender string, level string, "
                     "last_ts bigint, actions bigint")


def current_users(store: BatchStore) -> DataFrame:
    """The stored users table as of the newest batch."""
    rows = store.latest("users", USER_STATE_SCHEMA)
    if rows is None:
        rows = store.spark.createDataFrame([], USER_STATE_SCHEMA)
    return rows.select(
        user_id_int("userId").alias("u_id"),
        F.col("first_name").alias("u_first_name"), F.col("last_name").alias("u_last_name"),
        F.col("gender").alias("u_gender"), F.col("level").alias("u_level"),
        epoch_ms_to_ntz("last_ts").alias("last_seen"), "actions",
    )


def stream_latest_user_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = BatchStore(spark, folder_store(spark, data_dir, "stream_users", [LOG_TABLE]))
    run_to_end(start_latest_user_state(stream_table(spark, data_dir, LOG_TABLE), store, f"{store.root}/checkpoint"))
    return current_users(store)


# Inactivity-gap sessions emitted when they close ---------------------------------------

SESSION_SCHEMA = "user_id int, start_ms bigint, end_ms bigint, actions bigint, song_plays bigint"


def merge_sessions(sessions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge session intervals (and single actions) of each account whose
    distance to everything before them is at most ``gap_ms``.

    Those that start in the same hour are merged first, so a busy account is spread over many tasks."""
    hours = _merged(sessions.withColumn("_hour", F.floor(F.col("start_ms") / 3_600_000)), ["user_id", "_hour"], gap_ms)
    return _merged(hours.drop("_hour"), ["user_id"], gap_ms)


def _merged(sessions: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    reach = F.max("end_ms").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = sessions.withColumn("_new", F.when(reach.isNull() | (F.col("start_ms") - reach > gap_ms), 1).otherwise(0))
    grouped = marked.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*keys, "_g").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        F.sum("actions").cast("bigint").alias("actions"), F.sum("song_plays").cast("bigint").alias("song_plays"),
    ).drop("_g")


def start_user_sessions(log_stream: DataFrame, store: BatchStore, checkpoint: str,
                        gap_ms: int = SESSION_GAP_MS, lateness_ms: int = LATENESS_MS) -> StreamingQuery:
    """Sessions of accounts from de-duplicated actions.

    Each batch folds its actions into the open sessions. A session whose end
    lies more than the lateness bound plus the gap behind the newest action
    seen is emitted as closed and leaves the state. An action that comes later still is emitted
    as a session of its own, which ``all_sessions`` merges with the one it belongs to.
    """
    spark = log_stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        points = first_seen(batch, batch_id, store, ["userId", "ts", "page"]).where(F.col("userId").isNotNull() & (F.col("userId") != "")).select(
            user_id_int("userId").alias("user_id"), F.col("ts").alias("start_ms"), F.col("ts").alias("end_ms"),
            F.lit(1).cast("bigint").alias("actions"),
            (F.col("page") == PLAY_PAGE).cast("bigint").alias("song_plays"),
        )
        open_before = store.latest("open", SESSION_SCHEMA, before=batch_id)
        meta = store.latest("clock", "max_ts bigint", before=batch_id)
        seen = meta.first()["max_ts"] if meta is not None else None
        batch_max = points.agg(F.max("end_ms")).first()[0]
        now = max([v for v in (seen, batch_max) if v is not None], default=None)
        merged = merge_sessions(points if open_before is None else open_before.unionByName(points), gap_ms)
        merged = merged.checkpoint(eager=True)
        horizon = (now - lateness_ms - gap_ms) if now is not None else None
        closing = merged.where(F.col("end_ms") < F.lit(horizon)) if horizon is not None else merged.limit(0)
        staying = merged.where(F.col("end_ms") >= F.lit(horizon)) if horizon is not None else merged
        store.write("closed", batch_id, closing)
        store.write("open", batch_id, staying)
        store.write("clock", batch_id, spark.createDataFrame([(now,)], "max_ts bigint"))

    return (
        log_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def all_sessions(store: BatchStore, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Closed sessions, with what came late merged in, plus those still open, numbered per account."""
    closed = store.read("closed", SESSION_SCHEMA).drop("batch_id")
    still_open = store.latest("open", SESSION_SCHEMA)
    sessions = merge_sessions(closed if still_open is None else closed.unionByName(still_open), gap_ms)
    w = Window.partitionBy("user_id").orderBy("start_ms")
    return sessions.select(
        "user_id", F.row_number().over(w).alias("session_no"),
        epoch_ms_to_ntz("start_ms").alias("start_time"), epoch_ms_to_ntz("end_ms").alias("end_time"),
        "actions", "song_plays",
    )


def stream_user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = BatchStore(spark, folder_store(spark, data_dir, "stream_sessions", [LOG_TABLE]))
    run_to_end(start_user_sessions(stream_table(spark, data_dir, LOG_TABLE), store, f"{store.root}/checkpoint"))
    return all_sessions(store)


# Reference SQL (DuckDB): each stream's final result equals a batch query ------------

STREAM_SONGPLAYS_SQL = star.SONGPLAY_MATCHES_SQL

STREAM_DEDUPE_LOG_SQL = "SELECT DISTINCT * FROM listen_log"

STREAM_PLAYS_PER_HOUR_SQL = """
SELECT make_timestamp((ts // 3600000) * 3600000000) AS window_start, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners
FROM listen_log WHERE page = 'NextSong' GROUP BY 1
"""

STREAM_LATEST_USER_STATE_SQL = f"""
SELECT u.*, a.last_seen, a.actions
FROM ({star.USERS_SQL}) u JOIN (
  SELECT CAST(userId AS INTEGER) AS u_id, make_timestamp(max(ts) * 1000) AS last_seen, count(*) AS actions
  FROM listen_log WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId) a USING (u_id)
"""

STREAM_USER_SESSIONS_SQL = SESSIONIZE_BY_GAP_SQL

STREAM_INGEST_LOG_LINES_SQL = LOAD_STAGING_EVENTS_SQL
