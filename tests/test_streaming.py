"""Streaming jobs: final results equal the batch jobs, and restarts lose or repeat nothing."""

from __future__ import annotations

import contextlib
import io
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tunestar.plans import activity, star
from tunestar.sources import log_lines
from tunestar.sources.tables import read_table
from tunestar.streaming import jobs
from tunestar.streaming.store import BatchStore

FOLDER = "sf0.001"
PARTS = 3


def _split(table: str, out_dir: str, parts: int = PARTS, first: int | None = None) -> None:
    """Write ``table`` of the data folder into ``parts`` files in row order."""
    t = pq.read_table(os.path.join(data_dir(FOLDER), f"{table}.parquet"))
    size = -(-t.num_rows // parts)
    os.makedirs(out_dir, exist_ok=True)
    for i in range(parts if first is None else first):
        pq.write_table(t.slice(i * size, size), os.path.join(out_dir, f"part-{i:04d}.parquet"))


def _stream(spark, src: str, table: str):
    schema = read_table(spark, data_dir(FOLDER), table).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_songplays_stream_resumes_without_loss_or_repeat(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    _split("listen_log", src, first=2)
    catalog = read_table(spark, data_dir(FOLDER), "song_catalog")
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    jobs.run_to_end(jobs.start_songplays(_stream(spark, src, "listen_log"), catalog, sink, ck))
    _split("listen_log", src)  # the third file arrives after a stop
    jobs.run_to_end(jobs.start_songplays(_stream(spark, src, "listen_log"), catalog, sink, ck))
    expected = star.songplay_matches_job(spark, data_dir(FOLDER))
    assert_same_rows(_rows(spark.read.parquet(sink).select(*expected.columns)), _rows(expected))


def test_dedupe_stream_equals_distinct_rows(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    _split("listen_log", src)
    stream = _stream(spark, src, "listen_log")
    store = BatchStore(spark, os.path.join(scratch_dir, "store"))
    jobs.run_to_end(jobs.start_dedupe(stream, store, os.path.join(scratch_dir, "ck")))
    log = read_table(spark, data_dir(FOLDER), "listen_log")
    assert_same_rows(_rows(jobs.distinct_rows(store, log)), _rows(log.distinct()))


def _late_log(src: str):
    """Four files in order of time, with a share of the oldest rows held back for the third and repeated in the fourth."""
    t = pq.read_table(os.path.join(data_dir(FOLDER), "listen_log.parquet")).sort_by("ts")
    late = t.slice(0, t.num_rows // 4).take(list(range(0, t.num_rows // 4, 3)))
    early = t.slice(0, t.num_rows // 4).take([i for i in range(t.num_rows // 4) if i % 3])
    rest = t.slice(t.num_rows // 4)
    os.makedirs(src)
    for i, part in enumerate([early, rest.slice(0, rest.num_rows // 2), pa.concat_tables([late, rest.slice(rest.num_rows // 2)]), late]):
        pq.write_table(part, os.path.join(src, f"part-{i:04d}.parquet"))
    newest = pc.max(rest.slice(0, rest.num_rows // 2)["ts"]).as_py()
    assert newest - pc.max(late["ts"]).as_py() > 10 * 86_400_000


def test_rows_weeks_late_are_kept_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    _late_log(src)
    store = BatchStore(spark, os.path.join(scratch_dir, "store"))
    jobs.run_to_end(jobs.start_dedupe(_stream(spark, src, "listen_log"), store, os.path.join(scratch_dir, "ck")))
    log = read_table(spark, data_dir(FOLDER), "listen_log")
    assert_same_rows(_rows(jobs.distinct_rows(store, log)), _rows(log.distinct()))


def test_actions_weeks_late_join_their_sessions(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    _late_log(src)
    store = BatchStore(spark, os.path.join(scratch_dir, "store"))
    jobs.run_to_end(jobs.start_user_sessions(_stream(spark, src, "listen_log"), store, os.path.join(scratch_dir, "ck")))
    expected = activity.sessionize_by_gap(read_table(spark, data_dir(FOLDER), "listen_log"))
    assert_same_rows(_rows(jobs.all_sessions(store)), _rows(expected))


def test_nulls_in_different_columns_are_different_rows(spark, scratch_dir):
    store = BatchStore(spark, os.path.join(scratch_dir, "store"))
    rows = spark.createDataFrame([(1, "a", None), (1, None, "a"), (None, "a", None), (None, "a", None)], "ts long, x string, y string")
    assert jobs.first_seen(rows, 0, store).count() == 3
    assert jobs.first_seen(rows, 0, store).count() == 3  # a replay
    assert jobs.first_seen(rows, 1, store).count() == 0


def test_a_second_call_goes_on_where_the_first_stopped(spark):
    first = _rows(jobs.stream_ingest_log_lines_job(spark, data_dir(FOLDER)))
    assert_same_rows(_rows(jobs.stream_ingest_log_lines_job(spark, data_dir(FOLDER))), first)


def test_hourly_stream_counts_every_row(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    _split("listen_log", src)
    store = BatchStore(spark, os.path.join(scratch_dir, "store"))
    jobs.run_to_end(jobs.start_plays_per_hour(_stream(spark, src, "listen_log"), store, os.path.join(scratch_dir, "ck")))
    log = read_table(spark, data_dir(FOLDER), "listen_log").where("page = 'NextSong'")
    hour = F.floor(F.col("ts") / 3_600_000) * 3_600_000
    expected = log.groupBy(hour.alias("h")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("l")
    ).select(jobs.epoch_ms_to_ntz("h"), "plays", "l")
    assert_same_rows(_rows(jobs.hourly_from_store(store)), _rows(expected))


def test_user_state_stream_equals_users_dimension(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    _split("listen_log", src)
    store = BatchStore(spark, os.path.join(scratch_dir, "store"))
    jobs.run_to_end(jobs.start_latest_user_state(_stream(spark, src, "listen_log"), store, os.path.join(scratch_dir, "ck")))
    log = read_table(spark, data_dir(FOLDER), "listen_log")
    users = star.build_users(star.coerce_log(log), check=False)
    extra = activity.accounts_only(log).groupBy(F.col("user_id").alias("u_id")).agg(
        jobs.epoch_ms_to_ntz(F.max("ts")).alias("last_seen"), F.count(F.lit(1)).alias("actions"))
    expected = users.join(extra, "u_id")
    assert_same_rows(_rows(jobs.current_users(store)), _rows(expected))


def test_session_stream_equals_batch_sessions(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    _split("listen_log", src)
    store = BatchStore(spark, os.path.join(scratch_dir, "store"))
    jobs.run_to_end(jobs.start_user_sessions(_stream(spark, src, "listen_log"), store, os.path.join(scratch_dir, "ck")))
    expected = activity.sessionize_by_gap(read_table(spark, data_dir(FOLDER), "listen_log"))
    assert_same_rows(_rows(jobs.all_sessions(store)), _rows(expected))


def test_sessions_close_under_a_small_lateness_bound(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    _split("listen_log", src, parts=4)
    store = BatchStore(spark, os.path.join(scratch_dir, "store"))
    q = jobs.start_user_sessions(_stream(spark, src, "listen_log"), store, os.path.join(scratch_dir, "ck"),
                                 lateness_ms=0)
    jobs.run_to_end(q)
    assert store.read("closed", jobs.SESSION_SCHEMA).count() > 0


def test_line_ingest_stream_equals_batch_load(spark, scratch_dir):
    src = os.path.join(scratch_dir, "lines")
    _split("log_json", src)
    paths = read_table(spark, data_dir(FOLDER), "json_paths")
    store = BatchStore(spark, os.path.join(scratch_dir, "store"))
    jobs.run_to_end(jobs.start_line_ingest(_stream(spark, src, "log_json"), paths, store, os.path.join(scratch_dir, "ck")))
    good, bad = log_lines.load_staging_events(read_table(spark, data_dir(FOLDER), "log_json"), paths)
    assert_same_rows(_rows(store.read("staging_events", jobs.STAGED_SCHEMA).drop("batch_id")), _rows(good))
    quarantined = store.read("quarantine", "file_path string, line_no bigint, reason string").drop("batch_id")
    assert_same_rows(_rows(quarantined), _rows(bad))


@pytest.mark.parametrize("job", [jobs.stream_songplays_job, jobs.stream_dedupe_log_job])
def test_folder_jobs_run_to_the_end(spark, job):
    assert job(spark, data_dir(FOLDER)).count() > 0


@pytest.mark.parametrize("name", ["stream_songplays", "stream_plays_per_hour", "stream_user_sessions",
                                  "stream_dedupe_log", "stream_latest_user_state"])
def test_stream_jobs_match_reference_sql(spark, name):
    from tests.conftest import assert_matches_sql
    folder = data_dir("sf0.01")
    assert_matches_sql(getattr(jobs, f"{name}_job")(spark, folder), getattr(jobs, f"{name.upper()}_SQL"), folder)


def test_session_stream_resumes_after_a_stop(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    _split("listen_log", src, first=2)
    store = BatchStore(spark, os.path.join(scratch_dir, "store"))
    ck = os.path.join(scratch_dir, "ck")
    jobs.run_to_end(jobs.start_user_sessions(_stream(spark, src, "listen_log"), store, ck))
    _split("listen_log", src)  # the last file arrives after the stop
    jobs.run_to_end(jobs.start_user_sessions(_stream(spark, src, "listen_log"), store, ck))
    expected = activity.sessionize_by_gap(read_table(spark, data_dir(FOLDER), "listen_log"))
    assert_same_rows(_rows(jobs.all_sessions(store)), _rows(expected))


def test_replayed_batch_is_not_stored_twice(spark, scratch_dir):
    store = BatchStore(spark, os.path.join(scratch_dir, "store"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    store.write("t", 0, rows)
    store.write("t", 0, rows)  # a replay of batch 0 after a restart
    store.write("t", 1, rows.limit(1))
    assert store.read("t", "k int, v string").count() == 3


@pytest.mark.parametrize("job,table", [(jobs.stream_latest_user_state_job, "listen_log"),
                                       (jobs.stream_plays_per_hour_job, "listen_log"),
                                       (jobs.stream_ingest_log_lines_job, "log_json"),
                                       (jobs.stream_songplays_job, "listen_log")])
def test_small_files_share_a_batch(spark, scratch_dir, job, table):
    for name in {table, "song_catalog", "json_paths"}:
        _split(name, os.path.join(scratch_dir, f"{name}.parquet"))
    batches = []
    stream = jobs.stream_table(spark, scratch_dir, table)
    jobs.run_to_end(stream.writeStream.foreachBatch(lambda rows, n: batches.append(rows.count())).option(
        "checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(availableNow=True).start())
    assert batches == [read_table(spark, data_dir(FOLDER), table).count()]
    assert_same_rows(_rows(job(spark, scratch_dir)), _rows(job(spark, data_dir(FOLDER))))


def test_busy_accounts_merge_hour_by_hour(spark):
    # Made-up actions of one account: every 20 minutes for ten hours, then after a pause of 31 minutes.
    times = [i * 1_200_000 for i in range(31)]
    points = spark.createDataFrame([(1, t, t, 1, 0) for t in [*times, times[-1] + 1_860_000]], jobs.SESSION_SCHEMA)
    merged = jobs.merge_sessions(points)
    assert sorted(r.actions for r in merged.collect()) == [1, 31]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        merged.explain()
    assert "hashpartitioning(user_id" in plan.getvalue() and ", _hour" in plan.getvalue()
