"""Incremental loads and merges against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from tests.conftest import assert_same_rows, data_dir
from tests.test_loading import _table, expected_staging_events, expected_staging_songs
from tunestar.plans import incremental, star, warehouse
from tunestar.sources import versions
from tunestar.sources.tables import read_table


def _current_catalog(folder):
    good, _ = expected_staging_songs(folder)
    latest = {}
    for row in good:
        path, rec = row[0], row[1:]
        sid = rec[6]
        if sid not in latest or path > latest[sid][0]:
            latest[sid] = (path, rec)
    cols = ["num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
            "artist_name", "song_id", "title", "duration", "year"]
    kept = [r for r in _table(folder, "song_catalog") if r["song_id"] not in latest]
    recs = [{**r, "duration": int(r["duration"])} for r in kept]
    recs += [dict(zip(cols, rec)) for _, rec in latest.values()]
    return recs


def _accepted(folder):
    loaded = {r["src_file"] for r in _table(folder, "listen_log")}
    good, _ = expected_staging_events(folder)
    names = ["artist", "auth", "first_name", "gender", "itemInSession", "last_name", "length", "level",
             "location", "method", "page", "registration", "session_id", "song", "status", "ts",
             "user_agent", "user_id", "file_path", "line_no"]
    rows = [dict(zip(names, g)) for g in good if g[-2] not in loaded]
    songs = _current_catalog(folder)
    keys = {(s["artist_name"], s["title"], s["duration"]) for s in songs}
    out = []
    for r in rows:
        match = (r["artist"], r["song"], r["length"]) in keys
        if r["ts"] is None or (r["gender"] is not None and len(r["gender"]) > 6) or (match and r["user_id"] is None):
            continue
        out.append(r)
    return out, songs


def _epoch_second(ts):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=math.floor(ts / 1000))


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_incremental_fact_rows_and_ids(spark, folder):
    accepted, songs = _accepted(data_dir(folder))
    by_key = {}
    for s in songs:
        by_key.setdefault((s["artist_name"], s["title"], s["duration"]), []).append(s)
    expected = []
    for r in accepted:
        for s in by_key.get((r["artist"], r["song"], r["length"]), []):
            expected.append((_epoch_second(r["ts"]), r["user_id"], r["level"], s["song_id"], s["artist_id"],
                             r["session_id"], r["location"], r["user_agent"]))
    fact = incremental.incremental_log_load_job(spark, data_dir(folder))
    rows = fact.collect()
    assert_same_rows([tuple(r)[1:] for r in rows], expected)
    first = star.songplay_matches_job(spark, data_dir(folder)).count()
    assert sorted(r.sp_id for r in rows) == list(range(first, first + len(rows)))


def test_users_merge_keeps_latest_action(spark):
    folder = data_dir("sf0.01")
    accepted, _ = _accepted(folder)
    latest = {}
    for r in star.coerce_log(read_table(spark, folder, "listen_log")).collect():
        if r.user_id is not None:
            key = (r.ts, r.session_id, r.itemInSession, r.first_name or "", r.last_name or "", r.gender or "", r.level or "")
            if r.user_id not in latest or key > latest[r.user_id][0]:
                latest[r.user_id] = (key, (r.first_name, r.last_name, r.gender, r.level))
    for r in accepted:
        if r["user_id"] is not None:
            key = (r["ts"], r["session_id"], r["itemInSession"], r["first_name"] or "", r["last_name"] or "",
                   r["gender"] or "", r["level"] or "")
            if r["user_id"] not in latest or key > latest[r["user_id"]][0]:
                latest[r["user_id"]] = (key, (r["first_name"], r["last_name"], r["gender"], r["level"]))
    expected = [(u,) + v[1] for u, v in latest.items()]
    got = incremental.upsert_users_latest_job(spark, folder)
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_songs_merge_replaces_updated_ids(spark):
    folder = data_dir("sf0.1")
    good, _ = expected_staging_songs(folder)
    latest = {}
    for row in good:
        path, rec = row[0], row[1:]
        if None in (rec[6], rec[7], rec[1], rec[9], rec[8]):
            continue
        if rec[6] not in latest or path > latest[rec[6]][0]:
            latest[rec[6]] = (path, rec)
    expected = [(r["song_id"], r["title"], r["artist_id"], r["year"], int(r["duration"]))
                for r in _table(folder, "song_catalog") if r["song_id"] not in latest]
    expected += [(rec[6], rec[7], rec[1], rec[9], rec[8]) for _, rec in latest.values()]
    got = incremental.upsert_songs_from_files_job(spark, folder)
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def _store_with_history(spark, folder, root):
    events, songs = star.load_star_inputs(spark, folder)
    versions.replace_tables(spark, root, {"songplays": star.build_songplays(events, songs),
                                          "loaded_files": warehouse.loaded_files(events)})
    return [read_table(spark, folder, t) for t in ("log_json", "json_paths", "song_catalog", "song_files")]


def test_restarted_append_stores_each_file_once(spark, scratch_dir):
    folder, root = data_dir("sf0.01"), os.path.join(scratch_dir, "store")
    args = _store_with_history(spark, folder, root)
    before = versions.read_current(spark, root, "songplays").count()
    first = incremental.append_new_log_files(spark, root, *args)
    again = incremental.append_new_log_files(spark, root, *args)
    stored = versions.read_appended(spark, root, "songplays")
    expected = incremental.incremental_log_load_job(spark, folder)
    assert again == 0 and first == stored.count() == expected.count()
    assert versions.read_current(spark, root, "songplays").count() == before + first
    assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in expected.collect()])


def test_stored_users_merge_is_idempotent(spark, scratch_dir):
    folder = data_dir("sf0.01")
    root = os.path.join(scratch_dir, "users")
    log = star.coerce_log(read_table(spark, folder, "listen_log"))
    first = incremental.upsert_users(spark, root, log)
    expected = incremental.upsert_users_latest_job(spark, folder)
    songs = star.stage_catalog(incremental.current_catalog(read_table(spark, folder, "song_catalog"),
                                                           read_table(spark, folder, "song_files")))
    loaded = read_table(spark, folder, "listen_log").selectExpr("src_file AS file_path").distinct()
    new, _ = incremental.accepted_new_lines(read_table(spark, folder, "log_json"),
                                            read_table(spark, folder, "json_paths"), loaded, songs)
    merged = incremental.upsert_users(spark, root, new)
    again = incremental.upsert_users(spark, root, new)
    assert first.count() <= merged.count()
    assert_same_rows([tuple(r) for r in merged.collect()], [tuple(r) for r in expected.collect()])
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in merged.collect()])


def test_stored_songs_merge_is_idempotent(spark, scratch_dir):
    folder = data_dir("sf0.1")
    root = os.path.join(scratch_dir, "songs")
    initial = star.songs_job(spark, folder)
    files = read_table(spark, folder, "song_files")
    once = incremental.upsert_songs(spark, root, files, initial)
    twice = incremental.upsert_songs(spark, root, files)
    expected = incremental.upsert_songs_from_files_job(spark, folder)
    assert_same_rows([tuple(r) for r in once.collect()], [tuple(r) for r in expected.collect()])
    assert_same_rows([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])


def test_uncommitted_batch_is_ignored(spark, scratch_dir):
    folder, root = data_dir("sf0.01"), os.path.join(scratch_dir, "store")
    args = _store_with_history(spark, folder, root)
    expected = incremental.incremental_log_load_job(spark, folder)
    # A stop after the rows of a load were written but before it was committed.
    versions.write_tables(root, versions.new_version_id(), {"songplays": expected.limit(10)})
    incremental.append_new_log_files(spark, root, *args)
    stored = versions.read_appended(spark, root, "songplays")
    assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in expected.collect()])


def test_loads_and_merges_continue_the_stored_warehouse(spark, scratch_dir):
    folder, root = data_dir("sf0.01"), os.path.join(scratch_dir, "wh")
    warehouse.run_warehouse_etl(spark, folder, root)
    counts = {name: versions.read_current(spark, root, name).count() for name in warehouse.TABLE_ORDER}
    args = [read_table(spark, folder, t) for t in ("log_json", "json_paths", "song_catalog", "song_files")]
    added = incremental.append_new_log_files(spark, root, *args)
    incremental.upsert_users(spark, root, incremental.new_lines_of_folder(spark, folder)[0])
    incremental.upsert_songs(spark, root, args[3])
    now = {name: versions.read_current(spark, root, name) for name in warehouse.TABLE_ORDER}
    assert added > 0 and now["songplays"].count() == counts["songplays"] + added
    assert now["artists"].count() == counts["artists"] and now["time"].count() == counts["time"]
    for name, job in (("users", incremental.upsert_users_latest_job), ("songs", incremental.upsert_songs_from_files_job)):
        assert_same_rows([tuple(r) for r in now[name].collect()], [tuple(r) for r in job(spark, folder).collect()])


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", ["incremental_log_load", "upsert_users_latest", "upsert_songs_from_files"])
def test_incremental_jobs_match_reference_sql(spark, name, folder):
    from tests.conftest import assert_matches_sql
    job = getattr(incremental, f"{name}_job")
    assert_matches_sql(job(spark, data_dir(folder)), getattr(incremental, f"{name.upper()}_SQL"), data_dir(folder))
