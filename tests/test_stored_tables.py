"""Reviews, exports and changes of stored tables against reference SQL and their own laws."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_dir
from tunestar.plans import accounts, corrections, erasure, star, warehouse, wide
from tunestar.sources import log_lines, parts, song_files, versions
from tunestar.sources.tables import read_table

JOBS = [
    (accounts, "yearly_listening_review"), (accounts, "simultaneous_sessions"), (wide, "export_flat_songplays"),
    (wide, "songplays_by_length_rule"), (corrections, "restate_songplays"), (corrections, "load_songs_strict"),
    (erasure, "erase_cancelled_accounts"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, name", JOBS, ids=[name for _, name in JOBS])
def test_jobs_match_reference_sql(spark, module, name, folder):
    folder = data_dir(folder)
    assert_matches_sql(getattr(module, f"{name}_job")(spark, folder), getattr(module, f"{name.upper()}_SQL"), folder)


def test_restated_plays_are_those_of_the_corrected_catalogue(spark, scratch_dir):
    folder, root = data_dir("sf0.01"), os.path.join(scratch_dir, "store")
    events, songs = star.load_star_inputs(spark, folder)
    files = read_table(spark, folder, "song_files")
    corrections.store_songplays_by_month(spark, root, star.build_songplays(events, songs))
    before = {r.sp_id: r for r in parts.read_parts(spark, root, "songplays").collect()}
    changes = corrections.restate_songplays(spark, root, events, files)
    after = {r.sp_id: r for r in parts.read_parts(spark, root, "songplays").collect()}
    moved = {r["change"]: r["n"] for r in changes.groupBy("change").agg({"copies": "sum"}).toDF("change", "n").collect()}
    assert len(before.keys() - after.keys()) == moved.get("removed", 0)
    assert len(after.keys() - before.keys()) == moved.get("added", 0)
    assert all(after[i] == before[i] for i in after.keys() & before.keys())
    assert corrections.restate_songplays(spark, root, events, files).isEmpty()


def test_restating_writes_only_months_with_changes(spark, scratch_dir):
    events, songs = star.load_star_inputs(spark, data_dir("sf0.01"))
    plays = star.build_songplays(events, songs).checkpoint()
    month, song = parts.month_of("sp_start_time"), plays.agg(F.min("sp_song_id")).first()[0]
    plays = plays.where((F.col("sp_song_id") != song) | (month == "2025-12")).checkpoint()
    corrections.store_songplays_by_month(spark, scratch_dir, plays)
    before = parts.part_paths(spark, scratch_dir, "songplays")
    # A made-up correction: the song gets a title that nobody played.
    body = json.dumps({"song_id": song, "title": "never played", "artist_name": "nobody", "duration": 1.0})
    changes = corrections.restate_songplays(spark, scratch_dir, events, spark.createDataFrame([("a", body)], "path string, body string"))
    after = parts.part_paths(spark, scratch_dir, "songplays")
    assert len(before) == 3 and before.keys() == after.keys()
    assert [name for name in before if before[name] != after[name]] == ["2025-12"]
    assert {r.change for r in changes.collect()} == {"removed"}
    want = plays.where(F.col("sp_song_id") != song)
    assert sorted(parts.read_parts(spark, scratch_dir, "songplays").collect(), key=repr) == sorted(want.collect(), key=repr)


def test_a_part_can_lose_all_rows(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, name string")
    name = F.coalesce("name", F.lit("none"))
    for version, table, replaced in (("1", rows, None), ("2", rows.where("id = 9"), ["a"]), ("3", rows.limit(0), None)):
        versions.commit(spark, scratch_dir, version, parts.write_parts(scratch_dir, version, "t", table, name, replaced))
        left = [r.id for r in parts.read_parts(spark, scratch_dir, "t").orderBy("id").collect()]
        assert left == {"1": [1, 2, 3], "2": [2, 3], "3": []}[version]


def test_erased_accounts_are_in_no_table_and_old_folders_are_listed(spark, scratch_dir):
    events, songs = star.load_star_inputs(spark, data_dir("sf0.01"))
    versions.replace_tables(spark, scratch_dir, {
        "staging_events": events, "songplays": star.build_songplays(events, songs), "users": star.build_users(events)})
    gone = {r.user_id for r in events.where("page = 'Cancellation Confirmation'").collect()}
    old = {name: versions.read_current(spark, scratch_dir, name).collect() for name in erasure.ACCOUNT_COLUMN}
    report = {r.table_name: r.rows_deleted for r in erasure.erase_cancelled_accounts(spark, scratch_dir).collect()}
    assert gone and report["users"] == len(gone)
    for name, column in erasure.ACCOUNT_COLUMN.items():
        left = versions.read_current(spark, scratch_dir, name).collect()
        assert sorted(left, key=repr) == sorted((r for r in old[name] if r[column] not in gone), key=repr)
    outdated = versions.outdated_folders(spark, scratch_dir).collect()
    assert sorted(r.table for r in outdated) == sorted(erasure.ACCOUNT_COLUMN)
    assert all(os.path.isdir(r.path) for r in outdated)
    assert not any(r.rows_deleted for r in erasure.erase_cancelled_accounts(spark, scratch_dir).collect())


def test_refresh_and_raw_files_fill_all_tables(spark):
    folder = data_dir("sf0.01")
    rows = {r.table_name: r for r in corrections.daily_warehouse_refresh_job(spark, folder).collect()}
    assert set(rows) == set(warehouse.TABLE_ORDER)
    assert rows["songplays"].rows_after > rows["songplays"].rows_before
    assert {r.table_name: r for r in corrections.daily_warehouse_refresh_job(spark, folder).collect()} == rows
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_from_json_job(spark, folder).collect()}
    raw = read_table(spark, folder, "log_json").count() + read_table(spark, folder, "song_files").count()
    assert counts["staging_events"] + counts["staging_songs"] + counts["quarantine"] == raw
    assert counts["songplays"] > 0 and counts["songs"] == counts["staging_songs"]


def test_constraints_are_checked_on_the_written_rows(spark, scratch_dir, monkeypatch):
    checked, enforce = [], warehouse.enforce
    monkeypatch.setattr(warehouse, "enforce", lambda found: (checked.append(found.inputFiles()), enforce(found)))
    folder = data_dir("sf0.001")
    warehouse.run_warehouse_etl(spark, folder, scratch_dir)
    new = [read_table(spark, folder, name) for name in ("log_json", "json_paths", "song_catalog", "song_files")]
    corrections.refresh_warehouse(spark, scratch_dir, *new)
    assert len(checked) == 2
    for files in checked:
        places = {tuple(path.split("/versions/")[1].split("/")[:2]) for path in files}
        assert len({version for version, _ in places}) == 1 and {table for _, table in places} == set(warehouse.TABLE_ORDER)


def test_tables_in_the_catalog_are_filled_and_dropped(spark):
    rows = wide.catalog_tables_lifecycle_job(spark, data_dir("sf0.001")).collect()
    assert [r.column_count for r in rows] == [18, 10, 9, 5, 5, 5, 7]
    assert all(r.dropped and r.row_count > 0 for r in rows)


def test_bad_bodies_are_set_aside_and_good_ones_stay(spark):
    # Made-up lines, some of them deliberately broken.
    good = ['{"ts": 1.5e12, "length": 1.9}', '\t{"ts": "5", "userId": ""} \n', '{"ts": 5.0, "x": {"a": [1]}}']
    numbers = ['{"length": "NaN"}', '{"length": 1e30}', '{"length": 5e18}', '{"ts": 5.000000001}', '{"ts": 1e-30}']
    broken = ['{"ts": 5} xyz', '{"ts": 5}{"ts": 6}', '{"ts": 5},{"ts": 6}', "{'ts': 5}", '{"ts": 5}] }', "[1]", "", "5", None]
    lines = spark.createDataFrame([("f", i, body) for i, body in enumerate(good + numbers + broken)], "file_path string, line_no bigint, body string")
    kept, bad = log_lines.load_staging_events(lines, read_table(spark, data_dir("sf0.001"), "json_paths"))
    assert [(r.line_no, r.ts) for r in kept.orderBy("line_no").collect()] == [(0, 1_500_000_000_000), (1, 5), (2, 5)]
    reasons = [r.reason for r in bad.orderBy("line_no").collect()]
    assert reasons == ["bad_number"] * len(numbers) + ["not_json"] * len(broken)
    files = spark.createDataFrame([("a", '{"duration": 1e30}'), ("b", '{"duration": 2.7}')], "path string, body string")
    kept, bad = song_files.load_staging_songs(files)
    assert [(r.path, int(r.duration)) for r in kept.collect()] == [("b", 2)]
    assert [(r.path, r.reason) for r in bad.collect()] == [("a", "bad_number")]
