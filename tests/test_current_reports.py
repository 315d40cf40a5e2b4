"""Reports from stored counts equal those computed afresh, and files are counted once."""

from __future__ import annotations

import os

from tests.conftest import assert_matches_sql, assert_same_rows, data_dir
from tunestar.plans import current_reports
from tunestar.sources import versions
from tunestar.sources.tables import read_table


def test_reports_match_reference_sql_twice(spark):
    folder = data_dir("sf0.01")
    for _ in range(2):  # the second call finds no new file
        assert_matches_sql(current_reports.keep_reports_current_job(spark, folder), current_reports.KEEP_REPORTS_CURRENT_SQL, folder)


def test_files_in_two_loads_count_like_one(spark, scratch_dir):
    folder = data_dir("sf0.001")
    log, catalog, lines, paths, songs = [read_table(spark, folder, n) for n in ("listen_log", "song_catalog", "log_json", "json_paths", "song_files")]
    results = []
    for name, loads in (("once", [lines]), ("twice", [lines.where("hash(file_path) % 2 = 0"), lines, lines])):
        root = os.path.join(scratch_dir, name)
        current_reports.start_counts(spark, root, log, catalog)
        added = [current_reports.add_new_files(spark, root, load, paths, catalog, songs) for load in loads]
        assert added == ([True] if name == "once" else [True, True, False])
        counts = versions.read_current(spark, root, "play_counts").groupBy("sp_level", "sp_user_id", "day").sum("plays")
        results.append([tuple(r) for r in counts.collect()])
    assert_same_rows(*results)


def test_a_refresh_reads_counts_only(spark):
    root = versions.folder_store(spark, data_dir("sf0.01"), "current_reports")
    current_reports.keep_reports_current_job(spark, data_dir("sf0.01"))
    files = versions.read_current(spark, root, "play_counts").inputFiles()
    assert files and all("/play_counts/" in f for f in files)
