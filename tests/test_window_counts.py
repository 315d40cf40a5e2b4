"""Distinct counts from stored bitmaps."""

from __future__ import annotations

from tests.conftest import assert_matches_sql, data_dir
from tunestar.plans import window_counts

PLAYS = "sp_start_time timestamp_ntz, sp_song_id string, sp_artist_id string, sp_user_id int"


def test_day_windows_match_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_matches_sql(window_counts.distinct_counts_over_windows_job(spark, folder), window_counts.DISTINCT_COUNTS_OVER_WINDOWS_SQL, folder)


def test_any_span_of_hours(spark):
    rows = [("2026-01-01 00:59:59", "S1", "A", 1), ("2026-01-01 01:00:00", "S2", "A", -5), ("2026-01-01 01:30:00", "S1", None, 1),
            ("2026-01-01 01:30:00", "S1", None, 1), ("2026-01-04 23:00:00", None, "B", None)]
    plays = spark.createDataFrame(rows, "t string, sp_song_id string, sp_artist_id string, sp_user_id int").selectExpr(
        "cast(t as timestamp_ntz) sp_start_time", "sp_song_id", "sp_artist_id", "sp_user_id")
    bitmaps = window_counts.hour_bitmaps(plays).checkpoint()
    count = lambda a, b: tuple(window_counts.counts_between(bitmaps, a, b).first())
    assert count("2026-01-01 00:00:00", "2026-01-01 01:00:00") == (1, 1, 1)
    assert count("2026-01-01 01:00:00", "2026-01-01 02:00:00") == (2, 1, 2)
    assert count("2026-01-01 00:00:00", "2026-02-01 00:00:00") == (2, 2, 2)
    assert count("2025-01-01 00:00:00", "2025-02-01 00:00:00") == (0, 0, 0)
    windows = {(str(r.end_date), r.days): tuple(r)[2:] for r in window_counts.counts_by_day_windows(bitmaps).collect()}
    assert len(windows) == 12 and windows["2026-01-03", 1] == (0, 0, 0) and windows["2026-01-04", 7] == (2, 2, 2)


def test_no_plays(spark):
    bitmaps = window_counts.hour_bitmaps(spark.createDataFrame([], PLAYS))
    assert window_counts.counts_by_day_windows(bitmaps).count() == 0
