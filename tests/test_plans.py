"""Plan checks: no Python UDFs, no Cartesian products, no window without partitions."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from tunestar.plans import activity, catalog, charts, estimates, incremental, insights, reports, star
from tunestar.sources import log_lines
from tunestar.sources.tables import read_table



def staged_events(spark, folder):
    return log_lines.load_staging_events(read_table(spark, folder, "log_json"), read_table(spark, folder, "json_paths"))[0]


def new_plays(spark, folder):
    songs = star.stage_catalog(incremental.current_catalog(read_table(spark, folder, "song_catalog"),
                                                           read_table(spark, folder, "song_files")))
    return star.number_songplays(star.match_songplays(incremental.new_lines_of_folder(spark, folder)[0], songs))


JOBS = [
    star.songplays_job, star.users_job, star.time_job, star.artists_one_per_id_job,
    reports.top_users_job, reports.top_days_id_sum_job, reports.peak_hour_per_title_job,
    activity.sessionize_by_gap_job, activity.users_level_history_job, activity.weekly_retention_cohorts_job,
    activity.churned_users_job, catalog.fuzzy_song_match_job, catalog.check_foreign_keys_job,
    charts.song_transitions_job, charts.co_listened_artists_job, charts.top_songs_week_over_week_job,
    estimates.similar_listeners_job, estimates.approx_listeners_per_song_job,
    new_plays, insights.artist_weekly_retention_job,
    staged_events, log_lines.validate_log_lines_job,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_and_partitioned(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, node
    for spec in re.findall(r"windowspecdefinition\(([^,)]*)", plan):
        assert not re.search(r" (ASC|DESC)\b", spec) and not spec.startswith("specifiedwindowframe"), spec


def test_unpartitioned_windows_are_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    plan = _plan(spark.range(3).withColumn("r", F.row_number().over(Window.orderBy("id"))))
    specs = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    assert specs and re.search(r" (ASC|DESC)\b", specs[0])


def test_fact_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(star.songplay_matches_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(length), IsNotNull(artist), IsNotNull(song)]" in plan
    assert "ReadSchema: struct<artist:string,length:double,level:string,location:string,sessionId:bigint," in plan
    assert "BroadcastHashJoin" in plan
