"""The star schema and the four reports against their reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, data_dir
from tunestar.operators.quality import ConstraintViolation
from tunestar.plans import reports, star
from tunestar.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]
NEEDS_CLEAN_USERS = {star.users_job, reports.top_users_job, reports.top_users_id_sum_job}

CASES = [
    (star.coerce_staging_events_job, star.STAGING_EVENTS_SQL),
    (star.songplays_job, star.SONGPLAYS_SQL),
    (star.users_job, star.USERS_SQL),
    (star.songs_job, star.SONGS_SQL),
    (star.artists_job, star.ARTISTS_SQL),
    (star.artists_one_per_id_job, star.ARTISTS_ONE_PER_ID_SQL),
    (star.time_job, star.TIME_SQL),
    (reports.total_plays_job, reports.TOTAL_PLAYS_SQL),
    (reports.total_plays_id_sum_job, reports.TOTAL_PLAYS_ID_SUM_SQL),
    (reports.plays_by_level_job, reports.PLAYS_BY_LEVEL_SQL),
    (reports.plays_by_level_id_sum_job, reports.PLAYS_BY_LEVEL_ID_SUM_SQL),
    (reports.top_users_job, reports.TOP_USERS_SQL),
    (reports.top_users_id_sum_job, reports.TOP_USERS_ID_SUM_SQL),
    (reports.top_days_job, reports.TOP_DAYS_SQL),
    (reports.top_days_id_sum_job, reports.TOP_DAYS_ID_SUM_SQL),
    (reports.unique_songs_per_hour_job, reports.UNIQUE_SONGS_PER_HOUR_SQL),
    (reports.unique_artists_in_window_job, reports.UNIQUE_ARTISTS_IN_WINDOW_SQL),
    (reports.top_artist_in_window_job, reports.TOP_ARTIST_IN_WINDOW_SQL),
    (reports.peak_hour_per_title_job, reports.PEAK_HOUR_PER_TITLE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    if folder == "odd" and job in NEEDS_CLEAN_USERS:
        # Some accounts' latest actions lack names there, which the users table forbids.
        with pytest.raises(ConstraintViolation):
            job(spark, data_dir(folder))
        return
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_unchecked_users_match_sql_on_odd_rows(spark):
    events = star.coerce_log(read_table(spark, data_dir("odd"), "listen_log"))
    assert_matches_sql(star.build_users(events, check=False), star.USERS_SQL, data_dir("odd"))


def test_fact_ids_are_dense(spark):
    fact = star.songplays_job(spark, data_dir("sf0.01"))
    ids = sorted(r.sp_id for r in fact.select("sp_id").collect())
    assert ids == list(range(len(ids)))


def test_peak_time_for_one_title_agrees_with_all_titles(spark):
    folder = data_dir("sf0.01")
    events, songs = star.load_star_inputs(spark, folder)
    fact, time, dim = star.match_songplays(events, songs), star.build_time(events), star.build_songs(songs)
    best = reports.peak_hours(fact, time, dim).orderBy("plays", ascending=False).first()
    one = reports.peak_time_for_song(fact, time, dim, best.s_title).first()
    assert (one.t_hour, one.plays) == (best.peak_hour, best.plays)
    by_day = reports.peak_time_for_song(fact, time, dim, best.s_title, part="t_weekday", k=3).collect()
    assert 1 <= len(by_day) <= 3 and by_day[0].plays >= by_day[-1].plays


def test_fact_ids_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in star.songplays_job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
