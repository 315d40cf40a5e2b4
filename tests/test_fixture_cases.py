"""Hand-written edge cases for the star and the reports.

The rows are made up for the test: one artist with two tuples, a duplicated
catalogue key, a non-ASCII name, namesakes in the same second, a length that
matches only when truncated, an upgrade, the last millisecond of a year, a
case difference that must not match, and an anonymous action.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tunestar.operators.quality import ConstraintViolation
from tunestar.plans import reports, star
from tunestar.plans.catalog import check_songs_primary_key

LOG_COLUMNS = ("artist string, auth string, firstName string, gender string, itemInSession int, lastName string, "
               "length double, level string, location string, method string, page string, registration double, "
               "sessionId bigint, song string, status int, ts bigint, userAgent string, userId string, "
               "src_file string")
CATALOG_COLUMNS = ("song_id string, num_songs bigint, artist_id string, artist_latitude double, "
                   "artist_longitude double, artist_location string, artist_name string, title string, "
                   "duration double, year bigint")


def _event(ts, user, first, last, level, artist, song, length, gender="F", item=0):
    return (artist, "Logged In" if user else "Guest", first, gender if user else None, item, last, length, level,
            "Oslo, NO" if user else None, "PUT", "NextSong" if artist else "Home", 1.5e12 if user else None,
            7, song, 200, ts, "agent", user, "log_data/2018/12/2018-12-30-events.json")


@pytest.fixture()
def inputs(spark):
    catalog = spark.createDataFrame([
        ("SO1", 1, "AR1", 59.91, 10.75, "Oslo", "Ann Band", "Alpha", 200.40, 2001),
        ("SO2", 1, "AR1", None, None, None, "Ann Band", "Beta", 150.00, 0),
        ("SO3", 1, "AR2", -12.05, -77.5, "Lima", "Zoë Duo", "Gamma", 99.50, 1999),
        ("SO3", 1, "AR2", -12.05, -77.5, "Lima", "Zoë Duo", "Gamma", 99.50, 1999),
    ], CATALOG_COLUMNS)
    log = spark.createDataFrame([
        _event(1546164000100, "1", "Sam", "Lee", "free", "Ann Band", "Alpha", 200.40),
        _event(1546164000900, "2", "Sam", "Lee", "paid", "Ann Band", "Alpha", 200.10),
        _event(1546167600000, "1", "Sam", "Lee", "free", "Ann Band", "Alpha", 200.90),
        _event(1546300799999, "1", "Sam", "Lee", "paid", "Zoë Duo", "Gamma", 99.50),
        _event(1546300800000, "3", "Kim", "Roe", "free", "ann band", "Beta", 150.00),
        _event(1546300801000, "", None, None, "free", None, None, None),
    ], LOG_COLUMNS)
    return star.coerce_log(log), star.stage_catalog(catalog), catalog


def test_star_tables(inputs):
    events, songs, catalog = inputs
    fact = star.build_songplays(events, songs).orderBy("sp_id").collect()
    assert [r.sp_id for r in fact] == [0, 1, 2, 3, 4]
    assert [r.sp_user_id for r in fact] == [1, 2, 1, 1, 1]
    assert [r.sp_song_id for r in fact] == ["SO1", "SO1", "SO1", "SO3", "SO3"]
    users = {r.u_id: r for r in star.build_users(events).collect()}
    assert set(users) == {1, 2, 3} and users[1].u_level == "paid"
    dims = star.build_songs(songs)
    assert dims.count() == 4
    assert [(r.s_id, r.rows) for r in check_songs_primary_key(dims).collect()] == [("SO3", 2)]
    artists = star.build_artists(catalog).collect()
    assert len(artists) == 3
    coords = {r.a_location: (r.a_latitude, r.a_longitude) for r in artists if r.a_location}
    assert coords == {"Oslo": (Decimal(60), Decimal(11)), "Lima": (Decimal(-12), Decimal(-78))}
    assert star.build_artists_one_per_id(catalog).count() == 2
    time = {r.t_start_time: r for r in star.build_time(events).collect()}
    assert len(time) == 5
    first = time[dt.datetime(2018, 12, 30, 10, 0, 0)]
    assert (first.t_weekday, first.t_week) == (0, 52)
    last = time[dt.datetime(2018, 12, 31, 23, 59, 59)]
    assert (last.t_week, last.t_year) == (1, 2018)


def test_reports(inputs):
    events, songs, _ = inputs
    fact = star.build_songplays(events, songs)
    users, time = star.build_users(events), star.build_time(events)
    assert reports.count_total_plays(fact).first().plays == 5
    assert reports.sum_fact_ids(fact).first().id_sum == 10
    assert {r.sp_level: r.plays for r in reports.count_plays_by_level(fact).collect()} == {"free": 2, "paid": 3}
    assert {r.sp_level: r.id_sum for r in reports.sum_ids_by_level(fact).collect()} == {"free": 2, "paid": 8}
    assert [tuple(r) for r in reports.top_full_names(fact, users).collect()] == [("Sam Lee", 5)]
    assert [tuple(r) for r in reports.top_full_names(fact, users, measure="id_sum").collect()] == [("Sam Lee", 6)]
    assert [tuple(r) for r in reports.top_days_of_month(fact, time).collect()] == [(30, 3), (31, 2)]
    assert [tuple(r) for r in reports.top_days_of_month(fact, time, measure="id_sum").collect()] == [(31, 7), (30, 3)]


def test_empty_inputs_give_empty_tables(inputs):
    events, songs, _ = inputs
    fact = star.build_songplays(events.limit(0), songs)
    assert fact.count() == 0
    assert reports.count_total_plays(fact).first().plays == 0
    assert reports.sum_fact_ids(fact).first().id_sum is None


def test_violations_fail_before_writing(spark, inputs):
    events, songs, _ = inputs
    no_user = events.withColumn("user_id", F.lit(None).cast("bigint"))
    with pytest.raises(ConstraintViolation, match="sp_user_id"):
        star.build_songplays(no_user, songs)
    with pytest.raises(ConstraintViolation, match="t_start_time"):
        star.build_time(events.withColumn("ts", F.lit(None).cast("bigint")))
    with pytest.raises(ConstraintViolation, match="u_gender"):
        star.build_users(events.withColumn("gender", F.lit("unknown")))


def test_results_do_not_depend_on_the_session_zone(spark, inputs):
    events, songs, _ = inputs
    before = sorted(tuple(r) for r in star.build_time(events).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(tuple(r) for r in star.build_time(events).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
