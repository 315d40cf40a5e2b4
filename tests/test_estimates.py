"""Estimates checked against exact answers computed by brute force."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from tunestar.plans import activity, estimates, star
from tunestar.sources.tables import read_table


@pytest.fixture(scope="module")
def fact_rows(spark):
    return [tuple(r) for r in star.songplay_matches_job(spark, data_dir("sf0.01"))
            .select("sp_song_id", "sp_user_id", "sp_artist_id").collect()]


def test_listener_estimates_within_stated_error(spark, fact_rows):
    exact = defaultdict(set)
    for song, user, _ in fact_rows:
        exact[song].add(user)
    got = {r.song_id: r.listeners for r in estimates.approx_listeners_per_song_job(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    for song, users in exact.items():
        n = len(users)
        if n <= 100:
            assert got[song] == n
        else:
            assert abs(got[song] - n) <= 0.1 * n


def test_session_quantiles_within_rank_error(spark):
    log = read_table(spark, data_dir("sf0.01"), "listen_log")
    sessions = defaultdict(list)
    for r in activity.session_summary(log).select("first_level", "actions").collect():
        sessions[r.first_level].append(r.actions)
    got = estimates.approx_session_length_quantiles(log).collect()
    assert {r.first_level for r in got} == set(sessions)
    for r in got:
        values = sorted(sessions[r.first_level])
        n = len(values)
        assert r.sessions == n
        for q, v in zip(estimates.QUANTILES, (r.p50, r.p90, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_meet_bounds(spark, fact_rows):
    counts = Counter(song for song, _, _ in fact_rows)
    n = len(fact_rows)
    got = {r.song_id: r.plays for r in estimates.heavy_hitter_songs_job(spark, data_dir("sf0.01")).collect()}
    for song, c in counts.items():
        if c >= 0.001 * n:
            assert song in got
        if c < 0.0009 * n:
            assert song not in got
    for song, est in got.items():
        assert counts[song] - 0.0001 * n <= est <= counts[song] + 0.0001 * n


def test_similar_listeners_recall_and_precision(spark, fact_rows):
    sets = defaultdict(set)
    for _, user, artist in fact_rows:
        sets[user].add(artist)
    users = sorted(u for u, s in sets.items() if len(s) >= estimates.MIN_ARTISTS)
    truth = {}
    for a, b in itertools.combinations(users, 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        truth[(a, b)] = j
    got = {(r.user_a, r.user_b): r.jaccard for r in estimates.similar_listeners_job(spark, data_dir("sf0.01")).collect()}
    for pair, j in got.items():
        assert truth[pair] >= 0.5 and math.isclose(j, truth[pair])
    high = [p for p, j in truth.items() if j >= 0.7]
    assert sum(p in got for p in high) >= 0.9 * len(high)


def test_sample_is_reproducible_and_sized(spark):
    log = read_table(spark, data_dir("sf0.1"), "listen_log")
    one = estimates.stratified_play_sample(log)
    two = estimates.stratified_play_sample(log)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))
    population = Counter(r.level for r in log.where("page = 'NextSong'").select("level").collect())
    kept = Counter(r.level for r in one.select("level").collect())
    assert one.columns == log.columns
    for level, n in population.items():
        assert abs(kept[level] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def test_large_buckets_keep_similar_pairs(spark):
    # Made-up listens for the test: all accounts share five popular artists,
    # and pairs of accounts also share a private tail of eight artists.
    import random
    rnd = random.Random(1)
    rows, sets = [], {}
    for u in range(60):
        s = {f"P{i}" for i in range(5)} | {f"T{u // 2}_{j}" for j in range(8)}
        s |= {f"X{u}_{j}" for j in range(rnd.randint(0, 2))}
        sets[u] = s
        rows += [(u, a) for a in s]
    fact = spark.createDataFrame(rows, "sp_user_id int, sp_artist_id string")
    got = {(r.user_a, r.user_b) for r in estimates.similar_listeners(fact).collect()}
    truth = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(range(60), 2)}
    high = {p for p, j in truth.items() if j >= 0.7}
    assert high and len(high & got) >= 0.9 * len(high)
    assert all(truth[p] >= 0.5 for p in got)


def test_stored_sketches_merge_to_the_whole(spark):
    fact = star.songplay_matches_job(spark, data_dir("sf0.01"))
    first, second = fact.where("sp_user_id % 2 = 0"), fact.where("sp_user_id % 2 = 1")
    merged = {r.song_id: r.listeners for r in estimates.merge_listener_sketches(
        estimates.listener_sketches(first), estimates.listener_sketches(second)).collect()}
    whole = {r.song_id: r.listeners for r in estimates.approx_listeners_per_song(fact).collect()}
    assert merged == whole


def test_sample_does_not_depend_on_file_splits(spark):
    log = spark.createDataFrame([("NextSong", "free" if i % 3 else "paid", i // 2) for i in range(4000)], "page string, level string, ts long")
    one, many = (sorted(map(tuple, estimates.stratified_play_sample(log.repartition(n)).collect())) for n in (1, 13))
    assert one == many and one
