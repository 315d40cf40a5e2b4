"""Segments of listeners: planted groups are found again, and described by what was planted."""

from __future__ import annotations

import random

from tests.conftest import data_dir
from tunestar.plans import segments
from tunestar.sources.tables import read_table

NIGHT, DAY_MS, HOUR_MS = 2, 86_400_000, 3_600_000


def planted_log(spark):
    """Made-up plays of three kinds of accounts: night owls, paying evening listeners and morning listeners, each with own artists."""
    rng, rows = random.Random(2), []
    kinds = [(2, "free", "Owl"), (20, "paid", "Evening"), (8, "free", "Morning")]
    for user in range(1, 91):
        hour, level, artist = kinds[user % 3]
        for day in range(10):
            for _ in range(6 if user % 3 else 3):
                ts = 1_765_000_000_000 // DAY_MS * DAY_MS + day * DAY_MS + hour * HOUR_MS + rng.randrange(HOUR_MS)
                rows.append((str(user), ts, "NextSong", f"{artist} {rng.randrange(8)}", level))
    rows += [("", rows[0][1], "NextSong", "Owl 1", "free"), ("99", rows[0][1], "Home", None, "free")]
    return spark.createDataFrame(rows, "userId string, ts long, page string, artist string, level string")


def test_planted_groups_are_found_and_described(spark):
    log = planted_log(spark)
    found = segments.segment_listeners(log).checkpoint()
    rows = found.collect()
    assert len(rows) == 90
    groups = {k: {r.segment for r in rows if r.user_id % 3 == k} for k in range(3)}
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == 3
    told = {r.segment: r for r in segments.describe_segments(log, found).collect()}
    for kind, trait, artist in ((0, "high night_share", "Owl"), (1, "high evening_share", "Evening"), (2, "high morning_share", "Morning")):
        row = told[min(groups[kind])]
        assert row.accounts == 30 and trait in row.traits and all(a.startswith(artist) for a in row.artists)


def test_few_accounts_and_the_whole_log(spark):
    log = planted_log(spark)
    assert segments.segment_listeners(log.limit(0)).count() == 0
    assert [r.segment for r in segments.segment_listeners(log.where("userId in ('1', '2')")).collect()] == [1, 1]
    whole = read_table(spark, data_dir("sf0.001"), "listen_log")
    result = segments.listener_segments_job(spark, data_dir("sf0.001"))
    assert result.count() == whole.where("userId <> '' and page = 'NextSong'").select("userId").distinct().count()
