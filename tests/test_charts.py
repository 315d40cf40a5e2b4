"""Charts, transitions and co-listening against reference SQL."""

from __future__ import annotations

import contextlib
import io
import itertools
import random
from collections import Counter

import pytest

from tests.conftest import assert_matches_sql, data_dir
from tunestar.plans import charts as c

CASES = [
    (c.top_songs_per_day_job, c.TOP_SONGS_PER_DAY_SQL),
    (c.artist_daily_plays_rolling_job, c.ARTIST_DAILY_PLAYS_ROLLING_SQL),
    (c.top_songs_week_over_week_job, c.TOP_SONGS_WEEK_OVER_WEEK_SQL),
    (c.song_transitions_job, c.SONG_TRANSITIONS_SQL),
    (c.co_listened_artists_job, c.CO_LISTENED_ARTISTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_co_listening_counts_heavy_accounts(spark):
    # Six made-up accounts: two heavy ones listen to everything, so pairs reach
    # five shared listeners only with their masks added.
    rows = [(u, a) for u in (1, 2) for a in ("A", "B", "C", "D")]
    rows += [(u, a) for u in (3, 4, 5) for a in ("A", "B")] + [(6, "C")]
    fact = spark.createDataFrame(rows, "sp_user_id int, sp_artist_id string")
    got = {(r.artist_a, r.artist_b): r.shared_listeners for r in c.co_listened_artists(fact).collect()}
    assert got == {("A", "B"): 5}


def test_co_listening_shuffles_no_pairs(spark):
    # Made-up accounts with random artists, some of them far more popular than others.
    dice = random.Random(5)
    heard = {u: {f"A{int(dice.random() ** 2 * 40):02d}" for _ in range(dice.randrange(1, 30))} for u in range(60)}
    fact = spark.createDataFrame([(u, a) for u, artists in heard.items() for a in artists], "sp_user_id int, sp_artist_id string")
    pairs = Counter(p for artists in heard.values() for p in itertools.combinations(sorted(artists), 2))
    found = c.co_listened_artists(fact)
    assert {(r.artist_a, r.artist_b): r.shared_listeners for r in found.collect()} == {p: n for p, n in pairs.items() if n >= 5}
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain()
    assert "hashpartitioning(artist_a" not in plan.getvalue() and "REPARTITION_BY_NUM" in plan.getvalue()
