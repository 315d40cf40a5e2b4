"""Models checked by held-out accuracy on small made-up logs with a planted signal."""

from __future__ import annotations

import random
from types import SimpleNamespace

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tunestar.plans import models
from tunestar.sources.tables import read_table

LOG_SCHEMA = ("userId string, page string, sessionId bigint, itemInSession int, ts bigint, length double, "
              "status int, level string, registration double")
DAY = 86_400_000
START = 1_762_000_000_000


def _churn_log(spark):
    # Made-up accounts for the test: churners give many thumbs down and see
    # many adverts before they cancel; the others mostly listen.
    rnd = random.Random(5)
    rows = []
    for u in range(300):
        churner = u % 5 == 0
        for i in range(60):
            if churner:
                page = rnd.choice(["NextSong", "Thumbs Down", "Roll Advert", "Thumbs Down"])
            else:
                page = rnd.choice(["NextSong"] * 6 + ["Thumbs Up", "Home"])
            rows.append((str(u), page, u * 10 + i // 20, i, START + i * 3_600_000, 200.0, 200, "free", float(START - DAY)))
        if churner:
            rows.append((str(u), "Cancellation Confirmation", u * 10 + 3, 99, START + 61 * 3_600_000, None, 200,
                         "free", float(START - DAY)))
    rows.append(("", "Home", 1, 0, START, None, 200, "free", None))  # a visitor, ignored
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_churn_model_separates_held_out_accounts(spark):
    log = _churn_log(spark)
    result = models.train_and_score(models.churn_features(log), models.CHURN_FEATURES)
    assert result.test_auc is not None and result.test_auc > 0.9
    scores = models.churn_prediction(log)
    assert scores.count() == 300
    assert scores.where(F.col("churn_probability").isNull()).count() == 0


def _upgrade_log(spark):
    # Made-up accounts for the test: free accounts that open the upgrade page
    # often move to paid three days later; the others stay free.
    rows = []
    for u in range(200):
        eager = u % 4 == 0
        for day in range(40):
            ts = START + day * DAY
            level = "paid" if eager and day % 10 >= 3 and day % 10 < 6 else "free"
            for i in range(5):
                page = "Upgrade" if eager and day % 10 < 3 and i < 3 else "NextSong"
                rows.append((str(u), page, u * 100 + day, i, ts + i * 60_000, 180.0, 200, level, float(START)))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_upgrade_model_ranks_held_out_weeks(spark):
    snaps = models.upgrade_snapshots(_upgrade_log(spark))
    labeled = snaps.where(F.col("label").isNotNull())
    result = models.train_and_score(labeled, models.UPGRADE_FEATURES)
    assert result.test_auc is not None and result.test_auc > 0.8
    scored = models.level_upgrade_propensity(_upgrade_log(spark))
    assert scored.where(F.col("upgrade_probability").between(0, 1)).count() == scored.count() > 0


def test_recommendations_come_from_the_listeners_cluster(spark):
    # Made-up plays for the test: two groups of accounts, each playing only
    # the songs of its own group; some plays are held out.
    rnd = random.Random(3)
    plays, held = [], []
    for u in range(40):
        group = u % 2
        songs = [f"S{group}{s:02d}" for s in range(20)]
        rnd.shuffle(songs)
        for s in songs[:14]:
            plays.extend([(u, s)] * rnd.randint(1, 5))
        held.extend((u, s) for s in songs[14:])
    fact = spark.createDataFrame(plays, "sp_user_id int, sp_song_id string")
    recs = models.song_recommendations(fact, k=5).collect()
    assert recs and all(r.song_id[1] == str(r.user_id % 2) for r in recs)
    heard = set(plays)
    assert not any((r.user_id, r.song_id) in heard for r in recs)
    hits = sum((r.user_id, r.song_id) in set(held) for r in recs)
    assert hits == len(recs)


def test_models_run_on_the_tables(spark):
    log = read_table(spark, data_dir("sf0.01"), "listen_log")
    assert models.churn_prediction(log).count() == log.where("userId <> ''").select("userId").distinct().count()


def test_every_account_gets_all_it_can(spark):
    """Made-up plays: one account has heard nearly everything."""
    plays = [(1, f"s{i}") for i in range(55)] + [(u, f"s{(7 * u + i) % 60}") for u in range(2, 30) for i in range(12)]
    fact = spark.createDataFrame(plays, "sp_user_id int, sp_song_id string")
    got = {r["user_id"]: r["count"] for r in models.song_recommendations(fact, 10).groupBy("user_id").count().collect()}
    assert got == {1: 5} | {u: 10 for u in range(2, 30)}


def test_songs_that_cannot_enter_the_list_are_not_scored(spark, monkeypatch):
    """Made-up factors: the first songs have long factors, except for one account that has heard them."""
    rnd = random.Random(8)
    factors = {i: [rnd.random() * (9 if i < 20 else 0.2) for _ in range(3)] for i in range(300)}
    accounts = {u: [rnd.random() + 0.1 for _ in range(3)] for u in range(12)}
    plays = {(u, i) for u in accounts for i in rnd.sample(range(20), 3)} | {(5, i) for i in range(24)}
    model = SimpleNamespace(itemFactors=spark.createDataFrame(list(factors.items()), "id int, features array<float>"),
                            userFactors=spark.createDataFrame(list(accounts.items()), "id int, features array<float>"))
    songs = spark.createDataFrame([(i, f"s{i:03d}") for i in factors], "item int, song_id string")
    counts = spark.createDataFrame([(u, f"s{i:03d}", 1.0) for u, i in plays], "user_id int, song_id string, plays float")

    asked = []
    score = models.best_in_blocks
    monkeypatch.setattr(models, "best_in_blocks", lambda left, *rest: asked.append(left.count()) or score(left, *rest))
    monkeypatch.setattr(models, "SONGS_AT_ONCE", 20)
    got = {(r.user_id, r.rank): r.song_id for r in models.recommend_unheard(model, songs, counts, 4).collect()}
    expected = {}
    for u, a in accounts.items():
        best = sorted((i for i in factors if (u, i) not in plays), key=lambda i: -sum(x * y for x, y in zip(a, factors[i])))
        expected |= {(u, rank): f"s{i:03d}" for rank, i in enumerate(best[:4], 1)}
    assert got == expected
    assert asked[0] == 12 and asked[1] < 12
