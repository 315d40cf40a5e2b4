"""Models over listening behaviour: recommendations, churn and upgrade propensity.

Features are per-account (or per account-day) aggregates computed with one
hash aggregate each; training and scoring use Spark ML, so both run
distributed. Train/test splits are deterministic: by a hash of the account
for churn, by time for upgrades, by a hash of the (account, song) pair for
recommendations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.timefn import utc_date
from tunestar.operators.keys import with_dense_id
from tunestar.plans import star
from tunestar.plans.activity import accounts_only
from tunestar.session import checkpoint_dir
from tunestar.sources.tables import LOG_TABLE, read_table

CHURN_PAGES = ["Cancel", "Cancellation Confirmation"]
TEST_SHARE_BUCKETS = 5  # one bucket of five is held out
RECOMMENDATIONS = 10
SONGS_AT_ONCE = 4096
ACCOUNTS_AT_ONCE = 5000


def _page(name: str) -> F.Column:
    return F.count_if(F.col("page") == F.lit(name)).cast("double")


# Song recommendations ------------------------------------------------------------------


def play_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.col("sp_user_id").alias("user_id"), F.col("sp_song_id").alias("song_id")).agg(
        F.count(F.lit(1)).cast("float").alias("plays")
    )


def fit_recommender(counts: DataFrame, rank: int = 16, max_iter: int = 10, seed: int = 11):
    """Implicit-feedback ALS on play counts; songs get dense integer ids."""
    checkpoint_dir(counts.sparkSession)
    songs = with_dense_id(counts.select("song_id").distinct(), "item", ["song_id"])
    songs = songs.withColumn("item", F.col("item").cast("int"))
    data = counts.join(songs, "song_id")
    als = ALS(rank=rank, maxIter=max_iter, regParam=0.3, alpha=20.0, implicitPrefs=True, nonnegative=True,
              userCol="user_id", itemCol="item", ratingCol="plays", coldStartStrategy="drop", seed=seed,
              checkpointInterval=5)
    return als.fit(data), songs


def _length(factors: str) -> F.Column:
    return F.sqrt(F.aggregate(factors, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _best_of(scores: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("song_id").asc())
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def best_in_blocks(accounts: DataFrame, songs: DataFrame, heard: DataFrame, blocks: range, k: int) -> DataFrame:
    """The ``k`` best unheard songs of each account in each block of songs.

    ``accounts(user_id, features)``, ``songs(place, song_id, features)`` and ``heard(user_id, place)``;
    a block holds ``SONGS_AT_ONCE`` places. One task scores a block for about ``ACCOUNTS_AT_ONCE`` accounts.
    """
    size, parts = SONGS_AT_ONCE, accounts.count() // ACCOUNTS_AT_ONCE + 1
    block = F.floor(F.col("place") / size).cast("int")
    offset = (F.col("place") % size).cast("int").alias("offset")
    within = block.between(blocks.start, blocks.stop - 1)
    known = heard.where(within).groupBy("user_id", block.alias("block")).agg(F.collect_list(offset).alias("heard"))
    asked = accounts.select("user_id", "features", F.explode(F.sequence(F.lit(blocks.start), F.lit(blocks.stop - 1))).alias("block"))
    asked = asked.join(known, ["user_id", "block"], "left").withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int"))
    offered = songs.where(within).select("song_id", "features", offset, block.alias("block"),
                                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def best(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(offered):
            offered = offered.sort_values("song_id")
            ids, vectors = offered["song_id"].to_numpy(), np.stack(offered["features"]).astype("float64").T
            column = np.zeros(size, "int64")
            column[offered["offset"]] = np.arange(len(ids))
            for first in range(0, len(asked), 256):
                some = asked.iloc[first:first + 256]
                scores = (np.stack(some["features"]).astype("float64") @ vectors).astype("float32")
                for user, known, row in zip(some["user_id"], some["heard"], scores):
                    if known is not None:
                        row[column[known]] = -np.inf
                    least = np.partition(row, -k)[-k] if k < len(row) else -np.inf
                    top = np.flatnonzero((row >= least) & (row > -np.inf))
                    top = top[np.argsort(-row[top], kind="stable")][:k]
                    found.append(pd.DataFrame({"user_id": user, "song_id": ids[top], "score": row[top].astype("float64")}))
        return pd.concat(found) if found else pd.DataFrame({"user_id": [], "song_id": [], "score": []})

    types = f"user_id {accounts.schema['user_id'].dataType.simpleString()}, song_id string, score double"
    return asked.groupBy("block", "part").cogroup(offered.groupBy("block", "part")).applyInPandas(best, types)


def recommend_unheard(model, songs: DataFrame, counts: DataFrame, k: int = RECOMMENDATIONS) -> DataFrame:
    """Top ``k`` songs per account that it has not played yet, or all of them if there are fewer.

    A score is at most the product of the lengths of both factors. Songs are therefore scored from the
    longest factors down, in growing steps, and an account leaves when none of the remaining songs
    can score above its ``k``-th best. The result is that of scoring every song for every account.
    """
    factors = model.itemFactors.select(F.col("id").alias("item"), "features", (-_length("features")).alias("_neg"))
    ranked = with_dense_id(factors.join(songs, "item"), "place", ["_neg", "song_id"])
    heard = counts.join(ranked.select("song_id", "place"), "song_id").select("user_id", "place").checkpoint(eager=True)
    accounts = model.userFactors.select(F.col("id").alias("user_id"), "features", _length("features").alias("length"))
    n_blocks = -(-ranked.count() // SONGS_AT_ONCE)
    done, best = [], None
    blocks = range(0, 1)
    while blocks.start < n_blocks:
        scores = best_in_blocks(accounts, ranked, heard, blocks, k)
        best = _best_of(scores if best is None else scores.unionByName(best.drop("rank")), k).checkpoint(eager=True)
        if blocks.stop >= n_blocks:
            done.append(best)
            break
        longest = -ranked.where(F.col("place") == blocks.stop * SONGS_AT_ONCE).first()["_neg"]
        full = best.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
        # Scores are rounded to single precision, so the bound gets a little room.
        settled = full.join(accounts, "user_id").where(F.col("least") >= F.col("length") * F.lit(longest * (1 + 1e-6))).select(
            "user_id").checkpoint(eager=True)
        done.append(best.join(settled, "user_id", "left_semi"))
        best = best.join(settled, "user_id", "left_anti")
        accounts = accounts.join(settled, "user_id", "left_anti").checkpoint(eager=True)
        if accounts.isEmpty():
            break
        blocks = range(blocks.stop, min(n_blocks, 4 * blocks.stop))
    if not done:
        return counts.select("user_id", F.lit(0).alias("rank"), "song_id", F.lit(0.0).alias("score")).limit(0)
    return reduce(DataFrame.unionByName, done).select("user_id", "rank", "song_id", "score")


def song_recommendations(fact: DataFrame, k: int = RECOMMENDATIONS) -> DataFrame:
    checkpoint_dir(fact.sparkSession)
    counts = play_counts(fact).checkpoint(eager=True)
    model, songs = fit_recommender(counts)
    return recommend_unheard(model, songs, counts, k)


def song_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_recommendations(star.songplay_matches_job(spark, data_dir))


# Churn ------------------------------------------------------------------------------------

CHURN_FEATURES = [
    "actions", "plays", "sessions", "active_days", "listen_hours", "thumbs_up", "thumbs_down",
    "playlist_adds", "friends_added", "adverts", "errors", "downgrade_views", "help_views",
    "paid_share", "days_registered", "plays_per_session",
]


def churn_features(log: DataFrame) -> DataFrame:
    """Per-account activity features and the churn label (a cancellation)."""
    acc = accounts_only(log)
    label = acc.groupBy("user_id").agg(
        F.max((F.col("page") == "Cancellation Confirmation").cast("int")).cast("double").alias("label")
    )
    activity = acc.where(~F.col("page").isin(CHURN_PAGES)).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("actions"),
        _page("NextSong").alias("plays"),
        F.count_distinct("sessionId").cast("double").alias("sessions"),
        F.count_distinct(utc_date("ts")).cast("double").alias("active_days"),
        (F.coalesce(F.sum("length"), F.lit(0.0)) / 3600.0).alias("listen_hours"),
        _page("Thumbs Up").alias("thumbs_up"),
        _page("Thumbs Down").alias("thumbs_down"),
        _page("Add to Playlist").alias("playlist_adds"),
        _page("Add Friend").alias("friends_added"),
        _page("Roll Advert").alias("adverts"),
        F.count_if(F.col("status") >= 400).cast("double").alias("errors"),
        _page("Downgrade").alias("downgrade_views"),
        _page("Help").alias("help_views"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        ((F.max("ts") - F.min("registration")) / 86_400_000.0).alias("days_registered"),
    ).withColumn("plays_per_session", F.col("plays") / F.greatest(F.col("sessions"), F.lit(1.0)))
    feats = label.join(activity, "user_id", "left").na.fill(0.0, CHURN_FEATURES)
    return feats.withColumn("is_test", F.pmod(F.xxhash64("user_id"), F.lit(TEST_SHARE_BUCKETS)) == 0)


def _classifier(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.3,
                           elasticNetParam=0.0, maxIter=100),
    ])


def _balanced(train: DataFrame) -> DataFrame:
    """Weight the classes equally; the class shares are two numbers read once."""
    share = train.agg(F.avg("label")).first()[0] or 0.0
    pos = 0.5 / share if share > 0 else 1.0
    neg = 0.5 / (1.0 - share) if share < 1 else 1.0
    return train.withColumn("weight", F.when(F.col("label") > 0, F.lit(pos)).otherwise(F.lit(neg)))


@dataclass
class ScoredModel:
    model: PipelineModel
    scores: DataFrame
    test_auc: float | None


def _auc(scored: DataFrame) -> float | None:
    counts = scored.agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).first()
    if not counts["p"] or counts["p"] == counts["n"]:
        return None
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return ev.evaluate(scored)


def train_and_score(feats: DataFrame, features: list[str], split: str = "is_test") -> ScoredModel:
    train = _balanced(feats.where(~F.col(split)))
    model = _classifier(features).fit(train)
    scored = model.transform(feats.withColumn("weight", F.lit(1.0)))
    auc = _auc(scored.where(F.col(split)))
    return ScoredModel(model, scored, auc)


def churn_prediction(log: DataFrame) -> DataFrame:
    result = train_and_score(churn_features(log), CHURN_FEATURES)
    return result.scores.select(
        F.col("user_id").cast("int").alias("user_id"),
        (F.col("label") > 0).alias("churned"),
        vector_to_array("probability")[1].alias("churn_probability"),
        "is_test",
    )


def churn_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_prediction(read_table(spark, data_dir, LOG_TABLE))


# Upgrade propensity -----------------------------------------------------------------------

UPGRADE_FEATURES = ["plays_7d", "thumbs_up_7d", "adverts_7d", "upgrade_views_7d", "actions_7d", "listen_hours_7d",
                    "friends_7d", "active_days_7d", "errors_7d"]
HORIZON_DAYS = 7


def account_days(log: DataFrame) -> DataFrame:
    """One row per account and UTC day with that day's activity and closing level."""
    acc = accounts_only(log)
    return acc.groupBy("user_id", utc_date("ts").alias("day")).agg(
        _page("NextSong").alias("plays"),
        _page("Thumbs Up").alias("thumbs_up"),
        _page("Roll Advert").alias("adverts"),
        _page("Upgrade").alias("upgrade_views"),
        F.count(F.lit(1)).cast("double").alias("actions"),
        (F.coalesce(F.sum("length"), F.lit(0.0)) / 3600.0).alias("listen_hours"),
        _page("Add Friend").alias("friends"),
        F.count_if(F.col("status") >= 400).cast("double").alias("errors"),
        F.max(F.struct("ts", "sessionId", "itemInSession", "level"))["level"].alias("closing_level"),
        F.max((F.col("level") == "paid").cast("int")).alias("any_paid"),
    )


def upgrade_snapshots(log: DataFrame) -> DataFrame:
    """Free account-days with 7-day features and, where the week after is
    observed, whether the account was on the paid level within it."""
    days = account_days(log).withColumn("_d", F.datediff("day", F.lit("1970-01-01").cast("date")))
    back = Window.partitionBy("user_id").orderBy("_d").rangeBetween(-(HORIZON_DAYS - 1), 0)
    ahead = Window.partitionBy("user_id").orderBy("_d").rangeBetween(1, HORIZON_DAYS)
    feats = days.select(
        "user_id", "day", "_d", "closing_level",
        *[F.sum(c).over(back).alias(f"{c}_7d") for c in
          ["plays", "thumbs_up", "adverts", "upgrade_views", "actions", "listen_hours", "friends", "errors"]],
        F.count(F.lit(1)).over(back).cast("double").alias("active_days_7d"),
        F.max("any_paid").over(ahead).alias("_paid_ahead"),
    )
    last_day = days.agg(F.max("_d")).first()[0] or 0
    snaps = feats.where(F.col("closing_level") == "free")
    observed = F.col("_d") <= F.lit(last_day - HORIZON_DAYS)
    return snaps.withColumn(
        "label", F.when(observed, F.coalesce(F.col("_paid_ahead"), F.lit(0)).cast("double"))
    ).withColumn("is_test", F.col("_d") > F.lit(last_day - 2 * HORIZON_DAYS)).withColumn(
        "is_latest", F.col("_d") == F.max("_d").over(Window.partitionBy("user_id"))
    )


def level_upgrade_propensity(log: DataFrame) -> DataFrame:
    """Probability that a free account moves to paid within a week of its
    latest free day, from a model trained on earlier weeks."""
    snaps = upgrade_snapshots(log).checkpoint(eager=True)
    labeled = snaps.where(F.col("label").isNotNull())
    train = _balanced(labeled.where(~F.col("is_test")))
    model = _classifier(UPGRADE_FEATURES).fit(train)
    latest = snaps.where(F.col("is_latest")).withColumn("weight", F.lit(1.0))
    scored = model.transform(latest)
    return scored.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("day").alias("snapshot_date"),
        vector_to_array("probability")[1].alias("upgrade_probability"),
        (F.col("label") > 0).alias("upgraded"),
    )


def level_upgrade_propensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_upgrade_propensity(read_table(spark, data_dir, LOG_TABLE))
