"""A few segments of accounts that listen alike, each described in the terms of its habits and artists.

An account is a point whose coordinates are its habits (how much, when and how varied it listens) and its
taste (the main directions in which the artists played differ between accounts). Both blocks weigh the same.
The number of segments is the one whose segments are most clearly apart.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, ElementwiseProduct, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.timefn import epoch_ms_to_ntz
from tunestar.plans.activity import accounts_only
from tunestar.session import checkpoint_dir
from tunestar.sources.tables import LOG_TABLE, read_table

HABITS = ["plays_per_day", "active_days", "plays_per_artist", "night_share", "morning_share", "evening_share", "weekend_share",
          "paid_share", "thumbs_per_play", "adverts_per_play", "playlists_per_play"]
ARTIST_BUCKETS = 64
TASTES = 6
MOST_SEGMENTS = 7
TOP_ARTISTS = 3


def listener_profiles(log: DataFrame) -> DataFrame:
    """Habits and the spread of plays over artists, per account with at least one play."""
    at, play = epoch_ms_to_ntz("ts"), F.col("page") == "NextSong"
    share = lambda condition: F.count_if(play & condition) / F.count_if(play)
    per_play = lambda *pages: F.count_if(F.col("page").isin(*pages)) / F.count_if(play)
    bucket = F.pmod(F.xxhash64("artist"), F.lit(ARTIST_BUCKETS))
    days = F.count_distinct(F.to_date(at))
    found = accounts_only(log).groupBy("user_id").agg(
        F.count_if(play).alias("plays"), F.log1p(F.count_if(play) / days).alias("plays_per_day"), F.log1p(days).alias("active_days"),
        F.log1p(F.count_if(play) / F.approx_count_distinct("artist")).alias("plays_per_artist"),
        share(F.hour(at) < 6).alias("night_share"), share((F.hour(at) >= 6) & (F.hour(at) < 12)).alias("morning_share"),
        share(F.hour(at) >= 18).alias("evening_share"), share(F.weekday(at) >= 5).alias("weekend_share"), share(F.col("level") == "paid").alias("paid_share"),
        per_play("Thumbs Up", "Thumbs Down").alias("thumbs_per_play"), per_play("Roll Advert").alias("adverts_per_play"),
        per_play("Add to Playlist").alias("playlists_per_play"),
        *[F.sqrt(share(bucket == b)).alias(f"artists_{b}") for b in range(ARTIST_BUCKETS)])
    return found.where("plays > 0").na.fill(0.0)


def _points(profiles: DataFrame) -> DataFrame:
    """``features`` of each account: habits and tastes, each block with a total variance of one."""
    habits = Pipeline(stages=[
        VectorAssembler(inputCols=HABITS, outputCol="raw_habits"),
        StandardScaler(inputCol="raw_habits", outputCol="habits", withMean=True, withStd=True),
        VectorAssembler(inputCols=[f"artists_{b}" for b in range(ARTIST_BUCKETS)], outputCol="artists"),
        PCA(k=TASTES, inputCol="artists", outputCol="tastes"),
    ]).fit(profiles).transform(profiles)
    spread = habits.select(F.posexplode(vector_to_array("tastes"))).groupBy("pos").agg(F.var_pop("col").alias("v")).agg(F.sum("v")).first()[0] or 1.0
    weights = [len(HABITS) ** -0.5] * len(HABITS) + [spread ** -0.5] * TASTES
    joined = VectorAssembler(inputCols=["habits", "tastes"], outputCol="both").transform(habits)
    return ElementwiseProduct(scalingVec=weights, inputCol="both", outputCol="features").transform(joined).select("user_id", "plays", "habits", "features")


def segment_listeners(log: DataFrame, most: int = MOST_SEGMENTS) -> DataFrame:
    """``user_id, segment, habits`` with segments numbered from 1, the largest first.

    Between two and ``most`` segments are tried. With fewer than three accounts all are one segment.
    """
    checkpoint_dir(log.sparkSession)
    profiles = listener_profiles(log).checkpoint(eager=True)
    accounts = profiles.count()
    if accounts < 3:
        return profiles.select("user_id", F.lit(1).alias("segment"), F.array(*[F.lit(0.0)] * len(HABITS)).alias("habits"))
    points = _points(profiles).checkpoint(eager=True)
    tried = []
    for k in range(2, min(most, accounts - 1) + 1):
        grouped = KMeans(k=k, seed=5, maxIter=30).fit(points).transform(points)
        apart = ClusteringEvaluator().evaluate(grouped) if grouped.select("prediction").distinct().count() > 1 else -1.0
        tried.append((apart, -k, grouped))
    best = max(tried, key=lambda t: t[:2])[2]
    sizes = best.groupBy("prediction").count()  # one row per segment
    numbered = sizes.select("prediction", F.row_number().over(Window.orderBy(F.desc("count"), "prediction")).alias("segment"))
    return best.join(F.broadcast(numbered), "prediction").select("user_id", "segment", vector_to_array("habits").alias("habits"))


def describe_segments(log: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per segment: its size, what sets its habits apart, and the artists it plays more than others do."""
    means = [F.avg(F.get("habits", F.lit(i))) for i in range(len(HABITS))]
    marks = F.array(*[F.struct(F.abs(m).alias("by"), F.concat(F.when(m > 0, "high ").otherwise("low "), F.lit(name)).alias("text"))
                      for m, name in zip(means, HABITS)])
    traits = segments.groupBy("segment").agg(F.count("*").alias("accounts"), marks.alias("marks")).select(
        "segment", "accounts", F.transform(F.slice(F.reverse(F.array_sort("marks")), 1, 3), lambda m: m["text"]).alias("traits"))
    # Listeners, not plays, are counted, so that one busy account does not speak for its segment.
    fans = accounts_only(log).where("page = 'NextSong' and artist is not null").select("user_id", "artist").distinct().join(
        segments.select("user_id", "segment"), "user_id").groupBy("segment", "artist").agg(F.count("*").alias("fans"))
    overall = fans.groupBy("artist").agg(F.sum("fans").alias("all_fans"))
    extra = F.col("fans") - F.col("all_fans") * F.col("accounts") / F.lit(max(segments.count(), 1))
    ranked = fans.join(overall, "artist").join(F.broadcast(traits.select("segment", "accounts")), "segment").withColumn(
        "place", F.row_number().over(Window.partitionBy("segment").orderBy(extra.desc(), "artist"))).where(F.col("place") <= TOP_ARTISTS)
    favourites = ranked.groupBy("segment").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "artist"))), lambda a: a["artist"]).alias("artists"))
    return traits.join(favourites, "segment", "left")


def listener_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account with its segment and that segment's description."""
    log = read_table(spark, data_dir, LOG_TABLE)
    segments = segment_listeners(log).checkpoint(eager=True)
    return segments.drop("habits").join(F.broadcast(describe_segments(log, segments)), "segment").select("user_id", "segment", "accounts", "traits", "artists")
