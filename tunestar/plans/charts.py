"""Charts and co-listening: daily and weekly tops, rolling plays, transitions, artist pairs.

Rankings run over pre-aggregated (period, song) counts, so each ranking
window holds one row per song of a period, not one per play; Spark's
``WindowGroupLimit`` keeps only the top rows per period before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.timefn import week_monday
from tunestar.operators.joins import DEFAULT_BROADCAST_ROWS
from tunestar.operators.keys import with_dense_id
from tunestar.operators.ordered import ordered_runs
from tunestar.operators.repeats import distinct_rows
from tunestar.plans import star
from tunestar.session import checkpoint_dir
from tunestar.sources.tables import LOG_TABLE, read_table

PLAY_PAGE = "NextSong"
MIN_SHARED_LISTENERS = 5
PAIRS_PER_TASK = 4_000_000


def top_songs_per_day(fact: DataFrame, k: int = 10) -> DataFrame:
    counts = fact.groupBy(F.to_date("sp_start_time").alias("play_date"), F.col("sp_song_id").alias("song_id")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    w = Window.partitionBy("play_date").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("play_date", "rank", "song_id", "plays")


def artist_daily_plays_rolling(fact: DataFrame, days: int = 7) -> DataFrame:
    daily = fact.groupBy(F.col("sp_artist_id").alias("artist_id"), F.to_date("sp_start_time").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    day_no = F.datediff("play_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("artist_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn("plays_7d", F.sum("plays").over(w).cast("bigint"))


def top_songs_week_over_week(fact: DataFrame, k: int = 10) -> DataFrame:
    weekly = fact.groupBy(
        week_monday(F.to_date("sp_start_time")).alias("week_start"), F.col("sp_song_id").alias("song_id")
    ).agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("week_start").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    ranked = weekly.withColumn("rank", F.row_number().over(w))
    top = ranked.where(F.col("rank") <= k)
    previous = ranked.select(
        F.date_add("week_start", 7).alias("week_start"), "song_id", F.col("rank").alias("prev_rank")
    )
    out = top.join(previous, ["week_start", "song_id"], "left")
    return out.select(
        "week_start", "rank", "song_id", "plays", "prev_rank",
        (F.col("prev_rank").isNotNull() & (F.col("prev_rank") <= k)).alias("in_top_before"),
    )


def song_sequence(log: DataFrame) -> DataFrame:
    """Distinct NextSong rows with the previous song of the same session (``prev``)."""
    plays = distinct_rows(log.where(F.col("page") == PLAY_PAGE))
    return ordered_runs(
        plays.select("sessionId", "ts", "itemInSession", "artist", "song"),
        group=["sessionId"],
        order=["ts", "itemInSession", "artist", "song"],
        chunk=None,
    )


def song_transitions(log: DataFrame) -> DataFrame:
    seq = song_sequence(log).where(F.col("prev").isNotNull())
    return seq.groupBy(
        F.col("prev.artist").alias("from_artist"), F.col("prev.song").alias("from_song"),
        F.col("artist").alias("to_artist"), F.col("song").alias("to_song"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def co_listened_artists(fact: DataFrame, min_shared: int = MIN_SHARED_LISTENERS) -> DataFrame:
    """Artist pairs with at least ``min_shared`` common listeners, exactly.

    Emitting every artist pair of every account is quadratic in the artists
    of the busiest account. Instead the ``min_shared - 1`` accounts with the
    most artists are set aside as "heavy": their listening is encoded as a
    bit mask per artist. Pairs are counted only over the other accounts,
    whose artist counts are at most the fifth largest, and the heavy
    accounts' share of each pair is added from the masks. A pair that no
    light account shares has at most ``min_shared - 1`` listeners, so no
    qualifying pair is missed.

    Pairs are not shuffled. The task that counts an artist's pairs gets, per listener, one list of
    the artists heard by more accounts than this one, so the lists of popular artists are short.
    """
    checkpoint_dir(fact.sparkSession)
    heavy_n = min_shared - 1
    listens = fact.select(F.col("sp_user_id").alias("user_id"), F.col("sp_artist_id").alias("artist")).where(
        F.col("artist").isNotNull()).distinct().checkpoint(eager=True)
    degree = listens.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_deg"))
    heavy = [r["user_id"] for r in degree.orderBy(F.col("_deg").desc(), F.col("user_id").asc()).limit(heavy_n).collect()]
    mask = sum((F.when(F.col("user_id") == u, 1 << i).otherwise(0) for i, u in enumerate(heavy)), F.lit(0).cast("bigint"))
    heard = listens.groupBy("artist").agg(F.count(F.lit(1)).alias("n"), F.sum(mask).alias("_mask")).where(F.col("n") >= min_shared)
    # Numbers ascend with the number of listeners; the lowest bits hold the mask.
    artists = with_dense_id(heard, "_no", ["n", "artist"]).select(
        (F.shiftleft("_no", heavy_n) + F.col("_mask")).alias("code"), "artist", "n")
    n_artists = artists.count()
    artists = F.broadcast(artists) if n_artists <= DEFAULT_BROADCAST_ROWS else artists
    code = F.col("code").cast("int" if n_artists << heavy_n < 1 << 31 else "bigint")

    light = listens.where(F.col("user_id").isNotNull() & ~F.col("user_id").isin(heavy)).join(artists, "artist")
    lists = light.groupBy("user_id").agg(F.sort_array(F.collect_list(code)).alias("codes")).checkpoint(eager=True)
    n_pairs = lists.agg(F.sum(F.size("codes").cast("double") * (F.size("codes") - 1) / 2)).first()[0] or 0
    tasks = max(int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(n_pairs / PAIRS_PER_TASK) + 1)
    above = lists.select("codes", F.posexplode("codes").alias("_at", "a")).select(
        "a", F.slice("codes", F.col("_at") + 2, F.size("codes")).alias("_above")).where(F.size("_above") > 0)
    counts = above.repartition(tasks, "a").select("a", F.explode("_above").alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("_light"))
    both_heavy = F.bit_count(F.col("a").bitwiseAND(F.col("b")).bitwiseAND((1 << heavy_n) - 1))
    shared = counts.select("a", "b", (F.col("_light") + both_heavy).cast("bigint").alias("shared_listeners")).where(
        F.col("shared_listeners") >= min_shared)

    one, other = (artists.select(F.col("code").alias(c), F.struct("artist", "n").alias(f"_{c}")) for c in "ab")
    first, second = F.least("_a", "_b"), F.greatest("_a", "_b")
    return shared.join(one, "a").join(other, "b").select(
        first["artist"].alias("artist_a"), second["artist"].alias("artist_b"), "shared_listeners",
        first["n"].alias("listeners_a"), second["n"].alias("listeners_b"),
        (F.col("shared_listeners") / (first["n"] + second["n"] - F.col("shared_listeners"))).alias("jaccard"),
    )


# Jobs over a data folder -------------------------------------------------------------


def top_songs_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_songs_per_day(star.songplay_matches_job(spark, data_dir))


def artist_daily_plays_rolling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_daily_plays_rolling(star.songplay_matches_job(spark, data_dir))


def top_songs_week_over_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_songs_week_over_week(star.songplay_matches_job(spark, data_dir))


def song_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_transitions(read_table(spark, data_dir, LOG_TABLE))


def co_listened_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_listened_artists(star.songplay_matches_job(spark, data_dir))


# Reference SQL (DuckDB) ------------------------------------------------------------

TOP_SONGS_PER_DAY_SQL = f"""
SELECT play_date, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
  SELECT play_date, song_id, plays, row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, song_id) AS rank
  FROM (SELECT CAST(sp_start_time AS DATE) AS play_date, sp_song_id AS song_id, count(*) AS plays
        FROM ({star.SONGPLAY_MATCHES_SQL}) GROUP BY 1, 2)
) WHERE rank <= 10
"""

ARTIST_DAILY_PLAYS_ROLLING_SQL = f"""
WITH d AS (SELECT sp_artist_id AS artist_id, CAST(sp_start_time AS DATE) AS play_date, count(*) AS plays
           FROM ({star.SONGPLAY_MATCHES_SQL}) GROUP BY 1, 2)
SELECT a.artist_id, a.play_date, a.plays, CAST(sum(b.plays) AS BIGINT) AS plays_7d
FROM d a JOIN d b ON a.artist_id = b.artist_id AND b.play_date BETWEEN a.play_date - 6 AND a.play_date
GROUP BY a.artist_id, a.play_date, a.plays
"""

TOP_SONGS_WEEK_OVER_WEEK_SQL = f"""
WITH w AS (SELECT CAST(date_trunc('week', CAST(sp_start_time AS DATE)) AS DATE) AS week_start,
                  sp_song_id AS song_id, count(*) AS plays
           FROM ({star.SONGPLAY_MATCHES_SQL}) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS INTEGER) AS rank FROM w)
SELECT t.week_start, t.rank, t.song_id, t.plays, p.rank AS prev_rank,
       coalesce(p.rank <= 10, false) AS in_top_before
FROM r t LEFT JOIN r p ON p.song_id = t.song_id AND p.week_start = t.week_start - 7
WHERE t.rank <= 10
"""

SONG_TRANSITIONS_SQL = """
SELECT from_artist, from_song, to_artist, to_song, count(*) AS transitions FROM (
  SELECT lag(artist) OVER w AS from_artist, lag(song) OVER w AS from_song, artist AS to_artist, song AS to_song,
         row_number() OVER w AS rn
  FROM (SELECT DISTINCT * FROM listen_log) WHERE page = 'NextSong'
  WINDOW w AS (PARTITION BY sessionId ORDER BY ts NULLS FIRST, itemInSession NULLS FIRST,
                                   artist NULLS FIRST, song NULLS FIRST)
) WHERE rn > 1
GROUP BY ALL
"""

CO_LISTENED_ARTISTS_SQL = f"""
WITH ua AS (SELECT DISTINCT sp_user_id AS u, sp_artist_id AS a FROM ({star.SONGPLAY_MATCHES_SQL})),
n AS (SELECT a, count(*) AS n FROM ua GROUP BY a),
p AS (SELECT x.a AS artist_a, y.a AS artist_b, count(*) AS shared_listeners
      FROM ua x JOIN ua y ON x.u = y.u AND x.a < y.a GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.artist_a, p.artist_b, p.shared_listeners, na.n AS listeners_a, nb.n AS listeners_b,
       p.shared_listeners / (na.n + nb.n - p.shared_listeners) AS jaccard
FROM p JOIN n na ON na.a = p.artist_a JOIN n nb ON nb.a = p.artist_b
"""
