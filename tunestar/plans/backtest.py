"""How well cancellations and upgrades can be foreseen, tried on a past date.

Accounts are described only by what they did before a cut-off: counts of actions over several
spans of days up to it, so that a change of habits shows. Models learn from earlier cut-offs, whose
outcomes were known by the cut-off under test. Nothing that happened later can reach a score.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.plans.activity import accounts_only
from tunestar.plans.models import _balanced, _classifier
from tunestar.sources.tables import read_table

CANCELLED = "Cancellation Confirmation"
CUTOFF = date(2026, 1, 5)
OUTCOME_DAYS = 14
SPANS = (3, 7, 14, 28)
LESSONS = 5  # earlier cut-offs to learn from, a week apart
DAY_MS = 86_400_000

PAGES = {"plays": "NextSong", "thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "adverts": "Roll Advert", "friends": "Add Friend",
         "playlists": "Add to Playlist", "help": "Help", "downgrades": "Downgrade", "upgrades": "Upgrade", "home": "Home",
         "settings": "Settings", "logouts": "Logout"}
MEASURES = [*PAGES, "actions", "errors", "sessions", "active"]


def account_activity(log: DataFrame) -> DataFrame:
    """One row per account and day since 1970: its actions by kind, its last state and what it decided."""
    state = F.max(F.struct("ts", "sessionId", "itemInSession", "level"))
    return accounts_only(log).groupBy("user_id", F.floor(F.col("ts") / DAY_MS).alias("day")).agg(
        *[F.count_if(F.col("page") == page).alias(name) for name, page in PAGES.items()],
        F.count("*").alias("actions"), F.count_if(F.col("status") >= 400).alias("errors"), F.count_distinct("sessionId").alias("sessions"),
        F.lit(1).cast("long").alias("active"), state.alias("state"), F.min("registration").alias("registration"),
        F.max(F.col("page") == CANCELLED).alias("cancelled"), F.max(F.coalesce(F.col("level") == "paid", F.lit(False))).alias("paid"))


def snapshots(activity: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Each account as it stood at the start of each day in ``cutoffs``, and what it did in the two weeks after.

    Accounts that had not acted yet or had cancelled are left out. The days of one account are
    added up per cut-off, so no task holds more than partial sums.
    """
    cutoff, day = F.col("cutoff"), F.col("day")
    before, ahead = day < cutoff, (day >= cutoff) & (day < cutoff + OUTCOME_DAYS)
    known = activity.withColumn("cutoff", F.explode(F.array(*[F.lit(c).cast("long") for c in cutoffs]))).where(before | ahead)
    recent = [F.sum(F.when(before & (day >= cutoff - span), F.col(m)).otherwise(0)).alias(f"{m}_{span}") for m in MEASURES for span in SPANS]
    found = known.groupBy("cutoff", "user_id").agg(
        *recent, *[F.sum(F.when(before, F.col(m)).otherwise(0)).alias(f"{m}_ever") for m in MEASURES],
        F.max(F.when(before, F.col("state")))["level"].alias("level"), F.max(F.when(before, day)).alias("last_day"), F.min(F.when(before, day)).alias("first_day"),
        F.min(F.when(before, F.col("registration"))).alias("registration"), F.max(before & F.col("cancelled")).alias("gone"),
        F.max(ahead & F.col("cancelled")).alias("cancel"), F.max(ahead & F.col("paid")).alias("upgrade"))
    return found.where("last_day is not null and not gone")


def described(accounts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numbers for the model: how active an account was, and how each span compares with its habits before."""
    seen = F.greatest(F.col("cutoff") - F.col("first_day"), F.lit(1))

    def rate(measure: str, span: int) -> Column:
        return F.log1p(F.col(f"{measure}_{span}") / F.least(seen, F.lit(span)))

    columns = {f"{m}_rate_{span}": rate(m, span) for m in MEASURES for span in SPANS}
    columns |= {f"{m}_change_{span}": rate(m, span) - F.log1p(F.col(f"{m}_ever") / seen) for m in MEASURES for span in SPANS[:3]}
    columns |= {f"{m}_share": F.col(f"{m}_14") / F.greatest(F.col("actions_14"), F.lit(1)) for m in [*PAGES, "errors"]}
    columns |= {"idle_days": F.log1p(F.col("cutoff") - F.col("last_day")), "seen_days": F.log1p(seen), "is_paid": (F.col("level") == "paid").cast("double"),
                "age_days": F.log1p(F.greatest(F.coalesce(F.col("cutoff") - F.col("registration") / DAY_MS, F.lit(0.0)), F.lit(0.0)))}
    return accounts.select("cutoff", "user_id", "level", "cancel", "upgrade", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in columns.items()]), list(columns)


def backtest(log: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """``outcome, user_id, score, happened`` for each account that could cancel, or upgrade, after ``cutoff``.

    Without earlier examples of both kinds there is nothing to learn, and every score is 0.5.
    """
    today = (cutoff - date(1970, 1, 1)).days
    lessons = [today - OUTCOME_DAYS - 7 * k for k in range(LESSONS)]
    accounts, features = described(snapshots(account_activity(log), [today, *lessons]))
    accounts = accounts.checkpoint(eager=True)
    scored = []
    for outcome, able in (("cancel", F.lit(True)), ("upgrade", F.col("level") == "free")):
        rows = accounts.where(able).withColumn("label", F.col(outcome).cast("double"))
        past, now = rows.where(F.col("cutoff") < today), rows.where(F.col("cutoff") == today)
        if past.select("label").distinct().count() == 2:
            now = _classifier(features).fit(_balanced(past)).transform(now.withColumn("weight", F.lit(1.0))).withColumn(
                "score", vector_to_array("probability")[1])
        else:
            now = now.withColumn("score", F.lit(0.5))
        scored.append(now.select(F.lit(outcome).alias("outcome"), F.col("user_id").cast("int").alias("user_id"), "score", (F.col("label") > 0).alias("happened")))
    return scored[0].unionByName(scored[1])


def ranking_quality(scores: DataFrame, outcome: str) -> float:
    """The share of pairs in which an account that ``outcome`` happened to outscores another; ties count half."""
    rows = scores.where(F.col("outcome") == outcome).select("score", F.col("happened").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", metricName="areaUnderROC", numBins=0).evaluate(rows)


def backtest_account_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(read_table(spark, data_dir, "pilot_log"))
