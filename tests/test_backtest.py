"""The backtest: who is scored, what happened to them, how well they are ranked, and that the future stays out."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck_rows
from tunestar.plans.backtest import backtest, ranking_quality
from tunestar.sources.tables import read_table

CUTOFF_MS = 1_767_571_200_000  # 2026-01-05 00:00:00 UTC

SCORED_SQL = f"""
WITH log AS (SELECT *, ts < {CUTOFF_MS} AS past, ts >= {CUTOFF_MS} AND ts < {CUTOFF_MS} + 14 * 86400000 AS ahead FROM PILOT WHERE userId <> ''),
a AS (SELECT CAST(userId AS INT) AS user_id, arg_max(level, (ts, sessionId, itemInSession, level)) FILTER (past) AS level,
             coalesce(bool_or(page = 'Cancellation Confirmation') FILTER (ahead), false) AS cancel, coalesce(bool_or(level = 'paid') FILTER (ahead), false) AS upgrade
      FROM log GROUP BY 1 HAVING bool_or(past) AND NOT bool_or(past AND page = 'Cancellation Confirmation'))
SELECT 'cancel', user_id, cancel FROM a UNION ALL SELECT 'upgrade', user_id, upgrade FROM a WHERE level = 'free'
"""


def test_accounts_outcomes_and_ranking(spark):
    folder = data_dir("sf0.1")
    scores = backtest(read_table(spark, folder, "pilot_log")).checkpoint()
    want = duck_rows(SCORED_SQL.replace("PILOT", f"read_parquet('{folder}/pilot_log.parquet')"), folder)[1]
    assert_same_rows([(r.outcome, r.user_id, r.happened) for r in scores.collect()], want)
    assert scores.where("score between 0 and 1").count() == len(want)
    assert ranking_quality(scores, "cancel") > 0.65 and ranking_quality(scores, "upgrade") > 0.65


def test_later_rows_change_no_score(spark):
    log = read_table(spark, data_dir("sf0.01"), "pilot_log")
    whole = {(r.outcome, r.user_id): r.score for r in backtest(log).collect()}
    other = log.where(F.col("ts") < CUTOFF_MS).unionByName(log.where((F.col("ts") >= CUTOFF_MS) & (F.col("ts") % 3 == 0)).withColumn("page", F.lit("Help")))
    for r in backtest(other).collect():
        assert abs(whole[r.outcome, r.user_id] - r.score) < 1e-6


def test_nothing_to_learn_from(spark):
    log = read_table(spark, data_dir("sf0.001"), "pilot_log")
    assert backtest(log.limit(0)).count() == 0
    assert {r.score for r in backtest(log.where("page = 'Home'").withColumn("level", F.lit("free"))).collect()} == {0.5}
