"""Erasure of accounts that cancelled from the stored tables that name accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.joins import join_checked
from tunestar.plans import star
from tunestar.plans.warehouse import count_rows
from tunestar.session import checkpoint_dir
from tunestar.sources import versions

ACCOUNT_COLUMN = {"staging_events": "user_id", "songplays": "sp_user_id", "users": "u_id"}


def erase_cancelled_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Remove all rows of accounts that cancelled from the tables of ``root``; returns the rows before and deleted.

    The three tables change in one commit, and all other rows stay as they are. Running it again deletes nothing.
    Older versions still hold the accounts, since no job here deletes files of earlier runs: to complete the
    erasure, the owner of the store deletes the folders that ``sources.versions.outdated_folders`` lists.
    """
    checkpoint_dir(spark)
    old = {name: versions.read_current(spark, root, name) for name in ACCOUNT_COLUMN}
    gone = old["staging_events"].where("page = 'Cancellation Confirmation' and user_id is not null").select(
        "user_id").distinct().checkpoint(eager=True)
    new = old
    if not gone.isEmpty():
        kept = {name: join_checked(table, gone.select(F.col("user_id").cast(table.schema[ACCOUNT_COLUMN[name]].dataType).alias(ACCOUNT_COLUMN[name])),
                                   ACCOUNT_COLUMN[name], "left_anti").select(*table.columns) for name, table in old.items()}
        new = versions.replace_tables(spark, root, kept)
    counts = count_rows(old).withColumnRenamed("row_count", "rows_before").join(count_rows(new), "table_name")
    report = counts.select("table_name", "rows_before", (F.col("rows_before") - F.col("row_count")).alias("rows_deleted"))
    return versions.replace_tables(spark, root, {"erasure_report": report})["erasure_report"]


def erase_cancelled_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the cancelled accounts of a data folder; a rerun returns the stored report."""
    root = versions.folder_store(spark, data_dir, "erased")
    try:
        return versions.read_current(spark, root, "erasure_report")
    except versions.NoCommittedVersion:
        events, songs = star.load_star_inputs(spark, data_dir)
        versions.replace_tables(spark, root, {
            "staging_events": events, "songplays": star.build_songplays(events, songs, check=False),
            "users": star.build_users(events, check=False)})
        return erase_cancelled_accounts(spark, root)


# Reference SQL (DuckDB) ------------------------------------------------------------

ERASE_CANCELLED_ACCOUNTS_SQL = f"""
WITH gone AS (SELECT DISTINCT CAST(userId AS INTEGER) AS id FROM listen_log WHERE page = 'Cancellation Confirmation' AND userId <> ''),
held AS (SELECT 'staging_events' AS table_name, CAST(NULLIF(userId, '') AS INTEGER) AS id FROM listen_log
         UNION ALL SELECT 'songplays', sp_user_id FROM ({star.SONGPLAYS_SQL})
         UNION ALL SELECT 'users', u_id FROM ({star.USERS_SQL}))
SELECT table_name, count(*) AS rows_before, count(*) FILTER (id IN (SELECT id FROM gone)) AS rows_deleted FROM held GROUP BY table_name
"""
