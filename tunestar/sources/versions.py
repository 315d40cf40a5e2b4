"""A store of tables in which several tables change at once.

Each run writes its rows into a fresh folder ``<root>/versions/<id>/``.
Only after everything is written does the run add a one-row commit record
under ``<root>/commits/``; Spark's job commit makes that record appear
whole or not at all. A commit names the tables it replaces and the tables
it appends to. A table is the newest version that replaced it plus all later
appends, so jobs that touch different tables share one store. A run that
fails part-way leaves the tables as they were, and nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.session import default_warehouse
from tunestar.sources.tables import CATALOG_TABLE, LOG_TABLE, table_path

COMMIT_SCHEMA = "version string, tables string, appended string"


class NoCommittedVersion(LookupError):
    """The store holds no committed version of the table yet."""


def folder_store(spark: SparkSession, data_dir: str, purpose: str = "star",
                 inputs: Iterable[str] = (LOG_TABLE, CATALOG_TABLE)) -> str:
    """The store, below the session's warehouse folder, that belongs to the present ``inputs`` of a data folder.

    Inputs whose files changed in name, length or time get a store of their own, so stored
    tables never outlive the data behind them.
    """
    paths = [table_path(data_dir, name) for name in inputs]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = files.agg(F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()[0] or 0
    return f"{default_warehouse(spark)}/tunestar_{purpose}/{mark & (1 << 64) - 1:016x}"


def new_version_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def version_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}/{table}"


def write_tables(root: str, version: str, tables: dict[str, DataFrame],
                 partition_by: dict[str, list[str]] | None = None) -> None:
    """Write each table of one version; ``errorifexists`` guards the fresh folder."""
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(version_path(root, version, name))


def commit(spark: SparkSession, root: str, version: str, tables: Iterable[str], appended: Iterable[str] = ()) -> None:
    record = spark.createDataFrame([(version, ",".join(tables), ",".join(appended))], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/commits/{version}")


def replace_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   appended: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Replace ``tables`` and extend those in ``appended`` in one commit; returns the rows written, read back."""
    version = new_version_id()
    written = tables | (appended or {})
    write_tables(root, version, written)
    commit(spark, root, version, tables, appended or ())
    return {name: spark.read.parquet(version_path(root, version, name)) for name in written}


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit records of the store, one row each."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root.rstrip('/')}/commits")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise NoCommittedVersion(root) from exc
        raise


def current_version(spark: SparkSession, root: str, table: str | None = None) -> str:
    """The newest version that replaced ``table``, or any table if none is named."""
    found = commits(spark, root)
    if table is not None:
        found = found.where(F.array_contains(F.split("tables", ","), table))
    newest = found.agg(F.max("version")).first()[0]
    if newest is None:
        raise NoCommittedVersion(f"{root}: {table}")
    return newest


def appended_versions(spark: SparkSession, root: str, table: str) -> list[str]:
    """Versions appended to ``table`` since it was last replaced: one short id per load."""
    since = current_version(spark, root, table)
    later = commits(spark, root).where((F.col("version") > since) & F.array_contains(F.split("appended", ","), table))
    return sorted(r["version"] for r in later.select("version").collect())


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    versions = [current_version(spark, root, table), *appended_versions(spark, root, table)]
    return spark.read.parquet(*[version_path(root, v, table) for v in versions])


def read_appended(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows appended to ``table`` since it was last replaced."""
    versions = appended_versions(spark, root, table)
    if not versions:
        return read_current(spark, root, table).limit(0)
    return spark.read.parquet(*[version_path(root, v, table) for v in versions])


def outdated_folders(spark: SparkSession, root: str) -> DataFrame:
    """``(table, path)`` of stored rows that no current table reads, for the owner of the store to delete.

    The store itself never deletes files, so rows that were removed from a table stay in these folders.
    """
    named = commits(spark, root)
    replaced = named.select("version", F.explode(F.split("tables", ",")).alias("table"))
    appended = named.where("appended <> ''").select("version", F.explode(F.split("appended", ",")).alias("table"))
    newest = replaced.groupBy("table").agg(F.max("version").alias("since"))
    return replaced.unionByName(appended).join(newest, "table").where("version < since").select(
        "table", F.concat(F.lit(f"{root.rstrip('/')}/versions/"), "version", F.lit("/"), "table").alias("path"))
