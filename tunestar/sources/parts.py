"""Stored tables in parts, such as one per month, of which a change writes only those it touches.

Parts live in the store of ``sources.versions``, where a commit names each part that it replaces as
``<table>/part=<name>``. Parts and other tables of one commit appear together. There should be few parts,
as their names are listed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.sources import versions


def month_of(time: str) -> Column:
    """The month of a timestamp column as the name of a part; ``none`` for null."""
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none"))


def write_parts(root: str, version: str, table: str, rows: DataFrame, part: Column, replaced: Iterable[str] | None = None) -> list[str]:
    """Write ``rows`` by ``part`` for a coming commit; returns the names that the commit has to list.

    With ``replaced``, only these parts change, and one without rows becomes empty. Without it, the whole
    table is replaced. Rows should be ordered or grouped by part beforehand, or each task writes a file per part.
    """
    path = versions.version_path(root, version, table)
    rows.withColumn("part", part).write.partitionBy("part").mode("errorifexists").parquet(path)
    spark = rows.sparkSession
    written = {r["part"] for r in spark.read.schema("part string").parquet(path).distinct().collect()}
    empty = sorted(set(replaced or ([] if written else ["none"])) - written)
    for name in empty:
        spark.createDataFrame([], rows.schema).write.parquet(f"{path}/part={name}")
    names = [f"{table}/part={name}" for name in sorted(written) + empty]
    return names if replaced is not None else [f"{table}/*", *names]


def part_paths(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """The folder of each current part."""
    named = versions.commits(spark, root).select("version", F.explode(F.split("tables", ",")).alias("name"))
    since = named.where(F.col("name") == f"{table}/*").agg(F.max("version")).first()[0]
    newest = {r["name"]: r["version"] for r in named.where(F.col("name").startswith(f"{table}/part=") & (F.col("version") >= since)).groupBy(
        "name").agg(F.max("version").alias("version")).collect()} if since else {}
    if not newest:
        raise versions.NoCommittedVersion(f"{root}: {table}")
    return {name.split("part=")[1]: versions.version_path(root, version, name) for name, version in sorted(newest.items())}


def read_parts(spark: SparkSession, root: str, table: str, only: Iterable[str] | None = None) -> DataFrame:
    """The current rows of all parts, or of those in ``only`` that exist."""
    paths = part_paths(spark, root, table)
    wanted = [path for name, path in paths.items() if only is None or name in set(only)]
    return spark.read.parquet(*wanted) if wanted else spark.read.parquet(next(iter(paths.values()))).limit(0)
