"""Table lifecycle in the Spark catalog: create, drop, insert and scan.

The table specifications drive the DDL, so the stored column types and
order always match what the builders produce. Tables are Parquet data
source tables under the session's warehouse folder. ``insert_select``
conforms a DataFrame to the target's columns and types before appending.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.schemas import ANALYTICAL, STAGING_EVENTS, STAGING_SONGS, TableSpec
from tunestar.session import default_warehouse

LAYERS = {
    "staging": (STAGING_EVENTS, STAGING_SONGS),
    "analytical": ANALYTICAL,
    "all": (STAGING_EVENTS, STAGING_SONGS) + ANALYTICAL,
}


def _name(db: str, spec: TableSpec) -> str:
    return f"`{db}`.`{spec.name}`"


def create_tables(spark: SparkSession, db: str, layer: str = "all", root: str | None = None) -> list[str]:
    """Create the empty tables of a layer; fails if one already exists.

    Each table is an external Parquet table in a fresh folder under ``root``
    (the session's warehouse folder by default), so dropping a table later
    removes it from the catalog without deleting any stored data.
    """
    base = (root or default_warehouse(spark)).rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    made = []
    for spec in LAYERS[layer]:
        cols = ", ".join(f"`{c.name}` {c.dtype}" for c in spec.columns)
        location = f"{base}/{db}/{spec.name}-{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {_name(db, spec)} ({cols}) USING parquet LOCATION '{location}'")
        made.append(spec.name)
    return made


def drop_tables(spark: SparkSession, db: str, layer: str = "all") -> list[str]:
    """Drop the tables of a layer from the catalog, ignoring missing ones."""
    for spec in LAYERS[layer]:
        spark.sql(f"DROP TABLE IF EXISTS {_name(db, spec)}")
    return [s.name for s in LAYERS[layer]]


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The columns of ``spec`` in table order, cast to the declared types."""
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def insert_select(df: DataFrame, db: str, spec: TableSpec) -> None:
    """Append the rows of ``df`` to the table of ``spec``.

    Inserts only ever append; replacing a whole table set is done by
    ``plans.warehouse`` through a new committed version instead.
    """
    conform(df, spec).write.insertInto(f"{db}.{spec.name}", overwrite=False)


def scan_table(spark: SparkSession, db: str, name: str) -> DataFrame:
    return spark.table(f"`{db}`.`{name}`")
