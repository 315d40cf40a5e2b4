"""Constraint checks as single-pass aggregations.

Each check is one aggregate (partial aggregation on every executor, a tiny
final result), so checking a table costs one scan of it. ``enforce`` turns a
non-zero count into an error before anything is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.schemas import TableSpec


class ConstraintViolation(ValueError):
    """A table broke a declared constraint; the message names column and count."""


def _unpivot_counts(df: DataFrame, table_name: str, counts: dict[str, F.Column], value_name: str) -> DataFrame:
    agg = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts.values())])
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(counts))
    return agg.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(counts)}, {pairs}) AS (column_name, {value_name})",
    ).select("table_name", "column_name", F.col(value_name).cast("bigint").alias(value_name))


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Rows per column where it is null: (table_name, column_name, null_rows)."""
    counts = {c: F.count_if(F.col(c).isNull()) for c in columns}
    return _unpivot_counts(df, table_name, counts, "null_rows")


def over_length_counts(df: DataFrame, table_name: str, limits: list[tuple[str, int]]) -> DataFrame:
    """Non-null values longer than their limit in characters:
    (table_name, column_name, max_length, over_rows)."""
    counts = {c: F.count_if(F.char_length(F.col(c)) > F.lit(n)) for c, n in limits}
    lengths = F.create_map(*[x for c, n in limits for x in (F.lit(c), F.lit(n))])
    out = _unpivot_counts(df, table_name, counts, "over_rows")
    return out.select(
        "table_name", "column_name", lengths[F.col("column_name")].cast("int").alias("max_length"), "over_rows"
    )


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "rows") -> DataFrame:
    """Key values held by more than one row, with their number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def orphan_counts(fact: DataFrame, links: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose key has no equal value in a dimension, a null key included: (link, orphan_rows).

    ``links`` maps each link to its fact column, dimension and dimension column. The fact is read once and
    counted per link and key before the join, so a key with very many rows is one row there.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(link).alias("link"), F.col(column).cast("string").alias("key")) for link, (column, _, _) in links.items()]))
    none = fact.sparkSession.createDataFrame([(link, None, 0) for link in links], "link string, key string, n bigint")
    counts = fact.select(keys.alias("k")).select("k.*").groupBy("link", "key").agg(F.count("*").alias("n")).unionByName(none)
    known = union_all([dim.select(F.lit(link).alias("link"), F.col(column).cast("string").alias("key")).distinct() for link, (_, dim, column) in links.items()])
    found = counts.join(known.withColumn("found", F.lit(True)), ["link", "key"], "left")
    return found.groupBy("link").agg(F.sum(F.when(F.col("found"), 0).otherwise(F.col("n"))).cast("bigint").alias("orphan_rows"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_violations(df: DataFrame, spec: TableSpec, check_limits: bool = True) -> DataFrame:
    """Null and length breaches of a table as (table_name, column_name, rule, rows)."""
    counts: dict[str, F.Column] = {}
    for c in spec.required:
        counts[f"{c}|not_null"] = F.count_if(F.col(c).isNull())
    if check_limits:
        for c, n in spec.limited:
            counts[f"{c}|max_length_{n}"] = F.count_if(F.char_length(F.col(c)) > F.lit(n))
    if not counts:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, rule string, rows bigint")
    out = _unpivot_counts(df, spec.name, counts, "rows")
    parts = F.split(F.col("column_name"), r"\|")
    return out.select("table_name", parts[0].alias("column_name"), parts[1].alias("rule"), "rows")


def enforce(violations: DataFrame) -> None:
    """Raise ``ConstraintViolation`` when any counted breach is non-zero.

    The input is a small aggregate (one row per checked column), so pulling it
    to the driver is bounded by the number of columns, not by the data.
    """
    bad = [r for r in violations.collect() if r["rows"]]
    if bad:
        detail = "; ".join(f"{r['table_name']}.{r['column_name']} {r['rule']}: {r['rows']} rows" for r in bad)
        raise ConstraintViolation(detail)
