"""Sums over every subtree of a forest, by parallel contraction.

Rounds alternate two steps. *Rake* removes all leaves and adds what they hold to their parents.
*Compress* removes nodes with a single child out of unary chains, chosen by coin so that no two of them touch;
the child is hung to the grandparent and remembers what lay between. Both shrink the tree by a share, so the
rounds grow with the logarithm of its size, however deep or wide it is. Afterwards the removed chain nodes are
put back in reverse order, each with its child's total plus what it held itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.steps import stored
from tunestar.session import scratch_path


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``nodes(node, parent, n_children, *values)`` -> ``(node, *values)`` summed over each node and all below it.

    ``parent`` is null for a root; ``n_children`` counts the rows that name the node as parent. Values are longs.
    """
    spark, folder = nodes.sparkSession, scratch_path(nodes.sparkSession, "totals")
    col = F.col
    none = F.lit(0).cast("long")
    above = [f"above_{v}" for v in values]  # what lay between the node and its present parent
    more = [f"more_{v}" for v in values]  # what ``middle``, a node taken out above this one, has on top of this one's total
    kind = nodes.schema["node"].dataType
    tree = nodes.select("node", "parent", col("n_children").cast("long").alias("n_children"), F.lit(False).alias("awaited"), *values,
                        *[none.alias(a) for a in above], F.lit(None).cast(kind).alias("middle"), F.lit(False).alias("middle_awaited"), *[none.alias(m) for m in more])
    trees, columns = [f"{folder}/0"], tree.schema
    tree.write.parquet(trees[0])
    while not (tree := spark.read.schema(columns).parquet(trees[-1])).isEmpty():
        gifts = tree.where("n_children = 0 and parent is not null").groupBy(col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("gone"), *[F.sum(col(v) + col(a)).alias(f"gift_{v}") for v, a in zip(values, above)])
        raked = stored(tree.where("n_children > 0").join(gifts, "node", "left").select(
            "node", "parent", (col("n_children") - F.coalesce("gone", none)).alias("n_children"), "awaited",
            *[(col(v) + F.coalesce(f"gift_{v}", none)).alias(v) for v in values], *above), "raked")

        heads = lambda name: F.xxhash64(name, F.lit(len(trees))) % 2 == 0
        chosen = F.coalesce((col("n_children") == 1) & heads("node") & ~heads("parent"), F.lit(False))
        links = raked.where(chosen).select(col("node").alias("middle"), col("parent").alias("top"), col("awaited").alias("middle_awaited"),
                                           *[col(c).alias(f"middle_{c}") for c in (*values, *above)])
        only = raked.groupBy(col("parent").alias("middle")).agg(F.min("node").alias("node"))
        trees.append(f"{folder}/{len(trees)}")
        raked.where(~chosen).join(links.join(only, "middle"), "node", "left").select(
            "node", F.coalesce("top", "parent").alias("parent"), "n_children", (col("awaited") | col("middle").isNotNull()).alias("awaited"), *values,
            *[(col(a) + F.coalesce(col(f"middle_{v}") + col(f"middle_{a}"), none)).alias(a) for v, a in zip(values, above)],
            "middle", "middle_awaited", *[(col(f"middle_{v}") + col(a)).alias(m) for v, a, m in zip(values, above, more)]).write.parquet(trees[-1])

    settled = spark.read.schema(columns).parquet(*trees).where("n_children = 0").select("node", "awaited", *values)
    awaited, restored = stored(settled.where("awaited"), "awaited"), []
    for number in range(len(trees) - 1, 0, -1):
        known = awaited.unionByName(spark.read.schema(awaited.schema).parquet(*restored).where("awaited")) if restored else awaited
        links = spark.read.schema(columns).parquet(trees[number]).where("middle is not null").select("node", "middle", "middle_awaited", *more)
        restored.append(f"{folder}/restored-{number}")
        links.join(known.drop("awaited"), "node").select(
            col("middle").alias("node"), col("middle_awaited").alias("awaited"), *[(col(v) + col(m)).alias(v) for v, m in zip(values, more)]).write.parquet(restored[-1])
    back = spark.read.schema(awaited.schema).parquet(*restored) if restored else awaited.limit(0)
    return settled.unionByName(back).drop("awaited")
