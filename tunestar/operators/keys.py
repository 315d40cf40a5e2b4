"""Dense surrogate keys.

A global ``row_number()`` without a partition runs in one task, and
``monotonically_increasing_id`` alone leaves gaps. ``with_dense_id`` gives
ids ``start .. start + n - 1`` in a stated order with work spread over all
executors:

1. range-partition the rows by the ordering plus a random tiebreaker, so a
   group of identical rows, however large, is split between partitions;
2. sort within partitions and record each row's partition and position;
3. cut the lineage with a reliable checkpoint in the shared checkpoint
   folder, so that retried tasks see the same positions;
4. count rows per partition: one number per partition, a bounded list that
   the driver turns into running offsets, broadcast back to the rows.

Rows equal in every ordering column are interchangeable, so the tiebreaker
does not change any result that depends on the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def with_dense_id(
    df: DataFrame,
    name: str,
    order_by: list[str],
    start: int | F.Column = 0,
    partitions: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """Add column ``name`` numbering rows densely by ``order_by`` ascending, nulls last."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_last() for c in order_by]
    ranged = (
        df.withColumn("_tiebreak", F.rand(seed))
        .repartitionByRange(n, *order, F.col("_tiebreak"))
        .sortWithinPartitions(*order, F.col("_tiebreak"))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
        .drop("_tiebreak")
        .checkpoint(eager=True)
    )
    per_part = sorted((r["_part"], r["_rows"]) for r in
                      ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).collect())
    running, rows = 0, []
    for part, count in per_part:
        rows.append((part, running))
        running += count
    offsets = spark.createDataFrame(rows, "_part int, _offset bigint")
    base = start if isinstance(start, F.Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (base + F.col("_offset") + F.col("_pos")).cast("bigint")
    )
    return numbered.select(name, *df.columns)
