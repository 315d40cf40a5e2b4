"""Results between steps, stored so that later steps start from files."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tunestar.session import scratch_path


def stored(step: DataFrame, purpose: str) -> DataFrame:
    """``step`` written to the shared folder and read again.

    In long loops of joins this is better than a checkpoint: a checkpoint keeps the planner's estimate of
    its size, which every join multiplies until the estimate itself fills the memory.
    """
    path = scratch_path(step.sparkSession, purpose)
    step.write.parquet(path)
    return step.sparkSession.read.schema(step.schema).parquet(path)


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches``, with unused Arrow memory given back to the system after each.

    Python workers outlive their tasks, and Arrow keeps what it once took for later use. Over several
    steps this adds up on an executor.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def unused_names(table: DataFrame, *stems: str) -> list[str]:
    """Column names made from ``stems`` that ``table`` does not have, whatever the case of letters."""
    taken = max([len(c) for c in table.columns], default=0)
    return [stem + "_" * (taken + 1 - len(stem)) if taken >= len(stem) else stem for stem in stems]
