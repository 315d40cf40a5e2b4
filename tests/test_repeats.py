"""Exact repeats are found without shuffling whole rows."""

from __future__ import annotations

import contextlib
import io

from tests.conftest import assert_same_rows, data_dir
from tunestar.operators.repeats import counted_rows, distinct_rows
from tunestar.plans import activity
from tunestar.sources.tables import read_table

# Made-up rows: a repeat, nulls in different columns, and the two zeros, which count as equal.
ROWS = [(1, "a", 0.0), (1, "a", -0.0), (1, None, 1.0), (None, "a", 1.0), (None, None, None), (None, None, None), (2, "b", 2.0)]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_repeats_count_once_whatever_the_limit(spark):
    rows = spark.createDataFrame(ROWS, "x int, y string, z double")
    expected = [tuple(r) for r in rows.groupBy("x", "y", "z").count().collect()]
    assert_same_rows([tuple(r) for r in counted_rows(rows, "n").collect()], expected)
    assert_same_rows([tuple(r) for r in distinct_rows(rows).collect()], [r[:3] for r in expected])


def test_single_rows_are_not_shuffled(spark):
    log = read_table(spark, data_dir("sf0.001"), "listen_log")
    counted = activity.dedupe_log_events(log)
    assert "LeftAnti" in _plan(counted)
    assert_same_rows([tuple(r) for r in counted.collect()],
                     [tuple(r) for r in log.groupBy(*log.columns).count().collect()])
