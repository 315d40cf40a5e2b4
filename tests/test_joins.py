"""Size-checked joins: the hot-key split gives the same rows as a plain join."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tunestar.operators import joins


@pytest.fixture()
def sides(spark):
    # Made-up rows for the test: key "a" holds most rows of the big side,
    # some keys are null, and one small key repeats.
    big = [("a", i) for i in range(500)] + [("b", 1), ("c", 2), (None, 3), (None, 4), ("z", 5)]
    small = [("a", "A1"), ("a", "A2"), ("b", "B"), ("c", "C"), ("d", "D"), (None, "N")]
    return (spark.createDataFrame(big, "k string, v int"), spark.createDataFrame(small, "k string, w string"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(sides, how):
    big, small = sides
    got = joins.join_split_hot(big, small, ["k"], how, hot_share=0.1)
    want = big.join(small, ["k"], how)
    assert sorted(got.columns) == sorted(want.columns)
    cols = want.columns
    assert_same_rows([tuple(r) for r in got.select(*cols).collect()], [tuple(r) for r in want.collect()])


def test_hot_keys_are_bounded_by_share(sides):
    big, _ = sides
    assert [r.k for r in joins.hot_keys(big, ["k"], 0.1).collect()] == ["a"]


def test_checked_join_falls_back_without_broadcast(sides):
    big, small = sides
    got = joins.join_checked(big, small, ["k"], "inner", max_broadcast_rows=2)
    assert got.count() == big.join(small, ["k"]).count()


def test_fact_without_broadcast_equals_broadcast_fact(spark):
    from tests.conftest import data_dir
    from tunestar.plans import star

    events, songs = star.load_star_inputs(spark, data_dir("sf0.01"))
    plain = star.match_songplays(events, songs)
    split = star.match_songplays(events, songs, max_broadcast_rows=0)
    assert_same_rows([tuple(r) for r in split.collect()], [tuple(r) for r in plain.collect()])
