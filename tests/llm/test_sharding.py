"""Balance and completeness of the shards, also when one value holds most rows."""

import random

import pytest

from tunestar.llm.sharding import kd_leaves, with_slots


@pytest.mark.parametrize("leaves", [8, 5])
def test_leaves_hold_equal_weight(spark, leaves):
    rng = random.Random(2)
    rows = [(i, 100 if i % 3 == 0 else rng.randrange(1, 400), None if i % 7 == 0 else rng.choice([1, 1, 1, 9])) for i in range(20_000)]
    rows += rows[:50] + [(None, 5, None)] * 3
    data = spark.createDataFrame(rows, "id long, size long, source long").withColumnRenamed("id", "leaf_id")
    out = with_slots(kd_leaves(data, ["size", "source", "leaf_id"], "size", leaves), "leaf", ["leaf_id", "size"]).collect()
    assert sorted((str(r.leaf_id), r.size, str(r.source)) for r in out) == sorted((str(a), b, str(c)) for a, b, c in rows)
    share = sum(r[1] for r in rows) / leaves
    for leaf in range(leaves):
        held = [r for r in out if r.leaf == leaf]
        assert abs(sum(r.size for r in held) - share) < 0.01 * share + 1000
        assert sorted(r.slot for r in held) == list(range(len(held)))


def test_target_weight_and_empty_table(spark):
    data = spark.createDataFrame([(i, 10) for i in range(100)], "id long, size long")
    assert kd_leaves(data, ["id"], "size", leaf_weight=250).select("leaf").distinct().count() == 4
    assert with_slots(kd_leaves(data.limit(0), ["id"], "size", 8), "leaf", ["id"]).count() == 0
    same = spark.createDataFrame([(1, 10)] * 9, "id long, size long")
    assert kd_leaves(same, ["id"], "size", 8).count() == 9
