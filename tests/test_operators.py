"""Operators on made-up rows: dense ids over copies, ordered runs across chunks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tunestar.operators.keys import with_dense_id
from tunestar.operators.ordered import change_boundary, gap_boundary, ordered_runs
from tunestar.operators.quality import duplicate_keys, null_counts, orphan_counts, over_length_counts


def test_dense_ids_cover_copies_in_order(spark):
    # Made-up rows: one value copied 3,000 times among a few others.
    rows = [(5, "x")] * 3000 + [(1, "a"), (9, "z"), (5, "w"), (None, "n")]
    df = spark.createDataFrame(rows, "k int, v string")
    got = with_dense_id(df, "id", ["k", "v"], start=10, partitions=7).collect()
    assert sorted(r.id for r in got) == list(range(10, 10 + len(rows)))
    order = [(r.k, r.v) for r in sorted(got, key=lambda r: r.id)]
    assert order[0] == (1, "a") and order[1] == (5, "w") and order[-2] == (9, "z") and order[-1] == (None, "n")


def _runs_by_python(rows, gap):
    out = {}
    for user in {u for u, _ in rows}:
        times = sorted(t for u, t in rows if u == user)
        run, prev = 0, None
        for t in times:
            if prev is None or t - prev > gap:
                run += 1
            out.setdefault((user, run), []).append(t)
            prev = t
    return out


def test_gap_runs_cross_chunk_boundaries(spark):
    # Made-up actions: a busy account spread over many hours, gaps around
    # the threshold, repeated times, and a quiet account.
    rnd = random.Random(11)
    rows, t = [], 0
    for _ in range(2000):
        t += rnd.choice([1, 60, 599, 600, 601, 3600, 7200])
        rows.append((1, t))
        if rnd.random() < 0.05:
            rows.append((1, t))
    rows += [(2, 5), (2, 700), (2, 100000)]
    df = spark.createDataFrame(rows, "user int, ts bigint").withColumn("seq", F.monotonically_increasing_id())
    runs = ordered_runs(df, ["user"], ["ts", "seq"], F.floor(F.col("ts") / 3600), gap_boundary("ts", 600))
    got = {}
    for r in runs.collect():
        got.setdefault((r.user, r.run_no), []).append(r.ts)
    want = _runs_by_python(rows, 600)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_change_runs_and_previous_rows(spark):
    rows = [(1, 10, "free"), (1, 20, "free"), (1, 5000, "paid"), (1, 9000, "paid"), (1, 9001, "free")]
    df = spark.createDataFrame(rows, "user int, ts bigint, level string")
    out = ordered_runs(df, ["user"], ["ts", "level"], F.floor(F.col("ts") / 1000), change_boundary("level"))
    got = sorted((r.ts, r.run_no, r.prev.ts if r.prev else None) for r in out.collect())
    assert got == [(10, 1, None), (20, 1, 10), (5000, 2, 20), (9000, 2, 5000), (9001, 3, 9000)]


def test_quality_counts(spark):
    df = spark.createDataFrame([("ab", None), ("abcdefg", "x"), (None, "y"), ("ab", "z")], "a string, b string")
    nulls = {r.column_name: r.null_rows for r in null_counts(df, "t", ["a", "b"]).collect()}
    assert nulls == {"a": 1, "b": 1}
    over = {r.column_name: (r.max_length, r.over_rows) for r in over_length_counts(df, "t", [("a", 6)]).collect()}
    assert over == {"a": (6, 1)}
    assert [(r.a, r.rows) for r in duplicate_keys(df, ["a"]).collect()] == [("ab", 2)]


def test_busy_groups_get_balanced_slices(spark, monkeypatch):
    from tunestar.operators import ordered
    rnd = random.Random(4)
    rows, t = [], 0
    for _ in range(3000):
        t += rnd.choice([1, 50, 700, 5000])
        rows.append((1, t))
    rows += [(2, 10), (2, 5000)]
    monkeypatch.setattr(ordered, "CHUNK_ROWS", 100)
    df = spark.createDataFrame(rows, "user int, ts bigint").withColumn("seq", F.monotonically_increasing_id())
    chunks = ordered.with_balanced_chunks(df, ["user"], "ts").where("user = 1").select("_chunk").distinct().count()
    assert chunks > 10
    runs = ordered_runs(df, ["user"], ["ts", "seq"], None, gap_boundary("ts", 600))
    got = {}
    for r in runs.collect():
        got.setdefault((r.user, r.run_no), []).append(r.ts)
    want = _runs_by_python(rows, 600)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_orphans_of_several_links_in_one_pass(spark):
    fact = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "a")], "user int, song string")
    users, songs = spark.createDataFrame([(1,), (1,), (None,)], "id int"), spark.createDataFrame([("a",), ("b",)], "id string")
    links = {"users": ("user", users, "id"), "songs": ("song", songs, "id")}
    assert {tuple(r) for r in orphan_counts(fact, links).collect()} == {("users", 2), ("songs", 1)}
    assert {tuple(r) for r in orphan_counts(fact.limit(0), links).collect()} == {("users", 0), ("songs", 0)}
