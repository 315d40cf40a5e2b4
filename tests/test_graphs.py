"""Graph jobs against brute-force versions in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tunestar.operators.graph import step_shares
from tunestar.plans import graphs


def _transitions(folder):
    rows = pq.read_table(f"{folder}/listen_log.parquet").to_pylist()
    distinct = {tuple(sorted(r.items())) for r in rows}
    plays = [dict(r) for r in distinct if dict(r)["page"] == "NextSong"]
    by_session = defaultdict(list)
    for r in plays:
        by_session[r["sessionId"]].append(r)
    nodes, pairs = set(), []

    def key(r):
        return (r["ts"], r["itemInSession"], (r["artist"] is not None, r["artist"] or ""),
                (r["song"] is not None, r["song"] or ""))
    for rs in by_session.values():
        rs.sort(key=key)
        for r in rs:
            nodes.add((r["artist"], r["song"]))
        for x, y in zip(rs, rs[1:]):
            pairs.append(((x["artist"], x["song"]), (y["artist"], y["song"])))
    return nodes, pairs


@pytest.fixture(scope="module")
def graph():
    return _transitions(data_dir("sf0.01"))


def test_artist_rank_matches_power_iteration(spark, graph):
    nodes, pairs = graph
    artists = sorted({a for a, _ in nodes if a is not None})
    index = {a: i for i, a in enumerate(artists)}
    n = len(artists)
    w = np.zeros((n, n))
    for (a, _), (b, _) in pairs:
        if a is not None and b is not None and a != b:
            w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, (1 - 0.85) / n) + 0.85 * p[out == 0].sum() / n
        nxt += 0.85 * ((p[out > 0] / out[out > 0]) @ w[out > 0])
        if np.abs(nxt - p).sum() < 1e-14:
            p = nxt
            break
        p = nxt
    got = {r.artist: (r.score, r.rank) for r in graphs.artist_rank_job(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(artists)
    assert math.isclose(sum(s for s, _ in got.values()), 1.0, rel_tol=1e-9)
    for a in artists:
        assert math.isclose(got[a][0], p[index[a]], rel_tol=1e-6, abs_tol=1e-12)
    order = sorted(artists, key=lambda a: (-got[a][0], a))
    assert [got[a][1] for a in order] == list(range(1, n + 1))


def test_song_components_match_union_find(spark, graph):
    nodes, pairs = graph
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for x, y in pairs:
        rx, ry = find(x), find(y)
        if rx != ry:
            parent[rx] = ry
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)

    def order(v):
        return tuple((x is None, x or "") for x in v)
    expected = {}
    for members in groups.values():
        head = min(members, key=order)
        for v in members:
            expected[v] = (head, len(members))
    got = graphs.song_components_job(spark, data_dir("sf0.01")).collect()
    assert len(got) == len(expected)
    for r in got:
        assert expected[(r.artist, r.song)] == ((r.component_artist, r.component_song), r.component_size)


def test_long_path_is_one_component(spark):
    from tunestar.operators.graph import connected_components

    nodes = spark.range(300).toDF("id")
    edges = nodes.where("id > 0").selectExpr("(id * 7) % 300 AS src", "((id - 1) * 7) % 300 AS dst")
    assert {r.component for r in connected_components(nodes, edges).collect()} == {0}


def test_steps_to_one_node_are_stored_together(spark):
    edges = spark.createDataFrame([(a, b, float(a + b)) for a in range(40) for b in range(40) if a != b], "src long, dst long, weight double")
    shares = step_shares(edges.repartition(8))
    places = shares.select("dst", F.spark_partition_id().alias("part")).groupBy("dst").agg(F.count_distinct("part").alias("n"))
    assert places.count() == 40 and places.where("n > 1").isEmpty()
    assert all(abs(r.total - 1) < 1e-12 for r in shares.groupBy("src").agg(F.sum("p").alias("total")).collect())
