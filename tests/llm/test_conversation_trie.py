"""Prefix tries and subtree totals against plain-Python ones."""

import hashlib
import random
from collections import defaultdict

import pytest

from tunestar.llm.conversation_trie import end_digests, prefix_trie, turn_elements
from tunestar.llm.prefix_keys import prefix_keys
from tunestar.llm.tree_totals import subtree_totals

SCHEMA = "conv_id long, turn int, role string, text string, node int"


def made_up_turns() -> list[tuple]:
    """Made-up chat turns: shared openings, a very long conversation, repeated rows, nulls in every column."""
    rng = random.Random(11)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "é", "", None]), 0) for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(900, t, "user", f"line {t % 7}", 0) for t in range(700)] + [(901, t, "user", f"line {t % 7}", 0) for t in range(650)]
    return [*rows, *rows[:9], (5, None, "user", "first", 0), (None, 1, "user", "lost", 0), (None, None, None, None, None)]


def test_nodes_equal_a_plain_trie(spark):
    turns = made_up_turns()
    table = spark.createDataFrame(turns, SCHEMA).repartition(7)
    # Rows of one place are ordered by their content's hash; the plain trie takes that order from the keys' rows.
    nodes, ends = prefix_trie(turn_elements(table), spark.createDataFrame([(1,), (700,)], "sequence long"))
    said = {(r.a, r.b): (r.role or "", r.text or "") for r in table.select("role", "text").distinct().selectExpr(
        "role", "text", "xxhash64(1, coalesce(role, ''), coalesce(text, '')) a", "xxhash64(2, coalesce(role, ''), coalesce(text, '')) b").collect()}
    rank = {v: k for k, v in said.items()}
    whole = defaultdict(list)
    for c, t, role, text, _ in turns:
        if c is not None:
            whole[c].append((t is not None, t or 0, rank[role or "", text or ""]))
    whole = {c: tuple(x[2] for x in sorted(v)) for c, v in whole.items()} | {700: ()}
    members, last, kids = defaultdict(list), defaultdict(list), defaultdict(int)
    for c, sequence in whole.items():
        last[sequence].append(c)
        for d in range(len(sequence) + 1):
            members[sequence[:d]].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for n in sorted(members, key=len, reverse=True):
        leaves[n] += n not in kids
        if n:
            kids[n[:-1]] += 1
            saved[n] += (len(members[n]) - 1) * len(said[n[-1]][1])
            leaves[n[:-1]] += leaves[n]
            saved[n[:-1]] += saved[n]
    want = {(min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), kids[n], leaves[n], saved[n],
                               hashlib.sha256(",".join(map(str, sorted(last[n]))).encode()).hexdigest() if n in last else None) for n, m in members.items()}
    rows = nodes.join(end_digests(ends), "node", "left").collect()
    assert len(rows) == len(want)
    assert {(r["first"], r.depth): (r.parent_first, r.members, r.children, r.leaves, r.saved, r.digest) for r in rows} == want


def test_no_conversations_no_nodes(spark):
    nodes, ends = prefix_trie(turn_elements(spark.createDataFrame([], SCHEMA)))
    assert nodes.count() == 0 and ends.count() == 0 and end_digests(ends).count() == 0


def test_order_and_length_tell_prefixes_apart(spark):
    rows = [(1, 0, 5, 6, 1), (1, 1, 7, 8, 1), (2, 0, 7, 8, 1), (2, 1, 5, 6, 1), (3, 0, 0, 0, 1), (3, 1, 0, 0, 1)]
    keys = prefix_keys(spark.createDataFrame(rows, "sequence long, position int, a long, b long, weight long"))
    assert keys.select("node").distinct().count() == 6


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_subtree_totals(spark, shape):
    rng = random.Random(4)
    parent = {0: None} | {i: {"chain": i - 1, "star": 0, "random": max(0, i - rng.randrange(1, 5))}[shape] for i in range(1, 250)}
    below = {i: i * i for i in parent}
    for i in sorted(parent, reverse=True)[:-1]:
        below[parent[i]] += below[i]
    count = defaultdict(int)
    for p in parent.values():
        count[p] += 1
    table = spark.createDataFrame([(i, p, count[i], i * i) for i, p in parent.items()], "node long, parent long, n_children long, v long")
    assert {r.node: r.v for r in subtree_totals(table, ["v"]).collect()} == below
