"""Near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tunestar.llm.near_duplicates import _bitmaps, _compatible, family_keys, near_duplicates
from tunestar.llm.signature_tree import Sets, link


def brute(rows, words, percent):
    """Shingle counts and components by comparing every pair of texts."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            same_id = rows[i][0] is not None and rows[i][0] == rows[j][0]
            if same_id or (both and 100 * both >= percent * len(a | sets[j])):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if label[j] == label[i] and rows[j][0] is not None]
        out.append((doc_id, len(sets[i]), min(ids) if ids else None))
    return out


def made_up_rows(seed, groups=25):
    """Invented texts: originals, copies with a few words changed, and a shared passage."""
    rng = random.Random(seed)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = []
    for g in range(groups):
        base = [f"g{g}w{rng.randrange(400)}" for _ in range(rng.choice([1, 3, 6, 20, 60, 200]))]
        for _ in range(rng.randrange(1, 6)):
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.03, 0.05]) else "X" + w for w in base]
            rows.append((rng.randrange(10 ** 9), " ".join(copy) + (f"\n{passage}" if g % 3 == 0 else "")))
    return rows + [(7, None), (8, ""), (9, " \t\n"), (None, "one null id"), (12, "One null ID"), (None, rows[0][1]), rows[3], (rows[5][0], "again here")]


@pytest.mark.parametrize("words, percent, block", [(4, 85, 4_000_000), (5, 80, 300)])
def test_components_equal_all_pairs(spark, words, percent, block):
    rows = made_up_rows(words)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, node string, size int")
    got = [tuple(r) for r in near_duplicates(docs, words, percent, block).collect()]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(got, key=key) == sorted(brute(rows, words, percent), key=key)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(5)
    for size in [1, 2, 5, 6, 7, 12, 40, 100, 333, 2000]:
        for _ in range(60):
            a = np.unique(rng.integers(0, 2 ** 64, size, np.uint64))
            cut = rng.integers(0, size * 20 // 180 + 1)
            shuffled = rng.permutation(a)  # hashed tokens that differ are spread evenly
            b = np.unique(np.concatenate([shuffled[cut:], rng.integers(0, 2 ** 64, cut, np.uint64)]))
            c = np.sort(shuffled[size * 20 // 100:])
            for other in (b, c):
                both = len(np.intersect1d(a, other))
                if 100 * both >= 80 * (len(a) + len(other) - both):
                    assert np.intersect1d(family_keys(a, 80), family_keys(other, 80)).size


def test_tree_links_equal_all_pairs():
    rng = np.random.default_rng(3)
    sets = []
    for size in rng.integers(1, 80, 120):
        base = rng.integers(0, 2 ** 64, size, np.uint64)
        sets += [np.unique(np.where(rng.random(size) < 0.08, rng.integers(0, 2 ** 64, size, np.uint64), base)) for _ in range(3)]
    label = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    got = link(Sets(sets), 80).tolist()
    assert len(set(zip(label, got))) == len(set(label)) == len(set(got))


def test_only_sets_that_can_be_similar_stay_in_one_family():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 63, 200).astype(np.uint64)) for _ in range(30)]
    sets += [np.sort(np.append(s[4:], rng.integers(0, 1 << 63, 4).astype(np.uint64))) for s in sets[:10] + sets[:10]]
    n = len(sets)
    batch = pa.RecordBatch.from_pydict({"node": list(range(n)), "size": [len(s) for s in sets], "tokens": [s.tobytes() for s in sets]})
    bits = pa.Table.from_batches(_bitmaps(iter([batch])))
    alike = {frozenset({i, j, k}) for i, j, k in zip(range(10), range(30, 40), range(40, 50))}
    # All share one key by chance; another key has a single set.
    links = _compatible(pa.concat_tables([bits.append_column("key", pa.array([7] * n)), bits.slice(3, 1).append_column("key", pa.array([8]))]), 80)
    found = {i: {i} for i in range(n)}
    for a, b in zip(links["src"].to_pylist(), links["dst"].to_pylist()):
        joined = found[a] | found[b]
        found.update(dict.fromkeys(joined, joined))
    assert {frozenset(group) for group in found.values() if len(group) > 1} == alike
    assert len(_compatible(bits.slice(0, 1).append_column("key", pa.array([7])), 80)) == 0
