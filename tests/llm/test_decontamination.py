"""Planted copies of made-up benchmark items, whole and edited."""

import random

import numpy as np

from tunestar.llm.decontamination import _smith_waterman, leaked_items


def plain_score(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = max(0, table[i][j] + (2 if x == y else -1), table[i][j + 1] - 1, table[i + 1][j] - 1)
    return max(map(max, table))


def test_alignment_scores_equal_the_full_table():
    rng = np.random.default_rng(1)
    items = [rng.integers(1, 6, n).astype(np.uint64) for n in rng.integers(1, 20, 80)]
    texts = [rng.integers(1, 6, n).astype(np.uint64) for n in rng.integers(1, 50, 80)]
    score, end, start = _smith_waterman(items, texts)
    assert score.tolist() == [plain_score(a, b) for a, b in zip(items, texts)]
    for a, b, s, i, j in zip(items, texts, score, start, end):
        assert s == 0 or plain_score(a, b[i:j]) == s


def test_planted_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(20_000)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    items = [draw(n) for n in (15, 30, 60, 25)]
    docs, want = [(0, None), (1, ""), (2, " ")], set()
    for i in range(3, 300):
        text = draw(rng.randrange(20, 400))
        if i % 5 == 0:
            k = rng.randrange(4)
            copy = [w if rng.random() > 0.1 * (i % 3) else "edited" for w in items[k]]
            at = rng.randrange(len(text))
            text[at:at] = copy
            if sum(a != b for a, b in zip(copy, items[k])) <= 0.25 * len(copy):
                want.add((i, k))
        docs.append((i, " ".join(text)))
    tests = [(k, " ".join(w).upper()) for k, w in enumerate(items)] + [(8, None), (9, "")]
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string"),
                         block_items=3)
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert want <= got and {d for d, _ in got} <= {i for i in range(300) if i % 5 == 0}
    assert leaked_items(found.selectExpr("doc_id", "'' text").limit(0), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_edited_copies_of_a_widespread_item_are_found(spark):
    rng = random.Random(2)
    item = [f"item{i}" for i in range(45)]
    docs = []
    for i in range(1500):
        text = [f"w{rng.randrange(5000)}" for _ in range(90)]
        copy = list(item)
        for k in rng.sample(range(45), 9):
            copy[k] = f"edited{rng.randrange(5000)}"
        docs.append((i, " ".join(text[:40] + copy + text[40:])))
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert found.count() == len(docs)
