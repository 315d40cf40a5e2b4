"""Repetition measures against counts of every window."""

import random
import re
from collections import Counter

from tunestar.llm.repetition import judge_repetition, repetition_measures


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    hit = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    longest = 0
    for i in range(len(words)):
        for j in range(i):
            k = 0
            while i + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest = max(longest, k if k >= 5 else 0)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), longest)


def test_measures_equal_window_counts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a a a a a a", "é ü # é ü # é ü # é ü", "x\nx\n\n\ny\nx ", "same end here now then", "same end here now then"]
    for _ in range(150):
        words = [rng.choice("ab#é") * rng.randrange(1, 3) for _ in range(rng.randrange(60))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words + words[: rng.randrange(40)]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = repetition_measures(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[2:] == plain(r.text), r.text


def test_verdicts(spark):
    """Made-up texts: varied, too short, and with one long passage twice in a long text."""
    varied = " ".join(f"w{i}" for i in range(2000))
    passage = " ".join(f"p{i}" for i in range(150))
    docs = spark.createDataFrame([(1, varied), (2, "few words"), (3, f"{passage} {varied} {passage}"), (4, f"{passage} {passage}"), (5, None)],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge_repetition(repetition_measures(docs)).collect()}
    assert got == {1: (False, True), 2: (True, False), 3: (False, False), 4: (True, False), 5: (True, False)}
    assert judge_repetition(repetition_measures(docs.limit(0))).count() == 0
