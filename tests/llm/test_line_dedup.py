"""Line removal against a comparison of all lines."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunestar.llm.line_dedup import _binned, _line_sets, _shared, repeated_lines, without_repeated_lines
from tunestar.llm.words import shingle_hashes, split_words


def shingles(line):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))
    return frozenset(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))


def test_removed_lines_equal_all_pairs(spark):
    rng = random.Random(8)
    pool = [[f"v{rng.randrange(300)}" for _ in range(rng.choice([2, 5, 8, 30, 60, 90]))] for _ in range(25)]
    quote = [f"q{i}" for i in range(12)]
    docs = [(None, "Alone here with a null id"), (3, None), (4, ""), (5, "\n\n"), (6, "short line\nshort line"), (7, "Short  LINE\nshort")]
    for i in range(80):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            words = list(rng.choice(pool))
            if rng.random() < 0.4:
                words[rng.choice([0, -1, rng.randrange(len(words))])] = f"new{rng.randrange(99)}"
            lines.append(" ".join(words + (quote if rng.random() < 0.2 else [])))
        docs.append((100 + i, "\n".join(lines)))
    docs += [docs[-1], (None, docs[9][1]), (9, "alone here with a NULL id")]
    frame = spark.createDataFrame([(*d, 0, "x", "y") for d in docs], "doc_id long, text string, line int, removed string, _id string")

    earlier, want = [], []
    for doc_id, text in sorted(set(docs), key=lambda d: (d[0] is None, d[0] or 0)):
        if doc_id is None:
            continue
        kept = []
        for line in (text or "").split("\n"):
            s = shingles(line)
            if not any(100 * len(s & e) >= 80 * len(s | e) for e in earlier if s):
                kept.append(line)
            earlier.append(s)
        want.append((doc_id, None if text is None else "\n".join(kept)))
    got = without_repeated_lines(frame)
    assert got.columns == ["doc_id", "text", "line", "removed", "_id", "n_removed"]
    rows = got.collect()
    assert len(rows) == len(docs)
    assert {(r.doc_id, r.text) for r in rows if r.doc_id is not None} == set(want)
    assert not any(shingles(line) for r in rows if r.doc_id is None for line in r.text.split("\n"))
    assert without_repeated_lines(frame.limit(0)).count() == 0


def test_lines_with_partly_equal_hashes_stay(spark):
    lines = np.array([f"one two three four w{i}" for i in range(300_000)])
    hashes, _ = shingle_hashes(split_words(pa.array(lines)), 5)
    order = np.argsort(hashes)
    high = hashes[order] >> np.uint64(32)
    at = np.flatnonzero(high[1:] == high[:-1])
    pairs = [str(lines[i]) for k in at for i in order[k: k + 2]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(pairs)], "doc_id long, text string")
    assert len(pairs) >= 2 and repeated_lines(docs).count() == 0


def test_first_shingles_are_packed_and_met_by_different_lines_only():
    lines = pa.RecordBatch.from_pydict({"set_key": [1, 2, 3, 1, 4], "start": [[5, -7], [-7, 9], [11], [5, -7], []]},
                                       pa.schema([("set_key", pa.int64()), ("start", pa.list_(pa.int32()))]))
    packed = pa.Table.from_batches(_binned(iter([lines, lines.slice(1, 2)]), 3))
    assert sum(map(len, packed["starts"].to_pylist())) == 16 * 10
    assert len(set(packed["bin"].to_pylist())) == 2
    found = [row for b in set(packed["bin"].to_pylist()) for row in _shared(packed.filter(pc.equal(packed["bin"], b))).to_pylist()]
    assert found == [{"token": -7, "set_key": 1, "at": 1}, {"token": -7, "set_key": 2, "at": 0}]


def test_memory_does_not_grow_with_lines_times_text():
    text = "\n".join(f"a line of its own with number {i}" for i in range(4000))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([2]), pa.array([text])], ["doc_id", "text_key", "text"])
    usual, pool = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(pool)
    try:
        assert sum(len(rows) for rows in _line_sets(iter([batch]), 5, 80, np.zeros(16, np.uint64))) == 4000
    finally:
        pa.set_memory_pool(usual)
    assert pool.max_memory() < 100 * len(text)
