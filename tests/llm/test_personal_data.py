"""Personal data against plain regular expressions. All identifiers here are made up."""

import random
import re

from tunestar.llm.personal_data import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = []
    for kind, form in PLAIN.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((kind, *m.span()))
    return out


def test_fixed_forms_equal_plain_matching(spark):
    rng = random.Random(1)
    bits = ["a@b.co", "x.y+z@mail-1.example.com", "_", "@", ".", "1.2.3.4", "256.1.1.1", "007.08.009.1", "4111 1111 1111 1111",
            "4111111111111112", "5500-0000-0000-0004", "+1 (555) 010-9999", "+49", " ", " ", "é", "😀", "\n", "-", "5", "12", "word"]
    texts = [None, "", "a" * 50_000 + "@", "1" * 50_000, "1 " * 5000, "a@b.c_d@e.f"]
    texts += ["".join(rng.choice(bits) for _ in range(rng.randrange(25))) for _ in range(800)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r.doc_id: [tuple(s) for s in r.base] for r in personal_data(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_context_finds_identifiers_without_a_form(spark):
    texts = [f"please write to agent{i}@example.com today" for i in range(12)]
    texts += ["please write to agent-77315 today", "see version 2024.1 here", "please sit"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [t[s.start:s.end] for s in r.found for t in [texts[r.doc_id]]] for r in personal_data(docs).collect()}
    assert {i: f for i, f in got.items() if f} == {12: ["agent-77315"]}
    assert personal_data(docs.limit(0)).count() == 0


def test_whole_phones_and_plain_emails_are_seeds(spark):
    texts = [f"you can reach us on +1 (555) 010-{i:04} today" for i in range(12)]
    texts += [f"please write to {name}@example.com today" for name in ("ann", "bob", "cleo", "dan", "eve", "fay", "gus", "hal", "ida", "joe", "kim")]
    texts += ["you can reach us on 5550107731 today", "please write to agent-77315 today", "made in 2024 or so"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [texts[r.doc_id][s.start:s.end] for r in personal_data(docs).collect() for s in r.found]
    assert sorted(found) == ["5550107731", "agent-77315"]
