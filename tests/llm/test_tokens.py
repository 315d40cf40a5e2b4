"""Token counts and byte-pair ids against the public tokenizer libraries."""

import base64
import os

import pytest
import tiktoken
from tokenizers import Tokenizer

from tunestar.llm.byte_pairs import decode_ids, encode_texts
from tunestar.llm.pretokens import PATTERN
from tunestar.llm.token_counts import count_tokens

# Made-up texts: odd spacing, scripts, repeats, special strings and characters new to Unicode.
TEXTS = ["Hello world, it's 2024!", "", None, " ", "\n\n  a\t\tb  \n", "x" * 3001, "ab" * 700, "the" * 999, "日本語のテキスト and ñandú ß",
         "one<|endoftext|>two <|endoftext|>", "a\x1cb\x85c d﻿", "\U0001F468‍\U0001F469 ok", "՘x \U00018d90y 1", "=" * 100 + "-" * 77,
         "word " * 5000, "Zuñiga's 'LL we'Re'd", "\x00\x01\x02", "qzxjvkwpqmzlapqoeirutyalskdjfhgzmxncbvqpwoeiruty" * 3, "Hello world, it's 2024!"]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")


def test_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()} == want


def test_ids_equal_the_library_and_decode_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_ids(encode_texts(docs, path), path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_empty_table_and_null_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert decode_ids(encode_texts(spark.createDataFrame([], "text string"), path), path).count() == 0
    ids = spark.createDataFrame([(None,), ([],), ([39],)], "ids array<int>")
    assert sorted(bytes(r.decoded) for r in decode_ids(ids, path).collect()) == [b"", b"", b"H"]
