"""SentencePiece ids, spans and decoded texts against the public library."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tunestar.llm.piece_model import PieceModel
from tunestar.llm.pieces import decode_pieces, document_piece_round_trips, encode_pieces

# Made-up texts: blanks of all kinds, characters that normalise to several, unbroken runs, bytes without a piece.
TEXTS = ["", None, " ", "  ", " a  b ", "▁ ▁", "\x00\x01", "ＡＢＣ　ﬁ① ℌ́é a\xa0​ b\t\n c", "x" * 20_001, "ab" * 999, " " * 99,
         "한국어 ｶﾞ ㈱ ﷺ", "hé 𐍈x", "</s><s><unk><0x41>", "ab" * 999, "word " * 5000]


def definition() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def odd_texts(n: int) -> list[str]:
    rng = random.Random(13)
    signs = "ab teh \n▁é ﬁ①ＡéｶﾞΩẛ̣ 한日 ​́ \U0001F468."
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(n)]


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("prefix", [False, True])
def test_every_character_map_equals_the_library(rule, squeeze, prefix):
    proto = sentencepiece_model_pb2.ModelProto.FromString(definition())
    built_in = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
    proto.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.NormalizerSpec.FromString(built_in).precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    proto.normalizer_spec.add_dummy_prefix = prefix
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    model = PieceModel(proto.SerializeToString(), limit=500)
    for text in [t or "" for t in TEXTS] + odd_texts(600):
        want = library.encode(text, return_type="proto").pieces
        ids, starts, ends = model.encode(text)
        assert list(zip(ids.tolist(), starts, ends)) == [(p.id, p.begin, p.end) for p in want]
        assert model.decode(np.array(ids, np.int64)) == library.decode(ids.tolist())


def test_any_ids_decode_as_in_the_library():
    library, model, rng = sentencepiece.SentencePieceProcessor(model_proto=definition()), PieceModel(definition()), random.Random(5)
    for _ in range(3000):
        ids = [rng.choice([0, 1, 2, 203, 230, 132, 133, 259, 260, 28705, rng.randrange(32_000)]) for _ in range(rng.randrange(8))]
        assert model.decode(np.array(ids, np.int64)) == library.decode(ids)


def test_tables_keep_their_columns_and_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded string, piece_ids int")
    rows = decode_pieces(encode_pieces(docs, path, end=True), path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = r.text or ""
        assert r.piece_ids == library.encode(text, add_eos=True) and r.decoded == library.decode(r.piece_ids)
        assert r.piece_ends[-1] == len(text.encode())
        assert b"".join(text.encode()[a:b] for a, b in zip(r.piece_starts, r.piece_ends)) == text.encode()
    assert decode_pieces(encode_pieces(docs.limit(0), path), path).count() == 0
    assert decode_pieces(spark.createDataFrame([(None,), ([],)], "piece_ids array<int>"), path).distinct().count() == 2


def test_document_digests(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = [library.encode(t or "", add_eos=True) for t in TEXTS]
    want = {(i, len(x), digest(" ".join(map(str, x))), digest(library.decode(x))) for i, x in enumerate(ids)}
    assert {tuple(r) for r in document_piece_round_trips(spark, scratch_dir).collect()} == want
