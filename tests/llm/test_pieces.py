"""Subword encoding against the model's own library, on small texts made up for these tests."""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tillroll.llm import pieces

TEXTS = [
    "", None, " ", "  Hello  ﬁne ① world \t\n x　y z ½ é é ", "▁▁a ▁ b▁", "▁", "\0x", "<s> </s> <0x41> [PAD]", "a", "\n",
    "日本語 テキスト 👨‍👩‍👧 x", "a  " * 500, "word " * 40_000, "Ａｂｃ ㎏ ŉ", "a",
]


@pytest.fixture(scope="module", params=["as it is", "nmt_nfkc", "nfkc_cf"])
def model(request, tmp_path_factory):
    """The model with its own normalisation, and with compiled maps that the library brings."""
    path = pieces.default_model()
    if request.param == "as it is":
        return path
    rules = sentencepiece.SentencePieceNormalizer(rule_name=request.param).serialized_model_proto()
    with open(path, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    proto.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec)
    changed = tmp_path_factory.mktemp("models") / f"{request.param}.model"
    changed.write_bytes(proto.SerializeToString())
    return os.fspath(changed)


def test_ids_equal_the_library(model):
    encoder, library = pieces.PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_file=model)
    for column in (pa.array(TEXTS), pa.array(TEXTS[::-1]).slice(3), pa.array([], pa.string())):
        got = encoder.encode(column)
        assert [got.ids[a:b].tolist() for a, b in zip(got.first[:-1], got.first[1:])] == [
            library.encode(t or "") for t in column.to_pylist()
        ]


def test_spans_lead_back_to_the_text(spark):
    documents = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rows = {r["doc_id"]: r for r in pieces.encode_documents(documents).collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        raw, r = (text or "").encode(), rows[k]
        assert b"".join(raw[a:b] for a, b in zip(r["starts"], r["ends"])) == raw
        for n, a, b in zip(r["ids"], r["starts"], r["ends"]):
            if not library.is_byte(n):
                assert raw[a:b].decode().replace(" ", "▁") in (library.id_to_piece(n), library.id_to_piece(n)[1:])
    assert pieces.encode_documents(documents.limit(0)).count() == 0


def test_spans_cover_replaced_characters():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    spec = sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec
    compiled = pieces.CharacterMap(spec.precompiled_charsmap)
    data = pa.array(["éﬁ"]).buffers()[2].to_pybytes()[:6]
    import numpy as np

    raw = np.frombuffer(data, np.uint8)
    length, value = compiled.longest(raw, np.array([0, 3]), np.array([6, 3]))
    assert length.tolist() == [3, 3]
    assert [compiled.replacement(v).decode() for v in value.tolist()] == ["é", "fi"]


def test_digests(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for r in pieces.encoding_digests(documents).collect():
        ids = library.encode(TEXTS[r["doc_id"]] or "")
        assert r["n_tokens"] == len(ids) and r["spanned_bytes"] == len((TEXTS[r["doc_id"]] or "").encode())
        assert r["ids_sha256"] == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == sha256(library.decode(ids).encode()).hexdigest()
