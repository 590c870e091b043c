"""The piece codec against the sentencepiece library: ids, spans and decoded texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from bowser.llm import piece_codec
from bowser.llm.piece_codec import VOCABULARY, PieceCodec, codec_report, decoder, encoded

ALPHABET = "ab é ȩ́ｶﾞ①　 ▁\n\t𓀀猫가ﬁ½ẛ̣\x00�"


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("single_spaces", [False, True])
def test_ids_and_spans_equal_the_library(vocabulary, rule, single_spaces, monkeypatch):
    """Also with the character maps that the library knows by name, which the vocabulary at hand does not use."""
    model = sentencepiece_model_pb2.ModelProto.FromString(vocabulary)
    if rule != "identity":
        named = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(named).normalizer_spec)
    model.normalizer_spec.remove_extra_whitespaces = single_spaces
    if single_spaces:  # characters without a piece are then unknown, not bytes
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    model = model.SerializeToString()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    monkeypatch.setattr(piece_codec, "PART", 5)
    rng = random.Random(7)
    texts = ["", " ", "  a  b ", *("".join(rng.choices(ALPHABET, k=rng.randint(1, 30))) for _ in range(1500))]
    for text in texts:
        expected = library.encode_as_offset_mapping(text)
        ids, starts, ends = codec.encode(text)
        assert ids.tolist() == [*expected["ids"], library.eos_id()]
        spans = [tuple(len(text[:c].encode()) for c in span) for span in expected["offsets"]]
        assert list(zip(starts.tolist(), ends.tolist()))[:-1] == spans


def test_report_equals_the_library(spark, vocabulary, odd_dir):
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()

    def row(doc_id, text):
        ids = library.encode(text or "", add_eos=True)
        parts = (" ".join(map(str, ids)), library.decode(ids))
        return (doc_id, len(ids), *(hashlib.sha256(p.encode()).hexdigest() for p in parts))

    assert sorted(map(tuple, codec_report(spark, odd_dir).collect())) == sorted(row(*d) for d in docs)


def test_odd_documents(spark, make_docs, odd_pairs, monkeypatch):
    """Spans lead back to the text, also for NULL, empty and very long ones; an empty table gives no rows."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    monkeypatch.setattr(piece_codec, "SENT_PIECES", 1000)
    docs = make_docs(odd_pairs)
    rows = encoded(docs, path).withColumn("back", decoder(spark, path)("ids")).collect()
    assert sorted((r["doc_id"], r["back"]) for r in rows) == sorted((i, t or "") for i, t in odd_pairs)
    texts = dict(odd_pairs)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert b"".join(data[a:b] for a, b in zip(r["starts"], r["ends"])) == data
    assert encoded(docs.limit(0), path).collect() == []
