import hashlib

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ledgerlens.llm import sentence_pieces

#: Made-up texts with spaces, marks, rare characters and sequences that normalisation changes.
TEXTS = [
    "", " ", "  ", "one", " two  words ", "▁marked ▁ text▁", "line\nend\r\n", "tab\tend", "<s>x</s> <unk>",
    "ＡＢ ﬁne é  ½ ①x", "é ñ ̈x", "漢字 \U0001f9ff\U0001f600!", "nul\0byte", "  　wide", "12345 67",
    "ﷺ ㌔ ｶﾞ", "word " * 70_000, "x" * 300_000,
]


def with_normalizer(rule, **settings):
    """The model file with another normaliser."""
    plan = ModelProto.FromString(sentence_pieces.model_bytes())
    if rule:
        plan.normalizer_spec.CopyFrom(ModelProto.FromString(
            SentencePieceNormalizer(rule_name=rule).serialized_model_proto()).normalizer_spec)
    for name, value in settings.items():
        setattr(plan.normalizer_spec, name, value)
    return plan.SerializeToString()


@pytest.fixture(scope="module", params=[
    (None, {}), ("nmt_nfkc", {"add_dummy_prefix": True, "remove_extra_whitespaces": True}),
    ("nfkc_cf", {"add_dummy_prefix": False, "remove_extra_whitespaces": False}),
], ids=["plain", "tidy", "folded"])
def model(request):
    return with_normalizer(request.param[0], **request.param[1])


def test_ids_are_those_of_the_library(model):
    own, library = sentence_pieces.PieceModel(model), SentencePieceProcessor(model_proto=model)
    for text in TEXTS:
        ids, begins, ends = own.encode(text)
        assert ids.tolist() == library.encode(text), text[:50]
        assert (begins <= ends).all() and (np.diff(begins) >= 0).all() and (np.diff(ends) >= 0).all()


def test_spans_hold_the_text_of_their_pieces():
    own = sentence_pieces.PieceModel(sentence_pieces.model_bytes())
    for text in TEXTS:
        raw, end = text.encode(), 0
        for number, (i, begin, stop) in enumerate(zip(*own.encode(text))):
            piece, source = own.library.id_to_piece(int(i)), raw[begin:stop].decode()
            if piece.startswith("<0x"):
                assert len(source) == 1 and int(piece[3:5], 16) in source.encode()
            else:
                assert source.replace(" ", "▁") == (piece if number else piece[1:])
            assert begin == end or piece.startswith("<0x")
            end = stop
        assert end == len(raw)


def test_replaced_sequences_span_their_source():
    own = sentence_pieces.PieceModel(with_normalizer("nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True))
    text = "  ﬁ   ½"
    spans = [(own.library.id_to_piece(int(i)), text.encode()[a:b].decode()) for i, a, b in zip(*own.encode(text))]
    assert "".join(p for p, _ in spans) == "▁fi▁1⁄2" or "<0x" in "".join(p for p, _ in spans)
    assert spans[0] == ("▁fi", "ﬁ") and {s.strip() for _, s in spans[1:]} <= {"½", ""}


def test_pieces_without_byte_fallback():
    plan = ModelProto.FromString(sentence_pieces.model_bytes())
    plan.trainer_spec.byte_fallback = False
    for piece in plan.pieces:
        if piece.type == ModelProto.SentencePiece.BYTE:
            piece.type = ModelProto.SentencePiece.UNUSED
    own = sentence_pieces.PieceModel(plan.SerializeToString())
    text = "a \U0001f9ff\U0001f9ff b"
    ids, begins, ends = own.encode(text)
    assert ids.tolist() == own.library.encode(text) and own.library.unk_id() in ids
    at = ids.tolist().index(own.library.unk_id())
    assert text.encode()[begins[at]:ends[at]].decode() in ("\U0001f9ff", "\U0001f9ff\U0001f9ff")


def digests(library, doc_id, text):
    ids = library.encode(text or "") + [library.eos_id()]
    return (doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(library.decode(ids).encode()).hexdigest())


def test_documents(spark, tables, documents):
    library = SentencePieceProcessor(model_proto=sentence_pieces.model_bytes())
    got = map(tuple, sentence_pieces.document_pieces(spark, tables).collect())
    assert sorted(got, key=str) == sorted((digests(library, d.doc_id, d.text) for d in documents), key=str)


def test_odd_rows(odd_docs, no_docs):
    model = sentence_pieces.model_bytes()
    library = SentencePieceProcessor(model_proto=model)
    back = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(odd_docs, model), model).collect()
    expected = [(r.doc_id, library.encode(r.text or "") + [library.eos_id()]) for r in odd_docs.collect()]
    assert sorted(((r.id, r.ids) for r in back), key=str) == sorted(expected, key=str)
    assert all(r.text == library.decode(r.ids) for r in back)
    assert sentence_pieces.encode_pieces(no_docs, model).count() == 0
