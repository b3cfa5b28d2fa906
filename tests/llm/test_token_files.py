import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import byte_tokens, token_files

TEXTS = [
    "", " ", "one", " one", "one ", "two  spaces", "three   spaces here", "line\nend", "line\n\nend", "tab\tend",
    "a \nb", "a\n b", "a\r\nb", "don't stop, it's 42!", "<|endoftext|> marks x<|endoftext|>y", "é ü 　x",
    "\U0001f600 smile", "\nfirst", "last\n", "a\n \nb", "x\x0bz", "word " * 30_000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def digests(rows, library):
    out, start = [], 0
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    return out


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encode, library = token_files.Encoder(token_files.tokenizer_text(path)), Tokenizer.from_file(path)
    for text in TEXTS:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("special", [True, False])
def test_fast_encoding_of_special_tokens_and_long_spaces(library, special):
    fast = byte_tokens.ByteTokens(token_files.tokenizer_text(), special)
    library.encode_special_tokens = not special
    for text in [*TEXTS, "a" + " " * 150_000 + "b<|endoftext|>"]:
        assert fast.encode(text) == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = False


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 24, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 999).astype(np.uint32)
    packed = token_files.pack(ids, width)
    assert len(packed) == -(-999 * width // 8)
    for a, b in ((0, 999), (0, 0), (5, 6), (333, 998), (999, 999)):
        assert token_files.unpack(packed, width, a, b).tolist() == ids[a:b].tolist()


def test_documents(spark, tables, documents, library):
    got = sorted(map(tuple, token_files.corpus_token_files(spark, tables).collect()))
    assert got == digests(sorted((d.doc_id, d.text) for d in documents) if all(d.text for d in documents)
                          else sorted(((d.doc_id, d.text or "") for d in documents)), library)


def test_small_segments_and_odd_rows(spark, odd_docs, no_docs, library, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 8)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_docs, path, token_files.tokenizer_text())
    rows = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    got = token_files.document_tokens(token_files.read_token_files(spark, path), digest=False).orderBy("start").collect()
    assert [tuple(r)[:4] for r in got] == digests(rows, library)
    assert got[1].ids == library.encode(rows[1][1], add_special_tokens=False).ids + [0]
    assert token_files.tokenized_documents(no_docs).count() == 0
