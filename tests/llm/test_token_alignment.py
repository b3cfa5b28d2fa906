import hashlib
import os
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm import token_alignment
from ledgerlens.llm.sentence_pieces import model_bytes
from ledgerlens.llm.token_files import tokenizer_text

#: Made-up texts: spaces, a literal space mark, a special token's string, rare characters and one long word.
TEXTS = ["", " ", "one two", " two  spaces ", "a ▁ mark", "<|endoftext|> and </s>", "漢字 \U0001f9ff!", "nul\0byte\r\n",
         "don't\n\nstop 12345", "x" * 5000, "one two", None]


@pytest.fixture(scope="module")
def tokenizers():
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_proto=model_bytes())


def spans(tokenizers, text):
    """Both token lists as (id, start, end) by bytes, written plainly; empty if a tokenizer changes the text."""
    byte_level, pieces = tokenizers
    raw = (" " + text).encode()
    a, at = [], 0
    encoded = byte_level.encode(" " + text, add_special_tokens=False)
    aligner = token_alignment.aligner(tokenizer_text(), model_bytes())
    for i in encoded.ids:
        a.append((i, at, at + len(aligner.a.bytes_of[i])))
        at = a[-1][2]
    b, joined = [], b""
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        part = bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
        b.append((i, len(joined), len(joined + part)))
        joined += part
    return (a, b) if text and joined == raw and at == len(raw) else ([], [])


def expected(tokenizers, rows):
    """Every row's result by comparing all its tokens with each other."""
    documents, links = [], []
    for doc_id, text in rows:
        a, b = spans(tokenizers, text or "")
        cuts = sorted({t[2] for t in a} & {t[2] for t in b})
        groups = [([], []) for _ in cuts]
        for side, tokens in enumerate((a, b)):
            for i, _, end in tokens:
                groups[bisect_left(cuts, end)][side].append(str(i))
        name = ";".join("|".join(",".join(side) for side in g) for g in groups)
        first = 0
        linked = []
        for i, start, end in a:
            while first < len(b) and b[first][2] <= start:
                first += 1
            at = first
            while at < len(b) and b[at][1] < end:
                linked.append((i, b[at][0]))
                at += 1
        links.append(linked)
        documents.append((doc_id, len(a), len(b), len(groups), len(linked), hashlib.sha256(name.encode()).hexdigest() if a else ""))
    held = Counter(pair for linked in links for pair in set(linked))
    highest = {}
    for (i, _), n in held.items():
        highest[i] = max(n, highest.get(i, 0))
    return [(*d[:5], sum(held[p] == highest[p[0]] for p in linked), sum(held[p] for p in linked), d[5])
            for d, linked in zip(documents, links)]


def test_row_products_against_plain_matrices():
    rng = np.random.default_rng(3)
    left, right = (rng.random((7, 9)) < 0.3), np.zeros((9, 6), dtype=bool)
    right[np.arange(9), np.sort(rng.integers(0, 6, 9))] = True
    packed = [token_alignment.Rows(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1]) for m in (left, right)]
    rows, columns, values = token_alignment.row_products(*packed)
    product = np.zeros((7, 6), dtype=int)
    product[rows, columns] = values
    assert (product == left.astype(int) @ right.astype(int)).all()


def test_made_up_texts(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 64)
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = token_alignment.align_documents(docs, tokenizer_text(), model_bytes())
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.select(*names).collect())) == expected(tokenizers, rows)
    changed = next(d for d in expected(tokenizers, rows) if d[0] == 4)
    assert changed[1:] == (0, 0, 0, 0, 0, 0, "")


def test_links_of_tokens(spark, tokenizers):
    docs = spark.createDataFrame([(7, "don't stop 12345"), (8, None)], "doc_id long, text string")
    got = token_alignment.token_links(docs, tokenizer_text(), model_bytes()).collect()
    a, b = spans(tokenizers, "don't stop 12345")
    overlaps = {(i, j): min(x[2], y[2]) - max(x[1], y[1]) for i, x in enumerate(a) for j, y in enumerate(b)}
    assert {(r.a_place, r.b_place): r.shared_bytes for r in got} == {p: n for p, n in overlaps.items() if n > 0}
    cuts = sorted({t[2] for t in a} & {t[2] for t in b})
    assert all(r.id == 7 and r.group == sum(c < a[r.a_place][2] for c in cuts) for r in got)
    assert all(a[r.a_place][0] == r.a and b[r.b_place][0] == r.b for r in got)


def test_documents(spark, tables, documents, tokenizers):
    got = map(tuple, token_alignment.document_alignment(spark, tables).collect())
    assert sorted(got, key=str) == sorted(expected(tokenizers, [(d.doc_id, d.text) for d in documents]), key=str)


def test_odd_rows(odd_docs, no_docs, tokenizers):
    got = token_alignment.align_documents(odd_docs, tokenizer_text(), model_bytes())
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, got.select(*names).collect()), key=str) == sorted(expected(tokenizers, rows), key=str)
    assert token_alignment.align_documents(no_docs, tokenizer_text(), model_bytes()).count() == 0
