"""Packed token files against the tokenizer run on whole texts."""

from __future__ import annotations

import io
import os

import numpy as np
import pyarrow as pa
import pytest

from pipewright.llm import token_files

TEXTS = ["It's the CAT's  hat, isn't it?", "H̱éllo <|endoftext|> a b", "Σίσυφος ΣΑΣ\r\nnew\x1cline 12 345", "日本語 テキスト", "İstanbul ÀB'S !'s Ǆ ªº½² x\xa0y\xad \x85 don't... 'Re'"]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("uint32")
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


def test_random_access(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    ids = np.arange(1000, dtype="<u4") * 7 % 500
    docs = [(None, b""), (5, ids[:10].tobytes()), (6, ids[10:700].tobytes()), (7, ids[700:].tobytes())]
    out = io.BytesIO()
    assert token_files.write_file(out, docs, 9) == (4, 1000)
    file = token_files.TokenFile(pa.BufferReader(out.getvalue()))
    for a, b in ((0, 1000), (0, 0), (63, 65), (10, 700), (999, 1000), (128, 192)):
        assert (file.ids(a, b) == ids[a:b]).all()
    assert file.starts.tolist() == [0, 0, 10, 700, 1000]


def test_files_hold_the_library_ids(spark, make_docs, no_docs, tokenizers, scratch):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    docs = make_docs(TEXTS)
    files = token_files.write_token_files(docs, path, f"{scratch}/a")
    got = token_files.read_token_files(spark, f"{scratch}/a", files).orderBy("start").collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.where("doc_id is not null").collect()}
    texts[None] = TEXTS[1]
    assert [r.doc_id for r in got] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: -1 if i is None else i)
    library, start = token_files.load_tokenizer(path), 0
    for r in got:
        expected = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert np.frombuffer(r.ids, "<u4").tolist() == expected
        assert r.start == start
        start += len(expected)
    none = token_files.write_token_files(no_docs, path, f"{scratch}/b")
    assert token_files.read_token_files(spark, f"{scratch}/b", none).count() == 0
