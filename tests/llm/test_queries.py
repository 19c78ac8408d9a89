"""Digest columns of the corpus jobs, computed anew from the texts."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from pipewright.llm import byte_bpe, queries

# Made-up texts; no address, number or notice in them is real.
TEXTS = [
    "Write to ann@mail.example.com or 10.0.0.255, call +49 (30) 1234567, card 4111 1111 1111 1111.",
    "Under the MIT license, CC BY-NC, and again under the mit license.",
    "Größe 漢字 it's " * 12,
    "plain",
]


@pytest.fixture(scope="module")
def tables(spark, make_docs, tmp_path_factory) -> tuple[str, dict[int, str]]:
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = make_docs(TEXTS).where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text", "lang", "source")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder, {r.doc_id: r.text or "" for r in docs.collect()}


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def rows_of(spark, tables, job) -> dict:
    return {r.doc_id: r for r in job(spark, tables[0]).collect()}


def test_personal_data(spark, tables):
    found = rows_of(spark, tables, queries.personal_data_report)
    text, spans = TEXTS[0], []
    for kind, value in [("email", "ann@mail.example.com"), ("ip", "10.0.0.255"), ("phone", "+49 (30) 1234567"), ("card", "4111 1111 1111 1111")]:
        spans.append(f"{kind}:{text.index(value)}:{text.index(value) + len(value)}")
    assert found[0].base_sha256 == sha(",".join(spans)) and set(spans) <= set(found[0].spans.split(","))
    assert (found[0].n_email, found[0].n_ip, found[0].n_card, found[0].n_phone) == (1, 1, 1, 1)
    assert (found[3].base_sha256, found[3].spans, found[3].n_email) == (sha(""), "", 0)


def test_licenses(spark, tables):
    found = rows_of(spark, tables, queries.license_report)
    assert tuple(found[1])[1:6] == (13, 3, 0, 9, "cc-by-nc,mit") and found[1].score == 1
    assert {"cc-by-nc", "mit"} <= set(found[1].labels.split(","))
    assert tuple(found[3])[1:] == (1, 0, None, None, "", "", 0)


def test_token_ids(spark, tables, tokenizers):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, queries.RANKS_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, r in rows_of(spark, tables, queries.byte_bpe_round_trip).items():
        ids = library.encode_ordinary(tables[1][i])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(tables[1][i]))


def test_token_files(spark, tables, tokenizers):
    library, start = Tokenizer.from_file(os.path.join(tokenizers, queries.TOKENIZER_FILE)), 0
    found = rows_of(spark, tables, queries.token_file_report)
    for i in sorted(found):
        ids = [*library.encode(tables[1][i], add_special_tokens=False).ids, 1]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_repeated_text(spark, tables):
    found = rows_of(spark, tables, queries.repeated_text_removal)
    for i, r in found.items():
        text = tables[1][i].encode()
        assert r.n_bytes == len(text)
        if r.n_removed == 0:
            assert r.kept_sha256 == sha(text)
    # A run of one letter keeps its first hundred-byte string less what later ones cover.
    run = next(i for i, t in tables[1].items() if t == "x" * 50_000)
    assert (found[run].n_spans, found[run].kept_sha256) == (1, sha("x"))
