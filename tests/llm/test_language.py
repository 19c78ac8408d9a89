"""Language identification: segmentation sums against enumeration, and held-out accuracy."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from pipewright.llm import language
from pipewright.llm.queries import language_predictions


def ranks(folder: str) -> str:
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("word", [b"tionally", b"iversity"])
def test_sum_over_all_segmentations(tokenizers, word):
    pieces = language.load_pieces(ranks(tokenizers))
    probability = np.random.default_rng(2).random((pieces.count + 1, 2))
    probability[-1] = 0

    def piece(part: bytes) -> int:
        state = 0
        for b in part:
            state = pieces.step[state, b]
        return pieces.piece[state]

    assert piece(b"iversity") >= 0
    total = np.zeros(2)
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        total += np.prod([probability[piece(p)] for p in parts], axis=0)
    assert np.allclose(language.word_scores([b"x", word], pieces, probability)[1], np.log(total))


def test_held_out_accuracy(spark, sf001):
    predicted = language_predictions(spark, sf001)
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = predicted.where("held_out").join(labelled, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_odd_rows(make_docs, no_docs, tokenizers):
    docs = make_docs([("the cat and the dog", "en", "s"), ("der Hund und die Katze", "de", "s"), ("und", None, "s")])
    model = language.fit_languages(docs, ranks(tokenizers))
    rows = {r.doc_id: r for r in language.identify_languages(docs, model, ranks(tokenizers)).collect()}
    assert rows[0].lang_pred == "en" and rows[1].lang_pred == rows[2].lang_pred == "de"
    assert [rows[i].lang_pred for i in (3, 4, 5, 6, 8)] == ["und"] * 5
    assert all(0 <= r.score <= 1 for r in rows.values())
    untaught = language.fit_languages(no_docs, ranks(tokenizers))
    assert {r.lang_pred for r in language.identify_languages(docs, untaught, ranks(tokenizers)).collect()} == {"und"}


def test_unlabelled_table_keeps_its_texts(make_docs, tokenizers):
    docs = make_docs([("the cat and the dog", None, "s"), ("12 34", None, "s"), (None, "en", "s")]).where("doc_id < 3")
    model = language.fit_languages(docs, ranks(tokenizers))
    kept = language.keep_identified(docs, model, ranks(tokenizers))
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(0, None)}
