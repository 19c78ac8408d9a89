"""License notices: exact places against a word-by-word search, and misspelt notices."""

from __future__ import annotations

import re

from pipewright.llm import licenses

TEXTS = [
    "Released under the MIT License. Also UNDER, the-mit license; under the mitlicense",
    "CC BY-NC cc by nc nc. Apache License, Version 2.0; apache license version 20",
    "Relesed undr the MIT licence, and the Apache Licence, version 2 or Apache License version 3",
    "under the bit license, all rites reserved, All Rights Reserved",
]


def test_exact_places(make_docs):
    docs = make_docs(TEXTS)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.where("doc_id is not null").collect()}
    found = licenses.license_notices(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is None:
            continue
        lowered = texts[r.doc_id].translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        assert r.n_words == len(words)
        expected = {
            (n.phrase, i) for n in licenses.NOTICES for i in range(len(words))
            if words[i : i + len(n.phrase.split())] == n.phrase.split()
        }
        assert {(p.phrase, p.start) for p in r.places if p.edits == 0} == expected


def test_misspelt_notices(make_docs, no_docs):
    found = {r.doc_id: r.places for r in licenses.license_notices(make_docs(TEXTS)).collect()}
    assert [(p.label, p.start, p.end, p.edits) for p in found[2]] == [("mit", 1, 5, 2), ("apache-2", 7, 11, 1)]
    assert [(p.label, p.edits) for p in found[3]] == [("all-rights-reserved", 0)]
    assert licenses.license_notices(no_docs).count() == 0


def test_versions_and_identifiers(make_docs):
    texts = [
        "GNU Affero General Public License; GNU General Public License, version 3 or later",
        "// SPDX-License-Identifier: Apache-2.0",
        "GNU Genral Public License version 2",  # misspelt where the word must stand unchanged
        "under the MIT licence " * 3000,
    ]
    found = {r.doc_id: r.places for r in licenses.license_notices(make_docs(texts)).collect()}
    assert [{p.label for p in found[i]} for i in range(3)] == [{"agpl", "gpl", "gpl-3"}, {"apache-2"}, set()]
    assert [(p.start, p.edits) for p in found[3]] == [(4 * i, 1) for i in range(3000)]
