"""Near copies against all pairs, and connected components against a search."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from pipewright.llm.components import connected_components
from pipewright.llm.near_copies import keep_one_of_each, near_copies


def groups(nodes, links) -> dict:
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_components(spark):
    draw = random.Random(6)
    links = [(draw.randint(0, 400), draw.randint(0, 400)) for _ in range(250)] + [(i, i + 1) for i in range(1000, 1100)]
    links += [(2000, i) for i in range(2001, 2300)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups({n for link in links for n in link}, links)
    assert found == {n: c for n, c in expected.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1) if words)


@pytest.mark.parametrize("width", [2, 5])
def test_all_pairs(make_docs, no_docs, width):
    draw = random.Random(7)
    vocabulary = [f"W{i}é" for i in range(500)]
    texts = ["", "One", "one", "one two", "One\x0bTwo"]
    for _ in range(12):
        original = draw.choices(vocabulary, k=draw.choice([8, 40, 200]))
        for _ in range(12):
            copy = list(original)
            for _ in range(draw.randint(0, 1 + len(copy) // 12)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(draw.choice([" ", "  \n"]).join(copy))
    docs = make_docs(texts)
    sets = {r["doc_id"]: shingles(r["text"], width) for r in docs.where("doc_id is not null").collect()}
    linked = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = groups(sets, linked)
    rows = near_copies(docs, width=width).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is None:
            assert (r.component_id, r.kept) == (expected[1], False)
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id,
            )
    assert near_copies(no_docs).count() == 0


def test_scattered_edits_are_no_near_copy(make_docs):
    words = [f"w{i}" for i in range(100)]
    edited = [f"new{i}" if i in (15, 35, 55, 75) else w for i, w in enumerate(words)]
    docs = make_docs([" ".join(words), " ".join(edited), " ".join([*words[:-1], "end"])])
    kept = {r.doc_id for r in keep_one_of_each(docs).collect()}
    assert {0, 1} <= kept and 2 not in kept
