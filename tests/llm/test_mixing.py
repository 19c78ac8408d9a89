"""Source mixing against a step-by-step share-out."""

from __future__ import annotations

import random
from collections import defaultdict

from pipewright.llm import mixing


def shared_out(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = dict.fromkeys(order, 0.0), set(order), share * sum(sizes.values())
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        over = 0.0
        for s in list(free):
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                over += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
        left = over
    return target


def test_targets_are_met(make_docs, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 40)
    draw = random.Random(3)
    rows = [("w " * draw.randint(0, 60), "en", draw.choice(["hot"] * 9 + ["é", "a", "b", "c", "d", None])) for _ in range(600)]
    docs = make_docs(rows)
    mixed = mixing.mix_sources(docs).collect()
    assert sorted(mixed, key=str) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=str)
    assert len(mixed) == docs.count()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    expected = shared_out(sizes)
    for s, size in sizes.items():
        assert abs(targets[s] - expected[s]) < 1e-6 * (1 + expected[s])
        assert abs(taken[s] - targets[s]) <= 0.5 + 1e-6
        assert all(r.source_size == size for r in mixed if r.source == s)


def test_documents_of_the_mixture(make_docs, no_docs):
    draw = random.Random(4)
    docs = make_docs([("w " * draw.randint(1, 30), "en", draw.choice("abc")) for _ in range(300)])
    taken = {(r.doc_id, r.source): -(-r.taken // r.size) for r in mixing.mix_sources(docs).where("taken > 0").collect()}
    got = mixing.take_mixture(docs)
    assert got.columns == docs.columns
    copies = defaultdict(int)
    for r in got.collect():
        copies[r.doc_id, r.source] += 1
    repeated = {0: 3}  # the first document is there three times
    assert {k: v // repeated.get(k[0], 1) for k, v in copies.items()} == taken
    assert mixing.take_mixture(no_docs).count() == mixing.mix_sources(no_docs).count() == 0
