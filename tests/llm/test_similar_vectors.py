"""Similar vectors against all cosines."""

from __future__ import annotations

import math

import numpy as np

from pipewright.llm import similar_vectors as sv
from tests.llm.test_near_copies import groups


def test_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(sv, "TILE_NUMBERS", 2400)
    monkeypatch.setattr(sv, "STRIP", 32)
    monkeypatch.setattr(sv, "PAIRS", 50)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(40, 24))
    vectors = (centres[draw.integers(0, 40, 500)] + draw.normal(size=(500, 24)) * draw.choice([0.1, 0.3, 0.5], (500, 1))).astype("float32")
    vectors[50:90] = vectors[3]
    vectors[90] = vectors[4] * 1000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [math.nan] * 24, [0.0] * 24, [None] + [1.0] * 23, [1.0, 2.0], [math.inf] * 24]
    rows += [(600 + i, v, "x") for i, v in enumerate(odd)] + [(None, rows[3][1], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")
    unit = vectors.astype("float64") / np.linalg.norm(vectors.astype("float64"), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    a, b = np.nonzero(linked)
    least = groups(range(500), list(zip(a.tolist(), b.tolist(), strict=True)))
    got = {r.vec_id: r for r in sv.similar_vectors(table).collect()}
    assert len(got) == len(rows)
    for i in range(500):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, least[i], least[i] == i)
    for i in range(600, 600 + len(odd)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert got[None].n_links == 0
    assert sv.similar_vectors(table.where("false")).count() == 0
