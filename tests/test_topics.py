"""Topics fitted by expectation maximisation, checked by the equations that hold where it has converged."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from pipewright.operators import topics

COUNTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("tf", VectorUDT())])


def test_topics_converge_in_few_passes(spark, monkeypatch):
    # Made-up counts: two themes of 20 terms each, and one document far longer than the others.
    draw = np.random.default_rng(3)
    sizes = np.append(draw.integers(50, 300, 200), 20_000)
    chances = np.repeat([[9, 1], [1, 9]], 20, axis=1) / 200
    table = np.array([draw.multinomial(n, chances[i % 2]) for i, n in enumerate(sizes)], float)
    rows = [(i, Vectors.sparse(40, [(j, c) for j, c in enumerate(row) if c])) for i, row in enumerate(table)]
    counts = spark.createDataFrame(rows, COUNTS)

    passes = []
    one_pass = topics._expected
    monkeypatch.setattr(topics, "_expected", lambda *a: passes.append(1) or one_pass(*a))
    weights = topics.fit_topics(counts, [f"t{j}" for j in range(40)], 2, span=5, gain=1e-7, seed=1)
    assert len(passes) < 100
    assert weights.sum(axis=0) == pytest.approx(table.sum(axis=0))

    found = {r.doc_id: r.mixture for r in topics.topic_mixtures(counts, weights).collect()}
    mixtures = np.array([found[i] for i in range(len(table))])
    smooth = (weights + 0.1) / (weights + 0.1).sum(axis=1, keepdims=True)
    shares = table / (mixtures @ smooth)
    assert (mixtures * (shares @ smooth.T) + 25) / (table.sum(axis=1, keepdims=True) + 50) == pytest.approx(mixtures, abs=1e-3)
    assert smooth * (mixtures.T @ shares) == pytest.approx(weights, rel=0.02, abs=1)
    larger = mixtures.argmax(axis=1)
    assert max(np.mean(larger == np.arange(201) % 2), np.mean(larger != np.arange(201) % 2)) > 0.9
