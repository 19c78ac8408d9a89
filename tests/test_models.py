"""Model, text-model and tuning jobs checked against numpy solutions or their stated laws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pipewright.jobs import features
from pipewright.sources.samples import usable_samples

FEATURES = [f"data_{i}" for i in range(1, 6)]


@pytest.fixture(scope="module")
def usable(spark, sf001):
    return usable_samples(spark, sf001).toPandas()


def test_pca_matches_eigen_decomposition(spark, sf001, usable):
    x = usable[FEATURES].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:2]
    v = vecs[:, order]
    v = v * np.sign(v[np.abs(v).argmax(axis=0), [0, 1]])
    share = vals[order] / vals.sum()
    got = features.pca_top2(spark, sf001).toPandas().set_index("sample_id").loc[usable["sample_id"]]
    proj = x @ v
    np.testing.assert_allclose(got["pc1"].to_numpy(), proj[:, 0], rtol=1e-6, atol=1e-6)
    np.testing.assert_allclose(got["pc2"].to_numpy(), proj[:, 1], rtol=1e-6, atol=1e-6)
    np.testing.assert_allclose(np.array(got["explained"].iloc[0]), share, rtol=1e-6)


def test_chi_square_statistics(spark, sf001, usable):
    got = {r["feature"]: r for r in features.chisq_select(spark, sf001).collect()}
    assert sorted(got) == FEATURES
    for c in FEATURES:
        cat = np.clip(np.floor(usable[c].to_numpy()), -3, 3)
        table = np.array([[np.sum((cat == a) & (usable["label"] == b)) for b in (0.0, 1.0)] for a in np.unique(cat)], dtype=float)
        table = table[:, table.sum(axis=0) > 0]
        expected = table.sum(axis=1, keepdims=True) * table.sum(axis=0, keepdims=True) / table.sum()
        stat = ((table - expected) ** 2 / expected).sum()
        assert math.isclose(got[c]["statistic"], stat, rel_tol=1e-9)
        assert got[c]["degrees_freedom"] == (table.shape[0] - 1) * (table.shape[1] - 1)
    chosen = sorted(got.values(), key=lambda r: (r["p_value"], -r["statistic"], r["feature"]))[:2]
    assert {r["feature"] for r in got.values() if r["selected"]} == {r["feature"] for r in chosen}


def check_one_cluster_per_level(got, usable):
    sizes = usable[usable["grp"].notna()].groupby("grp").size().to_dict()
    assert {r["grp"]: r["n_rows"] for r in got} == sizes
    assert len({r["cluster"] for r in got}) == len(sizes)
