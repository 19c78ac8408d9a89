"""The all-groups-at-once logistic fit against one stock logistic model per group, and the
per-training-set report against its stated laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pipewright.operators import grouped_logistic
from pipewright.operators.grouped_logistic import fit_grouped_logistic

X = ["x1", "x2", "x3"]
REG = 0.01


def _group(rng, name, n, beta, constant_x2=False, repeat=0):
    x = rng.normal(size=(n, 3)) * np.array([1.0, 3.0, 0.5]) + np.array([0.0, 2.0, -1.0])
    if constant_x2:
        x[:, 1] = 4.0
    p = 1.0 / (1.0 + np.exp(-(beta[0] + x @ np.array(beta[1:]))))
    y = (rng.uniform(size=n) < p).astype(float)
    rows = [(name, float(yi), *map(float, xi)) for yi, xi in zip(y, x)]
    return rows + rows[:repeat]


@pytest.fixture(scope="module")
def groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    # A hot group with most rows, a small one, one whose x2 never varies, one with repeated
    # rows and few positives, and two names that differ only in case.
    rows += _group(rng, "hot", 3000, [0.3, 1.0, -0.4, 0.8])
    rows += _group(rng, "small", 60, [-0.5, 0.5, 0.2, -1.0])
    rows += _group(rng, "flat x2", 120, [0.0, -1.2, 0.0, 0.6], constant_x2=True)
    rows += _group(rng, "rare", 150, [-2.5, 0.7, 0.1, 0.0], repeat=40)
    rows += _group(rng, "Case", 90, [1.0, 0.0, 0.3, 0.3])
    rows += _group(rng, "case", 90, [-1.0, 0.6, -0.3, 0.0])
    return spark.createDataFrame(rows, "g string, label double, x1 double, x2 double, x3 double")


@pytest.mark.parametrize("bound", [grouped_logistic.BROADCAST_GROUPS, 0])
def test_grouped_fit_matches_one_model_per_group(spark, groups, monkeypatch, bound):
    monkeypatch.setattr(grouped_logistic, "BROADCAST_GROUPS", bound)
    got = {r["g"]: r for r in fit_grouped_logistic(groups, "g", X, reg_param=REG).collect()}
    names = sorted(r["g"] for r in groups.select("g").distinct().collect())
    assert sorted(got) == names
    assembled = VectorAssembler(inputCols=X, outputCol="features").transform(groups)
    for name in names:
        one = assembled.where(F.col("g") == name)
        model = LogisticRegression(regParam=REG, elasticNetParam=0.0, standardization=True, tol=1e-12, maxIter=500).fit(one)
        want = [model.intercept, *model.coefficients.toArray()]
        have = [got[name]["intercept"], *[got[name][f"coef_{c}"] for c in X]]
        np.testing.assert_allclose(have, want, rtol=1e-4, atol=1e-5, err_msg=name)
    assert got["flat x2"]["coef_x2"] == 0.0
