"""Classifiers side by side, calibrated scores, labels in doubt and themes: the laws of their reports."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pipewright.jobs import learners
from pipewright.sources.samples import usable_samples
from pipewright.sources.tables import DOC_LABELS, DOCS, SAMPLES, read_table, table_path

DAY = datetime(2026, 1, 1)


def save(rows, root, name) -> str:
    rows.write.parquet(table_path(str(root), name))
    return str(root)


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


def test_learners_on_one_holdout(spark, small, tmp_path):
    rows = {r.learner: r for r in learners.learner_comparison(spark, small, str(tmp_path / "a")).collect()}
    assert set(rows) == {f"{n}Classifier" for n in ("DecisionTree", "GBT", "MultilayerPerceptron", "RandomForest")} | {"LinearSVC", "LogisticRegression"}
    assert {r.n_train + r.n_eval for r in rows.values()} == {usable_samples(spark, small).count()}
    assert all(r.area_under_roc > 0.55 and 0 < r.area_under_pr <= 1 and r.accuracy > 0.5 for r in rows.values())
    best = min(rows.values(), key=lambda r: (-r.area_under_roc, r.learner))
    assert [r for r in rows.values() if r.is_best] == [best]
    assert type(PipelineModel.load(f"{tmp_path}/a/best_model").stages[0]).__name__.startswith(best.learner.removesuffix("Classifier"))

    samples = read_table(spark, small, "samples")
    twice = save(samples.union(samples).orderBy(F.rand(3)), tmp_path / "twice", "samples")
    for r in learners.learner_comparison(spark, twice).collect():
        assert tuple(r) == pytest.approx(tuple(rows[r.learner]), abs=1e-6)
    none = save(spark.createDataFrame([], SAMPLES), tmp_path / "none", "samples")
    assert learners.learner_comparison(spark, none).count() == 0
    assert learners.calibrated_probabilities(spark, none).count() == 0


def test_calibrated_probabilities(spark, sf001, tmp_path):
    found = learners.calibrated_probabilities(spark, sf001).toPandas()
    assert sorted(found["sample_id"]) == sorted(r[0] for r in usable_samples(spark, sf001).select("sample_id").collect())
    assert found["probability"].between(0, 1).all() and (found["fold"] == found["sample_id"] % 3).all()
    sizes = found.groupby("fold").size()
    for fold, rows in found.groupby("fold"):
        assert (np.diff(rows.sort_values("score")["probability"]) >= -1e-12).all()
        bound = 2.5 * (1 / sizes[fold] + 1 / sizes[(fold + 2) % 3]) ** 0.5
        assert abs(rows["probability"].mean() - rows["label"].mean()) <= bound
    # Labels of fold 0 have no say in its own probabilities.
    turned = read_table(spark, sf001, "samples").withColumn("label", F.when(F.col("sample_id") % 3 == 0, 1 - F.col("label")).otherwise(F.col("label")))
    again = learners.calibrated_probabilities(spark, save(turned, tmp_path, "samples")).where("fold = 0").toPandas()
    both = found.merge(again, on="sample_id")
    assert len(both) == sizes[0]
    assert both["probability_x"].to_numpy() == pytest.approx(both["probability_y"].to_numpy(), abs=1e-3)


@pytest.fixture(scope="module")
def themes(spark, tmp_path_factory) -> str:
    """Made-up documents on two themes with a label each, a few of them wrong, and many copies of one text."""
    draw = np.random.default_rng(4)
    stocks = [[f"{letter}{i}" for i in range(40)] for letter in "ab"]
    texts = [" ".join(draw.choice([*stocks[i % 2], "both"], 30)) for i in range(300)]
    texts[200:290] = [f" {texts[0]} ".upper() if i % 2 else texts[0] for i in range(90)]
    texts += [None, "", "  ", "once"]
    labels = [float(i % 2) if i < 200 or i >= 290 else 0.0 for i in range(len(texts))]
    labels[7] = 0.0
    root = str(tmp_path_factory.mktemp("themes"))
    save(spark.createDataFrame([(i, "xa", t, DAY) for i, t in enumerate(texts)], DOCS), root, "docs")
    rows = [(i, i, label, "made-up", DAY + timedelta(hours=i)) for i, label in enumerate(labels)]
    return save(spark.createDataFrame(rows, DOC_LABELS), root, "doc_labels")
