"""Training strategies, feature choice and recommender tuning: the laws that their reports keep."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from pipewright.jobs import mining
from pipewright.sources.samples import usable_samples
from pipewright.sources.tables import read_table


@pytest.fixture(scope="module")
def usable(spark, sf001):
    return usable_samples(spark, sf001).toPandas()


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Share of (positive, negative) pairs in the right order, ties counting half."""
    positive, negative = scores[labels == 1], scores[labels == 0]
    apart = positive[:, None] - negative[None, :]
    return float((apart > 0).mean() + (apart == 0).mean() / 2)


def test_recommender_settings(spark, sf001, tmp_path):
    rows = mining.tune_recommender(spark, sf001, str(tmp_path)).collect()
    clean = mining.clean_ratings(read_table(spark, sf001, "ratings")).toPandas()
    newer = clean["rated_at"] >= "2026-06-01"
    older = clean[~newer]
    scored = clean[newer & clean["user_id"].isin(older["user_id"]) & clean["item_id"].isin(older["item_id"])]
    assert {(r.n_scored, r.n_cold) for r in rows} == {(len(scored), int(newer.sum()) - len(scored))}
    best = min(rows, key=lambda r: (r.rmse, r.rank, r.reg_param))
    assert [r for r in rows if r.is_best] == [best] and len(rows) == 6
    assert best.rmse < np.sqrt(((scored["rating"] - older["rating"].mean()) ** 2).mean())
    model = ALSModel.load(f"{tmp_path}/model")
    assert model.rank == best.rank
    assert model.userFactors.count() == clean["user_id"].nunique()
    assert spark.read.parquet(f"{tmp_path}/mean_rating").first()[0] == pytest.approx(clean["rating"].mean())


def test_recommender_scores(spark, sf001):
    known = mining.als_explicit_scores(spark, sf001).toPandas()
    assert known["prediction"].notna().all()
    assert ((known["prediction"] - known["rating"]) ** 2).mean() < known["rating"].var()
    bought = mining.als_implicit_scores(spark, sf001)
    # Most of what a user didn't buy scores about 0.
    assert bought.agg(F.avg("score")).first()[0] > 0.1
