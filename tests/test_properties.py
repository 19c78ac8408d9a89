"""Jobs without a closed-form SQL result, checked against brute force or their stated laws."""

from __future__ import annotations

import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pipewright.jobs import metrics, mining, samples
from pipewright.sources.samples import usable_samples
from pipewright.sources.tables import read_table
from tests.compare import duck

FEATURES = [f"data_{i}" for i in range(1, 6)]


def words(t: str) -> set[str]:
    return {w for w in re.split("[^a-z0-9_]+", t.lower()) if w}


def brute_near_pairs(docs: list[tuple[int, str]], max_distance: float) -> dict[tuple[int, int], float]:
    sets = [(d, words(t)) for d, t in docs if t is not None]
    sets = [(d, s) for d, s in sets if s]
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets), 2):
        dist = 1.0 - len(sa & sb) / len(sa | sb)
        if dist <= max_distance:
            out[(a, b)] = dist
    return out


def check_near_pairs(got: dict, want: dict):
    assert set(got) <= set(want), "only true pairs"
    for k, v in got.items():
        assert math.isclose(v, want[k], abs_tol=1e-12)
    zero = {k for k, v in want.items() if v == 0.0}
    assert zero <= set(got), "all pairs at distance 0"
    assert len(got) >= 0.9 * len(want)


def test_frequent_itemsets_against_counting(spark, sf001):
    got = {tuple(r["items"]): (r["size"], r["freq"]) for r in mining.basket_frequent_itemsets(spark, sf001).collect()}
    con = duck(sf001)
    n = con.execute("SELECT count(*) FROM baskets WHERE items IS NOT NULL").fetchone()[0]
    min_count = math.ceil(0.01 * n)
    u = "SELECT basket_id, list_distinct(items) AS items FROM baskets WHERE items IS NOT NULL"
    singles = dict(
        con.execute(
            f"SELECT i, count(*) FROM (SELECT unnest(items) AS i FROM ({u})) GROUP BY i HAVING count(*) >= {min_count}"
        ).fetchall()
    )
    pairs = {
        (a, b): c
        for a, b, c in con.execute(
            f"""WITH e AS (SELECT basket_id, unnest(items) AS i FROM ({u}))
            SELECT x.i, y.i, count(*) FROM e x JOIN e y ON x.basket_id = y.basket_id AND x.i < y.i
            GROUP BY x.i, y.i HAVING count(*) >= {min_count}"""
        ).fetchall()
    }
    assert {k[0]: v[1] for k, v in got.items() if len(k) == 1} == singles
    assert {k: v[1] for k, v in got.items() if len(k) == 2} == pairs
    for items, (size, freq) in got.items():
        assert size == len(items) and list(items) == sorted(items)
        for sub in itertools.combinations(items, size - 1):
            if sub:
                assert got[sub][1] >= freq
        if size >= 3:
            lit = "[" + ", ".join(f"'{i}'" for i in items) + "]"
            exact = con.execute(f"SELECT count(*) FROM ({u}) WHERE list_has_all(items, {lit})").fetchone()[0]
            assert exact == freq


def test_association_rules_follow_their_itemsets(spark, sf001):
    sets = {tuple(r["items"]): r["freq"] for r in mining.basket_frequent_itemsets(spark, sf001).collect()}
    rules = mining.basket_association_rules(spark, sf001).collect()
    assert rules
    for r in rules:
        whole = tuple(sorted([*r["antecedent"], r["consequent"]]))
        assert math.isclose(r["confidence"], sets[whole] / sets[tuple(r["antecedent"])], rel_tol=1e-9)
        assert r["confidence"] >= 0.3


def test_rule_predictions_without_gathering_the_rules(spark, sf001, monkeypatch):
    # The model's own transform brings every rule to the driver.
    monkeypatch.setattr(mining.FPGrowthModel, "transform", None, raising=False)
    rules = [(set(r["antecedent"]), r["consequent"]) for r in mining.basket_association_rules(spark, sf001).collect()]
    baskets = {r["basket_id"]: set(r["items"]) for r in read_table(spark, sf001, "baskets").where("items is not null").collect()}
    got = mining.basket_rule_predictions(spark, sf001).collect()
    assert len(got) == len(baskets) and any(r["predicted"] for r in got)
    for r in got:
        items = baskets[r["basket_id"]]
        assert r["predicted"] == sorted({c for a, c in rules if a <= items} - items)


def test_top_items_match_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    clean = mining.clean_ratings(read_table(spark, root, "ratings")).persist()
    model = mining.explicit_model(spark, clean)
    top = mining.top_items(model, 10).toPandas()
    users = model.userFactors.toPandas()
    items = model.itemFactors.toPandas().sort_values("id")
    item_ids = items["id"].to_numpy()
    item_mat = np.array(items["features"].tolist(), dtype=np.float64)
    assert set(top["user_id"]) == set(users["id"])
    for uid, feats in zip(users["id"], users["features"]):
        scores = item_mat @ np.array(feats, dtype=np.float64)
        mine = top[top["user_id"] == uid].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, len(mine) + 1))
        assert len(mine) == min(10, len(item_ids))
        best = np.sort(scores)[::-1][: len(mine)]
        np.testing.assert_allclose(mine["score"].to_numpy(), best, rtol=1e-4, atol=1e-4)


def _pr_area(score, label):
    """Trapezoids through (recall, precision) at every distinct score, starting at recall 0."""
    n_pos = label.sum()
    points = []
    for t in sorted(set(score), reverse=True):
        sel = score >= t
        tp = float((label[sel] == 1).sum())
        points.append((tp / n_pos, tp / sel.sum()))
    points = [(0.0, points[0][1])] + points
    return sum((r1 - r0) * (p0 + p1) / 2 for (r0, p0), (r1, p1) in zip(points, points[1:]))


def test_keyed_split_balance_at_larger_scale(spark, data_root):
    sides = {r["side"]: r["positive_rate"] for r in metrics.keyed_split_sizes(spark, os.path.join(data_root, "sf0.1")).collect()}
    assert abs(sides["train"] - sides["eval"]) <= 0.01


def test_synthetic_table_matches_source_statistics(spark, sf001):
    out = samples.synth_two_class_gaussian(spark, sf001).persist()
    src = usable_samples(spark, sf001)
    n = src.count()
    assert out.count() == n
    assert out.select(F.min("row_no"), F.max("row_no")).first() == (0, n - 1)
    assert out.where(F.greatest(*[F.isnan(c).cast("int") for c in FEATURES]) == 1).count() == 0
    assert out.dropna().count() == n
    p = src.where("label = 1.0").count() / n
    share = out.where("label = 1.0").count() / n
    assert abs(share - p) <= 5 * math.sqrt(p * (1 - p) / n)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in FEATURES] + [
        F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES
    ]
    want = {r["label"]: r for r in src.groupBy("label").agg(*aggs).collect()}
    have = {r["label"]: r for r in out.groupBy("label").agg(*aggs).collect()}
    for lab, w in want.items():
        h = have[lab]
        for c in FEATURES:
            assert abs(h[f"m_{c}"] - w[f"m_{c}"]) <= 5 * w[f"s_{c}"] / math.sqrt(h["n"])
            assert abs(h[f"s_{c}"] - w[f"s_{c}"]) <= 0.05 * w[f"s_{c}"]
    again = samples.synth_two_class_gaussian(spark, sf001).orderBy("row_no").limit(50).collect()
    assert again == out.orderBy("row_no").limit(50).collect()
