"""Monthly models and the scoring stream on a made-up history of samples."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from pipewright.jobs import backtest
from pipewright.sources.samples import FEATURES
from pipewright.sources.tables import SAMPLES
from pipewright.streaming.scores import start_score_stream


def history(days: int = 150, per_day: int = 8) -> list[tuple]:
    draw = np.random.default_rng(4)
    rows = []
    for i in range(days * per_day):
        recorded = datetime(2026, 1, 1, 12) + timedelta(days=i // per_day)
        x = draw.normal(size=len(FEATURES))
        label = float(draw.random() < 1 / (1 + np.exp(-2 * x[0])))
        rows.append((i, "ds", recorded, recorded + timedelta(days=int(i % 50 == 0) * 20), label, *x.tolist(), "A", 1.0, 1.0))
    return rows


def write(spark, folder: str, rows: list[tuple], mode: str = "append") -> None:
    spark.createDataFrame(rows, SAMPLES).coalesce(1).write.mode(mode).parquet(f"{folder}/samples.parquet")


def test_late_rows_change_no_earlier_month(spark, tmp_path):
    rows = history()
    write(spark, f"{tmp_path}/a", rows + rows[:30])
    before = {r.month: r for r in backtest.monthly_backtest(spark, f"{tmp_path}/a").collect()}
    assert set(before) == {date(2026, m, 1) for m in (2, 3, 4, 5)}
    for month, r in before.items():
        start = datetime(month.year, month.month, 1)
        assert r.n_train == sum(row[2] < start and row[3] < start for row in rows)
        assert r.n_eval == sum(row[2].month == month.month for row in rows)
        assert r.area_under_roc > 0.7 and r.area_under_pr > 0.7
    # Measured in January with the opposite label, delivered in May.
    late = [(10_000 + r[0], "ds", r[2], datetime(2026, 5, 2), 1 - r[4], *r[5:]) for r in rows[:240]]
    write(spark, f"{tmp_path}/b", rows + late)
    after = {r.month: r for r in backtest.monthly_backtest(spark, f"{tmp_path}/b").collect()}
    assert {m: r for m, r in after.items() if m > date(2026, 1, 1)} == before


def test_one_label_has_no_model_and_no_area(spark, tmp_path):
    rows = [(*r[:4], 1.0 if r[2].month != 1 else r[4], *r[5:]) for r in history(days=59)]
    write(spark, str(tmp_path), rows)
    (row,) = backtest.monthly_backtest(spark, str(tmp_path)).collect()
    assert (row.month, row.area_under_roc, row.area_under_pr) == (date(2026, 2, 1), None, None)
    write(spark, f"{tmp_path}/none", [(*r[:4], 1.0, *r[5:]) for r in rows])
    assert backtest.monthly_backtest(spark, f"{tmp_path}/none").count() == 0


def test_stream_goes_on_where_it_stopped(spark, tmp_path):
    root, out = f"{tmp_path}/tables", f"{tmp_path}/out"
    rows = history()
    unlabelled = [(*r[:4], None, *r[5:]) for r in rows[-30:]]
    write(spark, root, rows[:-30] + rows[800:820])
    first = {r.sample_id: r for r in backtest.stream_scored_samples(spark, root, out).collect()}
    # Some samples come again, with new ones, after the stream has stopped.
    write(spark, root, rows[850:900] + unlabelled + unlabelled[:5])
    second = backtest.stream_scored_samples(spark, root, out).collect()
    arrived = {r[0] for r in rows if r[3] >= datetime(2026, 4, 1)}
    assert sorted(r.sample_id for r in second) == sorted(arrived)
    assert set(first) < arrived and all(first[r.sample_id] == r for r in second if r.sample_id in first)
    model = backtest.fit_month(backtest.dated_samples(spark, root), backtest.SCORED_MONTH)
    x = np.clip([r[5:10] for r in rows], -10, 10)
    expected = 1 / (1 + np.exp(-(x @ model.coefficients.toArray() + model.intercept)))
    for r in second:
        assert r.probability == pytest.approx(expected[r.sample_id], abs=1e-6)
        assert r.prediction == float(r.probability > 0.5)


def test_a_broken_batch_is_scored_again_but_counts_once(spark, tmp_path):
    root, out = f"{tmp_path}/tables", f"{tmp_path}/out"
    rows = history()
    write(spark, root, rows)
    model = backtest.fit_month(backtest.dated_samples(spark, root), backtest.SCORED_MONTH)

    def start(prepare):
        return start_score_stream(spark, f"{root}/samples.parquet", backtest.SCORED_MONTH, prepare, model, f"{out}/scores", f"{out}/progress")

    # Fails in the tasks, for a row in the middle of the batch.
    broken = start(lambda df: backtest.clipped_features(df).where("if(sample_id = 1000, raise_error('lost'), true)"))
    with pytest.raises(Exception, match="lost"):
        broken.awaitTermination()
    start(backtest.clipped_features).awaitTermination()
    scored = [r.sample_id for r in spark.read.parquet(f"{out}/scores").collect()]
    assert sorted(scored) == sorted(r[0] for r in rows if r[3] >= datetime(2026, 4, 1))


def test_drift_of_each_feature(spark, tmp_path):
    rows = [list(r) for r in history(days=120)]
    for r in rows:
        if r[2].month == 3:
            r[5] += 3  # data_1 moves in March
        if r[0] % 9 == 0:
            r[6] = None if r[0] % 2 else float("nan")
        r[7] = float(round(r[7]))  # many equal values
        if r[2].month < 3:
            r[8] = None
    rows[0][9] = float("inf")
    write(spark, str(tmp_path), [tuple(r) for r in rows + rows[:40]])
    found = {(r.month, r.feature): r for r in backtest.feature_drift(spark, str(tmp_path)).collect()}
    assert set(found) == {(date(2026, m, 1), f) for m in (2, 3, 4) for f in FEATURES}
    for (month, feature), r in found.items():
        start, place = datetime(month.year, month.month, 1), 5 + FEATURES.index(feature)
        own = np.array([row[place] for row in rows if row[2].month == month.month], dtype=float)
        before = np.array([row[place] for row in rows if row[2] < start and row[3] < start], dtype=float)
        missing = int(np.isnan(own).sum())
        own, before = np.sort(own[~np.isnan(own)]), np.sort(before[~np.isnan(before)])
        assert (r.n_before, r.n_month, r.n_missing) == (len(before), len(own), missing)
        if len(own) and len(before):
            x = np.concatenate([own, before])
            apart = np.abs(np.searchsorted(own, x, "right") / len(own) - np.searchsorted(before, x, "right") / len(before))
            assert r.distance == pytest.approx(apart.max())
        else:
            assert r.distance is None
    assert found[date(2026, 3, 1), "data_1"].distance > 0.7 > found[date(2026, 2, 1), "data_1"].distance


def test_largest_gaps_over_many_ranges(spark):
    jan, feb = date(2026, 1, 1), date(2026, 2, 1)
    rows = [("data_1", float(i // 2), jan, jan, 1) for i in range(200)] + [("data_1", 75.0, feb, feb, 50), ("data_1", 10.0, feb, feb, 50)]
    counted = spark.createDataFrame(rows, "feature string, value double, recorded date, known date, count long")
    (found,) = backtest.largest_gaps(counted, [(feb, "data_1", 200, 100)], 300).collect()
    # Just below 75, 150 of the 200 earlier values lie, but half of the month's.
    assert (found.month, found.feature) == (feb, "data_1") and found.distance == pytest.approx(0.39)
