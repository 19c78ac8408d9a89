"""Classifiers of the catalogue compared on one hold-out, and calibrated scores of one that gives no probabilities."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.functions.split import fold_of, in_first_part
from pipewright.jobs.backtest import clipped_features
from pipewright.jobs.training import PARALLEL_FITS, SPLIT_SEED, TRAIN_RATIO
from pipewright.operators.evaluation import binary_metrics
from pipewright.session import checkpoint_dir, stored, work_dir
from pipewright.sources.samples import FEATURES, usable_samples

SEED = 2024
CALIBRATION_FOLDS = 3
#: Rows in one partition of the training table, about.
PARTITION_ROWS = 500_000


def learners() -> dict:
    """Binary classifiers with their default settings, by name."""
    stages = [
        DecisionTreeClassifier(seed=SEED),
        GBTClassifier(seed=SEED),
        LinearSVC(),
        LogisticRegression(),
        MultilayerPerceptronClassifier(layers=[len(FEATURES), 10, 2], seed=SEED),
        RandomForestClassifier(seed=SEED),
    ]
    return {type(stage).__name__: stage for stage in stages}


def learner_comparison(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each learner's exact areas and accuracy on the same held-out samples, the best one marked.

    The best learner by area under ROC is fitted again on all usable samples and saved as
    ``best_model`` in ``out_dir`` (else a new folder). No rows without samples to train on;
    without both labels among the held-out ones the areas are null and the first name wins.
    """
    checkpoint_dir(spark)  # boosted trees cut their lineage there
    rows = clipped_features(usable_samples(spark, root)).withColumn("train", in_first_part("sample_id", TRAIN_RATIO, SPLIT_SEED))
    rows = stored(rows.select("sample_id", "label", "features", "train"))
    sizes = {r["train"]: r["count"] for r in rows.groupBy("train").count().collect()}
    n_train, n_eval = sizes.get(True, 0), sizes.get(False, 0)
    # Trees draw their samples by a row's place: a fixed order makes reruns agree.
    parts = 1 + (n_train + n_eval) // PARTITION_ROWS
    rows = stored(rows.repartition(parts, "sample_id").sortWithinPartitions("sample_id"))
    schema = "learner string, area_under_roc double, area_under_pr double, accuracy double, is_best boolean, n_train bigint, n_eval bigint"
    if not n_train:
        return spark.createDataFrame([], schema)
    train, held_out = rows.where("train"), rows.where("NOT train")

    def scored(item: tuple) -> DataFrame:
        name, learner = item
        result = learner.fit(train).transform(held_out)
        score = vector_to_array("probability" if "probability" in result.columns else "rawPrediction")[1]
        return result.select(F.lit(name).alias("learner"), "label", score.alias("score"), (F.col("prediction") == F.col("label")).alias("right"))

    known = learners()
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        scores = stored(reduce(DataFrame.unionByName, pool.map(scored, known.items())))
    # A few rows for each learner.
    areas = {(r["learner"], r["metric"]): r["value"] for r in binary_metrics(scores, ["areaUnderROC", "areaUnderPR"], group_cols=["learner"]).collect()}
    accuracy = dict(scores.groupBy("learner").agg(F.avg(F.col("right").cast("double"))).collect())
    roc = {name: areas.get((name, "areaUnderROC")) for name in known}
    best = min(known, key=lambda name: (-(roc[name] or 0.0), name))
    refitted = PipelineModel([known[best].fit(rows)])  # as a pipeline, one reader loads any of them
    refitted.write().save(os.path.join(out_dir or work_dir(spark, "learner_comparison"), "best_model"))
    report = [
        (name, roc[name], areas.get((name, "areaUnderPR")) if roc[name] is not None else None, accuracy.get(name), name == best, n_train, n_eval)
        for name in known
    ]
    return spark.createDataFrame(report, schema)


def calibrated_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every usable sample's support-vector score and the probability that it stands for.

    Samples are dealt to three folds. For each one, the classifier learns from the next fold and
    the rising function from its scores to probabilities from the one after that, so neither
    has seen the samples that they judge. Both are null if one of those folds is empty.
    """
    rows = clipped_features(usable_samples(spark, root)).withColumn("fold", fold_of("sample_id", CALIBRATION_FOLDS))
    rows = stored(rows.select("sample_id", "label", "fold", "features"))
    there = {r["fold"] for r in rows.select("fold").distinct().collect()}

    def judged(fold: int) -> DataFrame:
        own = rows.where(F.col("fold") == fold)
        learn, calibrate = (fold + 1) % CALIBRATION_FOLDS, (fold + 2) % CALIBRATION_FOLDS
        if not {learn, calibrate} <= there:
            return own.select("sample_id", "label", "fold", F.lit(None).cast("double").alias("score"), F.lit(None).cast("double").alias("probability"))
        model = LinearSVC(regParam=0.01, maxIter=1000, tol=1e-9).fit(rows.where(F.col("fold") == learn))
        scored = model.transform(rows.where(F.col("fold").isin(fold, calibrate))).withColumn("score", vector_to_array("rawPrediction")[1])
        # Equal scores count as one point, so that a very common one doesn't fill a task.
        points = scored.where(F.col("fold") == calibrate).groupBy("score").agg(F.avg("label").alias("share"), F.count("*").cast("double").alias("n"))
        rising = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n", predictionCol="probability").fit(points)
        return rising.transform(scored.where(F.col("fold") == fold)).select("sample_id", "label", "fold", "score", "probability")

    with ThreadPoolExecutor(CALIBRATION_FOLDS) as pool:
        return reduce(DataFrame.unionByName, pool.map(judged, range(CALIBRATION_FOLDS)))
