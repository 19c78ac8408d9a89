"""The service replayed month by month, and its models on samples as they arrive.

A sample has two times: when it was measured (``recorded_at``) and when it arrived
(``ingested_at``). A month's model may only know what was both measured and delivered before
the month began, so that late rows never change it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewright.operators.evaluation import binary_metrics
from pipewright.session import stored, work_dir
from pipewright.sources.samples import FEATURES, distinct_samples, raw_samples, usable_samples
from pipewright.streaming.scores import start_score_stream

#: Months fitted at once.
PARALLEL_FITS = 4
#: Values that one task puts in order.
VALUES_PER_TASK = 2_000_000
SCORED_MONTH = date(2026, 4, 1)


def month_of(time: str | Column) -> Column:
    """First day of the time's month in UTC, whatever the session's time zone."""
    return F.trunc(F.convert_timezone(None, F.lit("UTC"), time), "month")


def clipped_features(rows: DataFrame) -> DataFrame:
    """``rows`` with a vector ``features`` of the five features, each clipped to [-10, 10]."""
    clipped = {f"_clipped_{c}": F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col(c))) for c in FEATURES}
    return VectorAssembler(inputCols=list(clipped), outputCol="features").transform(rows.withColumns(clipped)).drop(*clipped)


def dated_samples(spark: SparkSession, root: str) -> DataFrame:
    """Usable samples as (label, features, month, known): measured in ``month``, and known to models of months after ``known``."""
    rows = usable_samples(spark, root).withColumn("month", month_of("recorded_at"))
    return clipped_features(rows.withColumn("known", month_of(F.greatest("recorded_at", "ingested_at")))).select("label", "features", "month", "known")


def fit_month(samples: DataFrame, month: date) -> LogisticRegressionModel:
    """The unpenalised model of ``month``, from the samples known before it."""
    return LogisticRegression(regParam=0.0, maxIter=500, tol=1e-10).fit(samples.where(F.col("known") < F.lit(month)))


def monthly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Size and ranking quality of each month's model on the samples measured in that month.

    Months without samples, or before which only one label was known, have no row.
    """
    samples = stored(dated_samples(spark, root))
    # A few rows for each month of the data.
    sizes = samples.groupBy("month", "known", "label").count().collect()
    eligible = {}
    for month in sorted({s["month"] for s in sizes}):
        before = [s for s in sizes if s["known"] < month]
        if len({s["label"] for s in before}) == 2:
            eligible[month] = (sum(s["count"] for s in before), sum(s["count"] for s in sizes if s["month"] == month))
    schema = "month date, n_train bigint, n_eval bigint"
    counts = spark.createDataFrame([(m, *n) for m, n in eligible.items()], schema)
    if not eligible:
        return counts.selectExpr("*", "0D AS area_under_roc", "0D AS area_under_pr")
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        models = list(pool.map(lambda month: fit_month(samples, month), eligible))
    weights = spark.createDataFrame(
        [(m, float(model.intercept), [float(w) for w in model.coefficients]) for m, model in zip(eligible, models, strict=True)],
        "month date, intercept double, weights array<double>",
    )
    products = F.zip_with(vector_to_array("features"), "weights", lambda x, w: x * w)
    score = F.aggregate(products, F.col("intercept"), lambda total, product: total + product)
    # One row for each month of the data.
    scored = stored(samples.join(F.broadcast(weights), "month").select("month", "label", score.alias("score")))
    areas = binary_metrics(scored, ["areaUnderROC", "areaUnderPR"], group_cols=["month"])
    areas = areas.groupBy("month").agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in ("areaUnderROC", "areaUnderPR")])
    # With one label only, neither area means anything.
    two_labels = F.col("areaUnderROC").isNotNull()
    return counts.join(areas, "month", "left").select(
        "month", "n_train", "n_eval", F.col("areaUnderROC").alias("area_under_roc"), F.when(two_labels, F.col("areaUnderPR")).alias("area_under_pr")
    )


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature's values of a month lie from those of all samples known before it.

    ``distance`` is the largest difference between the two shares of values up to any number
    (Kolmogorov-Smirnov). Equal values are counted first; each range of values is then put in
    order once for all months, so no task holds all values of a feature.
    """
    rows = distinct_samples(raw_samples(spark, root)).withColumn("known", month_of(F.greatest("recorded_at", "ingested_at")))
    named = F.array(*[F.struct(F.lit(c).alias("feature"), F.when(~F.isnan(c), F.col(c)).alias("value")) for c in FEATURES])
    rows = rows.select(month_of("recorded_at").alias("recorded"), "known", F.inline(named))
    counted = stored(rows.groupBy("feature", "value", "recorded", "known").count())
    # A few rows for each month of the data.
    there = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("count"))), F.lit(0))
    sizes = counted.groupBy("feature", "recorded", "known").agg(F.sum("count").alias("rows"), there.alias("there")).collect()
    totals = []
    for month in sorted({s["recorded"] for s in sizes} - {None}):
        for feature in FEATURES:
            before = [s for s in sizes if s["feature"] == feature and s["known"] and s["known"] < month]
            own = [s for s in sizes if s["feature"] == feature and s["recorded"] == month]
            if before:
                n_month = sum(s["there"] for s in own)
                totals.append((month, feature, sum(s["there"] for s in before), n_month, sum(s["rows"] for s in own) - n_month))
    distances = largest_gaps(counted.where(F.col("value").isNotNull()), [t[:4] for t in totals if t[2] and t[3]], sum(s["there"] for s in sizes))
    report = spark.createDataFrame(totals, "month date, feature string, n_before bigint, n_month bigint, n_missing bigint")
    return report.join(F.broadcast(distances), ["month", "feature"], "left")


def largest_gaps(counted: DataFrame, sides: list[tuple[date, str, int, int]], size: int) -> DataFrame:
    """(month, feature, distance) for ``sides``: month, feature, and the numbers of its earlier values and its own.

    ``counted`` has the ``count`` of up to ``size`` values by ``feature``, ``value``, ``recorded`` and ``known``.
    """
    days = [((month - date(1970, 1, 1)).days, month, *side) for month, *side in sides]

    def gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        table = pa.Table.from_batches(parts) if parts else None
        ordered: dict[str, tuple] = {}
        for day, month, feature, n_before, n_month in days if parts else []:
            if feature not in ordered:
                own = table.filter(pc.equal(table["feature"], feature))
                value, recorded, known, count = (own[c].to_numpy() for c in ("value", "recorded", "known", "count"))
                order = np.argsort(value)
                value = value[order]
                ordered[feature] = value, np.flatnonzero(np.append(value[1:] != value[:-1], len(value) > 0)), recorded[order], known[order], count[order]
            value, last, recorded, known, count = ordered[feature]
            if len(value):
                # Only the last of equal values has all of them up to it.
                before, own = (np.cumsum(count * chosen)[last] for chosen in (known < day, recorded == day))
                apart = before / n_before - own / n_month
                row = {"month": month, "feature": feature, "first": value[0], "low": apart.min(), "high": apart.max(), "before": before[-1], "own": own[-1]}
                yield pa.RecordBatch.from_pylist([row | {"n_before": n_before, "n_month": n_month}])

    numbered = counted.select("feature", "value", F.unix_date("recorded").alias("recorded"), F.unix_date("known").alias("known"), "count")
    tasks = max(counted.sparkSession.sparkContext.defaultParallelism, 1 + size // VALUES_PER_TASK)
    found = numbered.repartitionByRange(tasks, "feature", "value").mapInArrow(
        gaps, "month date, feature string, first double, low double, high double, before long, own long, n_before long, n_month long"
    )
    # One row for each range of values that a month and feature meet.
    earlier = Window.partitionBy("month", "feature").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("before").over(earlier) / F.col("n_before") - F.sum("own").over(earlier) / F.col("n_month"), F.lit(0.0))
    largest = F.greatest(F.abs(F.col("start") + F.col("low")), F.abs(F.col("start") + F.col("high")))
    return found.withColumn("start", start).groupBy("month", "feature").agg(F.max(largest).alias("distance"))


def stream_scored_samples(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Samples that arrived from April 2026 on, scored once each by that month's saved model.

    Model, scores and the stream's progress lie in ``out_dir``; with the same folder, a call goes
    on where the last one stopped: the model isn't fitted again, and only new files are read.
    """
    out = out_dir or work_dir(spark, "stream_scored_samples")
    model = saved_model(spark, root, os.path.join(out, "models"))
    scores = os.path.join(out, "scores")
    # A pattern for the table's own name: a stream takes a folder as it is, but a single file only by pattern.
    source = os.path.join(root, "samples[.]parquet")
    start_score_stream(spark, source, SCORED_MONTH, clipped_features, model, scores, os.path.join(out, "progress")).awaitTermination()
    return spark.read.schema("sample_id bigint, probability double, prediction double").parquet(scores)


def saved_model(spark: SparkSession, root: str, folder: str) -> LogisticRegressionModel:
    """The model of `SCORED_MONTH` saved in ``folder``; fitted and saved first if there is none.

    The table ``ready`` names the saved model once it is whole, so a stop while saving does no harm.
    """
    ready = os.path.join(folder, "ready")
    try:
        path = spark.read.schema("path string").parquet(ready).agg(F.min("path")).first()[0]
    except AnalysisException:
        path = os.path.join(folder, uuid.uuid4().hex)
        fit_month(dated_samples(spark, root), SCORED_MONTH).write().save(path)
        spark.createDataFrame([(path,)], "path string").write.mode("append").parquet(ready)
    return LogisticRegressionModel.load(path)
