"""Metric jobs: fixed scores and rules evaluated against the usable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.functions.split import in_first_part
from pipewright.operators import evaluation as E
from pipewright.operators import ranking
from pipewright.sources.samples import USABLE_SAMPLES_SQL, usable_samples

# Seed and share of the repeatable train/evaluation split.
SPLIT_SEED = 123456
TRAIN_RATIO = 0.7


def _fixed_score(spark: SparkSession, root: str) -> DataFrame:
    rows = usable_samples(spark, root)
    return rows.select((F.col("data_1") + F.col("data_2") + F.col("data_3")).alias("score"), "label", F.lit(0).alias("_all"))


def binary_auc_roc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve of data_1 + data_2 + data_3 against the label."""
    roc = ranking.area_under_roc(_fixed_score(spark, root), ["_all"], "score", "label")
    return roc.select(F.lit("areaUnderROC").alias("metric"), "value", "n_pos", "n_neg")


def binary_auc_pr(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the precision-recall curve of the same score."""
    pr = ranking.area_under_pr(_fixed_score(spark, root), ["_all"], "score", "label")
    return pr.select(F.lit("areaUnderPR").alias("metric"), "value")


def three_class_label(target: str = "target"):
    """0 below 9, 1 from 9 to 11, 2 above 11."""
    t = F.col(target)
    return F.when(t < 9, 0.0).when(t <= 11, 1.0).otherwise(2.0)


def multiclass_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall, F1 of a fixed three-class rule on data_1."""
    rows = usable_samples(spark, root).where(F.col("target").isNotNull())
    d1 = F.col("data_1")
    scored = rows.select(
        three_class_label().alias("label"),
        F.when(d1 < -0.5, 0.0).when(d1 <= 0.5, 1.0).otherwise(2.0).alias("prediction"),
    )
    return E.multiclass_metrics(scored)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """mse, rmse, r2 and mae of the fixed formula 10 + 2 d1 - d2 + 0.5 d3 against the response."""
    rows = usable_samples(spark, root).where(F.col("target").isNotNull())
    pred = F.lit(10.0) + 2 * F.col("data_1") - F.col("data_2") + 0.5 * F.col("data_3")
    return E.regression_metrics(rows.select(F.col("target").alias("label"), pred.alias("prediction")))


def keyed_split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and positive rates of the two sides of the repeatable 0.7 / 0.3 split."""
    rows = usable_samples(spark, root)
    side = F.when(in_first_part("sample_id", TRAIN_RATIO, SPLIT_SEED), "train").otherwise("eval")
    return rows.groupBy(side.alias("side")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.avg("label").alias("positive_rate")
    )


# Reference SQL of the metric jobs.
_SCORED = f"WITH u AS ({USABLE_SAMPLES_SQL}), s AS (SELECT data_1 + data_2 + data_3 AS score, label FROM u)"

BINARY_AUC_ROC_SQL = f"""{_SCORED},
r AS (SELECT label, rank() OVER (ORDER BY score) AS rk, count(*) OVER (PARTITION BY score) AS c FROM s),
t AS (SELECT sum(CASE WHEN label = 1 THEN rk + (c - 1) / 2.0 ELSE 0 END) AS rpos,
             count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn FROM r)
SELECT 'areaUnderROC' AS metric, (rpos - np * (np + 1) / 2.0) / (np * nn) AS value, np AS n_pos, nn AS n_neg FROM t"""

BINARY_AUC_PR_SQL = f"""{_SCORED},
g AS (SELECT score, sum(label) AS pos, count(*) - sum(label) AS neg FROM s GROUP BY score),
c AS (SELECT score, pos, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM g),
p AS (SELECT pos, tp / (tp + fp) AS prec, lag(tp / (tp + fp)) OVER (ORDER BY score DESC) AS prev FROM c)
SELECT 'areaUnderPR' AS metric, sum(pos / (SELECT sum(pos) FROM g) * (prec + coalesce(prev, prec)) / 2) AS value FROM p"""

MULTICLASS_METRICS_SQL = f"""WITH u AS ({USABLE_SAMPLES_SQL}),
s AS (SELECT CASE WHEN target < 9 THEN 0 WHEN target <= 11 THEN 1 ELSE 2 END AS k,
             CASE WHEN data_1 < -0.5 THEN 0 WHEN data_1 <= 0.5 THEN 1 ELSE 2 END AS p
      FROM u WHERE target IS NOT NULL),
cls AS (SELECT k AS c FROM s UNION SELECT p FROM s),
pc AS (SELECT c, (SELECT count(*) FROM s WHERE k = c) AS n_c, (SELECT count(*) FROM s WHERE p = c) AS pred_c,
              (SELECT count(*) FROM s WHERE k = c AND p = c) AS tp FROM cls),
m AS (SELECT c, n_c, tp, CASE WHEN pred_c > 0 THEN tp / pred_c ELSE 0 END AS prec,
             CASE WHEN n_c > 0 THEN tp / n_c ELSE 0 END AS rec FROM pc),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM m),
n AS (SELECT count(*) AS n FROM s)
SELECT 'accuracy' AS metric, sum(tp) / (SELECT n FROM n) AS value FROM f
UNION ALL SELECT 'weightedPrecision', sum(n_c * prec) / (SELECT n FROM n) FROM f
UNION ALL SELECT 'weightedRecall', sum(n_c * rec) / (SELECT n FROM n) FROM f
UNION ALL SELECT 'f1', sum(n_c * f1) / (SELECT n FROM n) FROM f"""

REGRESSION_METRICS_SQL = f"""WITH u AS ({USABLE_SAMPLES_SQL}),
e AS (SELECT target, 10 + 2 * data_1 - data_2 + 0.5 * data_3 - target AS err FROM u WHERE target IS NOT NULL),
a AS (SELECT avg(err * err) AS mse, avg(abs(err)) AS mae, sum(err * err) AS sse, var_pop(target) * count(*) AS sst FROM e)
SELECT 'mse' AS metric, mse AS value FROM a
UNION ALL SELECT 'rmse', sqrt(mse) FROM a
UNION ALL SELECT 'r2', 1 - sse / sst FROM a
UNION ALL SELECT 'mae', mae FROM a"""
