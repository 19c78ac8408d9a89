"""Sample preparation jobs: ingest, quality profile, SQL statement stages, and a synthetic
stand-in training table."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.functions.split import key_uniform
from pipewright.jobs.features import TARGET_SPLITS
from pipewright.operators.neighbours import nearest
from pipewright.session import work_dir
from pipewright.sources import samples as S
from pipewright.sources.samples import FEATURES, USABLE_SAMPLES_SQL, usable_samples

# Statements of the SQL statement stage jobs; __THIS__ is the stage's input table.
PROJECTION_STATEMENT = (
    "SELECT *, data_1 * data_2 AS d12, "
    "CASE WHEN weight = 0 THEN NULL ELSE target / weight END AS ratio FROM __THIS__"
)
FILTER_STATEMENT = "SELECT sample_id, grp, weight FROM __THIS__ WHERE weight > 1.0 AND grp IN ('A', 'R')"
GROUPED_STATEMENT = (
    "SELECT dataset, band, count(*) AS n_rows, avg(target) AS mean_target, "
    "CAST(sum(CASE WHEN ingested_at > recorded_at + INTERVAL 1 DAY THEN 1 ELSE 0 END) AS BIGINT) AS n_late "
    "FROM __THIS__ GROUP BY dataset, band"
)
# The rank filter lets Spark keep only the top rows per training set before the shuffle.
WINDOW_TOPK_STATEMENT = (
    "SELECT dataset, CAST(rank AS INT) AS rank, sample_id, target FROM ("
    "SELECT dataset, sample_id, target, row_number() OVER "
    "(PARTITION BY dataset ORDER BY target DESC, sample_id ASC) AS rank "
    "FROM __THIS__ WHERE target IS NOT NULL) WHERE rank <= 3"
)
SYNTH_SEED = 20260101


def ingest_samples(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean training table: declared schema, one row per sample, unusable rows quarantined.

    Writes ``clean`` and ``quarantine`` under ``out_dir`` and returns the written clean table.
    """
    return S.ingest_samples(spark, root, out_dir or work_dir(spark, "ingest_samples"))


def dataset_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per training set: raw rows, distinct samples, repeats, late arrivals, rejects, nulls."""
    raw = S.raw_samples(spark, root)
    per_sample = raw.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("dataset").alias("dataset"),
        F.first(F.col("ingested_at") > F.col("recorded_at") + F.expr("INTERVAL 1 DAY")).alias("late"),
        F.first(S.reject_reason().isNotNull()).alias("rejected"),
        F.first(F.col("grp").isNull()).alias("null_grp"),
        F.first(F.col("target").isNull()).alias("null_target"),
    )

    def flag_count(c: str):
        return F.sum(F.when(F.col(c), 1).otherwise(0)).cast("long").alias(c)

    profile = per_sample.groupBy("dataset").agg(
        F.sum("copies").cast("long").alias("n_raw"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("n_late"),
        F.sum(F.when(F.col("rejected"), 1).otherwise(0)).cast("long").alias("n_rejected"),
        flag_count("null_grp"),
        flag_count("null_target"),
    )
    return profile.select(
        "dataset",
        "n_raw",
        "n_distinct",
        (F.col("n_raw") - F.col("n_distinct")).alias("n_repeated"),
        "n_late",
        "n_rejected",
        "null_grp",
        "null_target",
    )


def label_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """A label for every sample that came without one, from its five nearest labelled samples.

    ``positive_share`` is their share of label 1.0. Neighbours are found approximately
    (`operators.neighbours`); their distances are exact.
    """
    unlabelled = S.distinct_samples(S.raw_samples(spark, root).where(F.col("label").isNull() & S.features_ok()))
    known = usable_samples(spark, root).select("sample_id", "label", *FEATURES)
    found = nearest(unlabelled.select("sample_id", *FEATURES), known, FEATURES, ["sample_id", "label"], k=5)
    total = F.aggregate("near", F.lit(0.0), lambda n, point: n + point["label"])
    return found.select(
        "sample_id",
        F.col("near.sample_id").alias("neighbours"),
        F.col("near.distance").alias("distances"),
        F.when(F.size("near") > 0, total / F.size("near")).alias("positive_share"),
    )


def sql_stage_projection(spark: SparkSession, root: str) -> DataFrame:
    """SQL statement stage adding d12 = data_1 * data_2 and ratio = target / weight."""
    out = SQLTransformer(statement=PROJECTION_STATEMENT).transform(usable_samples(spark, root))
    return out.select("sample_id", "d12", "ratio")


def sql_stage_filter(spark: SparkSession, root: str) -> DataFrame:
    """SQL statement stage keeping rows with weight > 1 in groups A and R."""
    return SQLTransformer(statement=FILTER_STATEMENT).transform(usable_samples(spark, root))


def sql_stage_grouped(spark: SparkSession, root: str) -> DataFrame:
    """Response bands, then rows, mean response and late arrivals per training set and band."""
    rows = usable_samples(spark, root).withColumn("target_b", F.coalesce(F.col("target"), F.lit(float("nan"))))
    banded = Bucketizer(splits=TARGET_SPLITS, inputCol="target_b", outputCol="band", handleInvalid="keep").transform(rows)
    return SQLTransformer(statement=GROUPED_STATEMENT).transform(banded)


def sql_stage_window_topk(spark: SparkSession, root: str) -> DataFrame:
    """SQL statement stage keeping the three highest responses per training set."""
    return SQLTransformer(statement=WINDOW_TOPK_STATEMENT).transform(usable_samples(spark, root))


def _normal(key: str, seed: int):
    """Standard normal draw from the key and seed (Box-Muller on two keyed uniforms)."""
    u1 = F.greatest(key_uniform(key, seed), F.lit(1e-300))
    u2 = key_uniform(key, seed + 7919)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def two_class_gaussian(spark: SparkSession, stats: DataFrame, n: int, p: float, seed: int) -> DataFrame:
    """n rows of label ~ Bernoulli(p) and data_i ~ Normal(mean, sd) of the label.

    Every draw is a function of (row_no, seed) only, so the table is the same on every run
    and every partitioning. ``stats`` has one row per label with mean_i / sd_i columns.
    """
    base = spark.range(n).withColumnRenamed("id", "row_no")
    label = F.when(key_uniform("row_no", seed) < F.lit(p), 1.0).otherwise(0.0)
    rows = base.withColumn("label", label)
    # Two rows, one per label.
    rows = rows.join(F.broadcast(stats), "label")
    cols = [
        (_normal("row_no", seed + 101 * (i + 1)) * F.col(f"sd_{c}") + F.col(f"mean_{c}")).alias(c)
        for i, c in enumerate(FEATURES)
    ]
    return rows.select("row_no", "label", *cols)


def synth_two_class_gaussian(spark: SparkSession, root: str, seed: int = SYNTH_SEED) -> DataFrame:
    """Stand-in two-class Gaussian table with the shares, means and spreads of the usable samples."""
    usable = usable_samples(spark, root)
    stats = usable.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_label"),
        *[F.avg(c).alias(f"mean_{c}") for c in FEATURES],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in FEATURES],
    ).persist()
    counts = {r["label"]: r["n_label"] for r in stats.select("label", "n_label").collect()}
    n = int(sum(counts.values()))
    p = counts.get(1.0, 0) / n if n else 0.0
    out = two_class_gaussian(spark, stats.drop("n_label"), n, p, seed)
    return out


# Reference SQL of the sample jobs.
INGEST_SAMPLES_SQL = USABLE_SAMPLES_SQL

_LATE = "ingested_at > recorded_at + INTERVAL 1 DAY"
_REJECT = "NOT coalesce(label IN (0.0, 1.0)" + "".join(
    f" AND {c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES
) + ", false)"
DATASET_QUALITY_PROFILE_SQL = f"""WITH raw AS (SELECT dataset, count(*) AS n_raw FROM samples GROUP BY dataset),
d AS (SELECT DISTINCT * FROM samples)
SELECT d.dataset, raw.n_raw, count(*) AS n_distinct, raw.n_raw - count(*) AS n_repeated,
       count(*) FILTER (WHERE {_LATE}) AS n_late, count(*) FILTER (WHERE {_REJECT}) AS n_rejected,
       count(*) FILTER (WHERE grp IS NULL) AS null_grp, count(*) FILTER (WHERE target IS NULL) AS null_target
FROM d JOIN raw USING (dataset) GROUP BY d.dataset, raw.n_raw"""

SQL_STAGE_PROJECTION_SQL = f"""WITH u AS ({USABLE_SAMPLES_SQL})
SELECT sample_id, data_1 * data_2 AS d12, CASE WHEN weight = 0 THEN NULL ELSE target / weight END AS ratio FROM u"""

SQL_STAGE_FILTER_SQL = f"""WITH u AS ({USABLE_SAMPLES_SQL})
SELECT sample_id, grp, weight FROM u WHERE weight > 1.0 AND grp IN ('A', 'R')"""

SQL_STAGE_GROUPED_SQL = f"""WITH u AS ({USABLE_SAMPLES_SQL}),
b AS (SELECT *, CASE WHEN target IS NULL OR isnan(target) THEN 4.0 WHEN target < 5 THEN 0.0 WHEN target < 10 THEN 1.0
                     WHEN target < 15 THEN 2.0 ELSE 3.0 END AS band FROM u)
SELECT dataset, band, count(*) AS n_rows, avg(target) AS mean_target, count(*) FILTER (WHERE {_LATE}) AS n_late
FROM b GROUP BY dataset, band"""

SQL_STAGE_WINDOW_TOPK_SQL = f"""WITH u AS ({USABLE_SAMPLES_SQL}),
r AS (SELECT dataset, sample_id, target,
             row_number() OVER (PARTITION BY dataset ORDER BY target DESC, sample_id ASC) AS rank
      FROM u WHERE target IS NOT NULL)
SELECT dataset, CAST(rank AS INTEGER) AS rank, sample_id, target FROM r WHERE rank <= 3"""
