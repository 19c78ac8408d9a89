"""Labelled samples: repeated deliveries, usable rows, quarantine and the clean table.

A sample is usable when its label is 0.0 or 1.0 and its five features are present and
not NaN. Repeated deliveries carry the same ``sample_id`` and are identical, so one copy
per id is kept; the id is close to unique, so the de-duplicating shuffle never skews.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.session import stored
from pipewright.sources.tables import SAMPLES, read_table

#: Repeated ids that are sent to every task.
MOST_REPEATED = 2_000_000
FEATURES = ["data_1", "data_2", "data_3", "data_4", "data_5"]


def raw_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "samples")


def distinct_samples(raw: DataFrame) -> DataFrame:
    """One row per sample_id (copies are identical in every column)."""
    return raw.dropDuplicates(["sample_id"])


def distinct_by_id(raw: DataFrame) -> DataFrame:
    """Like `distinct_samples`, for one pass over wide rows: while few ids repeat, only their rows are shuffled whole."""
    repeated = stored(raw.groupBy("sample_id").count().where("count > 1").select("sample_id", F.lit(True).alias("_again")))
    if repeated.count() > MOST_REPEATED:
        return distinct_samples(raw)
    marked = raw.join(F.broadcast(repeated), "sample_id", "left")
    single = F.col("_again").isNull() & F.col("sample_id").isNotNull()
    return marked.where(single).unionByName(distinct_samples(marked.where(~single))).drop("_again")


def label_ok() -> Column:
    return F.col("label").isin(0.0, 1.0) & ~F.isnan("label")


def features_ok(cols: list[str] = FEATURES) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return cond


def reject_reason() -> Column:
    """'label' when the label is unusable, else 'feature' when a feature is; null if usable."""
    return (
        F.when(~F.coalesce(label_ok(), F.lit(False)), F.lit("label"))
        .when(~F.coalesce(features_ok(), F.lit(False)), F.lit("feature"))
        .otherwise(F.lit(None).cast("string"))
    )


def usable_from_raw(raw: DataFrame) -> DataFrame:
    """Usable samples from the raw table, all columns kept.

    Copies of a sample are identical, so the usability test runs before the de-duplication:
    it reaches the Parquet scan, and rejected rows never enter the shuffle.
    """
    return distinct_samples(raw.where(label_ok() & features_ok()))


def usable_samples(spark: SparkSession, root: str) -> DataFrame:
    return usable_from_raw(raw_samples(spark, root))


def ingest_samples(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Read raw samples, drop repeated deliveries, split clean rows from quarantined ones.

    Writes ``out_dir/clean`` (the usable samples, every column as delivered) and
    ``out_dir/quarantine`` (sample_id, reason) as Parquet, and returns the clean table
    read back from storage, so later stages start from the written data.
    """
    judged = distinct_samples(raw_samples(spark, root)).withColumn("_reason", reject_reason())
    judged = judged.persist()
    try:
        clean = judged.where(F.col("_reason").isNull()).select(*SAMPLES.fieldNames())
        quarantine = judged.where(F.col("_reason").isNotNull()).select("sample_id", F.col("_reason").alias("reason"))
        clean_path = os.path.join(out_dir, "clean")
        quarantine_path = os.path.join(out_dir, "quarantine")
        clean.write.mode("overwrite").parquet(clean_path)
        quarantine.write.mode("overwrite").parquet(quarantine_path)
    finally:
        judged.unpersist()
    return spark.read.schema(SAMPLES).parquet(clean_path)


# Reference SQL (DuckDB dialect, tables as views under their names) for the same row sets.
DISTINCT_SAMPLES_SQL = "SELECT DISTINCT * FROM samples"
USABLE_SAMPLES_SQL = (
    "SELECT DISTINCT * FROM samples WHERE label IN (0.0, 1.0)"
    + "".join(f" AND {c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES)
)
