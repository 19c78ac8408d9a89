"""Current-label table kept up to date from a stream of label files.

Two Parquet tables under ``table_dir``, both partitioned by a hash bucket of ``doc_id``:

* ``log``     - every label row applied so far; only ever appended to;
* ``current`` - one row per document: latest label, its time, label counts.

Each micro-batch is appended to the log; then the current rows of the buckets it touches are
recomputed from their log rows, which count once per ``label_id``. Applying a batch twice,
or batches in any order, gives the same current table, so the stream's at-least-once
delivery, or a batch repeated after a stop, still yields exactly one current row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipewright.operators.labels import current_labels
from pipewright.sources.tables import DOC_LABELS

BUCKETS = 64
CURRENT_SCHEMA = "doc_id bigint, label double, labelled_at timestamp, n_labels bigint, n_positive bigint, bucket int"


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")


def upsert_labels(spark: SparkSession, batch: DataFrame, docs: DataFrame, table_dir: str, buckets: int = BUCKETS) -> int:
    """Merge one batch of label rows into the tables; returns the number of touched buckets."""
    rows = (
        batch.where(F.col("label").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select(*DOC_LABELS.fieldNames())
        .withColumn("bucket", _bucket(buckets))
    )
    # At most ``buckets`` values.
    touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
    log_path = os.path.join(table_dir, "log")
    rows.write.mode("append").partitionBy("bucket").parquet(log_path)
    log = spark.read.schema(rows.schema).parquet(log_path).where(F.col("bucket").isin(touched))
    current = current_labels(log.drop("bucket")).withColumn("bucket", _bucket(buckets))
    current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(
        os.path.join(table_dir, "current")
    )
    return len(touched)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-label table: (doc_id, label, labelled_at, n_labels, n_positive)."""
    return spark.read.schema(CURRENT_SCHEMA).parquet(os.path.join(table_dir, "current")).drop("bucket")


def start_label_stream(
    spark: SparkSession, source_dir: str, docs: DataFrame, table_dir: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Stream label files from ``source_dir`` into the current-label table.

    With ``available_now`` the query processes what is there and stops; otherwise it keeps
    running and picks up new files as they land.
    """
    stream = spark.readStream.schema(DOC_LABELS).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda batch, _epoch: upsert_labels(spark, batch, docs, table_dir)).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
