"""Scores of samples as they arrive, each sample once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipewright.sources.samples import features_ok
from pipewright.sources.tables import SAMPLES

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_score_stream(
    spark: SparkSession,
    source: str,
    since: date,
    prepare: Callable[[DataFrame], DataFrame],
    model: LogisticRegressionModel,
    out_dir: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score the sample files of ``source`` that arrived from ``since`` (UTC) on into ``out_dir``.

    The stream remembers the ids that it has scored, so a sample delivered again, in whatever
    batch, isn't scored again; the ids lie in RocksDB, outside the executors' heap. After a
    stop, a stream with the same ``checkpoint_location`` goes on behind the last whole batch,
    and the file sink ignores what a broken one left.
    """
    # A session of its own, as the state store's kind is a setting of the whole session.
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Each task's store then takes only the disk space that its ids need.
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    arrived = F.convert_timezone(None, F.lit("UTC"), "ingested_at") >= F.lit(since).cast("timestamp_ntz")
    rows = own.readStream.schema(SAMPLES).parquet(source).where(arrived & features_ok())
    scored = model.transform(prepare(rows.dropDuplicates(["sample_id"])))
    probability = vector_to_array("probability")[1]
    result = scored.select("sample_id", probability.alias("probability"), F.when(probability > 0.5, 1.0).otherwise(0.0).alias("prediction"))
    writer = result.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)
