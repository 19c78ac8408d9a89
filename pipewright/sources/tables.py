"""Declared schemas of the service's raw tables and a reader that enforces them.

Reading with a declared schema (never inference) keeps every job's plan stable and lets
the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("data_1", T.DoubleType()),
        T.StructField("data_2", T.DoubleType()),
        T.StructField("data_3", T.DoubleType()),
        T.StructField("data_4", T.DoubleType()),
        T.StructField("data_5", T.DoubleType()),
        T.StructField("grp", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("target", T.DoubleType()),
    ]
)

DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

DOC_LABELS = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("labeller", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("rating_id", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

BASKETS = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("closed_at", T.TimestampType()),
    ]
)

SURVIVAL = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("x_1", T.DoubleType()),
        T.StructField("x_2", T.DoubleType()),
        T.StructField("x_3", T.DoubleType()),
        T.StructField("time_to_event", T.DoubleType()),
        T.StructField("censor", T.DoubleType()),
        T.StructField("observed_at", T.TimestampType()),
    ]
)

PIPELINE_SPECS = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

STRATEGY_SPECS = T.StructType(
    [
        T.StructField("strategy_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "samples": SAMPLES,
    "docs": DOCS,
    "doc_labels": DOC_LABELS,
    "ratings": RATINGS,
    "baskets": BASKETS,
    "survival": SURVIVAL,
    "pipeline_specs": PIPELINE_SPECS,
    "strategy_specs": STRATEGY_SPECS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; known tables use their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
