"""From raw documents to token ids, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a table; `run` writes every stage's
result as Parquet and reads it back as the next one's documents, so a stage that fails can
be run again on what the one before it left. All stages but the last return the columns of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.llm import byte_bpe, language, mixing, near_copies, personal_data
from pipewright.llm.queries import RANKS_FILE, documents, tokenizer_file
from pipewright.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language; name the language of unlabelled ones."""
    path = tokenizer_file(RANKS_FILE)
    return language.keep_identified(docs, language.fit_languages(docs, path), path)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its share of the mix asks for."""
    return mixing.take_mixture(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, text): token ids, and the text decoded from them."""
    decoded = byte_bpe.round_trip(docs, tokenizer_file(RANKS_FILE))
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, "ids", F.col("bytes").cast("string").alias("text"))


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("token ids", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
