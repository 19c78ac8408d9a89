"""Corpus jobs over the tables of a data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.llm import (
    byte_bpe,
    filter_audit,
    language,
    leaks,
    licenses,
    mixing,
    near_copies,
    personal_data,
    repeated_text,
    similar_vectors,
    token_files,
    top_k,
    whitening,
)
from pipewright.session import work_dir

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the bytes decoded from them, as digests."""
    decoded = byte_bpe.round_trip(documents(spark, data_dir), tokenizer_file(RANKS_FILE))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document; the digest covers email, ip, card and phone."""
    found = personal_data.personal_data_spans(documents(spark, data_dir))
    base = personal_data.KINDS[:4]

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document; ``base`` columns cover three short notices, word for word."""
    found = licenses.license_notices(documents(spark, data_dir))
    phrases = [n.phrase for n in licenses.NOTICES[:3]]
    exact = F.filter("places", lambda p: p["phrase"].isin(*phrases) & (p["edits"] == 0))

    def labels(places: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    likeness = F.transform("places", lambda p: 1 - p["edits"] / F.length(p["phrase"]))
    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.transform("exact", lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform("exact", lambda p: p["start"])).alias("last_word"),
        labels(F.col("exact")).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).cast("double").alias("score"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, 1.5 times the corpus in size, takes from each document."""
    mixed = mixing.mix_sources(documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products among all embeddings for every fiftieth one."""
    return top_k.top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    path = tokenizer_file(RANKS_FILE)
    model = language.fit_languages(docs.where(~held_out), path)
    return language.identify_languages(docs, model, path).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place and checksum in the corpus's token files, read back from them."""
    folder = work_dir(spark, "token_files")
    files = token_files.write_token_files(documents(spark, data_dir), tokenizer_file(TOKENIZER_FILE), folder)
    return token_files.read_token_files(spark, folder, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_copies.near_copies(documents(spark, data_dir), width=2)


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return similar_vectors.similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that start earlier in the corpus."""
    left = repeated_text.remove_repeated_text(documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the sixteen leading components of all distinct ones, one row for each component."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = whitening.fit_whitening(embeddings)
    rows = whitening.whiten(embeddings, model) if model else embeddings.where("false").selectExpr("vec_id", "0L AS deviation", "array(0D) AS whitened")
    shares = (model.variances / model.total_variance).tolist() if model and model.total_variance else []
    along = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return along.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares or [0.0]), F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in every document, by common runs of ten words."""
    found = leaks.find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.array_compact(F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))))
    return found.withColumn("items", items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five cleaning filters removes in each of their 120 orders, by language."""
    return filter_audit.audit_filters(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
