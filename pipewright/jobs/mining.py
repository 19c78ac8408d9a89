"""Basket mining (FP-growth) and recommendation (ALS) jobs over ``baskets`` and ``ratings``."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.session import checkpoint_dir, stored, work_dir
from pipewright.sources.tables import read_table

SEED = 2024
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.3
TOP_ITEMS = 10
#: Ratings from this day (UTC) on measure the settings of a model.
NEWEST_FROM = date(2026, 6, 1)
#: Settings fitted at once.
PARALLEL_FITS = 3


def _baskets(spark: SparkSession, root: str) -> DataFrame:
    """Baskets with items, repeated items within a basket removed (empty baskets kept)."""
    rows = read_table(spark, root, "baskets").where(F.col("items").isNotNull())
    return rows.select("basket_id", "user_id", F.array_distinct("items").alias("items"))


def basket_model(spark: SparkSession, root: str) -> FPGrowthModel:
    baskets = _baskets(spark, root)
    parts = spark.sparkContext.defaultParallelism
    fp = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE, numPartitions=parts)
    return fp.fit(baskets.select("basket_id", "items"))


def basket_frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Item sets contained in at least 1% of baskets, with their basket counts."""
    sets = basket_model(spark, root).freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").cast("long"))


def basket_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules antecedent => one item with confidence at least 0.3, with lift and support."""
    rules = basket_model(spark, root).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
        "support",
    )


def basket_rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per basket, consequents of the rules it satisfies that it does not already hold.

    The rules stay a table: a basket meets those whose first item it holds.
    """
    baskets = _baskets(spark, root).select("basket_id", "items")
    rules = basket_association_rules(spark, root).select("antecedent", "consequent", F.col("antecedent")[0].alias("item"))
    met = baskets.select("items").distinct().select("items", F.explode("items").alias("item")).join(rules, "item")
    met = met.where(F.size(F.array_except("antecedent", "items")) == 0).groupBy("items").agg(F.collect_set("consequent").alias("found"))
    predicted = F.array_sort(F.array_except("found", "items"))
    return baskets.join(stored(met), "items", "left").select(
        "basket_id", F.coalesce(predicted, F.array().cast("array<string>")).alias("predicted")
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Latest rating per (user, item) (ties: larger rating_id), kept when within [0.5, 5.0].

    The latest row is chosen by an aggregation, so a very active user or item is combined
    partially before the shuffle.
    """
    latest = ratings.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating_id", "rating")).alias("_r"))
    rating = F.col("_r.rating")
    return latest.select("user_id", "item_id", rating.alias("rating"), F.col("_r.rated_at").alias("rated_at")).where(
        rating.isNotNull() & ~F.isnan(rating) & (rating >= 0.5) & (rating <= 5.0)
    )


def explicit_model(spark: SparkSession, clean: DataFrame, rank: int = 10, reg_param: float = 0.1) -> ALSModel:
    checkpoint_dir(spark)
    blocks = max(2, spark.sparkContext.defaultParallelism)
    als = ALS(
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        rank=rank,
        maxIter=10,
        regParam=reg_param,
        nonnegative=False,
        implicitPrefs=False,
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=5,
        seed=SEED,
    )
    return als.fit(clean)


def als_explicit_scores(spark: SparkSession, root: str) -> DataFrame:
    """Explicit factor model of the cleaned ratings; prediction for every known pair."""
    clean = clean_ratings(read_table(spark, root, "ratings")).persist()
    model = explicit_model(spark, clean)
    return model.transform(clean).select("user_id", "item_id", "rating", F.col("prediction").cast("float"))


def tune_recommender(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Error of each setting of the explicit model on the newest ratings, learned from the older ones.

    Ratings are factorised less their mean, so that users and items with few of them are scored near
    the mean and not near 0. Those of users or items without an older rating can't be scored and are
    counted apart. The best setting is fitted again on all ratings and written to ``out_dir`` (else
    a new folder): factors to ``model``, the mean to the table ``mean_rating``.
    """
    clean = stored(clean_ratings(read_table(spark, root, "ratings")))
    newest = F.convert_timezone(None, F.lit("UTC"), "rated_at") >= F.lit(NEWEST_FROM).cast("timestamp_ntz")
    older, newer = stored(clean.where(~newest)), stored(clean.where(newest))
    n_newer, older_mean, mean = newer.count(), older.agg(F.avg("rating")).first()[0], clean.agg(F.avg("rating")).first()[0]

    def centred_model(ratings: DataFrame, mean: float, setting: tuple[int, float]) -> ALSModel:
        return explicit_model(spark, ratings.withColumn("rating", F.col("rating") - mean), *setting)

    def error_of(setting: tuple[int, float]) -> tuple[int, float | None]:
        scored = centred_model(older, older_mean, setting).transform(newer)
        error = F.col("prediction") + older_mean - F.col("rating")
        found = scored.agg(F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse")).first()
        return found["n"], found["rmse"]

    settings = [(rank, reg_param) for rank in (5, 10) for reg_param in (0.01, 0.1, 1.0)]
    found: list[tuple[int, float | None]] = [(0, None)] * len(settings)
    if older_mean is not None:
        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            found = list(pool.map(error_of, settings))
    # The first of equal errors: settings are in the order that breaks ties.
    best = min(range(len(settings)), key=lambda i: float("inf") if found[i][1] is None else found[i][1])
    if mean is not None:
        out = out_dir or work_dir(spark, "tune_recommender")
        centred_model(clean, mean, settings[best]).write().save(os.path.join(out, "model"))
        spark.createDataFrame([(mean,)], "mean_rating double").write.parquet(os.path.join(out, "mean_rating"))
    report = [(*setting, rmse, i == best, n, n_newer - n) for i, (setting, (n, rmse)) in enumerate(zip(settings, found, strict=True))]
    return spark.createDataFrame(report, "rank int, reg_param double, rmse double, is_best boolean, n_scored bigint, n_cold bigint")


def _ranked(recs: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, item_id, score): candidates ordered by score, then smaller item id."""
    ordered = F.array_sort(
        F.transform("recommendations", lambda r: F.struct((-r["rating"]).alias("k"), r["item_id"].alias("item_id"), r["rating"].alias("score")))
    )
    top = recs.select("user_id", F.slice(ordered, 1, k).alias("recs"))
    return top.select("user_id", F.posexplode("recs").alias("pos", "r")).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.item_id").alias("item_id"),
        F.col("r.score").cast("float").alias("score"),
    )


def top_items(model: ALSModel, k: int) -> DataFrame:
    """Exact top ``k`` items per user, ties broken by smaller item id.

    ``recommendForAllUsers`` ranks blocks of users against blocks of items and keeps the best
    per user. One spare candidate shows where the cut is clean (the spare scores strictly
    below the k-th); users with a tie across the cut are re-ranked over the whole catalogue,
    which is bounded by the number of items, so no tied item is left out arbitrarily.
    """
    recs = model.recommendForAllUsers(k + 1).persist()
    kth = F.try_element_at(F.array_sort(F.transform("recommendations", lambda r: -r["rating"])), F.lit(k))
    spare = F.try_element_at(F.array_sort(F.transform("recommendations", lambda r: -r["rating"])), F.lit(k + 1))
    tied = F.coalesce(kth == spare, F.lit(False))
    clean = recs.where(~tied)
    ambiguous = recs.where(tied).select("user_id")
    n_items = model.itemFactors.count()
    full = model.recommendForUserSubset(ambiguous, n_items)
    return _ranked(clean, k).unionByName(_ranked(full, k))


def als_top_items_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest-scoring items per user from the explicit model (ties: smaller item_id)."""
    clean = clean_ratings(read_table(spark, root, "ratings")).persist()
    return top_items(explicit_model(spark, clean), TOP_ITEMS)


def basket_feedback(baskets: DataFrame) -> DataFrame:
    """(user_id, item_id, n_baskets): baskets of the user holding the item; item id from the sku code."""
    items = baskets.where(F.col("items").isNotNull()).select(
        "user_id", "basket_id", F.explode(F.array_distinct("items")).alias("sku")
    )
    item_id = F.regexp_extract("sku", "([0-9]+)$", 1).cast("int")
    return (
        items.select("user_id", item_id.alias("item_id"))
        .where(F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n_baskets"))
    )


def als_implicit_scores(spark: SparkSession, root: str) -> DataFrame:
    """Implicit factor model of basket purchase counts; preference score per bought pair."""
    checkpoint_dir(spark)
    feedback = basket_feedback(read_table(spark, root, "baskets")).persist()
    blocks = max(2, spark.sparkContext.defaultParallelism)
    als = ALS(
        userCol="user_id",
        itemCol="item_id",
        ratingCol="n_baskets",
        rank=10,
        maxIter=10,
        regParam=0.1,
        alpha=1.0,
        implicitPrefs=True,
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=5,
        seed=SEED,
    )
    model = als.fit(feedback)
    return model.transform(feedback).select("user_id", "item_id", "n_baskets", F.col("prediction").cast("float").alias("score"))
