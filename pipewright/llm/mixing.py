"""Mixing sources to target weights, exact to the word.

Every source gets a budget of words. Whole epochs of a source are taken as often as they
fit; the rest of its budget is filled from its documents in hash-random order, by running
sums of their sizes, and cut exactly at the budget.

The random keys split each source into key ranges of a few thousand documents. Sizes are
first summed by range, so a source with a third of all rows is summed, sorted and cut by
many tasks, and only one row for each range meets the other ranges of its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipewright.llm.common import unused_name
from pipewright.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
#: Documents in one key range, about.
RANGE_ROWS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_docs, source_size, target) for sized documents.

    Sources in order of their code points, null last, have the repeating ``weights``. They
    divide ``share`` times all words by weight, but none gets over ``most`` times its own
    size; what is over goes to the others by weight. So with sources in order of size by
    weight, the first ones are at their limit and the others share the rest.
    """
    by_source = sizes.groupBy("source").agg(F.count("*").alias("source_docs"), F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = by_source.withColumn(
        "weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), (position % len(weights)).cast("int"))
    ).withColumn("limit", F.lit(most) * F.col("source_size"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    since = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(since)
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
        .select(
            "source", "source_docs", "source_size",
            F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def random_key(seed: int) -> F.Column:
    """A document's place in the random order of its source, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, key, taken): how many words the mix takes from each document.

    ``size`` is the number of words, 0 for a null text. ``taken`` counts repeats; in every
    source it adds up to the target, rounded to a whole word, so at most one document of a
    source is taken in part. Documents with one key (repeated rows) are taken in order of
    their sizes. The same rows and seed give the same mix.
    """
    sized = stored(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            random_key(seed).alias("key"),
        )
    )
    ranges = max(1, sized.count() // RANGE_ROWS)
    ranged = sized.withColumn("range", F.shiftright(F.shiftright("key", 32) * F.lit(ranges), 31))

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    starts = sums.select(
        F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start")
    )
    targets = source_targets(sized, weights, share, most)
    starts = starts.join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source", "source_docs")

    up_to = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("before", F.sum("size").over(up_to) - F.col("size"))
    placed = summed.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))

    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size")).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("range_start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select("doc_id", "source", "size", "source_size", "target", "key", taken.cast("long").alias("taken"))


def take_mixture(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """``docs`` as the mix takes them: each as often as its epochs ask for, documents without words never.

    Documents stay whole: the one at which a source's budget ends is taken entirely. Each
    source's order is cut at one key, so texts are compared with a row for their source
    and need no shuffle by document.
    """
    own_source, copy, last_key, cuts_column, key = (unused_name(docs, n) for n in ("_source", "_copies", "_last_key", "_cuts", "_key"))
    mixed = mix_sources(docs, seed=seed, **options).where(F.col("taken") > 0)
    copies = F.ceil(F.col("taken") / F.col("size"))
    most_copies = mixed.groupBy(F.col("source").alias(own_source), copies.alias(copy)).agg(F.max("key").alias(last_key))
    cuts = most_copies.groupBy(own_source).agg(F.collect_list(F.struct(copy, last_key)).alias(cuts_column))
    worded = docs.where(F.regexp_like("text", F.lit(WORD)))
    joined = worded.withColumn(key, random_key(seed)).join(stored(cuts), F.col("source").eqNullSafe(F.col(own_source)))
    # Later keys have fewer copies: the count is the largest one whose last key isn't passed.
    reached = F.filter(cuts_column, lambda c: c[last_key] >= F.col(key))
    times = F.coalesce(F.array_max(F.transform(reached, lambda c: c[copy])), F.lit(0))
    return joined.withColumn(copy, F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select(*docs.columns)
