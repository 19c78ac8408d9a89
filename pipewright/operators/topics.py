"""Latent Dirichlet allocation by expectation maximisation, in passes over all documents.

The model and its priors are those of ``LDA(optimizer="em")``. That optimizer moves each
document's mixture by one step in every iteration and so takes hundreds of them. Here a pass
first finds each document's best mixture for the topics of the last pass, so that tens of passes
do, and nothing has to be kept for a document between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counts that the priors add to each term of a topic, and to all topics of a document together.
TERM_PRIOR, MIXTURE_PRIOR = 0.1, 50.0
#: A mixture is found when a step changes no share by more.
LAST_STEP = 1e-4
#: Terms of documents that are worked on at once, unless a single document has more.
TERMS_AT_ONCE = 500_000


def _chances(weights: np.ndarray) -> np.ndarray:
    """Probability of each term in each topic, from a row of expected counts for each topic."""
    return (weights + TERM_PRIOR) / (weights + TERM_PRIOR).sum(axis=1, keepdims=True)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(ids, first place of each document, terms, counts) of documents with up to `TERMS_AT_ONCE` terms together."""
    for batch in batches:
        ids, terms, counts = batch.columns
        ends = np.cumsum(terms.value_lengths().to_numpy())
        first = 0
        while first < len(ids):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + TERMS_AT_ONCE, "right")))
            own = slice(first, last)
            starts = np.append(before, ends[own][:-1]) - before
            yield ids[own].to_numpy(), starts, terms[own].flatten().to_numpy(), counts[own].flatten().to_numpy()
            first = last


def _best_mixtures(starts: np.ndarray, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each document's most probable mixture; ``chances`` has a column for each of its terms."""
    k = len(chances)
    prior = MIXTURE_PRIOR / k
    found = np.full((k, len(starts)), 1 / k)
    sizes = np.diff(starts, append=len(counts))
    going, mixtures, totals = np.arange(len(starts)), found.copy(), np.add.reduceat(counts, starts) + MIXTURE_PRIOR
    while len(going):
        shares = counts / (chances * np.repeat(mixtures, sizes, axis=1)).sum(axis=0)
        new = (mixtures * np.add.reduceat(chances * shares, starts, axis=1) + prior) / totals
        more = np.abs(new - mixtures).max(axis=0) > LAST_STEP
        mixtures = found[:, going] = new
        # Documents that are done are left out once they are the larger part.
        if 2 * more.sum() < len(going):
            kept = np.repeat(more, sizes)
            chances, counts = chances[:, kept], counts[kept]
            going, mixtures, totals, sizes = going[more], mixtures[:, more], totals[more], sizes[more]
            starts = np.cumsum(sizes) - sizes
    return found


def _expected(documents: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Expected counts of each term in each topic, and the log-likelihood with its priors, for the topics ``weights``."""
    k, size = weights.shape
    chances = _chances(weights)
    names = [f"v{i}" for i in range(k)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1))
        for _, starts, terms, counts in _documents(batches):
            own = chances[:, terms]
            mixtures = _best_mixtures(starts, own, counts)
            own *= np.repeat(mixtures, np.diff(starts, append=len(counts)), axis=1)
            total = own.sum(axis=0)
            own *= counts / total
            for topic in range(k):
                sums[topic, :size] += np.bincount(terms, own[topic], size)
            sums[0, size] += counts @ np.log(total) + MIXTURE_PRIOR / k * np.log(mixtures).sum()
        there = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(there), *(pa.array(row[there]) for row in sums)], names=["item", *names])

    found = documents.mapInArrow(partial, ", ".join(["item long", *(f"{n} double" for n in names)]))
    # One row for each term of the vocabulary, whose size is limited.
    table = found.groupBy("item").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    sums = np.zeros((k, size + 1))
    sums[:, table["item"].to_numpy()] = [table[n].to_numpy() for n in names]
    return sums[:, :size], sums[0, size] + TERM_PRIOR * np.log(chances).sum()


def _arrays(counts: DataFrame) -> DataFrame:
    vector = F.unwrap_udt("tf")
    return counts.select("doc_id", vector["indices"].alias("terms"), vector["values"].alias("counts"))


def fit_topics(counts: DataFrame, terms: list[str], k: int, span: int, gain: float, seed: int) -> np.ndarray:
    """Expected count of each term in each of ``k`` topics, a row for each topic.

    ``counts`` has a sparse vector ``tf`` over ``terms`` for each document, none of them empty. The fit
    ends when the last ``span`` passes together raised the log-likelihood by no more than its share ``gain``.
    """
    # Each task gives a number for every term and topic, so there are no more tasks than cores.
    tasks = counts.sparkSession.sparkContext.defaultParallelism
    documents = _arrays(counts).repartition(tasks, "doc_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Terms of equal frequency have no fixed order in a vocabulary: the start depends on their names.
        weights = np.empty((k, len(terms)))
        weights[:, np.argsort(terms)] = np.random.default_rng(seed).uniform(0.5, 1.5, weights.shape)
        # Shares of an even start, so that topics differ in nothing but these draws.
        weights, _ = _expected(documents, weights)
        likelihoods: list[float] = []
        while len(likelihoods) <= span or likelihoods[-1] - likelihoods[-1 - span] > gain * abs(likelihoods[-1]):
            weights, likelihood = _expected(documents, weights)
            likelihoods.append(likelihood)
        return weights
    finally:
        documents.unpersist()


def topic_mixtures(counts: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, mixture): each document's shares of the topics that `fit_topics` found."""
    chances = _chances(weights)

    def mixtures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, starts, terms, own in _documents(batches):
            found = _best_mixtures(starts, chances[:, terms], own)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(list(found.T))], names=["doc_id", "mixture"])

    return _arrays(counts).mapInArrow(mixtures, "doc_id long, mixture array<double>")
