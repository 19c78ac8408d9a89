"""Near copies among documents by b-bit MinHash, confirmed on full shingle sets.

A document is its set of distinct shingles, runs of five words by default. Documents with one set form a class, so
copies are compared once. Each class gets HASHES minima of hashed shingles:

* runs of ROWS whole minima are the keys of bands; classes that share a key are candidates;
* of each minimum the lowest two bits are kept, packed into two bit planes. The share of
  equal pairs of bits, corrected for chance collisions, estimates the similarity.

Candidates whose estimate is not far below the threshold are confirmed on the full sets.

A bucket of n classes isn't compared in n^2 pairs. First every class meets the least class
of its buckets, which joins most groups. Where a bucket still has several components, one
of them is drawn as its family, and the bucket's other classes are strays of it. Strays
then meet the whole family and each other, in tiles of bounded size, so no link that could
join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import map_values
from pipewright.llm.components import connected_components
from pipewright.session import stored

#: 38 bands of 5 rows miss a pair of similarity 0.8 once in 3 million times.
BANDS, ROWS, HASHES = 38, 5, 192
WORDS64 = HASHES // 64
#: Shingles on one side of a tile, about.
TILE = 1 << 18
#: Candidates are confirmed if their estimate is at most this far below the threshold (six standard errors).
MARGIN = 0.25

FLIPS, FACTORS = np.random.default_rng(29).integers(0, 1 << 31, (2, HASHES, 1), dtype="uint32") * 2 + 1
MIX1, MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64."""
    values = (values ^ (values >> np.uint64(30))) * MIX1
    values = (values ^ (values >> np.uint64(27))) * MIX2
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words; a shorter text is a single shingle."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))
    count = max(len(words) - width, 0) + 1
    joined = hashes[:count]
    for at in range(1, min(width, len(words))):
        joined = joined * np.uint64(3) + mixed(hashes[at : at + count])
    return np.unique(mixed(joined))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set's upper halves."""
    halves, found = (shingles >> np.uint64(32)).astype("uint32"), []
    for start in range(0, len(halves), 1024):
        found.append((((halves[start : start + 1024] ^ FLIPS) * FACTORS)).min(axis=1))
    return found[0] if len(found) == 1 else np.min(found, axis=0)


def sketch(texts: list[str], width: int) -> tuple[list, list, list, list]:
    """Set sizes, set digests, band keys and bit planes."""
    sets = [shingle_set(text, width) for text in texts]
    digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
    keys, planes = [None] * len(sets), [None] * len(sets)
    worded = [i for i, s in enumerate(sets) if len(s)]
    if worded:
        least = mixed(np.stack([minima(sets[i]) for i in worded]).astype("uint64"))
        bands = np.zeros((len(worded), BANDS), dtype="uint64") + np.arange(BANDS, dtype="uint64")
        for row in range(ROWS):
            bands = mixed(bands * np.uint64(5) + least[:, row : BANDS * ROWS : ROWS])
        bits = np.concatenate([least & np.uint64(1), (least >> np.uint64(1)) & np.uint64(1)], axis=1).astype("uint8")
        packed = np.packbits(bits, axis=1, bitorder="little").view("int64")
        for i, key, plane in zip(worded, bands.view("int64"), packed, strict=True):
            keys[i], planes[i] = key, plane
    return [len(s) for s in sets], digests, keys, planes


def estimated_similarity(a: str, b: str) -> F.Column:
    """Similarity from two columns of bit planes; two random minima agree in both bits once in four times."""
    differing = sum(
        F.bit_count(
            F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))).bitwiseOR(
                F.get(a, F.lit(i + WORDS64)).bitwiseXOR(F.get(b, F.lit(i + WORDS64)))
            )
        )
        for i in range(WORDS64)
    )
    return 1 - differing / HASHES / (1 - 0.25)


def confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets have at least the similarity ``threshold``."""
    planes = classes.select("rep", "planes")
    likely = (
        pairs.join(planes.select(F.col("rep").alias("a"), F.col("planes").alias("pa")), "a")
        .join(planes.select(F.col("rep").alias("b"), F.col("planes").alias("pb")), "b")
        .where(estimated_similarity("pa", "pb") >= threshold - MARGIN)
        .select("a", "b")
    )
    likely = stored(likely)

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["sa"], batch["sb"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), "uint64") for s in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= round(100 * threshold) * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = likely.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b"
    )
    return both.select("a", "b", "sa", "sb").mapInArrow(similar, likely.select("a", "b").schema)


def stray_links(strays: pa.Table, family: pa.Table, threshold: float) -> list[tuple[int, int]]:
    """A link from each stray to each other component in which it has one."""
    reps, components = family["rep"].to_numpy(), family["component"].to_numpy()
    planes = np.array(family["planes"].to_pylist(), dtype="int64").reshape(-1, 2, WORDS64)
    sets = [np.frombuffer(s.as_buffer(), "uint64") for s in family["shingles"]]
    sizes, found = np.array([len(s) for s in sets]), []
    for rep, component, plane, shingles in zip(*(strays[c] for c in ("rep", "component", "planes", "shingles")), strict=True):
        own, rep = np.frombuffer(shingles.as_buffer(), "uint64"), rep.as_py()
        apart = np.bitwise_or.reduce(planes ^ np.array(plane.as_py()).reshape(2, WORDS64), axis=1)
        differing = np.bitwise_count(apart.view("uint64")).sum(axis=1)
        likely = (1 - differing / HASHES / 0.75 >= threshold - MARGIN) & (components != component.as_py())
        likely &= np.minimum(sizes, len(own)) >= threshold * np.maximum(sizes, len(own)) - 1
        if not (chosen := np.flatnonzero(likely)).size:
            continue
        together = np.concatenate([sets[i] for i in chosen])
        hits = own[np.minimum(np.searchsorted(own, together), len(own) - 1)] == together
        shared = np.add.reduceat(hits.astype("int64"), np.append(0, np.cumsum(sizes[chosen])[:-1]))
        linked = chosen[100 * shared >= round(100 * threshold) * (len(own) + sizes[chosen] - shared)]
        _, first = np.unique(components[linked], return_index=True)
        found += [(rep, other) for other in reps[linked[first]].tolist()]
    return found


def links_of_strays(members: DataFrame, found: DataFrame, classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between the components that still share a bucket; buckets of two have met before."""
    labelled = members.where("n > 2").join(found, F.col("rep") == F.col("node"), "left")
    labelled = stored(labelled.select("key", "rep", F.coalesce("component", "rep").alias("component")))
    drawn = F.min(F.struct(F.xxhash64("rep"), F.col("component").alias("family")))
    several = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), drawn.alias("drawn"))
    families = stored(several.where("low < high").select("key", "drawn.family"))
    strays = labelled.join(families, "key").where("component <> family").select("family", "rep", "component").distinct()
    strays = stored(strays.join(classes.select("rep", "n_shingles"), "rep"))
    kin = labelled.select(F.col("component").alias("family"), "rep", "component").distinct()
    kin = kin.join(strays.select("family").distinct(), "family", "left_semi").join(classes.select("rep", "n_shingles"), "rep")
    everyone = stored(kin.unionByName(strays))

    def tiles(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("family").agg((F.floor(F.sum("n_shingles") / TILE) + 1).alias(name))

    sizes = stored(tiles(strays, "stray_tiles").join(tiles(everyone, "tiles"), "family"))

    def tiled(rows: DataFrame, own: str, other: str) -> DataFrame:
        placed = rows.join(sizes, "family").withColumn(f"{own}_no", F.pmod(F.xxhash64("rep"), F.col(own)))
        placed = placed.withColumn(f"{other}_no", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        data = classes.select("rep", "planes").join(sets.withColumnRenamed("doc_id", "rep"), "rep")
        names = ("family", "stray_tiles_no", "tiles_no", "rep", "component", "planes", "shingles")
        return placed.join(data, "rep").select(*names).toDF(*names)  # columns of its own, unlike the other side's

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        links = stray_links(left, right, threshold) if len(left) and len(right) else []
        return pa.table({n: pa.array([link[i] for link in links], pa.int64()) for i, n in enumerate("ab")})

    keys = ("family", "stray_tiles_no", "tiles_no")
    left, right = tiled(strays, "stray_tiles", "tiles").groupBy(*keys), tiled(everyone, "tiles", "stray_tiles").groupBy(*keys)
    return left.cogroup(right).applyInArrow(meet, "a long, b long")


def near_copies(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of documents linked by similarity.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word
    shingles reaches ``threshold``;
    ``component_id`` is the least doc_id reachable by links, the document's own included,
    and ``kept`` marks the document that has it. Null texts and texts without words have
    empty sets and no links. Rows that share a doc_id count as one document. A row without
    a doc_id takes the component of its copies; if none has an id, that is null and it is kept.
    """
    sketched = stored(
        map_values(docs, "text", "n_shingles long, digest binary, keys array<long>, planes array<long>", lambda: partial(sketch, width=width))
    )
    worded = sketched.where(F.col("digest").isNotNull())
    classes = stored(
        worded.groupBy("digest").agg(
            F.min("doc_id").alias("rep"), *(F.first(c).alias(c) for c in ("n_shingles", "keys", "planes"))
        )
    )
    named = classes.where(F.col("rep").isNotNull())
    banded = named.select("rep", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("rep").alias("least"), F.count("*").alias("n")).where("n > 1")
    # A join with a stored table can be split where a key has many classes.
    members = stored(banded.join(stored(shared), "key"))

    wanted = members.select(F.col("rep").alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    sets = stored(map_values(texts, "text", "shingles binary", lambda: lambda ts: ([shingle_set(t, width).tobytes() for t in ts],)))

    starred = members.where("rep <> least").select(F.col("rep").alias("a"), F.col("least").alias("b")).distinct()
    links = stored(confirmed(starred, named, sets, threshold))
    found = connected_components(links)

    more = stored(links_of_strays(members, found, named, sets, threshold))
    if not more.isEmpty():
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    placed = classes.select("digest", "rep").join(found, F.col("rep") == F.col("node"), "left")
    placed = placed.select("digest", F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", F.when(F.col("digest").isNull(), F.col("doc_id")))
    return (
        sketched.select("doc_id", "n_shingles", "digest")
        .join(stored(placed), "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near copies; of rows that share a doc_id one stays.

    Rows without a doc_id all stay: nothing tells them from their copies.
    """
    kept = near_copies(docs.where(F.col("doc_id").isNotNull()), threshold, width).where("kept").select("doc_id").distinct()
    named = docs.join(stored(kept), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(F.col("doc_id").isNull())).select(*docs.columns)
