"""Similar vectors by tiles of 8-bit products.

Each vector x of length 1 is rounded to s * c, with whole numbers c from -127 to 127, and
keeps the length e of its rounding error. For two of them

    |x . y - s_x s_y (c_x . c_y)|  <=  e_x (1 + e_y) + e_y

so the product of the 8-bit codes rules out most pairs for certain. Only pairs that might
reach the threshold are computed again from the full vectors in double precision.

Equal vectors form a class and are compared once. Classes are dealt out to tiles of
bounded size; each pair of tiles is one group, which returns a count of links for each
vector and the links of a spanning forest, not all pairs. Links are added up part by part,
so that two tiles full of near copies take no more memory than any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.session import stored
from pipewright.llm.components import connected_components

#: Numbers in a tile, about: each vector travels once for every tile, so larger tiles mean less to shuffle.
TILE_NUMBERS = 1 << 21
#: Rows of a tile that are multiplied at a time; pairs computed again at a time.
STRIP, PAIRS = 256, 1 << 18


def unit_vectors(table: pa.Table) -> np.ndarray:
    column = table["embedding"].combine_chunks()
    vectors = column.flatten().to_numpy().astype("float64").reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, scales and error lengths."""
    scales = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scales[:, None]).astype("int8")
    return codes, scales, np.linalg.norm(vectors - codes * scales[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of unit vectors whose cosine reaches ``threshold``, a bounded number at a time."""
    (a, a_scales, a_errors), (b, b_scales, b_errors) = quantised(left), quantised(right)
    columns = b.T.astype("float32")  # sums of products of codes stay exact up to 1,040 dimensions; the slack covers more
    for start in range(0, len(a), STRIP):
        part = slice(start, start + STRIP)
        products = a[part].astype("float32") @ columns
        # The threshold for c_x . c_y, divided by the scales: one comparison for each pair.
        errors = a_errors[part].max()
        least = (threshold - 1e-5 - errors - b_errors * (1 + errors)) / b_scales
        x, y = np.nonzero(products * a_scales[part, None].astype("float32") >= least.astype("float32") * (1 - 1e-5))
        for i in range(0, len(x), PAIRS):
            p, q = x[i : i + PAIRS] + start, y[i : i + PAIRS]
            exact = np.einsum("ij,ij->i", left[p], right[q]) >= threshold
            yield p[exact], q[exact]


def joined(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``least``, the least node that each one reaches, after the links a - b are added."""
    a, b, roots = least[a], least[b], np.arange(len(least))
    while True:
        before = roots.copy()
        low = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, a, low)
        np.minimum.at(roots, b, low)
        roots = roots[roots]
        if (roots == before).all():
            return roots[least]


def similar_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept): vectors linked by a cosine of at least ``threshold``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the least
    vec_id reachable by links, the vector's own included, and ``kept`` marks the vector
    that has it. Vectors that are null, empty, zero or hold null or non-finite components
    have no links, nor have rows without vec_id; only vectors of one length are compared.
    Rows that share a vec_id count as one node of the links.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    classes = rows.where(F.col("embedding").isNotNull()).groupBy("embedding")
    classes = stored(classes.agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).withColumn("dims", F.size("embedding")))
    tiles = 1 + (classes.agg(F.sum("dims")).first()[0] or 0) // TILE_NUMBERS

    placed = classes.withColumn("tile", F.pmod(F.xxhash64("embedding"), F.lit(tiles)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1)))
    paired = placed.withColumn("other", other).select(
        "dims", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "rep", "copies", "embedding"
    )

    def compare(group: pa.Table) -> pa.Table:
        tile, low = group["tile"].to_numpy(), group["low"][0].as_py()
        order = np.argsort(tile != low, kind="stable")
        group, n_low = group.take(pa.array(order)), int((tile == low).sum())
        vectors, copies, reps = unit_vectors(group), group["copies"].to_numpy(), group["rep"].to_numpy()
        alone = n_low == len(group)  # a tile with itself, or one without a partner
        if alone and group["high"][0].as_py() != low:
            pairs = iter(())
        else:
            pairs = linked_pairs(vectors[:n_low], vectors if alone else vectors[n_low:], threshold)
        counts, least = np.zeros(len(group)), np.arange(len(group))
        for a, b in pairs:
            if alone:
                a, b = a[a != b], b[a != b]
            else:
                b = b + n_low
                counts += np.bincount(b, weights=copies[a], minlength=len(group))
            counts += np.bincount(a, weights=copies[b], minlength=len(group))
            least = joined(least, a, b)
        counts, parents = counts.astype("int64"), reps[least]
        linked = counts > 0
        return pa.table({"rep": reps[linked], "links": counts[linked], "parent": parents[linked]})

    found = stored(paired.groupBy("dims", "low", "high").applyInArrow(compare, "rep long, links long, parent long"))
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("parent").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    described = classes.join(counts, "rep", "left").join(components, F.col("rep") == F.col("node"), "left")
    described = described.select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "rep").alias("component")
    )
    component = F.coalesce("component", "vec_id").alias("component_id")
    return (
        rows.join(stored(described), "embedding", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component)
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
