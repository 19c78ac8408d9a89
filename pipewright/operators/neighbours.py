"""Nearest neighbours by Euclidean distance, approximately, without comparing all pairs.

In each of a few turns the points are projected on random orthogonal directions and put in
the order of a space-filling curve over these projections, so that points near each other
mostly stand near each other. The order is cut into blocks of equal numbers of points, and
a query is compared with the points of its own block only. A neighbour beyond the edge of
a block in one turn is mostly within it in another.

Blocks are cut by rank, not by distance: dense regions, copies and far outliers all end up
in blocks of bounded size. Work grows with the number of points times the number of turns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.operators.ranking import running_sums
from pipewright.session import stored

TURNS = 4
#: Points in one block; the last one may hold up to twice as many.
BLOCK_POINTS = 4096
#: Queries compared with a block's points at once.
BATCH = 256
KEY_BITS = 60
#: The curve tells apart projections up to this many times the spread of the bulk of points.
REACH = 1e6


def curve_place(projections: list[Column]) -> Column:
    """Place on a Z-order curve: the bits of all projections in turn, highest first.

    Projections are scaled by the inverse hyperbolic sine, fine near 0 and coarse far out.
    """
    bits = KEY_BITS // len(projections)
    reach = float(np.arcsinh(REACH))
    place = F.lit(0).cast("bigint")
    for i, projection in enumerate(projections):
        share = (F.asinh(projection) + reach) / (2 * reach)
        cell = F.greatest(F.lit(0), F.least(F.lit((1 << bits) - 1), F.floor(share * (1 << bits)))).cast("bigint")
        # Reading binary digits in base 2^n leaves n - 1 places free after each for the other projections.
        spread = cell if len(projections) == 1 else F.conv(F.bin(cell), 1 << len(projections), 10).cast("bigint")
        place = place + F.shiftleft(spread, i)
    return place


def nearest(queries: DataFrame, points: DataFrame, features: list[str], keep: list[str], k: int, seed: int = 7) -> DataFrame:
    """``queries`` with a column ``near``: up to k structs (distance, *keep) of the nearest ``points``, nearest first.

    There are fewer than k only if there are fewer points. ``features`` (up to five) must be neither
    null nor NaN; the first of ``keep`` names a point. Equal queries share one search.
    """
    x = F.array(*features)
    asked = queries.withColumn("_x", x)
    rows = points.select(x.alias("x"), F.struct(*keep).alias("point")).unionByName(
        asked.select(F.col("_x").alias("x")).distinct().withColumn("point", F.lit(None)), allowMissingColumns=True
    )
    rows = stored(rows)
    quarters = rows.agg(*[F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75]).alias(str(i)) for i in range(len(features))]).first()
    middle = [q[1] if q else 0.0 for q in quarters]
    spread = max((q[2] - q[0] for q in quarters if q), default=0.0) or 1.0
    turns = []
    for turn in range(TURNS):
        directions, _ = np.linalg.qr(np.random.default_rng([seed, turn]).normal(size=(len(features), len(features))))
        centred = [(F.col("x")[i] - middle[i]) / spread for i in range(len(features))]
        projections = [sum((c * float(w) for c, w in zip(centred, d, strict=True)), F.lit(0.0)) for d in directions]
        turns.append(F.struct(F.lit(turn).alias("turn"), curve_place(projections).alias("curve")))
    placed = rows.withColumn("at", F.explode(F.array(*turns))).select("x", "point", "at.turn", F.struct("at.curve", "x", "point").alias("place"))
    placed = placed.withColumn("points", F.col("point").isNotNull().cast("int"))
    blocks = max(1, rows.where("point is not null").count() // BLOCK_POINTS)
    block = F.least(F.floor(F.col("points_before") / BLOCK_POINTS), F.lit(blocks - 1))
    dealt = running_sums(placed, ["turn"], "place", ["points"]).select("x", "point", "turn", block.alias("block"))

    def search(table: pa.Table) -> pa.Table:
        there = np.array(table["point"].combine_chunks().is_valid())
        matrix = table["x"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        sought, known = np.flatnonzero(~there), np.flatnonzero(there)
        order, distances = [], []
        for i in range(0, len(sought) if len(known) else 0, BATCH):
            apart = np.zeros((len(sought[i : i + BATCH]), len(known)))
            with np.errstate(invalid="ignore"):
                for mine, theirs in zip(matrix[sought[i : i + BATCH]].T, matrix[known].T, strict=True):
                    apart += (mine[:, None] - theirs) ** 2
            apart = np.nan_to_num(np.sqrt(apart), nan=np.inf, posinf=np.inf)
            best = np.argpartition(apart, min(k, len(known)) - 1, axis=1)[:, :k]
            order.append(known[best])
            distances.append(np.take_along_axis(apart, best, axis=1))
        found = np.concatenate(order) if order else np.zeros((0, 0), dtype="int64")
        return pa.table(
            {
                "x": table["x"].take(np.repeat(sought[: len(found)], found.shape[1])),
                "distance": np.concatenate(distances).ravel() if distances else np.zeros(0),
                "point": table["point"].take(found.ravel()),
            }
        )

    point_type = rows.schema["point"].dataType.simpleString()
    found = dealt.groupBy("turn", "block").applyInArrow(search, f"x array<double>, distance double, point {point_type}")
    near = F.array_sort(F.collect_set(F.struct("distance", "point.*")))
    best = stored(found.groupBy(F.col("x").alias("_x")).agg(F.slice(near, 1, k).alias("near")))
    none = F.array().cast(best.schema["near"].dataType)
    return asked.join(best, "_x", "left").withColumn("near", F.coalesce("near", none)).drop("_x")

