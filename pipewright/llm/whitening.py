"""Whitening of embeddings: principal components of unit variance.

Each entry c of a vector becomes the whole number floor(64 c) + 1,000,000, so sums over all
vectors are exact. The components are those of the distinct vectors, copies counting once:

* every task keeps the eigenvalues and eigenvectors of its vectors' scatter about their
  mean, updated vector by vector (`llm.secular`);
* the tasks' spectra are combined, a few at a time, by adding the scaled eigenvectors of one
  to another, and the difference of their means;
* the combined eigenvectors span the space in which one more pass over the vectors adds up
  their covariance, almost diagonal by now; its eigenvectors turn the basis into the final
  components, free of the rounding errors of all updates before.

Odd rows: vectors that are null, empty or hold null or non-finite entries are left out, also
from the result, and so are those with an entry beyond `LARGEST`, whose sums wouldn't be
exact. Of vectors of several lengths only the most frequent length takes part (of equally
frequent ones the larger). Repeated rows each get a result. Components without variance are
left out; an empty table, or one distinct vector alone, has no components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm.secular import add_vector
from pipewright.session import stored

SCALE, SHIFT = 64, 1_000_000
LARGEST = 1e9
#: Spectra combined by one task.
COMBINED = 16
#: Vectors of one task's spectrum, at least, unless there are fewer.
VECTORS = 4096
STATE = "task int, n bigint, sums array<bigint>, eigenvalues array<double>, eigenvectors array<double>"


@dataclass(frozen=True)
class Whitening:
    """Exact sums of the ``n`` distinct vectors and their components, one column each, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


@dataclass
class Spectrum:
    """Number and sums of some vectors, and the eigenvalues and eigenvectors of their scatter about their mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def add(self, added: np.ndarray) -> None:
        self.values, self.vectors = add_vector(self.values, self.vectors, added)

    def add_point(self, x: np.ndarray) -> None:
        if self.n:
            self.add((x - self.sums / self.n) * np.sqrt(self.n / (self.n + 1)))
        self.n, self.sums = self.n + 1, self.sums + x

    def combine(self, other: Spectrum) -> None:
        both = self.n + other.n
        self.add((other.sums / other.n - self.sums / self.n) * np.sqrt(self.n * other.n / both))
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.add(vector * np.sqrt(value))
        self.n, self.sums = both, self.sums + other.sums

    def row(self, task: int) -> pa.RecordBatch:
        columns = [[task], [self.n], [self.sums], [self.values], [self.vectors.ravel()]]
        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names=["task", "n", "sums", "eigenvalues", "eigenvectors"])


def spectrum_of(row: dict) -> Spectrum:
    values = np.array(row["eigenvalues"])
    return Spectrum(row["n"], np.array(row["sums"]), values, np.array(row["eigenvectors"]).reshape(len(values), -1))


def whole_numbers(embeddings: DataFrame, *columns: str) -> DataFrame:
    """(``columns``, x): usable vectors as whole numbers."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    x = F.transform("embedding", lambda c: F.floor(F.lit(float(SCALE)) * c.cast("double")) + SHIFT)
    return embeddings.where((F.size("embedding") > 0) & usable).select(*columns, x.alias("x"))


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def combined_spectrum(points: DataFrame, tasks: int, dims: int) -> Spectrum:
    """The spectrum of all ``points`` (x), one task's at a time, then ever fewer."""

    def update(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(0, np.zeros(dims, dtype="int64"), np.zeros(dims), np.eye(dims))
        task = 0
        for batch in batches:
            task = batch.column(1)[0].as_py()
            for x in matrix(batch.column(0)):
                spectrum.add_point(x)
        if spectrum.n:
            yield spectrum.row(task)

    def combine(group: pa.Table) -> pa.Table:
        first, *others = map(spectrum_of, group.sort_by("task").to_pylist())
        for other in others:
            first.combine(other)
        return pa.Table.from_batches([first.row(group["task"][0].as_py() // COMBINED)])

    dealt = points.repartition(tasks, "x").select("x", F.spark_partition_id().alias("task"))
    spectra = stored(dealt.mapInArrow(update, STATE))
    while tasks > 1:
        spectra = stored(spectra.groupBy((F.col("task") / COMBINED).cast("int").alias("part")).applyInArrow(combine, STATE))
        tasks = -(-tasks // COMBINED)
    return spectrum_of(spectra.first().asDict())


def covariance(points: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the ``points`` (x) in the coordinates of ``basis``, centred before multiplying."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            projected = centred(matrix(batch.column(0)), n, sums) @ basis
            total += projected.T @ projected
        yield pa.RecordBatch.from_pydict({"products": [total.ravel()]})

    products = points.select("x").mapInArrow(add_up, "products array<double>").select(F.posexplode("products").alias("place", "product"))
    total = np.zeros(basis.shape[1] ** 2)
    for place, product in products.groupBy("place").agg(F.sum("product")).collect():
        total[place] = product
    return total.reshape(basis.shape[1], basis.shape[1]) / n


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean; the numerators are exact."""
    return (n * x - sums) / n


def fit_whitening(embeddings: DataFrame, limit: int = 16) -> Whitening | None:
    """Up to ``limit`` components of the distinct vectors; None if there is no usable vector."""
    vectors = whole_numbers(embeddings)
    lengths = vectors.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return None
    dims = lengths["dims"]
    points = stored(vectors.where(F.size("x") == dims).distinct())
    most = max(embeddings.sparkSession.sparkContext.defaultParallelism, int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spectrum = combined_spectrum(points, min(most, 1 + points.count() // VECTORS), dims)
    n, sums = spectrum.n, spectrum.sums
    basis, _ = np.linalg.qr(spectrum.vectors)
    variances, turn = np.linalg.eigh(covariance(points, n, sums, basis))
    variances, components = variances[::-1], (basis @ turn)[:, ::-1]
    total = float(variances.clip(0).sum())
    kept = int((variances[:limit] > 1e-12 * total).sum())
    variances, components = variances[:kept], components[:, :kept]
    error = covariance(points, n, sums, components / np.sqrt(variances)) - np.eye(kept)
    return Whitening(n, sums, components, variances, total, float(np.abs(error).max(initial=0)))


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened): each usable vector's coordinates along the components, in units of their spread.

    ``deviation`` is the exact sum of (n x - sums)^2 over the dimensions, null beyond 64 bits.
    """
    scaled = model.components / np.sqrt(model.variances)
    n, sums = model.n, model.sums

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            apart = n * x - sums
            whitened = (apart / n) @ scaled
            # The sum in floating point tells which exact sums overflow.
            too_large = (apart.astype("float64") ** 2).sum(axis=1) >= 2.0**63
            deviation = pa.array((apart * apart).sum(axis=1), mask=too_large)
            offsets = np.arange(len(x) + 1, dtype="int32") * scaled.shape[1]
            coordinates = pa.ListArray.from_arrays(offsets, whitened.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, coordinates], names=["vec_id", "deviation", "whitened"])

    rows = whole_numbers(embeddings, "vec_id").where(F.size("x") == len(sums))
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {id_type}, deviation bigint, whitened array<double>")
