"""Shared plumbing: Arrow-batched functions over one value per document."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: A slice of rows handed to a function ends once its values reach this many characters or bytes.
SLICE_SIZE = 2_000_000


#: What this Python worker remembers from one task to the next, by operator.
remembered: dict[str, dict] = {}


def worker_memory(operator: str) -> dict:
    """What this Python worker remembers for ``operator``; what it remembered for any other one is freed.

    Workers outlive their tasks and are used again by whatever operator runs next.
    """
    if operator not in remembered:
        remembered.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
    return remembered.setdefault(operator, {})


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, after as many underscores as it takes to differ from the table's own columns."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name = f"_{name}"
    return name


def slices(values: list) -> Iterator[tuple[int, int]]:
    """Ranges of ``values`` of bounded total length, each with at least one value."""
    start = total = 0
    for i, value in enumerate(values):
        total += len(value)
        if total >= SLICE_SIZE:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(values):
        yield start, len(values)


def map_values(
    rows: DataFrame,
    column: str,
    fields: str,
    load: Callable[[], Callable[[list], Iterable[list]]],
    empty: object = "",
    keep: str = "doc_id",
) -> DataFrame:
    """(``keep``, ``fields``): one row per input row, computed from ``column`` in Arrow batches.

    ``load`` runs once per task and returns the function that turns a list of values into
    one list per field. A null value is handed over as ``empty``; columns of ``rows`` other
    than these two are neither read nor returned.
    """
    kept = rows.select(keep, column)
    added = StructType.fromDDL(fields)
    types = [to_arrow_type(f.dataType) for f in added]
    names = [keep, *added.names]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_memory(load.__module__)
        work = load()
        for batch in batches:
            values = [empty if v is None else v for v in batch.column(1).to_pylist()]
            for start, end in slices(values):
                columns = [pa.array(c, type=t) for c, t in zip(work(values[start:end]), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *columns], names=names)

    return kept.mapInArrow(run, StructType([kept.schema[keep], *added.fields]))
