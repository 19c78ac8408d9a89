"""Moving between ML vectors and plain arrays, all JVM-side."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_array(col: str | Column) -> Column:
    """Vector column as array<double> (dense), for reporting and SQL comparison."""
    return vector_to_array(F.col(col) if isinstance(col, str) else col, "float64")


def nonzero_count(vec_col: str) -> Column:
    """Number of non-zero slots of a vector column."""
    return F.size(F.filter(to_array(vec_col), lambda x: x != 0.0)).cast("int")


def slot_sum(vec_col: str) -> Column:
    """Sum of the slots of a vector column."""
    return F.aggregate(to_array(vec_col), F.lit(0.0), lambda acc, x: acc + x)


def neg_zero_free(arr: Column) -> Column:
    """Array with -0.0 turned into 0.0, so equal values compare equal byte for byte."""
    return F.transform(arr, lambda x: x + F.lit(0.0))
