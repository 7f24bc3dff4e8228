"""Vectors with whole-number components, so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwell.llm.common import stored


def grid_vectors(vectors: DataFrame, scale: int, multiple: int, keep: list[str]) -> tuple[DataFrame, int]:
    """(rows, width): the columns ``keep`` and ``grid``, which holds floor(scale * x) for each component x.

    Rows are left out whose embedding is null or holds a null, NaN or infinite
    component. Shorter vectors are filled up with zeros to ``width``, the
    length of the longest one rounded up to a ``multiple``.
    """
    doubles = F.col("embedding").cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(finite).select(*keep, F.transform(doubles, lambda x: F.floor(x * scale)).alias("grid"))
    longest = whole.agg(F.max(F.size("grid"))).first()[0] or 0
    width = max(1, -(-longest // multiple)) * multiple
    filled = F.concat("grid", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("grid")))
    return stored(whole.withColumn("grid", filled), "grid-vectors"), width


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column of equally long rows as an int64 matrix."""
    return np.asarray(column.flatten(), np.int64).reshape(len(column), width)
