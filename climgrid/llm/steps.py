"""Vectors on an integer scale, so that sums and inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~odd, F.lit(False))


def in_steps(vector: str, per_unit: int = 256) -> Column:
    """Each entry as the whole number of steps below it; entries beyond the range of a long stop at its ends."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * per_unit).cast("long"))


def stacked(vectors: pa.Array) -> np.ndarray:
    """The vectors of a column, all of one length, as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
