"""Columns of vectors: which rows can be used, and their numbers as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for vectors with components, none of which is null, NaN or infinite."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def is_zero(vector: str) -> Column:
    return F.forall(vector, lambda x: x == 0)


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, which all have one length, as rows of doubles."""
    lengths = np.unique(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {lengths.tolist()}")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), int(lengths[0]) if len(lengths) else 0)
