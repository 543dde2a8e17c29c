"""Vectors of whole numbers: every component times a scale, rounded down.

Inner products and distances of such vectors are exact and the same on every machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
#: Components are below this, so that products of vectors of up to 500 components fit 64 bits.
LARGEST = 1 << 27


def usable_vector(name: str = "embedding", scale: int = SCALE) -> Column:
    """True for a vector without null or non-finite components, all below `LARGEST` once scaled."""
    return F.coalesce(F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale)), F.lit(False))


def whole_numbers(column: pa.Array | pa.ChunkedArray, scale: int = SCALE) -> np.ndarray:
    """One row of 64-bit integers for each vector of a column; all have the same length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(column), -1)
