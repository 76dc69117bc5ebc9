"""Array columns of vectors, as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and has finite entries only."""
    fine = F.forall(F.col(column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(column).isNotNull()).where(fine)


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A row of doubles per vector; shorter vectors are filled up with zeros."""
    out = np.zeros((len(column), dims))
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
