"""Integer quantization of embeddings, so that sums and inner products are independent of summation order."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, forall, lit, size

from ledgerloom.llm.batches import flatten_list_array

# Inner products and squared distances of vectors up to this squared norm fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**60


def is_valid_vector(vector_col: str = "embedding") -> Column:
    """Check that a vector is non-null and all its components are non-null and finite."""
    return forall(
        vector_col, lambda component: F.abs(component) < float("inf")
    ).eqNullSafe(True)


def measure(df: DataFrame, scale: float, *extra_aggs: Column) -> tuple[int, ...]:
    """Return the maximum ``embedding`` length followed by ``extra_aggs``, in one pass. Expects valid vectors.

    Raises ValueError if the vectors' inner products could overflow 64 bits at this ``scale``.
    """
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1 / scale, 2)
    )
    max_squared_norm, width, *agg_values = df.select(
        F.max(squared_norm), F.max(size("embedding")), *extra_aggs
    ).first()
    if (max_squared_norm or 0) * scale**2 > _MAX_SQUARED_NORM:
        raise ValueError(
            f"A vector of norm {max_squared_norm**0.5:.3g} is too large for a scale of {scale}."
        )
    return width or 0, *agg_values


def quantize(
    vectors: pa.Array | pa.ChunkedArray, scale: float, width: int
) -> np.ndarray:
    """Return an integer matrix of ``floor(scale * x)``, zero-padding shorter vectors to ``width``."""
    offsets, components = flatten_list_array(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = np.floor(
        components.astype(np.float64) * scale
    )
    return matrix


def row_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise inner products of two matrices."""
    return np.einsum("ij,ij->i", left, right)
