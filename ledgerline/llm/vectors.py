"""What the vector operators share: embeddings as whole numbers, so that all sums and ties are exact."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Larger components count as this one. It stands for values above 200,000, which no embedding has.
LARGEST = 1 << 26


def whole_numbers(vector: str, scale: int) -> Column:
    """``scale`` times each component, rounded down, as ints; null for a vector that is null or holds null, NaN or infinity."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rounded = F.transform(F.col(vector), lambda x: F.greatest(
        F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return F.when(finite, rounded)


def matrix(vectors: pd.Series) -> np.ndarray:
    """One row per vector; all must have the same number of components."""
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 0), np.int32)


def products(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Inner products of whole vectors, none larger than the bound: in the smallest type that holds them exactly."""
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return left.astype(kind) @ right.astype(kind).T
