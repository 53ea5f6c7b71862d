"""Vectors of whole numbers, whose products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Squared length from which a vector is too long: below it, every product and
#: four times every squared distance fit a 64-bit integer.
TOO_LONG = float(2**58)


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, taken as a double. Null if the
    vector is null, holds a null or non-finite component, or is too long."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).try_cast("int"))
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, F.lit(2.0)))
    # Any null or non-finite component makes the sum null, infinite or NaN.
    return F.when(~F.isnan(square) & (square < TOO_LONG), scaled)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` components as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), size)
