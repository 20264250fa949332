"""What the operators on embeddings share: which vectors count, and vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column | str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The lists of a column, all of one length, as rows of doubles."""
    return np.array(column.combine_chunks().flatten(), np.float64).reshape(len(column), -1)
