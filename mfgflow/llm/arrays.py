"""Long arrays in and out of list columns, so that a row carries many small records."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def flat_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and for each the number of its row."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(sizes)), sizes)


def deal_lists(name: str, key: np.ndarray, **values: np.ndarray) -> pa.Table:
    """A row for each distinct key, with a list of its values in every other column."""
    order = np.argsort(key, kind="stable")
    keys, starts = np.unique(key[order], return_index=True)
    bounds = pa.array(np.append(starts, len(key)), pa.int32())
    lists = {n: pa.ListArray.from_arrays(bounds, pa.array(v[order])) for n, v in values.items()}
    return pa.table({name: pa.array(keys.astype(np.int32)), **lists})
