"""NumPy views of Arrow list columns: all values in one flat array, plus the length of each list."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from twinsift.runtime import release_memory

# Spark sizes batches by row count, regardless of list length. Limit working arrays to roughly this many values.
VALUES_PER_BATCH = 131_072


def unpack(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list column without nulls."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(),
        list_array.value_lengths().to_numpy().astype(np.int64),
    )


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values)
    )


def starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened values."""
    return np.cumsum(lengths) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(range_starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, start + 1, ...`` of the given lengths."""
    return np.arange(lengths.sum()) + np.repeat(range_starts - starts(lengths), lengths)


def batch_slices(
    weights: np.ndarray, weight_per_batch: int = VALUES_PER_BATCH
) -> Iterator[slice]:
    """Split rows into contiguous slices whose total weight, excluding the last row, is below ``weight_per_batch``."""
    batch_starts = np.flatnonzero(
        np.diff(starts(weights) // weight_per_batch, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(weights)])
    )


def apply_in_batches(
    func: Callable[..., pa.Array], list_array: pa.Array, *columns: np.ndarray
) -> pa.Array:
    """Apply a row-wise function to a list column and any extra columns in small batches, concatenating the results."""
    slices = list(batch_slices(list_array.value_lengths().to_numpy())) or [slice(0, 0)]
    result = pa.concat_arrays(
        [
            func(list_array[batch], *(column[batch] for column in columns))
            for batch in slices
        ]
    )
    release_memory()
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly and bijectively to 64 bits using the SplitMix64 finaliser."""
    bits = values.astype(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)
