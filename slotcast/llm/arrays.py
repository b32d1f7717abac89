"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * GOLDEN_GAMMA + right)


def odd_constants(count: int, stream: int = 0) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are deterministic across machines."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(stream << 32))
        * GOLDEN_GAMMA
    ) | np.uint64(1)


def reduce_sliding_windows(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The two subwindows being combined may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in a flat array, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one flat array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list. Booleans are summed as integers, and an empty list sums to zero."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. The lists must be non-null."""
    lists = to_contiguous(lists)
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_binary(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated byte strings and their offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_contiguous(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
