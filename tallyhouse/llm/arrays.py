"""NumPy helpers for executor-side code: hashing, run detection, ragged arrays and a fixed-size cache."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the cumulative sums of `values` with a leading zero."""
    sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at `starts[i]` and have length `counts[i]`."""
    offsets = prefix_sums(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], np.diff(bounds)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is the eight bytes at offset i, read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def to_lists(values: np.ndarray, counts: np.ndarray | None = None) -> pa.ListArray:
    """Build an Arrow list array with list lengths `counts`, or one list per matrix row if `counts` is omitted."""
    counts = np.full(len(values), values.shape[1]) if counts is None else counts
    return pa.ListArray.from_arrays(
        pa.array(prefix_sums(counts), pa.int32()), values.ravel()
    )


def to_binaries(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array whose element i holds the bytes of the next `counts[i]` values."""
    offsets = pa.array(prefix_sums(counts) * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(values.ravel())]
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list column and the length of each list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return flatten_lists(column)[0].reshape(len(column), -1)


class DirectMappedCache:
    """Fixed-size cache with 64-bit keys. A new key evicts the existing entry in its slot."""

    def __init__(self, dtype: type, bits: int = 22):
        self._shift = 64 - bits
        self._keys = np.zeros(1 << bits, np.uint64)
        # Key 0 maps to slot 0, so initialize that slot with a key that maps elsewhere to avoid a false hit.
        self._keys[0] = 1
        self._values = np.zeros(1 << bits, dtype)

    def lookup(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the value for each key. `compute` receives one index into `keys` per distinct uncached key."""
        slots = ((keys * GOLDEN_RATIO_64) >> self._shift).view(np.int64)
        values = self._values.take(slots)
        misses = np.flatnonzero(self._keys.take(slots) != keys)
        if len(misses):
            _, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            computed = compute(unique_misses)
            values[misses] = computed[inverse]
            self._keys[slots[unique_misses]], self._values[slots[unique_misses]] = (
                keys[unique_misses],
                computed,
            )
        return values
