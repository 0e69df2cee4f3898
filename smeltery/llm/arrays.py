"""NumPy and Arrow helpers for code that runs on the executors.

Ragged arrays (many short lists) are stored as one flat array plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    result = np.repeat(starts - offsets[:-1], sizes)
    result += np.arange(offsets[-1])
    return result


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list of integers or booleans with ``ufunc``, returning 0 for empty lists."""
    dtype = np.uint64 if values.dtype == np.uint64 else np.int64
    result = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    result[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return result


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return reduce_lists(np.add, values, offsets)


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def count_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's total count and a first-occurrence mask, both aligned with ``keys``."""
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    sizes = np.diff(offsets)
    counts = np.empty(len(keys), np.int64)
    is_first = np.zeros(len(keys), bool)
    counts[order] = np.repeat(sizes, sizes)
    is_first[np.minimum.reduceat(order, offsets[:-1])] = True
    return counts, is_first


def iter_chunk_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive lists with at most ``max_values`` values in total.

    A list that exceeds the limit gets a slice of its own.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def compute_minhashes(
    values: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute ``num_hashes`` independent 32-bit MinHash values per list of hashes (0 if empty)."""
    hashes32 = (values >> 32).astype(np.uint32) | np.uint32(1)
    multipliers = mix64(np.arange(num_hashes)).astype(np.uint32) | np.uint32(1)
    is_nonempty = offsets[1:] > offsets[:-1]
    starts = offsets[:-1][is_nonempty]
    signatures = np.zeros((len(is_nonempty), num_hashes), np.uint32)
    minima = [
        np.minimum.reduceat(hashes32 * multiplier, starts) for multiplier in multipliers
    ]
    signatures[is_nonempty] = np.stack(minima, axis=1)
    return signatures


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array in which each element holds the raw bytes of one list."""
    buffers = (offsets * values.itemsize).astype(np.int32), values
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans two batches.

    Each batch is yielded with its group offsets.
    """
    pending_batches = []
    for batch in batches:
        if not batch.num_rows:
            continue
        pending_batches.append(batch)
        if pending_batches[0][key][0] != batch[key][-1]:
            combined = pa.concat_batches(pending_batches)
            offsets = find_run_offsets(combined[key].to_numpy())[:-1]
            pending_batches = [combined.slice(offsets[-1])]
            yield combined.slice(0, offsets[-1]), offsets
    if pending_batches:
        combined = pa.concat_batches(pending_batches)
        yield combined, np.array([0, combined.num_rows])
