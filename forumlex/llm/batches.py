"""Arrow and NumPy helpers that bound the memory usage of a Python task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

TEXT_BYTES_PER_CHUNK = 2 * 2**20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str,
    chunk_size: int = TEXT_BYTES_PER_CHUNK,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices containing about ``chunk_size`` bytes or list elements of ``column``.

    Rows are never split, so a slice can exceed the target size by up to its last row.
    """
    for batch in batches:
        if batch.num_rows:
            row_offsets = _offsets(batch[column])[:-1]
            for start, end in pairwise(
                find_run_offsets((row_offsets - row_offsets[0]) // chunk_size)
            ):
                yield batch.slice(start, end - start)


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with equal integer ``keys``. Callers must bound run sizes."""
    buffered_slices, buffered_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(find_run_offsets(*key_columns)):
            key = [column[start] for column in key_columns]
            if buffered_slices and key != buffered_key:
                yield pa.concat_batches(buffered_slices)
                buffered_slices = []
            buffered_slices.append(batch.slice(start, end - start))
            buffered_key = key
    if buffered_slices:
        yield pa.concat_batches(buffered_slices)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``lists`` and the offsets that delimit each list."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - (ends - sizes), sizes
    )


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive 64-bit hashes."""
    hashes = first * _ODD_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    hashes += second
    return hashes


def _offsets(array: pa.Array) -> np.ndarray:
    is_large_type = array.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(array.buffers()[1], np.int64 if is_large_type else np.int32)
    return offsets[array.offset : array.offset + len(array) + 1].astype(np.int64)
