"""Convert between Arrow string or list arrays and flat NumPy arrays within a Spark task.

A ragged array is stored as flat `values` and `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at once, regardless of Spark's batch size.
CHUNK_BYTES = 4 << 20


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_chunks(
    rows: pa.Array, sizes: np.ndarray, chunk_size: int
) -> Iterator[pa.Array]:
    """Split `rows` into consecutive chunks that exceed `chunk_size` by at most their last row."""
    starts = np.flatnonzero(
        np.diff(offsets_from_lengths(sizes)[:-1] // chunk_size, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), len(rows)]):
        yield rows[start:end]
        # Otherwise Arrow's allocator retains its peak memory for the lifetime of each worker.
        pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in order, about `chunk_size` bytes at a time. Nulls become empty strings."""
    for batch in batches:
        texts = batch.cast(pa.large_string()).fill_null("")
        yield from iter_chunks(texts, pc.binary_length(texts).to_numpy(), chunk_size)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a large string or binary array."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_int_list_array(rows: Sequence[Sequence[int]]) -> pa.ListArray:
    offsets = offsets_from_lengths(np.fromiter(map(len, rows), np.int64, len(rows)))
    return to_list_array(
        np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]), offsets
    )


def filter_values(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    """Filter each row to the values where `mask` is true."""
    indices = np.flatnonzero(mask)
    return to_list_array(values[indices], np.searchsorted(indices, offsets))


def distinct_sorted(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the distinct values of each row in ascending order."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return filter_values(values, offsets, is_first[:-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the first axis of `values`. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = offsets_from_lengths(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
