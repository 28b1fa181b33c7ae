"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of about this size so temporary arrays do not grow with the batch size.
_SLICE_BYTES = 2 * 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic odd 64-bit multipliers, each of which permutes the hash space."""
    return mix64(np.arange(1, count + 1)) | 1


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def build_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one half-open interval."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def iter_bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total weight, excluding the last item, is at most ``limit``."""
    for start, end in pairwise(
        find_run_offsets(sizes_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` each, without splitting any string."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        yield from (batch[s] for s in iter_text_slices(batch["text"], target_bytes))


def apply_in_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *extra_cols: pa.Array
) -> pa.Array:
    """Apply ``func`` to bounded slices of ``texts`` and ``extra_cols``; concatenate the results."""
    slices = list(iter_text_slices(texts)) or [slice(0, 0)]
    return pa.concat_arrays(
        [func(*(col[s] for col in (texts, *extra_cols))) for s in slices]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes


def matrix_to_binary(
    matrix: np.ndarray, offsets: np.ndarray | None = None
) -> pa.BinaryArray:
    """Serialize a matrix as one binary value per row, or per group of rows given ``offsets``."""
    offsets = np.arange(len(matrix) + 1) if offsets is None else offsets
    byte_offsets = pa.array(offsets * matrix.shape[1] * matrix.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(matrix).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and each string's byte offset."""
    large_binary = values.cast(pa.large_binary())
    if isinstance(large_binary, pa.ChunkedArray):
        large_binary = large_binary.combine_chunks()
    if not len(large_binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_to_matrix(
    values: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Deserialize binary values into a matrix; the inverse of :func:`matrix_to_binary`."""
    return flatten_bytes(values)[0].view(dtype).reshape(-1, width)
