"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

# Texts are processed in slices of about this size to limit the memory used by temporary arrays.
SLICE_BYTES = 2**20


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], text_col: str, return_type: str
) -> Column:
    """Apply ``kernel`` to slices of whole texts in an Arrow UDF, treating nulls as empty strings.

    The UDF is marked nondeterministic only so that Spark doesn't evaluate it a second time for a filter.
    """

    @arrow_udf(return_type)
    def apply_per_slice(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return apply_per_slice.asNondeterministic()(expr(f"string({text_col})"))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, with nulls as empty strings. An oversized text gets its own slice.

    Memory freed while processing a slice is returned to the OS before the next one is yielded.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in slice_by_weight(sizes + 1, max_bytes):
        yield texts[row_slice].fill_null("")
        release_freed_memory()


def release_freed_memory() -> None:
    """Return unused pages cached by the Arrow and C library allocators to the OS.

    The allocators don't share pages and workers outlive their tasks, so a worker's memory usage would otherwise
    stay at the sum of both peaks.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. A heavier item gets its own slice."""
    cumulative, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative, cumulative[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes and their boundary offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def read_uint64_at(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte position, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[positions]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges: starts 5 and 0 with sizes 2 and 3 give 5, 6, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [len(values) > 0]])
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)
