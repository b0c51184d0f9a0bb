"""Helpers for vectorized text processing on executors, in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 1 << 20


def to_valid_utf8(text: Column | str) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the final end offset."""
    _, offsets_buffer, data_buffer = (
        binary_array := texts.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from ``data`` and the byte offsets that delimit its values."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype("i4")), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_flags_per_run(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the flags that are set in each run."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def to_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def iter_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive runs totaling at most ``max_size`` elements. An oversized run gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF.

    ``func`` receives small batches of complete, non-null texts and must return one value per text.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_slices(
                get_bytes_and_offsets(texts)[1], slice_bytes
            ):
                yield func(texts[batch_slice].cast(pa.string()))
            pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        to_valid_utf8(text)
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per value of the numeric column ``key``. The input must be sorted by ``key``."""
    pending, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        starts = [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1]
        for start, stop in zip(starts, [*starts[1:], len(keys)], strict=True):
            if pending and keys[start] != current_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:stop])
            current_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)
