"""NumPy and Arrow helpers for vectorized operations on variable-length rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`. An oversized item gets its own slice."""
    prefix_sums, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's byte length plus one, so that empty and null values have a non-zero weight."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def split_text_batches(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches so their `text` column holds at most `max_bytes`. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in slices_by_weight(text_sizes(batch["text"]), max_bytes):
            yield batch[row_slice]


def rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by `key` so that no group spans batches. Groups must be bounded in size."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = int(run_bounds(combined[key].to_numpy())[-2])
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    yield from pending


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Pad each text with a space on both sides so words cannot merge across texts. Nulls are treated as empty."""
    return pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as a binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def array_from_offsets(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array by splitting `data` at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        .cast(pa.binary())
        .view(data_type)
    )


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
