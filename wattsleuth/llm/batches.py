"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1024


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets."""
    values = as_bytes(values)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_padded_bytes(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with `prefix` and `suffix`, then apply `flatten_bytes`."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    return flatten_bytes(
        pc.binary_join_element_wise(prefix, as_bytes(texts), suffix, separator)
    )


def binary_from_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row i holds `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize `matrix` to a binary column with one value per row."""
    return binary_from_offsets(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def binary_to_matrix(column: pa.Array, dtype) -> np.ndarray:
    """Deserialize a column produced by `matrix_to_binary`. The column must not be empty."""
    return flatten_bytes(column)[0].view(dtype).reshape(len(column), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position in its row, for flattened rows of these lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def list_column(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Build a list column from flat values and their row indices, which must be sorted ascending."""
    offsets = pa.array(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, pa.array(values))


def struct_column(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within the size limits. An oversized text gets its own slice."""
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(start + 1, min(byte_limit_stop, start + max_rows))
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], **limits: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into `chunks` based on the size of its `text` column."""
    for batch in batches:
        for row_slice in chunks(batch["text"], **limits):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by integer `keys` so that no group spans multiple batches.

    Yields each batch with the row slices of its groups. Unlike a grouped map, this has almost no
    per-group overhead, which matters when most groups have two rows.
    """
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        if len(starts) > 1:
            yield batch[: starts[-1]], [slice(*bounds) for bounds in pairwise(starts)]
        pending = batch[starts[-1] :]
    if pending is not None and len(pending):
        yield pending, [slice(0, len(pending))]
