"""NumPy and Arrow helpers used inside tasks: batch size limits, ragged arrays and word tokenization."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 2 << 20

WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NON_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.LargeStringArray
    codes: np.ndarray
    offsets: np.ndarray


def limit_batch_size(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the total size of `columns` exceeds `MAX_BATCH_BYTES` by at most one row.

    Switches Arrow to the system allocator, which NumPy also uses, so each can reuse memory freed by the
    other. Unused memory is released to the OS at the end, since a Python worker outlives its task.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )
        slice_starts = np.flatnonzero(
            np.diff(lengths_to_offsets(row_bytes)[:-1] // MAX_BATCH_BYTES, prepend=-1)
        )
        for start, length in zip(
            slice_starts, np.diff(slice_starts, append=len(batch))
        ):
            yield batch.slice(start, length)
    release_memory()


def release_memory() -> None:
    """Release unused memory in this worker's Arrow memory pools to the OS."""
    for backend in pa.supported_memory_backends():
        getattr(pa, f"{backend}_memory_pool")().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment delimited by `offsets`. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_string_array(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeStringArray:
    """Build a string array from UTF-8 `data`, split at `offsets`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of numeric `values`, split at the element `offsets`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from `values`, split at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_isin(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of `data` that are in `byte_set`."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), np.bool_
    )


def split_words(texts: pa.Array, separators: bytes) -> EncodedWords:
    """Lowercase ASCII letters, split on the ASCII characters in `separators` and dictionary-encode the words."""
    data, text_offsets = get_bytes_and_offsets(texts)
    data = data.tobytes().lower()
    is_separator = byte_isin(data, separators)
    after_boundary = np.concatenate([[True], is_separator])
    after_boundary[text_offsets] = True
    starts = np.flatnonzero(after_boundary[:-1] & ~is_separator)
    before_boundary = np.concatenate([is_separator, [True]])
    before_boundary[text_offsets] = True
    ends = np.flatnonzero(before_boundary[1:] & ~is_separator) + 1
    words = to_string_array(
        data.translate(None, separators), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return (
        pc.index_in(values, value_set=value_set)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
