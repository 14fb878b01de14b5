"""NumPy helpers for ragged arrays stored as flat values plus offsets, like Arrow strings and lists."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each with a total weight below ``limit`` excluding its last row."""
    slice_starts = np.flatnonzero(run_starts(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(weights)])
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and row offsets, without copying the values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the texts' code points, and the offsets of each text."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(list(map(len, texts)))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[positions] & _LOW_BYTES[np.minimum(n_remaining, 8)])

    hashes = hash_blocks(starts, lengths) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_blocks = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, n_blocks)
    tail_hashes = hash_blocks(
        np.repeat(starts[long_spans], n_blocks) + offsets,
        np.repeat(lengths[long_spans], n_blocks) - offsets,
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_hashes + offsets.view(np.uint64)), lengths_to_offsets(n_blocks)[:-1]
    )
    return mix64(hashes)


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes, and the offsets of each text into it.

    ``translation_table`` maps every byte to a replacement. Bytes mapped to a space are word delimiters.
    """
    data, offsets = to_byte_buffer(pc.binary_join_element_wise(texts, "", " "))
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    word_boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = word_boundaries[::2].copy()
    return hash_spans(data, starts, word_boundaries[1::2] - starts), np.searchsorted(
        starts, offsets
    )
