"""NumPy and Arrow helpers for the batches of texts that Spark passes to a task.

A batch is stored as a ragged array: one flat array of values, plus the *counts* of values per text.
The contiguous values that belong to one text form a *segment*.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**21
# Assumed per-row overhead, so that memory use is also bounded for batches of many tiny rows.
ROW_OVERHEAD_BYTES = 256

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` of whole texts, to bound a task's memory use."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their frequencies."""
    return np.unique(values, return_counts=True)


def to_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers much faster than an array."""
    offsets = pa.py_buffer(counts_to_offsets(counts) * values.itemsize)
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(counts), [None, offsets, pa.py_buffer(values)]
    )
    return packed.cast(pa.binary())


def from_binary(
    packed: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array without nulls into flat values and per-row counts."""
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def texts_to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return newline-terminated UTF-8 bytes and per-text byte counts, treating null as empty."""
    terminator = pa.scalar("\n", texts.type)
    separator = pa.scalar("", texts.type)
    return from_binary(
        pc.binary_join_element_wise(texts.fill_null(""), terminator, separator),
        np.uint8,
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 32) & ((data < 9) | (data > 13))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def count_per_segment(positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the sorted ``positions`` that fall in each segment, given the segment ``lengths``."""
    return np.diff(np.searchsorted(positions, counts_to_offsets(lengths)))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + _GAMMA
    hashes ^= hashes >> 30
    hashes *= _FIRST_MIX
    hashes ^= hashes >> 27
    hashes *= _SECOND_MIX
    hashes ^= hashes >> 31
    return hashes


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine integer arrays element-wise into one 64-bit hash per position."""
    hashes = hash_integers(first)
    for values in others:
        hashes = hash_integers(hashes + values.astype(np.uint64, copy=False))
    return hashes


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_blocks = (lengths + 7) >> 3
    block_offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
    remaining_bytes = np.repeat(lengths, n_blocks) - block_offsets
    blocks = (
        uint64_view[np.repeat(starts, n_blocks) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.cumsum(combine_hashes(blocks, remaining_bytes))[
        counts_to_offsets(n_blocks)[1:] - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def shingle_hashes(
    word_hashes: np.ndarray, n_words: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of ``shingle_size`` words, and the shingle count per text.

    A shorter text yields a single shingle of all its words; a text with no words yields none.
    """
    offsets = counts_to_offsets(n_words + shingle_size)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    shingle_starts = concat_ranges(offsets[:-1], counts)
    return (
        combine_hashes(
            *(padded[shift:][shingle_starts] for shift in range(shingle_size))
        ),
        counts,
    )
