"""Tokenize and fingerprint a batch of texts with vectorized operations on its UTF-8 buffer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Longer strings are rare enough to be hashed one at a time.
_SHORT_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of some texts, numbered through.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the ``counts[t]`` words from ``bounds[t]`` on.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_utf8_buffers(texts)
        in_word = np.zeros(len(self.data) + 2, dtype=bool)
        in_word[1:-1] = ~is_whitespace(self.data)
        continues_word = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(in_word[1:] & ~continues_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return from_utf8_buffers(
            self.data[~is_whitespace(self.data)],
            counts_to_offsets(self.ends - self.starts),
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and 64-bit fingerprint of each ``size``-word window within a text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        window_starts = concat_ranges(self.bounds[:-1], window_counts)
        return (
            counts_to_run_ids(window_counts),
            window_starts,
            rolling_fingerprints(self.hashes(), size)[window_starts],
        )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of non-null strings and their start offsets, followed by the final end offset."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of ``to_utf8_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit keys."""
    keys = keys ^ (keys >> np.uint64(30))
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
        )
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def rolling_fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a fingerprint of each full sliding window ``hashes[i:i + size]``."""
    num_windows = max(len(hashes) - size + 1, 0)
    weighted_sums = np.zeros(num_windows, np.uint64)
    for offset, multiplier in enumerate(
        mix64(np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)
    ):
        weighted_sums += hashes[offset : offset + num_windows] * multiplier
    return mix64(weighted_sums)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. For Boolean input, count the true values."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions below ``length`` covered by at least one range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
