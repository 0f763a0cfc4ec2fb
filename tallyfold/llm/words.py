"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

SPACE = ord(" ")

# Byte translation tables that map every separator to a space and optionally lowercase A-Z.
CASE_SENSITIVE = bytes(SPACE if byte in b"\t\n\v\f\r" else byte for byte in range(256))
LOWER_CASE = CASE_SENSITIVE.lower()
ALPHANUMERIC = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()

# Equivalent tokenization rules as regular expressions, for Spark's built-in functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Spans are read eight bytes at a time, so a buffer needs this padding after its last span.
PADDING = b" " * 8

# Number of bits needed for a text's index within its chunk.
TEXT_INDEX_BITS = 12

_CHUNK_BYTES = 2**19
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def iter_text_chunks(column: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, whole texts) chunks sized for the CPU cache. Nulls become empty texts."""
    start_row, texts, num_bytes = 0, [], 0
    for scalar in column:
        texts.append(scalar.as_buffer().to_pybytes() if scalar.is_valid else b"")
        num_bytes += len(texts[-1])
        if num_bytes >= _CHUNK_BYTES or len(texts) == 2**TEXT_INDEX_BITS:
            yield slice(start_row, start_row + len(texts)), texts
            start_row = start_row + len(texts)
            texts = []
            num_bytes = 0
    if texts:
        yield slice(start_row, len(column)), texts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position in that list, for flattened lists of `sizes`."""
    offsets = np.cumsum(sizes) - sizes
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return list_indices, np.arange(len(list_indices)) - np.repeat(offsets, sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span. `data` must end with `PADDING`."""
    blocks = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += (lengths + 1).astype(np.uint64) * _GOLDEN_RATIO_64

    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) >> 3
    span_indices, positions = ragged_indices(tail_block_counts)
    offsets = starts[long_spans][span_indices] + 8 * (positions + 1)
    tails = (
        blocks[offsets]
        & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_indices] - offsets, 8)]
    )
    tails = mix64(tails + (positions + 1).astype(np.uint64) * _GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(
        tails, np.cumsum(tail_block_counts) - tail_block_counts
    )
    return mix64(hashes)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Attributes:
        starts, ends: Byte offsets of each word in the concatenated buffer.
        origins: Byte offset of each text in the concatenated buffer.
        firsts, counts: Index of each text's first word, and its word count.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self._data = b" ".join([b"", *texts, PADDING]).translate(translation_table)
        is_word_byte = np.frombuffer(self._data, np.uint8) != SPACE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        word_offsets = np.searchsorted(self.starts, self.origins)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_length` bytes."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return hash_spans(self._data, self.starts, ends)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and word range of each sliding window of `width` words.

        A non-empty text with fewer than `width` words produces a single window.
        """
        widths = np.minimum(self.counts, width)
        window_counts = np.where(self.counts > 0, self.counts - widths + 1, 0)
        text_indices, positions = ragged_indices(window_counts)
        starts = np.repeat(self.firsts, window_counts) + positions
        return text_indices, starts, starts + np.repeat(widths, window_counts)

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Return the words in each span as a list of byte strings."""
        boundaries = pa.py_buffer(np.append(self._edges, len(self._data)))
        buffers = [None, boundaries, pa.py_buffer(self._data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(self._edges), buffers)
        span_indices, positions = ragged_indices(ends - starts)
        offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, segments.take(2 * (starts[span_indices] + positions))
        )


class RollingHasher:
    """Hashes any span of words in constant time. Families 0 and 1 give independent hashes."""

    def __init__(self, word_hashes: np.ndarray, family: int = 0):
        base = _SPLITMIX_MULTIPLIERS[family]
        size = len(word_hashes)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(size, base, np.uint64)), out=self._sums[1:]
        )
        self._unwind = np.cumprod(np.full(size + 1, pow(base, -1, 2**64), np.uint64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unwind[starts])
