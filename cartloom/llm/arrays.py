"""NumPy views of Arrow string arrays, and the vectorised hash functions used by the operators."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: an odd multiplier whose powers are well distributed.
HASH_BASE = 0x9E3779B97F4A7C15

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Keep the values where ``mask`` is true, preserving the number of rows."""
        return RaggedArray(
            self.values[mask],
            self.offsets - np.searchsorted(np.flatnonzero(~mask), self.offsets),
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def stack_ragged(rows: list[np.ndarray], dtype: type) -> RaggedArray:
    return RaggedArray(
        np.concatenate([np.empty(0, dtype), *rows], dtype=dtype),
        lengths_to_offsets([len(row) for row in rows]),
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_spans(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans into chunks of at most ``max_length``, returning each chunk's span index, start and length."""
    n_chunks = -(-lengths // max_length)
    span_ids = np.repeat(np.arange(len(starts)), n_chunks)
    chunk_offsets = concat_ranges(0, n_chunks) * max_length
    return (
        span_ids,
        starts[span_ids] + chunk_offsets,
        np.minimum(lengths[span_ids] - chunk_offsets, max_length),
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def factorise(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as integer codes in order of appearance, returning the codes and the first index of each."""
    codes = values.dictionary_encode().indices.to_numpy()
    return codes, np.flatnonzero(is_run_start(np.maximum.accumulate(codes)))


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each string. Nulls become empty rows."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each string. Nulls become empty rows."""
    points = np.frombuffer(
        utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return RaggedArray(
        points, lengths_to_offsets(pc.fill_null(pc.utf8_length(texts), 0).to_numpy())
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of ``window_size`` symbols, finalised with ``mix64``.

    The computation is vectorised over all positions, and each pass doubles the window size.
    """
    if len(symbols) < window_size:
        return np.empty(0, np.uint64)
    hashes = symbols = symbols + np.uint64(1)
    current_size = 1
    for bit in bin(window_size)[3:]:
        hashes = (
            hashes[:-current_size] * pow(HASH_BASE, current_size, 2**64)
            + hashes[current_size:]
        )
        current_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * HASH_BASE + symbols[current_size:]
            current_size += 1
    return mix64(hashes)


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def find_word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of true values within rows, returning their starts, lengths and per-row offsets into the runs."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    last_indices = np.flatnonzero(word_mask & ~is_continuation[1:])
    return starts, last_indices + 1 - starts, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(chunk_starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[chunk_starts] << (64 - 8 * n_bytes).astype(np.uint64))

    hashes = hash_chunks(starts, np.minimum(lengths, 8)) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    span_ids, chunk_starts, n_bytes = split_spans(
        starts[long_spans] + 8, lengths[long_spans] - 8, 8
    )
    np.add.at(
        hashes,
        long_spans[span_ids],
        mix64(
            hash_chunks(chunk_starts, n_bytes)
            + (chunk_starts - starts[long_spans[span_ids]]).astype(np.uint64)
            * HASH_BASE
        ),
    )
    return mix64(hashes)


def find_sorted_indices(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(query_keys.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)
