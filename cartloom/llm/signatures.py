"""Word shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cartloom.llm.arrays import (
    ASCII_LOWER,
    HASH_BASE,
    IS_SPACE,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    is_run_start,
    utf8_bytes,
    find_word_spans,
)

_ELEMENTS_AT_ONCE = 1 << 17


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words yields one shingle.
    """
    data = utf8_bytes(texts)
    starts, lengths, offsets = find_word_spans(~IS_SPACE[data.values], data.offsets)
    words = RaggedArray(hash_spans(ASCII_LOWER[data.values], starts, lengths), offsets)
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    shingle_starts = concat_ranges(offsets[:-1], counts)
    n_available = np.repeat(words.lengths, counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for step in range(shingle_size):
        hashes = mix64(
            hashes
            + words.values.take(shingle_starts + step, mode="clip")
            * (step < n_available)
        )
    shingles = RaggedArray(hashes, lengths_to_offsets(counts))
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.where(is_run_start(hashes) | is_run_start(shingles.rows))


def super_min_hash(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` slots per set.

    Two sets match in a slot with probability equal to their Jaccard similarity. Each element seeds its own permutation
    of the slots and draws a value between ``j`` and ``j + 1`` for the slot of rank ``j``; each slot keeps its minimum.
    Since an element can rank only one slot first, the slots are negatively correlated, which lowers the variance.
    Processing of a set stops early at the first rank that cannot lower any of its slots.
    """
    signatures = np.full((len(sets), size), np.inf)
    set_ids = sets.rows
    for start in range(0, len(set_ids), _ELEMENTS_AT_ONCE):
        batch = slice(start, start + _ELEMENTS_AT_ONCE)
        first, last = set_ids[batch][[0, -1]]
        _update_signatures(
            signatures[first : last + 1], sets.values[batch], set_ids[batch] - first
        )
    return signatures


def _update_signatures(
    signatures: np.ndarray, seeds: np.ndarray, set_ids: np.ndarray
) -> None:
    size = signatures.shape[1]
    permutations = np.tile(np.arange(size, dtype=np.min_scalar_type(size)), len(seeds))
    offsets = np.arange(len(seeds)) * size
    for rank in range(size):
        if not len(seeds):
            break
        seeds = seeds + HASH_BASE
        random = mix64(seeds)
        swap_idx = (
            offsets + rank + ((random >> 32) * (size - rank) >> 32).view(np.int64)
        )
        slots = permutations[swap_idx]
        permutations[swap_idx] = permutations[offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * size + slots,
            rank + (random & 0xFFFFFFFF).view(np.int64) / 2**32,
        )
        is_active = (signatures.max(axis=1) > rank + 1)[set_ids]
        seeds = seeds[is_active]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per LSH band of consecutive slots, salted so that different bands hash differently."""
    salted = mix64(
        signatures.view(np.uint64)
        + np.arange(signatures.shape[1], dtype=np.uint64) * HASH_BASE
    )
    return salted.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
