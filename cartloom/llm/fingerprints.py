"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    lit,
    size,
    try_divide,
)

from cartloom.llm.arrays import (
    code_points,
    rolling_hashes,
    stack_ragged,
    is_run_start,
    window_minima,
)
from cartloom.llm.batches import with_computed
from cartloom.llm.columns import sanitise_text

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def with_fingerprints(
    docs: DataFrame, *columns: str, gram: int = 12, window: int = 21
) -> DataFrame:
    """Add ``<column>_fingerprint``, a struct of ``hashes`` and ``positions``, for each text column (default: text).

    Hashes every n-gram of ``gram`` code points and keeps the minimum of each sliding window of ``window`` hashes,
    choosing the rightmost on ties. Two texts with a common substring of ``gram + window - 1`` code points are therefore
    guaranteed to share a hash. Its positions, as zero-based code point offsets, locate the match.

    Null or empty text produces no hashes. Text shorter than a window produces one hash, which covers the whole text if
    it is shorter than an n-gram. Rows are processed independently, regardless of id or length, and identical texts get
    identical fingerprints.
    """
    columns = columns or ("text",)
    schema = ", ".join(
        f"`{name}_fingerprint` struct<hashes: array<bigint>, positions: array<int>>"
        for name in columns
    )
    compute = partial(_fingerprint_columns, gram=gram, window=window)
    return with_computed(
        docs, compute, [sanitise_text(name) for name in columns], schema
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    intersection_size, union_size = (
        size(set_op(left["hashes"], right["hashes"]))
        for set_op in (array_intersect, array_union)
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def winnow(
    symbols: np.ndarray, gram: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes that winnowing selects from a single text, and their positions."""
    hashes = rolling_hashes(symbols, max(min(gram, len(symbols)), 1))
    # Order hashes by their upper 32 bits. The lower 32 bits decrease with position, so ties go to the rightmost hash.
    sort_keys = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    minima = window_minima(sort_keys, min(window, len(hashes)))
    positions = (~minima[is_run_start(minima)] & _LOW_32_BITS_MASK).astype(np.int32)
    return hashes[positions].view(np.int64), positions


def _fingerprint_columns(*columns: pa.Array, gram: int, window: int) -> list[pa.Array]:
    fingerprints = []
    for texts in map(code_points, columns):
        hashes, positions = zip(
            *(winnow(texts[row], gram, window) for row in range(len(texts))),
            strict=True,
        )
        field_arrays = [
            stack_ragged(hashes, np.int64).to_lists(),
            stack_ragged(positions, np.int32).to_lists(),
        ]
        fingerprints.append(
            pa.StructArray.from_arrays(field_arrays, ["hashes", "positions"])
        )
    return fingerprints
