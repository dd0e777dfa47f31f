"""Column-wise construction of the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array.

Implements Bauer, Cox and Rosone (2013), with the LCP extension of Cox, Garofalo, Rosone and Sciortino (2016). A string
collection is a matrix of at most 255 columns with one right-aligned, zero-padded string per row. Pass ``n`` inserts
each string's suffix of length ``n``. Between passes the transform is spilled to a file, which is only read and written
sequentially.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

_END_SYMBOL = 0


def build_transforms(
    collections: Sequence[np.ndarray], spill_dir: str
) -> Iterator[np.ndarray]:
    """Build a two-row array for each collection, with one column per suffix in sorted order.

    The first row is the BWT: the symbol preceding the suffix, or 0. The second is the LCP array: the length of the
    prefix shared with the previous suffix. Equal suffixes are ordered by row index. All collections are processed in
    lockstep and share one file per pass in ``spill_dir``, so only one transform is held in memory at a time.
    """
    filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", spill_dir))
    builders = [_BwtBuilder(strings) for strings in collections]
    transforms = [np.empty((2, 0), np.uint8) for _ in builders]
    while not all(builder.is_done for builder in builders):
        updated = (
            builder.insert_column(transform)
            for builder, transform in zip(builders, transforms, strict=True)
        )
        transforms = _spill_to_file(filesystem, f"{path}/{uuid4().hex}", updated)
    return iter(transforms)


def build_suffix_array(
    bwt: np.ndarray, n_strings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and length of each sorted suffix by following the LF mapping from each string's end."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(lf_mapping))
    rows, lengths = np.empty((2, len(lf_mapping)), np.int32)
    active_rows = positions = np.arange(n_strings)
    length = 0
    while len(active_rows):
        rows[positions], lengths[positions] = active_rows, length
        has_more = bwt[positions] != _END_SYMBOL
        active_rows = active_rows[has_more]
        positions = lf_mapping[positions[has_more]]
        length = length + 1
    return rows, lengths


class _BwtBuilder:
    """Incremental BWT builder that tracks the row, position and LCP values of each suffix to insert next."""

    def __init__(self, strings: np.ndarray) -> None:
        self._columns = iter(
            np.ascontiguousarray(np.pad(strings, ((0, 0), (1, 0))).T[::-1])
        )
        self._n_strings = len(strings)
        self._rows = self._places = np.arange(len(strings))
        self._with_previous = self._with_next = 0

    @property
    def is_done(self) -> bool:
        return not len(self._rows)

    def insert_column(self, transform: np.ndarray) -> np.ndarray:
        if self.is_done:
            return transform
        is_existing = np.ones(transform.shape[1] + len(self._rows), bool)
        is_existing[self._places] = False
        bwt, lcp = updated = np.empty((2, len(is_existing)), np.uint8)
        bwt[is_existing], lcp[is_existing] = transform
        bwt[self._places] = next(self._columns)[self._rows]
        # Wrapping is safe: the last suffix has no successor and the first has no predecessor, so both LCPs are 0.
        lcp.put(self._places + 1, self._with_next, mode="wrap")
        lcp[self._places] = self._with_previous
        self._place_longer_suffixes(bwt, lcp, is_existing)
        return updated

    def _place_longer_suffixes(
        self, bwt: np.ndarray, lcp: np.ndarray, is_existing: np.ndarray
    ) -> None:
        """Compute the insert positions and LCP values for the next pass.

        A suffix extended by a symbol sorts between the suffixes extended from that symbol's adjacent occurrences.
        """
        symbol_order = np.argsort(bwt, kind="stable")[
            len(bwt) - np.count_nonzero(bwt) :
        ]
        ranks = np.flatnonzero(~is_existing.take(symbol_order))
        previous, current, following = (
            symbol_order.take(ranks + offset, mode="clip") for offset in (-1, 0, 1)
        )
        row_by_position = np.empty(len(bwt), np.int32)
        row_by_position[self._places] = self._rows
        self._rows, self._places = row_by_position[current], ranks + self._n_strings

        left = np.concatenate([previous, current])
        right = np.concatenate([current, following])
        matching_pairs = np.flatnonzero((bwt[left] == bwt[right]) & (left < right))
        pair_lcp = np.zeros(len(left), np.uint8)
        pair_lcp[matching_pairs] = 1 + _range_minima(
            lcp, left[matching_pairs] + 1, right[matching_pairs] + 1
        )
        self._with_previous, self._with_next = pair_lcp.reshape(2, -1)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``[start, stop)`` range using a sparse table."""
    levels = np.log2(stops - starts).astype(np.int64)
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        step = 1 << level
        np.minimum(
            table[level, :-step], table[level, step:], out=table[level + 1, :-step]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )


def _spill_to_file(
    filesystem: FileSystem, path: str, transforms: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Eagerly write the transforms to a new file and return an iterator that reads them back, then deletes the file."""
    with filesystem.open_output_stream(path) as stream:
        sizes = [stream.write(transform) for transform in transforms]

    def read_transforms() -> Iterator[np.ndarray]:
        with filesystem.open_input_stream(path) as stream:
            for size in sizes:
                yield np.frombuffer(stream.read(size), np.uint8).reshape(2, -1)
        filesystem.delete_file(path)

    return read_transforms()
