"""Exact substring deduplication across documents, using suffix arrays built by column-wise insertion.

A *window* is ``min_length`` consecutive bytes of one document, and its *anchor* (minimizer) is the minimum hash of its
shorter n-grams. Equal windows have equal anchors, so sharding by anchor splits one huge suffix array into small ones
without losing a match. Consecutive windows with the same anchor are shuffled together as a *segment*.

1. Count the anchors in each block of documents, and find those that occur more than once in the corpus.
2. Shuffle each distinct segment of those anchors to the anchor's bucket. To avoid skew, the windows of a hot anchor are
   partitioned individually by their own hash, which spreads them over all buckets.
3. Sort the suffixes of the segments in each bucket. A run of suffixes with a common prefix of ``min_length`` symbols is
   one window, which is a duplicate in every document of that run except the earliest.
4. Remove the duplicate windows from each block.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartloom.llm.arrays import (
    RaggedArray,
    split_spans,
    mix64,
    factorise,
    lengths_to_offsets,
    find_sorted_indices,
    rolling_hashes,
    hash_spans,
    is_run_start,
    utf8_bytes,
    window_minima,
    find_word_spans,
)
from cartloom.llm.batches import configure_arrow_batch_size, iter_batch_slices
from cartloom.llm.burrows_wheeler import build_transforms, build_suffix_array
from cartloom.llm.columns import document_key, with_findings
from cartloom.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    pack_records,
    build_record_array,
    unpack_records,
)
from cartloom.session import rows_per_slice
from cartloom.sources.scratch import create_scratch_folder, materialize_to_parquet

_RESULT_SCHEMA = "n_bytes bigint, removed_spans array<struct<start: bigint, stop: bigint>>, remainder binary"
_MAX_WINDOWS_PER_SEGMENT = 27
_MAX_WINDOW_LENGTH = 256 - _MAX_WINDOWS_PER_SEGMENT
_SEGMENTS_PER_COLLECTION = 2000
_HASH_BATCH_SIZE = 1 << 16

_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "u4"), ("count", "u4")])
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "u4"), ("is_hot", "?")])
# A segment deduplicated within its block before the shuffle. A segment's position is that of its last window.
_COPY_DTYPE = np.dtype([("position", "u4"), ("original", "u4"), ("n_windows", "u1")])
_OWN_BLOCK = -1


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Adds ``n_bytes``, the maximal ``removed_spans`` (start, stop) as UTF-8 byte offsets, and the binary ``remainder``.
    Matches are exact, never cross document boundaries, and are computed on the original input. With
    ``whole_characters``, a character is removed only if all its bytes are, so the remainder is valid UTF-8.

    Null text is treated as empty. Substrings repeated only within one document, or only across rows with the same id,
    are kept. Rows with a null id are excluded from matching and keep their text. A task holds about ``block_bytes`` of
    text, or one document if that is larger. Any number of rows with the same id and text get the same result.
    """
    if not 1 <= min_length <= _MAX_WINDOW_LENGTH:
        raise ValueError(f"min_length must be between 1 and {_MAX_WINDOW_LENGTH}.")
    n_blocks, is_skewed = _plan_blocks(docs, block_bytes)
    if not is_skewed:
        return _remove_in_blocks(docs, n_blocks, min_length, whole_characters)
    # Duplicate rows hash to the same block and would overflow it, so deduplicate them and join the results back.
    distinct = materialize_to_parquet(
        docs.select("doc_id", "text").distinct()
    ).withColumn("document", document_key())
    results = _remove_in_blocks(
        distinct, _plan_blocks(distinct, block_bytes)[0], min_length, whole_characters
    )
    return with_findings(docs, results.drop("doc_id", "text"))


def _remove_in_blocks(
    docs: DataFrame, n_blocks: int, min_length: int, whole_characters: bool
) -> DataFrame:
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    search = _DuplicateSpanSearch(
        min_length,
        n_blocks,
        rows_per_slice(spark),
        create_scratch_folder(spark, "suffixes"),
    )

    added_schema = StructType.fromDDL(_RESULT_SCHEMA)
    docs = docs.drop(*added_schema.names)
    column_names = [
        name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    input_df = docs.toDF(*column_names).withColumn("text", make_valid_utf8("text"))
    schema = StructType(input_df.schema.toNullable().fields + added_schema.fields)
    arrow_schema = to_arrow_schema(schema)

    def remove_spans(rows: pa.Table, flags: pa.Table) -> pa.Table:
        columns = rows.select(column_names).columns + search.cut(
            _Block(rows), flags, whole_characters
        )
        return pa.table(columns, names=arrow_schema.names).cast(arrow_schema)

    # All three consumers of the blocks reuse one shuffle.
    blocks = input_df.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    ).groupBy("block")
    counts = blocks.applyInArrow(
        lambda key, rows: search.count_anchors(key[0].as_py(), _Block(rows)),
        SHUFFLE_BLOCK_SCHEMA,
    )
    shared = counts.groupBy("address").applyInArrow(
        lambda packed: search.find_shared_anchors(packed), SHUFFLE_BLOCK_SCHEMA
    )
    segments = blocks.cogroup(shared.groupBy("address")).applyInArrow(
        lambda key, rows, packed: search.send_segments(
            key[0].as_py(), _Block(rows), packed
        ),
        SHUFFLE_BLOCK_SCHEMA,
    )
    flags = segments.groupBy("address").applyInArrow(
        lambda packed: search.judge_segments(packed), SHUFFLE_BLOCK_SCHEMA
    )
    return (
        blocks.cogroup(flags.groupBy("address"))
        .applyInArrow(remove_spans, schema)
        .toDF(*docs.columns, *added_schema.names)
    )


def _plan_blocks(docs: DataFrame, block_bytes: int) -> tuple[int, bool]:
    """Return the number of blocks and whether the duplicates of a single row would overflow a block.

    The number of blocks is large enough to bound their size and to use the available cores.
    """
    size = coalesce(octet_length("text"), lit(0)) + 64
    group_sizes = docs.groupBy(xxhash64("doc_id", "text")).agg(
        F.sum(size).alias("total"), F.max(size).alias("each")
    )
    n_bytes, max_duplicate_bytes = group_sizes.agg(
        F.sum("total"), F.max(col("total") - col("each"))
    ).first()
    min_blocks = (n_bytes or 1) / block_bytes
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        max(ceil(min_blocks), min(4 * cores, ceil(16 * min_blocks))),
        (max_duplicate_bytes or 0) > block_bytes,
    )


class _Block:
    """The concatenated bytes of a group of documents. A window is identified by the offset of its first byte."""

    def __init__(self, rows: pa.Table) -> None:
        self.order = pc.sort_indices(
            rows, [("doc_id", "ascending"), ("text", "ascending")]
        )
        ids = rows["doc_id"].take(self.order)
        self.texts = utf8_bytes(rows["text"].take(self.order).combine_chunks())
        self.has_id = ids.is_valid().to_numpy()
        self._ids = ids.fill_null(0).to_numpy()

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[
            np.searchsorted(self.texts.offsets, positions, side="right") - 1
        ]


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    min_length: int
    n_buckets: int
    hot_count: int
    folder: str

    @cached_property
    def n_slots(self) -> int:
        """The number of n-grams per window, which is also the maximum number of windows per segment."""
        return min(_MAX_WINDOWS_PER_SEGMENT, self.min_length // 2 + 1)

    @cached_property
    def segment_record(self) -> np.dtype:
        symbols = ("symbols", "u1", (self.min_length + self.n_slots - 1,))
        return np.dtype(
            [symbols, ("shard", "u1"), ("position", "u4"), ("doc_id", "i8")]
        )

    @cached_property
    def verdict_record(self) -> np.dtype:
        return np.dtype([("position", "u4"), ("is_repeat", "?", (self.n_slots,))])

    def count_anchors(self, block_id: int, block: _Block) -> pa.Table:
        anchors, counts = np.unique(self._segments(block)[0], return_counts=True)
        return pack_records(
            build_record_array(_ANCHOR_COUNT_DTYPE, anchors, counts),
            anchors >> 32,
            block_id,
        )

    def find_shared_anchors(self, packed: pa.Table) -> pa.Table:
        counts, block_ids = unpack_records(packed, _ANCHOR_COUNT_DTYPE)
        codes, _ = factorise(pa.array(counts["anchor"]))
        totals = np.bincount(codes, counts["count"])[codes]
        shared = np.flatnonzero(totals > 1)
        records = build_record_array(
            _SHARED_ANCHOR_DTYPE,
            counts["anchor"][shared],
            totals[shared] > self.hot_count,
        )
        return pack_records(records, block_ids[shared], packed["address"][0].as_py())

    def send_segments(self, block_id: int, block: _Block, packed: pa.Table) -> pa.Table:
        shared, buckets = unpack_records(packed, _SHARED_ANCHOR_DTYPE)
        shared_keys = buckets << 32 | shared["anchor"]
        anchors, positions, n_windows = self._segments(block)
        is_shared = find_sorted_indices(np.sort(shared_keys), anchors) >= 0
        anchors = anchors[is_shared]
        positions = positions[is_shared]
        n_windows = n_windows[is_shared]
        distinct_idx, segments, copies = self._distinct_segments(
            block, anchors, positions, n_windows
        )

        is_hot = np.isin(anchors[distinct_idx], shared_keys[shared["is_hot"]])
        hot_idx = distinct_idx[is_hot]
        _, window_starts, ones = split_spans(
            positions[hot_idx] - n_windows[hot_idx] + 1, n_windows[hot_idx], 1
        )
        hashes = self._with_bucket(
            hash_spans(block.texts.values, window_starts, ones * self.min_length)
        )
        distinct_window_idx, windows, window_copies = self._distinct_segments(
            block, hashes, window_starts, ones
        )

        all_copies = np.concatenate([copies, window_copies])
        return pa.concat_tables(
            [
                pack_records(
                    segments[~is_hot], anchors[distinct_idx[~is_hot]] >> 32, block_id
                ),
                pack_records(windows, hashes[distinct_window_idx] >> 32, block_id),
                pack_records(
                    all_copies, np.full(len(all_copies), -1 - block_id), block_id
                ),
            ]
        )

    def judge_segments(self, packed: pa.Table) -> pa.Table:
        """Flag duplicate windows and route the flags to their source blocks.

        A negative address holds a block's copy records, which are passed back to that block unchanged.
        """
        bucket = packed["address"][0].as_py()
        if bucket < 0:
            return pack_records(*unpack_records(packed, _COPY_DTYPE), _OWN_BLOCK)
        segments, block_ids = unpack_records(packed, self.segment_record)
        codes, first_idx = _factorize_rows(segments["symbols"])
        segment_min_ids = segments["doc_id"][first_idx]
        np.minimum.at(segment_min_ids, codes, segments["doc_id"].copy())
        window_min_ids = self._earliest_owners(segments[first_idx], segment_min_ids)
        is_duplicate = np.column_stack(
            [slot[codes] < segments["doc_id"] for slot in window_min_ids]
        )
        match_idx = np.flatnonzero(is_duplicate.any(axis=1))
        flags = build_record_array(
            self.verdict_record,
            segments["position"][match_idx],
            is_duplicate[match_idx],
        )
        return pack_records(flags, block_ids[match_idx], bucket)

    def cut(
        self, block: _Block, packed: pa.Table, whole_characters: bool
    ) -> list[pa.Array]:
        """Remove duplicate spans and return the result columns in the block's input row order."""
        texts = block.texts
        is_new = np.concatenate(
            [np.ones(self.min_length - 1, bool), ~self._repeated_windows(block, packed)]
        )
        keep_mask = window_minima(is_new, self.min_length)
        if whole_characters:
            _align_to_utf8_boundaries(keep_mask, texts.values)
        starts, lengths, offsets = find_word_spans(~keep_mask, texts.offsets)
        starts = starts - np.repeat(texts.offsets[:-1], np.diff(offsets))
        spans = pa.StructArray.from_arrays(
            [starts, starts + lengths], ["start", "stop"]
        )
        remainders = RaggedArray(
            texts.values[keep_mask],
            texts.offsets - lengths_to_offsets(lengths)[offsets],
        )
        columns = (
            pa.array(texts.lengths),
            pa.ListArray.from_arrays(offsets, spans),
            remainders.to_binary(),
        )
        return [column.take(np.argsort(block.order)) for column in columns]

    def _with_bucket(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to keys with the bucket id in the upper 32 bits.

        Collisions only cost extra work, since each bucket compares the actual bytes.
        """
        return (mix64(hashes) % (self.n_buckets << 32)).astype(np.int64)

    def _segments(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, position and window count of each segment."""
        texts = block.texts
        ngram_length = self.min_length - self.n_slots + 1
        counts = np.maximum(texts.lengths - self.min_length + 1, 0) * block.has_id
        is_window = np.tile([True, False], len(texts)).repeat(
            np.column_stack([counts, texts.lengths - counts]).ravel()
        )
        end = max(len(texts.values) - self.min_length + 1, 0)
        anchors, starts = [np.empty(0, np.uint64)], []
        for batch_start in range(0, end, _HASH_BATCH_SIZE):
            data = texts.values[
                batch_start : batch_start + _HASH_BATCH_SIZE + self.min_length - 1
            ]
            min_hashes = (
                window_minima(rolling_hashes(data, ngram_length), self.n_slots) | 1
            )
            min_hashes *= is_window[batch_start : batch_start + len(min_hashes)]
            run_starts = np.flatnonzero(is_run_start(min_hashes))
            anchors.append(min_hashes[run_starts])
            starts.append(batch_start + run_starts)
        anchors = np.concatenate(anchors)
        starts = np.concatenate([*starts, [end]])
        runs, starts, n_windows = split_spans(
            starts[:-1], np.diff(starts) * (anchors != 0), self.n_slots
        )
        return self._with_bucket(anchors[runs]), starts + n_windows - 1, n_windows

    def _distinct_segments(
        self,
        block: _Block,
        keys: np.ndarray,
        positions: np.ndarray,
        n_windows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate segments within a block.

        Returns the indices of the first occurrences, their segment records, and copy records for the duplicates.
        """
        # UTF-8 never contains the byte 255, so adding 1 frees the symbol 0 for padding.
        padded = np.pad(block.texts.values + 1, (self.n_slots - 1, self.min_length))
        symbols = sliding_window_view(padded, self.min_length + self.n_slots - 1)[
            positions
        ]
        symbols[:, : self.n_slots] *= (
            np.arange(self.n_slots, 0, -1) <= n_windows[:, None]
        )
        codes, first_idx = _factorize_rows(symbols)
        first_pos = positions[first_idx]
        segments = build_record_array(
            self.segment_record,
            symbols[first_idx],
            keys[first_idx],
            first_pos,
            block.ids_at(first_pos),
        )
        copies = build_record_array(_COPY_DTYPE, positions, first_pos[codes], n_windows)
        return first_idx, segments, np.delete(copies, first_idx)

    def _earliest_owners(self, segments: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return each window's minimum doc id, indexed by [distance from the segment's last window, segment]."""
        shard_order = np.argsort(segments["shard"], kind="stable")
        sizes = np.bincount(segments["shard"])
        bounds = lengths_to_offsets(sizes)[
            [start for start, _ in iter_batch_slices(sizes, _SEGMENTS_PER_COLLECTION)]
        ]
        collections = [
            shard_order[start:stop]
            for start, stop in pairwise([*bounds, len(segments)])
        ]
        transforms = build_transforms(
            [segments["symbols"][members] for members in collections], self.folder
        )
        window_min_ids = np.full((self.n_slots, len(segments)), np.iinfo(np.int64).max)
        for members, (bwt, lcp) in zip(collections, transforms, strict=True):
            rows, lengths = build_suffix_array(bwt, len(members))
            windows = np.flatnonzero(lengths >= self.min_length)
            segment_idx = members[rows[windows]]
            is_first = lcp[windows] < self.min_length
            run_min_ids = np.minimum.reduceat(
                doc_ids[segment_idx], np.flatnonzero(is_first)
            )
            window_min_ids[lengths[windows] - self.min_length, segment_idx] = (
                run_min_ids[np.cumsum(is_first) - 1]
            )
        return window_min_ids

    def _repeated_windows(self, block: _Block, packed: pa.Table) -> np.ndarray:
        is_copy = pc.equal(packed["sender"], _OWN_BLOCK)
        flags, _ = unpack_records(
            packed.filter(pc.invert(is_copy)), self.verdict_record
        )
        copies, _ = unpack_records(packed.filter(is_copy), _COPY_DTYPE)
        is_duplicate = np.zeros(len(block.texts.values), bool)
        for lag in range(self.n_slots):
            is_duplicate[flags["position"][flags["is_repeat"][:, lag]] - lag] = True
        in_later_doc = block.ids_at(copies["original"]) < block.ids_at(
            copies["position"]
        )
        # Two passes are needed because a segment's original may itself consist of copies of single windows.
        for lag in 2 * list(range(self.n_slots)):
            idx = np.flatnonzero(copies["n_windows"] > lag)
            is_duplicate[copies["position"][idx] - lag] = (
                in_later_doc[idx] | is_duplicate[copies["original"][idx] - lag]
            )
        return is_duplicate


def _factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return factorise(
        RaggedArray(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        ).to_binary()
    )


def _align_to_utf8_boundaries(keep_mask: np.ndarray, data: np.ndarray) -> None:
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    while len(
        split_idx := continuations[
            keep_mask[continuations] != keep_mask[continuations - 1]
        ]
    ):
        keep_mask[split_idx] = keep_mask[split_idx - 1] = True
