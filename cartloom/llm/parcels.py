"""Reduce shuffle row counts by packing small records into one compressed block per source and destination."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from cartloom.llm.arrays import is_run_start

SHUFFLE_BLOCK_SCHEMA = "address bigint, sender bigint, content binary"


def pack_records(
    records: np.ndarray, destinations: np.ndarray, source_id: int
) -> pa.Table:
    """Group records by destination and compress each group into a shuffle block."""
    order = np.argsort(destinations, kind="stable")
    records, destinations = records[order], destinations[order]
    block_starts = np.flatnonzero(is_run_start(destinations))
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(records[start:stop].tobytes())
        for start, stop in pairwise([*block_starts, len(records)])
    ]
    return pa.table(
        {
            "address": destinations[block_starts].astype(np.int64),
            "sender": np.full(len(block_starts), source_id),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(blocks: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decompress shuffle blocks and return the records with the source id of each."""
    payloads = list(
        map(zstandard.ZstdDecompressor().decompress, blocks["content"].to_pylist())
    )
    n_records = np.array([len(payload) // dtype.itemsize for payload in payloads], int)
    return np.frombuffer(b"".join(payloads), dtype), np.repeat(
        blocks["sender"].to_numpy(), n_records
    )


def build_record_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records
