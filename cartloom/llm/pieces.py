"""SentencePiece encoding and decoding. Encoding uses a Viterbi search vectorised across words."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartloom.llm.arrays import (
    RaggedArray,
    code_points,
    factorise,
    lengths_to_offsets,
    is_run_start,
)
from cartloom.llm.batches import iter_batch_slices, with_computed
from cartloom.llm.columns import sanitise_text
from cartloom.llm.piece_model import SPACE_MARK, PieceModel, extend_hashes
from cartloom.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, read_vocabulary

_SLICE_BYTES = 5 << 19
_MAX_LATTICE_CODE_POINTS = 1 << 17
# The first code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a SentencePiece model file."""
    return PieceModel(read_vocabulary(path, SENTENCEPIECE_MODEL_FILE))


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``piece_ids``, the SentencePiece token ids of the text, without BOS or EOS tokens.

    Out-of-vocabulary characters fall back to bytes, or to the unknown piece if the model has no byte pieces. Null or
    empty text yields an empty list. Each row is encoded independently, regardless of its id or length.
    """
    return with_computed(
        docs,
        partial(_encode_batch, model),
        [sanitise_text()],
        "piece_ids array<int>",
        _SLICE_BYTES,
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` text column.

    With byte fallback any text round-trips, except that U+2581, the model's space marker, decodes to a space. A null
    list yields an empty string, null or out-of-range ids map to the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    return with_computed(
        encoded,
        lambda ids: [decode(model, ids)],
        [col("piece_ids")],
        "decoded string",
        1 << 17,
    )


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``piece_ids`` (see ``encode_pieces``), ``n_pieces`` and ``round_trips`` (decoding restores the text)."""
    schema = "piece_ids array<int>, n_pieces int, round_trips boolean"
    return with_computed(
        docs,
        partial(_encode_and_verify_batch, model),
        [sanitise_text()],
        schema,
        _SLICE_BYTES,
    )


def encode(model: PieceModel, texts: pa.Array) -> RaggedArray:
    """Encode texts as piece ids, splitting at boundaries no piece can span and encoding each distinct word once."""
    marked = _mark_spaces(code_points(texts), model.adds_prefix)
    is_boundary = np.ones(len(marked.values) + 1, bool)
    is_boundary[1:-1] = ~model.may_span(marked.values)
    is_boundary[marked.offsets] = True
    words = RaggedArray(marked.values, np.flatnonzero(is_boundary))
    word_codes, first_indices = factorise(words.to_binary())
    ids = _encode_words(model, words.take(first_indices)).take(word_codes)
    encoded = RaggedArray(
        ids.values, ids.offsets[np.searchsorted(words.offsets, marked.offsets)]
    )
    return encoded if len(model.byte_ids) else _merge_unknowns(encoded, model.unknown)


def decode(model: PieceModel, id_lists: pa.Array) -> list[str]:
    ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.spellings)), ids, model.unknown)
    offsets = lengths_to_offsets(
        pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
    )
    nonempty_pieces = RaggedArray(ids, offsets).where(model.spellings.lengths[ids] > 0)
    piece_bytes = model.spellings.take(nonempty_pieces.values)
    data = piece_bytes.values.tobytes()
    byte_offsets = piece_bytes.offsets[nonempty_pieces.offsets]
    has_prefix = (
        np.append(model.begins_word[nonempty_pieces.values], False)[
            nonempty_pieces.offsets[:-1]
        ]
        & model.adds_prefix
    )
    spans = zip(byte_offsets[:-1] + has_prefix, byte_offsets[1:], strict=True)
    return [data[start:stop].decode(errors="replace") for start, stop in spans]


def _encode_batch(model: PieceModel, texts: pa.Array) -> list[pa.Array]:
    return [encode(model, texts).to_lists()]


def _encode_and_verify_batch(
    model: PieceModel, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, pa.Array]:
    ids = encode(model, texts)
    return (
        ids.to_lists(),
        ids.lengths,
        pc.equal(pa.array(decode(model, ids.to_lists())), texts),
    )


def _mark_spaces(chars: RaggedArray, adds_prefix: bool) -> RaggedArray:
    marker = np.uint32(ord(SPACE_MARK))
    is_prefixed = (chars.lengths > 0) & adds_prefix
    marked = np.where(chars.values == ord(" "), marker, chars.values)
    return RaggedArray(
        np.insert(marked, chars.offsets[:-1][is_prefixed], marker),
        lengths_to_offsets(chars.lengths + is_prefixed),
    )


def _encode_words(model: PieceModel, words: RaggedArray) -> RaggedArray:
    ids_by_end = np.empty(len(words.values), np.int32)
    order = np.argsort(words.lengths)
    starts = words.offsets[order]
    lengths = words.lengths[order]
    for run_start, run_stop in pairwise(
        [*np.flatnonzero(is_run_start(lengths)), len(order)]
    ):
        for batch_start, batch_stop in iter_batch_slices(
            lengths[run_start:run_stop], _MAX_LATTICE_CODE_POINTS
        ):
            indices = (
                np.arange(lengths[run_start])[:, None]
                + starts[run_start + batch_start : run_start + batch_stop]
            )
            ids_by_end[indices] = _viterbi(model, words.values[indices])
    ids = RaggedArray(ids_by_end, words.offsets).where(ids_by_end >= 0)
    return (
        _apply_byte_fallback(model, ids, words.values[ids_by_end == model.unknown])
        if len(model.byte_ids)
        else ids
    )


def _build_lattice(model: PieceModel, chars: np.ndarray) -> np.ndarray:
    """Build a lattice of piece ids indexed by (end position, length - 1, word), with -1 where no piece matches.

    Each column of ``chars`` holds the code points of one word.
    """
    lattice = np.full(
        (len(chars), min(model.longest, len(chars)), chars.shape[1]), -1, np.int32
    )
    hashes = extend_hashes(0, chars)
    for length_index in range(lattice.shape[1]):
        lattice[length_index:, length_index] = model.find(hashes)
        hashes = extend_hashes(hashes[:-1], chars[length_index + 1 :])
    lattice[:, 0][lattice[:, 0] < 0] = model.unknown
    return lattice


def _viterbi(model: PieceModel, chars: np.ndarray) -> np.ndarray:
    """Find the best paths for equal-length words and return the id of the piece ending at each position, or -1."""
    length, n_words = chars.shape
    word_indices = np.arange(n_words)
    best_scores = np.zeros((length + 1, n_words))
    last_piece = np.full((length + 1, n_words), model.unknown, np.int32)
    for end, pieces_by_length in enumerate(_build_lattice(model, chars), 1):
        # Order longest first, which sorts by start position and breaks ties in favour of the longest piece.
        pieces = pieces_by_length[:end][::-1]
        starts = slice(end - len(pieces), end)
        is_valid = pieces >= 0
        if model.is_merged:
            is_valid[is_valid] = model.may_follow(
                last_piece[starts][is_valid], pieces[is_valid]
            )
        scores = np.where(is_valid, best_scores[starts] + model.scores[pieces], -np.inf)
        best_index = scores.argmax(axis=0), word_indices
        best_scores[end], last_piece[end] = scores[best_index], pieces[best_index]

    path = np.full(chars.shape, -1, np.int32)
    ends = np.full(n_words, length)
    while len(word_indices):
        path[ends - 1, word_indices] = pieces = last_piece[ends, word_indices]
        ends = ends - model.lengths[pieces]
        word_indices = word_indices[ends > 0]
        ends = ends[ends > 0]
    return path


def _apply_byte_fallback(
    model: PieceModel, ids: RaggedArray, unknown_chars: np.ndarray
) -> RaggedArray:
    repeat_counts = np.ones(len(ids.values), int)
    repeat_counts[ids.values == model.unknown] += np.searchsorted(
        _UTF8_LENGTH_BOUNDARIES, unknown_chars, side="right"
    )
    expanded_ids = np.repeat(ids.values, repeat_counts)
    unknown_bytes = np.frombuffer(
        unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    expanded_ids[expanded_ids == model.unknown] = model.byte_ids[unknown_bytes]
    return RaggedArray(expanded_ids, lengths_to_offsets(repeat_counts)[ids.offsets])


def _merge_unknowns(ids: RaggedArray, unknown_id: int) -> RaggedArray:
    return ids.where(
        (ids.values != unknown_id) | is_run_start(ids.values) | is_run_start(ids.rows)
    )
