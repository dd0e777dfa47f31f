"""An array-backed SentencePiece vocabulary for vectorised lookups."""

from __future__ import annotations

from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
from sentencepiece import sentencepiece_model_pb2 as model_format

from cartloom.llm.arrays import (
    HASH_BASE,
    RaggedArray,
    find_sorted_indices,
    stack_ragged,
)

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"

_TABLE_BITS = 20


class PieceModel:
    """The vocabulary of a unigram or BPE model without text normalisation.

    A unigram model selects the segmentation with the highest total score. A BPE segmentation is the only one in which
    running BPE on the characters of any two adjacent pieces yields those same two pieces. Both can be found by a
    best-path search over a lattice.
    """

    def __init__(self, serialized_model: bytes) -> None:
        model = model_format.ModelProto.FromString(serialized_model)
        _check_supported(model)
        self.adds_prefix = model.normalizer_spec.add_dummy_prefix
        self.is_merged = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.unknown = next(
            i for i, piece in enumerate(model.pieces) if piece.type == piece.UNKNOWN
        )
        self.byte_ids = np.array(
            [i for i, piece in enumerate(model.pieces) if piece.type == piece.BYTE],
            np.int32,
        )
        self.spellings = _build_decode_table(model)
        self.begins_word = np.array(
            [piece.piece.startswith(SPACE_MARK) for piece in model.pieces]
        )

        piece_to_id = {
            piece.piece: i
            for i, piece in enumerate(model.pieces)
            if piece.type == piece.NORMAL
        }
        self.lengths = np.array(
            [
                len(piece.piece) if piece.piece in piece_to_id else 1
                for piece in model.pieces
            ]
        )
        self.longest = int(self.lengths.max())
        self.scores = np.array([piece.score for piece in model.pieces])
        self.scores[self.unknown] = self.scores.min() - 10
        self._hashes = np.array(
            [_hash_string(piece.piece) for piece in model.pieces], np.uint64
        )
        self._shifts = np.uint64(HASH_BASE) ** self.lengths.astype(np.uint64)
        self._sorted_ids = np.array(
            sorted(piece_to_id.values(), key=self._hashes.item), np.int32
        )
        self._sorted_keys = self._hashes[self._sorted_ids]
        self._may_be_key = _build_occupancy_table(self._sorted_keys)
        char_bigrams = {pair for piece in piece_to_id for pair in pairwise(piece)}
        self._may_be_inside = _build_occupancy_table(
            np.array(list(map(_hash_string, char_bigrams)), np.uint64)
        )
        if self.is_merged:
            self._record_merges(piece_to_id)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1 if there is no match."""
        ids = np.full(hashes.shape, -1, np.int32)
        is_candidate = self._may_be_key[_hashes_to_slots(hashes)]
        indices = find_sorted_indices(self._sorted_keys, hashes[is_candidate])
        ids[is_candidate] = np.where(indices >= 0, self._sorted_ids[indices], -1)
        return ids

    def may_span(self, chars: np.ndarray) -> np.ndarray:
        """Check whether each pair of adjacent code points may occur within a piece. False positives are possible."""
        return self._may_be_inside[
            _hashes_to_slots(extend_hashes(extend_hashes(0, chars[:-1]), chars[1:]))
        ]

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair of pieces can be adjacent in BPE output, using a fixed-size result cache."""
        pair_keys = left.astype(np.int64) * len(self.scores) + right
        slots = _hashes_to_slots(pair_keys.view(np.uint64))
        entries = self._answers[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            self._answers[slots[misses]] = entries[misses] = pair_keys[
                misses
            ] * 2 + self._stay_apart(left[misses], right[misses])
        return (entries & 1).astype(bool)

    @cached_property
    def _answers(self) -> np.ndarray:
        return np.full(1 << _TABLE_BITS, -1)

    def _record_merges(self, piece_to_id: dict[str, int]) -> None:
        """Run BPE on each piece's characters, recording every merge's score and the first and last parts before it."""
        shape = len(self.scores), self.longest
        self._merge_scores = np.full(shape, -np.inf, np.float32)
        self._first_parts, self._last_parts = np.full(
            (2, *shape), self.unknown, np.int32
        )
        self._is_reachable = np.ones(len(self.scores), bool)
        piece_to_score = {
            piece: self.scores.item(piece_id) for piece, piece_id in piece_to_id.items()
        }
        for piece, piece_id in piece_to_id.items():
            parts = list(piece)
            for step in range(len(piece)):
                self._first_parts[piece_id, step] = piece_to_id.get(
                    parts[0], self.unknown
                )
                self._last_parts[piece_id, step] = piece_to_id.get(
                    parts[-1], self.unknown
                )
                scores = [
                    piece_to_score.get(left + right, -np.inf)
                    for left, right in pairwise(parts)
                ]
                if (best_score := max(scores, default=-np.inf)) == -np.inf:
                    break
                self._merge_scores[piece_id, step] = best_score
                index = scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._is_reachable[piece_id] = len(parts) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and check that no merge across their boundary takes priority.

        Merges are applied highest score first, with ties going to the leftmost.
        """
        result = self._is_reachable[right]
        active = np.flatnonzero(
            result & (left != self.unknown) & (right != self.unknown)
        )
        left_steps, right_steps = np.zeros((2, len(active)), int)
        while len(active):
            left_index = (left[active], left_steps)
            right_index = (right[active], right_steps)
            left_part = self._last_parts[left_index]
            right_part = self._first_parts[right_index]
            merged_ids = self.find(
                self._hashes[left_part] * self._shifts[right_part]
                + self._hashes[right_part]
            )
            boundary_scores = np.where(
                merged_ids >= 0, self.scores[merged_ids], -np.inf
            )
            left_scores = self._merge_scores[left_index]
            right_scores = self._merge_scores[right_index]
            is_boundary_merge = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            result[active[is_boundary_merge]] = False
            still_active = ~is_boundary_merge & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            is_left_merge = left_scores >= right_scores
            active = active[still_active]
            left_steps = (left_steps + is_left_merge)[still_active]
            right_steps = (right_steps + ~is_left_merge)[still_active]
        return result


def extend_hashes(hashes: np.ndarray | int, chars: np.ndarray) -> np.ndarray:
    """Extend each polynomial hash by one code point. The empty string's hash is 0."""
    return hashes * HASH_BASE + (chars + np.uint64(1))


def _hash_string(characters: str | tuple[str, ...]) -> int:
    return reduce(
        lambda acc, character: (acc * HASH_BASE + ord(character) + 1) % 2**64,
        characters,
        0,
    )


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes * HASH_BASE >> 64 - _TABLE_BITS).view(np.int64)


def _build_occupancy_table(hashes: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[_hashes_to_slots(hashes)] = True
    return table


def _build_decode_table(model: model_format.ModelProto) -> RaggedArray:
    """Build a lookup table from piece id to decoded bytes."""

    def decode_piece(piece: model_format.ModelProto.SentencePiece) -> bytes:
        if piece.type == piece.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        special_texts = {
            piece.CONTROL: "",
            piece.UNKNOWN: model.trainer_spec.unk_surface,
        }
        return special_texts.get(
            piece.type, piece.piece.replace(SPACE_MARK, " ")
        ).encode()

    return stack_ragged(
        [np.frombuffer(decode_piece(piece), np.uint8) for piece in model.pieces],
        np.uint8,
    )


def _check_supported(model: model_format.ModelProto) -> None:
    normalizer = model.normalizer_spec
    trainer = model.trainer_spec
    if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "Models that normalise text or mark the ends of words aren't supported."
        )
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces):
        raise ValueError("Models with user-defined or unused pieces aren't supported.")
