"""Tests that Viterbi encoding matches the SentencePiece library and that decoding restores the text."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from cartloom.llm.piece_model import SPACE_MARK, PieceModel
from cartloom.llm.pieces import (
    decode,
    decode_pieces,
    encode,
    encode_and_verify,
    encode_pieces,
)
from cartloom.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, read_vocabulary
from tests.llm.corpus import column, make_documents_df, generate_text
from tests.support.rows import make_df

FRAGMENTS = st.sampled_from(
    [
        " ",
        "   ",
        "the",
        "ing",
        "aaa",
        "=",
        "---",
        "\n",
        "é",
        "жи",
        "🌿",
        "<s>",
        SPACE_MARK,
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=4), max_size=30).map("".join),
    min_size=1,
    max_size=8,
)
deterministic_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def load_model_proto():
    return model_format.ModelProto.FromString(
        read_vocabulary(None, SENTENCEPIECE_MODEL_FILE)
    )


@cache
def both_encoders(as_unigram=False):
    """Return a PieceModel and the reference SentencePieceProcessor for the same vocabulary.

    The unigram variant reuses the pieces with synthetic scores and drops the byte pieces.
    """
    proto = load_model_proto()
    if as_unigram:
        proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
            proto.trainer_spec.UNIGRAM,
            False,
        )
        del proto.pieces[3:259]
        for piece_id, piece in enumerate(proto.pieces):
            piece.score = -1 - piece_id % 97 / 8
    return PieceModel(proto.SerializeToString()), SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )


@deterministic_settings
@given(TEXTS)
def test_bpe_encoding_matches_sentencepiece_and_round_trips(texts):
    model, reference = both_encoders()
    ids = encode(model, pa.array(texts)).to_lists()
    assert ids.to_pylist() == reference.encode(texts)
    assert decode(model, ids) == [text.replace(SPACE_MARK, " ") for text in texts]


@deterministic_settings
@given(TEXTS)
def test_unigram_scores_match_sentencepiece(texts):
    model, reference = both_encoders(as_unigram=True)
    ids = encode(model, pa.array(texts)).to_lists()
    expected = reference.encode(texts)
    assert [model.scores[piece_ids].sum() for piece_ids in ids.to_pylist()] == [
        model.scores[piece_ids].sum() for piece_ids in expected
    ]
    assert decode(model, ids) == [reference.decode(piece_ids) for piece_ids in expected]


def test_encodes_and_decodes_full_documents(spark):
    model, reference = both_encoders()
    texts = [
        generate_text(0, 30_000),
        generate_text(1, 500, "cc"),
        "ab" * 2000,
        " " * 500,
        "",
        None,
    ]
    encoded_df = encode_pieces(make_documents_df(spark, texts), model)
    expected_texts = [text or "" for text in texts]
    assert column(encoded_df, "piece_ids") == reference.encode(expected_texts)
    assert column(decode_pieces(encoded_df, model), "decoded") == expected_texts
    verified_df = encode_and_verify(
        make_documents_df(spark, [*texts, f"a{SPACE_MARK}b"]), model
    )
    assert column(verified_df, "round_trips") == [True] * len(texts) + [False]


def test_decodes_null_control_and_invalid_ids(spark):
    model, reference = both_encoders()
    word_id, lead_byte_id = reference.piece_to_id([f"{SPACE_MARK}word", "<0xC3>"])
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -4, 10**6],
        [lead_byte_id, word_id],
    ]
    decoded_df = decode_pieces(
        make_df(
            spark, list(enumerate(id_lists)), "doc_id bigint, piece_ids array<int>"
        ),
        model,
    )
    assert column(decoded_df, "decoded") == [
        "",
        "",
        "word",
        "word" + " ⁇ " * 3,
        "� word",
    ]


def test_rejects_model_with_normalisation():
    proto = load_model_proto()
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalise"):
        PieceModel(proto.SerializeToString())
