"""Tests that incrementally updated token counts match re-encoding the full text."""

from base64 import b64decode

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartloom.llm.token_counts import (
    PRE_TOKEN,
    PreTokenCountCache,
    TokenTree,
    apply_edits,
    count_tokens,
)
from cartloom.llm.vocabularies import BYTE_PAIR_RANKS_FILE, read_vocabulary
from tests.llm.corpus import column, generate_text
from tests.support.rows import make_df

# Fragments that merge or split pre-tokens when concatenated.
FRAGMENTS = st.sampled_from(
    [
        "'",
        "r",
        "e",
        "l",
        "s",
        " ",
        "  ",
        "\n",
        "7",
        "!",
        "é",
        "🌿",
        " word",
        "\x1c",
        "\x85",
    ]
)
TEXTS = st.builds(
    lambda parts, n_repeats: "".join(parts) * n_repeats,
    st.lists(FRAGMENTS),
    st.sampled_from([1, 1, 7, 40]),
)


@pytest.fixture(scope="module")
def counts():
    return PreTokenCountCache()


@pytest.fixture(scope="module")
def whole_count():
    lines = read_vocabulary(None, BYTE_PAIR_RANKS_FILE).splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=TEXTS, data=st.data())
def test_count_matches_full_encoding_after_random_edits(
    counts, whole_count, text, data
):
    tree = TokenTree.of_text(text, counts)
    for _ in range(6):
        start = data.draw(st.integers(0, len(text)))
        stop = min(start + data.draw(st.sampled_from([0, 1, 3, 90, 9000])), len(text))
        text = text[:start] + data.draw(TEXTS) + text[stop:]
        tree.update(text, start, stop, counts)
        assert (tree.chars[1], tree.n_tokens) == (len(text), whole_count(text))


def test_handles_edit_affecting_previous_leaf(counts, whole_count):
    text = "a'rx  b" * 40
    for start in range(len(text)):
        for inserted in ("e", " "):
            tree = TokenTree.of_text(text, counts)
            edited_text = text[:start] + inserted + text[start + 1 :]
            tree.update(edited_text, start, start + 1, counts)
            assert tree.n_tokens == whole_count(edited_text)


def test_persisted_trees_are_updated_incrementally(spark, whole_count, tmp_path):
    long_text = generate_text(0, 20_000)
    rows = [
        (0, long_text, [(50_000, 3, " <|endoftext|> ")]),
        (1, None, [(9, 9, "new text"), None, (None, 1, "x"), (3, None, "er")]),
        (2, "cut short", [(3, 99, None), (-5, 6, "p")]),
        (3, "as it was", None),
    ]
    edits_type = "array<struct<start: int, n_deleted: int, inserted: string>>"
    count_tokens(
        make_df(spark, rows, f"doc_id bigint, text string, edits {edits_type}")
    ).write.parquet(f"{tmp_path}/counted")
    edited_df = apply_edits(spark.read.parquet(f"{tmp_path}/counted"), col("edits"))
    expected_texts = [
        f"{long_text[:50_000]} <|endoftext|> {long_text[50_003:]}",
        "newer text",
        "put",
        "as it was",
    ]
    assert column(edited_df, "text") == expected_texts
    assert column(edited_df, "n_tokens") == list(map(whole_count, expected_texts))
    assert 0 < max(column(edited_df, "n_reencoded_chars")) < 300
