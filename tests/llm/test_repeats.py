"""Tests for the column-wise Burrows-Wheeler transform and substring deduplication against brute-force references."""

from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from cartloom.llm.burrows_wheeler import build_transforms, build_suffix_array
from cartloom.llm.repeats import _remove_in_blocks, remove_repeats
from tests.llm.corpus import column, make_documents_df, generate_text
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df


def test_transforms_match_naive_suffix_sort(tmp_path):
    rng = Random(0)
    collections = [
        [
            bytes(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(n_strings)
        ]
        for alphabet, max_length, n_strings in [
            (b"a", 9, 5),
            (b"ab", 40, 60),
            (range(1, 256), 20, 99),
            (b"xy", 0, 1),
        ]
    ]
    matrices = [
        np.array([list(string.rjust(40, b"\0")) for string in collection], np.uint8)
        for collection in collections
    ]
    for strings, (bwt, lcp) in zip(
        collections, build_transforms(matrices, str(tmp_path)), strict=True
    ):
        suffixes = sorted(
            (string[n:], row, n)
            for row, string in enumerate(strings)
            for n in range(len(string) + 1)
        )
        assert bwt.tolist() == [
            strings[row][start - 1] if start else 0 for _, row, start in suffixes
        ]
        assert lcp.tolist() == [
            0,
            *(
                len(commonprefix([previous[0], current[0]]))
                for previous, current in pairwise(suffixes)
            ),
        ]
        suffix_array = zip(*build_suffix_array(bwt, len(strings)), strict=True)
        assert list(suffix_array) == [(row, len(suffix)) for suffix, row, _ in suffixes]
    assert not list(tmp_path.iterdir())


def reference_remove_repeats(rows, length):
    first_doc_by_window = {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        keep_mask = np.ones(len(data), bool)
        for start in range(len(data) - length + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + length], doc_id)
                < doc_id
            ):
                keep_mask[start : start + length] = False
        removed_runs = [
            list(run)
            for is_kept, run in groupby(range(len(data)), keep_mask.item)
            if not is_kept
        ]
        remainder = np.frombuffer(data, np.uint8)[keep_mask].tobytes()
        yield doc_id, text, len(data), [
            (run[0], run[-1] + 1) for run in removed_runs
        ], remainder


@pytest.mark.parametrize(
    ("length", "hot_count"),
    [(50, 100_000), (50, 5), (9, 40), (1, 100_000), (229, 100_000)],
)
def test_removal_matches_sliding_window_reference(spark, slices_of, length, hot_count):
    slices_of(hot_count)
    rng = Random(length)
    sources = [
        generate_text(0, 400),
        generate_text(1, 200, "cc"),
        "ab" * 300,
        "\0" * 400,
    ]

    def sample_excerpt():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([10, 30, 49, 50, 51, 120, 400])]

    texts = [
        " ".join(
            sample_excerpt() + generate_text(rng.random(), 3)
            for _ in range(rng.randint(0, 5))
        )
        for _ in range(150)
    ]
    texts += [generate_text("copied")] * 70 + [
        generate_text("alone") * 3,
        generate_text("long", 30_000) + sources[0],
    ]
    rows = [(rng.randrange(-400, 400), text) for text in texts]
    result_df = remove_repeats(
        make_df(spark, rows, "doc_id bigint, text string"), length, block_bytes=400_000
    )
    assert_same_rows(result_df, reference_remove_repeats(rows, length))


def test_matches_require_minimum_length_within_one_document(spark):
    text = generate_text(0)[:100]
    result_df = remove_repeats(
        make_documents_df(
            spark, [text[:49], text[49:], text[:98], text[:50], text[49:99]]
        )
    )
    assert column(result_df, "remainder") == [
        text[:49].encode(),
        text[49:].encode(),
        text[:98].encode(),
        b"",
        b"",
    ]


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    # In UTF-8, the two leading characters share their last byte and the two trailing characters share their first.
    docs = make_documents_df(spark, [f"é{generate_text(0)}é", f"ĩ{generate_text(0)}è"])
    assert column(remove_repeats(docs), "remainder")[1] == b"\xc4\xa8"
    assert (
        column(remove_repeats(docs, whole_characters=True), "remainder")[1].decode()
        == "ĩè"
    )


def test_duplicate_rows_exceeding_block_size_are_processed_once_and_preserved(
    spark, monkeypatch
):
    input_row_counts = []

    def spy_remove_in_blocks(df, *args):
        input_row_counts.append(df.count())
        return _remove_in_blocks(df, *args)

    monkeypatch.setattr("cartloom.llm.repeats._remove_in_blocks", spy_remove_in_blocks)
    text = generate_text(0)
    cases = [
        (1, text, text),
        (2, f"{text}!", "!"),
        (None, text, text),
        (None, None, ""),
    ] * 100
    rows = [(doc_id, doc_text, i) for i, (doc_id, doc_text, _) in enumerate(cases)]
    result_df = remove_repeats(
        make_df(spark, rows, "doc_id bigint, text string, document int"),
        block_bytes=10_000,
    )
    expected = [(i, remainder.encode()) for i, (*_, remainder) in enumerate(cases)]
    assert_same_rows(result_df.select("document", "remainder"), expected)
    assert input_row_counts == [4]
