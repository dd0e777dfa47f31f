"""Edge cases for every operator: nulls, empty and long texts, duplicate rows, column name collisions, empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import array, lit

from cartloom.llm import (
    decontamination,
    fingerprints,
    languages,
    licenses,
    near_duplicates,
    pieces,
    quality,
    repeats,
    token_counts,
    toxicity,
)
from tests.llm.corpus import generate_text
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.rows import make_df

BENCHMARK_ITEM = generate_text("item", 20)
LONG_TEXT = f"{generate_text('long', 120_000)} {'x' * 5_000} {BENCHMARK_ITEM} All rights reserved."
ROWS = [
    (1, None, None, None),
    (2, "", "aa", 0),
    (3, generate_text(3), "aa", 1),
    (3, generate_text(3), "aa", 1),
    (4, generate_text(3), None, 0),
    (5, " \n\t", "aa", None),
    (6, "🌿\0é", "bb", 1),
    (2**62, LONG_TEXT, "aa", 0),
    (None, BENCHMARK_ITEM, "aa", 1),
    (None, None, None, None),
]
TABLES = {"odd": ROWS, "blank": [row for row in ROWS if not row[1]], "empty": []}
# These names deliberately collide with the operators' intermediate columns.
EXTRA_COLUMNS = [
    "document",
    "node",
    "block",
    "size",
    "weight",
    "words",
    "codes",
    "key",
    "address",
    "a.b",
]


def labels(docs):
    return docs.select("doc_id", "label")


def make_benchmark_df(docs):
    return make_df(
        docs.sparkSession,
        [(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), (1, None), (2, "")],
        "item_id bigint, text string",
    )


# Operator name -> (transform, main output column, expected value for null or empty text).
OPERATORS = {
    "tokens": (token_counts.count_tokens, "n_tokens", 0),
    "leaks": (
        lambda docs: decontamination.find_leaks(docs, make_benchmark_df(docs)),
        "contaminated",
        False,
    ),
    "fingerprints": (fingerprints.with_fingerprints, "text_fingerprint", ((), ())),
    "toxicity": (
        lambda docs: toxicity.score_toxicity(
            docs, toxicity.fit_toxicity(docs, labels(docs))
        ),
        "log_ratio",
        0,
    ),
    "quality": (
        lambda docs: quality.score_quality(
            docs, quality.fit_quality(docs, labels(docs))
        ),
        "score",
        0.5,
    ),
    "pieces": (
        lambda docs: pieces.encode_and_verify(docs, pieces.load_piece_model()),
        "n_pieces",
        0,
    ),
    "repeats": (repeats.remove_repeats, "remainder", b""),
    "duplicates": (near_duplicates.group_near_duplicates, "kept", True),
    "licenses": (licenses.scan_licenses, "licenses", ()),
    "languages": (
        lambda docs: languages.identify_languages(docs, languages.fit_languages(docs)),
        "lang_pred",
        "und",
    ),
}


@pytest.fixture(scope="module")
def results(spark):
    """Run every operator on every table concurrently and return futures keyed by (operator, table)."""

    def run_operator(name, rows):
        operator, output_col, _ = OPERATORS[name]
        docs = make_df(
            spark, rows, "doc_id bigint, text string, lang string, label int"
        ).coalesce(2)
        result_df = operator(
            docs.withColumns(
                {col_name: lit("own") for col_name in [*EXTRA_COLUMNS, output_col]}
            )
        )
        return to_sorted_rows(
            result_df.select(
                *docs.columns,
                array(*(f"`{col_name}`" for col_name in EXTRA_COLUMNS)),
                output_col,
            )
        )

    with ThreadPoolExecutor(5) as pool:
        return {
            (name, table): pool.submit(run_operator, name, rows)
            for name in OPERATORS
            for table, rows in TABLES.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(results, name):
    rows = results[name, "odd"].result()
    assert_same_rows(
        [row[:-1] for row in rows],
        [(*row, ["own"] * len(EXTRA_COLUMNS)) for row in ROWS],
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_null_or_empty_texts_and_duplicate_rows(results, name):
    rows = results[name, "odd"].result()
    assert [row[-1] for row in rows if not row[1]] == [OPERATORS[name][-1]] * 3
    assert len({row[-1] for row in rows if row[0] == 3}) == 1


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_tables_and_tables_without_text(results, name):
    assert results[name, "empty"].result() == []
    assert [row[-1] for row in results[name, "blank"].result()] == [
        OPERATORS[name][-1]
    ] * 3


def test_processes_end_of_long_text_and_rows_with_null_id(results):
    def get_output(name, text):
        return next(row[-1] for row in results[name, "odd"].result() if row[1] == text)

    assert get_output("leaks", LONG_TEXT) and get_output("leaks", BENCHMARK_ITEM)
    assert get_output("licenses", LONG_TEXT) == (
        ("LicenseRef-All-Rights-Reserved", 1.0, 120_021),
    )
    assert get_output("fingerprints", LONG_TEXT)[1][-1] >= len(LONG_TEXT) - 32
    assert (
        get_output("repeats", BENCHMARK_ITEM) == BENCHMARK_ITEM.encode()
        and get_output("repeats", LONG_TEXT) == LONG_TEXT.encode()
    )
