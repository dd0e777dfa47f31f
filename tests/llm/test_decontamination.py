"""Tests for benchmark leak detection, including reparameterised items. All questions are synthetic."""

from random import Random

import pytest

from cartloom.llm.columns import BROADCAST_ROWS_CONF
from cartloom.llm.decontamination import find_leaks
from tests.llm.corpus import column, make_documents_df, generate_text, words
from tests.support.rows import make_df

QUESTION_TEMPLATE = "{} buys {} {} of flour and gives {} {} of it to {}. If {} hands half back, how much does {} have left?"
ORIGINAL = QUESTION_TEMPLATE.format(
    "Mara", "12", "kg", "5", "kg", "Olek", "Olek", "Mara"
)
ITEMS = [
    ORIGINAL,
    "Name the longest river there.",
    "12, 24, 36, 48, 60, 72, 84, 96, 108",
]

CASES = {
    "verbatim": (ORIGINAL, [(0, False)]),
    "new values": (
        QUESTION_TEMPLATE.format(
            "Ines", "1,250.5", "pounds", "six", "pounds", "Bo", "Bo", "Ines"
        ),
        [(0, True)],
    ),
    "lower case": (ORIGINAL.lower().replace(" ", "\n "), [(0, False)]),
    "upper case": (ORIGINAL.upper(), [(0, False)]),
    "first sentence": (ORIGINAL.partition(".")[0], [(0, False)]),
    "word inserted": (ORIGINAL.replace(" to ", " freely to "), [(0, False)]),
    "two items": (f"{ORIGINAL} {ITEMS[1]}", [(0, False), (1, False)]),
    "same numbers": (ITEMS[2], [(2, False)]),
    "inconsistent": (
        QUESTION_TEMPLATE.format("Ines", "7", "kg", "6", "miles", "Bo", "Cai", "Dara"),
        [],
    ),
    "wrong kinds": (
        QUESTION_TEMPLATE.format("7", "Ines", "Bo", "kg", "8", "miles", "9", "10"),
        [],
    ),
    "other numbers": ("1, 2, 3, 4, 5, 6, 7, 8, 9", []),
    "one phrase": ("hands half back, how much does Mara have", []),
    "part of a short item": ("the longest river there", []),
}


def make_benchmark_df(spark, items):
    return make_df(spark, list(enumerate(items)), "item_id bigint, text string")


@pytest.fixture(scope="module")
def leaks(spark):
    texts = [
        f"{generate_text(name)} {text} {generate_text(text)}"
        for name, (text, _) in CASES.items()
    ]
    return dict(
        zip(
            CASES,
            column(
                find_leaks(
                    make_documents_df(spark, texts), make_benchmark_df(spark, ITEMS)
                ),
                "leaks",
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_detects_expected_leaks(leaks, name):
    assert [
        (leak["item_id"], leak["is_reparameterised"]) for leak in leaks[name]
    ] == CASES[name][1]


def test_reparameterised_question_has_full_coverage(leaks):
    (leak,) = leaks["new values"]
    assert (leak["n_matched"], leak["coverage"], leak["slot_consistency"]) == (25, 1, 1)


def test_coverage_matches_brute_force_with_shuffle_join(spark, configure):
    configure(BROADCAST_ROWS_CONF, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(0)
    items = [words(seed, 9 + 4 * seed) for seed in range(8)]
    texts = [
        [w if rng.random() > 0.08 else "zz" for w in sum(rng.sample(items, 2), [])]
        for _ in range(60)
    ]

    def count_covered_words(item, text):
        ngrams = [text[start : start + 8] for start in range(len(text) - 7)]
        return len(
            {
                n + offset
                for n in range(len(item))
                if item[n : n + 8] in ngrams
                for offset in range(8)
            }
        )

    result_df = find_leaks(
        make_documents_df(spark, list(map(" ".join, texts))),
        make_benchmark_df(spark, map(" ".join, items)),
    )
    for text, doc_leaks in zip(texts, column(result_df, "leaks"), strict=True):
        covered_counts = [
            (item_id, count_covered_words(item, text))
            for item_id, item in enumerate(items)
        ]
        expected = [
            (item_id, n)
            for item_id, n in covered_counts
            if n >= 13 or n >= 0.7 * len(items[item_id])
        ]
        assert [(leak["item_id"], leak["n_matched"]) for leak in doc_leaks] == expected


def test_duplicate_rows_have_same_leaks_as_single_row(spark, leaks):
    duplicates_df = make_df(
        spark, [(None, CASES["new values"][0])] * 5000, "doc_id bigint, text string"
    )
    assert (
        column(find_leaks(duplicates_df, make_benchmark_df(spark, ITEMS)), "leaks")
        == [leaks["new values"]] * 5000
    )


def test_empty_benchmark_flags_no_contamination(spark):
    assert column(
        find_leaks(make_documents_df(spark, [ORIGINAL]), make_benchmark_df(spark, [])),
        "contaminated",
    ) == [False]


def test_detects_leak_when_pronouns_change_with_name(spark):
    question = "{0} has {1} apples and {2} gives {4} of them to {3} brother before {2} goes. How many does {2} keep?"
    docs = make_documents_df(
        spark,
        [
            question.format("Olek", 7, "he", "his", 2),
            question.format("Olek", 7, "we", "our", 2),
        ],
    )
    result_df = find_leaks(
        docs, make_benchmark_df(spark, [question.format("Mara", 9, "she", "her", 4)])
    )
    assert [
        [leak["coverage"] for leak in doc_leaks]
        for doc_leaks in column(result_df, "leaks")
    ] == [[1], []]


def test_detects_item_embedded_in_text_without_spaces(spark):
    question = "小明有{}个苹果他把其中一半分给了同班同学请问他还剩下多少个苹果"
    texts = [f"今天的题目是{question.format(n)}答案如下" for n in (12, 48)] + [
        "请问他还剩下多少个苹果"
    ]
    result_df = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, [question.format(12)])
    )
    assert [
        [leak["is_reparameterised"] for leak in doc_leaks]
        for doc_leaks in column(result_df, "leaks")
    ] == [[False], [True], []]
