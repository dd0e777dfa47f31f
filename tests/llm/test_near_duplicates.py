"""Signatures against their definition, and groups against comparing every pair."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from cartloom.llm.arrays import HASH_BASE, mix64, stack_ragged
from cartloom.llm.batches import with_computed
from cartloom.llm.near_duplicates import group_near_duplicates
from cartloom.llm.signatures import super_min_hash
from tests.llm.corpus import column, make_documents_df, generate_text, words
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df


@pytest.mark.parametrize("elements_at_once", [7, 1000])
def test_stopping_early_changes_no_signature(monkeypatch, elements_at_once):
    monkeypatch.setattr("cartloom.llm.signatures._ELEMENTS_AT_ONCE", elements_at_once)
    size, random = 16, np.random.default_rng(0)
    sets = [random.integers(2**63, size=n, dtype=np.uint64) for n in (0, 1, 2, 9, 200)]
    expected = np.full((len(sets), size), np.inf)
    for signature, elements in zip(expected, sets, strict=True):
        for element in elements:
            slots = list(range(size))
            for rank, drawn in enumerate(
                mix64(
                    element + np.arange(1, size + 1, dtype=np.uint64) * HASH_BASE
                ).tolist()
            ):
                other = rank + ((drawn >> 32) * (size - rank) >> 32)
                slots[rank], slots[other] = slots[other], slots[rank]
                signature[slots[rank]] = min(
                    signature[slots[rank]], rank + drawn % 2**32 / 2**32
                )
    assert np.array_equal(super_min_hash(stack_ragged(sets, np.uint64), size), expected)


def test_estimates_are_unbiased_and_steadier_than_independent_hashes():
    elements = np.random.default_rng(0).integers(
        2**63, size=(1500, 40), dtype=np.uint64
    )
    ones, others = (
        super_min_hash(stack_ragged(own, np.uint64), 120)
        for own in (elements[:, :30], elements[:, 10:])
    )
    estimates = (ones == others).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 120


def brute_force_groups(texts, threshold):
    split = [text.encode().lower().split() for text in texts]
    sets = [
        {tuple(own[start : start + 5]) for start in range(max(len(own) - 4, 1)) if own}
        for own in split
    ]
    components = list(range(len(texts)))
    for (a, one), (b, other) in combinations(enumerate(sets), 2):
        if one and len(one & other) >= threshold * len(one | other):
            low, high = sorted((components[a], components[b]))
            components = [low if own == high else own for own in components]
    return [
        (key, len(sets[key]), own, key == own) for key, own in enumerate(components)
    ]


@pytest.mark.parametrize(
    ("threshold", "slice_size"), [("0.85", 100_000), ("0.8", 4000)]
)
def test_groups_equal_comparing_every_pair(spark, slices_of, threshold, slice_size):
    slices_of(slice_size)
    random = Random(0)
    families = [
        [words(seed, n_words)] for seed, n_words in enumerate((60, 90, 150, 150, 400))
    ]
    for number in range(260):
        family = random.choice(families)
        variant = list(random.choice(family))
        for _ in range(random.randint(0, 3)):
            place = random.randrange(len(variant))
            variant[place : place + random.randint(0, 2)] = [f"edit{number}"]
        family.append(variant)
    texts = [" ".join(variant) for family in families for variant in family[1:]]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(seed, seed)}"
        for seed in range(4, 30)
    ]
    texts += ["a b", "A\tb\n", "b a", "a b c", "É", "é", "a\xa0b", "", " "]
    random.shuffle(texts)
    found = group_near_duplicates(make_documents_df(spark, texts), float(threshold))
    assert_same_rows(found.drop("text"), brute_force_groups(texts, Fraction(threshold)))


def test_a_pair_exactly_at_the_threshold_is_linked(spark):
    one, other = words(0, 104), words(1, 104)
    texts = [" ".join(own) for own in (one, one[:89], other, other[:88])]
    assert column(
        group_near_duplicates(make_documents_df(spark, texts), 0.85), "component_id"
    ) == [0, 0, 2, 3]


def test_huge_groups_are_joined_across_slices_without_listing_their_pairs(
    spark, slices_of
):
    slices_of(3000)
    near, exact = generate_text(0), generate_text(1)
    texts = [f"{near} {number}" if number % 2 else exact for number in range(20_000)]
    assert (
        column(group_near_duplicates(make_documents_df(spark, texts)), "component_id")
        == [0, 1] * 10_000
    )


def test_two_rows_are_compared_once_however_often_they_are_repeated(spark, monkeypatch):
    n_computed = {}

    def counting(rows, compute, *arguments):
        n_computed[compute.__name__] = rows.count()
        return with_computed(rows, compute, *arguments)

    monkeypatch.setattr("cartloom.llm.near_duplicates.with_computed", counting)
    docs = make_df(
        spark,
        [(1, generate_text(0, 100)), (2, generate_text(0, 99))] * 200,
        "doc_id bigint, text string",
    )
    assert_same_rows(
        group_near_duplicates(docs).select("doc_id", "component_id"),
        [(1, 1), (2, 1)] * 200,
    )
    assert n_computed["compare_pairs"] == 1
