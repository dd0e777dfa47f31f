"""Tests for the toxic and non-toxic language models and their accuracy on unseen texts. Insults are made-up words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cartloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    column,
    make_documents_df,
    make_labels_df,
    generate_text,
    words,
)

INSULTS = ["grubnik", "Zarfling", "“blorp”"]
LABELS = [int(doc_id % 5 == 0) for doc_id in range(700)]
N_TRAIN = 500


def make_text(seed, is_toxic):
    rng = Random(seed)
    tokens = words(seed, rng.randint(10, 300), rng.choice(["aa", "aa", "bb"]))
    for _ in range(is_toxic * (2 + len(tokens) // 100)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, [make_text(*row) for row in enumerate(LABELS)])


@pytest.fixture(scope="module")
def model(spark, docs):
    return fit_toxicity(docs, make_labels_df(spark, LABELS[:N_TRAIN]))


def test_classifies_held_out_texts_accurately(docs, model):
    predicted = column(score_toxicity(docs, model), "predicted")
    assert np.mean(np.equal(predicted, LABELS)[N_TRAIN:]) >= 0.98


def test_conditional_probabilities_sum_to_one_for_both_models(model):
    word_ids = np.arange(-1, len(model.words))
    for previous_id in word_ids[::37]:
        assert model.probabilities(np.full_like(word_ids, previous_id), word_ids).sum(
            axis=0
        ) == pytest.approx([1, 1])


def test_log_ratio_is_averaged_over_all_words(model):
    clean_text = generate_text("clean", 200)
    texts = [
        clean_text,
        f"{clean_text} GRUBNIK! blorp ",
        f"{clean_text} GRUBNIK! blorp " * 50,
        "unheard qwxz",
    ]
    clean_ratio, toxic_ratio, repeated_ratio, unknown_ratio = model.log_ratios(
        pa.array(texts)
    )
    assert toxic_ratio > clean_ratio + 0.02
    assert repeated_ratio == pytest.approx(toxic_ratio, abs=0.005)
    assert unknown_ratio == pytest.approx(0, abs=0.03)


def test_unseen_insult_inflection_backs_off_to_stem(model):
    baseline_ratio, inflected_ratio = model.log_ratios(
        pa.array([f"{generate_text(0)} qwxz", f"{generate_text(0)} grubnikish"])
    )
    assert inflected_ratio > baseline_ratio + 0.03


@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([1, 1, None, 7], 1)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, predicted):
    docs = make_documents_df(spark, [generate_text(seed) for seed in range(4)])
    scored_df = score_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, labels)))
    assert len(set(column(scored_df, "score"))) == 1 and set(
        column(scored_df, "predicted")
    ) == {predicted}
