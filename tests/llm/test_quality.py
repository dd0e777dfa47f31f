"""Tests for k-NN voting against brute force, and accuracy on unseen texts. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from cartloom.llm.quality import QualityModel, fit_quality, score_quality
from cartloom.llm.samples import labelled_sample
from tests.llm.corpus import (
    column,
    make_documents_df,
    make_labels_df,
    generate_text,
    words,
)
from tests.support.compare import to_sorted_rows

STYLES = [
    " ".join,
    lambda tokens: " | ".join(tokens),
    " ".join,
    lambda tokens: "!! ".join(tokens).upper(),
    " ".join,
    lambda tokens: " ".join(sorted(tokens[:6] * 15)),
]
TEXTS = [
    STYLES[i % 6](words(i, 40 + i % 200, "abc"[i % 7 % 3] * 2)) for i in range(600)
]
LABELS = [1 - i % 2 for i in range(600)]
N_TRAIN = 400


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        make_documents_df(spark, TEXTS), make_labels_df(spark, LABELS[:N_TRAIN])
    )


def test_classifies_held_out_texts_accurately(spark, model):
    predicted = column(
        score_quality(make_documents_df(spark, TEXTS[N_TRAIN:]), model), "predicted"
    )
    assert np.mean(np.equal(predicted, LABELS[N_TRAIN:])) >= 0.98


def test_blockwise_knn_votes_match_brute_force(model):
    texts = pa.array(
        [
            first + second[:200]
            for first, second in zip(TEXTS[:300], TEXTS[301:], strict=False)
        ]
    )
    expected = []
    for similarities in model.embed(texts) @ model.vectors.T:
        nearest = np.argsort(similarities)[-90:]
        expected.append(
            np.average(
                model.labels[nearest], weights=np.maximum(similarities[nearest], 0)
            )
        )
    assert model.vote(texts, 90) == pytest.approx(expected)


def test_vote_includes_all_neighbours_tied_at_rank_k(model):
    text = pa.array(TEXTS[:1])
    tied_model = QualityModel(
        model.projection,
        model.embed(text).repeat(4, axis=0),
        np.array([0.0, 1, 1, 1]),
        0.5,
    )
    assert tied_model.vote(text, 1) == pytest.approx([0.75])


def test_sample_respects_limits_regardless_of_partitioning(spark):
    texts = (
        [generate_text(seed, 5) for seed in range(900)]
        + [generate_text(seed, 200) for seed in range(40)]
        + ["a copy"] * 300
    )
    docs = make_documents_df(spark, texts)
    labels = make_labels_df(spark, [0] * 900 + [1] * 40 + [2] * 300)
    sample = to_sorted_rows(labelled_sample(docs, labels, 20, 5000))
    assert sample == to_sorted_rows(
        labelled_sample(docs.repartition(3), labels, 20, 5000)
    )
    assert [weight for label, _, weight in sample if label != 1] == [45] * 20 + [1]
    sizes = [len(text) for label, text, _ in sample if label == 1]
    assert sum(sizes) - max(sizes) < 5000 <= sum(sizes)
