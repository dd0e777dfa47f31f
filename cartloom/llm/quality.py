"""Document quality scoring using k-nearest neighbours over latent semantic analysis (LSA) embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from cartloom.llm.arrays import (
    ASCII_LOWER,
    IS_SPACE,
    RaggedArray,
    hash_spans,
    utf8_bytes,
    find_word_spans,
)
from cartloom.llm.batches import with_computed
from cartloom.llm.columns import sanitise_text
from cartloom.llm.samples import labelled_sample

# Character classes for word shape features. All other bytes are symbols (class 0).
_CHAR_CLASSES = (
    range(ord("a"), ord("z") + 1),
    range(ord("A"), ord("Z") + 1),
    b"0123456789",
    b".,;:",
    b"!?",
    range(128, 256),
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (i for i, char_class in enumerate(_CHAR_CLASSES, 1) if byte in char_class),
            0,
        )
        for byte in range(256)
    ]
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1

# Term vector layout: one slot per word shape, one for consecutive repeated words, and the rest for hashed words.
_N_TERMS = 1024
_REPETITION_TERM_INDEX = _N_CHAR_CLASSES**2
_WORD_TERM_OFFSET = _REPETITION_TERM_INDEX + 1

_BLOCK_ROWS = 128


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 48,
    docs_per_label: int = 3000,
    bytes_per_label: int = 32 << 20,
) -> QualityModel:
    """Fit a model by projecting a bounded sample of labelled documents onto its top singular vectors.

    ``labels`` has ``doc_id`` and ``label``: 1 for good, 0 for poor. Other labels and empty texts are ignored, and
    duplicate texts count once. The model stores at most ``2 * docs_per_label`` vectors of length ``dimensions``.
    """
    sample = labelled_sample(
        docs, labels.where(col("label").isin(0, 1)), docs_per_label, bytes_per_label
    )
    features = with_computed(
        sample,
        lambda texts: [list(count_terms(texts))],
        [col("text")],
        "counts array<float>",
    )
    train_table = features.select(
        "label", "weight", "counts", xxhash64("text").alias("text_hash")
    ).toArrow()
    train_table = train_table.sort_by(
        [("text_hash", "ascending"), ("label", "ascending")]
    )
    counts = (
        train_table["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_TERMS)
    )
    train_labels = train_table["label"].to_numpy().astype(float)

    idf = (
        1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    ).astype(np.float32)
    tfidf = _normalise_rows(np.sqrt(counts) * idf)
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(float))
    projection = idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(counts))]
    prior = (
        float(np.average(train_labels, weights=train_table["weight"].to_numpy()))
        if len(train_labels)
        else 0.5
    )
    return QualityModel(
        projection, _normalise_rows(np.sqrt(counts) @ projection), train_labels, prior
    )


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 15
) -> DataFrame:
    """Add ``score`` (the nearest neighbours' mean label, weighted by cosine similarity) and ``predicted`` (0 or 1).

    The search is exact: each document is compared with every model vector, and ties for the k-th neighbour are
    included. A text with no similar neighbours, such as a null or empty one, gets the prior: the fraction of labelled
    texts that are good, or 0.5 if none were labelled. Each row is scored independently, regardless of its id or length.
    """
    scored = with_computed(
        docs,
        lambda texts: [model.vote(texts, n_neighbours)],
        [sanitise_text()],
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


@dataclass(frozen=True)
class QualityModel:
    """A k-NN classifier holding the LSA projection of term counts and the labelled, unit-length training embeddings."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalise_rows(np.sqrt(count_terms(texts)) @ self.projection)

    def vote(self, texts: pa.Array, n_neighbours: int) -> np.ndarray:
        embeddings = self.embed(texts)
        scores = np.full(len(texts), self.prior)
        if not len(self.vectors):
            return scores
        kth_index = max(len(self.vectors) - n_neighbours, 0)
        for start in range(0, len(texts), _BLOCK_ROWS):
            similarities = embeddings[start : start + _BLOCK_ROWS] @ self.vectors.T
            # The tolerance prevents floating-point rounding from breaking ties.
            cutoffs = np.maximum(
                np.partition(similarities, kth_index)[:, [kth_index]] - 1e-12, 1e-12
            )
            rows, neighbours = np.nonzero(similarities >= cutoffs)
            weights = similarities[rows, neighbours]
            positive_weight, total_weight = (
                np.bincount(rows, values, len(similarities))
                for values in (weights * self.labels[neighbours], weights)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + _BLOCK_ROWS],
                where=total_weight > 0,
            )
        return scores


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return a term count matrix with one row per text.

    Word shapes and repetitions also count as terms, since low-quality text differs from prose mostly in form.
    """
    data = utf8_bytes(texts)
    starts, lengths, offsets = find_word_spans(~IS_SPACE[data.values], data.offsets)
    word_hashes = RaggedArray(
        hash_spans(ASCII_LOWER[data.values], starts, lengths), offsets
    )
    row_offsets = word_hashes.rows * _N_TERMS
    is_repeated = (word_hashes.values[1:] == word_hashes.values[:-1]) & (
        row_offsets[1:] == row_offsets[:-1]
    )
    term_indices = [
        row_offsets
        + _CHAR_CLASS_BY_BYTE[data.values[starts]] * _N_CHAR_CLASSES
        + _CHAR_CLASS_BY_BYTE[data.values[starts + lengths - 1]],
        row_offsets[1:][is_repeated] + _REPETITION_TERM_INDEX,
        row_offsets
        + _WORD_TERM_OFFSET
        + (word_hashes.values % (_N_TERMS - _WORD_TERM_OFFSET)).astype(np.int64),
    ]
    return (
        np.bincount(np.concatenate(term_indices), minlength=len(texts) * _N_TERMS)
        .astype(np.float32)
        .reshape(-1, _N_TERMS)
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
