"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for non-toxic text.

If fitted independently, the models would differ by chance on every rare n-gram, and that noise would outweigh the few
toxic terms in a long text. Both therefore use the same pooled counts. Each n-gram's count is split between the classes
by its observed toxic fraction, shrunk towards a prior when the evidence is weak: a bigram backs off to its two words, a
word to its stem, and a stem to the overall rate. Out-of-vocabulary (OOV) words fall back to their stems.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    exp,
    explode,
    inline,
    lit,
)

from cartloom.distributed.joins import repartition_for_fanout, union_all
from cartloom.llm.arrays import (
    RaggedArray,
    mix64,
    factorise,
    find_sorted_indices,
    hash_spans,
    utf8_bytes,
    find_word_spans,
)
from cartloom.llm.batches import with_computed
from cartloom.llm.columns import sanitise_text
from cartloom.llm.samples import labelled_sample
from cartloom.sources.scratch import materialize_to_parquet

_DISCOUNT = 0.75
_STEM_BYTES = 5
# The sentinel token that precedes a text's first word.
_START_TOKEN = 0
# Odds within this factor of the expected odds are attributed to topic and language variation.
_TOLERATED_ODDS = 1.5
# The prior log-odds that an n-gram is class-specific.
_PRIOR_LOG_ODDS = -6.0

_IS_WORD_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 20_000,
    bytes_per_label: int = 24 << 20,
) -> ToxicityModel:
    """Fit a model from word and bigram counts in a bounded labelled sample, and calibrate its scores on that sample.

    ``labels`` has ``doc_id`` and ``label``: 1 for toxic, 0 for non-toxic. Other labels and empty texts are ignored. An
    n-gram counts once per distinct text, so duplicates and spam add no evidence. N-grams that occur in only one text
    are fully discounted. Without examples of both classes, the model gives every text the same score.
    """
    sampled = labelled_sample(
        docs, labels.where(col("label").isin(0, 1)), docs_per_label, bytes_per_label
    )
    train_df = materialize_to_parquet(
        repartition_for_fanout(sampled, "text", expected_rows=2 * docs_per_label)
    )
    model = ToxicityModel.of_counts(*_count(train_df))
    scored = (
        score_toxicity(train_df, model).select("log_ratio", "label", "weight").toArrow()
    )
    slope, intercept = _fit_logistic(
        *(column.to_numpy() for column in scored.sort_by("log_ratio").columns)
    )
    return replace(model, slope=slope, intercept=intercept)


def _count(sample: DataFrame) -> tuple[pa.Table, pa.Table, dict[str, int]]:
    """Return word/stem counts and bigram counts with document frequency above 1, plus the totals over all words."""
    schema = "previous array<bigint>, word array<bigint>, stem array<bigint>"
    tokens = with_computed(sample, _distinct_bigrams, [col("text")], schema)
    counts = count("*").alias("n"), F.sum("label").alias("n_toxic")
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("n", "n_toxic", "n_contexts", "n_followed")
    ]

    def count_doc_frequency(column: str) -> DataFrame:
        return (
            tokens.select(explode(array_distinct(column)).alias("word"), "label")
            .groupBy("word")
            .agg(*counts)
        )

    keys = "previous", "word", "stem"
    bigrams = materialize_to_parquet(
        tokens.select("label", inline(arrays_zip(*keys))).groupBy(*keys).agg(*counts)
    )
    continuation_counts = bigrams.groupBy("word", "stem").agg(
        count("*").alias("n_contexts")
    )
    prefix_counts = bigrams.groupBy(col("previous").alias("word")).agg(
        F.sum("n").alias("n_followed")
    )
    word_stats = union_all(
        [count_doc_frequency("word"), continuation_counts, prefix_counts]
    )
    words = materialize_to_parquet(
        word_stats.groupBy("word").agg(*totals, F.max("stem").alias("stem"))
    )
    oov_stats = words.where(col("n") == 1).select(
        col("stem").alias("word"), "n_contexts", "n_followed"
    )
    stems = (
        union_all([count_doc_frequency("stem"), oov_stats]).groupBy("word").agg(*totals)
    )
    vocab = (
        union_all([words, stems])
        .where((col("n") > 1) | (col("word") == _START_TOKEN))
        .fillna(_START_TOKEN, "stem")
    )
    return (
        vocab.toArrow(),
        bigrams.where(col("n") > 1).drop("stem").toArrow(),
        words.agg(*totals).first().asDict(),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio`` (toxic minus non-toxic log-likelihood per word), the probability ``score``, and ``predicted``.

    Words are case-insensitive runs of letters and digits. Text that is null or has no words gets a log ratio of 0 and
    the corresponding score. Rows are scored independently, regardless of id or length.
    """
    ratios = with_computed(
        docs,
        lambda texts: [model.log_ratios(texts)],
        [sanitise_text()],
        "log_ratio double",
    )
    score = 1 / (1 + exp(-(model.slope * col("log_ratio") + model.intercept)))
    return ratios.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


@dataclass(frozen=True)
class ToxicityModel:
    """P(word | previous) = discounted[bigram] + backoff[previous] * continuation[word].

    Each of the three tables has a non-toxic column, a toxic column, and a final row for out-of-vocabulary entries.
    """

    words: np.ndarray
    pairs: np.ndarray
    discounted: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def of_counts(
        cls, word_counts: pa.Table, bigram_counts: pa.Table, totals: dict[str, int]
    ) -> ToxicityModel:
        word = _to_numpy_columns(word_counts, "word")
        bigram = _to_numpy_columns(bigram_counts, "previous", "word")
        base_rate = (totals["n_toxic"] + 0.5) / (totals["n"] + 1)
        stem_rate = np.append(
            _estimate_toxic_fraction(word["n_toxic"], word["n"], base_rate), base_rate
        )
        word_rate = _estimate_toxic_fraction(
            word["n_toxic"],
            word["n"],
            stem_rate[find_sorted_indices(word["word"], word["stem"])],
        )
        first, second = (
            np.searchsorted(word["word"], bigram[name]) for name in ("previous", "word")
        )
        bigram_prior = _sigmoid(
            _logit(word_rate[first]) + _logit(word_rate[second]) - _logit(base_rate)
        )
        bigram_rate = _estimate_toxic_fraction(
            bigram["n_toxic"], bigram["n"], bigram_prior
        )

        n_contexts = np.maximum(word["n_contexts"], 1) - _DISCOUNT
        oov_mass = max(totals["n_contexts"] - n_contexts.sum(), _DISCOUNT)
        continuation = _split_counts_by_class(
            np.append(n_contexts, oov_mass), np.append(word_rate, base_rate)
        )

        discounted = _split_counts_by_class(bigram["n"] - _DISCOUNT, bigram_rate)
        pooled_backoff_mass = word["n_followed"] - np.bincount(
            first, bigram["n"] - _DISCOUNT, len(word_rate)
        )
        backoff_mass = _split_counts_by_class(
            np.maximum(pooled_backoff_mass, _DISCOUNT), word_rate
        )
        total_mass = backoff_mass + np.column_stack(
            [np.bincount(first, mass, len(word_rate)) for mass in discounted.T]
        )
        return cls(
            words=word["word"],
            pairs=first << 32 | second,
            discounted=np.vstack([discounted / total_mass[first], [0, 0]]),
            backoff=np.vstack([backoff_mass / total_mass, [1, 1]]),
            continuation=continuation / continuation.sum(axis=0),
        )

    def probabilities(self, previous: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return P(word | previous) for both classes. Inputs are indices into ``words``, or -1 for OOV words."""
        bigram = find_sorted_indices(self.pairs, previous << 32 | word)
        return self.discounted.take(bigram, 0) + self.backoff.take(
            previous, 0
        ) * self.continuation.take(word, 0)

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        hashes, stems = _hash_words_and_stems(texts)
        words = RaggedArray(
            find_sorted_indices(self.words, hashes.values), hashes.offsets
        )
        words.values[words.values < 0] = find_sorted_indices(
            self.words, stems.values[words.values < 0]
        )
        previous = _previous_words(
            words, find_sorted_indices(self.words, np.array(_START_TOKEN))
        )
        p_non_toxic, p_toxic = self.probabilities(previous, words.values).T
        return np.bincount(
            words.rows, np.log(p_toxic / p_non_toxic), len(words)
        ) / np.maximum(words.lengths, 1)


def _hash_words_and_stems(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the word hashes and stem hashes of each text."""
    data = utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " ")
    )
    starts, lengths, offsets = find_word_spans(_IS_WORD_BYTE[data.values], data.offsets)
    words, stems = (
        hash_spans(data.values, starts, n).view(np.int64)
        for n in (lengths, lengths.clip(0, _STEM_BYTES))
    )
    return RaggedArray(words, offsets), RaggedArray(~stems, offsets)


def _previous_words(words: RaggedArray, start_token: np.ndarray | int) -> np.ndarray:
    previous = np.roll(words.values, 1)
    previous[words.offsets[:-1][words.lengths > 0]] = start_token
    return previous


def _distinct_bigrams(texts: pa.Array) -> list[pa.Array]:
    words, stems = _hash_words_and_stems(texts)
    previous = RaggedArray(_previous_words(words, _START_TOKEN), words.offsets)
    keys = mix64((previous.values + words.rows).view(np.uint64)) + words.values.view(
        np.uint64
    )
    is_first = np.zeros(len(keys), bool)
    is_first[factorise(pa.array(keys))[1]] = True
    return [hashes.where(is_first).to_lists() for hashes in (previous, words, stems)]


def _estimate_toxic_fraction(
    n_toxic: np.ndarray, n: np.ndarray, prior: np.ndarray | float
) -> np.ndarray:
    """Interpolate from the prior to the observed toxic fraction, based on the likelihood ratio that they differ."""
    observed = (n_toxic + prior) / (n + 1)
    margin = np.log(_TOLERATED_ODDS)
    clipped = _sigmoid(
        np.clip(_logit(observed), _logit(prior) - margin, _logit(prior) + margin)
    )
    log_ratio = n_toxic * np.log(observed / clipped) + (n - n_toxic) * np.log(
        (1 - observed) / (1 - clipped)
    )
    return prior + _sigmoid(log_ratio + _PRIOR_LOG_ODDS) * (observed - prior)


def _split_counts_by_class(
    counts: np.ndarray, toxic_fraction: np.ndarray
) -> np.ndarray:
    return np.column_stack([counts * (1 - toxic_fraction), counts * toxic_fraction])


def _to_numpy_columns(table: pa.Table, *sort_keys: str) -> dict[str, np.ndarray]:
    table = table.sort_by([(name, "ascending") for name in sort_keys])
    return {name: table[name].to_numpy() for name in table.column_names}


def _fit_logistic(
    ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. A small L2 penalty keeps them finite for separable classes."""
    if len(set(labels)) < 2 or ratios.std() < 1e-9:
        return 0.0, float(_logit((labels.sum() + 1) / (len(labels) + 3)))
    features = np.column_stack([ratios / ratios.std(), np.ones(len(ratios))])
    weights = weights / weights.mean()
    penalty = 0.01
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (scores - labels)) + penalty * coefficients
        hessian = features.T * (
            weights * scores * (1 - scores)
        ) @ features + penalty * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return float(coefficients[0] / ratios.std()), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -20, 20)))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
