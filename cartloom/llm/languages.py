"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's training text. The phrase count times the
bits needed to encode an offset into that training text estimates the cross-entropy. The predicted language is the one
with the lowest estimate.
"""

from __future__ import annotations

import sys
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    length,
    struct,
    substring,
)

from cartloom.llm.arrays import RaggedArray, code_points, split_spans
from cartloom.llm.batches import with_computed
from cartloom.llm.columns import has_letter, sanitise_text
from cartloom.llm.samples import labelled_sample

UNDETERMINED = "und"
# Texts are split into chunks of this many symbols, which are parsed in lockstep. Phrases never cross a chunk boundary.
CHUNK_LENGTH = 1024

_GAP, _UNKNOWN_LETTER, _FIRST_LETTER = range(3)
# Number of most frequent letters that get a dedicated symbol. The remaining letters share a pool of the same size.
_N_DEDICATED_SYMBOLS = 63


def fit_languages(
    docs: DataFrame, bytes_per_language: int = 1 << 16, total_bytes: int = 1 << 19
) -> LanguageModel:
    """Fit a language identification model on a sample of whole texts labelled by ``lang``.

    Each language's budget is ``bytes_per_language``, capped at an equal share of ``total_bytes``. Rows with a null id,
    text or language are ignored, as are rows labelled 'und'. Duplicate texts count once.
    """
    labelled = docs.select("doc_id", "text", col("lang").alias("label")).where(
        col("label") != UNDETERMINED
    )
    n_languages = labelled.select("label").distinct().count()
    budget = max(min(bytes_per_language, total_bytes // max(n_languages, 1)), 1)
    sample = labelled_sample(labelled.where(has_letter()), labelled, budget, budget)
    # Sort shortest first so that only the longest text can exceed the budget.
    texts_by_length = array_sort(collect_list(struct(length("text"), "text")))
    training_texts = sample.groupBy("label").agg(
        substring(array_join(texts_by_length["text"], " "), 1, budget)
    )
    return LanguageModel.of_texts(dict(training_texts.collect()))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` among the model's languages, and the mean ``phrase_length``.

    Matching is case-insensitive, and each run of non-letters collapses to one separator. A mean phrase length near 1
    indicates that the text is in none of the model's languages. Ties are broken alphabetically.

    Text that is null or has no letters gets 'und' with both metrics set to 0, as does every text if the model is empty.
    Rows are processed independently, regardless of id or length.
    """
    schema = "lang_pred string, score double, phrase_length double"
    return with_computed(
        docs, model.identify, [sanitise_text()], schema, slice_size=1 << 21
    )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language suffix automata, stored as (state, symbol, next state) edges, and phrase costs in bits."""

    languages: list[str]
    automata: list[np.ndarray]
    bits_per_phrase: np.ndarray
    symbol_of: np.ndarray

    @classmethod
    def of_texts(cls, training_texts: dict[str, str]) -> LanguageModel:
        languages = sorted(training_texts)
        symbol_table = _build_symbol_table(
            "".join(training_texts[language] for language in languages)
        )
        texts = [
            _encode_symbols(
                pa.array([training_texts[language]]), symbol_table
            ).values.tolist()
            for language in languages
        ]
        return cls(
            languages,
            list(map(suffix_automaton, texts)),
            np.log2([len(text) + 1 for text in texts]),
            symbol_table,
        )

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        symbols = _encode_symbols(texts, self.symbol_of)
        phrase_counts = self.count_phrases(symbols)
        bits = phrase_counts * self.bits_per_phrase
        best_indices = bits.argmin(axis=1)
        has_words = symbols.lengths > 1
        return (
            np.where(has_words, np.array(self.languages)[best_indices], UNDETERMINED),
            has_words / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1),
            has_words
            * symbols.lengths
            / phrase_counts[np.arange(len(texts)), best_indices],
        )

    def count_phrases(self, symbols: RaggedArray) -> np.ndarray:
        """Count the phrases needed to parse each text in each language."""
        text_indices, starts, lengths = split_spans(
            symbols.offsets[:-1], symbols.lengths, CHUNK_LENGTH
        )
        order = np.argsort(-lengths)
        text_indices, starts, lengths = (
            text_indices[order],
            starts[order],
            lengths[order],
        )
        n_active_chunks = np.searchsorted(-lengths, -np.arange(lengths[0]))
        columns = [
            symbols.values[starts[:n] + step] for step, n in enumerate(n_active_chunks)
        ]
        counts_by_language = []
        for table in self._tables:
            states = np.zeros(len(starts), np.int32)
            phrase_counts = np.ones(len(starts), np.int32)
            for step, column in enumerate(columns):
                states = table.take(np.abs(states[: len(column)]) + column)
                if step:
                    phrase_counts[: len(column)] += states < 0
            counts_by_language.append(
                np.bincount(text_indices, phrase_counts, len(symbols))
            )
        return np.column_stack(counts_by_language)

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        """Flattened transition tables. Each entry is the next state's row offset, negated if a new phrase begins."""
        n_symbols = int(self.symbol_of.max()) + 1
        tables = []
        for states, symbols, targets in (edges.T for edges in self.automata):
            # A symbol unseen in this language leads to an extra state with no edges, so it forms a one-symbol phrase.
            unseen_state = targets.max() + 1
            restart_row = np.full(n_symbols, -unseen_state * n_symbols, np.int32)
            restart_row[symbols[states == 0]] = -targets[states == 0] * n_symbols
            table = np.tile(restart_row, unseen_state + 1)
            table[states * n_symbols + symbols] = targets * n_symbols
            tables.append(table)
        return tables


def suffix_automaton(text: list[int]) -> np.ndarray:
    """Return the edges of the suffix automaton (Blumer et al., 1985). Paths from state 0 are the text's substrings."""
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0

    def add_state(
        state_edges: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        edges.append(state_edges)
        suffix_links.append(suffix_link)
        max_lengths.append(max_length)
        return len(edges) - 1

    for symbol in text:
        state, last = last, add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = clone = add_state(
                dict(edges[target]), suffix_links[target], max_lengths[state] + 1
            )
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return np.array(
        [
            (state, *edge)
            for state, state_edges in enumerate(edges)
            for edge in state_edges.items()
        ],
        np.int32,
    )


def _build_symbol_table(training_text: str) -> np.ndarray:
    """Build a lookup table that maps every Unicode code point to a symbol."""
    letter_counts = Counter(filter(str.isalpha, training_text.lower())).most_common()
    symbols = {
        letter: _FIRST_LETTER
        + min(rank, _N_DEDICATED_SYMBOLS + rank % _N_DEDICATED_SYMBOLS)
        for rank, (letter, _) in enumerate(letter_counts)
    }
    symbol_table = np.full(sys.maxunicode + 1, _GAP, np.uint8)
    for letter in filter(str.isalpha, map(chr, range(len(symbol_table)))):
        symbol_table[ord(letter)] = symbols.get(letter.lower()[0], _UNKNOWN_LETTER)
    return symbol_table


def _encode_symbols(texts: pa.Array, symbol_table: np.ndarray) -> RaggedArray:
    """Encode each text's letters as symbols, with a single separator between words and at both ends."""
    points = code_points(texts)
    boundaries = np.repeat(points.offsets, 2)[1:-1]
    padded = RaggedArray(
        np.insert(symbol_table[points.values], boundaries, _GAP),
        points.offsets + 2 * np.arange(len(points) + 1),
    )
    keep_mask = padded.values != _GAP
    keep_mask[1:] |= padded.values[:-1] != _GAP
    keep_mask[padded.offsets[:-1]] = True
    return padded.where(keep_mask)
