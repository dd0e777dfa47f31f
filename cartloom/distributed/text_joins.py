"""Exact joins on wildcard terms and on edit distance, as equi-joins on shared fragments instead of cross joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_union,
    broadcast,
    col,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    levenshtein,
    lit,
    min_by,
    overlay,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from cartloom.distributed.joins import skew_join, repartition_for_fanout
from cartloom.functions.rules import first_match, zero_if_null
from cartloom.functions.wildcards import matches_term, split_literal_segments
from cartloom.sources.scratch import checkpoint, materialize_to_parquet

# Longest first. The empty fragment is the anchor of terms that consist only of wildcards.
_FRAGMENT_LENGTHS = (8, 5, 3, 2, 1, 0)
_MAX_DIRECT_JOIN_TERMS = 32
_RARITY_SAMPLE_FRACTION = 0.05
_ANCHOR_SLOTS = 2**22

MAX_EDITS = 2
_MAX_SHORT_WORD_LENGTH = 14


def wildcard_join(
    terms: DataFrame, texts: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join ``terms`` to ``texts`` where the ``on`` columns are equal and ``text`` matches the wildcard ``term``.

    For join keys with few terms, texts are compared with the terms directly. All other terms use a fragment index.
    """
    if not on:
        return _join_on_anchors(terms, texts, on)
    terms, texts = checkpoint(terms), checkpoint(texts)
    hot_keys = materialize_to_parquet(
        terms.groupBy(*on).count().where(col("count") > _MAX_DIRECT_JOIN_TERMS)
    )
    direct_matches = skew_join(
        texts, skew_join(terms, hot_keys, on, "left_anti"), on
    ).where(_text_matches_term())
    if hot_keys.isEmpty():
        return direct_matches
    hot_key_terms, hot_key_texts = (
        skew_join(df, hot_keys, on, "left_semi") for df in (terms, texts)
    )
    return direct_matches.unionByName(
        _join_on_anchors(hot_key_terms, hot_key_texts, on)
    )


def _text_matches_term() -> Column:
    return matches_term(col("text"), col("term"))


def _disable_broadcast(exploded: DataFrame) -> DataFrame:
    """Force a sort-merge join. Spark estimates exploded rows at their input size, a 100x underestimate here."""
    return exploded.hint("merge")


def _join_on_anchors(
    terms: DataFrame, texts: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join terms to texts on one literal fragment per term (its anchor), then check the full wildcard match.

    A matching text must contain every literal fragment of the term, so any anchor gives the same result. The rarest
    fragment is the cheapest to join on, and is estimated from a sample of the texts.
    """
    texts = checkpoint(repartition_for_fanout(texts, *texts.columns))
    frequencies = (
        _explode_fragments(texts.select("text").sample(_RARITY_SAMPLE_FRACTION, seed=0))
        .groupBy("fragment")
        .count()
    )
    anchors = (
        skew_join(
            _extract_term_fragments(terms.select("term").distinct()),
            _disable_broadcast(frequencies),
            "fragment",
            "left",
        )
        .groupBy("term")
        .agg(min_by("fragment", zero_if_null("count")).alias("fragment"))
    )
    anchored_terms = materialize_to_parquet(skew_join(terms, anchors, "term"))

    # Most fragments aren't anchors. Broadcast a bounded set of hash slots to filter them out before the shuffle.
    slot = pmod(xxhash64("fragment"), lit(_ANCHOR_SLOTS)).alias("slot")
    candidates = (
        _explode_fragments(texts)
        .select("*", slot)
        .join(broadcast(anchored_terms.select(slot).distinct()), "slot")
    )
    first_occurrences = candidates.where(
        F.position("fragment", "text") == col("start")
    ).drop("slot", "start")
    return (
        skew_join(first_occurrences, anchored_terms, [*on, "fragment"])
        .where(_text_matches_term())
        .drop("fragment")
    )


def _explode_fragments(texts: DataFrame, lengths: Column | None = None) -> DataFrame:
    """Explode ``text`` into character n-grams of the given lengths, as ``fragment`` and its ``start`` position."""
    length = col("length")
    last_start = when(length == 0, 1).otherwise(F.length("text") - length + 1)
    return (
        texts.withColumn(
            "length",
            explode(lit(list(_FRAGMENT_LENGTHS)) if lengths is None else lengths),
        )
        .where(length <= F.length("text"))
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .withColumn("fragment", substring("text", col("start"), length))
        .drop("length")
    )


def _extract_term_fragments(terms: DataFrame) -> DataFrame:
    """Return each term's fragments of the longest indexed length that fits in one of its literal segments."""
    max_segment_length = zero_if_null(array_max(transform("runs", F.length)))
    anchor_length = first_match(
        *[
            (max_segment_length >= candidate, candidate)
            for candidate in _FRAGMENT_LENGTHS
        ]
    )
    segments = (
        terms.withColumn("runs", split_literal_segments(col("term")))
        .withColumn("anchor_length", anchor_length)
        .withColumn("text", explode(array_append("runs", "")))
    )
    return (
        _explode_fragments(segments, array("anchor_length"))
        .select("term", "fragment")
        .distinct()
    )


def edit_distance_join(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Return distinct (term, word, distance) rows with a Levenshtein distance of at most ``MAX_EDITS``.

    A short word can only match a term if deleting up to two characters from each makes them equal. A long word has too
    many deletion variants, but two edits leave one of its thirds intact, at nearly the same position in the term
    (Li et al., "Pass-Join", 2011).
    """
    term, word = col("term"), col("word")
    is_short = F.length(word) <= _MAX_SHORT_WORD_LENGTH
    word_keys = when(is_short, _generate_deletion_variants(word)).otherwise(
        _extract_shifted_thirds(word, F.length(word), [0])
    )

    shifts = list(range(-MAX_EDITS, MAX_EDITS + 1))
    candidate_lengths = sequence(F.length(term) - MAX_EDITS, F.length(term) + MAX_EDITS)
    long_word_lengths = F.filter(
        candidate_lengths, lambda length: length > _MAX_SHORT_WORD_LENGTH
    )
    term_keys = array_union(
        when(
            F.length(term) <= _MAX_SHORT_WORD_LENGTH + MAX_EDITS,
            _generate_deletion_variants(term),
        ).otherwise(array()),
        flatten(
            transform(
                long_word_lengths,
                lambda length: _extract_shifted_thirds(term, length, shifts),
            )
        ),
    )
    return (
        repartition_for_fanout(terms, "term")
        .select(term, explode(term_keys).alias("key"))
        .join(
            _disable_broadcast(
                repartition_for_fanout(words, "word").select(
                    word, explode(word_keys).alias("key")
                )
            ),
            "key",
        )
        .select(term, word, levenshtein(term, word, MAX_EDITS).alias("distance"))
        .where(col("distance") >= 0)
        .distinct()
    )


def _generate_deletion_variants(text: Column) -> Column:
    """Return all variants of the text with up to ``MAX_EDITS`` characters deleted. Deleting past the end is a no-op."""

    def delete_one_char(variant: Column) -> Column:
        positions = sequence(lit(1), F.length(variant) + 1)
        return transform(
            positions, lambda position: overlay(variant, lit(""), position, lit(1))
        )

    variants = array(text)
    for _ in range(MAX_EDITS):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants


def _extract_shifted_thirds(
    text: Column, word_length: Column, shifts: Sequence[int]
) -> Column:
    """Build join keys from the substrings of ``text`` at each third of ``word_length``, offset by each shift."""
    width = floor(word_length / (MAX_EDITS + 1)).cast("int")

    def build_segment_keys(index: Column) -> Column:
        return transform(
            lit(list(shifts)),
            lambda shift: concat_ws(
                ":",
                word_length,
                index,
                substring(text, greatest(index * width + shift, lit(0)) + 1, width),
            ),
        )

    return flatten(transform(lit(list(range(MAX_EDITS + 1))), build_segment_keys))
