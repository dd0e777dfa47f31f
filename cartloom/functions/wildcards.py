"""Wildcard substring search: ``%`` matches any text, ``_`` matches one code point, and backslash escapes.

A term is matched as the pattern ``%term%``, so a trailing backslash escapes the closing ``%``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    transform,
    when,
)


def normalise_term(term: Column | str) -> Column:
    """Lower-case a search term without trimming it. Null becomes the empty term, which matches everything."""
    return lower(coalesce(term, lit("")))


def matches_term(text: Column, term: Column) -> Column:
    """Check whether the text matches a search term. Matching is case-sensitive; callers lower-case both inputs."""
    has_special_chars = term.contains("%") | term.contains("_") | term.contains("\\")
    return when(
        has_special_chars, regexp_like(text, _wildcard_to_regex(term))
    ).otherwise(text.contains(term))


def name_matches(name: Column, term: str | None) -> Column:
    """Check whether a name matches the given search term, ignoring case."""
    return matches_term(lower(name), normalise_term(lit(term))) if term else lit(True)


def split_literal_segments(term: Column) -> Column:
    """Extract the literal segments between a term's wildcards. Any matching text contains all of them."""
    escaped_segments = regexp_extract_all(
        concat(term, lit("%")), lit(r"(?s)(?:\\.|[^%_\\])++"), 0
    )
    return transform(
        escaped_segments, lambda segment: regexp_replace(segment, r"(?s)\\(.)", "$1")
    )


def _wildcard_to_regex(term: Column) -> Column:
    """Convert a wildcard search term to a regular expression.

    ``LIKE`` is unsuitable: it raises on a backslash before an ordinary character, and backtracks catastrophically on
    terms with many ``%``. Here each ``%`` opens an atomic group, which commits to the earliest match of what follows.
    """
    pattern = concat(lit("%"), term, lit("%"))
    quoted = regexp_replace(pattern, r"(?s)\\(.)|([^%_])", r"\\Q$1$2\\E")
    underscores_replaced = regexp_replace(quoted, r"(?<!\\Q)_", ".")
    regex_body = regexp_replace(underscores_replaced, r"(?<!\\Q)%", ")(?>.*?")
    return concat(lit(r"(?s)\A(?>"), regex_body, lit(r"\z)"))
