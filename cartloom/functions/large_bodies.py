"""Handling of request bodies that are valid JSON but exceed the limits of Spark's parser.

The parser rejects more than 1,000 levels of nesting, numbers over 1,000 digits and keys over 50,000 characters.
No business rule depends on content that deep or long, so these bodies are truncated without affecting validation.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)

_MIN_OVERSIZED_BODY_LENGTH = 1000
# One nesting level each for the body, its list of entries, and an entry.
_MAX_PARSE_DEPTH = 3
_MAX_STRING_LENGTH = 1000

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[^\[\]{}"]++|.', re.DOTALL)
_LONG_DIGITS_PATTERN = re.compile(r"([0-9]{40})[0-9]+")


def with_parsable_bodies(requests: DataFrame) -> DataFrame:
    """Truncate any ``body`` that approaches a parser limit. If there are none, no Python UDF is added to the plan."""
    body = col("body")
    n_brackets = length(body) - length(translate(body, "[{", ""))
    # A number's digits are split across up to three parts: integer, fraction and exponent.
    is_near_limit = (
        (n_brackets >= 999)
        | (octet_length(body) > 50_000)
        | body.rlike("(?<![0-9])[0-9]{333}")
    )
    is_oversized = when(octet_length(body) > _MIN_OVERSIZED_BODY_LENGTH, is_near_limit)
    if requests.where(is_oversized).isEmpty():
        return requests
    return requests.withColumn(
        "body",
        coalesce(_truncate_body(when(is_oversized, make_valid_utf8(body))), body),
    )


def _truncate_body(body: Column) -> Column:
    """Empty deeply nested values and shorten long ones. Return null if the removed content isn't strict JSON."""

    # These functions are nested so that they are pickled by value and executors don't need this package installed.
    def validate_and_replace(text: str, placeholder: str) -> str:
        json.loads(text, parse_constant=int)
        return placeholder

    def truncate_json(text: str) -> str | None:
        stack: list[list[str]] = [[]]
        try:
            for token in _TOKEN_PATTERN.findall(text):
                if token in ("[", "{"):
                    stack.append([])
                elif token in ("]", "}") and len(stack) > 1:
                    token = "".join(stack.pop()) + token
                    token = (
                        validate_and_replace(token, "[]")
                        if len(stack) > _MAX_PARSE_DEPTH
                        else token
                    )
                elif token.startswith('"'):
                    token = (
                        validate_and_replace(token, '"long"')
                        if len(token) > _MAX_STRING_LENGTH
                        else token
                    )
                else:
                    token = _LONG_DIGITS_PATTERN.sub(r"\1", token)
                stack[-1].append(token)
        except ValueError:
            return None
        return "".join(stack[0]) if len(stack) == 1 else None

    def truncate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and truncate_json(text) for text in texts.to_pylist()], pa.string()
        )

    return arrow_udf(truncate_batch, "string")(body)
