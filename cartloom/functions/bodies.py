"""Strict parsing of JSON request bodies. The variant type distinguishes an absent key, null, "1", 1.0 and 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    lower,
    right,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cartloom import messages
from cartloom.functions.rules import first_match
from cartloom.session import configure_session

ABSENT = "absent"
NULL = "null"
INTEGER = "integer"
OTHER = "other"

_WALLET_PATTERN = r"\A(?:0[xX])?[0-9a-fA-F]{40}\z"


def with_parsed_document(requests: DataFrame) -> DataFrame:
    """Add ``document``: the ``body`` column parsed as a variant, or null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing text. The body is therefore wrapped in an array
    with its own hash as a sentinel, and is valid only if that hash is parsed as the second element.
    """
    configure_session(requests.sparkSession)
    sentinel = xxhash64("body")
    wrapped = try_parse_json(
        concat(lit("["), "body", lit(","), sentinel.cast("string"), lit("]"))
    )
    is_valid = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    document = when(is_valid, try_variant_get("_sealed", "$[0]", "variant"))
    return (
        requests.withColumn("_sealed", wrapped)
        .withColumn("document", document)
        .drop("_sealed")
    )


def get_json_field(
    document: Column | str, key: str, as_type: str = "variant"
) -> Column:
    """Return a top-level field, or null if the key is absent or the document is not an object."""
    return try_variant_get(document, f"$.{key}", as_type)


def classify_json_value(value: Column) -> Column:
    """Classify a JSON value as absent, null, a 64-bit integer without a decimal point or exponent, or other."""
    kind_by_type = create_map(lit("BIGINT"), lit(INTEGER), lit("VOID"), lit(NULL))
    kind = coalesce(try_element_at(kind_by_type, schema_of_variant(value)), lit(OTHER))
    return when(value.isNull(), ABSENT).otherwise(kind)


def parse_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer, else null. Quoted numbers, decimals and booleans aren't coerced."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_order_id(document: Column | str) -> Column:
    """Return the order id in a command's ``id`` field, or null unless it is a non-negative integer."""
    value = get_json_field(document, "id")
    return when(value.try_cast("bigint") >= 0, parse_integer(value))


def parse_wallet(value: Column) -> Column:
    """Normalize a wallet to ``0x`` and 40 lower-case hex digits; null unless it is a 40-digit hex string (``0x`` optional)."""
    text = value.try_cast("string")
    is_wallet = text.rlike(_WALLET_PATTERN) & (schema_of_variant(value) == "STRING")
    return when(is_wallet, concat(lit("0x"), lower(right(text, lit(40)))))


def get_wallet_error(value: Column, missing_message: str) -> Column:
    """Return a wallet's validation error, or null if it is valid. JSON null is invalid rather than missing."""
    return first_match(
        (value.isNull() | (value.try_cast("string") == ""), missing_message),
        (parse_wallet(value).isNull(), messages.INVALID_ADDRESS),
    )
