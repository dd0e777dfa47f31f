"""Exact arithmetic on prices and wei. Wei amounts exceed 64 bits, so they are stored as decimals or digit strings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    when,
)

from cartloom.functions.rules import zero_if_null
from cartloom.schemas import MONEY, MONEY_SUM, WEI, WEI_SUM
from cartloom.terms import OWNER_SHARE, WEI_PER_UNIT

_PLAIN_NUMBER_PATTERN = r"\A[0-9]{1,18}(?:\.[0-9]{0,18})?\z"
# Captures the sign, integer part without leading zeros, fraction and exponent.
_DECIMAL_NUMBER_PATTERN = (
    r"\A *+([+-]?)(?=\.?[0-9])0*+([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)

# Any whole-cent amount in wei has more trailing zeros than this. To avoid decimal overflow, these zeros are stripped
# before a calculation and appended again afterwards.
_ZERO_PADDING = "0" * 10


def parse_price(text: Column) -> Column:
    """Parse a decimal string, rounding half up to cents. Return null if it is invalid or too large to store.

    Only the leading digits and the position of the decimal point matter, so the exponent is never expanded.
    """
    sign, integer, fraction, exponent = (
        regexp_extract(text, _DECIMAL_NUMBER_PATTERN, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer, fraction), lit("0"))
    point_position = (
        length(digits) - length(fraction) + zero_if_null(exponent.try_cast("double"))
    )
    clamped_exponent = greatest(
        least(point_position, lit(MONEY.precision)), lit(-MONEY.precision)
    ).cast("int")
    normalized = concat(
        sign,
        lit("0."),
        left(digits, lit(MONEY.precision + 1)),
        lit("e"),
        clamped_exponent,
    )
    return (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .when(text.rlike(_DECIMAL_NUMBER_PATTERN), normalized)
        .try_cast(MONEY)
    )


def to_money_total(amount: Column | str) -> Column:
    """Cast an amount to the wider decimal type used for totals, treating null as 0."""
    return zero_if_null(amount).cast(MONEY_SUM)


def line_amount() -> Column:
    """Return ``unit_price`` multiplied by ``quantity``."""
    return (col("unit_price") * col("quantity")).cast(MONEY_SUM)


def to_wei(amount: Column) -> Column:
    """Convert a monetary amount to wei as a digit string, since the result may exceed the maximum decimal precision."""
    scaled_wei = (amount * (WEI_PER_UNIT // 10 ** len(_ZERO_PADDING))).cast(WEI_SUM)
    return when(scaled_wei == 0, "0").otherwise(
        concat(scaled_wei.cast("string"), lit(_ZERO_PADDING))
    )


def cast_wei_to_decimal(column: str) -> Column:
    """Cast a decimal or string wei column to the decimal type used for sums. Overflow raises an error."""
    return col(column).cast(WEI_SUM)


def owner_share(amount_wei: Column) -> Column:
    """Return the owner's share of a payout, rounded down to a whole wei."""
    return floor(amount_wei * lit(OWNER_SHARE))


def courier_share(amount_wei: Column) -> Column:
    """Return the payout minus the owner's share, so that the two shares always sum to the payout."""
    return amount_wei - owner_share(amount_wei)


def format_wei_share(share_fn: Callable[[Column], Column], column: str) -> Column:
    """Apply ``share_fn`` to a wei column and return a digit string, exact for every possible order amount."""
    digits = col(column).cast("string")
    scaled_wei = left(digits, length(digits) - len(_ZERO_PADDING)).cast(WEI_SUM)
    rescaled_share = concat(format_wei(share_fn(scaled_wei)), lit(_ZERO_PADDING))
    needs_scaling = (length(digits) > WEI.precision) & digits.endswith(
        f"0{_ZERO_PADDING}"
    )
    return when(needs_scaling, rescaled_share).otherwise(
        format_wei(share_fn(cast_wei_to_decimal(column)))
    )


def format_wei(amount_wei: Column | str) -> Column:
    """Format a wei amount as a digit string ('0' for null), so readers without wide decimals don't lose precision."""
    amount = col(amount_wei) if isinstance(amount_wei, str) else amount_wei
    return coalesce(amount.cast("string"), lit("0"))
