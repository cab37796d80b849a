"""Rounding and comparison of prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, lit, rint, try_divide, when

from shelftide.functions import ColumnOrName, column
from shelftide.schemas import MONEY, PERCENT


def round_to_two_places(value: ColumnOrName, as_type: str = MONEY) -> Column:
    """Round a double's exact binary value to two decimal places, ties to even; return null on overflow.

    `round` and `bround` use the shortest decimal representation instead and turn 2.675 into 2.68,
    although that double lies below the tie. Scaling by 100 can land on a tie but never cross one, so
    only ties need the slow, exact `format_number`.
    """
    scaled = column(value) * 100
    rounded = rint(scaled)
    exact = call_function("format_number", column(value), lit("0.00")).try_cast(as_type)
    return when(F.abs(scaled - rounded) == 0.5, exact).otherwise(
        from_cents(rounded.try_cast("bigint"), as_type)
    )


def clean_price(price: ColumnOrName) -> Column:
    """Convert a scraped price to `MONEY`: 0 if it is null or negative, null if non-finite or too large."""
    return round_to_two_places(greatest(price, lit(0.0)))


def percent_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the percent change from `old` to `new`, to two decimal places; null if `old` is null or 0."""
    old = column(old).cast("double")
    new = column(new).cast("double")
    return round_to_two_places(try_divide(new - old, old) * 100, PERCENT)


def to_cents(price: ColumnOrName) -> Column:
    """Convert a price to integer cents for fast, exact arithmetic."""
    return (column(price) * 100).cast("bigint")


def from_cents(cents: ColumnOrName, as_type: str = MONEY) -> Column:
    """Convert integer cents to a decimal amount; return null on overflow."""
    return (column(cents) * Decimal("0.01")).try_cast(as_type)


def mean_price(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the unrounded mean from an exact decimal sum, so the result is independent of summation order."""
    return try_divide(column(total).cast("double"), count)
