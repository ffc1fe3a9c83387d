"""Numeric parsing, division and rounding helpers that do not fail a job on invalid values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_number,
    greatest,
    least,
    lit,
    regexp_extract,
    replace,
    rint,
    try_divide,
)


def parse_int(text: Column) -> Column:
    """Parse ``text`` as an int; null unless it consists solely of 1 to 9 ASCII digits."""
    return regexp_extract(text, r"\A[0-9]{1,9}\z", 0).try_cast("int")


def parse_bigint(text: Column) -> Column:
    """Parse ``text`` as a bigint; null unless it consists solely of 1 to 18 ASCII digits."""
    return regexp_extract(text, r"\A[0-9]{1,18}\z", 0).try_cast("bigint")


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp ``value`` to the given bounds; null maps to the lower bound."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part, total) * 100


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or zero if it is undefined."""
    return coalesce(percent(current - previous, previous), lit(0.0))


def to_one_decimal(value: Column) -> Column:
    """Round a double half-even to one decimal using its exact binary value, never returning -0.

    ``bround`` uses the shortest decimal representation instead, so it rounds 0.15 to 0.2 even
    though the stored value is 0.1499...
    """
    return replace(format_number(value, 1), lit(",")).cast("double") + 0.0


def to_whole(value: Column) -> Column:
    """Round a double to a bigint using half-even rounding."""
    return rint(value).cast("bigint")
