"""Numeric parsing and arithmetic that handle dirty input without errors or spurious values.

A *plain decimal* is an optional minus sign, ASCII digits, and an optional decimal point followed
by more digits. A *plain integer* has no decimal point. Strings are validated because casts alone
are too permissive, accepting values such as "NaN", "20d" and "1e3".
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    nvl2,
    regexp_extract,
    when,
)

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
PADDED_DECIMAL_PATTERN = r"\A *(-?[0-9]+)(?:\.[0-9]+)? *\z"
LENIENT_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)


def plain_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a plain integer, returning null if it is invalid or overflows ``data_type``."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def plain_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double, returning null if it is invalid."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer_part(text: Column, data_type: str = "int") -> Column:
    """Parse the integer part of a plain decimal, allowing leading and trailing spaces."""
    return regexp_extract(text, PADDED_DECIMAL_PATTERN, 1).try_cast(data_type)


def coerce_number(text: Column) -> Column:
    """Leniently parse a double ("5.", ".5", "+2.4e2"), returning null if invalid or too large."""
    number = text.try_cast("double")
    return when(
        text.rlike(LENIENT_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )


def percent_to_fraction(text: Column) -> Column:
    """Parse a plain decimal percentage and convert it to a fraction."""
    return plain_decimal(text) / 100


def nan_to_null(number: Column | str) -> Column:
    """Convert to double and replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(number, expr("double(null)"))


def array_of_doubles(columns: Sequence[str]) -> Column:
    """Combine the named numeric or boolean columns into an array of doubles."""
    return expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def truncate_to_int(number: Column) -> Column:
    """Truncate to an integer, returning null for NaN, infinity or 32-bit overflow."""
    return number.cast("double").try_cast("int")


def round_half_even(number: Column, decimals: int) -> Column:
    """Round half to even (banker's rounding), returning null for NaN."""
    return bround(nan_to_null(number), decimals)


def clip(
    number: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clip ``number`` to the given bounds, ignoring null bounds.

    Null values are preserved; ``greatest`` and ``least`` alone would replace them with a bound.
    """
    return nvl2(number, least(greatest(number, lit(lower)), lit(upper)), number)


def interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    """Linearly interpolate from ``lower`` to ``upper``. The result is exact if they are equal."""
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)


def grid_bin(number: Column, width: float) -> Column:
    """Return the bin index ``floor(number / width)``; null if missing or on 64-bit overflow."""
    quotient = nan_to_null(number) / width
    return when((quotient >= -(2.0**63)) & (quotient < 2.0**63), floor(quotient))


def magnitude_bucket(number: Column, bits: int) -> Column:
    """Return a monotonic histogram bucket key without needing the range of the data.

    Numbers share a key if they round to the same value at ``bits`` significant bits (Veltkamp
    splitting). Values are scaled down first so that the largest doubles do not overflow.
    """
    scaled = number * 2.0**-64
    product = scaled * (2.0 ** (53 - bits) + 1)
    return nanvl(product - (product - scaled), number)
