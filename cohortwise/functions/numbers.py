"""Parsers for scraped numbers, and arithmetic helpers that return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored with \A and \z because $ would also accept a trailing line break.
PLAIN_DECIMAL = r"\A(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"
PLAIN_INTEGER = r"\A[0-9]++\z"


def strict_decimal(text: Column) -> Column:
    """Parse ASCII digits with at most one dot as a double; return null for any other string."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def strict_count(text: Column) -> Column:
    """Parse ASCII digits as an int; return null for any other string or on 32-bit overflow."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("int"))


def lenient_decimal(text: Column) -> Column:
    """Parse a double from a string's ASCII digits and first dot; return null if it has no digits.

    This handles ``$1,299.00`` and ``from 9.99``, and is intentionally lossy: signs and decimal
    commas are dropped (``12,50`` becomes 1250) and the bounds of a range are concatenated.
    """
    digits_and_dots = F.regexp_replace(text, r"[^0-9.]++", "")
    # The first alternative preserves the first dot; the second removes all later dots.
    cleaned = F.regexp_replace(digits_and_dots, r"\A([0-9]*+\.)|\.", "$1")
    return cleaned.try_cast("double")


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, as Spark sorts NaN above all numbers and propagates it into means."""
    return F.when(~F.isnan(number), number)


def finite_or_null(number: Column) -> Column:
    """The number, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < float("inf"), number)


def non_negative_or_null(number: Column) -> Column:
    """Replace negative and NaN values with null."""
    return F.when((number >= 0) & ~F.isnan(number), number)


def log_scale(number: Column) -> Column:
    """Return ``ln(1 + x)`` for counts and amounts, or null if ``x`` is negative."""
    return F.when(number >= 0, F.log1p(number))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero; return null for a zero divisor."""
    return F.call_function("div", dividend, F.nullif(F.lit(divisor), F.lit(0)))
