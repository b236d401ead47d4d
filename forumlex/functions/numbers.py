"""Numeric helpers and strict number parsers that return null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number formats: Java's integer and floating-point literals. Spark's casts are more
# permissive (" 2019", "nan", "inf"), so input is validated against these patterns first.
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_HEXADECIMAL = r"0[xX](?:\p{XDigit}++\.?\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?[0-9]++"
_UNSIGNED = rf"(?:{_DECIMAL}|{_HEXADECIMAL})[dDfF]?|NaN|Infinity"
_FLOATING_POINT = rf"\A[\x00-\x20]*+[+-]?(?:{_UNSIGNED})[\x00-\x20]*+\z"


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, or return null if invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a double, or return null if invalid.

    Accepts optionally padded literals such as ``-.5``, ``3e1``, ``3d``, ``0x1p3`` and ``NaN``.
    """
    return F.when(text.rlike(_FLOATING_POINT), text.try_cast("double"))


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def is_close(left: Column, right: Column, tolerance: float) -> Column:
    """Check that two numbers are finite and within a relative ``tolerance``. Never returns null."""
    within_tolerance = F.abs(left - right) <= tolerance * F.greatest(
        F.abs(left), F.abs(right)
    )
    return F.coalesce(
        is_finite(left) & is_finite(right) & within_tolerance, F.lit(False)
    )


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals, since bigint overflows when both reach a few billion."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def signed_log(number: Column | str) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)``, which compresses long tails and preserves order and sign."""
    return F.signum(number) * F.log1p(F.abs(number))
