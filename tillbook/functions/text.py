"""Decimal parsing and name normalisation for string columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
# Missing-value markers: a blank string, "none" or "nan".
_MISSING_PATTERN = rf"(?i)\A{_WHITESPACE_PATTERN}(?:none|nan)?{_WHITESPACE_PATTERN}\z"
# Capture groups: sign, integer part, fractional part, exponent.
_NUMBER_PATTERN = rf"\A{_WHITESPACE_PATTERN}([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?{_WHITESPACE_PATTERN}\z"


def is_missing(text: Column) -> Column:
    return text.isNull() | text.rlike(_MISSING_PATTERN)


def parse_decimal_strict(text: Column, dtype: DecimalType) -> Column:
    """Parse a plain decimal such as ``-12.50`` that fits ``dtype`` exactly as written; return null otherwise."""
    pattern = rf"\A-?[0-9]{{1,{dtype.precision - dtype.scale}}}(?:\.[0-9]{{1,{dtype.scale}}})?\z"
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def parse_decimal_lenient(text: Column, dtype: DecimalType) -> Column:
    """Parse decimal or scientific notation, rounding half up to ``dtype``; return null on invalid input or overflow.

    A plain ``try_cast`` fails the task on ``1e-999999999`` and rejects ``0e50``, so the magnitude is checked first.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    magnitude = (
        F.length(digits)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("double"), F.lit(0.0))
    )
    normalised = F.concat(
        sign, F.lit("0."), digits, F.lit("e"), magnitude.try_cast("int").cast("string")
    )
    fallback = F.when(
        text.rlike(_NUMBER_PATTERN),
        F.when((digits == "") | (magnitude < -dtype.scale), "0").when(
            magnitude <= dtype.precision, normalised
        ),
    )
    return F.coalesce(parse_decimal_strict(text, dtype), fallback.try_cast(dtype))


def ascii_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalise_name(name: Column) -> Column:
    """Lowercase ASCII letters, collapse whitespace to single spaces and trim the result."""
    lowered = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowered, r"[ \t\r\n]+", " "))
