"""Parse numbers from spreadsheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_substr, replace, translate, when

from ferrocast.columns import AMOUNT_TYPE

# Sentinel values the spreadsheets use for missing numbers.
ERROR_TOKENS = ("#REF!", "#NAME?", "#ERROR!", "#N/A", "n/a", "NULL", "")
# The indicator sheet uses three additional sentinels.
INDICATOR_ERROR_TOKENS = (*ERROR_TOKENS, "NA", "-", "|")
# Formatting characters stripped from indicator values before parsing.
NOISE_CHARS = " ,$%"

# Possessive quantifiers keep matching linear in the length of a cell.
_MANTISSA_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = r"\A-?+\d++\.?+\d*+\z"
_NUMBER_PATTERN = rf"\A\s*+[+-]?+{_MANTISSA_PATTERN}(?:[eE][+-]?+0*\d{{1,4}})?\s*+\z"
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A\s*+[+-]?+(?:(?:0++\.?+0*+|\.0++)[eE][+-]?+\d++|{_MANTISSA_PATTERN}[eE]-0*+\d{{5,}}+)\s*+\z"


def parse_number(text: Column, as_type: str = AMOUNT_TYPE) -> Column:
    """Parse an ASCII numeric string, returning null if it is malformed or overflows ``as_type``.

    The text is validated first because a plain cast would accept non-ASCII digits, incur exception
    overhead on every error token and fail on extreme exponents. Zero with a large exponent and
    values that underflow are parsed as 0.
    """
    return coalesce(
        when(text.rlike(_NUMBER_PATTERN), text.try_cast(as_type)),
        when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(as_type)),
    )


def parse_noisy_number(
    cell: Column, noise: str = NOISE_CHARS, as_type: str = AMOUNT_TYPE
) -> Column:
    """Parse a formatted indicator cell such as '1,234.5' or '$50', returning null if it is invalid.

    A hyphen is accepted only as the sign of a plain number; elsewhere it marks a range or a dash.
    """
    cleaned_value = parse_number(translate(cell, noise, ""), as_type)
    return when(cell.rlike(_PLAIN_NUMBER_PATTERN), cell.try_cast(as_type)).when(
        ~cell.contains("-"), cleaned_value
    )


def first_number(text: Column) -> Column:
    """Extract the first number from a string such as 'NACE 24.1 (part)', or return null."""
    return regexp_substr(text, lit(r"\d++(?:\.\d++)?")).try_cast(AMOUNT_TYPE)


def remove_substring(text: Column, substring: str) -> Column:
    """Remove all occurrences of ``substring`` from ``text``."""
    return replace(text, lit(substring))


def is_empty(cell: Column) -> Column:
    """Check whether the cell is null or an empty string."""
    return cell.isNull() | (cell == "")
