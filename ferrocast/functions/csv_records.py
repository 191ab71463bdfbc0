"""Validate and parse single-line CSV records (RFC 4180 quoting)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_csv,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

# Possessive quantifiers match fields of any length without backtracking or recursion.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Spark's CSV parser aborts the job on a line with more fields than this.
_PARSER_FIELD_LIMIT = 20_480


def has_valid_quoting(line: Column) -> Column:
    """Check that every quote in the line opens a field, closes one or is escaped by doubling inside one.

    Spark's CSV parser silently repairs malformed quoting, so lines are validated before parsing.
    """
    return ~line.contains('"') | line.rlike(_RECORD_PATTERN)


def field_count(line: Column) -> Column:
    """Count the fields in a line with valid quoting."""
    outside_quotes = regexp_replace(line, '"[^"]*+"', "")
    return size(split(outside_quotes, ","))


def split_record(line: Column, field_names: Sequence[str]) -> Column:
    """Parse the leading fields of a line with valid quoting into a struct of strings. Empty fields become null."""
    schema = ", ".join(f"{name} string" for name in field_names)
    leading_fields = regexp_extract(
        line,
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(field_names) - 1}}}+",
        0,
    )
    parsable_line = when(octet_length(line) < _PARSER_FIELD_LIMIT, line).otherwise(
        leading_fields
    )
    return from_csv(parsable_line, schema, {"escape": '"'})
