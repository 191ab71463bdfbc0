"""Parse spreadsheet text columns into labels and numbers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from ferrocast.columns import FRACTION_TYPE
from ferrocast.functions.cells import (
    ERROR_TOKENS,
    NOISE_CHARS,
    first_number,
    parse_noisy_number,
    parse_number,
    remove_substring,
)
from ferrocast.functions.labels import extract_label_prefix
from ferrocast.operators.projections import with_pushdown_barrier

_PERCENT = Decimal("0.01")


def _map_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: transform(col(name)) for name in columns})


def _parse_columns(
    df: DataFrame,
    columns: Sequence[str],
    parse: Callable[[Column], Column],
    strict: bool,
) -> DataFrame:
    if not strict:
        return _map_columns(df, columns, parse)

    def parse_or_fail(name: str) -> Column:
        cell = col(name)
        parse_error = raise_error(concat(lit(f"Unreadable number in {name}: "), cell))
        return when(cell.isNotNull(), coalesce(parse(cell), parse_error))

    return df.withColumns({name: parse_or_fail(name) for name in columns})


def null_error_cells(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = ERROR_TOKENS
) -> DataFrame:
    """Replace cells that exactly match an error token with null."""
    return _map_columns(df, columns, lambda cell: when(~cell.isin(*tokens), cell))


def normalize_labels(df: DataFrame, delimiters: Mapping[str, str]) -> DataFrame:
    """Trim each named column and keep the text before its delimiter."""
    return df.withColumns(
        {
            name: extract_label_prefix(col(name), delimiter)
            for name, delimiter in delimiters.items()
        }
    )


def extract_codes(df: DataFrame, column: str) -> DataFrame:
    """Replace each string with the first number it contains, or null if there is none."""
    return _map_columns(df, [column], first_number)


def clean_noisy_numbers(
    df: DataFrame, columns: Sequence[str], noise_chars: str = NOISE_CHARS
) -> DataFrame:
    """Parse cells as numbers after removing ``noise_chars``; unparseable values become null."""
    for name in columns:
        df = with_pushdown_barrier(df, name, parse_noisy_number(col(name), noise_chars))
    return df


def clean_grouped_numbers(
    df: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Parse numbers with optional thousands commas. Invalid values fail the job if ``strict``, else become null."""
    return _parse_columns(
        df, columns, lambda cell: parse_number(remove_substring(cell, ",")), strict
    )


def clean_percentages(
    df: DataFrame,
    columns: Sequence[str],
    reject_hyphen: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Parse percentages as fractions, so that both '78%' and '0.78' become 0.78.

    With ``reject_hyphen``, cells containing '-' become null. Other unparseable values fail the job
    if ``strict`` and become null otherwise.
    """

    def parse_fraction(cell: Column) -> Column:
        scale = when(cell.contains("%"), _PERCENT).otherwise(Decimal(1))
        return (parse_number(remove_substring(cell, "%")) * scale).try_cast(
            FRACTION_TYPE
        )

    if reject_hyphen:
        df = _map_columns(df, columns, lambda cell: when(~cell.contains("-"), cell))
    return _parse_columns(df, columns, parse_fraction, strict)


def clean_shares(df: DataFrame, column: str) -> DataFrame:
    """Replace a column of bare percentages with ``eaf_ratio_pct`` and the fraction ``eaf_ratio``.

    No characters are stripped before parsing, so '20%' yields nulls.
    """
    parsed = with_pushdown_barrier(df, "eaf_ratio_pct", parse_number(col(column))).drop(
        column
    )
    return parsed.withColumn(
        "eaf_ratio", (col("eaf_ratio_pct") * _PERCENT).cast(FRACTION_TYPE)
    )
