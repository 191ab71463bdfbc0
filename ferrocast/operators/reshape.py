"""Moving between the sheets' layout, a column per year, and a row per year."""

from __future__ import annotations

import re
from collections.abc import Container, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ferrocast.operators.projections import SchemaError, project_positional

_YEAR_HEADER = re.compile(r"[Yy]?([0-9]{4})")


def year_column(year: int) -> str:
    """The name of a year's column in the wide layout."""
    return f"y{year}"


def parse_header_year(header: str) -> int | None:
    """The year that a header such as 'Y1995' or '1995' stands for; None for other headers."""
    match = _YEAR_HEADER.fullmatch(header)
    return int(match.group(1)) if match else None


def get_label_columns(df: DataFrame) -> list[str]:
    """The columns of a wide table that are not years."""
    return [name for name in df.columns if parse_header_year(name) is None]


def unpivot_years(
    df: DataFrame, ids: Sequence[str], years: Container[int] | None = None
) -> DataFrame:
    """Turn year columns into rows of ``ids``, ``year`` and ``cell``; null cells stay.

    Naming the wanted ``years`` here, instead of filtering afterwards, keeps the other columns out
    of the file scan.
    """
    found = {name: parse_header_year(name) for name in df.columns}
    wanted = {
        name: year
        for name, year in found.items()
        if year and (years is None or year in years)
    }
    if not wanted:
        raise SchemaError("no year columns to unpivot")
    cells = ", ".join(f"`{name}`" for name in wanted)
    year_list = ", ".join(map(str, wanted.values()))
    return df.select(
        *ids, expr(f"posexplode(array({cells})) AS (position, cell)")
    ).select(*ids, expr(f"array({year_list})[position] AS year"), "cell")


def unpivot_by_position(
    df: DataFrame, ids: Sequence[str], start: int, count: int, first_year: int
) -> DataFrame:
    """Unpivot a sheet whose headers cannot be trusted.

    Its leading columns are named ``ids``, and the ``count`` columns from position ``start``
    (counted from 1) are consecutive years.
    """
    names = dict(enumerate(ids, start=1))
    names.update(
        {start + offset: year_column(first_year + offset) for offset in range(count)}
    )
    return unpivot_years(project_positional(df, names), ids)
