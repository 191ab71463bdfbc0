"""Select, rename and derive columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit


class SchemaError(ValueError):
    """Raised when a table is missing a required column."""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def project_named(
    df: DataFrame,
    renames: Mapping[str, str],
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select and rename the columns in ``renames``, then append constant columns."""
    existing_columns = set(df.columns)
    missing = [name for name in renames if name not in existing_columns]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    projected = df.selectExpr(
        *(
            f"{_quote_identifier(old)} AS {_quote_identifier(new)}"
            for old, new in renames.items()
        )
    )
    if not constants:
        return projected
    return projected.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )


def project_positional(
    df: DataFrame, names_by_position: Mapping[int, str]
) -> DataFrame:
    """Select and rename columns by 1-based position, ignoring their headers."""
    column_count = len(df.columns)
    required_count = max(names_by_position)
    if column_count < required_count:
        raise SchemaError(
            f"expected at least {required_count} columns, found {column_count}"
        )
    names = [
        names_by_position.get(position, f"_unused{position}")
        for position in range(1, column_count + 1)
    ]
    return df.toDF(*names).selectExpr(
        *map(_quote_identifier, names_by_position.values())
    )


def with_pushdown_barrier(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot do so
    through a generator, so the value is wrapped in a single-element ``explode``.
    """
    return df.withColumn(name, explode(array(expression)))
