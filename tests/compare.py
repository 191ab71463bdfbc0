"""Helpers for running SQL against a data directory and comparing full results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ferrocast.definitions import build_sql


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def run_sql_definition(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's SQL definition and return the result."""
    return run_sql(data_dir, build_sql(job_name))


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(
        table.schema, key=lambda field: (pa.types.is_floating(field.type), field.name)
    )
    types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in fields
    }
    return (
        table.select(list(types))
        .cast(pa.schema(types))
        .sort_by([(name, "ascending") for name in types])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows (including duplicates) match, with floats compared to about nine digits."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert {f.name: str(f.type) for f in actual.schema} == {
        f.name: str(f.type) for f in expected.schema
    }
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            is_close = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-7, equal_nan=True
            )
            matches = is_close & (
                left.is_null().to_numpy() == right.is_null().to_numpy()
            )
        else:
            matches = (
                [True]
                if left.equals(right)
                else [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        if not all(matches):
            mismatch_index = int(np.argmin(matches))
            raise AssertionError(
                f"{field.name} differs:\n{actual.slice(mismatch_index, 1).to_pylist()}\n{expected.slice(mismatch_index, 1).to_pylist()}"
            )
