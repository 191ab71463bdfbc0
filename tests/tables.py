"""Helpers for building small input datasets. All names and values in the tests are synthetic."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ferrocast.sources import schemas

SCHEMAS = {
    "indicator_sheet": schemas.INDICATOR_SHEET,
    "model_sheet": schemas.MODEL_SHEET,
    "analyst_overrides": schemas.ANALYST_OVERRIDES,
    "country_regions": schemas.COUNTRY_REGIONS,
    "sheet_export_lines": schemas.SHEET_EXPORT_LINES,
    "indicator_releases": schemas.INDICATOR_RELEASES,
    "override_edits": schemas.OVERRIDE_EDITS,
    "steel_actuals": schemas.STEEL_ACTUALS,
    "steel_use": schemas.STEEL_USE,
    "demand_scenarios": schemas.DEMAND_SCENARIOS,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "decimal(6,3)": pa.decimal128(6, 3),
}

INDICATOR_HEADER = ",".join(
    [
        "Location,Indicator,Sector,Nace code,Source,Contact email",
        *(f"Y{year}" for year in range(1995, 2034)),
    ]
)


def day(days: float, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=days, microseconds=microseconds
    )


def series(location, indicator, cells=None, **labels) -> dict:
    """Build an indicator sheet row. ``cells`` maps years to raw cell values."""
    year_columns = {
        f"y{year}": None if cell is None else str(cell)
        for year, cell in (cells or {}).items()
    }
    return {"location": location, "indicator": indicator, **labels, **year_columns}


def arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow input table from dicts or tuples, filling missing columns with nulls."""
    schema = SCHEMAS[name]
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    columns = {}
    for column, dtype in schema.items():
        values = [record.get(column) for record in records]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[column] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def write_tables(data_dir: Path, **rows) -> str:
    """Write the given tables as Parquet and return the directory path for use as a job's ``data_dir``."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table_rows in rows.items():
        pq.write_table(arrow_table(name, table_rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def land(data_dir: Path, name: str, rows) -> None:
    """Atomically add a Parquet file to a feed directory, so a running stream never reads a partial file."""
    feed_dir = data_dir / f"{name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), feed_dir / "_arriving")
    (feed_dir / "_arriving").rename(
        feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet"
    )


def write_export_files(export_dir: Path, lines) -> str:
    """Write ``sheet_export_lines`` rows to their corresponding text files, preserving input order."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name in {name for name, _, _ in lines}:
        (export_dir / name).write_text(
            "".join(f"{text}\n" for file, _, text in lines if file == name), "utf-8"
        )
    return str(export_dir)
