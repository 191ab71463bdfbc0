"""Explicit schemas for every input, in column order. Types are never inferred from dirty data."""

from ferrocast.columns import AMOUNT_TYPE, TONS
from ferrocast.operators.reshape import year_column
from ferrocast.settings import SHEET_YEARS

Schema = dict[str, str]

INPUT_TABLES = (
    "indicator_sheet",
    "model_sheet",
    "analyst_overrides",
    "country_regions",
    "sheet_export_lines",
    "indicator_releases",
    "override_edits",
    "steel_actuals",
    "steel_use",
    "demand_scenarios",
)

SERIES_LABELS = (
    "location",
    "indicator",
    "sector",
    "nace_code",
    "source",
    "contact_email",
)

INDICATOR_SHEET: Schema = dict.fromkeys(
    (*SERIES_LABELS, *map(year_column, SHEET_YEARS)), "string"
)

MODEL_SHEET: Schema = dict.fromkeys(
    (
        "location",
        "indicator_used",
        "best_correlation",
        "slope",
        "intercept",
        "cagr",
        "swip",
    ),
    "string",
)

ANALYST_OVERRIDES: Schema = {"country": "string", "year": "int", TONS: AMOUNT_TYPE}

COUNTRY_REGIONS: Schema = {"country": "string", "region": "string"}

SHEET_EXPORT_LINES: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

INDICATOR_RELEASES: Schema = {
    "release_id": "bigint",
    "published_at": "timestamp",
    "received_at": "timestamp",
    **INDICATOR_SHEET,
}

OVERRIDE_EDITS: Schema = {
    "edit_id": "bigint",
    **ANALYST_OVERRIDES,
    "analyst_id": "bigint",
    "edited_at": "timestamp",
    "received_at": "timestamp",
    "note": "string",
}

STEEL_ACTUALS: Schema = {
    "report_id": "bigint",
    "country": "string",
    "year": "int",
    TONS: AMOUNT_TYPE,
    "eaf_tons_thousands": AMOUNT_TYPE,
    "reported_at": "timestamp",
}

STEEL_USE: Schema = {
    "country": "string",
    "nace_division": "bigint",
    "steel_use_tons_thousands": AMOUNT_TYPE,
}

DEMAND_SCENARIOS: Schema = {
    "scenario": "string",
    "start_year": "int",
    "output_factor": "decimal(6,3)",
    "eaf_shift": "decimal(6,3)",
    "iron_ore_factor": "decimal(6,3)",
    "coking_coal_factor": "decimal(6,3)",
    "scrap_factor": "decimal(6,3)",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
