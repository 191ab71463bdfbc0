"""Silver layer: clean the imported indicator and model parameter sheets.

Extra columns that a caller adds to either sheet, such as a release ID or a file name, are passed
through to the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, split, struct, when

from ferrocast.functions.labels import extract_label_prefix
from ferrocast.operators.cleaning import (
    clean_grouped_numbers,
    clean_noisy_numbers,
    clean_percentages,
    clean_shares,
    extract_codes,
    normalize_labels,
    null_error_cells,
)
from ferrocast.operators.filters import (
    drop_pattern_rows,
    drop_sentinel_rows,
    require_values,
    select_series,
)
from ferrocast.operators.measures import route_by_correlation
from ferrocast.operators.reshape import get_label_columns, unpivot_years, year_column
from ferrocast.operators.skew import repartition_by_key
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.schemas import INDICATOR_SHEET, MODEL_SHEET

# Sentinel locations that mark totals, check rows, section titles and separators rather than countries.
WORLD_TOTAL = "Total - World"
CHECK_ROW = "WSA and file calculation match"
SECTION_TITLE = "Manufacturing"
SEPARATOR_ROW = "|" * 43
SENTINELS = (WORLD_TOTAL, CHECK_ROW, SEPARATOR_ROW)
# LIKE patterns for non-country rows in the indicator sheet: separators, and row IDs or error tokens.
SEPARATOR_PATTERNS = ("||%", "%=====%")
HASH_PATTERN = "%#%"

# Text after these delimiters in a label is a code or a qualifier.
LABEL_DELIMITERS = {"country": ":", "sector": ","}

# Maps the parameter sheet's numeric columns to their names after parsing.
PARAM_CELLS = {
    "best_correlation": "corr",
    "slope": "slope",
    "intercept": "intercept",
    "cagr": "cagr",
}

INDICATOR_COLUMNS = (
    "country",
    "indicator",
    "sector",
    "nace_code",
    "source",
    "contact_email",
    "year",
    "value",
)
PARAM_COLUMNS = (
    "country",
    "indicator_used",
    *PARAM_CELLS.values(),
    "primary_indicator",
    "swip_flag",
)

# Sorting this many long-format rows takes about 130 MB per task.
_VALUES_PER_TASK = 500_000


def _carried(sheet: DataFrame) -> list[str]:
    return [name for name in sheet.columns if name not in INDICATOR_SHEET]


def filter_country_series(sheet: DataFrame) -> DataFrame:
    """Return the sheet's country rows in wide format, with ``country`` added and labels normalized."""
    df = drop_pattern_rows(sheet, "location", (*SEPARATOR_PATTERNS, HASH_PATTERN))
    df = drop_sentinel_rows(df, "location", (CHECK_ROW, SECTION_TITLE))
    df = normalize_labels(df.withColumn("country", col("location")), LABEL_DELIMITERS)
    return extract_codes(drop_sentinel_rows(df, "country", (WORLD_TOTAL,)), "nace_code")


def cleaned_key_columns(keys: Sequence[str]) -> list[Column]:
    """Return expressions that normalize the given series key columns as ``filter_country_series`` does."""
    raw = {name: col("location" if name == "country" else name) for name in keys}
    normalized = {
        name: extract_label_prefix(raw[name], sep)
        for name, sep in LABEL_DELIMITERS.items()
        if name in keys
    }
    return list((raw | normalized).values())


def unpivot_yearly_values(
    wide_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot wide rows into labels, ``year`` and ``value``, with one row per parseable cell in the horizon."""
    long_df = unpivot_years(
        wide_df, get_label_columns(wide_df), settings.years
    ).withColumnRenamed("cell", "value")
    return require_values(clean_noisy_numbers(long_df, ["value"]), ["value"])


def clean_indicators(sheet: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return long-format indicators, one row per country series and parseable yearly value. Keeps duplicates."""
    return unpivot_yearly_values(filter_country_series(sheet), settings).select(
        *_carried(sheet), *INDICATOR_COLUMNS
    )


def repartition_series(sheet: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Repartition wide rows by location, sized so each task can sort its yearly values in memory.

    The horizon cells are shuffled as one delimited string, which is much smaller than separate columns.
    Nulls become empty strings and '|' becomes '#'; such cells parse to null either way.
    """
    labels = get_label_columns(sheet)
    year_cols = [
        name for name in map(year_column, settings.years) if name in sheet.columns
    ]
    sanitized_cells = (
        expr(f"coalesce(replace({name}, '|', '#'), '')") for name in year_cols
    )
    packed_df = sheet.select(*labels, concat_ws("|", *sanitized_cells).alias("_cells"))
    return (
        repartition_by_key(
            packed_df, "location", _VALUES_PER_TASK // len(settings.years)
        )
        # Sorting before the unpivot is cheap and leaves the much larger long-format output nearly sorted.
        .sortWithinPartitions("location")
        .withColumn("_cells", split("_cells", r"\|"))
        .select(
            *labels,
            *(
                expr(f"_cells[{index}] AS {name}")
                for index, name in enumerate(year_cols)
            ),
        )
    )


def named_rows(sheet: DataFrame) -> DataFrame:
    """Drop sentinel rows from either sheet and rename ``location`` to ``country`` without normalizing it.

    Parameters and EAF shares keep their raw spelling, so 'Germany:DE' in those rows does not
    match 'Germany' in a join.
    """
    df = drop_sentinel_rows(sheet, "location", SENTINELS)
    return df.withColumnRenamed("location", "country")


def parse_params(df: DataFrame, strict: bool) -> DataFrame:
    """Parse the four numeric parameter columns, keeping their names. Negative correlations become null."""
    df = null_error_cells(df, list(PARAM_CELLS)) if strict else df
    df = clean_percentages(df, ["best_correlation"], reject_hyphen=True, strict=strict)
    df = clean_percentages(df, ["cagr"], strict=strict)
    return clean_grouped_numbers(df, ["slope", "intercept"], strict=strict)


def clean_model_params(
    model_sheet: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each country's regression parameters and assign a forecast route based on its correlation."""
    passthrough_cols = [name for name in model_sheet.columns if name not in MODEL_SHEET]
    params = parse_params(named_rows(model_sheet), settings.strict_params)
    params = params.withColumnsRenamed({**PARAM_CELLS, "swip": "swip_flag"})
    return route_by_correlation(params, settings.correlation_threshold).select(
        *passthrough_cols, *PARAM_COLUMNS
    )


def find_unparseable_params(model_sheet: DataFrame) -> DataFrame:
    """Return the ``country``, ``column_name`` and ``cell_text`` of every cell that strict parsing rejects."""
    raw_df = null_error_cells(named_rows(model_sheet), list(PARAM_CELLS))
    parsed_df = parse_params(
        raw_df.withColumn("typed", struct(*PARAM_CELLS)), strict=False
    )
    failed_df = parsed_df.select(
        "country",
        *(
            when(col(name).isNull(), col(f"typed.{name}")).alias(name)
            for name in PARAM_CELLS
        ),
    )
    cells_df = failed_df.unpivot(
        "country", list(PARAM_CELLS), "column_name", "cell_text"
    )
    is_negative_correlation = (col("column_name") == "best_correlation") & col(
        "cell_text"
    ).contains("-")
    return require_values(cells_df, ["cell_text"]).where(~is_negative_correlation)


def validate_param_cells(model_sheet: DataFrame) -> None:
    """Raise ``ValueError`` if any cell would fail strict parsing, reporting the first one found."""
    cell = find_unparseable_params(model_sheet).first()
    if cell:
        raise ValueError(
            f"Unreadable {cell.column_name} for {cell.country!r}: {cell.cell_text!r}"
        )


def filter_eaf_series(sheet: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the wide rows whose indicator matches an electric arc furnace (EAF) share keyword."""
    return select_series(named_rows(sheet), "indicator", settings.eaf_keywords)


def clean_eaf_ratios(sheet: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return EAF shares by country and year as a percentage and a fraction. Out-of-range values are kept."""
    long_df = unpivot_years(
        filter_eaf_series(sheet, settings),
        [*_carried(sheet), "country"],
        settings.years,
    )
    return require_values(clean_shares(long_df, "cell"), ["eaf_ratio_pct"])
