"""Intermediate DataFrames for each step from the raw sheets to the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrocast.columns import FALLBACK_ROUTE
from ferrocast.operators import cleaning, filters, reshape
from ferrocast.operators.measures import route_by_correlation
from ferrocast.operators.projections import project_named, project_positional
from ferrocast.plans import silver
from ferrocast.settings import DEFAULTS, SHEET_YEARS, Settings
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.sources.schemas import SERIES_LABELS

_SERIES = ("location", "indicator")


def raw_indicator_sheet(spark: SparkSession, data: Source) -> DataFrame:
    """Return the raw indicator sheet, validated against its schema but not cleaned."""
    return Inputs.of(spark, data).indicator_sheet


def series_contacts(spark: SparkSession, data: Source) -> DataFrame:
    """Return the contact details of each series by selecting and renaming sheet columns."""
    column_mapping = {
        "location": "country",
        "indicator": "indicator",
        "source": "publisher",
        "contact_email": "email",
    }
    return project_named(
        Inputs.of(spark, data).indicator_sheet, column_mapping, {"sheet": "indicators"}
    )


def params_by_position(spark: SparkSession, data: Source) -> DataFrame:
    """Select, by position, the parameter sheet columns that determine a country's route."""
    names_by_position = {1: "country", 3: "correlation_text", 7: "swip_flag"}
    return project_positional(Inputs.of(spark, data).model_sheet, names_by_position)


def params_without_totals(spark: SparkSession, data: Source) -> DataFrame:
    """Drop blank, total, check and separator rows from the parameter sheet."""
    return filters.drop_sentinel_rows(
        Inputs.of(spark, data).model_sheet, "location", silver.SENTINELS
    )


def series_without_separators(spark: SparkSession, data: Source) -> DataFrame:
    """Return the indicator sheet's label columns, excluding separator and row ID rows."""
    labels_df = Inputs.of(spark, data).indicator_sheet.select(*SERIES_LABELS)
    return filters.drop_pattern_rows(
        labels_df, "location", (*silver.SEPARATOR_PATTERNS, silver.HASH_PATTERN)
    )


def furnace_share_series(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the labels of the electric arc furnace (EAF) share series, matched by indicator name."""
    labels_df = Inputs.of(spark, data).indicator_sheet.select(*SERIES_LABELS)
    return filters.select_series(labels_df, "indicator", settings.eaf_keywords)


def cells_by_header(spark: SparkSession, data: Source) -> DataFrame:
    """Unpivot the indicator sheet to one row per cell, taking the year from the column header."""
    return reshape.unpivot_years(Inputs.of(spark, data).indicator_sheet, _SERIES)


def share_cells_by_position(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot the EAF series to one row per cell, deriving the year from the column position."""
    eaf_series_df = silver.filter_eaf_series(
        Inputs.of(spark, data).positional_sheet, settings
    )
    return reshape.unpivot_by_position(
        eaf_series_df, _SERIES, len(SERIES_LABELS) + 1, len(SHEET_YEARS), SHEET_YEARS[0]
    )


def params_without_error_tokens(spark: SparkSession, data: Source) -> DataFrame:
    """Replace error tokens such as '#REF!' in the parameter sheet with nulls."""
    return cleaning.null_error_cells(
        Inputs.of(spark, data).model_sheet, list(silver.PARAM_CELLS)
    )


def cleaned_labels(spark: SparkSession, data: Source) -> DataFrame:
    """Return each series' raw location and sector with the normalized country and sector."""
    labels_df = Inputs.of(spark, data).indicator_sheet.selectExpr(
        "location", "sector AS sector_text", "location AS country", "sector"
    )
    return cleaning.normalize_labels(labels_df, silver.LABEL_DELIMITERS)


def industry_codes(spark: SparkSession, data: Source) -> DataFrame:
    """Return each series' raw industry text with the extracted NACE code."""
    raw_df = Inputs.of(spark, data).indicator_sheet.selectExpr(
        *_SERIES, "nace_code AS nace_text", "nace_code"
    )
    return cleaning.extract_codes(raw_df, "nace_code")


def parsed_indicator_cells(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each indicator cell in the forecast horizon with its parsed value, or null if invalid."""
    cells_df = reshape.unpivot_years(
        Inputs.of(spark, data).indicator_sheet, _SERIES, settings.years
    )
    return cleaning.clean_noisy_numbers(
        cells_df.selectExpr("*", "cell AS value"), ["value"]
    )


def parsed_coefficients(spark: SparkSession, data: Source) -> DataFrame:
    """Return each raw slope and intercept with its parsed numeric value."""
    raw_df = Inputs.of(spark, data).model_sheet.selectExpr(
        "location",
        "slope AS slope_text",
        "intercept AS intercept_text",
        "slope",
        "intercept",
    )
    return cleaning.clean_grouped_numbers(raw_df, ["slope", "intercept"], strict=False)


def parsed_growth_rates(spark: SparkSession, data: Source) -> DataFrame:
    """Return each raw growth rate, such as '3.5%' or '0.035', with its parsed fraction."""
    raw_df = Inputs.of(spark, data).model_sheet.selectExpr(
        "location", "cagr AS cagr_text", "cagr"
    )
    return cleaning.clean_percentages(raw_df, ["cagr"], strict=False)


def parsed_share_cells(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each EAF series cell with its parsed percentage and fraction."""
    cells_df = share_cells_by_position(spark, data, settings)
    return cleaning.clean_shares(cells_df.selectExpr("*", "cell AS share"), "share")


def country_routes(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each parameter row's correlation and the route assigned to it."""
    params_df = silver.parse_params(
        silver.named_rows(Inputs.of(spark, data).model_sheet), strict=False
    )
    correlations_df = params_df.selectExpr("country", "best_correlation AS corr")
    return route_by_correlation(correlations_df, settings.correlation_threshold)


def weakly_correlated_params(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned parameter rows assigned to the fallback route."""
    params_df = silver.clean_model_params(Inputs.of(spark, data).model_sheet, settings)
    return filters.select_route(params_df, "primary_indicator", FALLBACK_ROUTE)
