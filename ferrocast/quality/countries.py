"""Diagnose missing or incorrect country forecasts caused by invalid parameters or mismatched names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from ferrocast.columns import (
    COUNTRY_YEAR,
    FALLBACK_ROUTE,
    MODEL_ROUTE,
    MODELED,
    OVERRIDE,
    TONS,
)
from ferrocast.functions.arithmetic import or_zero
from ferrocast.functions.labels import normalize_country
from ferrocast.operators.filters import require_values
from ferrocast.operators.skew import skew_aware_join
from ferrocast.operators.unions import union_all
from ferrocast.plans import silver
from ferrocast.plans.facts import get_current_candidates, get_current_tonnages
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source, accepts_stored
from ferrocast.storage.scratch import stage


def invalid_model_params(spark: SparkSession, data: Source) -> DataFrame:
    """List every parameter cell that would fail a strict build, with its occurrence count."""
    invalid_df = silver.find_unparseable_params(Inputs.of(spark, data).model_sheet)
    return invalid_df.groupBy("country", "column_name", "cell_text").agg(
        count("*").alias("occurrences")
    )


def _with_suggestions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Return rows whose ``country`` is not in the region table, with any normalized-name match in ``nearest``."""
    normalized_name = normalize_country(col("country")).alias("folded")
    unmatched_df = skew_aware_join(df, regions, ["country"], "left_anti").select(
        "*", normalized_name
    )
    lookup_df = regions.groupBy(normalized_name).agg(
        F.min(struct("country", "region")).alias("nearest")
    )
    return skew_aware_join(unmatched_df, lookup_df, ["folded"], "left")


def unmatched_country_labels(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find country labels missing from the region table and suggest the intended country.

    A suggestion differs from the label only by case, leading or trailing spaces, or a ':code' suffix.
    """
    inputs = Inputs.of(spark, data)
    tables = {
        "clean_indicators": silver.clean_indicators(inputs.indicator_sheet, settings),
        "clean_model_params": silver.clean_model_params(inputs.model_sheet, settings),
        "clean_eaf_ratios": silver.clean_eaf_ratios(inputs.indicator_sheet, settings),
        "analyst_overrides": require_values(inputs.analyst_overrides, ["country"]),
    }
    label_counts_df = (
        union_all(
            df.select(lit(name).alias("found_in"), "country")
            for name, df in tables.items()
        )
        .groupBy("found_in", "country")
        .agg(count("*").alias("row_count"))
    )
    return _with_suggestions(label_counts_df, inputs.country_regions).selectExpr(
        "found_in",
        "country AS label",
        "row_count",
        "nearest.country AS suggestion",
        "nearest.region AS suggested_region",
    )


@accepts_stored
def double_counted_forecasts(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find forecasts under a misspelled name whose canonical country also has a forecast for that year.

    A misspelled override replaces nothing, so world totals count both rows. ``crude_steel_tons_thousands``
    is the misspelled row's tonnage and ``country_tons`` is the tonnage it was probably meant to replace.
    """
    inputs = Inputs.of(spark, data)
    forecast_df = stage(get_current_tonnages(inputs, settings))
    misspelled_df = _with_suggestions(forecast_df, inputs.country_regions).selectExpr(
        "country AS label", "year", "forecast_method", TONS, "nearest.*"
    )
    canonical_df = forecast_df.selectExpr(
        *COUNTRY_YEAR, "forecast_method AS country_method", f"{TONS} AS country_tons"
    )
    return skew_aware_join(misspelled_df, canonical_df, COUNTRY_YEAR)


@accepts_stored
def model_route_diagnosis(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report why each country in the parameter sheet does or does not have a modeled forecast.

    ``status`` is the furthest stage reached by any of its parameter rows. ``uncovered`` is true if the
    country has no modeled, override or fallback forecast.
    """
    inputs = Inputs.of(spark, data)
    is_model_route = col("primary_indicator") == MODEL_ROUTE
    reason = (
        when(
            bool_or(
                is_model_route & col("slope").isNotNull() & col("intercept").isNotNull()
            ),
            "no_series",
        )
        .when(bool_or(is_model_route), "no_coefficients")
        .when(count("corr") > 0, "weak_correlation")
        .otherwise("no_correlation")
    )
    countries_df = (
        silver.clean_model_params(inputs.model_sheet, settings)
        .groupBy("country")
        .agg(
            reason.alias("obstacle"),
            bool_or(col("swip_flag").eqNullSafe(FALLBACK_ROUTE)).alias("flagged"),
        )
    )
    coverage_df = (
        get_current_candidates(inputs, settings, shares=False)
        .groupBy("country")
        .agg(
            count(MODELED).alias("modeled_years"),
            count(OVERRIDE).alias("override_years"),
        )
    )
    return countries_df.join(coverage_df, "country", "left").select(
        "country",
        when(col("modeled_years") > 0, "modeled")
        .otherwise(col("obstacle"))
        .alias("status"),
        "flagged",
        or_zero("override_years").alias("override_years"),
        col("modeled_years").isNull().alias("uncovered"),
    )
