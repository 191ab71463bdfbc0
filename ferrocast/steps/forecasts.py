"""Intermediate forecast steps from the silver tables to the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ferrocast.columns import (
    BOF,
    COUNTRY_YEAR,
    DEMAND_COLUMNS,
    EAF,
    FALLBACK,
    MODELED,
    OVERRIDE,
    TONS,
)
from ferrocast.jobs.build import Build
from ferrocast.operators import filters, joins, measures, unions, windows
from ferrocast.operators.combinations import join_facts
from ferrocast.operators.ordering import order_output
from ferrocast.plans import gold, silver
from ferrocast.plans.facts import get_current_tonnages
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source, scan_overrides
from ferrocast.sources.regions import build_region_dimension
from ferrocast.steps.sheets import weakly_correlated_params
from ferrocast.storage.layers import RAW, SILVER
from ferrocast.storage.tables import Warehouse


def stated_overrides(spark: SparkSession, data: Source) -> DataFrame:
    """Return the overrides with a non-null tonnage, including zero."""
    return scan_overrides(Inputs.of(spark, data))


def overrides_in_horizon(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the overrides within the reporting horizon."""
    return filters.restrict_horizon(
        Inputs.of(spark, data).analyst_overrides,
        settings.first_year,
        settings.last_year,
    )


def complete_overrides(spark: SparkSession, data: Source) -> DataFrame:
    """Return the overrides with a non-null country, year and tonnage."""
    return filters.require_values(
        Inputs.of(spark, data).analyst_overrides, [*COUNTRY_YEAR, TONS]
    )


def sorted_overrides(spark: SparkSession, data: Source) -> DataFrame:
    """Sort all overrides by country and year, nulls last."""
    return order_output(Inputs.of(spark, data).analyst_overrides, COUNTRY_YEAR)


def overrides_by_region(spark: SparkSession, data: Source) -> DataFrame:
    """Join each override to its reporting region."""
    inputs = Inputs.of(spark, data)
    return joins.attach_region(inputs.analyst_overrides, inputs.country_regions)


def archived_model_sheet(
    spark: SparkSession, data: Source, output: str | None = None
) -> DataFrame:
    """Write the parameter sheet as a new version of a raw table, keeping earlier versions readable."""
    sheet = Inputs.of(spark, data).model_sheet
    return Warehouse(spark, output).materialize(
        sheet, RAW, "model_sheet", "The parameter sheet as imported"
    )


def stored_model_params(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read the cleaned parameters from ``output``, building them only if they are missing or stale."""
    build = Build.at(spark, data, output, settings)
    build.ensure(["clean_model_params"])
    return build.warehouse.scan_model(SILVER, "clean_model_params")


def completed_regions(spark: SparkSession, data: Source) -> DataFrame:
    """Extend the input region table with the built-in mappings for any missing countries."""
    input_regions = Inputs.of(spark, data).country_regions
    return unions.union_all(
        [
            input_regions,
            joins.exclude_keys(
                build_region_dimension(spark), [input_regions], ["country"]
            ),
        ]
    )


def model_inputs(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each predictor's values to its model coefficients, regardless of the model's correlation."""
    inputs = Inputs.of(spark, data)
    params = silver.clean_model_params(inputs.model_sheet, settings)
    predictors = silver.clean_indicators(
        gold.filter_predictor_series(inputs.indicator_sheet, params), settings
    )
    return joins.join_model_params(predictors, params).select(
        "country",
        "indicator",
        "year",
        "value",
        "slope",
        "intercept",
        "primary_indicator",
    )


def model_scores(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every model, including those below the correlation threshold."""
    return measures.score_linear_model(model_inputs(spark, data, settings))


def placeholders_by_correlation(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build fallback forecasts based on weak correlation instead of the analysts' flag."""
    weak_params = weakly_correlated_params(spark, data, settings)
    return measures.constant_forecast(
        weak_params, settings.fallback_year, settings.fallback_tons
    )


def _tiers(
    spark: SparkSession, data: Source, settings: Settings
) -> dict[str, DataFrame]:
    build = Build.at(spark, data, None, settings)
    tiers = {
        OVERRIDE: build.inputs.analyst_overrides,
        MODELED: build.plan("forecast_modeled"),
        FALLBACK: build.plan("forecast_fallback"),
    }
    return {
        method: gold.filter_tonnages_in_horizon(df, settings).select(
            *COUNTRY_YEAR, TONS
        )
        for method, df in tiers.items()
    }


def competing_forecasts(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union all override, modeled and fallback rows before precedence is applied."""
    tiers = _tiers(spark, data, settings)
    return unions.union_all(
        df.withColumn("method", lit(method)) for method, df in tiers.items()
    )


def modeled_without_override(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the modeled rows with no override for the same country and year."""
    tiers = _tiers(spark, data, settings)
    return joins.exclude_keys(tiers[MODELED], [tiers[OVERRIDE]], COUNTRY_YEAR)


def computed_forecast(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the forecast without analyst overrides, preferring modeled rows over fallback rows."""
    tiers = _tiers(spark, data, settings)
    return unions.merge_by_precedence(
        {method: tiers[method] for method in (MODELED, FALLBACK)}, COUNTRY_YEAR
    )


def forecast_with_shares(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each country-year's tonnage to every matching EAF share, defaulting the share to 0."""
    inputs = Inputs.of(spark, data)
    eaf_shares = silver.clean_eaf_ratios(inputs.indicator_sheet, settings).drop(
        "eaf_ratio_pct"
    )
    return joins.join_with_default(
        get_current_tonnages(inputs, settings),
        eaf_shares,
        COUNTRY_YEAR,
        {"eaf_ratio": 0},
    )


def output_by_furnace(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each country-year's tonnage by furnace type, with one row per EAF share."""
    return measures.split_by_share(forecast_with_shares(spark, data, settings))


def materials_by_furnace(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute material demand for each furnace split, including zero and negative values."""
    return measures.apply_intensities(
        output_by_furnace(spark, data, settings),
        gold.get_material_intensities(settings),
    )


def material_buyers(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the furnace splits with positive iron ore or scrap demand."""
    return filters.keep_any_positive(
        materials_by_furnace(spark, data, settings), gold.ORE_OR_SCRAP
    )


def combined_measures(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """The dashboard's rows before region and growth; ``first_match`` marks one per forecast row."""
    build = Build.at(spark, data, None, settings)
    materialized_tables = [
        "forecast_modeled",
        "crude_steel_forecast",
        "bof_eaf_forecast",
    ]
    build.run(materialized_tables)
    measure_dfs = [
        build.read("bof_eaf_forecast").select(*COUNTRY_YEAR, BOF, EAF),
        build.plan("raw_material_demand", materialized_tables).select(
            *COUNTRY_YEAR, *DEMAND_COLUMNS
        ),
    ]
    return join_facts(build.read("crude_steel_forecast"), measure_dfs, COUNTRY_YEAR)


def yearly_tonnage_change(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each country's change in tonnage since its previous forecast year."""
    return windows.with_period_change(
        get_current_tonnages(Inputs.of(spark, data), settings),
        TONS,
        ["country"],
        ["year"],
    )


def yearly_tonnage_growth(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each country's growth in tonnage since its previous forecast year."""
    return windows.with_period_growth(
        get_current_tonnages(Inputs.of(spark, data), settings),
        TONS,
        ["country"],
        ["year"],
    )
