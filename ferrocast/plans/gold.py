"""Gold layer: forecast crude steel, its furnace split and raw-material demand from cleaned inputs.

These transformations do not deduplicate: two input rows for a country-year produce two output rows.
See ``ferrocast.plans.facts`` for the same measures at one row per country-year.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ferrocast.columns import (
    BOF,
    COKING_COAL,
    COUNTRY_YEAR,
    DEMAND_COLUMNS,
    EAF,
    FALLBACK,
    FALLBACK_ROUTE,
    IRON_ORE,
    MODEL_KEY,
    MODEL_ROUTE,
    MODELED,
    OVERRIDE,
    SCRAP,
    TONS,
)
from ferrocast.functions.arithmetic import amount
from ferrocast.functions.labels import extract_label_prefix, contains_any_keyword
from ferrocast.operators.filters import (
    keep_any_positive,
    require_values,
    restrict_horizon,
    select_route,
)
from ferrocast.operators.joins import (
    join_model_params,
    join_with_default,
    keep_keys,
    prefilter_for_join,
)
from ferrocast.operators.measures import (
    apply_intensities,
    constant_forecast,
    score_linear_model,
    split_by_share,
)
from ferrocast.operators.skew import skew_aware_join
from ferrocast.operators.unions import merge_by_precedence
from ferrocast.settings import DEFAULTS, Settings

MODELED_COLUMNS = (*COUNTRY_YEAR, TONS, "method", "slope", "intercept")
# A demand row is kept only if at least one of these columns is positive.
ORE_OR_SCRAP = (IRON_ORE, SCRAP)


def filter_usable_models(params: DataFrame) -> DataFrame:
    """Return the parameter rows that are routed to the indicator model and have both coefficients."""
    return require_values(
        select_route(params, "primary_indicator", MODEL_ROUTE), ["slope", "intercept"]
    )


def get_model_keys(params: DataFrame) -> DataFrame:
    """Return the (country, indicator) join key of each parameter row."""
    return params.select("country", col("indicator_used").alias("indicator"))


def _with_country(sheet: DataFrame) -> DataFrame:
    return sheet.withColumn("country", extract_label_prefix(col("location"), ":"))


def filter_predictor_series(sheet: DataFrame, params: DataFrame) -> DataFrame:
    """Return the raw sheet rows referenced by at least one parameter row.

    These are a small subset of the sheet, so filtering in wide format avoids unpivoting and
    parsing the rest.
    """
    keys_df = get_model_keys(params)
    return keep_keys(
        _with_country(prefilter_for_join(sheet, keys_df, "indicator")),
        keys_df,
        MODEL_KEY,
    ).drop("country")


def filter_forecast_series(
    sheet: DataFrame, params: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw sheet rows that can affect a forecast: model predictors and EAF shares."""
    keys_df = get_model_keys(filter_usable_models(params))
    is_share = contains_any_keyword(col("indicator"), settings.eaf_keywords)
    filtered_df = _with_country(
        prefilter_for_join(sheet, keys_df, "indicator", or_else=is_share)
    )
    return (
        skew_aware_join(
            filtered_df,
            keys_df.distinct().withColumn("modeled", lit(True)),
            MODEL_KEY,
            "left",
        )
        .where(col("modeled") | is_share)
        .drop("country", "modeled")
    )


def score_indicators(indicators: DataFrame, params: DataFrame) -> DataFrame:
    """Score indicator rows with each matching model, adding its tonnage, method and coefficients."""
    models = filter_usable_models(params).select(
        "country", "indicator_used", "slope", "intercept"
    )
    scored_df = require_values(
        score_linear_model(join_model_params(indicators, models)), [TONS]
    )
    return scored_df.withColumn("method", lit("OE_MODEL"))


def forecast_modeled(
    indicators: DataFrame, params: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast crude steel with the linear indicator model for countries that pass the correlation threshold."""
    horizon_df = restrict_horizon(indicators, settings.first_year, settings.last_year)
    return score_indicators(horizon_df, params).select(*MODELED_COLUMNS)


def forecast_fallback(params: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one constant placeholder forecast per parameter row flagged for the fallback index."""
    flagged_df = select_route(params, settings.fallback_column, FALLBACK_ROUTE)
    fallback_df = constant_forecast(
        flagged_df, settings.fallback_year, settings.fallback_tons
    )
    return fallback_df.withColumn("method", lit(FALLBACK_ROUTE))


def filter_tonnages_in_horizon(
    df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows within the forecast horizon that have a non-null tonnage, including zero."""
    return restrict_horizon(
        require_values(df, [TONS]), settings.first_year, settings.last_year
    )


def crude_steel_forecast(
    overrides: DataFrame,
    modeled: DataFrame,
    fallback: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge forecasts per country-year by precedence: analyst overrides, then modeled, then fallback."""
    sources = {OVERRIDE: overrides, MODELED: modeled, FALLBACK: fallback}
    return merge_by_precedence(
        {
            method: filter_tonnages_in_horizon(df, settings).select(*COUNTRY_YEAR, TONS)
            for method, df in sources.items()
        },
        COUNTRY_YEAR,
    )


def bof_eaf_forecast(
    forecast: DataFrame, ratios: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each forecast by every EAF share for its country-year, defaulting to 100% BOF if there is none."""
    shares_df = restrict_horizon(ratios, settings.first_year, settings.last_year).drop(
        "eaf_ratio_pct"
    )
    joined_df = join_with_default(forecast, shares_df, COUNTRY_YEAR, {"eaf_ratio": 0})
    return split_by_share(joined_df).select(*COUNTRY_YEAR, TONS, BOF, EAF, "eaf_ratio")


def get_material_intensities(
    settings: Settings = DEFAULTS,
) -> dict[str, tuple[str, Decimal]]:
    """Map each raw material to its furnace output column and the tonnes consumed per tonne of steel."""
    return {
        IRON_ORE: (BOF, settings.iron_ore_factor),
        COKING_COAL: (BOF, settings.coking_coal_factor),
        SCRAP: (EAF, settings.scrap_factor),
    }


def raw_material_demand(split: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute iron ore, coking coal and scrap demand from the furnace split."""
    demand_df = apply_intensities(
        require_values(split, ["country"]), get_material_intensities(settings)
    )
    return keep_any_positive(demand_df, ORE_OR_SCRAP).select(
        *COUNTRY_YEAR,
        amount(col(BOF) + col(EAF)).alias("total_crude_steel_thousands_tons"),
        *DEMAND_COLUMNS,
        lit("calculated").alias("method"),
    )
