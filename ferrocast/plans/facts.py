"""Forecast facts with exactly one row per country and year, safe to sum without double counting.

Duplicate or conflicting inputs resolve to the minimum tonnage and the minimum valid EAF share. Each
input can therefore be pre-aggregated to its min and max before the shuffle, so duplicates never fan out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from ferrocast.columns import (
    COUNTRY_YEAR,
    DEMAND_COLUMNS,
    FALLBACK,
    FRACTION_TYPE,
    MODEL_KEY,
    MODELED,
    OVERRIDE,
    TONS,
)
from ferrocast.functions.arithmetic import or_zero, sum_amount
from ferrocast.operators.filters import require_values
from ferrocast.operators.joins import attach_region, prefilter_for_join
from ferrocast.operators.measures import (
    apply_intensities,
    score_linear_model,
    split_by_share,
)
from ferrocast.operators.reshape import year_column
from ferrocast.operators.skew import skew_aware_join
from ferrocast.operators.unions import union_all
from ferrocast.plans import gold, silver
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs
from ferrocast.sources.schemas import SERIES_LABELS
from ferrocast.storage.scratch import stage

# Slightly below the maximum representable tonnage, to allow for floating-point error in the overflow check.
_MAX_SAFE_TONS = 0.99e12

_METHODS = (OVERRIDE, MODELED, FALLBACK)


def valid_eaf_ratio() -> Column:
    """Return ``eaf_ratio`` if it is in the range [0, 1], otherwise null."""
    return when(col("eaf_ratio").between(0, 1), col("eaf_ratio"))


def compute_modeled_extremes(
    sheet: DataFrame,
    params: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return modeled rows that include each model's minimum and maximum tonnage per year.

    Series are joined to models before unpivoting, so only series with a model are parsed.
    ``by`` lists additional sheet columns to group by.
    """
    predictors_df = prefilter_for_join(
        sheet, gold.get_model_keys(gold.filter_usable_models(params)), "indicator"
    )
    return score_extremes(predictors_df, params, settings, by)


def score_extremes(
    sheet: DataFrame,
    params: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Score a sheet already filtered to the indicators in use. See ``compute_modeled_extremes``."""
    models = gold.filter_usable_models(params).withColumnRenamed(
        "indicator_used", "indicator"
    )
    joined_df = skew_aware_join(
        _select_extreme_values(
            silver.filter_country_series(sheet), models, settings, by
        ),
        models,
        MODEL_KEY,
    )
    return require_values(score_linear_model(joined_df), [TONS])


def _select_extreme_values(
    series_df: DataFrame, models: DataFrame, settings: Settings, by: Sequence[str]
) -> DataFrame:
    """Select only the values that need scoring, to limit fan-out when joining series to models.

    A linear model is monotonic, so only the minimum and maximum per country, indicator and year are
    needed. Values large enough that their tonnage could overflow and be dropped are the exception;
    each of those is kept in its own group.
    """
    bounds_df = models.groupBy(*MODEL_KEY).agg(
        F.max(F.abs("slope")).cast("double").alias("steepest"),
        F.max(F.abs("intercept")).cast("double").alias("highest"),
    )
    may_overflow = F.abs("value") * col("steepest") + col("highest") > _MAX_SAFE_TONS
    return (
        silver.unpivot_yearly_values(
            skew_aware_join(series_df, bounds_df, MODEL_KEY), settings
        )
        .groupBy(
            *by, *MODEL_KEY, "year", when(may_overflow, col("value")).alias("outsized")
        )
        .agg(array_distinct(array(F.min("value"), F.max("value"))).alias("ends"))
        .select(*by, *MODEL_KEY, "year", explode("ends").alias("value"))
    )


def aggregate_candidates(
    overrides: DataFrame,
    modeled: DataFrame,
    fallback: DataFrame,
    ratios: DataFrame | None,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Combine the inputs' candidate values per country-year, using one aggregation instead of joins.

    The result has a minimum-tonnage column per forecast method, the minimum valid EAF share in
    ``stated_ratio``, and a ``disputed`` flag for conflicts. Country-years with only a share are included.
    """
    keys = [*by, *COUNTRY_YEAR]
    candidate_dfs = [
        gold.filter_tonnages_in_horizon(df, settings).select(
            *keys, col(TONS).alias(method)
        )
        for method, df in zip(_METHODS, (overrides, modeled, fallback))
    ]
    combined_df = union_all(candidate_dfs, fill_missing=True).withColumn(
        "eaf_ratio", lit(None).cast(FRACTION_TYPE)
    )
    if ratios is not None:
        combined_df = union_all(
            [combined_df, ratios.select(*keys, "eaf_ratio")], fill_missing=True
        )

    def has_conflict(column: str) -> Column:
        return F.min(column) < F.max(column)

    is_disputed = coalesce(*map(has_conflict, _METHODS)) | coalesce(
        has_conflict("eaf_ratio"), lit(False)
    )
    valid_df = require_values(combined_df, ["country"])
    return valid_df.groupBy(keys).agg(
        *(F.min(method).alias(method) for method in _METHODS),
        F.min(valid_eaf_ratio()).alias("stated_ratio"),
        is_disputed.alias("disputed"),
    )


def resolve_forecast(
    candidates: DataFrame,
    settings: Settings = DEFAULTS,
    methods: Sequence[str] = _METHODS,
) -> DataFrame:
    """Add the first non-null tonnage among ``methods``, with its furnace split and raw-material demand.

    Demand is null unless the tonnage is positive.
    """
    method = coalesce(*(when(col(name).isNotNull(), name) for name in methods))
    resolved_df = candidates.withColumns(
        {
            TONS: coalesce(*methods),
            "forecast_method": method,
            "eaf_ratio": or_zero("stated_ratio"),
        }
    )
    demand_df = apply_intensities(
        split_by_share(resolved_df), gold.get_material_intensities(settings)
    )
    return demand_df.withColumns(
        {name: when(col(TONS) > 0, col(name)) for name in DEMAND_COLUMNS}
    )


def build_facts(candidates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the fact table with all measures for each country-year that has a forecast."""
    return require_values(resolve_forecast(candidates, settings), [TONS])


def stage_forecast_series(
    inputs: Inputs,
    params: DataFrame,
    settings: Settings = DEFAULTS,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Stage the small subset of sheet rows needed for models and EAF shares in a single scan.

    Reads only the location, indicator, given ``labels`` and horizon year columns. Other labels are set to null.
    """
    read_cols = ["location", "indicator", *labels, *map(year_column, settings.years)]
    staged_df = stage(
        gold.filter_forecast_series(
            inputs.indicator_sheet.select(read_cols), params, settings
        )
    )
    return staged_df.withColumns(
        {
            name: lit(None).cast("string")
            for name in SERIES_LABELS
            if name not in read_cols
        }
    )


def get_current_candidates(
    inputs: Inputs, settings: Settings = DEFAULTS, shares: bool = True
) -> DataFrame:
    """Return candidates from the stored forecast, if any, or the imports. ``shares=False`` skips EAF shares."""
    if inputs.stored:
        overrides, modeled, fallback, ratios = inputs.stored
        return aggregate_candidates(
            overrides, modeled, fallback, ratios if shares else None, settings
        )
    params = silver.clean_model_params(inputs.model_sheet, settings)
    if shares:
        sheet = stage_forecast_series(inputs, params, settings)
        modeled = score_extremes(sheet, params, settings)
        ratios = silver.clean_eaf_ratios(sheet, settings)
    else:
        modeled = compute_modeled_extremes(inputs.indicator_sheet, params, settings)
        ratios = None
    fallback = gold.forecast_fallback(params, settings)
    return aggregate_candidates(
        inputs.analyst_overrides, modeled, fallback, ratios, settings
    )


def get_current_facts(inputs: Inputs, settings: Settings = DEFAULTS) -> DataFrame:
    """Return facts from the stored forecast if available, otherwise from the inputs as imported."""
    return build_facts(get_current_candidates(inputs, settings), settings)


def get_regional_facts(inputs: Inputs, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the current facts enriched with each country's region."""
    return attach_region(get_current_facts(inputs, settings), inputs.country_regions)


def get_current_tonnages(inputs: Inputs, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the current tonnage and forecast method per country-year, without reading EAF shares."""
    facts_df = build_facts(
        get_current_candidates(inputs, settings, shares=False), settings
    )
    return facts_df.select(*COUNTRY_YEAR, TONS, "forecast_method")


def demand_totals() -> list[Column]:
    """Return sum expressions for crude tonnage and the three demand columns, keeping their names."""
    return [sum_amount(name).alias(name) for name in (TONS, *DEMAND_COLUMNS)]
