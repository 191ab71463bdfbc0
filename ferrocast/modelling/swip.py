"""A data-driven fallback forecast based on a steel-weighted industrial production (SWIP) index.

When no single indicator tracks a country's steel output, the combined activity of its steel-using
industries still indicates the trend. Industries are weighted by steel use, and the pass-through from
index growth to steel output growth is fitted to reported actuals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    lit,
    try_divide,
    when,
)

from ferrocast.columns import COUNTRY_YEAR, FALLBACK_ROUTE, MODEL_ROUTE, TONS
from ferrocast.functions.arithmetic import (
    amount,
    or_zero,
    repeatable_mean,
    deterministic_sum,
)
from ferrocast.operators.filters import select_series
from ferrocast.operators.joins import keep_keys
from ferrocast.operators.measures import constant_forecast
from ferrocast.operators.skew import skew_aware_join
from ferrocast.operators.unions import union_all
from ferrocast.plans.facts import compute_modeled_extremes
from ferrocast.plans.series import (
    filter_economic_series,
    build_indicator_series,
    latest_actuals,
    aggregate_output_by_year,
    compute_yearly_log_growth,
)
from ferrocast.plans.silver import clean_model_params
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.storage.scratch import stage

# Keywords that identify activity indicators, as opposed to employment or trade indicators.
ACTIVITY_KEYWORDS = ("production", "output", "orders", "assembly", "value added")

# Anchor on the latest year that is not an outage relative to the median of this many recent years.
_ANCHOR_YEARS = 3
# Shrink pass-through towards 1, its value without actuals. The prior is equivalent to one year of 10% growth.
_PRIOR_WEIGHT = 0.1**2


def index_growth(
    sheet: DataFrame, steel_use: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the index's log ``growth`` per country-year over the NACE divisions that have data.

    Divisions are weighted by the country's steel use, falling back to world steel use and then to equal
    weights. Duplicate steel use entries resolve to the smallest positive value.
    """
    division_key = ["country", "nace_division"]
    valid_use = steel_use.dropna().where("steel_use_tons_thousands > 0")
    country_use = valid_use.groupBy(division_key).agg(
        F.min("steel_use_tons_thousands").alias("own_use")
    )
    world_use = country_use.groupBy("nace_division").agg(
        F.sum("own_use").alias("world_use")
    )

    activity = select_series(
        filter_economic_series(sheet, settings), "indicator", ACTIVITY_KEYWORDS
    )
    series = build_indicator_series(activity, settings).withColumn(
        "nace_division", floor("nace_code").cast("bigint")
    )
    weighted = skew_aware_join(
        skew_aware_join(series, country_use, division_key, "left"),
        stage(world_use),
        ["nace_division"],
        "left",
    )

    def weighted_mean(weight: str) -> Column:
        return try_divide(deterministic_sum(col("growth") * col(weight)), F.sum(weight))

    return (
        compute_yearly_log_growth(weighted, settings)
        .groupBy(*division_key, "year", "own_use", "world_use")
        .agg(repeatable_mean(col("growth")).alias("growth"))
        .groupBy(*COUNTRY_YEAR)
        .agg(
            coalesce(
                weighted_mean("own_use"),
                weighted_mean("world_use"),
                repeatable_mean(col("growth")),
            ).alias("growth")
        )
    )


def fit_pass_through(
    index: DataFrame, actuals: DataFrame, settings: Settings = DEFAULTS
) -> float:
    """Fit the pass-through from index growth to actual output growth by least squares, excluding outages."""
    growth = col("growth")
    actual_growth = expr(
        "ln(try_divide(double(output[year]), double(output[year - 1])))"
    )
    examples = index.join(aggregate_output_by_year(actuals), "country").where(
        F.abs(actual_growth) <= settings.outage_growth
    )
    sum_xy, sum_xx = (
        or_zero(deterministic_sum(growth * other)) + _PRIOR_WEIGHT
        for other in (actual_growth, growth)
    )
    return examples.agg(sum_xy / sum_xx).first()[0]


def _anchors(inputs: Inputs, params: DataFrame, settings: Settings) -> DataFrame:
    """Select each country's anchor year and tonnage from the highest-priority source available."""
    model_routed_params = params.withColumn("primary_indicator", lit(MODEL_ROUTE))
    sources = {
        "actuals": latest_actuals(inputs.steel_actuals, settings),
        "weak_model": compute_modeled_extremes(
            inputs.indicator_sheet, model_routed_params, settings
        ).where(col("year") <= settings.base_year),
        "placeholder": constant_forecast(
            params, settings.base_year, settings.fallback_tons
        ),
    }
    candidates = union_all(
        df.select(
            *COUNTRY_YEAR, TONS, lit(rank).alias("rank"), lit(name).alias("anchor")
        )
        for rank, (name, df) in enumerate(sources.items())
    )
    latest_sql = f"slice(sort_array(collect_list(struct(year, tons)), false), 1, {_ANCHOR_YEARS})"
    median_sql = "sort_array(transform(latest, p -> p.tons))[size(latest) div 2]"
    level_sql = f"filter(latest, p -> abs(ln(double(p.tons) / {median_sql})) <= {settings.outage_growth})[0]"
    return (
        candidates.where(col(TONS) > 0)
        .groupBy("country", "rank", "anchor", "year")
        .agg(F.min(TONS).alias("tons"))
        .groupBy("country", "rank", "anchor")
        .agg(expr(latest_sql).alias("latest"))
        .groupBy("country")
        .agg(expr(f"min_by(struct(anchor, {level_sql} AS level), rank)").alias("best"))
        .select("country", "best.*")
    )


def swip_index_forecast(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast weakly correlated and flagged countries over the whole horizon from the SWIP index.

    ``swip_index`` is 100 in the base year. Country-years without data use the mean growth across
    countries (``index_source`` 'world'). ``anchor`` names the source of the level, in priority order:
    reported 'actuals', the country's 'weak_model', or the 'placeholder' tonnage. Tonnage scales with
    the index raised to the power ``pass_through``, which is fitted across all these countries.
    """
    inputs = Inputs.of(spark, data)
    params = clean_model_params(inputs.model_sheet, settings).where(
        (col("primary_indicator") == FALLBACK_ROUTE)
        | (col("swip_flag") == FALLBACK_ROUTE)
    )
    country_growth = stage(
        index_growth(inputs.indicator_sheet, inputs.steel_use, settings)
    )
    actuals = keep_keys(
        latest_actuals(inputs.steel_actuals, settings), params, ["country"]
    )
    pass_through = fit_pass_through(country_growth, actuals, settings)
    world_growth = country_growth.groupBy("year").agg(
        repeatable_mean(col("growth")).alias("world_growth")
    )
    country_window = Window.partitionBy("country")

    def rebase_index(year: Column | int) -> Column:
        return exp(
            col("log_index")
            - F.max(when(col("year") == year, col("log_index"))).over(country_window)
        )

    return (
        params.select("country")
        .distinct()
        .join(_anchors(inputs, params, settings), "country")
        .withColumn("year", explode(lit(list(settings.years))))
        .join(country_growth, list(COUNTRY_YEAR), "left")
        # Safe to broadcast: world growth has only one row per year of the horizon.
        .join(broadcast(world_growth), "year", "left")
        .withColumn(
            "log_index",
            F.sum(coalesce("growth", "world_growth", lit(0.0))).over(
                country_window.orderBy("year")
            ),
        )
        .select(
            *COUNTRY_YEAR,
            amount(
                col("level.tons") * rebase_index(col("level.year")) ** pass_through
            ).alias(TONS),
            lit(FALLBACK_ROUTE).alias("method"),
            (100 * rebase_index(settings.base_year)).alias("swip_index"),
            when(col("growth").isNotNull(), "own")
            .otherwise("world")
            .alias("index_source"),
            "anchor",
            lit(pass_through).alias("pass_through"),
        )
    )
