"""What-if reports: override impact, demand scenarios and threshold sensitivity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
)

from ferrocast.columns import (
    COKING_COAL,
    COUNTRY_YEAR,
    DEMAND_COLUMNS,
    EAF,
    FALLBACK,
    IRON_ORE,
    MATERIAL_COLUMNS,
    MODELED,
    OVERRIDE,
    SCRAP,
    TONS,
    TOTAL_TYPE,
    UNIT_FRACTION_TYPE,
)
from ferrocast.functions.arithmetic import or_zero, divide_if_positive, sum_amount
from ferrocast.operators.filters import require_values
from ferrocast.operators.skew import skew_aware_join
from ferrocast.operators.unions import union_all
from ferrocast.plans import gold, silver
from ferrocast.plans.facts import (
    get_current_candidates,
    resolve_forecast,
    compute_modeled_extremes,
    get_regional_facts,
)
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source, accepts_stored

THRESHOLDS = tuple(Decimal(percent) / 100 for percent in range(50, 100, 5))


@accepts_stored
def override_impact(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each override's effect on output and material demand relative to the computed forecast."""
    overridden = require_values(
        get_current_candidates(Inputs.of(spark, data), settings), [OVERRIDE]
    )
    baseline = resolve_forecast(overridden, settings, [MODELED, FALLBACK])
    comparison = resolve_forecast(
        baseline.withColumn(
            "computed", struct(TONS, "forecast_method", *DEMAND_COLUMNS)
        ),
        settings,
        [OVERRIDE],
    )
    effects = (
        (or_zero(column) - or_zero(f"computed.{column}"))
        .cast(TOTAL_TYPE)
        .alias(f"{name}_effect")
        for name, column in {"tons": TONS, **MATERIAL_COLUMNS}.items()
    )
    return comparison.select(
        *COUNTRY_YEAR,
        col(TONS).alias("override_tons"),
        col(f"computed.{TONS}").alias("computed_tons"),
        col("computed.forecast_method").alias("computed_method"),
        *effects,
    ).withColumn("relative_effect", divide_if_positive("tons_effect", "computed_tons"))


@accepts_stored
def scenario_demand(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute regional output and material demand for each planning scenario.

    From its start year, a scenario scales output, shifts the EAF share and applies its own material
    factors. Countries with the same share get the same adjustment, so they are pre-aggregated.
    """
    inputs = Inputs.of(spark, data)
    regional_output = (
        get_regional_facts(inputs, settings)
        .where(col(TONS) > 0)
        .groupBy("region", "year", "eaf_ratio")
        .agg(sum_amount(TONS).alias(TONS))
    )
    scenario_years = inputs.demand_scenarios.withColumn(
        "year", explode(sequence(lit(settings.first_year), lit(settings.last_year)))
    ).where("year >= start_year")

    eaf_share = expr("least(greatest(eaf_ratio + eaf_shift, 0), 1)")
    output_factor = F.max("output_factor").cast("double")
    eaf_tons = F.sum(col(TONS) * eaf_share.cast(UNIT_FRACTION_TYPE)) * output_factor
    bof_tons = (
        F.sum(col(TONS) * (1 - eaf_share).cast(UNIT_FRACTION_TYPE)) * output_factor
    )
    return (
        skew_aware_join(regional_output, scenario_years, ["year"])
        .groupBy("scenario", "region", "year")
        .agg(
            (F.sum(TONS) * output_factor).alias(TONS),
            eaf_tons.alias(EAF),
            (bof_tons * F.max("iron_ore_factor")).alias(IRON_ORE),
            (bof_tons * F.max("coking_coal_factor")).alias(COKING_COAL),
            (eaf_tons * F.max("scrap_factor")).alias(SCRAP),
        )
    )


def threshold_sensitivity(
    spark: SparkSession,
    data: Source,
    settings: Settings = DEFAULTS,
    thresholds: Sequence[Decimal] = THRESHOLDS,
) -> DataFrame:
    """Compute forecast coverage and world output for each correlation threshold.

    Models are scored once, at the lowest threshold; higher thresholds only filter those scores.
    """
    inputs = Inputs.of(spark, data)
    params = silver.clean_model_params(
        inputs.model_sheet, replace(settings, correlation_threshold=min(thresholds))
    )
    candidate_dfs = [
        gold.filter_tonnages_in_horizon(
            inputs.analyst_overrides, settings
        ).withColumnRenamed(TONS, OVERRIDE),
        compute_modeled_extremes(inputs.indicator_sheet, params, settings).select(
            *COUNTRY_YEAR, TONS, "corr"
        ),
        gold.filter_tonnages_in_horizon(
            gold.forecast_fallback(params, settings), settings
        ).withColumnRenamed(TONS, FALLBACK),
    ]
    # Union with a year spine so that years without a forecast still appear in the result.
    year_spine = spark.range(
        settings.first_year, settings.last_year + 1, numPartitions=1
    ).selectExpr("int(id) AS year")
    candidates = union_all(
        [
            require_values(union_all(candidate_dfs, fill_missing=True), ["country"]),
            year_spine,
        ],
        True,
    )
    threshold_structs_sql = ", ".join(
        f"struct(CAST({threshold} AS decimal(3,2)) AS threshold, min(if(corr >= {threshold}, {TONS}, NULL)) AS {MODELED})"
        for threshold in thresholds
    )
    override = col(OVERRIDE)
    modeled = col(MODELED)
    fallback = col(FALLBACK)
    return (
        candidates.groupBy(*COUNTRY_YEAR)
        .agg(
            F.min(override).alias(OVERRIDE),
            F.min(fallback).alias(FALLBACK),
            expr(f"array({threshold_structs_sql})").alias("outcomes"),
        )
        .select("year", override, fallback, inline("outcomes"))
        .groupBy("threshold", "year")
        .agg(
            count(override).alias("override_countries"),
            count_if(override.isNull() & modeled.isNotNull()).alias(
                "modeled_countries"
            ),
            count_if(override.isNull() & modeled.isNull() & fallback.isNotNull()).alias(
                "fallback_countries"
            ),
            sum_amount(coalesce(override, modeled, fallback)).alias(TONS),
        )
    )
