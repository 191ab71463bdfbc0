"""Forecast reports aggregated by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, grouping, lit, when

from ferrocast.columns import BOF, DEMAND_COLUMNS, EAF, TONS
from ferrocast.functions.arithmetic import divide_if_positive, sum_amount
from ferrocast.plans.facts import get_regional_facts
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source, accepts_stored

_TONNAGES = (TONS, BOF, EAF, *DEMAND_COLUMNS)


@accepts_stored
def regional_rollup(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up production and material demand to regional and world totals, with shares and year-over-year growth."""
    totals = [sum_amount(name).alias(name) for name in _TONNAGES]
    regional_totals = (
        get_regional_facts(Inputs.of(spark, data), settings)
        .groupBy("region", "year")
        .agg(count("*").alias("countries"), *totals)
    )
    rollup = regional_totals.groupingSets(
        [["region", "year"], ["year"]], "region", "year"
    ).agg(
        when(grouping("region") == 1, "world").otherwise("region").alias("scope"),
        F.sum("countries").alias("countries"),
        *totals,
    )
    world_tons = F.max(when(col("scope") == "world", col(TONS))).over(
        Window.partitionBy("year")
    )
    previous_year_tons = F.max(TONS).over(
        Window.partitionBy("scope", "region").orderBy("year").rangeBetween(-1, -1)
    )
    return rollup.select(
        "scope",
        coalesce("region", lit("World")).alias("region"),
        "year",
        "countries",
        *_TONNAGES,
        divide_if_positive(EAF, TONS).alias("eaf_share"),
        divide_if_positive(TONS, world_tons).alias("world_share"),
        divide_if_positive(col(TONS) - previous_year_tons, previous_year_tons).alias(
            "yoy_growth_rate"
        ),
    )


@accepts_stored
def forecast_method_mix(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each region's forecast by method: override, modeled or fallback.

    The ``assumed_bof`` columns cover countries that default to 100% BOF because their EAF share is missing.
    """
    is_assumed_bof = col("stated_ratio").isNull()
    region_country_count = F.sum(count("*")).over(Window.partitionBy("region", "year"))
    return (
        get_regional_facts(Inputs.of(spark, data), settings)
        .groupBy("region", "year", "forecast_method")
        .agg(
            count("*").alias("countries"),
            sum_amount(TONS).alias(TONS),
            (count("*") / region_country_count).alias("country_share"),
            count_if(is_assumed_bof).alias("assumed_bof_countries"),
            sum_amount(when(is_assumed_bof, col(TONS))).alias("assumed_bof_tons"),
        )
    )
