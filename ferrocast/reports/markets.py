"""Country-level forecast reports, built on facts at country-year grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, posexplode

from ferrocast.columns import (
    BOF,
    COUNTRY_YEAR,
    DEMAND_COLUMNS,
    EAF,
    MATERIAL_COLUMNS,
    TONS,
)
from ferrocast.functions.arithmetic import divide_if_positive
from ferrocast.operators.joins import attach_region
from ferrocast.operators.ordering import top_n_per_group
from ferrocast.operators.reshape import year_column
from ferrocast.operators.skew import skew_aware_join
from ferrocast.plans.facts import get_current_facts, get_regional_facts
from ferrocast.plans.series import collect_year_map
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source, accepts_stored

RANKED_MEASURES = {"crude_steel": TONS, **MATERIAL_COLUMNS}
SHEET_MEASURES = {"crude_steel": TONS, "bof": BOF, "eaf": EAF, **MATERIAL_COLUMNS}


@accepts_stored
def country_year_facts(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dashboard's measures with exactly one row per country-year, so they are safe to sum.

    ``disputed`` flags rows whose inputs had conflicting tonnages or shares.
    """
    return get_regional_facts(Inputs.of(spark, data), settings).select(
        *COUNTRY_YEAR,
        "region",
        TONS,
        BOF,
        EAF,
        "eaf_ratio",
        *DEMAND_COLUMNS,
        "forecast_method",
        "disputed",
    )


@accepts_stored
def top_markets(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS, places: int = 20
) -> DataFrame:
    """Rank each year's largest steel producers and raw-material buyers, with their share of the world total."""
    inputs = Inputs.of(spark, data)
    group_keys = ["year", "measure"]
    amounts = (
        get_current_facts(inputs, settings)
        .select(
            *COUNTRY_YEAR,
            *(col(column).alias(name) for name, column in RANKED_MEASURES.items()),
        )
        .unpivot(list(COUNTRY_YEAR), list(RANKED_MEASURES), "measure", "amount")
        .where("amount > 0")
    )
    world_totals = amounts.groupBy(group_keys).agg(F.sum("amount").alias("world"))
    ranked = top_n_per_group(amounts, group_keys, [desc("amount"), "country"], places)
    ranked = ranked.withColumn(
        "so_far", F.sum("amount").over(Window.partitionBy(group_keys).orderBy("place"))
    )
    return attach_region(
        skew_aware_join(ranked, world_totals, group_keys, nulls_match=True),
        inputs.country_regions,
    ).select(
        *group_keys,
        "place",
        "country",
        "region",
        "amount",
        divide_if_positive("amount", "world").alias("world_share"),
        divide_if_positive("so_far", "world").alias("cumulative_share"),
    )


@accepts_stored
def forecast_wide_sheet(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the forecast to the analysts' wide format: one row per country and measure, one column per year."""
    inputs = Inputs.of(spark, data)
    country_amounts = (
        get_current_facts(inputs, settings)
        .groupBy("country")
        .agg(collect_year_map(array(*SHEET_MEASURES.values())).alias("amounts"))
    )
    year_exprs = (
        f"amounts[{year}][position] AS {year_column(year)}" for year in settings.years
    )
    return (
        attach_region(country_amounts, inputs.country_regions)
        .select("*", posexplode(lit(list(SHEET_MEASURES))).alias("position", "measure"))
        .selectExpr("country", "measure", "region", *year_exprs)
    )
