"""Time series reports on the economic indicators. Each series is keyed by country, indicator and sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    sequence,
    when,
)

from ferrocast.columns import SERIES_KEY, TOTAL_TYPE
from ferrocast.functions.arithmetic import amount, divide_if_positive
from ferrocast.operators.joins import attach_region
from ferrocast.operators.median import aggregate_with_median
from ferrocast.plans.series import build_indicator_series, explode_series_years
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.storage.scratch import stage


def compute_yearly_growth(
    series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per series and year, with the change and growth rate since the previous non-null value."""
    change = col("value") - col("value_before")
    return (
        explode_series_years(series, settings)
        .withColumnRenamed("year_before", "previous_year")
        .withColumns(
            {
                "value_change": change.cast(TOTAL_TYPE),
                "growth_rate": divide_if_positive(change, "value_before"),
            }
        )
    )


def indicator_growth(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the change and growth rate between consecutive observations of each series, even across gaps."""
    growth = compute_yearly_growth(
        build_indicator_series(Inputs.of(spark, data).indicator_sheet, settings),
        settings,
    )
    return growth.select(
        *SERIES_KEY, "year", "value", "previous_year", "value_change", "growth_rate"
    )


def sector_growth_rollup(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate year-over-year growth by region, indicator and NACE division, including the exact median."""
    inputs = Inputs.of(spark, data)
    group_keys = ["region", "indicator", "nace_division", "year"]
    series = attach_region(
        build_indicator_series(inputs.indicator_sheet, settings), inputs.country_regions
    )
    wide_df = stage(
        series.withColumn("nace_division", floor("nace_code").cast("bigint")).drop(
            "country", "sector"
        )
    )
    growth = (
        compute_yearly_growth(wide_df, settings)
        .where("previous_year = year - 1 AND value_before > 0")
        .select(*group_keys, "growth_rate")
    )
    counts = [
        count("*").alias("series_count"),
        count_if(col("growth_rate") > 0).alias("growing_series"),
    ]
    return aggregate_with_median(
        growth, group_keys, "growth_rate", "median_growth", counts
    )


def fill_indicator_gaps(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill missing years between a series' observations by linear interpolation."""
    year = col("filled_year")
    start = col("year")
    end = col("year_after")
    interpolated_value = (
        col("value") * (end - year) + col("value_after") * (year - start)
    ) / (end - start)
    return (
        explode_series_years(
            build_indicator_series(Inputs.of(spark, data).indicator_sheet, settings),
            settings,
        )
        .withColumn("filled_year", explode(sequence(start, coalesce(end - 1, start))))
        .select(
            *SERIES_KEY,
            year.alias("year"),
            when(year == start, col("value"))
            .otherwise(amount(interpolated_value))
            .alias("value"),
            (year != start).alias("interpolated"),
        )
    )
