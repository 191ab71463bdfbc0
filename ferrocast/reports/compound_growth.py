"""Forecast extrapolation and checks using the parameter sheet's compound annual growth rate (CAGR)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, min_by, sequence

from ferrocast.columns import FALLBACK, TONS
from ferrocast.functions.arithmetic import divide_if_positive
from ferrocast.plans.facts import get_current_tonnages
from ferrocast.plans.silver import clean_model_params
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source, accepts_stored


def _get_min_growth_rates(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return each country's minimum ``cagr``, ignoring rates outside (-1, 1]."""
    params = clean_model_params(inputs.model_sheet, settings)
    return (
        params.where("cagr > -1 AND cagr <= 1")
        .groupBy("country")
        .agg(F.min("cagr").alias("cagr"))
    )


def _get_non_fallback_forecasts(inputs: Inputs, settings: Settings) -> DataFrame:
    return get_current_tonnages(inputs, settings).where(
        col("forecast_method") != FALLBACK
    )


@accepts_stored
def extend_forecast_by_cagr(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extrapolate forecasts that end early to the end of the horizon using the country's stated CAGR."""
    inputs = Inputs.of(spark, data)
    incomplete_forecasts = (
        _get_non_fallback_forecasts(inputs, settings)
        .groupBy("country")
        .agg(F.max("year").alias("base_year"), max_by(TONS, "year").alias("base_tons"))
        .where((col("base_tons") > 0) & (col("base_year") < settings.last_year))
    )
    extrapolated_tons = col("base_tons") * F.pow(
        1 + col("cagr"), col("year") - col("base_year")
    )
    return (
        incomplete_forecasts.join(_get_min_growth_rates(inputs, settings), "country")
        .withColumn(
            "year", explode(sequence(col("base_year") + 1, lit(settings.last_year)))
        )
        .select("country", "year", "base_year", "cagr", extrapolated_tons.alias(TONS))
    )


@accepts_stored
def forecast_cagr_check(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each forecast's implied CAGR, from the base year onward, with the stated CAGR."""
    inputs = Inputs.of(spark, data)
    year_span = col("last_year") - col("first_year")
    return (
        _get_non_fallback_forecasts(inputs, settings.from_base_year())
        .where(col(TONS) > 0)
        .groupBy("country")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            min_by(TONS, "year").alias("first_tons"),
            max_by(TONS, "year").alias("last_tons"),
        )
        .where(year_span > 0)
        .withColumn(
            "implied_cagr",
            F.pow(divide_if_positive("last_tons", "first_tons"), 1 / year_span) - 1,
        )
        .join(
            _get_min_growth_rates(inputs, settings).withColumnRenamed(
                "cagr", "stated_cagr"
            ),
            "country",
            "left",
        )
    )
