"""Forecast accuracy metrics, measured against the actuals that countries later reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from ferrocast.columns import COUNTRY_YEAR, FALLBACK, MODELED, TONS
from ferrocast.functions.arithmetic import divide_if_positive, sum_amount
from ferrocast.operators.filters import require_values
from ferrocast.operators.joins import attach_region
from ferrocast.operators.median import aggregate_with_median
from ferrocast.operators.skew import skew_aware_join
from ferrocast.plans import series
from ferrocast.plans.changes import EDITS
from ferrocast.plans.facts import get_current_candidates, get_current_tonnages
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source, accepts_stored


def latest_actuals(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest reported steel output per country and year."""
    return series.latest_actuals(Inputs.of(spark, data).steel_actuals, settings)


def _get_positive_actuals(inputs: Inputs, settings: Settings) -> DataFrame:
    actuals = series.latest_actuals(inputs.steel_actuals, settings)
    return actuals.select(*COUNTRY_YEAR, col(TONS).alias("actual")).where("actual > 0")


@accepts_stored
def forecast_accuracy(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate override, modeled and fallback forecasts against actuals, by region and year.

    ``bias`` and ``weighted_error`` weight countries by actual output, and ``median_error`` weights them
    equally. All three are fractions of actual output.
    """
    inputs = Inputs.of(spark, data)
    group_keys = ["region", "forecast_method", "year"]
    error = col(TONS) - col("actual")
    with_actuals = get_current_tonnages(inputs, settings).join(
        _get_positive_actuals(inputs, settings), list(COUNTRY_YEAR)
    )
    errors = attach_region(with_actuals, inputs.country_regions).select(
        *group_keys,
        "actual",
        error.alias("error"),
        divide_if_positive(F.abs(error), "actual").alias("relative_error"),
    )
    metrics = [
        count("*").alias("countries"),
        sum_amount("actual").alias("actual_tons"),
        divide_if_positive(F.sum("error"), F.sum("actual")).alias("bias"),
        divide_if_positive(F.sum(F.abs("error")), F.sum("actual")).alias(
            "weighted_error"
        ),
    ]
    return aggregate_with_median(
        errors, group_keys, "relative_error", "median_error", metrics
    )


@accepts_stored
def analyst_track_record(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the accuracy of each analyst's overrides with that of the computed forecast.

    Each analyst's latest edit per country-year is used, even if another analyst superseded it;
    withdrawn overrides are excluded. Errors are fractions of actual output, and ``value_added`` is
    positive where the overrides were more accurate.
    """
    inputs = Inputs.of(spark, data)
    latest_overrides = require_values(
        EDITS.winners(inputs.override_edits, "analyst_id"), [TONS]
    )
    computed = get_current_candidates(inputs, settings, shares=False).select(
        *COUNTRY_YEAR, coalesce(MODELED, FALLBACK).alias("computed")
    )
    with_actuals = require_values(computed, ["computed"]).join(
        _get_positive_actuals(inputs, settings), list(COUNTRY_YEAR)
    )
    override_abs_error, computed_abs_error = (
        F.abs(col(name) - col("actual")) for name in (TONS, "computed")
    )
    return (
        skew_aware_join(latest_overrides, with_actuals, COUNTRY_YEAR)
        .groupBy("analyst_id")
        .agg(
            count("*").alias("overrides"),
            count_if(override_abs_error < computed_abs_error).alias("improvements"),
            divide_if_positive(F.sum(override_abs_error), F.sum("actual")).alias(
                "override_error"
            ),
            divide_if_positive(F.sum(computed_abs_error), F.sum("actual")).alias(
                "computed_error"
            ),
        )
        .withColumn("value_added", col("computed_error") - col("override_error"))
    )
