"""A pooled growth model for all countries, including those with too little history for their own model.

Yearly steel output growth is a linear function of the country's indicator growth: both a simple
mean and a mean weighted towards the series that historically tracked its output most closely.
"""

from __future__ import annotations

import logging
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, expr, lit, when

from ferrocast.columns import COUNTRY_YEAR, SERIES_KEY, TONS
from ferrocast.functions.arithmetic import or_zero, repeatable_mean, deterministic_sum
from ferrocast.operators.skew import skew_aware_join
from ferrocast.plans.series import (
    filter_economic_series,
    build_indicator_series,
    latest_actuals,
    aggregate_output_by_year,
    compute_yearly_log_growth,
)
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.storage.layers import GOLD
from ferrocast.storage.scratch import stage
from ferrocast.storage.tables import Warehouse

log = logging.getLogger(__name__)

FEATURES = ("tracked_growth", "mean_growth", "has_indicators", "lacks_indicators")

# Smooth each series' tracking error with a prior equivalent to two years of 5% error.
_PRIOR_ERROR = 0.05
_PRIOR_YEARS = 2
# Halving a series' tracking error multiplies its weight by 2**6.
_WEIGHT_EXPONENT = 6
# A small ridge penalty keeps the system solvable with few or no training examples.
_RIDGE_PENALTY = 1e-3

_OUTPUT_GROWTH = "ln(try_divide(double(output[year]), double(output[year - 1])))"


def _tracking_weights(series: DataFrame, settings: Settings) -> DataFrame:
    """Compute a ``weight`` per series, higher the more closely it tracks the country's ``output`` growth."""
    error = when(
        col("miss") > settings.outage_growth, settings.outage_growth
    ).otherwise(col("miss"))
    smoothed_error = (
        or_zero(deterministic_sum(error)) + _PRIOR_YEARS * _PRIOR_ERROR
    ) / (count(error) + _PRIOR_YEARS)
    return (
        compute_yearly_log_growth(series, settings)
        .withColumn("miss", expr(f"abs(growth - {_OUTPUT_GROWTH})"))
        .groupBy(*SERIES_KEY)
        .agg(((_PRIOR_ERROR / smoothed_error) ** _WEIGHT_EXPONENT).alias("weight"))
    )


def build_growth_examples(
    sheet: DataFrame,
    train_actuals: DataFrame,
    last_label: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one row per reporting country and year with the ``FEATURES``, ``label`` and ``base_tons``.

    ``train_actuals`` must contain only the actuals available for training.
    """
    output = aggregate_output_by_year(train_actuals)
    series = build_indicator_series(filter_economic_series(sheet, settings), settings)
    weights = _tracking_weights(skew_aware_join(series, output, ["country"]), settings)
    growth, weight = col("growth"), col("weight")
    indicator_growth = (
        compute_yearly_log_growth(
            skew_aware_join(series, weights, SERIES_KEY, nulls_match=True), settings
        )
        .groupBy(*COUNTRY_YEAR)
        .agg(
            (deterministic_sum(weight * growth) / deterministic_sum(weight)).alias(
                "tracked"
            ),
            repeatable_mean(growth).alias("mean"),
        )
    )
    country_years = output.withColumn(
        "year", explode(lit(list(settings.years)))
    ).selectExpr(
        *COUNTRY_YEAR,
        f"output[{last_label}] AS base_tons",
        f"{_OUTPUT_GROWTH} AS label",
    )
    return country_years.join(indicator_growth, list(COUNTRY_YEAR), "left").select(
        *country_years.columns,
        or_zero("tracked").alias("tracked_growth"),
        or_zero("mean").alias("mean_growth"),
        col("mean").isNotNull().cast("double").alias("has_indicators"),
        col("mean").isNull().cast("double").alias("lacks_indicators"),
    )


def train(examples: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit the coefficients by least squares and return them as one row.

    The normal equations are summed exactly in one pass, so the model does not depend on how the
    examples are partitioned.
    """
    moment_exprs = [
        deterministic_sum(col(a) * col(b))
        for a, b in product(FEATURES, (*FEATURES, "label"))
    ]
    sums = (
        examples.where(F.abs("label") <= settings.outage_growth)
        .agg(*map(or_zero, moment_exprs))
        .first()
    )
    moments = np.reshape(sums, (len(FEATURES), -1))
    coefficients = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)), moments[:, -1]
    )
    coefficient_columns = (
        lit(value).alias(name) for name, value in zip(FEATURES, coefficients.tolist())
    )
    return examples.sparkSession.range(1, numPartitions=1).select(*coefficient_columns)


def project_tonnage(
    examples: DataFrame, model: DataFrame, last_label: int
) -> DataFrame:
    """Compound predicted yearly growth from each country's tonnage in the last labelled year, if positive."""
    growth = sum(
        col(name) * coefficient for name, coefficient in model.first().asDict().items()
    )
    growth_factor = exp(
        F.sum(growth).over(Window.partitionBy("country").orderBy("year"))
    )
    return examples.where(f"base_tons > 0 AND year > {last_label}").select(
        *COUNTRY_YEAR,
        "base_tons",
        (col("base_tons") * growth_factor).alias("predicted_tons"),
    )


def held_out_error(predictions: DataFrame) -> DataFrame:
    """Compute the median relative error of the model and a no-change baseline on rows with positive actuals."""
    return predictions.where("actual_tons > 0").selectExpr(
        "count(*) AS held_out_rows",
        "percentile_approx(abs(predicted_tons / actual_tons - 1), 0.5, 1000) AS model_error",
        "percentile_approx(abs(double(base_tons) / actual_tons - 1), 0.5, 1000) AS baseline_error",
    )


def pooled_growth_model(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    last_label: int = 2019,
) -> DataFrame:
    """Train a pooled model on all countries' output up to ``last_label`` and predict later years.

    Materializes the model, its predictions, and the held-out error of both the model and the baseline.
    """
    inputs = Inputs.of(spark, data)
    warehouse = Warehouse(spark, output)
    actuals = latest_actuals(inputs.steel_actuals, settings)
    train_actuals = actuals.where(col("year") <= last_label)
    examples = stage(
        build_growth_examples(
            inputs.indicator_sheet, train_actuals, last_label, settings
        )
    )
    coefficients = train(examples, settings)
    model = warehouse.materialize(
        coefficients, GOLD, "pooled_growth_model", "Coefficients of yearly log growth"
    )

    actual_tons = actuals.select(*COUNTRY_YEAR, col(TONS).alias("actual_tons"))
    predictions = project_tonnage(examples, model, last_label).join(
        actual_tons, list(COUNTRY_YEAR), "left"
    )
    forecast = warehouse.materialize(
        predictions, GOLD, "pooled_growth_forecast", "The pooled model's predictions"
    )
    metrics = warehouse.materialize(
        held_out_error(forecast),
        GOLD,
        "pooled_growth_error",
        "Its error on held-out years",
    )
    log.info("Pooled growth model: %s", metrics.first().asDict())
    return forecast
