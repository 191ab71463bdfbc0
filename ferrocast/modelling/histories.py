"""Univariate forecasts from a country's reported history, used when no suitable indicator exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    exp,
    explode,
    expr,
    lit,
    log,
    map_keys,
    sequence,
    size,
    struct,
    transform,
)

from ferrocast.columns import TONS
from ferrocast.functions.arithmetic import divide_if_positive
from ferrocast.functions.regression import fit_line, predict
from ferrocast.operators.joins import exclude_keys
from ferrocast.operators.projections import with_pushdown_barrier
from ferrocast.plans.facts import compute_modeled_extremes
from ferrocast.plans.series import latest_actuals, aggregate_output_by_year
from ferrocast.plans.silver import clean_model_params
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source

MIN_YEARS = 5
DAMPING = 0.9
SMOOTHING_WEIGHTS = (0.2, 0.4, 0.6, 0.8)


def _explode_forecast_years(histories: DataFrame, settings: Settings) -> DataFrame:
    """Explode each row into one row per ``year`` of the horizon after its ``last_year``."""
    last_year = col("last_year")
    forecast_years = sequence(last_year + 1, lit(settings.last_year))
    return histories.where(last_year < settings.last_year).withColumn(
        "year", explode(forecast_years)
    )


def _smooth_damped_trend(tons: Column, weights: Column) -> Column:
    """Apply damped-trend exponential smoothing to an array. The result sorts by squared error, then by weights."""
    alpha, beta = weights["alpha"], weights["beta"]

    def make_state(squared_error: Column, level: Column, trend: Column) -> Column:
        fields = {
            "squared_error": squared_error,
            "alpha": alpha,
            "beta": beta,
            "level": level,
            "trend": trend,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def update_state(state: Column, actual: Column) -> Column:
        damped_trend = DAMPING * state["trend"]
        predicted = state["level"] + damped_trend
        error = actual - predicted
        return make_state(
            state["squared_error"] + error * error,
            predicted + alpha * error,
            damped_trend + alpha * beta * error,
        )

    return aggregate(
        F.slice(tons, 2, size(tons)),
        make_state(lit(0.0), tons[0], lit(0.0)),
        update_state,
    )


def smoothed_fallback_forecast(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast countries without a modeled forecast by damped-trend smoothing of their reported output.

    Only the latest run of consecutive years is used. Each country's smoothing weights are chosen by
    grid search to minimize the one-step-ahead squared error over that run.
    """
    inputs = Inputs.of(spark, data)
    modeled = compute_modeled_extremes(
        inputs.indicator_sheet,
        clean_model_params(inputs.model_sheet, settings),
        settings,
    )
    unmodeled = exclude_keys(
        aggregate_output_by_year(latest_actuals(inputs.steel_actuals, settings)),
        [modeled],
        ["country"],
    )
    # A year is in the latest consecutive run if the number of later entries equals its distance from last_year.
    last_run = expr(
        "filter(map_entries(output), (e, i) -> last_year - e.key = size(output) - 1 - i).value"
    )
    histories = (
        unmodeled.withColumn("last_year", array_max(map_keys("output")))
        .withColumn("run", last_run.cast("array<double>"))
        .where(size("run") >= MIN_YEARS)
    )
    param_grid = ", ".join(
        f"struct({a}D AS alpha, {b}D AS beta)"
        for a in SMOOTHING_WEIGHTS
        for b in SMOOTHING_WEIGHTS
    )
    best_fit = array_min(
        transform(
            expr(f"array({param_grid})"),
            lambda weights: _smooth_damped_trend(col("run"), weights),
        )
    )
    trend_multiplier = (
        DAMPING * (1 - DAMPING ** (col("year") - col("last_year"))) / (1 - DAMPING)
    )
    return _explode_forecast_years(
        with_pushdown_barrier(histories, "fit", best_fit), settings
    ).select(
        "country",
        "year",
        "fit.alpha",
        "fit.beta",
        (col("fit.level") + col("fit.trend") * trend_multiplier).alias(TONS),
    )


def eaf_adoption_curves(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project each country's electric arc furnace (EAF) share along a logistic curve, fitted linearly in log-odds."""
    eaf_tons = col("eaf_tons_thousands")
    curves = (
        latest_actuals(Inputs.of(spark, data).steel_actuals, settings)
        .where((eaf_tons > 0) & (eaf_tons < col(TONS)))
        .withColumn("log_odds", log(divide_if_positive(eaf_tons, col(TONS) - eaf_tons)))
        .groupBy("country")
        .agg(
            fit_line(col("year"), col("log_odds")).alias("line"),
            F.max("year").alias("last_year"),
        )
        .where(col("line.points") >= MIN_YEARS)
    )
    eaf_share = 1 / (1 + exp(-predict(col("line"), col("year"))))
    projected = _explode_forecast_years(curves, settings)
    return projected.select(
        "country", "year", "line.points", eaf_share.alias("eaf_ratio")
    )
