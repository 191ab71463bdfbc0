"""Fit and evaluate the per-country linear models that the parameter sheet supplies as fixed coefficients.

A model's observations are the years with both an indicator value (x) and a reported output (y). There is
at most one per year, so a model's group or window partition is bounded by the horizon length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lag,
    min_by,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
    when,
)

from ferrocast.columns import MODEL_KEY, SERIES_KEY
from ferrocast.functions.regression import fit_line, predict
from ferrocast.modelling.huber import fit_huber_lines
from ferrocast.operators.filters import require_values
from ferrocast.operators.measures import route_by_correlation
from ferrocast.operators.skew import skew_aware_join
from ferrocast.plans import gold, silver
from ferrocast.plans.series import (
    filter_economic_series,
    build_indicator_series,
    latest_actuals,
    aggregate_output_by_year,
    explode_series_years,
)
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.storage.layers import GOLD
from ferrocast.storage.tables import Warehouse

MIN_POINTS = 8

_MODEL_KEY_EXPRS = ("country", "indicator AS indicator_used")
_HAS_ACTUAL = "y IS NOT NULL"
_HAS_FIT = f"line.points >= {MIN_POINTS} AND line.slope IS NOT NULL"


def _fit_regression(window: WindowSpec | None = None) -> Column:
    return fit_line(col("x"), col("y"), window).alias("line")


def _join_actuals(series: DataFrame, inputs: Inputs, settings: Settings) -> DataFrame:
    """Return one row per series and year, with its value ``x`` and the country's reported output ``y``, if any.

    The join runs before the explode, so it shuffles one row per series rather than one per year.
    """
    actuals = aggregate_output_by_year(latest_actuals(inputs.steel_actuals, settings))
    return explode_series_years(
        skew_aware_join(series, actuals, ["country"]), settings
    ).selectExpr(
        "*",
        "output[year] AS actual_tons",
        "double(value) AS x",
        "double(actual_tons) AS y",
    )


def build_model_observations(
    inputs: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build yearly observations for every country and indicator in the parameter sheet, on either forecast route."""
    predictors = gold.filter_predictor_series(
        inputs.indicator_sheet, silver.named_rows(inputs.model_sheet)
    )
    return _join_actuals(
        build_indicator_series(predictors, settings, MODEL_KEY), inputs, settings
    )


def fit_country_models(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit and store each country's slope, intercept and correlation from its reported output."""
    models = (
        build_model_observations(Inputs.of(spark, data), settings)
        .groupBy(*MODEL_KEY)
        .agg(_fit_regression())
        .where(_HAS_FIT)
        .selectExpr(
            *_MODEL_KEY_EXPRS,
            "line.points",
            "line.slope",
            "line.intercept",
            "line.correlation",
        )
    )
    description = (
        "Least-squares lines of reported output on each country's chosen indicator"
    )
    return Warehouse(spark, output).materialize(
        models, GOLD, "fitted_model_params", description
    )


def select_best_indicator(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Propose a new parameter sheet using the series most correlated with each country's reported output.

    Correlations are rounded to nine decimals so floating-point noise cannot affect the ranking; ties go
    to the smallest indicator and sector.
    """
    inputs = Inputs.of(spark, data)
    series = build_indicator_series(
        filter_economic_series(inputs.indicator_sheet, settings), settings
    )
    sort_key = struct(-col("corr"), "indicator", col("sector").isNull(), "sector")
    best_series = (
        _join_actuals(series, inputs, settings)
        .where(_HAS_ACTUAL)
        .groupBy(*SERIES_KEY)
        .agg(_fit_regression())
        .where(f"{_HAS_FIT} AND line.correlation IS NOT NULL")
        .withColumn("corr", F.round("line.correlation", 9))
        .groupBy("country")
        .agg(
            min_by(struct("indicator", "sector", "corr", "line"), sort_key).alias(
                "best"
            ),
            count("*").alias("candidates"),
        )
    )
    proposed_params = route_by_correlation(
        best_series, settings.correlation_threshold, "best.corr"
    ).selectExpr(
        "country",
        "best.indicator AS indicator_used",
        "best.sector",
        "candidates",
        *(
            f"best.line.{name}"
            for name in ("points", "correlation", "slope", "intercept")
        ),
        "primary_indicator",
    )
    description = "The best-correlated series of each country, with its fitted line"
    return Warehouse(spark, output).materialize(
        proposed_params, GOLD, "proposed_model_params", description
    )


def backtest_country_models(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest each reported year using a fit on earlier years only, with the previous actual as a naive baseline."""
    year_window = Window.partitionBy(*MODEL_KEY).orderBy("year")
    expanding_fit = _fit_regression(
        year_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        build_model_observations(Inputs.of(spark, data), settings)
        .where(_HAS_ACTUAL)
        .select(
            "*", expanding_fit, lag("actual_tons").over(year_window).alias("naive_tons")
        )
        .where(_HAS_FIT)
        .withColumn("predicted_tons", predict(col("line"), col("x")))
        .selectExpr(
            *_MODEL_KEY_EXPRS,
            "year",
            "line.points AS training_points",
            "predicted_tons",
            "actual_tons",
            "naive_tons",
        )
    )


def forecast_intervals(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast past each refitted model's last observation, with a prediction interval of two standard errors."""
    model_window = Window.partitionBy(*MODEL_KEY)
    line = col("line")
    x = col("x")
    y = col("y")
    n = col("line.points")
    variance = F.sum((y - col("predicted_tons")) ** 2).over(model_window) / (n - 2)
    last_observed_year = F.max(when(y.isNotNull(), col("year"))).over(model_window)
    return (
        build_model_observations(Inputs.of(spark, data), settings)
        .select(
            "*", _fit_regression(model_window), last_observed_year.alias("last_point")
        )
        .where(_HAS_FIT)
        .withColumn("predicted_tons", predict(line, x))
        .withColumn(
            "standard_error",
            sqrt(variance * (1 + 1 / n + (x - line["mean_x"]) ** 2 / line["spread_x"])),
        )
        .where("year > last_point")
        .selectExpr(
            *_MODEL_KEY_EXPRS,
            "year",
            "predicted_tons",
            "standard_error",
            "predicted_tons - 2 * standard_error AS lower_tons",
            "predicted_tons + 2 * standard_error AS upper_tons",
        )
    )


def robust_country_models(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit the country models with Huber loss to downweight outliers such as misplaced decimals and outage years."""
    huber_udf = pandas_udf(
        fit_huber_lines, "delta double, slope double, intercept double, loss double"
    )
    return (
        build_model_observations(Inputs.of(spark, data), settings)
        .where(_HAS_ACTUAL)
        .groupBy(*MODEL_KEY)
        .agg(
            _fit_regression(),
            sort_array(collect_list(struct("year", "x", "y"))).alias("history"),
        )
        .where(_HAS_FIT)
        .withColumn("robust", huber_udf("history.x", "history.y"))
        .selectExpr(*_MODEL_KEY_EXPRS, "line.points", "robust.*")
    )


def model_drift(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift by comparing each model in the parameter sheet with a refitted one.

    ``stated_error`` and ``refit_error`` are root-mean-square errors against reported output, in
    thousands of tonnes. ``refit_route`` is the forecast route that the refitted correlation would select.
    """
    inputs = Inputs.of(spark, data)
    stated_params = require_values(
        silver.clean_model_params(inputs.model_sheet, settings), ["slope", "intercept"]
    ).selectExpr(
        "country",
        "indicator_used AS indicator",
        "slope AS stated_slope",
        "intercept AS stated_intercept",
        "primary_indicator AS stated_route",
    )
    line = col("line")
    fits = (
        build_model_observations(inputs, settings)
        .where(_HAS_ACTUAL)
        .select("*", _fit_regression(Window.partitionBy(*MODEL_KEY)))
        .where(_HAS_FIT)
        .groupBy(*MODEL_KEY, "line")
        .agg(avg((col("y") - predict(line, col("x"))) ** 2).alias("least_squares"))
        .withColumn("corr", F.round(line["correlation"], 9))
    )
    # A line's excess MSE over the least-squares fit follows from its offset at the mean and its slope difference,
    # so the stated parameters do not need to be joined to the observations.
    slope_diff = col("stated_slope") - line["slope"]
    offset = slope_diff * line["mean_x"] + col("stated_intercept") - line["intercept"]
    excess_mse = offset**2 + slope_diff**2 * line["spread_x"] / line["points"]
    return (
        skew_aware_join(
            stated_params.distinct(),
            route_by_correlation(fits, settings.correlation_threshold),
            MODEL_KEY,
        )
        .withColumn("stated_error", sqrt(col("least_squares") + excess_mse))
        .selectExpr(
            *_MODEL_KEY_EXPRS,
            "line.points",
            *(f"stated_{name}" for name in ("slope", "intercept", "route", "error")),
            "line.slope AS refit_slope",
            "line.intercept AS refit_intercept",
            "primary_indicator AS refit_route",
            "sqrt(least_squares) AS refit_error",
        )
    )
