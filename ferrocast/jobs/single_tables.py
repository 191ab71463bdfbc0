"""Jobs that rebuild each of the nine tables individually.

Each job overwrites its table in ``output`` and returns the stored rows. Upstream tables that it reads
more than once are materialized first; the others are computed in the same Spark plan. Like a full
build, these jobs start from the imports, without any merged edits or releases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrocast.jobs.build import Build
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Source

_PRE_SPLIT_TABLES = ("clean_eaf_ratios", "forecast_modeled")
# The dashboard and the minimal set of upstream tables that must be materialized for it.
DASHBOARD_TABLES = (
    *_PRE_SPLIT_TABLES,
    "crude_steel_forecast",
    "bof_eaf_forecast",
    "global_steel_dashboard",
)


def _rebuild_tables(build: Build, *table_names: str) -> DataFrame:
    build.run(table_names)
    return build.read(table_names[-1])


def clean_indicators(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean and unpivot the raw indicator sheet to one row per series and year with a parseable value."""
    return _rebuild_tables(Build.at(spark, data, output, settings), "clean_indicators")


def clean_model_params(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse each country's regression parameters and route it to its model or to the fallback."""
    return _rebuild_tables(
        Build.at(spark, data, output, settings), "clean_model_params"
    )


def clean_eaf_ratios(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract the yearly electric arc furnace shares from the indicator sheet."""
    return _rebuild_tables(Build.at(spark, data, output, settings), "clean_eaf_ratios")


def forecast_modeled(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast crude steel from the selected indicator for each country with a well-correlated model."""
    return _rebuild_tables(Build.at(spark, data, output, settings), "forecast_modeled")


def forecast_fallback(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Generate a placeholder forecast for each country flagged for the fallback."""
    return _rebuild_tables(Build.at(spark, data, output, settings), "forecast_fallback")


def crude_steel_forecast(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select the forecast for each country and year by precedence: override, model, then placeholder."""
    return _rebuild_tables(
        Build.at(spark, data, output, settings),
        "forecast_modeled",
        "crude_steel_forecast",
    )


def bof_eaf_forecast(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the forecast between basic oxygen and electric arc furnaces."""
    return _rebuild_tables(
        Build.at(spark, data, output, settings), *_PRE_SPLIT_TABLES, "bof_eaf_forecast"
    )


def raw_material_demand(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Derive the demand for iron ore, coking coal and scrap from the furnace split."""
    return _rebuild_tables(
        Build.at(spark, data, output, settings),
        *_PRE_SPLIT_TABLES,
        "raw_material_demand",
    )


def global_steel_dashboard(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish forecast, furnace split, material demand, region and growth by country and year."""
    build = Build.at(spark, data, output, settings)
    build.run(DASHBOARD_TABLES)
    return build.dashboard()
