"""Build the dashboard table consumed by reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from ferrocast.columns import (
    AMOUNT_TYPE,
    BOF,
    COUNTRY_YEAR,
    DEMAND_COLUMNS,
    EAF,
    FRACTION_TYPE,
    OTHER_REGION,
    TONS,
)
from ferrocast.operators.combinations import join_facts
from ferrocast.operators.filters import require_values
from ferrocast.operators.windows import absolute_change, relative_change, previous_value
from ferrocast.plans.gold import filter_tonnages_in_horizon
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.schemas import Schema

CHANGE = "year_on_year_change_tons"
GROWTH = "yoy_growth_rate"

DASHBOARD: Schema = {
    "country": "string",
    "region": "string",
    "year": "int",
    **dict.fromkeys((TONS, BOF, EAF), AMOUNT_TYPE),
    "eaf_ratio": FRACTION_TYPE,
    **dict.fromkeys(DEMAND_COLUMNS, AMOUNT_TYPE),
    "forecast_method": "string",
    CHANGE: AMOUNT_TYPE,
    GROWTH: "double",
}


def global_steel_dashboard(
    forecast: DataFrame,
    split: DataFrame,
    demand: DataFrame,
    regions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join each forecast to all split and demand rows for its country-year, adding region and growth.

    Change and growth compare each row with the previous row for its country, ordered by year and then
    by the measures. All rows that fan out from one forecast share its tonnage, so only the first can
    differ from its predecessor. That predecessor is the next smaller forecast for the same country-year,
    or else the maximum for the previous forecast year, which avoids sorting all of a country's rows.
    """
    valid_df = require_values(
        filter_tonnages_in_horizon(forecast, settings), ["country"]
    )
    lagged_df = valid_df.withColumn(
        "smaller_tons", previous_value(TONS, COUNTRY_YEAR, [TONS])
    )
    measure_dfs = [
        split.select(*COUNTRY_YEAR, BOF, EAF, "eaf_ratio"),
        demand.select(*COUNTRY_YEAR, *DEMAND_COLUMNS),
    ]
    previous_tons = when(
        col("first_match"), coalesce("smaller_tons", "earlier_tons")
    ).otherwise(col(TONS))
    return (
        join_facts(
            lagged_df,
            measure_dfs,
            COUNTRY_YEAR,
            unique=[_build_country_context(valid_df, regions, settings)],
        )
        .withColumns(
            {
                CHANGE: absolute_change(TONS, previous_tons),
                GROWTH: relative_change(TONS, previous_tons),
            }
        )
        .withColumnRenamed("method", "forecast_method")
        .select(*DASHBOARD)
    )


def _build_country_context(
    forecast: DataFrame, regions: DataFrame, settings: Settings
) -> DataFrame:
    """Return each country-year's ``region`` and ``earlier_tons``, the previous forecast year's maximum tonnage."""
    max_exprs = (
        f"struct({year} AS year, max(if(year = {year}, {TONS}, NULL)) AS tons)"
        for year in settings.years
    )
    return (
        forecast.groupBy("country")
        .agg(
            expr(
                f"filter(array({', '.join(max_exprs)}), entry -> entry.tons IS NOT NULL) AS years"
            )
        )
        # Both sides have one row per country, so a plain join has no skew and reuses the aggregation's shuffle.
        .join(regions, "country", "left")
        .fillna({"region": OTHER_REGION})
        .selectExpr("*", "posexplode(years.year) AS (position, year)")
        .selectExpr(
            *COUNTRY_YEAR, "region", "get(years, position - 1).tons AS earlier_tons"
        )
    )
