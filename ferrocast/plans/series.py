"""Yearly time series stored as one row per series.

A series has at most one value per horizon year, so it fits in a small array. Its labels are then
shuffled once instead of once per year, and adjacent years can be accessed without a window function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    explode,
    expr,
    log,
    map_from_entries,
    max_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from ferrocast.columns import COUNTRY_YEAR, SERIES_KEY, TONS
from ferrocast.functions.arithmetic import divide_if_positive
from ferrocast.functions.cells import parse_noisy_number
from ferrocast.functions.labels import contains_any_keyword
from ferrocast.operators.filters import require_values
from ferrocast.operators.reshape import year_column
from ferrocast.plans.gold import filter_tonnages_in_horizon
from ferrocast.plans.silver import filter_country_series
from ferrocast.settings import DEFAULTS, Settings


def horizon_cells(settings: Settings = DEFAULTS) -> Column:
    """Return a wide row's raw cells as an array with one element per horizon year."""
    return expr(f"array({', '.join(map(year_column, settings.years))})")


def horizon_values(settings: Settings = DEFAULTS) -> Column:
    """Parse the horizon cells into a numeric array, with null for missing or unparseable cells."""
    return transform(horizon_cells(settings), lambda cell: parse_noisy_number(cell))


def build_indicator_series(
    sheet: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = SERIES_KEY,
    combine: str = "min",
) -> DataFrame:
    """Build one row per series with ``figures`` (a value per horizon year) and ``stated`` (the non-null years).

    Duplicate rows for a series are merged per year with the ``combine`` aggregate function, ``min`` by
    default. ``nace_code`` is the minimum across rows with at least one non-null value.
    """
    parsed_df = filter_country_series(sheet).select(
        *keys, "nace_code", horizon_values(settings).alias("cells")
    )
    value_exprs = {
        year: f"{combine}(cells[{index}])" for index, year in enumerate(settings.years)
    }
    year_exprs = (
        f"nvl2({value_expr}, {year}, 0)" for year, value_expr in value_exprs.items()
    )
    return parsed_df.groupBy(*keys).agg(
        F.min(when(array_max("cells").isNotNull(), col("nace_code"))).alias(
            "nace_code"
        ),
        expr(f"array({', '.join(value_exprs.values())}) AS figures"),
        expr(f"array_remove(array({', '.join(year_exprs)}), 0) AS stated"),
    )


def explode_series_years(
    series_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode each series into one row per ``year`` with a non-null ``value``.

    ``year_before``, ``value_before``, ``year_after`` and ``value_after`` hold the adjacent non-null observations.
    """
    exploded_df = series_df.select(
        "*", posexplode("stated").alias("position", "year")
    ).selectExpr(
        "*",
        "get(stated, position - 1) AS year_before",
        "get(stated, position + 1) AS year_after",
    )
    exprs = (
        f"figures[year{suffix} - {settings.first_year}] AS value{suffix}"
        for suffix in ("", "_before", "_after")
    )
    return exploded_df.selectExpr("* EXCEPT (figures, stated, position)", *exprs)


def compute_yearly_log_growth(
    series_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute annual log ``growth``, with one row per series and ``year``.

    Growth across a gap is spread evenly over its years. Changes by a factor beyond ``settings.typo_factor``
    are dropped as data entry errors, as are changes to or from a non-positive value.
    """
    return (
        explode_series_years(series_df, settings)
        .withColumn("factor", divide_if_positive("value", "value_before"))
        .where(col("factor").between(1 / settings.typo_factor, settings.typo_factor))
        .withColumn("growth", log("factor") / (col("year") - col("year_before")))
        .withColumn("year", explode(sequence(col("year_before") + 1, "year")))
    )


def latest_actuals(reports_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the latest reported output per country-year, with the report count in ``reports``."""
    record = struct(TONS, "eaf_tons_thousands", "report_id")
    return (
        require_values(filter_tonnages_in_horizon(reports_df, settings), ["country"])
        .groupBy(*COUNTRY_YEAR)
        .agg(
            max_by(record, struct("reported_at", "report_id")).alias("latest"),
            count("*").alias("reports"),
        )
        .select(*COUNTRY_YEAR, "latest.*", "reports")
    )


def collect_year_map(value_col: Column | str) -> Column:
    """Aggregate rows into a year-to-value map sorted by year. Requires at most one row per year."""
    return map_from_entries(sort_array(collect_list(struct("year", value_col))))


def aggregate_output_by_year(actuals_df: DataFrame) -> DataFrame:
    """Aggregate the latest actuals to one row per country, with ``output`` mapping year to crude tonnage."""
    return actuals_df.groupBy("country").agg(collect_year_map(TONS).alias("output"))


def filter_economic_series(
    sheet: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return candidate predictors of steel output: rows whose indicator is non-null and not an EAF share."""
    return sheet.where(~contains_any_keyword(col("indicator"), settings.eaf_keywords))
