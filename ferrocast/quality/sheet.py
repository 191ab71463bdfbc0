"""Data quality checks for the indicator sheet: data dropped by cleaning and anomalies that remain."""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    forall,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from ferrocast.columns import MODEL_KEY, SERIES_KEY, TOTAL_TYPE
from ferrocast.functions.arithmetic import or_zero, sum_amount
from ferrocast.functions.cells import (
    INDICATOR_ERROR_TOKENS,
    is_empty,
    parse_noisy_number,
    parse_number,
    remove_substring,
)
from ferrocast.functions.labels import extract_label_prefix
from ferrocast.operators.filters import require_values
from ferrocast.operators.joins import keep_keys
from ferrocast.operators.projections import with_pushdown_barrier
from ferrocast.operators.reshape import unpivot_years
from ferrocast.plans import silver
from ferrocast.plans.series import (
    horizon_cells,
    build_indicator_series,
    explode_series_years,
)
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.storage.scratch import stage


def dropped_sheet_rows(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the sheet rows dropped by cleaning, by location and first matching reason."""
    location = col("location")
    country = extract_label_prefix(location, ":")
    reason = (
        when(is_empty(country), "no_location")
        .when(
            reduce(operator.or_, map(location.like, silver.SEPARATOR_PATTERNS)),
            "separator",
        )
        .when(location.like(silver.HASH_PATTERN), "hash")
        .when(
            location.isin(silver.CHECK_ROW, silver.SECTION_TITLE)
            | (country == silver.WORLD_TOTAL),
            "sentinel",
        )
        .when(
            forall(
                horizon_cells(settings), lambda cell: parse_noisy_number(cell).isNull()
            ),
            "no_values",
        )
    )
    dropped = require_values(
        with_pushdown_barrier(Inputs.of(spark, data).indicator_sheet, "reason", reason),
        ["reason"],
    )
    return dropped.groupBy("location", "reason").agg(count("*").alias("row_count"))


def _read_cells(sheet: DataFrame, settings: Settings) -> DataFrame:
    """Unpivot the country rows over the horizon into ``source``, ``year``, ``cell`` and a ``has_value`` flag."""
    cells = unpivot_years(
        silver.filter_country_series(sheet), ["source"], settings.years
    )
    return cells.withColumn("has_value", parse_noisy_number(col("cell")).isNotNull())


def cell_error_profile(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the valid, empty, error-token and other unparseable cells per source and year."""
    cell = col("cell")
    return (
        _read_cells(Inputs.of(spark, data).indicator_sheet, settings)
        .groupBy("source", "year")
        .agg(
            count("*").alias("cells"),
            count_if("has_value").alias("valued_cells"),
            count_if(is_empty(cell)).alias("empty_cells"),
            count_if(cell.isin(*INDICATOR_ERROR_TOKENS) & ~is_empty(cell)).alias(
                "error_cells"
            ),
        )
        .withColumn(
            "unreadable_cells", expr("cells - valued_cells - empty_cells - error_cells")
        )
    )


def frequent_bad_cells(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS, one_in: int = 100
) -> DataFrame:
    """Find the values that account for at least ``1 / one_in`` of the non-null, unparseable cells.

    ``listed`` is false for values that are not yet known error tokens. Map-side aggregation combines
    frequent values before the shuffle, so the counts are exact and about as cheap as an approximation.
    """
    counts = (
        _read_cells(Inputs.of(spark, data).indicator_sheet, settings)
        .where("cell IS NOT NULL AND NOT has_value")
        .groupBy(col("cell").alias("cell_text"))
        .agg(count("*").alias("approx_count"))
    )
    total_bad_cells = counts.agg(F.sum("approx_count")).scalar()
    frequent_values = counts.where(col("approx_count") * one_in >= total_bad_cells)
    return frequent_values.withColumn(
        "listed", col("cell_text").isin(*INDICATOR_ERROR_TOKENS)
    )


def eaf_series_audit(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag electric arc furnace (EAF) share series that are likely misclassified or parsed incorrectly.

    A series is flagged if a share is outside 0-100, if a '%' sign makes cells unparseable, if all shares
    look like fractions, or if a one-word keyword only matched inside another word ('Seafood').
    """
    series = silver.filter_eaf_series(Inputs.of(spark, data).positional_sheet, settings)
    cell, percent = col("cell"), col("percent")
    cells = unpivot_years(series, MODEL_KEY, settings.years).withColumn(
        "percent", parse_number(cell)
    )
    keyword_pattern = "(?iu)" + "|".join(
        (
            re.escape(keyword)
            if " " in keyword
            else f"(?-i:(?<![A-Za-z])){re.escape(keyword)}(?-i:(?![A-Za-z]))"
        )
        for keyword in settings.eaf_keywords
    )
    looks_fractional = (
        (F.min(percent) >= 0) & (F.max(percent) <= 1) & (F.max(percent) > 0)
    )
    return (
        cells.groupBy(*MODEL_KEY)
        .agg(
            count(percent).alias("ratio_cells"),
            count_if(~percent.between(0, 100)).alias("out_of_range_cells"),
            count_if(
                cell.contains("%")
                & parse_number(remove_substring(cell, "%")).isNotNull()
            ).alias("lost_percent_cells"),
            coalesce(looks_fractional, lit(False)).alias("looks_fractional"),
        )
        .withColumn("false_match", ~col("indicator").rlike(keyword_pattern))
        .where(
            "out_of_range_cells > 0 OR lost_percent_cells > 0 OR looks_fractional OR false_match"
        )
    )


def world_total_reconciliation(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the sheet's stated world totals against the sums of the cleaned country values."""
    inputs = Inputs.of(spark, data)
    world_rows = inputs.indicator_sheet.where(col("location") == silver.WORLD_TOTAL)
    stated_totals = stage(
        silver.unpivot_yearly_values(
            require_values(world_rows, ["indicator"]), settings
        )
        .groupBy("indicator", "year")
        .agg(sum_amount("value").alias("stated_total"))
    )
    matched_rows = keep_keys(inputs.indicator_sheet, stated_totals, ["indicator"])
    computed_totals = (
        explode_series_years(
            build_indicator_series(matched_rows, settings, MODEL_KEY, combine="sum"),
            settings,
        )
        .groupBy("indicator", "year")
        .agg(sum_amount("value").alias("country_total"), count("*").alias("countries"))
    )
    difference = or_zero("country_total") - col("stated_total")
    return stated_totals.join(
        computed_totals, ["indicator", "year"], "left"
    ).withColumns(
        {
            "country_total": or_zero("country_total"),
            "countries": or_zero("countries"),
            "gap": difference.cast(TOTAL_TYPE),
            "gap_share": try_divide(
                difference.cast("double"), col("stated_total").cast("double")
            ),
        }
    )


def indicator_spikes(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS, factor: int = 3
) -> DataFrame:
    """Detect single-year spikes and dips, such as misplaced decimal points, before they affect the forecast.

    A value is flagged if it is more than ``factor`` times larger, or smaller, than the values of both
    adjacent calendar years. Both adjacent values must be positive.
    """
    value = col("value")
    adjacent_columns = ("value_before", "value_after")
    adjacent_max = greatest(*adjacent_columns)
    adjacent_min = least(*adjacent_columns)
    direction = when(value > adjacent_max * factor, "up").when(
        value * factor < adjacent_min, "down"
    )
    return (
        explode_series_years(
            build_indicator_series(Inputs.of(spark, data).indicator_sheet, settings),
            settings,
        )
        .where(
            "year_before = year - 1 AND year_after = year + 1 AND value_before > 0 AND value_after > 0"
        )
        .select(
            *SERIES_KEY,
            "year",
            "value",
            *adjacent_columns,
            direction.alias("direction"),
        )
        .where("direction IS NOT NULL")
    )
