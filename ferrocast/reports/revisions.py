"""Reports on how the inputs and the resulting forecast changed over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, posexplode, size, when

from ferrocast.columns import COUNTRY_YEAR, OVERRIDE, RAW_SERIES_KEY, TONS
from ferrocast.functions.times import utc_date
from ferrocast.operators.filters import require_values
from ferrocast.operators.joins import attach_region
from ferrocast.operators.ordering import with_adjacent
from ferrocast.plans import gold, silver
from ferrocast.plans.changes import EDITS, RELEASES
from ferrocast.plans.facts import (
    demand_totals,
    build_facts,
    aggregate_candidates,
    score_extremes,
)
from ferrocast.plans.series import horizon_values
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.storage.layers import MARTS
from ferrocast.storage.scratch import stage
from ferrocast.storage.tables import Warehouse

QUARTER_STARTS = (
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
    date(2025, 1, 1),
)


def build_fact_snapshots(
    inputs: Inputs,
    first_snapshot: Column,
    num_snapshots: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the facts for ``num_snapshots`` successive input snapshots, indexed from 0 in ``snapshot``.

    ``first_snapshot`` is the index of the first snapshot that includes a release or edit. The sheet is read
    once, and each version of a series is parsed and scored once, regardless of how many snapshots include it.
    """
    params = silver.clean_model_params(inputs.model_sheet, settings)
    baseline, releases = (
        gold.filter_forecast_series(df, params, settings)
        for df in (inputs.indicator_sheet, inputs.indicator_releases)
    )
    versioned_sheet = stage(
        RELEASES.timeline(baseline, releases, first_snapshot, num_snapshots)
    )
    versioned_inputs = (
        EDITS.timeline(
            inputs.analyst_overrides,
            inputs.override_edits,
            first_snapshot,
            num_snapshots,
        ),
        score_extremes(versioned_sheet, params, settings, by=["since", "until"]),
        gold.forecast_fallback(params, settings).withColumns(
            {"since": lit(0), "until": lit(num_snapshots)}
        ),
        silver.clean_eaf_ratios(versioned_sheet, settings),
    )
    snapshot_index = F.expr("explode(sequence(since, until - 1))")
    snapshots = (df.withColumn("snapshot", snapshot_index) for df in versioned_inputs)
    return build_facts(
        aggregate_candidates(*snapshots, settings, by=["snapshot"]), settings
    )


def forecast_diff(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the country-years added, removed or changed by merging all releases and edits."""
    compared_columns = {
        "tons": TONS,
        "eaf_ratio": "eaf_ratio",
        "method": "forecast_method",
    }
    pivot_exprs = {
        f"{prefix}_{name}": F.max(when(col("snapshot") == snapshot, col(column)))
        for name, column in compared_columns.items()
        for snapshot, prefix in enumerate(("old", "new"))
    }
    change_kind = (
        when(col("old_tons").isNull(), "added")
        .when(col("new_tons").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        build_fact_snapshots(Inputs.of(spark, data), lit(1), 2, settings)
        .groupBy(*COUNTRY_YEAR)
        .agg(*(expr.alias(name) for name, expr in pivot_exprs.items()))
        .where(
            " OR ".join(
                f"old_{name} IS DISTINCT FROM new_{name}" for name in compared_columns
            )
        )
        .select(*COUNTRY_YEAR, change_kind.alias("change_kind"), *pivot_exprs)
    )


def forecast_vintages(
    spark: SparkSession,
    data: Source,
    settings: Settings = DEFAULTS,
    as_of: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Reconstruct the regional forecast as of each date, using only data received before that date (UTC)."""
    inputs = Inputs.of(spark, data)
    as_of_dates = lit(sorted(set(as_of)))
    first_snapshot = size(
        F.filter(as_of_dates, lambda as_of_date: as_of_date <= utc_date("received_at"))
    )
    return (
        attach_region(
            build_fact_snapshots(inputs, first_snapshot, len(set(as_of)), settings),
            inputs.country_regions,
        )
        .groupBy(as_of_dates[col("snapshot")].alias("as_of"), "region", "year")
        .agg(
            count("*").alias("countries"),
            count_if(col("forecast_method") == OVERRIDE).alias("override_countries"),
            *demand_totals(),
        )
    )


def indicator_revisions(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the values that each release revises, adds or removes relative to the series' previous release."""
    raw_releases = Inputs.of(spark, data).indicator_releases.withColumn(
        "typed_sector", col("sector")
    )
    releases = (
        silver.filter_country_series(raw_releases)
        .withColumn("sector", col("typed_sector"))
        .select(
            *RAW_SERIES_KEY, *RELEASES.order, horizon_values(settings).alias("figures")
        )
        .distinct()
    )
    return (
        with_adjacent(
            releases, RAW_SERIES_KEY, RELEASES.order, ["release_id", "figures"]
        )
        .where("adjacent IS NOT NULL")
        .select("*", posexplode("figures").alias("position", "new_value"))
        .selectExpr(
            "release_id",
            f"position + {settings.first_year} AS year",
            "adjacent.release_id AS previous_release_id",
            *RAW_SERIES_KEY,
            "adjacent.figures[position] AS old_value",
            "new_value",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def override_history(
    spark: SparkSession, data: Source, output: str | None = None
) -> DataFrame:
    """Materialize the SCD Type 2 history of edited overrides, with each value's validity period and analyst.

    ``valid_to`` is exclusive, and null for the current value.
    """
    audit_columns = ["edit_id", *COUNTRY_YEAR, TONS, "analyst_id"]
    edits = (
        EDITS.usable(Inputs.of(spark, data).override_edits)
        .select(*audit_columns, "edited_at")
        .distinct()
    )
    periods = with_adjacent(
        edits, COUNTRY_YEAR, EDITS.order, ["edited_at"], following=True
    )
    history = require_values(periods, [TONS]).selectExpr(
        *audit_columns, "edited_at AS valid_from", "adjacent.edited_at AS valid_to"
    )
    description = "The periods in which each edited override held"
    return Warehouse(spark, output).materialize(
        history, MARTS, "override_history", description
    )
