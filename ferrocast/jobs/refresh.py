"""Incrementally refresh the stored tables from changed inputs, without a full rebuild.

Countries are computed independently, so a refresh recomputes only the affected countries and
upserts their rows. Each refreshed table is tagged with the versions of the merged inputs that it
includes, and the next refresh resumes from those versions. A refresh therefore also recovers from
an interrupted run, and reapplies the merged changes after a full build.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ferrocast.columns import MODEL_KEY, SERIES_KEY
from ferrocast.jobs.build import TABLES, Build
from ferrocast.jobs.merges import MergedTable
from ferrocast.jobs.threads import run_concurrently
from ferrocast.operators.joins import keep_keys, keep_bloom_matches
from ferrocast.plans import gold, silver
from ferrocast.plans.changes import (
    EDITS,
    RELEASES,
    ChangeFeed,
    get_affected_countries,
    filter_series_by_country,
)
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source, StoredForecast
from ferrocast.storage.scratch import stage


def apply_edits(build: Build) -> None:
    """Merge the override edits and update the forecast, split, demand and dashboard tables."""
    overrides = MergedTable(build.warehouse, EDITS)
    version = overrides.catch_up(build.inputs)
    countries = stage(
        overrides.changed_rows(_get_completed_version(build, EDITS))
        .select("country")
        .distinct()
    )
    changed_sources = {
        "analyst_overrides": keep_keys(overrides.read(), countries, ["country"])
    }
    _refresh_downstream_tables(build, countries, changed_sources, {EDITS.name: version})


def apply_releases(build: Build) -> None:
    """Merge the indicator releases and update the seven tables that depend on the sheet."""
    merged_table = MergedTable(build.warehouse, RELEASES)
    version = merged_table.catch_up(build.inputs)
    run_concurrently(
        build.spark,
        lambda: _refresh_indicators(build, merged_table, version),
        lambda: _refresh_forecasts(build, merged_table, version),
    )


def with_stored_forecast(build: Build) -> Inputs:
    """Return report inputs that reflect the current warehouse state, including refreshes.

    Reports then read the small gold tables instead of the whole indicator sheet.
    """
    stored_tables = map(
        build.read, ("forecast_modeled", "forecast_fallback", "clean_eaf_ratios")
    )
    return build.inputs.replacing(
        StoredForecast(_get_active_overrides(build), *stored_tables)
    )


def _get_active_overrides(build: Build) -> DataFrame:
    version = build.table("crude_steel_forecast").tag(EDITS.name)
    return (
        MergedTable(build.warehouse, EDITS).read(version)
        if version
        else build.inputs.analyst_overrides
    )


def _get_completed_version(build: Build, feed: ChangeFeed) -> int | None:
    """Return the feed's merged version applied to the dashboard, which is the last table written."""
    return build.table("global_steel_dashboard").tag(feed.name)


def _refresh_indicators(build: Build, merged_table: MergedTable, version: int) -> None:
    """Refresh ``clean_indicators`` by series, since one country can account for much of the table."""
    table = build.table("clean_indicators")
    changed_rows = silver.filter_country_series(
        merged_table.changed_rows(table.tag(RELEASES.name))
    )
    series_keys = stage(changed_rows.select(*SERIES_KEY))
    sheet = merged_table.read(
        thin=lambda df: keep_bloom_matches(
            df, silver.cleaned_key_columns(SERIES_KEY), series_keys
        )
    )
    affected_rows = keep_keys(
        silver.filter_country_series(sheet), series_keys, SERIES_KEY, nulls_match=True
    )
    updates = silver.unpivot_yearly_values(affected_rows, build.settings).select(
        *silver.INDICATOR_COLUMNS
    )
    table.upsert(updates, clearing=series_keys, **{RELEASES.name: version})
    build.publish("clean_indicators")


def _refresh_forecasts(build: Build, merged_table: MergedTable, version: int) -> None:
    params = build.read("clean_model_params")
    settings = build.settings
    changed_rows = gold.filter_forecast_series(
        merged_table.changed_rows(_get_completed_version(build, RELEASES)),
        params,
        settings,
    )
    countries = stage(get_affected_countries(changed_rows))
    models = gold.filter_usable_models(keep_keys(params, countries, ["country"]))
    model_rows = merged_table.read(
        thin=lambda df: keep_bloom_matches(
            df, silver.cleaned_key_columns(MODEL_KEY), gold.get_model_keys(models)
        )
    )
    location_rows = merged_table.read(
        thin=lambda df: keep_bloom_matches(df, ["location"], countries)
    )
    predictors = gold.filter_predictor_series(
        filter_series_by_country(model_rows, countries, as_typed=False), models
    )
    changed_sources = {
        "clean_indicators": silver.clean_indicators(predictors, settings),
        "positional_sheet": filter_series_by_country(
            location_rows, countries, as_typed=True
        ),
    }
    _refresh_downstream_tables(
        build, countries, changed_sources, {RELEASES.name: version}
    )


def _refresh_downstream_tables(
    build: Build,
    countries: DataFrame,
    changed_sources: Mapping[str, DataFrame],
    version_tags: Mapping[str, int],
) -> None:
    """Recompute every table downstream of ``changed_sources`` for the given countries."""

    def read_unchanged(name: str) -> DataFrame:
        if name in TABLES:
            df = build.read(name)
        elif name == EDITS.target:
            df = _get_active_overrides(build)
        else:
            df = getattr(build.inputs, name)
        return keep_keys(df, countries, ["country"])

    refreshed = dict(changed_sources)
    for name, spec in TABLES.items():
        if refreshed.keys() & set(spec.reads):
            sources = [
                refreshed[source] if source in refreshed else read_unchanged(source)
                for source in spec.reads
            ]
            refreshed[name] = build.table(name).upsert(
                spec.plan(*sources, build.settings), countries, **version_tags
            )
            build.publish(name)


def rebuild_after_overrides(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the override edits to the stored tables and return the refreshed dashboard.

    Tables that are missing from ``output``, or were built from a different import, are built first.
    """
    build = Build.at(spark, data, output, settings)
    build.ensure()
    apply_edits(build)
    return build.dashboard()


def rebuild_after_releases(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the indicator releases to the stored tables and return the refreshed dashboard.

    Tables that are missing from ``output``, or were built from a different import, are built first.
    """
    build = Build.at(spark, data, output, settings)
    build.ensure()
    apply_releases(build)
    return build.dashboard()
