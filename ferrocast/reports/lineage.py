"""Data lineage from published figures back to their source sheet cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ferrocast.columns import COUNTRY_YEAR, MODELED, TONS
from ferrocast.operators.cleaning import clean_noisy_numbers, clean_shares
from ferrocast.operators.measures import score_linear_model
from ferrocast.operators.reshape import unpivot_years
from ferrocast.operators.skew import skew_aware_join, salted_join
from ferrocast.plans import gold, silver
from ferrocast.plans.facts import (
    build_facts,
    aggregate_candidates,
    score_extremes,
    stage_forecast_series,
)
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.storage.scratch import stage

_SERIES_TEXTS = ("location", "indicator", "sector", "source", "contact_email")
_MODEL_CELLS = {"slope_cell": "slope", "intercept_cell": "intercept"}


def _min_per_key(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``sort_columns`` (ascending, nulls last)."""
    min_struct = expr(
        "min(struct({}))".format(
            ", ".join(f"isnull({name}), {name}" for name in sort_columns)
        )
    )
    return (
        df.groupBy(*keys)
        .agg(min_struct.alias("best"))
        .select(*keys, *(f"best.{name}" for name in sort_columns))
    )


def _trace_tonnage_cells(
    sheet: DataFrame, scored: DataFrame, facts: DataFrame, settings: Settings
) -> DataFrame:
    """Return the source cells of each modeled fact.

    Only models that match the published tonnage are joined to all of that year's indicator values.
    """
    modeled = facts.where(col("forecast_method") == MODELED)
    matched_scores = skew_aware_join(
        scored, modeled, [*COUNTRY_YEAR, TONS], "left_semi"
    ).withColumnRenamed(TONS, "published")
    join_keys = [*COUNTRY_YEAR, "indicator"]
    models = _min_per_key(
        matched_scores,
        [*join_keys, *_MODEL_CELLS.values(), "published"],
        list(_MODEL_CELLS),
    )

    series = silver.filter_country_series(
        sheet.withColumn("typed_sector", col("sector"))
    )
    raw_series = series.withColumn("sector", col("typed_sector"))
    cells = unpivot_years(raw_series, ["country", *_SERIES_TEXTS], settings.years)
    values = clean_noisy_numbers(cells.withColumn("value", col("cell")), ["value"])
    scored_cells = score_linear_model(
        salted_join(
            values.withColumnRenamed("cell", "value_cell"), stage(models), join_keys
        )
    )
    matched_cells = scored_cells.where(col(TONS) == col("published"))
    return _min_per_key(
        matched_cells, COUNTRY_YEAR, [*_SERIES_TEXTS, "value_cell", *_MODEL_CELLS]
    )


def _trace_share_cells(
    sheet: DataFrame, facts: DataFrame, settings: Settings
) -> DataFrame:
    cells = unpivot_years(
        silver.filter_eaf_series(sheet, settings),
        ["country", "indicator", "source"],
        settings.years,
    )
    lineage_columns = {
        f"eaf_{name}": col(name) for name in ("indicator", "source", "cell")
    }
    matched_cells = skew_aware_join(
        clean_shares(cells.withColumns(lineage_columns), "cell"),
        facts,
        [*COUNTRY_YEAR, "eaf_ratio"],
        "left_semi",
    )
    return _min_per_key(matched_cells, COUNTRY_YEAR, list(lineage_columns))


def forecast_lineage(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each country-year's tonnage and EAF share to the raw cell values, with their source and contact.

    Only modeled tonnages have source cells. If several rows produce the same figure, ties are broken
    by the text columns in ascending order.
    """
    inputs = Inputs.of(spark, data)
    raw_params = inputs.model_sheet.withColumns(
        {name: col(column) for name, column in _MODEL_CELLS.items()}
    )
    params = silver.clean_model_params(raw_params, settings)
    sheet = stage_forecast_series(
        inputs, params, settings, labels=("sector", "source", "contact_email")
    )
    scored = score_extremes(sheet, params, settings)
    ratios = silver.clean_eaf_ratios(sheet, settings)
    fallback = gold.forecast_fallback(params, settings)
    candidates = aggregate_candidates(
        inputs.analyst_overrides, scored, fallback, ratios, settings
    )
    facts = stage(
        build_facts(candidates, settings).select(
            *COUNTRY_YEAR, "forecast_method", TONS, "eaf_ratio"
        )
    )
    tonnage_lineage = facts.join(
        _trace_tonnage_cells(sheet, scored, facts, settings), list(COUNTRY_YEAR), "left"
    )
    return tonnage_lineage.join(
        _trace_share_cells(sheet, facts, settings), list(COUNTRY_YEAR), "left"
    )
