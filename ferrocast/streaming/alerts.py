"""Streaming alerts for overrides that need analyst review."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit
from pyspark.sql.types import StructType

from ferrocast.columns import COUNTRY_YEAR, MODEL_KEY, TONS
from ferrocast.functions.arithmetic import divide_if_positive
from ferrocast.functions.times import (
    elapsed_microseconds,
    to_microseconds,
    period_number,
)
from ferrocast.operators.joins import prefilter_for_join
from ferrocast.operators.skew import skew_aware_join, salted_join
from ferrocast.operators.unions import union_all
from ferrocast.plans import gold, silver
from ferrocast.plans.changes import EDITS, RELEASES
from ferrocast.plans.facts import compute_modeled_extremes
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.storage.layers import MARTS
from ferrocast.storage.scratch import stage
from ferrocast.storage.tables import Table, Warehouse
from ferrocast.streaming.runner import AVAILABLE_NOW, Pace, read_feed, run_into

TOLERATED_DEVIATION = Decimal("0.25")
STALE_WITHIN = timedelta(days=30)

_EDIT_COLUMNS = ("country", "year", "analyst_id", "edited_at")
_STALE_OVERRIDES = (EDITS.id, RELEASES.id, *_EDIT_COLUMNS, "published_at")


def _read_tonnage_edits(inputs: Inputs, settings: Settings, pace: Pace) -> DataFrame:
    """Read the stream of edits that set a tonnage within the forecast horizon."""
    edits_df = gold.filter_tonnages_in_horizon(
        EDITS.usable(read_feed(inputs, EDITS.name, EDITS.schema, pace)), settings
    )
    return edits_df.select(EDITS.id, *_EDIT_COLUMNS, col(TONS).alias("override_tons"))


def stream_override_alerts(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert when an incoming override deviates from a positive modeled forecast by more than 25%."""
    inputs = Inputs.of(spark, data)
    params_df = silver.clean_model_params(inputs.model_sheet, settings)
    modeled_df = stage(
        compute_modeled_extremes(inputs.indicator_sheet, params_df, settings)
        .groupBy(*COUNTRY_YEAR)
        .agg(F.min(TONS).alias("modeled_tons"))
        .where("modeled_tons > 0")
    )
    table = Warehouse(spark, output).table(
        MARTS, "override_alerts", description="Overrides far from the model"
    )

    def build_alerts(edits_df: DataFrame) -> DataFrame:
        difference = col("override_tons") - col("modeled_tons")
        return (
            skew_aware_join(edits_df, modeled_df, COUNTRY_YEAR)
            .where(F.abs(difference) > col("modeled_tons") * TOLERATED_DEVIATION)
            .withColumn("deviation", divide_if_positive(difference, "modeled_tons"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Use a batch join: in a streaming join, Spark cannot split a skewed country-year key across tasks.
        table.append(build_alerts(stage(batch_df, spark)), batch_id=batch_id)

    overrides_df = _read_tonnage_edits(inputs, settings, pace).dropDuplicates(
        [EDITS.id]
    )
    table.create(build_alerts(overrides_df).schema)
    return run_into(table, overrides_df, process_batch, pace)


def _join_subsequent_releases(edits_df: DataFrame, releases_df: DataFrame) -> DataFrame:
    """Join each edit to the releases published for its country in the following 30 days.

    Each edit is joined only to releases in the same or next time bucket, and skewed buckets are salted.
    """
    release_period = period_number("published_at", STALE_WITHIN)
    edits_df = edits_df.where(isnotnull(EDITS.id)).select(EDITS.id, *_EDIT_COLUMNS)
    releases_df = releases_df.where(isnotnull(RELEASES.id)).select(
        "country", *RELEASES.order
    )
    joined_df = salted_join(
        releases_df.withColumn(
            "period", explode(array(release_period - 1, release_period))
        ),
        edits_df.withColumn("period", period_number("edited_at", STALE_WITHIN)),
        ["country", "period"],
    )
    is_within_window = elapsed_microseconds("edited_at", "published_at").between(
        1, to_microseconds(STALE_WITHIN)
    )
    return joined_df.where(is_within_window).select(*_STALE_OVERRIDES)


def stream_stale_overrides(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert when a country's predictor indicator is republished within 30 days after an override.

    Either feed may have late data, so all edits and predictor releases are deduplicated into a state table
    under the alerts table's path. Each batch joins new edits to all releases, and new releases to earlier edits.
    """
    inputs = Inputs.of(spark, data)
    model_keys_df = stage(
        gold.get_model_keys(silver.named_rows(inputs.model_sheet)).distinct()
    )
    edits_df = _read_tonnage_edits(inputs, settings, pace).select(
        EDITS.id, *_EDIT_COLUMNS
    )
    releases_df = silver.filter_country_series(
        read_feed(inputs, RELEASES.name, RELEASES.schema, pace)
    )
    changes_df = union_all(
        [edits_df, releases_df.select(*MODEL_KEY, *RELEASES.order)], fill_missing=True
    )
    alerts_table = Warehouse(spark, output).table(
        MARTS, "stale_overrides", description="Overrides overtaken by a release"
    )
    state_table = Table(
        alerts_table.path / "seen",
        description="Each edit and driving release, with the batch that brought it",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.tag("batch_id", -1) < batch_id:
            staged_df = stage(batch_df.distinct(), spark)
            relevant_df = staged_df.where(isnotnull(EDITS.id)).union(
                skew_aware_join(staged_df, model_keys_df, MODEL_KEY, "left_semi")
            )
            unseen_df = skew_aware_join(
                relevant_df,
                state_table.read(),
                [EDITS.id, RELEASES.id],
                "left_anti",
                nulls_match=True,
            )
            state_table.append(
                unseen_df.withColumn("batch", lit(batch_id).cast("long")),
                batch_id=batch_id,
            )
        is_new = col("batch") == batch_id
        new_df = state_table.read().where(is_new)
        candidates_df = stage(prefilter_for_join(state_table.read(), new_df, "country"))
        alerts_table.append(
            _join_subsequent_releases(new_df, candidates_df).union(
                _join_subsequent_releases(candidates_df.where(~is_new), new_df)
            ),
            batch_id=batch_id,
        )

    state_table.create(changes_df.withColumn("batch", lit(0).cast("long")).schema)
    alerts_table.create(
        StructType([changes_df.schema[name] for name in _STALE_OVERRIDES])
    )
    return run_into(alerts_table, changes_df, process_batch, pace)
