"""Incrementally update forecasts as releases and edits arrive.

On its first run, each stream stores a baseline forecast from the imported inputs. Each later batch
recomputes and writes only the affected keys. If the imports or settings have changed, the stream
refuses to resume, because the new rows would be inconsistent with the stored ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ferrocast.columns import COUNTRY_YEAR, DEMAND_COLUMNS, TONS
from ferrocast.jobs.build import Build
from ferrocast.jobs.merges import MergedTable
from ferrocast.jobs.threads import run_concurrently
from ferrocast.operators.joins import attach_region, keep_keys, prefilter_for_join
from ferrocast.operators.unions import latest_per_key, union_all
from ferrocast.plans import gold, silver
from ferrocast.plans.changes import (
    EDITS,
    RELEASES,
    get_affected_countries,
    filter_series_by_country,
)
from ferrocast.plans.facts import (
    demand_totals,
    build_facts,
    aggregate_candidates,
    score_extremes,
)
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.storage.layers import GOLD, MARTS, QUARANTINE
from ferrocast.storage.scratch import stage
from ferrocast.storage.tables import Table, Warehouse
from ferrocast.streaming.runner import AVAILABLE_NOW, Pace, read_feed, run_into

_SHEETS = ("indicator_sheet", "model_sheet")


def _pin_imports(
    table: Table, inputs: Inputs, input_names: Sequence[str], settings: Settings
) -> dict:
    """Return the ``imports`` tag for a stream's table. Raises ``ValueError`` if the inputs or settings changed.

    Each input is fully scanned on the first run, and afterwards only if its files have been rewritten.
    """
    pinned = table.tag("imports")
    if pinned is None:
        fingerprints = {
            name: {
                "files": inputs.fingerprint(name),
                "rows": inputs.content_digest(name),
            }
            for name in input_names
        }
        return {"settings": str(settings), **fingerprints}
    rewritten_inputs = (
        name
        for name in input_names
        if inputs.fingerprint(name) != pinned[name]["files"]
    )
    mismatches = [
        f"{name} rows"
        for name in rewritten_inputs
        if inputs.content_digest(name) != pinned[name]["rows"]
    ]
    if str(settings) != pinned["settings"]:
        mismatches.append("settings")
    if mismatches:
        raise ValueError(
            f"{table.path} was started from other {' and '.join(mismatches)}; give the stream a new output"
        )
    return pinned


def stream_modeled_forecast(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the modeled forecast by rescoring each series when it is republished.

    The streaming state holds the latest release per series, so late-arriving older releases have no
    effect. Stored rows carry their source series key, so a release replaces only that series' rows.
    """
    inputs = Inputs.of(spark, data)
    models_df = gold.filter_usable_models(
        silver.clean_model_params(inputs.model_sheet, settings)
    )
    source_key = {f"typed_{name}": col(name) for name in RELEASES.key}
    table = Warehouse(spark, output).table(
        GOLD, "live_forecast_modeled", source_key, "Modeled forecasts by source series"
    )
    imports = _pin_imports(table, inputs, _SHEETS, settings)

    def score_series(series_df: DataFrame) -> DataFrame:
        indicators_df = silver.clean_indicators(
            gold.filter_predictor_series(series_df, models_df), settings
        )
        return gold.score_indicators(indicators_df, models_df).select(
            *gold.MODELED_COLUMNS, *source_key
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = stage(batch_df.withColumns(source_key), spark)
        table.upsert(score_series(changed_df), clearing=changed_df, batch_id=batch_id)

    if not table.exists():
        table.replace(
            score_series(inputs.indicator_sheet.withColumns(source_key)),
            imports=imports,
        )
    releases_df = read_feed(inputs, RELEASES.name, RELEASES.schema, pace)
    latest_df = RELEASES.winners(
        prefilter_for_join(releases_df, gold.get_model_keys(models_df), "indicator")
    )
    return run_into(table, latest_df, process_batch, pace, mode="update").drop(
        *source_key
    )


def stream_live_forecast(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply analysts' edits and withdrawals to the final crude steel forecast as they arrive.

    The streaming state holds the latest edit per country-year. Withdrawing an override restores the
    computed forecast, and edits missing a country or year are quarantined.
    """
    build = Build.at(spark, data, output, settings)
    table = build.warehouse.table(
        GOLD,
        "live_crude_steel_forecast",
        COUNTRY_YEAR,
        "The forecast with the latest edits",
    )
    imports = _pin_imports(table, build.inputs, (*_SHEETS, EDITS.target), settings)
    if not table.exists():
        build.ensure(["forecast_modeled"])
    computed_dfs = [build.read("forecast_modeled"), build.plan("forecast_fallback")]
    quarantine_table = build.warehouse.table(
        QUARANTINE, "live_crude_steel_forecast", [EDITS.id]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        edits_df = stage(batch_df.select(*EDITS.schema), spark)
        valid_df = EDITS.usable(edits_df)
        withdrawn_df = valid_df.where(col(TONS).isNull())
        restored_dfs = (
            keep_keys(df, withdrawn_df, COUNTRY_YEAR) for df in computed_dfs
        )
        quarantine_table.upsert(EDITS.unusable(edits_df))
        table.upsert(
            gold.crude_steel_forecast(valid_df, *restored_dfs, settings),
            clearing=valid_df,
            batch_id=batch_id,
        )

    if not table.exists():
        table.replace(
            gold.crude_steel_forecast(
                build.inputs.analyst_overrides, *computed_dfs, settings
            ),
            imports=imports,
        )
    # Group edits with an incomplete key by edit ID so that each one reaches the quarantine table.
    # Null out the long notes of all other edits to keep them out of the state store.
    has_null_key = col("country").isNull() | col("year").isNull()
    feed_df = read_feed(build.inputs, EDITS.name, EDITS.schema, pace).withColumns(
        {
            "stray": when(has_null_key, col(EDITS.id)),
            "note": when(has_null_key, col("note")),
        }
    )
    return run_into(
        table,
        latest_per_key(feed_df, [*EDITS.key, "stray"], EDITS.order),
        process_batch,
        pace,
        mode="update",
    )


class RegionalTotals:
    """Regional totals updated from both feeds by subtracting a country's old facts and adding its new ones.

    The working tables (merged inputs and facts) are stored under the totals table's directory. The totals
    record which facts version they include, so a batch retried after a crash starts from the same
    old facts as the first attempt.
    """

    _SUMMED = (TONS, *DEMAND_COLUMNS)

    def __init__(
        self, inputs: Inputs, warehouse: Warehouse, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.settings = settings
        self.params = silver.clean_model_params(inputs.model_sheet, settings)
        self.table = warehouse.table(
            MARTS,
            "live_regional_demand",
            description="Output and demand per region and year",
        )
        working_warehouse = Warehouse(self.spark, str(self.table.path / "working"))
        self.sheet = MergedTable(working_warehouse, RELEASES)
        self.overrides = MergedTable(working_warehouse, EDITS)
        self.facts = working_warehouse.table(GOLD, "facts", ["country"])
        self.imports = _pin_imports(
            self.table, inputs, (*_SHEETS, EDITS.target, "country_regions"), settings
        )

    def start(self) -> None:
        """Initialize the totals from the imported inputs, unless the table already exists."""
        if self.table.exists():
            return
        imported_df = gold.filter_forecast_series(
            self.inputs.indicator_sheet, self.params, self.settings
        )
        run_concurrently(
            self.spark,
            lambda: self.sheet.start_from(imported_df),
            lambda: self.overrides.start_from(self.inputs.analyst_overrides),
        )
        sheet_df = self.sheet.read()
        self.facts.replace(
            self._facts_of(
                self.params, self.overrides.read(), sheet_df, shares=sheet_df
            )
        )
        self._store_totals([self._counted(self.facts.read(), 1)])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch in which each row holds either a ``release`` or an ``edit`` struct."""
        staged_df = stage(batch_df, self.spark)
        edits_df = staged_df.where("edit IS NOT NULL").select("edit.*")
        releases_df = staged_df.where("release IS NOT NULL").select("release.*")
        releases_df = gold.filter_forecast_series(
            releases_df, self.params, self.settings
        )
        countries_df, _, _ = run_concurrently(
            self.spark,
            lambda: stage(
                get_affected_countries(releases_df)
                .union(edits_df.select("country"))
                .distinct()
            ),
            lambda: self.sheet.merge(releases_df),
            lambda: self.overrides.merge(edits_df),
        )

        old_facts_df, params_df, overrides_df = (
            keep_keys(df, countries_df, ["country"])
            for df in (
                self.facts.read(self.table.tag("facts_version")),
                self.params,
                self.overrides.read(),
            )
        )
        sheet_df, shares_df = (
            filter_series_by_country(self.sheet.read(), countries_df, match_raw)
            for match_raw in (False, True)
        )
        new_facts_df = self.facts.upsert(
            self._facts_of(params_df, overrides_df, sheet_df, shares_df),
            clearing=countries_df,
        )
        self._store_totals(
            [
                self.table.read(),
                self._counted(old_facts_df, -1),
                self._counted(new_facts_df, 1),
            ],
            batch_id=batch_id,
        )

    def _facts_of(
        self,
        params_df: DataFrame,
        overrides_df: DataFrame,
        sheet: DataFrame,
        shares: DataFrame,
    ) -> DataFrame:
        candidates_df = aggregate_candidates(
            overrides_df,
            score_extremes(sheet, params_df, self.settings),
            gold.forecast_fallback(params_df, self.settings),
            silver.clean_eaf_ratios(shares, self.settings),
            self.settings,
        )
        facts_df = attach_region(
            build_facts(candidates_df, self.settings), self.inputs.country_regions
        )
        return facts_df.select(*COUNTRY_YEAR, "region", *self._SUMMED)

    def _counted(self, facts_df: DataFrame, sign: int) -> DataFrame:
        signed_exprs = (f"{sign} * {name} AS {name}" for name in self._SUMMED)
        return facts_df.selectExpr(
            "region", "year", f"{sign}L AS countries", *signed_exprs
        )

    def _store_totals(self, parts: list[DataFrame], **tags: object) -> None:
        totals_df = (
            union_all(parts)
            .groupBy("region", "year")
            .agg(F.sum("countries").alias("countries"), *demand_totals())
        )
        lineage_tags = {
            "imports": self.imports,
            "facts_version": self.facts.history.count(),
        }
        self.table.replace(totals_df.where("countries > 0"), **lineage_tags, **tags)


def stream_regional_demand(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update regional output and material demand as releases and override edits arrive."""
    inputs = Inputs.of(spark, data)
    totals = RegionalTotals(inputs, Warehouse(spark, output), settings)
    totals.start()
    feed_dfs = (
        read_feed(inputs, feed.name, feed.schema, pace).select(
            struct("*").alias(event_type)
        )
        for event_type, feed in {"release": RELEASES, "edit": EDITS}.items()
    )
    return run_into(
        totals.table, union_all(feed_dfs, fill_missing=True), totals.apply, pace
    )
