"""Build the nine forecast tables, from the raw inputs to the dashboard."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from ferrocast.columns import COUNTRY_YEAR, EAF, IRON_ORE, SERIES_KEY, TONS
from ferrocast.jobs.descriptions import COLUMN_DESCRIPTIONS
from ferrocast.jobs.threads import run_concurrently
from ferrocast.operators.ordering import order_output
from ferrocast.operators.unions import union_all
from ferrocast.plans import dashboard, gold, silver
from ferrocast.plans.changes import EDITS, RELEASES
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.storage.catalog import CatalogNames, with_comments
from ferrocast.storage.layers import GOLD, MARTS, SILVER
from ferrocast.storage.tables import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """Specification of an output table, which is named after its ``plan`` function.

    ``reads`` lists the plan's arguments, each an input or an upstream table. ``measure`` is the
    column summed in build summaries, and ``key`` is the upsert key by which refreshes replace rows.
    """

    plan: Callable[..., DataFrame]
    layer: str
    reads: tuple[str, ...]
    measure: str
    description: str
    key: tuple[str, ...] = ("country",)


_SPECS = (
    TableSpec(
        silver.clean_indicators,
        SILVER,
        reads=("indicator_sheet",),
        measure="value",
        description="Every readable indicator value, a row per series and year",
        key=SERIES_KEY,
    ),
    TableSpec(
        silver.clean_model_params,
        SILVER,
        reads=("model_sheet",),
        measure="slope",
        description="Each country's regression parameters and forecast route",
    ),
    TableSpec(
        silver.clean_eaf_ratios,
        SILVER,
        reads=("positional_sheet",),
        measure="eaf_ratio_pct",
        description="The share of steel made in electric arc furnaces",
    ),
    TableSpec(
        gold.forecast_modeled,
        GOLD,
        reads=("clean_indicators", "clean_model_params"),
        measure=TONS,
        description="Crude steel according to each country's linear model",
    ),
    TableSpec(
        gold.forecast_fallback,
        GOLD,
        reads=("clean_model_params",),
        measure=TONS,
        description="Placeholder forecasts of the countries flagged for the fallback",
    ),
    TableSpec(
        gold.crude_steel_forecast,
        GOLD,
        reads=("analyst_overrides", "forecast_modeled", "forecast_fallback"),
        measure=TONS,
        description="The forecast in force: an override, else the model, else the placeholder",
    ),
    TableSpec(
        gold.bof_eaf_forecast,
        GOLD,
        reads=("crude_steel_forecast", "clean_eaf_ratios"),
        measure=EAF,
        description="The forecast split between basic oxygen and electric arc furnaces",
    ),
    TableSpec(
        gold.raw_material_demand,
        GOLD,
        reads=("bof_eaf_forecast",),
        measure=IRON_ORE,
        description="The iron ore, coking coal and scrap that the forecast needs",
    ),
    TableSpec(
        dashboard.global_steel_dashboard,
        MARTS,
        reads=(
            "crude_steel_forecast",
            "bof_eaf_forecast",
            "raw_material_demand",
            "country_regions",
        ),
        measure=dashboard.CHANGE,
        description="All measures by country and year, with region and growth",
    ),
)

# In dependency order.
TABLES = {spec.plan.__name__: spec for spec in _SPECS}

# Maps each plan input to its underlying source table.
_SOURCE_BY_INPUT = {
    "indicator_sheet": "indicator_sheet",
    "positional_sheet": "indicator_sheet",
    "model_sheet": "model_sheet",
    "analyst_overrides": "analyst_overrides",
    "country_regions": "country_regions",
}


class Build:
    """Builds the nine tables in one warehouse from the given inputs and settings.

    ``fingerprints`` supplies precomputed input fingerprints, which avoids reading those inputs to compute them.
    """

    def __init__(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        settings: Settings = DEFAULTS,
        fingerprints: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.warehouse = warehouse
        self.settings = settings
        self.catalog = CatalogNames(warehouse)
        self._input_states = dict(fingerprints or {})

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        data: Source,
        output: str | None,
        settings: Settings = DEFAULTS,
    ) -> Build:
        """Create a build that reads ``data`` and writes to ``output``, or to scratch space if it is None."""
        return cls(Inputs.of(spark, data), Warehouse(spark, output), settings)

    def table(self, name: str) -> Table:
        spec = TABLES[name]
        return Table(
            self.warehouse.root / spec.layer / name,
            spec.key,
            spec.description,
            sort_by=COUNTRY_YEAR,
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def dashboard(self) -> DataFrame:
        """Return the stored dashboard, ordered by country and year."""
        return order_output(self.read("global_steel_dashboard"), COUNTRY_YEAR)

    def plan(self, name: str, stored: Collection[str] = ()) -> DataFrame:
        """Build a table's DataFrame from the inputs, reading the upstream tables in ``stored`` from storage."""
        spec = TABLES[name]
        return spec.plan(
            *(self._source(source, stored) for source in spec.reads), self.settings
        )

    def run(self, names: Collection[str] = TABLES, reuse: Collection[str] = ()) -> None:
        """Overwrite the named tables, except those in ``reuse``, which are read from storage.

        A table is written only after its dependencies complete, so a failure leaves downstream tables
        untouched. Upstream tables in neither ``names`` nor ``reuse`` are computed without being written.
        """
        self.check_inputs(names)
        pending = [name for name in TABLES if name in names and name not in reuse]
        while pending:
            ready = [name for name in pending if not _upstream(name) & set(pending)]
            run_concurrently(
                self.spark,
                *(partial(self._store, name, {*names, *reuse}) for name in ready),
            )
            pending = [name for name in pending if name not in ready]

    def rebuild(self) -> None:
        """Rebuild and overwrite all tables."""
        self.run(TABLES)

    def ensure(self, names: Collection[str] = TABLES) -> list[str]:
        """Build the named tables that are missing or stale, and return the names of those reused.

        A table is stale if the settings or an input it depends on have changed since it was built, or
        if it contains merged changes and an upstream table has since been rebuilt without them.
        """
        self.check_inputs(names)
        required_tables = set(names).union(*map(_upstream, names)) & set(TABLES)
        tags = {name: self.table(name).tags() for name in required_tables}
        up_to_date = {name for name in required_tables if self._is_current(name, tags)}
        stale = set(names) - up_to_date
        reusable = [
            name
            for name in TABLES
            if name in up_to_date and not _upstream(name) & stale
        ]
        for name in reusable:
            self.publish(name)
        self.run(names, reusable)
        return [name for name in reusable if name in names]

    def publish(self, name: str) -> None:
        """Point a table's catalog entry at its current version, if the warehouse is registered in the catalog."""
        self.catalog.publish(self.table(name), TABLES[name].layer, name)

    def register(self, prefix: str = "") -> None:
        """Register the tables in the Spark catalog, one schema per layer. Later writes update the entries."""
        self.catalog.assign(layer_schemas(prefix))
        for name in TABLES:
            if self.table(name).exists():
                self.publish(name)

    def summary(self) -> DataFrame:
        """Return each stored table's layer, row count, distinct country count and the sum of its main measure."""
        dfs = []
        for name, spec in TABLES.items():
            labels = (f"'{name}' AS table_name", f"'{spec.layer}' AS layer")
            dfs.append(
                self.read(name).selectExpr(
                    *labels, "1 AS stored", "country", f"{spec.measure} AS measure"
                )
            )
            # Add a placeholder row with null measures so empty tables still appear in the summary.
            dfs.append(self.spark.sql(f"SELECT {', '.join(labels)}"))
        return (
            union_all(dfs, fill_missing=True)
            .groupBy("table_name", "layer")
            .agg(
                count("stored").alias("row_count"),
                count_distinct("country").alias("country_count"),
                F.sum("measure").alias("measure_sum"),
            )
        )

    def check_inputs(self, names: Collection[str] = TABLES) -> None:
        """Fingerprint and open each required input, so an invalid one fails the build before any write.

        Fingerprints are taken first, so the next build detects any input that changes during this one.
        """
        required_inputs = set().union(*map(_upstream, names)) - set(TABLES)
        uncached = sorted(
            {_SOURCE_BY_INPUT[source] for source in required_inputs}
            - self._input_states.keys()
        )
        fingerprints = run_concurrently(
            self.spark, *(partial(self.inputs.fingerprint, name) for name in uncached)
        )
        self._input_states.update(zip(uncached, fingerprints))
        run_concurrently(
            self.spark,
            *(partial(getattr, self.inputs, name) for name in sorted(required_inputs)),
        )
        if self.settings.strict_params and "model_sheet" in required_inputs:
            silver.validate_param_cells(self.inputs.model_sheet)

    def _store(self, name: str, stored: Collection[str]) -> None:
        df = with_comments(self.plan(name, stored), COLUMN_DESCRIPTIONS)
        self.table(name).replace(df, built_from=self._fingerprint(name))
        self.publish(name)
        log.info("Stored %s", self.table(name).path)

    def _source(self, name: str, stored: Collection[str]) -> DataFrame:
        if name == "indicator_sheet":
            # Repartition before unpivoting so each country's series span only a few files of the long table.
            return silver.repartition_series(self.inputs.indicator_sheet, self.settings)
        if name not in TABLES:
            return getattr(self.inputs, name)
        if name in stored:
            return self.read(name)
        if name == "clean_model_params":
            return self._unstored_params
        if name == "clean_indicators":
            # Only the models read this table, so clean just their predictor series when it is not materialized.
            models = gold.filter_usable_models(
                self._source("clean_model_params", stored)
            )
            return silver.clean_indicators(
                gold.filter_predictor_series(self.inputs.indicator_sheet, models),
                self.settings,
            )
        return self.plan(name, stored)

    @cached_property
    def _unstored_params(self) -> DataFrame:
        return self.plan("clean_model_params")

    def _is_current(self, name: str, tags: Mapping[str, dict]) -> bool:
        return tags[name].get("built_from") == self._fingerprint(name) and all(
            feed.name in tags[upstream]
            for feed in (EDITS, RELEASES)
            for upstream in _upstream(name)
            if feed.name in tags[name]
            and feed.target in map(_SOURCE_BY_INPUT.get, _upstream(upstream))
        )

    def _fingerprint(self, name: str) -> str:
        fingerprints = [
            self._input_states[_SOURCE_BY_INPUT[source]]
            for source in sorted(_upstream(name) - set(TABLES))
        ]
        return hashlib.sha256(f"{fingerprints} {self.settings}".encode()).hexdigest()


def layer_schemas(prefix: str = "") -> dict[str, str]:
    """Map each layer of the build to its catalog schema name."""
    return {spec.layer: prefix + spec.layer.lower() for spec in TABLES.values()}


def _upstream(name: str) -> set[str]:
    """Return all inputs and tables that a table depends on, directly or transitively."""
    direct_deps = TABLES[name].reads if name in TABLES else ()
    return set(direct_deps).union(*map(_upstream, direct_deps))


def full_build(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild and store all nine tables, and return a summary row for each."""
    build = Build.at(spark, data, output, settings)
    build.rebuild()
    return build.summary()


def resume_build(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resume an interrupted build, and report each table as 'reused' or 'built'.

    A table is reused only if its write completed, and the settings and the inputs it depends on are unchanged.
    """
    build = Build.at(spark, data, output, settings)
    action = when(col("table_name").isin(build.ensure()), "reused").otherwise("built")
    return build.summary().select(
        "table_name", action.alias("action"), "row_count", "measure_sum"
    )
