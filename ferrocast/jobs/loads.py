"""Ingest spreadsheet exports into raw tables.

The jobs read the ``sheet_export_lines`` table in ``data`` or, if ``exports`` is given, the text
files in that directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from ferrocast.jobs.build import Build
from ferrocast.jobs.threads import run_concurrently
from ferrocast.operators.skew import skew_aware_join
from ferrocast.plans.exports import (
    INDICATOR_EXPORTS,
    LAYOUTS,
    MODEL_EXPORTS,
    SheetLayout,
    validate_headers,
    validate_lines,
    get_rejected_lines,
    parse_sheet_rows,
)
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.export_files import read_export_folder
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.storage.layers import QUARANTINE, RAW
from ferrocast.storage.scratch import stage
from ferrocast.storage.tables import Warehouse


def _read_export_lines(
    spark: SparkSession, data: Source, exports: str | None
) -> DataFrame:
    return (
        read_export_folder(spark, exports)
        if exports
        else Inputs.of(spark, data).sheet_export_lines
    )


def load_exports(
    lines: DataFrame, layout: SheetLayout, warehouse: Warehouse
) -> DataFrame:
    """Incrementally load new files matching ``layout`` into the raw table, and return that table.

    The raw table is written last and atomically, so a file is either fully loaded or retried on the next
    run. Rejected files are also retried, and are removed from quarantine once a corrected version arrives.
    """
    raw_table = warehouse.table(
        RAW,
        layout.table,
        description="Sheet rows as they were exported, with their file",
    )
    quarantine = warehouse.table(
        QUARANTINE, layout.table, ["file_name"], "Refused lines, with the reason"
    )
    new_lines = lines.where(layout.owns_file())
    if raw_table.exists():
        loaded_files = stage(raw_table.read().select("file_name").distinct())
        new_lines = skew_aware_join(new_lines, loaded_files, ["file_name"], "left_anti")
    # Materialize the headers so Spark knows their size and can broadcast them instead of shuffling the lines.
    headers = stage(validate_headers(new_lines))
    validated_lines = validate_lines(new_lines, headers)
    quarantine.upsert(get_rejected_lines(validated_lines), clearing=headers)
    raw_table.append(parse_sheet_rows(validated_lines, layout))
    return raw_table.read()


def _quarantine_unrecognised_files(lines: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine files whose names match no known layout."""
    unmatched_lines = lines.where(
        ~greatest(*(layout.owns_file() for layout in LAYOUTS))
    )
    quarantine = warehouse.table(QUARANTINE, "other_exports", ["file_name"])
    quarantine.upsert(unmatched_lines.withColumn("reason", lit("unknown_file")))


def load_indicator_exports(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Load the 'indicators_' files whose header exactly matches the sheet's, quarantining invalid lines."""
    return load_exports(
        _read_export_lines(spark, data, exports),
        INDICATOR_EXPORTS,
        Warehouse(spark, output),
    )


def load_model_exports(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Load the 'models_' files by column position, rejecting those with fewer than seven columns."""
    return load_exports(
        _read_export_lines(spark, data, exports),
        MODEL_EXPORTS,
        Warehouse(spark, output),
    )


def export_file_audit(
    spark: SparkSession, data: Source, exports: str | None = None
) -> DataFrame:
    """Report each export file's validation status and its loadable and quarantined line counts."""
    is_accepted = col("accepted")
    is_data = col("line_no") > 1
    is_invalid = col("reason").isNotNull()
    lines = _read_export_lines(spark, data, exports)
    return (
        validate_lines(lines, stage(validate_headers(lines)))
        .groupBy("file_name", "accepted")
        .agg(
            count_if(is_data).alias("data_lines"),
            count_if(is_data & ~is_invalid).alias("loaded_lines"),
            count_if(is_data & is_invalid).alias("quarantined_lines"),
            when(is_accepted, F.min(when(is_invalid, col("line_no"))))
            .otherwise(1)
            .alias("first_bad_line"),
        )
    )


def build_from_exports(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    exports: str | None = None,
) -> DataFrame:
    """Run the full forecast pipeline from exported files, and return the stored dashboard."""
    lines = _read_export_lines(spark, data, exports)
    warehouse = Warehouse(spark, output)
    indicators, models, _ = run_concurrently(
        spark,
        lambda: load_exports(lines, INDICATOR_EXPORTS, warehouse),
        lambda: load_exports(lines, MODEL_EXPORTS, warehouse),
        lambda: _quarantine_unrecognised_files(lines, warehouse),
    )
    loaded_inputs = {
        "indicator_sheet": indicators.drop("file_name"),
        "model_sheet": models.drop("file_name"),
    }
    versions = (
        warehouse.table(RAW, layout.table).history.get()
        for layout in (INDICATOR_EXPORTS, MODEL_EXPORTS)
    )
    fingerprints = {
        name: str(version.folders) for name, version in zip(loaded_inputs, versions)
    }
    build = Build(
        Inputs.of(spark, data).replacing(**loaded_inputs),
        warehouse,
        settings,
        fingerprints,
    )
    build.run()
    return build.dashboard()
