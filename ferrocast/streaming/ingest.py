"""Streaming ingestion and cleaning of indicator data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, count_if, size

from ferrocast.functions.cells import is_empty
from ferrocast.functions.times import (
    elapsed_microseconds,
    to_microseconds,
    utc_week_start,
)
from ferrocast.plans.changes import RELEASES
from ferrocast.plans.exports import (
    INDICATOR_EXPORTS,
    validate_headers,
    validate_lines,
    get_rejected_lines,
    parse_sheet_rows,
)
from ferrocast.plans.series import horizon_cells, horizon_values
from ferrocast.plans.silver import INDICATOR_COLUMNS, clean_indicators
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.export_files import with_line_numbers, with_file_metadata
from ferrocast.sources.inputs import Inputs, Source
from ferrocast.sources.schemas import SHEET_EXPORT_LINES, to_ddl
from ferrocast.storage.layers import MARTS, QUARANTINE, SILVER
from ferrocast.storage.scratch import stage
from ferrocast.storage.tables import Warehouse
from ferrocast.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_stream,
    read_feed,
    run_into,
)

LATE_AFTER = timedelta(hours=24)


def stream_sheet_exports(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
    exports: str | None = None,
) -> DataFrame:
    """Clean each exported indicator file as it arrives and append it to the long-format indicator table.

    Watches the text files in ``exports`` if given, otherwise the ``sheet_export_lines`` directory,
    where all lines of an export must arrive together. Rejected files and lines are quarantined.
    """
    warehouse = Warehouse(spark, output)
    indicators_table = warehouse.table(
        SILVER, "exported_indicators", description="Indicator values by exported file"
    )
    quarantine_table = warehouse.table(QUARANTINE, "exported_indicators", ["file_name"])
    if exports:
        stream_df = with_file_metadata(pace.reader(spark).text(exports))
    else:
        stream_df = read_feed(
            Inputs.of(spark, data), "sheet_export_lines", SHEET_EXPORT_LINES, pace
        )

    def parse_and_clean(validated_df: DataFrame) -> DataFrame:
        return clean_indicators(
            parse_sheet_rows(validated_df, INDICATOR_EXPORTS), settings
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = with_line_numbers(batch_df, spark) if exports else batch_df
        validated_df = validate_lines(lines_df, stage(validate_headers(lines_df)))
        quarantine_table.upsert(get_rejected_lines(validated_df))
        indicators_table.append(parse_and_clean(validated_df), batch_id=batch_id)

    if not indicators_table.exists():
        empty_df = spark.createDataFrame([], to_ddl(SHEET_EXPORT_LINES))
        indicators_table.create(
            parse_and_clean(validate_lines(empty_df, validate_headers(empty_df))).schema
        )
    return run_into(
        indicators_table,
        stream_df.where(INDICATOR_EXPORTS.owns_file()),
        process_batch,
        pace,
    )


def stream_clean_releases(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate, clean and unpivot incoming indicator releases, appending each published value once.

    A release may be redelivered at any time, so there is no watermark; the state holds one ID per release.
    """
    releases_df = read_feed(
        Inputs.of(spark, data), RELEASES.name, RELEASES.schema, pace
    )
    indicators_df = clean_indicators(
        releases_df.dropDuplicates([RELEASES.id]), settings
    ).select(
        "release_id",
        "year",
        "published_at",
        *(name for name in INDICATOR_COLUMNS if name != "year"),
    )
    table = Warehouse(spark, output).table(
        SILVER, "released_indicators", description="Indicator values by release"
    )
    return append_stream(table, indicators_df, pace)


def stream_release_quality(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of releases, late releases, and valid and invalid cells per source and publication week.

    A late release updates the counts for its publication week, no matter how late it arrives.
    """
    group_key = ["source", "week_start"]
    metrics_df = read_feed(
        Inputs.of(spark, data), RELEASES.name, RELEASES.schema, pace
    ).select(
        "release_id",
        "source",
        utc_week_start("published_at").alias("week_start"),
        (
            elapsed_microseconds("published_at", "received_at")
            > to_microseconds(LATE_AFTER)
        ).alias("late"),
        size(array_compact(horizon_values(settings))).alias("valued"),
        size(F.filter(horizon_cells(settings), lambda cell: ~is_empty(cell))).alias(
            "typed"
        ),
    )
    weekly_df = (
        metrics_df.dropDuplicates([RELEASES.id])
        .groupBy(group_key)
        .agg(
            count("*").alias("releases"),
            count_if("late").alias("late_releases"),
            F.sum("valued").alias("valued_cells"),
            F.sum(col("typed") - col("valued")).alias("bad_cells"),
        )
    )
    table = Warehouse(spark, output).table(
        MARTS, "release_quality", group_key, "Weekly volume and quality per source"
    )
    table.create(weekly_df.schema)
    return run_into(table, weekly_df, table.upsert, pace, mode="update")
