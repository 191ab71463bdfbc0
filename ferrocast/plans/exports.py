"""Validate and parse the sheets' CSV exports line by line.

Each line is parsed independently, so an unclosed quote invalidates one line instead of the rest of
the file, and a large file can be processed in parallel by any number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_replace,
    when,
)

from ferrocast.functions.csv_records import field_count, has_valid_quoting, split_record
from ferrocast.operators.projections import with_pushdown_barrier
from ferrocast.operators.skew import skew_aware_join
from ferrocast.settings import SHEET_YEARS
from ferrocast.sources.schemas import INDICATOR_SHEET, MODEL_SHEET, Schema

# Headers of the indicator sheet's label columns, exactly as exported by the spreadsheet.
LABEL_HEADERS = (
    "Location",
    "Indicator",
    "Sector",
    "Nace code",
    "Source",
    "Contact email",
)


@dataclass(frozen=True)
class SheetLayout:
    """The file name prefix, target table, schema and header validator for one export type."""

    prefix: str
    table: str
    schema: Schema
    accepts: Callable[[Column], Column]

    def owns_file(self) -> Column:
        """Return whether ``file_name`` starts with this layout's prefix."""
        return col("file_name").startswith(self.prefix)


def _has_indicator_headers(header: Column) -> Column:
    patterns = [*LABEL_HEADERS, *(f"Y?{year}" for year in SHEET_YEARS)]
    return header.rlike(
        r"\A" + ",".join(f'(?:{pattern}|"{pattern}")' for pattern in patterns) + r"\z"
    )


def _has_model_width(header: Column) -> Column:
    return has_valid_quoting(header) & (field_count(header) >= len(MODEL_SHEET))


INDICATOR_EXPORTS = SheetLayout(
    "indicators_", "indicator_exports", INDICATOR_SHEET, _has_indicator_headers
)
MODEL_EXPORTS = SheetLayout("models_", "model_exports", MODEL_SHEET, _has_model_width)
LAYOUTS = (INDICATOR_EXPORTS, MODEL_EXPORTS)


def validate_headers(df: DataFrame) -> DataFrame:
    """Return each file header's field count (``width``) and validity (``passes``, null for unknown file types)."""
    header = regexp_replace("line_text", "\\A\N{BYTE ORDER MARK}", "")
    is_valid = coalesce(
        *(when(layout.owns_file(), layout.accepts(header)) for layout in LAYOUTS)
    )
    return df.where("line_no = 1").select(
        "file_name", is_valid.alias("passes"), field_count(header).alias("width")
    )


def validate_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Add the file-level ``accepted`` flag and a rejection ``reason``, which is null for valid lines.

    File-level reasons are 'missing_header', 'unknown_file' and 'bad_header'. Line-level reasons are
    'empty_line', 'bad_quoting' and 'wrong_field_count'.
    """
    line = col("line_text")
    reason = (
        when(col("width").isNull(), "missing_header")
        .when(col("passes").isNull(), "unknown_file")
        .when(~col("passes"), "bad_header")
        .when(col("line_no") <= 1, None)
        .when(line == "", "empty_line")
        .when(~has_valid_quoting(line), "bad_quoting")
        .when(field_count(line) != col("width"), "wrong_field_count")
    )
    validated_df = with_pushdown_barrier(
        skew_aware_join(lines_df, headers_df, ["file_name"], "left"), "reason", reason
    )
    return validated_df.select(
        *lines_df.columns, coalesce("passes", lit(False)).alias("accepted"), "reason"
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine. Rejected files are returned in full, including the header."""
    return validated_df.where("reason IS NOT NULL").drop("accepted")


def parse_sheet_rows(validated_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Parse the valid data lines for ``layout`` into ``file_name`` and the sheet's string columns."""
    data_lines_df = validated_df.where(layout.owns_file()).where(
        "reason IS NULL AND line_no > 1"
    )
    fields = split_record(col("line_text"), list(layout.schema))
    return data_lines_df.select("file_name", inline(array(fields)))
