"""Read the raw inputs and validate them against their declared schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from ferrocast.columns import TONS
from ferrocast.operators.filters import require_values
from ferrocast.operators.projections import (
    SchemaError,
    project_named,
    project_positional,
)
from ferrocast.operators.reshape import parse_header_year, year_column
from ferrocast.sources import schemas
from ferrocast.sources.regions import build_region_dimension
from ferrocast.sources.schemas import Schema
from ferrocast.storage.files import SharedPath

# Validate every file's header, allow line breaks in quoted fields, and fail on malformed records.
# By default Spark also reads "" as null; setting nullValue to an unused sentinel prevents that.
STRICT_CSV = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    "columnPruning": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
    "nullValue": "\0null\0",
}

# Supported input formats and their reader options.
FILE_FORMATS = {
    "parquet": {"mergeSchema": True},
    "orc": {"mergeSchema": True},
    "csv": STRICT_CSV,
}


def _normalize_header(header: str) -> str:
    """Normalize a header, e.g. 'Nace code' to 'nace_code', and 'Y1995' or '1995' to 'y1995'."""
    header = header.lstrip("\N{BYTE ORDER MARK}").strip()
    year = parse_header_year(header)
    return year_column(year) if year else header.lower().replace(" ", "_")


def spellings(name: str) -> set[str]:
    """Return the lowercase header aliases accepted for a declared column."""
    return {name, name.replace("_", " "), str(parse_header_year(name) or name)}


def _normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize column names, coalescing columns whose header is spelled differently across files."""
    columns_by_name = defaultdict(list)
    for position, header in enumerate(df.columns):
        columns_by_name[_normalize_header(header)].append(f"_{position}")
    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    return positional_df.selectExpr(
        *(f"coalesce({', '.join(columns)})" for columns in columns_by_name.values())
    ).toDF(*columns_by_name)


def _map_columns_by_position(df: DataFrame, schema: Schema) -> DataFrame:
    mapped_df = project_positional(df, dict(enumerate(schema, start=1)))
    if set(schema) <= set(df.columns) and df.columns[: len(schema)] != list(schema):
        raise SchemaError(
            f"its columns are taken by position, so they must be in the order {', '.join(schema)}"
        )
    return mapped_df


def conform_to_schema(
    df: DataFrame, schema: Schema, source_name: str, by_position: bool = False
) -> DataFrame:
    """Select and cast columns to match the schema exactly, or raise a ``SchemaError`` naming the source."""
    if df.dtypes == list(schema.items()):
        return df
    try:
        df = _normalize_column_names(df)
        df = (
            _map_columns_by_position(df, schema)
            if by_position
            else project_named(df, {name: name for name in schema})
        )
    except SchemaError as error:
        raise SchemaError(f"{source_name}: {error}") from None
    columns_to_parse = {
        name for name, dtype in df.dtypes if dtype == "string" != schema[name]
    }
    value_exprs = {
        name: f"nullif({name}, '')" if name in columns_to_parse else name
        for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({value_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def _read_raw(spark: SparkSession, location: str, fmt: str) -> DataFrame:
    if fmt == "table":
        spark.catalog.refreshTable(location)
        return spark.table(location)
    return spark.read.load(location, fmt, **FILE_FORMATS.get(fmt, {}))


def scan_source(
    spark: SparkSession,
    location: str,
    schema: Schema,
    fmt: str = "parquet",
    by_position: bool = False,
) -> DataFrame:
    """Read a file, a folder or (with ``fmt='table'``) a catalog table and conform it to ``schema``."""
    return conform_to_schema(
        _read_raw(spark, location, fmt), schema, location, by_position
    )


def scan_overrides(inputs: Inputs) -> DataFrame:
    """Read the overrides with a non-null tonnage. Zero is a valid override; null means no override."""
    return require_values(inputs.analyst_overrides, [TONS])


def _get_table_location(spark: SparkSession, table: str) -> str | None:
    """Return the location of an unpartitioned catalog table in a supported file format, otherwise None."""
    if spark.catalog.getTable(table).tableType not in ("MANAGED", "EXTERNAL"):
        return None
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    is_unpartitioned_file_table = (
        metadata.get("Provider", "").lower() in FILE_FORMATS
        and "# Partition Information" not in metadata
    )
    return metadata.get("Location") if is_unpartitioned_file_table else None


def _compute_checksum(df: DataFrame) -> str:
    """Compute an order-independent checksum of all rows."""
    return str(
        df.agg(
            count("*"), F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38,0)"))
        ).first()[:]
    )


class StoredForecast(NamedTuple):
    """The materialized tables needed to assemble a forecast without reading the sheets."""

    overrides: DataFrame
    modeled: DataFrame
    fallback: DataFrame
    ratios: DataFrame


class Inputs:
    """The input tables in one folder, each a file or folder named ``<table>.<format>``.

    Tables are loaded and validated lazily, so a job requires only those it reads.
    To replace a table's file, pass a DataFrame or catalog table name as a keyword argument named after
    the input; if all are passed, no folder is needed. When a ``stored`` forecast is provided, jobs
    decorated with ``accepts_stored`` report on it instead of recomputing the forecast.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        stored: StoredForecast | None = None,
        **tables: DataFrame | str,
    ) -> None:
        if unknown := tables.keys() - set(schemas.INPUT_TABLES):
            raise ValueError(f"No such input: {', '.join(sorted(unknown))}")
        self.spark = spark
        self.folder = SharedPath(spark, folder) if folder else None
        self.stored = stored
        self.given = tables
        self._opened = {
            name: (table, name)
            for name, table in tables.items()
            if isinstance(table, DataFrame)
        }

    @classmethod
    def of(cls, spark: SparkSession, data: Source) -> Inputs:
        """Resolve a job's ``data`` argument to an ``Inputs`` instance."""
        return data if isinstance(data, Inputs) else cls(spark, data)

    def replacing(
        self, stored: StoredForecast | None = None, **tables: DataFrame | str
    ) -> Inputs:
        """Return a copy with the specified tables or stored forecast replaced."""
        return Inputs(
            self.spark,
            self.folder and str(self.folder),
            stored or self.stored,
            **{**self.given, **tables},
        )

    def locate(self, name: str) -> tuple[str, str]:
        """Return a table's location and format. Catalog tables have the format 'table'."""
        if isinstance(self.given.get(name), str):
            return self.given[name], "table"
        for fmt in FILE_FORMATS:
            if self.folder and (self.folder / f"{name}.{fmt}").exists():
                return str(self.folder / f"{name}.{fmt}"), fmt
        raise FileNotFoundError(
            f"No {name}.{{{','.join(FILE_FORMATS)}}} in {self.folder}"
        )

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table does.

        Files need only a listing. Views, partitioned tables and caller-provided DataFrames need a full scan.
        """
        if isinstance(self.given.get(name), DataFrame):
            return _compute_checksum(self.given[name])
        try:
            location, fmt = self.locate(name)
        except FileNotFoundError:
            return "absent"
        folder = (
            _get_table_location(self.spark, location) if fmt == "table" else location
        )
        if folder is None:
            return _compute_checksum(_read_raw(self.spark, location, fmt))
        return _compute_checksum(
            self.spark.read.load(folder, "binaryFile", recursiveFileLookup=True).drop(
                "content"
            )
        )

    def content_digest(self, name: str) -> str:
        """Return a checksum that depends only on the table's rows. Unlike ``fingerprint``, it always scans them."""
        return _compute_checksum(getattr(self, name))

    def _read(self, name: str, schema: Schema, by_position: bool = False) -> DataFrame:
        if name not in self._opened:
            location, fmt = self.locate(name)
            self._opened[name] = _read_raw(self.spark, location, fmt), location
        raw_df, source_name = self._opened[name]
        return conform_to_schema(raw_df, schema, source_name, by_position)

    @cached_property
    def indicator_sheet(self) -> DataFrame:
        """Raw economic indicators, with one row per series and one string column per year."""
        return self._read("indicator_sheet", schemas.INDICATOR_SHEET)

    @cached_property
    def positional_sheet(self) -> DataFrame:
        """The indicator sheet with columns mapped by position instead of by header."""
        return self._read("indicator_sheet", schemas.INDICATOR_SHEET, by_position=True)

    @cached_property
    def model_sheet(self) -> DataFrame:
        """Raw regression parameters, roughly one row per country; columns are mapped by position."""
        return self._read("model_sheet", schemas.MODEL_SHEET, by_position=True)

    @cached_property
    def analyst_overrides(self) -> DataFrame:
        """Manually entered tonnages that take precedence over computed ones."""
        return self._read("analyst_overrides", schemas.ANALYST_OVERRIDES)

    @cached_property
    def country_regions(self) -> DataFrame:
        """One row per country with its region; defaults to the built-in mapping if the input is missing."""
        try:
            return self._read("country_regions", schemas.COUNTRY_REGIONS)
        except FileNotFoundError:
            return build_region_dimension(self.spark)

    @cached_property
    def sheet_export_lines(self) -> DataFrame:
        """CSV exports of the sheets, with one row per numbered line."""
        return self._read("sheet_export_lines", schemas.SHEET_EXPORT_LINES)

    @cached_property
    def indicator_releases(self) -> DataFrame:
        """Full series published after the sheet was imported; rows with the same ID are duplicates."""
        return self._read("indicator_releases", schemas.INDICATOR_RELEASES)

    @cached_property
    def override_edits(self) -> DataFrame:
        """The override change log; rows with the same ID are duplicates."""
        return self._read("override_edits", schemas.OVERRIDE_EDITS)

    @cached_property
    def steel_actuals(self) -> DataFrame:
        """Reported steel output, including later restatements."""
        return self._read("steel_actuals", schemas.STEEL_ACTUALS)

    @cached_property
    def steel_use(self) -> DataFrame:
        """Typical annual steel use by country and industry; empty if the input is missing."""
        try:
            return self._read("steel_use", schemas.STEEL_USE)
        except FileNotFoundError:
            return self.spark.createDataFrame(
                [], schemas.to_ddl(schemas.STEEL_USE)
            ).limit(0)

    @cached_property
    def demand_scenarios(self) -> DataFrame:
        """Named sets of planning assumptions."""
        return self._read("demand_scenarios", schemas.DEMAND_SCENARIOS)


# The type of every job's ``data`` argument: an input folder path or a caller-provided ``Inputs``.
Source = str | Inputs


def accepts_stored(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a job as using the inputs' stored forecast when one is available."""
    job.accepts_stored = True
    return job
