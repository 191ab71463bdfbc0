"""Tests for reading the supported input formats and validating settings."""

from decimal import Decimal

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from ferrocast.jobs.single_tables import (
    clean_eaf_ratios,
    clean_indicators,
    clean_model_params,
)
from ferrocast.operators.projections import SchemaError
from ferrocast.settings import Settings
from ferrocast.sources.inputs import Inputs, scan_overrides
from ferrocast.sources.regions import build_region_dimension
from tests.compare import assert_same_rows
from tests.tables import INDICATOR_HEADER, arrow_table, land, series

SHEET = arrow_table("indicator_sheet", [series("Aland", "EAF share", {2003: 25})])
MODELS = arrow_table("model_sheet", [("Aland", "Output", "80%", "2", "1", "1%", None)])


def test_missing_sheet_column_is_reported_in_schema_error(spark, tmp_path):
    pq.write_table(SHEET.drop_columns(["y2010"]), tmp_path / "indicator_sheet.parquet")
    with pytest.raises(
        SchemaError, match="indicator_sheet.parquet: missing columns: y2010"
    ):
        clean_indicators(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="at least 45 columns, found 44"):
        clean_eaf_ratios(spark, str(tmp_path))


def test_positional_sheets_ignore_headers_and_extra_columns(spark, tmp_path):
    for name, table in {
        "indicator_sheet": SHEET,
        "model_sheet": MODELS.append_column("x", [["note"]]),
    }.items():
        headers = [f"Column {i}.x" for i in range(table.num_columns)]
        pq.write_table(table.rename_columns(headers), tmp_path / f"{name}.parquet")
    assert clean_eaf_ratios(spark, str(tmp_path)).collect() == [
        ("Aland", 2003, 25, Decimal("0.25"))
    ]
    assert clean_model_params(spark, str(tmp_path)).first()[:5] == (
        "Aland",
        "Output",
        Decimal("0.8"),
        2,
        1,
    )


@pytest.mark.parametrize(
    "header", [INDICATOR_HEADER, "\N{BOM}" + INDICATOR_HEADER.replace(",Y", ",")]
)
def test_reads_csv_sheet_with_original_spreadsheet_headers(spark, tmp_path, header):
    line = 'Aland,Output,"Metals, ""hot""",C24,Office,' + ',"1,000"' * 39
    (tmp_path / "indicator_sheet.csv").write_text(f"{header}\n{line}\n", "utf-8")
    row = Inputs(spark, str(tmp_path)).indicator_sheet.first()
    assert (row.location, row.sector, row.nace_code, row.y2033) == (
        "Aland",
        'Metals, "hot"',
        "C24",
        "1,000",
    )


def test_csv_preserves_line_breaks_and_empty_strings_in_any_column_order(
    spark, awkward_rows, tmp_path
):
    edits = arrow_table("override_edits", awkward_rows["override_edits"])
    assert {"", "Two\nlines"} <= set(edits["country"].to_pylist())
    pyarrow.csv.write_csv(
        edits.select(edits.column_names[::-1]), tmp_path / "override_edits.csv"
    )
    assert_same_rows(Inputs(spark, str(tmp_path)).override_edits, edits)


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    "text",
    ["country,region\nB\n", "country,region\nB,Asia,\n", "region,country\nAsia,B\n"],
)
def test_malformed_record_or_mismatched_header_raises(spark, tmp_path, text):
    folder = tmp_path / "country_regions.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("country,region\n" + "Aland,Asia\n" * 3)
    (folder / "b.csv").write_text(text)
    with pytest.raises(Exception, match="Malformed|header does not conform"):
        Inputs(spark, str(tmp_path)).country_regions.select("country").collect()


def test_sheet_files_can_use_different_year_header_styles(spark, tmp_path):
    land(tmp_path, "indicator_sheet", SHEET.to_pylist())
    unprefixed_sheet = SHEET.rename_columns(
        [name.removeprefix("y") for name in SHEET.column_names]
    )
    pq.write_table(
        unprefixed_sheet, tmp_path / "indicator_sheet.parquet" / "bare.parquet"
    )
    assert [
        row.y2003 for row in Inputs(spark, str(tmp_path)).positional_sheet.collect()
    ] == ["25", "25"]


def test_reordered_columns_are_resolved_by_name_but_rejected_by_positional_reads(
    spark, tmp_path
):
    pq.write_table(
        SHEET.select(SHEET.column_names[::-1]), tmp_path / "indicator_sheet.parquet"
    )
    assert_same_rows(Inputs(spark, str(tmp_path)).indicator_sheet, SHEET)
    with pytest.raises(SchemaError, match="must be in the order"):
        clean_eaf_ratios(spark, str(tmp_path))


def test_views_and_dataframes_are_fingerprinted_by_content(spark):
    def get_fingerprints(values_sql):
        df = spark.sql(f"VALUES {values_sql} AS t(country, region)")
        df.createOrReplaceTempView("regions")
        return {
            Inputs(spark, country_regions=source).fingerprint("country_regions")
            for source in (df, "regions")
        }

    assert get_fingerprints("('A', NULL), ('B', 'C')") == get_fingerprints(
        "('B', 'C'), ('A', NULL)"
    )
    assert not get_fingerprints("('A', NULL), ('B', 'C')") & get_fingerprints(
        "(NULL, 'A'), ('B', 'C')"
    )


def test_reads_overrides_from_catalog(spark):
    query = "VALUES ('Aland', 2024L, 0), ('Bland', 2024L, NULL) AS t(COUNTRY, YEAR, CRUDE_STEEL_TONS_THOUSANDS)"
    spark.sql(query).createOrReplaceTempView("typed_overrides")
    assert scan_overrides(
        Inputs(spark, analyst_overrides="typed_overrides")
    ).collect() == [("Aland", 2024, 0)]


def test_accepts_dataframe_in_place_of_input_file(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path), model_sheet=spark.createDataFrame(MODELS))
    assert [row.country for row in clean_model_params(spark, inputs).collect()] == [
        "Aland"
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No model_sheet"):
        clean_model_params(spark, str(tmp_path))


def test_country_mapped_to_multiple_regions_is_rejected(spark):
    with pytest.raises(ValueError, match="only one region"):
        build_region_dimension(spark, {"East": ["Aland"], "West": ["Aland"]})


def test_settings_from_json_preserve_exact_values():
    settings = Settings.from_json(
        '{"scrap_factor": 1.07, "eaf_keywords": ["electric"]}'
    )
    assert (settings.scrap_factor, settings.eaf_keywords, settings.last_year) == (
        Decimal("1.07"),
        ("electric",),
        2033,
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"last_year": 2040},
        {"base_year": 1999},
        {"eaf_keywords": "eaf"},
        {"fallback_column": "corr"},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
