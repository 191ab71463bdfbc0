"""Forecast tests using a small hand-calculated example, varying one input at a time."""

from decimal import Decimal

import pytest

from ferrocast.jobs.build import TABLES, Build, full_build
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.steps.forecasts import completed_regions
from tests.tables import series, write_tables

YEARS = (2002, 2021, 2022, 2023, 2024)


def row(location, indicator, *cells, **labels):
    return series(location, indicator, dict(zip(YEARS, cells)), **labels)


# The countries are real, but their figures are synthetic.
SHEET = [
    row(
        "China",
        "Production index",
        90,
        100,
        110.5,
        "#REF!",
        "1,200",
        sector="Metals, iron",
        nace_code="NACE 24.1",
    ),
    row("China", "EAF share", 9, 10, 12.5, "n/a", "20%"),
    row(
        "Germany:DE",
        "Construction",
        None,
        -250,
        "$50",
        "12-3",
        80,
        sector="Buildings",
        nace_code="F41",
    ),
    row(
        "Germany", "Electric arc furnace share", None, 30, 30, 30, 100, nace_code="none"
    ),
    row("Brazil", "Production index", None, 70, 71, 72, 73),
    row("India", "Production index", None, "NA", "-", 10, "#DIV/0!"),
    row("Total - World", "EAF share", 1, 1, 1, 1, 1),
    row("ID# 7", "Production index", 1, 1, 1, 1, 1),
    row(None, "Production index", 1, 1, 1, 1, 1),
]
MODELS = [
    ("China", "Production index", "95%", "2.5", "1,000", "3.5%", None),
    ("Germany", "Construction", "0.7", "4", "200", "#N/A", "SWIP"),
    ("India", "Production index", "80%", "3", "5", "0.02", "SWIP"),
    ("Brazil", "Production index", "69%", "1", "0", "-1%", "SWIP"),
    ("Atlantis", "Production index", "-80%", "#REF!", "n/a", None, "SWIP"),
    ("Peru", "Production index", "40%", "1", "0", "1%", None),
    ("Total - World", "Production index", "99%", "1", "0", "1%", "SWIP"),
]
OVERRIDES = [
    ("China", 2022, 1300),
    ("China", 2024, None),
    ("Brazil", 2023, 0),
    ("Brazil", 2024, 500),
    ("Brazil", 2034, 9),
]

DASHBOARD = [
    (
        "Atlantis",
        "Other",
        2023,
        1000,
        1000,
        0,
        0,
        1600,
        800,
        0,
        "swip_fallback",
        None,
        None,
    ),
    (
        "Brazil",
        "South America",
        2023,
        0,
        0,
        0,
        0,
        None,
        None,
        None,
        "manual_override",
        None,
        None,
    ),
    (
        "Brazil",
        "South America",
        2024,
        500,
        500,
        0,
        0,
        800,
        400,
        0,
        "manual_override",
        500,
        None,
    ),
    (
        "China",
        "Asia",
        2021,
        1250,
        1125,
        125,
        0.1,
        1800,
        900,
        137.5,
        "modeled",
        None,
        None,
    ),
    (
        "China",
        "Asia",
        2022,
        1300,
        1137.5,
        162.5,
        0.125,
        1820,
        910,
        178.75,
        "manual_override",
        50,
        0.04,
    ),
    ("China", "Asia", 2024, 4000, 4000, 0, 0, 6400, 3200, 0, "modeled", 2700, 27 / 13),
    (
        "Germany",
        "Europe",
        2021,
        -800,
        -560,
        -240,
        0.3,
        None,
        None,
        None,
        "modeled",
        None,
        None,
    ),
    (
        "Germany",
        "Europe",
        2022,
        400,
        280,
        120,
        0.3,
        448,
        224,
        132,
        "modeled",
        1200,
        None,
    ),
    (
        "Germany",
        "Europe",
        2023,
        1000,
        700,
        300,
        0.3,
        1120,
        560,
        330,
        "swip_fallback",
        600,
        1.5,
    ),
    ("Germany", "Europe", 2024, 520, 0, 520, 1, 0, 0, 572, "modeled", -480, -0.48),
    ("India", "Asia", 2023, 35, 35, 0, 0, 56, 28, 0, "modeled", None, None),
]


@pytest.fixture
def example(spark, tmp_path):
    """Return a Build factory with overridable input tables. The example has no region table, so built-ins apply."""

    def create_build(settings=DEFAULTS, **table_overrides):
        tables = {
            "indicator_sheet": SHEET,
            "model_sheet": MODELS,
            "analyst_overrides": OVERRIDES,
            **table_overrides,
        }
        return Build.at(
            spark,
            write_tables(tmp_path / "data", **tables),
            str(tmp_path / "out"),
            settings,
        )

    return create_build


def plain(df):
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.collect()
    ]


def test_full_build_produces_expected_row_counts_and_sorted_dashboard(spark, example):
    build = example()
    summary_df = full_build(spark, str(build.inputs.folder), str(build.warehouse.root))
    row_counts = dict(summary_df.select("table_name", "row_count").collect())
    assert [row_counts[name] for name in TABLES] == [18, 6, 6, 7, 4, 11, 11, 9, 11]
    assert plain(build.dashboard()) == DASHBOARD


def test_override_with_null_country_does_not_drop_other_rows(example):
    forecast = plain(
        example(analyst_overrides=[*OVERRIDES, (None, 2024, 7)]).plan(
            "crude_steel_forecast"
        )
    )
    assert len(forecast) == 12
    assert (None, 2024, 7, "manual_override") in forecast


def test_duplicate_eaf_share_fans_out_dashboard_rows_but_counts_yoy_change_once(
    example,
):
    df = example(indicator_sheet=[*SHEET, SHEET[1]]).plan("global_steel_dashboard")
    yoy_df = df.where("country = 'China' AND year = 2022").select(
        "year_on_year_change_tons", "yoy_growth_rate"
    )
    assert sorted(plain(yoy_df)) == [(0, 0), (0, 0), (0, 0), (50, 0.04)]


def test_eaf_ratios_preserve_raw_country_and_match_keywords_as_substrings(example):
    sheet = [
        {**SHEET[3], "location": "Germany:DE"},
        {**SHEET[4], "indicator": "Seafood output"},
    ]
    ratios_df = (
        example(indicator_sheet=sheet).plan("clean_eaf_ratios").where("year = 2021")
    )
    assert sorted(plain(ratios_df)) == [
        ("Brazil", 2021, 70, 0.7),
        ("Germany:DE", 2021, 30, 0.3),
    ]


def test_unparseable_slope_excludes_country_from_modeled_forecast(example):
    models = [
        ("China", "Production index", "95%", "#DIV/0!", "1,000", None, None),
        *MODELS[1:],
    ]
    modeled_df = example(model_sheet=models).plan("forecast_modeled")
    assert {row.country for row in modeled_df.collect()} == {"Germany", "India"}


def test_settings_control_horizon_routing_fallback_and_demand_factors(example):
    settings = Settings(
        first_year=2002,
        last_year=2021,
        base_year=2021,
        correlation_threshold=0.69,
        fallback_column="primary_indicator",
        fallback_year=2010,
        fallback_tons=10,
        iron_ore_factor=2,
        eaf_keywords=["arc furnace"],
    )
    df = (
        example(settings)
        .plan("raw_material_demand")
        .select("country", "year", "iron_ore_demand_thousands_tons")
    )
    assert sorted(plain(df)) == [
        ("Atlantis", 2010, 20),
        ("Brazil", 2021, 140),
        ("China", 2002, 2450),
        ("China", 2021, 2500),
        ("Peru", 2010, 20),
    ]


def test_builtin_regions_fill_gaps_without_overriding_input_mappings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, country_regions=[("Turkey", "Asia"), ("Atlantis", "Oceania")]
    )
    rows = completed_regions(spark, data_dir).collect()
    regions = dict(rows)
    assert len(rows) == len(regions) == 67
    assert (regions["Turkey"], regions["Atlantis"], regions["UK"]) == (
        "Asia",
        "Oceania",
        "Europe",
    )
    assert "United States" not in regions
