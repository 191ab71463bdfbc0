"""Report and model tests using small examples with hand-calculated expected results."""

import pytest

from ferrocast.modelling.country_models import (
    backtest_country_models,
    forecast_intervals,
)
from ferrocast.modelling.histories import smoothed_fallback_forecast
from ferrocast.quality.forecast import duplicate_country_years
from ferrocast.reports.furnaces import demand_change_drivers
from ferrocast.reports.indicators import sector_growth_rollup
from ferrocast.reports.lineage import forecast_lineage
from ferrocast.reports.regions import regional_rollup
from ferrocast.reports.what_if import override_impact, scenario_demand
from tests.tables import day, series, write_tables
from tests.test_worked_example import MODELS, OVERRIDES, SHEET, plain


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        indicator_sheet=SHEET,
        model_sheet=MODELS,
        analyst_overrides=OVERRIDES,
        demand_scenarios=[
            ("electric", 2024, 2, 0.25, 1.5, 0.5, 1),
            ("coal", 2022, 1, -0.2, 2, 1, 1),
        ],
    )


def reports(country, tons_by_year):
    return [
        (hash((country, year)), country, year, tons, None, day(0))
        for year, tons in tons_by_year.items()
    ]


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def test_regional_rollup_sums_totals_and_ratios_require_positive_denominator(
    spark, example_dir
):
    rows = plain(
        regional_rollup(spark, example_dir).where("year <= 2022 OR region = 'Asia'")
    )
    assert sorted(rows) == approx_rows(
        [
            (
                "region",
                "Asia",
                2021,
                1,
                1250,
                1125,
                125,
                1800,
                900,
                137.5,
                0.1,
                1250 / 450,
                None,
            ),
            (
                "region",
                "Asia",
                2022,
                1,
                1300,
                1137.5,
                162.5,
                1820,
                910,
                178.75,
                0.125,
                1300 / 1700,
                0.04,
            ),
            (
                "region",
                "Asia",
                2023,
                1,
                35,
                35,
                0,
                56,
                28,
                0,
                0,
                35 / 2035,
                -1265 / 1300,
            ),
            (
                "region",
                "Asia",
                2024,
                1,
                4000,
                4000,
                0,
                6400,
                3200,
                0,
                0,
                4000 / 5020,
                3965 / 35,
            ),
            (
                "region",
                "Europe",
                2021,
                1,
                -800,
                -560,
                -240,
                0,
                0,
                0,
                None,
                -800 / 450,
                None,
            ),
            (
                "region",
                "Europe",
                2022,
                1,
                400,
                280,
                120,
                448,
                224,
                132,
                0.3,
                400 / 1700,
                None,
            ),
            (
                "world",
                "World",
                2021,
                2,
                450,
                565,
                -115,
                1800,
                900,
                137.5,
                -115 / 450,
                1,
                None,
            ),
            (
                "world",
                "World",
                2022,
                2,
                1700,
                1417.5,
                282.5,
                2268,
                1134,
                310.75,
                282.5 / 1700,
                1,
                1250 / 450,
            ),
        ]
    )


def test_scenarios_apply_from_start_year_and_clamp_shares_between_zero_and_one(
    spark, example_dir
):
    assert sorted(
        plain(scenario_demand(spark, example_dir).where("region = 'Europe'"))
    ) == approx_rows(
        [
            ("coal", "Europe", 2022, 400, 40, 720, 360, 40),
            ("coal", "Europe", 2023, 1000, 100, 1800, 900, 100),
            ("coal", "Europe", 2024, 520, 416, 208, 104, 416),
            ("electric", "Europe", 2024, 1040, 1040, 0, 0, 1040),
        ]
    )


def test_demand_change_drivers_require_consecutive_years_of_positive_production(
    spark, example_dir
):
    assert sorted(
        plain(
            demand_change_drivers(spark, example_dir).where("material != 'coking_coal'")
        )
    ) == [
        ("China", 2022, "iron_ore", 20, 72, -52),
        ("China", 2022, "scrap", 41.25, 5.5, 35.75),
        ("Germany", 2023, "iron_ore", 672, 672, 0),
        ("Germany", 2023, "scrap", 198, 198, 0),
        ("Germany", 2024, "iron_ore", -1120, -537.6, -582.4),
        ("Germany", 2024, "scrap", 242, -158.4, 400.4),
    ]


def test_override_impact_handles_modeled_fallback_and_missing_baselines(
    spark, example_dir
):
    assert sorted(plain(override_impact(spark, example_dir))) == approx_rows(
        [
            ("Brazil", 2023, 0, 1000, "swip_fallback", -1000, -1600, -800, 0, -1),
            ("Brazil", 2024, 500, None, None, 500, 800, 400, 0, None),
            (
                "China",
                2022,
                1300,
                1276.25,
                "modeled",
                23.75,
                33.25,
                16.625,
                3.265625,
                23.75 / 1276.25,
            ),
        ]
    )


def test_lineage_preserves_raw_cell_values(spark, example_dir):
    de_inputs = (
        "Germany:DE",
        "Construction",
        "Buildings",
        None,
        None,
        "$50",
        "4",
        "200",
    )
    assert sorted(plain(forecast_lineage(spark, example_dir).where("year = 2022"))) == [
        (
            "China",
            2022,
            "manual_override",
            1300,
            0.125,
            *[None] * 8,
            "EAF share",
            None,
            "12.5",
        ),
        (
            "Germany",
            2022,
            "modeled",
            400,
            0.3,
            *de_inputs,
            "Electric arc furnace share",
            None,
            "30",
        ),
    ]


def test_duplicate_country_years_reports_fan_out_from_split_and_demand_joins(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        indicator_sheet=[
            series("Aland", "EAF share", {2024: share}) for share in (10, 10, 20)
        ],
        model_sheet=[],
        analyst_overrides=[
            ("Aland", 2024, 5),
            ("Aland", 2024, 0),
            *[("Bland", 2024, -1), (None, 2024, 1)] * 2,
        ],
    )
    assert sorted(plain(duplicate_country_years(spark, data_dir))) == [
        ("Aland", 2024, "manual_override", 2, 2, 3, 2, 2 * 6 * 3),
        ("Bland", 2024, "manual_override", 2, 1, 0, 0, 2 * 2 * 1),
    ]


def test_sector_median_growth_excludes_year_gaps_and_zero_baselines(spark, tmp_path):
    cells = [{2022: 100, 2023: value} for value in (90, 100, 130, 200)] + [
        {2021: 100, 2023: 500},
        {2022: 0, 2023: 5},
    ]
    sheet = [
        series("Aland", "Output", values, sector=str(n), nace_code=f"C24.{n}")
        for n, values in enumerate(cells)
    ]
    data_dir = write_tables(
        tmp_path,
        indicator_sheet=[*sheet, series("Aland", "Output", {2022: 4, 2023: 5})],
    )
    assert sorted(plain(sector_growth_rollup(spark, data_dir)), key=str) == approx_rows(
        [
            ("Other", "Output", 24, 2023, 4, 2, 0.15),
            ("Other", "Output", None, 2023, 1, 1, 0.25),
        ]
    )


@pytest.fixture(scope="module")
def fitted_dir(tmp_path_factory):
    """Write eight observations of y = 10x + 5 +/- 1, with x = 1 or 3. Only Aland has a ninth, after a one-year gap."""
    values = {**dict(zip(range(2010, 2018), [1, 3] * 4)), 2019: 6}
    tons_by_year = dict(zip(range(2010, 2018), [14, 34, 16, 36] * 2))
    return write_tables(
        tmp_path_factory.mktemp("fitted"),
        indicator_sheet=[
            series(country, "Output", values) for country in ("Aland", "Bland")
        ],
        model_sheet=[("Aland", "Output"), ("Bland", "Output")],
        steel_actuals=[
            *reports("Aland", {**tons_by_year, 2019: 900}),
            *reports("Bland", tons_by_year),
        ],
    )


def test_backtest_starts_at_ninth_observation_and_excludes_it_from_training(
    spark, fitted_dir
):
    assert plain(backtest_country_models(spark, fitted_dir)) == approx_rows(
        [("Aland", "Output", 2019, 8, 65, 900, 36)]
    )


def test_prediction_interval_widens_with_distance_from_mean(spark, fitted_dir):
    std_error = (8 / 6 * (1 + 1 / 8 + 16 / 8)) ** 0.5
    expected = (
        "Bland",
        "Output",
        2019,
        65,
        std_error,
        65 - 2 * std_error,
        65 + 2 * std_error,
    )
    assert plain(forecast_intervals(spark, fitted_dir)) == approx_rows([expected])


def test_smoothing_uses_latest_five_consecutive_years_and_lowest_parameters_on_ties(
    spark, tmp_path
):
    step_series = {2025: 7, **dict.fromkeys(range(2027, 2031), 100), 2031: 200}
    actuals = [
        *reports("Aland", step_series),
        *reports("Bland", dict.fromkeys(range(2028, 2032), 100)),
    ]
    data_dir = write_tables(
        tmp_path, indicator_sheet=[], model_sheet=[], steel_actuals=actuals
    )
    assert sorted(plain(smoothed_fallback_forecast(spark, data_dir))) == approx_rows(
        [
            ("Aland", 2032, 0.2, 0.2, 120 + 4 * 0.9),
            ("Aland", 2033, 0.2, 0.2, 120 + 4 * 1.71),
        ]
    )
