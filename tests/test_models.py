"""Tests that validate fitted models against brute-force solutions and held-out years."""

from collections import defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from ferrocast.modelling.country_models import robust_country_models
from ferrocast.modelling.huber import fit_huber_lines
from ferrocast.modelling.pooled import FEATURES, pooled_growth_model
from ferrocast.modelling.swip import swip_index_forecast
from ferrocast.storage.layers import GOLD
from ferrocast.storage.tables import Warehouse
from tests.compare import run_sql_definition, run_sql
from tests.tables import day, series, write_tables


def huber_loss(residuals, delta):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= delta,
        abs_residuals**2 / 2,
        delta * (abs_residuals - delta / 2),
    ).sum(axis=-1)


def min_huber_loss(x, y, delta):
    """Return the minimum Huber loss by ternary search over the slope, solving exactly for each intercept."""

    def min_loss_at(slope):
        offsets = y - slope * (x - x.mean())
        breakpoints = np.sort(np.concatenate([offsets - delta, offsets + delta]))
        gradients = np.clip(breakpoints[:, None] - offsets, -delta, delta).sum(axis=1)
        return huber_loss(offsets - np.interp(0, gradients, breakpoints), delta)

    high = np.ptp(y) / np.diff(np.unique(x)).min()
    low = -high
    for _ in range(150):
        third = (high - low) / 3
        low, high = (
            (low, high - third)
            if min_loss_at(low + third) < min_loss_at(high - third)
            else (low + third, high)
        )
    return min_loss_at(low)


def assert_optimal_huber_fit(fit, x, y):
    x_centred = x - x.mean()
    ols_residuals = (
        y
        - y.mean()
        - x_centred * (x_centred @ (y - y.mean())) / (x_centred @ x_centred)
    )
    assert fit.delta == pytest.approx(max(2 * np.median(np.abs(ols_residuals)), 0.001))
    assert fit.loss == pytest.approx(
        huber_loss(y - fit.slope * x - fit.intercept, fit.delta), abs=1e-9
    )
    assert fit.loss <= min_huber_loss(x, y, fit.delta) * 1.0001 + 1e-7


def test_huber_fit_minimises_loss_with_outliers():
    rng = np.random.default_rng(0)
    xs = [rng.uniform(50, 150, size) for size in rng.integers(8, 32, 80)]
    ys = [
        (3 * x + rng.normal(0, rng.choice([0, 1e-4, 5]), len(x)))
        * rng.choice([1] * 9 + [0], len(x))
        for x in xs
    ]
    xs = [x * rng.choice([1] * 15 + [1000], len(x)) for x in xs]
    xs, ys = [*xs, np.arange(8.0), np.arange(8.0)], [
        *ys,
        np.full(8, 5.0),
        2 * np.arange(8.0),
    ]
    for fit, x, y in zip(
        fit_huber_lines(pd.Series(xs), pd.Series(ys)).itertuples(), xs, ys
    ):
        assert_optimal_huber_fit(fit, x, y)


def test_huber_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr("ferrocast.modelling.huber._MOST_STEPS", 1)
    x = np.arange(10.0)
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_huber_lines(pd.Series([x]), pd.Series([np.where(x == 9, 900, x)]))


def test_every_ols_model_has_an_optimal_robust_counterpart(spark, awkward_dir):
    points = defaultdict(list)
    for row in run_sql_definition(awkward_dir, "model_points").drop_null().to_pylist():
        points[row["country"], row["indicator_used"]].append(
            (float(row["x"]), float(row["y"]))
        )
    robust_models = robust_country_models(spark, awkward_dir).collect()
    ols_models = run_sql_definition(awkward_dir, "fit_country_models").select(
        ["country", "indicator_used", "points"]
    )
    assert sorted(model[:3] for model in robust_models) == sorted(
        tuple(row.values()) for row in ols_models.to_pylist()
    )
    for model in robust_models:
        assert_optimal_huber_fit(
            model, *np.array(points[model.country, model.indicator_used]).T
        )


def until_2019(data_dir, output_dir):
    """Copy the input tables in a different row order, excluding steel actuals from 2020 onwards."""
    clauses_by_table = {
        "indicator_sheet": "ORDER BY y2010",
        "model_sheet": "ORDER BY slope",
        "steel_use": "",
        "steel_actuals": "WHERE year <= 2019 ORDER BY report_id DESC",
    }
    for name, clauses in clauses_by_table.items():
        pq.write_table(
            run_sql(data_dir, f"SELECT * FROM {name} {clauses}"),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def until_2019_dir(sample_dir, tmp_path_factory):
    return until_2019(sample_dir, tmp_path_factory.mktemp("until_2019"))


def median_error(pairs):
    return np.median(
        [abs(float(predicted) / float(actual) - 1) for predicted, actual in pairs]
    )


def test_pooled_model_beats_naive_baseline_without_data_leakage(
    spark, sample_dir, until_2019_dir, tmp_path
):
    rows = pooled_growth_model(spark, sample_dir, str(tmp_path)).collect()
    held_out = [row for row in rows if row.actual_tons]
    error = median_error((row.predicted_tons, row.actual_tons) for row in held_out)
    baseline_error = median_error((row.base_tons, row.actual_tons) for row in held_out)
    assert len(held_out) >= 200
    assert error < 0.65 * baseline_error

    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.scan_model(GOLD, "pooled_growth_model").columns == list(FEATURES)
    stored_metrics = warehouse.scan_model(GOLD, "pooled_growth_error").first()
    assert tuple(stored_metrics) == pytest.approx(
        (len(held_out), error, baseline_error), rel=0.02
    )
    assert {
        row[:4] for row in pooled_growth_model(spark, until_2019_dir).collect()
    } == {row[:4] for row in rows}


def test_pooled_model_predicts_all_years_for_countries_with_base_year_output(
    spark, awkward_dir
):
    actual_rows = run_sql_definition(awkward_dir, "latest_actuals").to_pylist()
    actuals = {
        (row["country"], row["year"]): row["crude_steel_tons_thousands"]
        for row in actual_rows
    }
    base_tons = {
        country: tons
        for (country, year), tons in actuals.items()
        if year == 2019 and tons > 0
    }
    rows = pooled_growth_model(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(base_tons, range(2020, 2034))
    )
    for row in rows:
        assert (row.base_tons, row.actual_tons) == (
            base_tons[row.country],
            actuals.get(row[:2]),
        )
        assert 0 <= row.predicted_tons < np.inf


def test_swip_index_weights_industries_and_selects_best_available_anchor(
    spark, tmp_path
):
    def make_growth_cells(rate):
        return {
            year: f"{100 * (1 + rate) ** (year - 2023):.6f}"
            for year in range(2003, 2034)
        }

    data_dir = write_tables(
        tmp_path,
        indicator_sheet=[
            series(
                "Aland",
                "Construction output",
                {**make_growth_cells(0.06), 2027: "#REF!"},
                nace_code="F41",
            ),
            series("Aland", "Vehicle assembly", make_growth_cells(0), nace_code="29.1"),
            series("Aland", "Employment", make_growth_cells(-0.2), nace_code="F41"),
            series("Bland", "Real GDP", make_growth_cells(0)),
        ],
        model_sheet=[
            ("Aland", "Real GDP", "40%"),
            ("Aland", "Real GDP", "40%"),
            ("Bland", "Real GDP", "50%", "2", "30"),
            ("Cland", None, "90%", None, None, None, "SWIP"),
            ("Strongland", "Real GDP", "90%"),
        ],
        steel_use=[
            ("Aland", 41, 20),
            ("Aland", 41, 90),
            ("Aland", 29, 10),
            ("Aland", 29, -5),
            ("Bland", 29, 900),
        ],
        steel_actuals=[
            (report_id, "Aland", year, tons, None, day(0))
            for report_id, (year, tons) in enumerate(
                {2020: 480, 2021: 500, 2022: 520, 2023: 90}.items()
            )
        ],
    )
    result = swip_index_forecast(spark, data_dir).collect()
    rows_by_key = {(row.country, row.year): row for row in result}
    assert len(result) == len(rows_by_key) == 3 * 31
    growth_factor = 1.06 ** (2 / 3)
    elasticity = (np.log(growth_factor) * np.log(520 / 480) + 0.01) / (
        2 * np.log(growth_factor) ** 2 + 0.01
    )
    base_tons = {"Aland": 520 * growth_factor**elasticity, "Bland": 230, "Cland": 1000}
    for (country, year), row in rows_by_key.items():
        index = growth_factor ** (year - 2023)
        assert row.swip_index == pytest.approx(100 * index, rel=1e-5)
        assert float(row.crude_steel_tons_thousands) == pytest.approx(
            base_tons[country] * index**elasticity, rel=1e-5
        )
    sources = [
        (rows_by_key[country, 2030].index_source, rows_by_key[country, 2030].anchor)
        for country in base_tons
    ]
    assert sources == [
        ("own", "actuals"),
        ("world", "weak_model"),
        ("world", "placeholder"),
    ]


# The smaller sample has only about 40 eligible countries: enough to show which forecast is better, but not by how much.
@pytest.mark.parametrize(("scale", "ratio"), [("sf0.01", 1.0), ("sf0.1", 0.9)])
def test_swip_forecast_beats_naive_baseline_on_held_out_years(
    spark, data_root, tmp_path, scale, ratio
):
    data_dir = str(data_root / scale)
    rows = swip_index_forecast(spark, until_2019(data_dir, tmp_path)).collect()
    forecast = {row[:2]: row.crude_steel_tons_thousands for row in rows}
    actuals = {
        (row["country"], row["year"]): row["crude_steel_tons_thousands"]
        for row in run_sql_definition(data_dir, "latest_actuals").to_pylist()
        if row["crude_steel_tons_thousands"] > 0
    }
    held_out = [
        key
        for key in actuals.keys() & forecast.keys()
        if key[1] > 2019 and (key[0], 2019) in actuals
    ]
    assert len(held_out) > 100
    error = median_error((forecast[key], actuals[key]) for key in held_out)
    assert error < ratio * median_error(
        (actuals[key[0], 2019], actuals[key]) for key in held_out
    )


@pytest.mark.parametrize(
    "job", [robust_country_models, pooled_growth_model, swip_index_forecast]
)
def test_empty_inputs_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
