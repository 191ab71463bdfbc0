"""Tests that compare approximate aggregates and samples with exact results."""

from collections import Counter, defaultdict

import pytest

from ferrocast.quality.forecast import forecast_review_sample
from ferrocast.quality.profiles import (
    QUANTILES,
    approx_indicator_quantiles,
    approx_source_coverage,
)
from tests.compare import run_sql_definition
from tests.tables import series, write_tables


@pytest.fixture(scope="module")
def crowded_dir(awkward_rows, tmp_path_factory):
    """Write the edge-case sheet plus enough series for one indicator and source to exceed sketch capacity."""
    sheet = list(awkward_rows["indicator_sheet"])
    for n in range(60_000):
        cells = {2024: (n * 7919) % 60_013, 2025: n % 3 or None}
        sheet.append(
            series(f"Land {n % 21_000}", "Crowded", cells, sector=str(n), source="Big")
        )
    for indicator, sector in (("x", None), (None, "x")):
        sheet.append(
            series("Aland", indicator, {2024: 1}, sector=sector, source="Swapped")
        )
    return write_tables(tmp_path_factory.mktemp("crowded"), indicator_sheet=sheet)


@pytest.fixture(scope="module")
def exact_values(crowded_dir):
    return run_sql_definition(crowded_dir, "clean_indicators").to_pylist()


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, crowded_dir, exact_values
):
    groups = defaultdict(list)
    for row in exact_values:
        groups[row["indicator"], row["year"]].append(row["value"])
    estimates = approx_indicator_quantiles(spark, crowded_dir).collect()
    assert Counter((row.indicator, row.year) for row in estimates) == Counter(
        groups.keys()
    )
    for row in estimates:
        values = groups[row.indicator, row.year]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert row.p05 <= row.p50 <= row.p95
        for name, rank in QUANTILES.items():
            quantile = row[name]
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (rank + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= quantile for value in values)
                >= (rank - 0.01) * len(values) - 1
            )


def test_approx_coverage_is_within_five_percent_of_exact_counts(
    spark, crowded_dir, exact_values
):
    groups = defaultdict(list)
    for row in exact_values:
        for year in (row["year"], None):
            groups[row["source"], year].append(
                (row["country"], row["indicator"], row["sector"])
            )
    estimates = approx_source_coverage(spark, crowded_dir).collect()
    assert Counter((row.source, row.year) for row in estimates) == Counter(
        groups.keys()
    )
    for row in estimates:
        keys = groups[row.source, row.year]
        assert row.value_count == len(keys)
        assert row.approx_countries == pytest.approx(
            len({key[0] for key in keys}), rel=0.05
        )
        assert row.approx_series == pytest.approx(len(set(keys)), rel=0.05)


def test_sample_has_exact_stratum_sizes_and_ignores_row_order(
    spark, awkward_rows, awkward_dir, tmp_path
):
    sample = forecast_review_sample(spark, awkward_dir).collect()
    facts = (
        run_sql_definition(awkward_dir, "country_year_facts")
        .select(sample[0].__fields__[:5])
        .to_pylist()
    )
    sizes = Counter((fact["region"], fact["forecast_method"]) for fact in facts)
    assert max(sizes.values()) > 50 > min(sizes.values())
    assert Counter(row[2:4] for row in set(sample)) == {
        stratum: min(size, 50) for stratum, size in sizes.items()
    }
    assert {row[:5] for row in sample} <= {tuple(fact.values()) for fact in facts}
    assert all(row.stratum_rows == sizes[row[2:4]] for row in sample)
    assert sum(row.weight for row in sample) == pytest.approx(len(facts))

    reversed_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in awkward_rows.items()}
    )
    assert sorted(forecast_review_sample(spark, reversed_dir).collect()) == sorted(
        sample
    )
    assert sorted(
        forecast_review_sample(spark, reversed_dir, seed=1).collect()
    ) != sorted(sample)
