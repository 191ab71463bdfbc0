"""Tests for the query plan properties that let jobs scale to a large, skewed sheet."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, lit, spark_partition_id

from ferrocast.jobs.build import Build
from ferrocast.jobs.single_tables import clean_indicators, global_steel_dashboard
from ferrocast.modelling.country_models import build_model_observations
from ferrocast.plans.gold import filter_predictor_series
from ferrocast.plans.silver import named_rows
from ferrocast.reports.compound_growth import forecast_cagr_check
from ferrocast.reports.indicators import indicator_growth
from ferrocast.reports.markets import country_year_facts, top_markets
from ferrocast.sources.inputs import Inputs
from ferrocast.storage.scratch import stage
from tests.compare import assert_same_rows, run_sql_definition
from tests.plans import executed_plan, scan_details
from tests.tables import arrow_table, day, land, series, write_tables

# Lower the thresholds so Spark plans a few thousand rows as it would terabytes of data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write a skewed, multi-file sheet where most series belong to one country's predictor indicator."""
    data_dir = tmp_path_factory.mktemp("lopsided")
    countries = [f"Land {i}" for i in range(64)]
    for i, country in enumerate(countries):
        hot_key_series = [
            series("Bigland", "Output", {2024: i * 50 + n}, sector=f"{i}/{n}")
            for n in range(50)
        ]
        land(
            data_dir,
            "indicator_sheet",
            [*hot_key_series, series(country, "Output", {2024: i})],
        )
    return write_tables(
        data_dir,
        model_sheet=[
            (country, "Output", "90%", "2", "1") for country in ["Bigland", *countries]
        ],
        analyst_overrides=[],
        country_regions=[],
        steel_actuals=[
            (n, country, 2024, 1, None, day(0))
            for n, country in enumerate(["Bigland", *countries])
        ],
    )


def test_skew_join_splits_hot_series_key_when_broadcast_is_disabled(
    spark, lopsided_dir, configure
):
    configure(LARGE_SCALE_CONF)
    facts_df = country_year_facts(spark, lopsided_dir)
    assert_same_rows(facts_df, run_sql_definition(lopsided_dir, "country_year_facts"))
    assert "skew=true" in executed_plan(facts_df)
    assert "BroadcastExchange" not in executed_plan(facts_df)


def test_unused_indicators_are_filtered_before_shuffle_with_many_predictors(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "30k"})
    data_dir = write_tables(
        tmp_path,
        indicator_sheet=[
            series("Land 7", name) for name in ("Index 7", "Index 8", "Unused")
        ],
        model_sheet=[(f"Land {i}", f"Index {i % 1001}") for i in range(60_000)],
    )
    inputs = Inputs(spark, data_dir)
    predictors_df = filter_predictor_series(
        inputs.indicator_sheet, named_rows(inputs.model_sheet)
    )
    assert [row.indicator for row in predictors_df.collect()] == ["Index 7"]
    plan_nodes = re.findall(
        "Exchange hashpartitioning|BroadcastHashJoin|FileScan",
        executed_plan(predictors_df),
    )[:3]
    assert plan_nodes == ["Exchange hashpartitioning", "BroadcastHashJoin", "FileScan"]


@pytest.mark.parametrize(
    "tonnages", [range(0, -1500, -1), [0] * 1500], ids=["different", "equal"]
)
def test_country_year_with_many_nonpositive_overrides_is_split_across_tasks(
    spark, tmp_path, configure, tonnages
):
    configure(LARGE_SCALE_CONF)
    overrides = [("Bigland", 2024, tons) for tons in tonnages]
    data_dir = write_tables(
        tmp_path, indicator_sheet=[], model_sheet=[], analyst_overrides=overrides
    )
    files = global_steel_dashboard(spark, data_dir, str(tmp_path / "out")).inputFiles()
    rows_per_file = [
        pq.read_metadata(file.removeprefix("file://")).num_rows for file in files
    ]
    assert sum(rows_per_file) == 1500**2
    assert max(rows_per_file) < 0.25 * sum(rows_per_file)


def test_long_table_is_clustered_by_country_and_splits_skewed_country(
    spark, lopsided_dir, configure
):
    configure({**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": 64})
    files = clean_indicators(spark, lopsided_dir).inputFiles()
    countries_per_file = [
        pq.read_table(file.removeprefix("file://"))["country"].to_pylist()
        for file in files
    ]
    file_counts = Counter(
        country for countries in countries_per_file for country in set(countries)
    )
    assert sum(map(len, countries_per_file)) == 64 * 51
    assert max(map(len, countries_per_file)) < 0.25 * 64 * 51
    assert 4 < file_counts["Bigland"] < len(files)


def test_sort_partition_size_stays_bounded_for_large_sheet(spark, tmp_path):
    num_rows = 24_000 * max(spark.sparkContext.defaultParallelism, 8)
    blank_row_df = spark.createDataFrame(arrow_table("indicator_sheet", [{}])).drop(
        "location", "sector"
    )
    keys_df = spark.range(num_rows).selectExpr(
        "if(id % 4 = 0, 'Bigland', string(id div 8)) location", "string(id) sector"
    )
    sheet_df = keys_df.crossJoin(broadcast(blank_row_df)).withColumn("y2024", lit("1"))
    values_df = Build.at(
        spark, Inputs(spark, indicator_sheet=sheet_df), str(tmp_path)
    ).plan("clean_indicators")
    series_per_task = [
        row["count"]
        for row in values_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(series_per_task) == num_rows
    assert max(series_per_task) < 20_000


def test_years_stay_aligned_when_cells_are_empty_or_contain_pipes(spark, tmp_path):
    cells = {
        2003: "|",
        2004: "1|2",
        2005: None,
        2006: "",
        2007: "7",
        2008: "8|",
        2033: "33",
    }
    data_dir = write_tables(
        tmp_path, indicator_sheet=[series("Aland", "Output", cells)]
    )
    assert [
        (row.year, row.value) for row in clean_indicators(spark, data_dir).collect()
    ] == [(2007, 7), (2033, 33)]


def test_long_table_prunes_unused_years_and_shuffles_before_unpivot(spark, small_dir):
    values_df = Build.at(spark, small_dir, None).plan("clean_indicators")
    assert re.findall("Generate|Exchange", executed_plan(values_df)) == [
        "Generate",
        "Generate",
        "Exchange",
    ]
    assert "y2002" not in scan_details(values_df, "ReadSchema")[0]


def test_facts_scan_indicator_sheet_once(spark, small_dir, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        "ferrocast.plans.facts.stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    facts_df = country_year_facts(spark, small_dir)
    scans = [
        scan for df in (facts_df, *staged_dfs) for scan in scan_details(df, "Location")
    ]
    assert sum("indicator_sheet" in scan for scan in scans) == 1


def test_many_series_and_models_for_one_country_avoid_join_explosion(spark, tmp_path):
    num_rows = 50_000
    data_dir = write_tables(
        tmp_path,
        indicator_sheet=[
            series("Bigland", "Output", {2024: i + 1}) for i in range(num_rows)
        ],
        model_sheet=[
            ("Bigland", "Output", "90%", str(i - 1), "0") for i in range(num_rows)
        ],
        analyst_overrides=[],
    )
    (fact,) = country_year_facts(spark, data_dir).collect()
    assert (fact.crude_steel_tons_thousands, fact.disputed) == (-num_rows, True)


def test_scan_prunes_unused_columns_and_years(spark, small_dir):
    read_schemas = scan_details(forecast_cagr_check(spark, small_dir), "ReadSchema")
    (sheet_schema,) = [schema for schema in read_schemas if "y2033" in schema]
    assert "y2023" in sheet_schema
    assert not [
        name for name in ("y2022", "sector", "contact_email") if name in sheet_schema
    ]


def test_year_over_year_growth_uses_one_shuffle_and_no_sort(spark, lopsided_dir):
    plan = executed_plan(indicator_growth(spark, lopsided_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort" not in plan


def test_model_observations_have_one_row_per_year_regardless_of_series_count(
    spark, lopsided_dir
):
    assert (
        build_model_observations(Inputs(spark, lopsided_dir))
        .where("country = 'Bigland'")
        .count()
        == 1
    )


def test_rank_limit_is_applied_before_shuffle(spark, small_dir):
    plan = executed_plan(top_markets(spark, small_dir))
    assert "row_number(), 20, Partial" in plan
    assert "SinglePartition" not in plan
