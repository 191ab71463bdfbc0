"""Data quality checks for the forecast: expectations, duplicate keys, coverage gaps and review sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    try_multiply,
    when,
    xxhash64,
)

from ferrocast.columns import BOF, COUNTRY_YEAR, EAF, IRON_ORE, SCRAP, TONS
from ferrocast.functions.arithmetic import or_zero
from ferrocast.jobs.build import TABLES, Build
from ferrocast.operators.filters import require_values
from ferrocast.operators.joins import attach_region, join_with_default
from ferrocast.operators.measures import apply_intensities, split_by_share
from ferrocast.operators.ordering import top_n_per_group
from ferrocast.operators.skew import skew_aware_join
from ferrocast.operators.unions import union_all
from ferrocast.plans import gold, silver
from ferrocast.plans.facts import get_current_tonnages
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source, accepts_stored


def _run_row_checks(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Evaluate all row-level checks in a single pass and return one result row per check."""
    results = [
        _build_check_result(name, count("*"), count_if(condition))
        for name, condition in failure_conditions.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def _check_uniqueness(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    row_count = col("count")
    result = _build_check_result(
        name, or_zero(F.sum(row_count)), or_zero(F.sum(when(row_count > 1, row_count)))
    )
    return df.groupBy(*keys).count().agg(result.alias("result")).select("result.*")


def _build_check_result(name: str, checked_rows: Column, failed_rows: Column) -> Column:
    return struct(
        lit(name).alias("check_name"),
        checked_rows.alias("checked_rows"),
        failed_rows.alias("failed_rows"),
    )


def check_expectations(build: Build) -> DataFrame:
    """Count the stored rows that violate each expectation. Failures are reported, not raised."""
    params = build.read("clean_model_params")
    dashboard = build.read("global_steel_dashboard")
    tons = col(TONS)
    failure_conditions = {
        "forecast_has_country": col("country").isNull(),
        "forecast_not_negative": tons < 0,
    }
    results = [
        _run_row_checks(
            build.read("clean_eaf_ratios"),
            {"ratio_in_range": ~col("eaf_ratio").between(0, 1)},
        ),
        _run_row_checks(params, {"correlation_in_range": col("corr") > 1}),
        _check_uniqueness(params, "one_model_per_country", ["country"]),
        _run_row_checks(build.read("crude_steel_forecast"), failure_conditions),
        _check_uniqueness(dashboard, "one_row_per_country_year", COUNTRY_YEAR),
        _run_row_checks(
            dashboard, {"split_adds_up": ~tons.eqNullSafe(col(BOF) + col(EAF))}
        ),
    ]
    return union_all(results).withColumn("passed", col("failed_rows") == 0)


def build_expectations(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the data quality checks on the tables in ``output``, first building missing or stale ones."""
    build = Build.at(spark, data, output, settings)
    build.ensure(
        TABLES.keys() - {"clean_indicators", "forecast_fallback", "raw_material_demand"}
    )
    return check_expectations(build)


def duplicate_country_years(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate country-year keys in the dashboard and show which input causes the join fan-out.

    Row counts are computed without materializing the dashboard, so this can run even when the fan-out is too large to build.
    """
    build = Build.at(spark, data, None, settings)
    build.run(["forecast_modeled", "clean_eaf_ratios"])
    forecast = require_values(
        build.plan("crude_steel_forecast", stored=["forecast_modeled"]), ["country"]
    )
    tonnage_counts = forecast.groupBy(*COUNTRY_YEAR, "method", TONS).agg(
        count("*").alias("forecasts")
    )
    ratio_counts = (
        build.read("clean_eaf_ratios")
        .groupBy(*COUNTRY_YEAR, "eaf_ratio")
        .agg(count("*").alias("ratios"))
    )
    splits = split_by_share(
        join_with_default(tonnage_counts, ratio_counts, COUNTRY_YEAR, {"eaf_ratio": 0})
    )

    has_demand = (col(IRON_ORE) > 0) | (col(SCRAP) > 0)
    per_tonnage = (
        apply_intensities(splits, gold.get_material_intensities(settings))
        .groupBy(*COUNTRY_YEAR, "method", TONS, "forecasts")
        .agg(
            or_zero(F.sum("ratios")).alias("ratio_rows"),
            count("ratios").alias("distinct_ratios"),
            F.sum(when(has_demand, coalesce("ratios", lit(1)))).alias("demands"),
        )
    )
    forecast_rows = F.sum("forecasts")
    split_rows = forecast_rows * greatest(F.max("ratio_rows"), lit(1))
    demand_rows = greatest(F.sum(col("forecasts") * col("demands")), lit(1))
    return (
        per_tonnage.groupBy(*COUNTRY_YEAR, "method")
        .agg(
            forecast_rows.alias("forecast_rows"),
            count("*").alias("distinct_tonnages"),
            F.max("ratio_rows").alias("ratio_rows"),
            F.max("distinct_ratios").alias("distinct_ratios"),
            try_multiply(try_multiply(forecast_rows, split_rows), demand_rows).alias(
                "dashboard_rows"
            ),
        )
        .where("forecast_rows > 1 OR ratio_rows > 1")
    )


@accepts_stored
def forecast_coverage_gaps(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each country's year ranges with no forecast, classified as 'leading', 'inner', 'trailing' or 'all'."""
    inputs = Inputs.of(spark, data)
    first_year = settings.first_year
    last_year = settings.last_year
    model_countries = silver.named_rows(inputs.model_sheet).select("country")
    # Add a sentinel year just outside each end of the horizon so every gap has a lower and an upper boundary.
    boundary_years = sort_array(
        concat(collect_set("year"), lit([first_year - 1, last_year + 1]))
    )
    at_start = col("first_year") == first_year
    at_end = col("last_year") == last_year
    gap_kind = (
        when(at_start & at_end, "all")
        .when(at_start, "leading")
        .when(at_end, "trailing")
        .otherwise("inner")
    )
    return (
        union_all(
            [get_current_tonnages(inputs, settings), model_countries], fill_missing=True
        )
        .groupBy("country")
        .agg(boundary_years.alias("posts"))
        .select("country", "posts", posexplode("posts").alias("position", "post"))
        .selectExpr(
            "country",
            "post + 1 AS first_year",
            "get(posts, position + 1) - 1 AS last_year",
        )
        .where("first_year <= last_year")
        .withColumn("gap_kind", gap_kind)
    )


@accepts_stored
def forecast_review_sample(
    spark: SparkSession,
    data: Source,
    settings: Settings = DEFAULTS,
    size: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Return a stratified sample of up to ``size`` forecasts per region and method for manual review.

    Rows are selected by a hash of their country and year, so the sample is deterministic for the same
    inputs and seed. ``weight`` is the number of forecasts that each sampled row represents.
    """
    inputs = Inputs.of(spark, data)
    stratum_keys = ["region", "forecast_method"]
    forecasts = attach_region(
        get_current_tonnages(inputs, settings), inputs.country_regions
    )
    sample = top_n_per_group(
        forecasts,
        stratum_keys,
        [xxhash64(lit(seed), *COUNTRY_YEAR), *COUNTRY_YEAR],
        size,
    )
    stratum_counts = forecasts.groupBy(stratum_keys).agg(
        count("*").alias("stratum_rows")
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return skew_aware_join(
        sample, stratum_counts, stratum_keys, nulls_match=True
    ).select(*COUNTRY_YEAR, *stratum_keys, TONS, "stratum_rows", weight.alias("weight"))
