"""Approximate profiling of the full indicator sheet using fixed-size sketches.

Indicator and source are low-cardinality keys, so each group is very large. Each task builds partial
sketches before unpivoting, and these are merged in two stages so that no single task receives them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    transform,
    xxhash64,
)

from ferrocast.columns import AMOUNT_TYPE, SERIES_KEY
from ferrocast.functions.cells import parse_noisy_number
from ferrocast.plans.series import horizon_cells
from ferrocast.plans.silver import filter_country_series
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source

_SKETCH_MERGE_BUCKETS = 256
# A KLL sketch of this size has a rank error of about 0.3%.
_KLL_SIZE = 1024
# 2**14 HyperLogLog buckets give a standard error of about 0.8%.
_HLL_BITS = 14
_FIXED_POINT_SCALE = 1_000_000

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _build_partial_sketches(
    df: DataFrame, key: str, yearly_structs: Sequence[str]
) -> DataFrame:
    merge_bucket = pmod(spark_partition_id(), lit(_SKETCH_MERGE_BUCKETS))
    return (
        df.withColumn("lane", merge_bucket)
        .groupBy(key, "lane")
        .agg(expr(f"array({', '.join(yearly_structs)})").alias("years"))
        .select(key, inline("years"))
        .where("cells > 0")
    )


def approx_indicator_quantiles(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each indicator's quantiles across countries per year, for setting validation thresholds.

    The count, minimum and maximum are exact. Values are sketched as fixed-point integers (millionths),
    so each quantile is an observed value.
    """
    scaled_values = transform(
        horizon_cells(settings),
        lambda cell: (parse_noisy_number(cell) * _FIXED_POINT_SCALE).cast("bigint"),
    )
    wide_df = filter_country_series(Inputs.of(spark, data).indicator_sheet).select(
        "indicator", scaled_values.alias("v")
    )
    yearly_structs = [
        f"struct({year} AS year, count(v[{i}]) AS cells, min(v[{i}]) AS low, max(v[{i}]) AS high,"
        f" kll_sketch_agg_bigint(v[{i}], {_KLL_SIZE}) AS sketch)"
        for i, year in enumerate(settings.years)
    ]
    merged_sketch = kll_merge_agg_bigint("sketch", _KLL_SIZE)
    stats = {
        "min_value": F.min("low"),
        **{
            name: kll_sketch_get_quantile_bigint(merged_sketch, lit(rank))
            for name, rank in QUANTILES.items()
        },
        "max_value": F.max("high"),
    }
    return (
        _build_partial_sketches(wide_df, "indicator", yearly_structs)
        .groupBy("indicator", "year")
        .agg(
            F.sum("cells").alias("value_count"),
            *(
                (value.cast("decimal(18,0)") / _FIXED_POINT_SCALE)
                .cast(AMOUNT_TYPE)
                .alias(name)
                for name, value in stats.items()
            ),
        )
    )


def approx_source_coverage(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each source's distinct country and series counts, per year and overall (null ``year``)."""
    # xxhash64 skips nulls, so hash a null flag to distinguish a missing indicator from a missing sector.
    series_hash = xxhash64(*SERIES_KEY, col("indicator").isNull())
    wide_df = filter_country_series(Inputs.of(spark, data).indicator_sheet).select(
        "source",
        xxhash64("country").alias("country"),
        series_hash.alias("series"),
        transform(
            horizon_cells(settings), lambda cell: parse_noisy_number(cell).isNotNull()
        ).alias("valued"),
    )
    yearly_structs = [
        f"struct({year} AS year, count_if(valued[{i}]) AS cells,"
        f" hll_sketch_agg(if(valued[{i}], country, NULL), {_HLL_BITS}) AS countries,"
        f" hll_sketch_agg(if(valued[{i}], series, NULL), {_HLL_BITS}) AS series)"
        for i, year in enumerate(settings.years)
    ]
    return (
        _build_partial_sketches(wide_df, "source", yearly_structs)
        .groupingSets([["source", "year"], ["source"]], "source", "year")
        .agg(
            F.sum("cells").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("countries")).alias("approx_countries"),
            hll_sketch_estimate(hll_union_agg("series")).alias("approx_series"),
        )
    )
