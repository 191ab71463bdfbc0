"""Reports on the shift from basic oxygen (BOF) to electric arc (EAF) furnaces and its effect on material demand.

Window inputs have one row per country-year, so each country partition is bounded by the horizon length.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ferrocast.columns import (
    BOF,
    COUNTRY_YEAR,
    DEMAND_COLUMNS,
    EAF,
    MATERIAL_COLUMNS,
    TONS,
    TOTAL_TYPE,
    UNIT_FRACTION_TYPE,
)
from ferrocast.operators.skew import skew_aware_join
from ferrocast.plans import gold, silver
from ferrocast.plans.facts import (
    get_current_candidates,
    get_current_facts,
    build_facts,
    valid_eaf_ratio,
)
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source, accepts_stored

_HALF = Decimal("0.5")


@accepts_stored
def demand_change_drivers(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each year-over-year change in material demand into steel-volume and furnace-mix effects.

    The volume effect is the change at the previous year's mix; the mix effect is the remainder.
    """
    previous_row = lag(struct("year", TONS, "eaf_ratio", *DEMAND_COLUMNS)).over(
        Window.partitionBy("country").orderBy("year")
    )
    previous_shares = {EAF: col("before.eaf_ratio"), BOF: 1 - col("before.eaf_ratio")}

    def yoy_change(column: str) -> Column:
        return col(column) - col(f"before.{column}")

    def build_effects_struct(material: str, demand_column: str) -> Column:
        furnace, intensity = gold.get_material_intensities(settings)[demand_column]
        return struct(
            lit(material).alias("material"),
            yoy_change(demand_column).cast(TOTAL_TYPE).alias("demand_change"),
            (
                previous_shares[furnace].cast(UNIT_FRACTION_TYPE)
                * intensity
                * yoy_change(TONS)
            )
            .cast(TOTAL_TYPE)
            .alias("volume_effect"),
        )

    return (
        get_current_facts(Inputs.of(spark, data), settings)
        .where(col(TONS) > 0)
        .withColumn("before", previous_row)
        .where("before.year = year - 1")
        .select(
            *COUNTRY_YEAR,
            inline(
                array(
                    *(
                        build_effects_struct(*material)
                        for material in MATERIAL_COLUMNS.items()
                    )
                )
            ),
        )
        .withColumn(
            "mix_effect", (col("demand_change") - col("volume_effect")).cast(TOTAL_TYPE)
        )
    )


def eaf_transition(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the change in EAF share for each country that is mapped to a region.

    ``majority_year`` is the year from which every stated share is above 50%.
    """
    inputs = Inputs.of(spark, data)
    ratio = col("ratio")
    yearly_ratios = (
        silver.clean_eaf_ratios(inputs.positional_sheet, settings)
        .where(valid_eaf_ratio().isNotNull())
        .groupBy(*COUNTRY_YEAR)
        .agg(F.min("eaf_ratio").alias("ratio"))
    )
    country_stats = yearly_ratios.groupBy("country").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        min_by(ratio, "year").alias("first_ratio"),
        max_by(ratio, "year").alias("last_ratio"),
        F.max(when(ratio <= _HALF, col("year")).otherwise(0)).alias("last_minority"),
        collect_list("year").alias("years"),
    )
    majority_year = array_min(
        F.filter("years", lambda year: year > col("last_minority"))
    )
    with_region = skew_aware_join(
        country_stats, inputs.country_regions, ["country"]
    ).withColumn("majority_year", majority_year)
    return with_region.select(
        "country",
        "region",
        "first_year",
        "last_year",
        "first_ratio",
        "last_ratio",
        "majority_year",
    )


@accepts_stored
def split_with_carried_ratio(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split output using the forward-filled EAF share, so a missing value does not default to 100% BOF.

    ``ratio_year`` is the year that the share comes from.
    """
    stated_share = when(col("stated_ratio").isNotNull(), struct("year", "stated_ratio"))
    forward_filled = (
        get_current_candidates(Inputs.of(spark, data), settings)
        .withColumn(
            "known",
            last(stated_share, ignorenulls=True).over(
                Window.partitionBy("country").orderBy("year")
            ),
        )
        .withColumns(
            {"ratio_year": col("known.year"), "stated_ratio": col("known.stated_ratio")}
        )
    )
    return build_facts(forward_filled, settings).select(
        *COUNTRY_YEAR, TONS, "ratio_year", "eaf_ratio", BOF, EAF
    )
