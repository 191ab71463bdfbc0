"""Forecast calculations. Results are exact to six decimal places, and null on overflow."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ferrocast.columns import AMOUNT_TYPE, BOF, EAF, FALLBACK_ROUTE, MODEL_ROUTE, TONS
from ferrocast.functions.arithmetic import amount


def route_by_correlation(
    df: DataFrame, threshold: Decimal, column: str = "corr"
) -> DataFrame:
    """Add ``primary_indicator``: the model route at or above the threshold, otherwise the fallback route."""
    route = when(col(column) >= threshold, MODEL_ROUTE).otherwise(FALLBACK_ROUTE)
    return df.withColumn("primary_indicator", route)


def score_linear_model(
    df: DataFrame, x: str = "value", slope: str = "slope", intercept: str = "intercept"
) -> DataFrame:
    """Add the crude steel tonnage, computed as ``slope * x + intercept``."""
    return df.withColumn(TONS, amount(col(slope) * col(x) + col(intercept)))


def constant_forecast(df: DataFrame, year: int, tons: Decimal) -> DataFrame:
    """Return a constant tonnage forecast for each row's country in the given year."""
    return df.select(
        "country", lit(year).alias("year"), lit(tons).cast(AMOUNT_TYPE).alias(TONS)
    )


def split_by_share(
    df: DataFrame, total: str = TONS, share: str = "eaf_ratio"
) -> DataFrame:
    """Split a tonnage into its electric-arc (EAF) share and the exact remainder as basic-oxygen (BOF) output."""
    eaf_tons = amount(col(total) * col(share))
    return df.withColumns({BOF: amount(col(total) - eaf_tons), EAF: eaf_tons})


def apply_intensities(
    df: DataFrame, factors: Mapping[str, tuple[str, Decimal]]
) -> DataFrame:
    """Add a column per entry of ``factors``: its source column times its intensity in tonnes per tonne."""
    return df.withColumns(
        {
            name: amount(col(source) * factor)
            for name, (source, factor) in factors.items()
        }
    )
