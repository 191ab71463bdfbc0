"""Compare countries by the shape of their forecast, independent of market size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, size

from ferrocast.columns import FALLBACK, TONS
from ferrocast.modelling.kmeans import refine_clusters
from ferrocast.modelling.neighbours import find_nearest_neighbours
from ferrocast.operators.ordering import with_band
from ferrocast.plans.facts import get_current_tonnages
from ferrocast.plans.series import collect_year_map
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import Inputs, Source, accepts_stored
from ferrocast.storage.layers import GOLD
from ferrocast.storage.scratch import stage
from ferrocast.storage.tables import Warehouse


def build_outlook_vectors(inputs: Inputs, settings: Settings = DEFAULTS) -> DataFrame:
    """Build each ``country``'s ``vector`` of log growth since the base year, with one entry per later year.

    Entries are clipped to [-1, 1]. A country needs a positive, non-fallback forecast in all of those years.
    """
    forecast_years = range(settings.base_year + 1, settings.last_year + 1)
    log_growth_sql = ", ".join(
        f"least(greatest(ln(double(tons[{year}]) / double(tons[{settings.base_year}])), -1), 1)"
        for year in forecast_years
    )
    return (
        get_current_tonnages(inputs, settings.from_base_year())
        .where((col(TONS) > 0) & (col("forecast_method") != FALLBACK))
        .groupBy("country")
        .agg(collect_year_map(TONS).alias("tons"))
        .where(size("tons") == len(forecast_years) + 1)
        .selectExpr("country", f"array({log_growth_sql}) AS vector")
    )


@accepts_stored
def similar_countries(
    spark: SparkSession, data: Source, settings: Settings = DEFAULTS, peers: int = 5
) -> DataFrame:
    """Find each country's closest peers by the shape of their forecast, for cross-checking outlooks."""
    outlooks = build_outlook_vectors(
        Inputs.of(spark, data), settings
    ).withColumnRenamed("country", "id")
    return find_nearest_neighbours(outlooks, peers).withColumnRenamed("id", "country")


def cluster_country_outlooks(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    types: int = 5,
) -> DataFrame:
    """Cluster countries into market types by the shape of their forecast, and store each cluster's centroid.

    K-means is initialized from equal-frequency bins of ``log_growth``, the growth over the full forecast horizon.
    """
    outlooks = build_outlook_vectors(Inputs.of(spark, data), settings).withColumn(
        "log_growth", element_at("vector", -1)
    )
    initial_assignments = stage(
        with_band(outlooks, ["log_growth", "country"], types).withColumnRenamed(
            "band", "cluster"
        )
    )
    clustered, centroids = refine_clusters(
        initial_assignments, types, width=settings.last_year - settings.base_year
    )

    centroid_table = pa.table(
        {
            "cluster": range(len(centroids)),
            "mean_outlook": pa.array(centroids, pa.list_(pa.float64())),
        }
    )
    Warehouse(spark, output).materialize(
        spark.createDataFrame(
            centroid_table, "cluster int, mean_outlook array<double>"
        ),
        GOLD,
        "outlook_clusters",
        "The mean log growth since the base year of each market type",
    )
    return clustered.select("country", "cluster", "distance", "log_growth")
