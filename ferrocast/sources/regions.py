"""The built-in country-to-region mapping, used when the inputs do not provide one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ferrocast.sources.schemas import COUNTRY_REGIONS, to_ddl

# The reporting regions and their countries, spelled as in the sheets.
DEFAULT_REGIONS = {
    "Asia": (
        "China",
        "India",
        "Japan",
        "South Korea",
        "Vietnam",
        "Thailand",
        "Malaysia",
        "Indonesia",
        "Philippines",
        "Singapore",
        "Taiwan",
    ),
    "Europe": (
        "Germany",
        "France",
        "Italy",
        "Spain",
        "UK",
        "Netherlands",
        "Belgium",
        "Poland",
        "Sweden",
        "Czech Republic",
        "Austria",
        "Switzerland",
        "Norway",
        "Denmark",
        "Finland",
        "Portugal",
        "Greece",
        "Ireland",
        "Hungary",
        "Romania",
        "Ukraine",
        "Russia",
        "Turkey",
    ),
    "North America": ("USA", "Canada", "Mexico"),
    "South America": ("Brazil", "Argentina", "Chile", "Colombia", "Peru"),
    "Middle East & Africa": (
        "Saudi Arabia",
        "Iran",
        "UAE",
        "Qatar",
        "Kuwait",
        "Iraq",
        "Egypt",
        "Algeria",
        "South Africa",
        "Kenya",
        "Morocco",
        "Tunisia",
        "Nigeria",
        "Ethiopia",
        "Ghana",
    ),
    "Oceania": ("Australia", "New Zealand"),
    "C.I.S.": (
        "Kazakhstan",
        "Azerbaijan",
        "Uzbekistan",
        "Belarus",
        "Armenia",
        "Georgia",
        "Moldova",
    ),
}


def build_region_dimension(
    spark: SparkSession,
    countries_by_region: Mapping[str, Sequence[str]] = DEFAULT_REGIONS,
) -> DataFrame:
    """Build a ``country``, ``region`` dimension table from a mapping of regions to their countries."""
    region_by_country = {
        country: region
        for region, countries in countries_by_region.items()
        for country in countries
    }
    if len(region_by_country) < sum(map(len, countries_by_region.values())):
        raise ValueError("A country may belong to only one region")
    # Unlike a list of rows, an Arrow table gives Spark's optimizer a size estimate.
    arrow_table = pa.table(
        {"country": list(region_by_country), "region": list(region_by_country.values())}
    )
    return spark.createDataFrame(arrow_table, to_ddl(COUNTRY_REGIONS))
