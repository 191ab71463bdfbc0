"""The two change feeds that update imported inputs, with last-write-wins conflict resolution."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lead, lit, struct, when

from ferrocast.columns import COUNTRY_YEAR, RAW_SERIES_KEY
from ferrocast.functions.labels import extract_label_prefix
from ferrocast.operators.filters import require_values
from ferrocast.operators.skew import skew_aware_join
from ferrocast.operators.unions import latest_per_key
from ferrocast.sources.schemas import (
    ANALYST_OVERRIDES,
    INDICATOR_RELEASES,
    INDICATOR_SHEET,
    OVERRIDE_EDITS,
    Schema,
)


@dataclass(frozen=True)
class ChangeFeed:
    """A change feed in which each record replaces all target rows with the same key.

    The change with the latest ``made_at`` wins regardless of arrival order. The highest ``id`` breaks ties.
    """

    name: str
    schema: Schema
    target: str
    target_schema: Schema
    key: tuple[str, ...]
    required: tuple[str, ...]
    made_at: str
    id: str

    @property
    def order(self) -> tuple[str, str]:
        """The columns used to order changes to the same key."""
        return self.made_at, self.id

    def usable(self, changes_df: DataFrame) -> DataFrame:
        """Return the changes whose required columns are all non-null."""
        return require_values(changes_df, self.required)

    def unusable(self, changes_df: DataFrame) -> DataFrame:
        """Return the distinct changes with a null required column, adding a rejection ``reason``."""
        null_checks = {name: col(name).isNull() for name in self.required}
        reason = coalesce(
            *(when(is_null, f"no_{name}") for name, is_null in null_checks.items())
        )
        return (
            changes_df.where(reduce(operator.or_, null_checks.values()))
            .distinct()
            .withColumn("reason", reason)
        )

    def winners(self, changes_df: DataFrame, *group_cols: str) -> DataFrame:
        """Return the latest valid change per key and ``group_cols``, with the target and ordering columns."""
        valid_df = self.usable(changes_df).select(
            *group_cols, *self.target_schema, *self.order
        )
        return latest_per_key(valid_df, [*group_cols, *self.key], self.order)

    def timeline(
        self,
        target_df: DataFrame,
        changes_df: DataFrame,
        valid_from: Column,
        count: int,
    ) -> DataFrame:
        """Build an SCD Type 2 history of the target over ``count`` successive snapshots, numbered from 0.

        ``valid_from`` is the first snapshot that includes a change. Each row version appears once,
        with a validity interval from ``since`` (inclusive) to ``until`` (exclusive).
        """
        visible_df = (
            self.usable(changes_df)
            .withColumn("since", valid_from)
            .where(col("since") < count)
        )
        version = struct(*self.order)
        key_window = Window.partitionBy(*self.key).orderBy("since")
        updates_df = (
            self.winners(visible_df, "since")
            .withColumn("takes_over", version == F.max(version).over(key_window))
            .where("takes_over")
            .withColumn("until", lead("since", default=count).over(key_window))
            .drop("takes_over", *self.order)
        )
        expiry_df = visible_df.groupBy(*self.key).agg(F.min("since").alias("until"))
        initial_df = skew_aware_join(
            target_df, expiry_df, self.key, "left", nulls_match=True
        ).fillna({"until": count})
        return (
            initial_df.withColumn("since", lit(0))
            .where("since < until")
            .unionByName(updates_df)
        )


# An edit with a null tonnage is a tombstone that deletes the override.
EDITS = ChangeFeed(
    name="override_edits",
    schema=OVERRIDE_EDITS,
    target="analyst_overrides",
    target_schema=ANALYST_OVERRIDES,
    key=COUNTRY_YEAR,
    required=COUNTRY_YEAR,
    made_at="edited_at",
    id="edit_id",
)

RELEASES = ChangeFeed(
    name="indicator_releases",
    schema=INDICATOR_RELEASES,
    target="indicator_sheet",
    target_schema=INDICATOR_SHEET,
    key=RAW_SERIES_KEY,
    required=("location",),
    made_at="published_at",
    id="release_id",
)


def get_affected_countries(df: DataFrame) -> DataFrame:
    """Return the countries raw sheet rows can affect. Models use the cleaned name; EAF shares use the raw name."""
    location = col("location")
    return df.select(
        explode(array(location, extract_label_prefix(location, ":"))).alias("country")
    ).distinct()


def filter_series_by_country(
    sheet: DataFrame, countries_df: DataFrame, as_typed: bool
) -> DataFrame:
    """Filter raw sheet rows by country, matching the raw name if ``as_typed`` and the cleaned name otherwise.

    A small country list is broadcast, so non-matching rows are never shuffled.
    """
    location = col("location")
    keyed_df = sheet.withColumn(
        "country", location if as_typed else extract_label_prefix(location, ":")
    )
    return skew_aware_join(keyed_df, countries_df, ["country"], "left_semi").drop(
        "country"
    )
