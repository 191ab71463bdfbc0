"""Sorting and window operations for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    asc_nulls_last,
    col,
    desc,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    spark_partition_id,
    struct,
)

from ferrocast.storage.scratch import stage


def order_output(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last. Rows that tie on the keys may span several partitions."""
    return df.orderBy(*map(asc_nulls_last, keys), spark_partition_id())


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep each group's first ``n`` rows, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col("place") <= n)


def _assign_range_slices(
    df: DataFrame, order_by: Sequence[str], slices: int | None
) -> DataFrame:
    """Range-partition the rows into similar-sized slices and record the partition ID in ``_slice``.

    Spark resamples the range boundaries in every query, so the result is staged to keep the IDs stable.
    """
    partitioned = (
        df.repartitionByRange(slices, *order_by)
        if slices
        else df.repartitionByRange(*order_by)
    )
    return stage(partitioned.withColumn("_slice", spark_partition_id()))


def with_adjacent(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    following: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Add an ``adjacent`` struct with the ``columns`` of the previous, or following, row in the group.

    Equivalent to ``lag`` or ``lead``, but scales to groups of any size. Rows are range-partitioned into
    slices and each boundary row is copied to the adjacent slice, so no window partition spans more
    than one slice of a group. ``order_by`` must be unique within a group.
    """
    sort_order = [desc(name) if following else asc(name) for name in order_by]
    sliced = _assign_range_slices(df, [*keys, *order_by], slices).withColumn(
        "_own", struct(*columns)
    )

    sort_key = struct(*keys, *order_by)
    row_struct = struct(*keys, *order_by, "_own")
    boundaries = array_distinct(
        array(min_by(row_struct, sort_key), max_by(row_struct, sort_key))
    )
    boundary_rows = (
        sliced.groupBy("_slice")
        .agg(boundaries.alias("ends"))
        .select("_slice", inline("ends"))
        .withColumn(
            "_borrower",
            lead("_slice").over(Window.partitionBy(*keys).orderBy(sort_order)),
        )
        .where(col("_borrower") != col("_slice"))
        .withColumn("_slice", col("_borrower"))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(sort_order)
    return (
        sliced.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("adjacent", lag("_own").over(slice_window))
        .where(col("_borrower").isNull())
        .drop("_slice", "_own", "_borrower")
    )


def _number_rows(
    df: DataFrame, order_by: Sequence[str], slices: int | None
) -> tuple[DataFrame, int]:
    """Return the rows with a 0-based ``position``, and the row count. Only one count per slice is collected."""
    sliced = _assign_range_slices(df, order_by, slices)
    slice_sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = [
        0,
        *accumulate(
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0) + 1)
        ),
    ]
    local_index = row_number().over(Window.partitionBy("_slice").orderBy(*order_by)) - 1
    position = lit(offsets)[col("_slice")].cast("long") + local_index
    return sliced.withColumn("position", position).drop("_slice"), offsets[-1]


def with_position(
    df: DataFrame, order_by: Sequence[str], slices: int | None = None
) -> DataFrame:
    """Add ``position``, a 0-based global ``row_number``, without a single-partition window."""
    return _number_rows(df, order_by, slices)[0]


def with_band(
    df: DataFrame, order_by: Sequence[str], num_bands: int, slices: int | None = None
) -> DataFrame:
    """Add ``band``, a 0-based global ``ntile``. If the rows do not divide evenly, earlier bands get one extra."""
    numbered, row_count = _number_rows(df, order_by, slices)
    band_size, remainder = divmod(row_count, num_bands)
    band_ends = [
        band * band_size + min(band, remainder) for band in range(1, num_bands + 1)
    ]
    band = size(F.filter(lit(band_ends), lambda end: end <= col("position")))
    return numbered.withColumn("band", band).drop("position")
