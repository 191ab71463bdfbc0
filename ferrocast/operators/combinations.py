"""Multi-way joins on a key that may have duplicates in every table.

A key with n rows in each of three tables yields n**3 rows, so the output explodes even for modest n.
Each table's rows for a skewed key are split into salt buckets. Every combination of one bucket per
table is a grid cell that any task can process. All other keys use regular joins. Intermediate join
results are never reshuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    row_number,
    sort_array,
)

from ferrocast.operators.filters import require_values
from ferrocast.operators.skew import skew_aware_join, salt_bucket_count
from ferrocast.operators.unions import union_all
from ferrocast.storage.scratch import stage

_CELLS_PER_TASK = 256


def join_facts(
    base: DataFrame,
    others: Sequence[DataFrame],
    keys: Sequence[str],
    unique: Sequence[DataFrame] = (),
    fan_out: int = 32,
) -> DataFrame:
    """Left-join ``others`` to ``base``, returning every combination of matching rows. Null keys never match.

    Pass tables with at most one row per key as ``unique`` to skip skew detection for them.
    The added ``first_match`` column is true once per base row: where it joins the first matching row
    of every other table (ascending by column, nulls last).
    """
    tables = [base, *(require_values(table, keys) for table in (*others, *unique))]
    skewed_keys = _find_skewed_keys(
        tables[: 1 + len(others)], keys, fan_out, unsplit=len(unique)
    )
    if skewed_keys.isEmpty():
        return _join_unskewed_keys(tables, keys)
    unskewed_tables = [
        skew_aware_join(table, skewed_keys, keys, "left_anti", nulls_match=True)
        for table in tables
    ]
    return _join_unskewed_keys(unskewed_tables, keys).union(
        _join_skewed_keys(tables, keys, skewed_keys)
    )


def _join_unskewed_keys(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Join the keys whose output fits in one task. Each table's ranking window and join share one shuffle."""
    joined, *others = tables
    rank_columns = [f"_place{i}" for i in range(len(others))]
    for rank_column, table in zip(rank_columns, others):
        order_by = map(asc_nulls_last, table.drop(*keys).columns or keys)
        ranked = table.withColumn(
            rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        joined = joined.join(ranked.hint("merge"), list(keys), "left")
    is_first = (f"coalesce({rank_column}, 1) = 1" for rank_column in rank_columns)
    return joined.withColumn(
        "first_match", expr(" AND ".join(["true", *is_first]))
    ).drop(*rank_columns)


def _join_skewed_keys(
    tables: Sequence[DataFrame], keys: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    """Join the skewed keys by taking the cross product of the rows in each grid cell."""
    sides = {f"_side{i}": table for i, table in enumerate(tables)}
    packed = (
        table.select(*keys, _to_sortable_struct(table, keys).alias(side))
        for side, table in sides.items()
    )
    unioned = union_all(packed, fill_missing=True)
    cells = (
        _replicate_to_cells(
            skew_aware_join(unioned, skewed_keys, keys, nulls_match=True),
            keys,
            list(sides),
        )
        .repartition(_estimate_task_count(skewed_keys), *keys, "_cell")
        .groupBy(*keys, "_cell", "_parts")
    )
    joined = cells.agg(*(sort_array(collect_list(side)).alias(side) for side in sides))
    for i, side in enumerate(sides):
        # An empty bucket must not emit a null-padded row when the table has matches in other buckets.
        joined = joined.where(f"size({side}) > 0 OR _parts[{i}] = 1").selectExpr(
            f"* EXCEPT ({side})", f"posexplode_outer({side}) AS (_place{i}, {side})"
        )
    is_first = (
        f"coalesce(_place{i}, 0) + _cell[{i}] = 0" for i in range(1, len(sides))
    )
    columns = (
        col(side)[name].alias(name)
        for side, table in sides.items()
        for name in table.drop(*keys).columns
    )
    return joined.select(
        *keys, *columns, expr(" AND ".join(["true", *is_first])).alias("first_match")
    )


def _find_skewed_keys(
    tables: Sequence[DataFrame], keys: Sequence[str], fan_out: int, unsplit: int
) -> DataFrame:
    """Stage the keys that are skewed in any table.

    ``_parts`` holds each table's salt bucket count, followed by a 1 for each of ``unsplit`` extra tables.
    """
    tagged_keys = union_all(
        table.select(*keys, lit(i).alias("_table")) for i, table in enumerate(tables)
    )
    # Prefilter on the first key column: its count is an upper bound on the full key's, and partial
    # aggregation leaves far less data to shuffle.
    candidates = (
        tagged_keys.groupBy(keys[0], "_table")
        .agg(count("*").alias("_rows"))
        .where(col("_rows") > fan_out)
    )
    tagged_keys = skew_aware_join(
        tagged_keys,
        stage(candidates.select(keys[0]).distinct()),
        keys[:1],
        "left_semi",
        nulls_match=True,
    )
    bucket_counts = [
        salt_bucket_count(count_if(col("_table") == i), fan_out)
        for i in range(len(tables))
    ]
    buckets_per_key = tagged_keys.groupBy(*keys).agg(
        array(*bucket_counts, *[lit(1)] * unsplit).alias("_parts")
    )
    return stage(buckets_per_key.where("array_max(_parts) > 1"))


def _estimate_task_count(skewed_keys: DataFrame) -> int:
    """Estimate the task count from the cell count. AQE would use input size, which is tiny relative to the output."""
    num_cells = (
        skewed_keys.selectExpr(
            "sum(aggregate(_parts, 1D, (product, parts) -> product * parts))"
        ).first()[0]
        or 1
    )
    return int(
        min(
            num_cells,
            max(
                skewed_keys.sparkSession.sparkContext.defaultParallelism,
                num_cells / _CELLS_PER_TASK,
            ),
        )
    )


def _to_sortable_struct(table: DataFrame, keys: Sequence[str]) -> Column:
    """Pack the non-key columns into a struct that sorts with nulls last."""
    value_columns = table.drop(*keys).columns
    return expr(
        "struct({})".format(
            ", ".join(
                f"isnull(`{name}`) AS `_no_{name}`, `{name}`" for name in value_columns
            )
        )
    )


def _replicate_to_cells(
    df: DataFrame, keys: Sequence[str], sides: Sequence[str]
) -> DataFrame:
    """Assign each row to a salt bucket of its table and replicate it to every cell that uses that bucket.

    Each table's smallest row per key goes to bucket 0. Duplicate rows are counted and re-expanded with
    a copy index, so salting depends only on row content and is deterministic across task retries.
    """
    deduplicated = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    min_rows = deduplicated.groupBy(*keys).agg(
        *(F.min(side).alias(f"_least{side}") for side in sides)
    )
    replicated = skew_aware_join(deduplicated, min_rows, keys, nulls_match=True)
    replicated = replicated.selectExpr("*", "explode(sequence(1, _copies)) AS _copy")
    for i, side in enumerate(sides):
        salt_sql = f"if({side} = _least{side} AND _copy = 1, 0, pmod(xxhash64({side}, _copy), _parts[{i}]))"
        buckets_sql = (
            f"if({side} IS NULL, sequence(0, _parts[{i}] - 1), array({salt_sql}))"
        )
        replicated = replicated.selectExpr("*", f"explode({buckets_sql}) AS _part{i}")
    return replicated.select(
        *df.columns, array(*(f"_part{i}" for i in range(len(sides)))).alias("_cell")
    )
