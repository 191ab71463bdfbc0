"""Exact nearest neighbours of binary codes by incremental multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments, and each segment is indexed separately. Step m * r + s looks up the
values at Hamming distance r from a query's segment s. A code not found in steps 0 to d differs in more than
d bits, so a query is complete once the step number exceeds its k-th best verified distance. The steps for
each radius run as a single equi-join over all pending queries.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    conv,
    explode,
    isnan,
    length,
    lit,
    lpad,
    regexp_extract_all,
    rpad,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from ferrocast.llm.rankings import top_k_per_query
from ferrocast.operators.ordering import top_n_per_group
from ferrocast.storage.scratch import stage

_WORD_BITS = 32
_MIN_SEGMENT_BITS = 8


def binarize_vector(vector: Column) -> Column:
    """Encode a vector as a binary code with a 1 for each positive component. Null or empty vectors return null."""
    bits = transform(
        vector, lambda value: when((value > 0) & ~isnan(value), "1").otherwise("0")
    )
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    hex_bytes = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return when(size(vector) > 0, unhex(array_join(hex_bytes, "")))


def _deduplicate_codes(df: DataFrame, id_col: str) -> DataFrame:
    return (
        df.select(id_col, "code")
        .dropna()
        .groupBy(id_col)
        .agg(F.min("code").alias("code"))
    )


def _explode_segments(
    df: DataFrame, num_bits: int, num_segments: int, prefix: str
) -> DataFrame:
    """Explode each code into one row per ``segment``, with its ``width``, ``key`` and the code's word columns."""
    word_exprs = {
        f"{prefix}{i}": f"bigint(conv(rpad(hex(substr(code, {4 * i + 1}, 4)), 8, '0'), 16, 10))"
        for i in range(math.ceil(num_bits / _WORD_BITS))
    }
    bit_string_expr = " || ".join(
        f"lpad(bin({name}), {_WORD_BITS}, '0')" for name in word_exprs
    )
    start = f"segment * {num_bits} div {num_segments}"
    end = f"(segment + 1) * {num_bits} div {num_segments}"
    return (
        df.withColumns({name: F.expr(expr) for name, expr in word_exprs.items()})
        .withColumn("digits", F.expr(bit_string_expr))
        .withColumn("segment", explode(sequence(lit(0), lit(num_segments - 1))))
        .withColumn("width", F.expr(f"int({end} - {start})"))
        .withColumn(
            "key", F.expr(f"bigint(conv(substr(digits, {start} + 1, width), 2, 10))")
        )
        .drop("code", "digits")
    )


def _expand_probe_keys(probes: DataFrame, radius: int) -> DataFrame:
    """Replace each ``key`` with all keys that differ from it in exactly ``radius`` bits."""
    probes = probes.where(col("width") >= radius).withColumn("bit", lit(-1))
    for remaining_flips in range(radius, 0, -1):
        probes = probes.withColumn(
            "bit", F.expr(f"explode(sequence(bit + 1, width - {remaining_flips}))")
        )
        probes = probes.withColumn("key", F.expr("key ^ shiftleft(1L, bit)"))
    return probes


def find_nearest_codes(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    bucket_rows: int = 32,
) -> DataFrame:
    """Find the k nearest ``items`` (vec_id, code) for each row of ``queries`` (query_id, code).

    Returns (query_id, rank, vec_id, distance). The result is exact, breaks ties by the smaller id, and
    includes all items if there are fewer than k. Segment width targets about ``bucket_rows`` items per key,
    because each probe is a shuffled row and costs as much as verifying that many codes. For duplicate
    codes, only the ids that can appear in a result are indexed.

    Codes are binary values of any length; shorter ones are zero-padded. Rows with a null id or code are
    dropped. Rows are deduplicated by id, keeping the smallest code. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = stage(_deduplicate_codes(queries, "query_id"))
    items = stage(
        top_n_per_group(
            _deduplicate_codes(items, "vec_id"), ["code"], ["vec_id"], k + 1
        ).drop("place")
    )
    num_bits = 8 * (items.union(queries).agg(F.max(length("code"))).first()[0] or 1)
    segment_bits = max(
        math.log2(max(items.count(), 1) / bucket_rows), _MIN_SEGMENT_BITS
    )
    num_segments = math.ceil(num_bits / round(segment_bits))
    index = stage(
        _explode_segments(items, num_bits, num_segments, "item_").drop("width")
    )
    query_segments = stage(_explode_segments(queries, num_bits, num_segments, "query_"))

    distance = F.expr(
        " + ".join(
            f"bit_count(query_{n} ^ item_{n})"
            for n in range(math.ceil(num_bits / _WORD_BITS))
        )
    )
    is_eligible = col("vec_id") != col("query_id") if skip_own_id else lit(True)
    top_k = None
    pending = query_segments.withColumn("bound", lit(num_bits))
    for radius in count():
        matches = (
            _expand_probe_keys(pending, radius)
            .join(index, ["segment", "key"])
            .where(is_eligible & (distance <= col("bound")))
            .select("query_id", "vec_id", distance.alias("distance"))
        )
        candidates = (
            matches if top_k is None else matches.unionByName(top_k.drop("rank"))
        )
        top_k = stage(top_k_per_query(candidates, asc("distance"), k))

        bounds = top_k.where(col("rank") == k).select(
            "query_id", col("distance").alias("bound")
        )
        next_step = num_segments * (radius + 1) + col("segment")
        pending = (
            query_segments.join(bounds, "query_id", "left")
            .fillna({"bound": num_bits})
            .where(next_step <= col("bound"))
        )
        if pending.isEmpty():
            return top_k
