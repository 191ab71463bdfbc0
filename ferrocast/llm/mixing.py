"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's target is filled with full epochs first. For the remainder, each document gets an exponential
random key divided by its quality, and documents are selected in key order until the budget is filled.
The selection reduces to one cutoff key per source, so it can be applied without sorting the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from ferrocast.llm.prefix_sums import with_prefix_sum
from ferrocast.llm.samples import uniform
from ferrocast.llm.texts import unnest_columns, word_count, nest_columns
from ferrocast.operators.skew import skew_aware_join
from ferrocast.storage.scratch import stage

# A transform that adds a ``weight`` column to a DataFrame with one row per source (source, source_size).
Weighting = Callable[[DataFrame], DataFrame]

_MARKUP_PATTERN = r"[#$%&*|!@^~<>{}=_\\]+"


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""
    weight_rows = [(source, float(weight)) for source, weight in weights.items()]

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weights_df = sources_df.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return skew_aware_join(
            sources_df, weights_df, ["source"], "left", nulls_match=True
        ).fillna({"weight": default})

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_prefix_sum(sources_df, [], [asc_nulls_last("source")], lit(1))
        weight_idx = (col("before") % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        ).drop("before")

    return assign_weights


def plain_text_quality(text: Column | str = "text") -> Column:
    """Return a heuristic quality weight: 1 for plain prose, falling to 0.5 at one run of markup per 100 bytes."""
    length = coalesce(octet_length(text), lit(0)) + 1.0
    return length / (
        length + 100.0 * coalesce(regexp_count(text, lit(_MARKUP_PATTERN)), lit(0))
    )


def _with_targets(sources_df: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit weight until capped sources' excess is redistributed."""
    weight = greatest("weight", lit(0.0))
    max_size = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_size
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, max_size).otherwise(0.0)
        )
        next_scale = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources_df.withColumn("target", least(weight * scale, max_size))
        scale = next_scale


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. ``quotas`` has one row per source: source_size, weight, target, epochs and cutoff."""

    quotas: DataFrame
    _draws: DataFrame
    _keyed_docs: DataFrame

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = when(col("key") <= col("cutoff"), 1).otherwise(0)
        return skew_aware_join(
            df, self.quotas, ["source"], nulls_match=True
        ).withColumn("copies", col("epochs") + extra_copy)

    def counts(self) -> DataFrame:
        """Return one row per document with its size, source size and target, sampled size and number of copies."""
        copies_df = self._with_copies(self._draws).withColumn(
            "taken", col("copies") * col("size")
        )
        return copies_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all input columns, repeating each row once per sampled copy."""
        copies_df = self._with_copies(self._keyed_docs)
        return unnest_columns(
            copies_df.select("row", explode(array_repeat(lit(0), col("copies"))))
        )


def mix_sources(
    docs_df: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs_df`` (doc_id, text, source, ...) with a budget of ``share`` times the input size.

    The budget is split across sources by weight. Each source is capped at ``max_epochs`` epochs, and any
    excess is redistributed to the others. Each source ends within half a document of its target. ``size``
    is a row's token count (default: word count) and ``quality`` is its sampling weight (default:
    ``plain_text_quality``).

    Null sources are grouped as one source, and a null text or size counts as size 0. Rows with null, NaN
    or non-positive quality are sampled last. Rows with the same id, text and quality share a key and are
    sampled as one document. The plan depends only on the rows and the seed. Empty input yields an empty mix.
    """
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    quality = plain_text_quality() if quality is None else quality.cast("double")
    exponential = -log(uniform(xxhash64(lit(seed), "doc_id", "text")))
    sampling_key = exponential / greatest(nanvl(quality, lit(0.0)), lit(1e-100))
    keyed_df = nest_columns(docs_df, source=col("source"), size=size, key=sampling_key)
    doc_keys_df = stage(keyed_df.select("row.doc_id", "source", "size", "key"))

    sources_df = stage(
        weighting(doc_keys_df.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    targets_df = _with_targets(sources_df, share, max_epochs).withColumn(
        "epochs", epochs
    )

    size_by_key_df = doc_keys_df.groupBy("source", "key").agg(
        F.sum("size").alias("size")
    )
    cumulative_df = with_prefix_sum(size_by_key_df, ["source"], ["key"], col("size"))
    cutoffs_df = (
        skew_aware_join(cumulative_df, targets_df, ["source"], nulls_match=True)
        .where("epochs * source_size + before + size / 2 < target")
        .groupBy("source")
        .agg(F.max("key").alias("cutoff"))
    )
    return MixPlan(
        stage(
            skew_aware_join(
                targets_df, cutoffs_df, ["source"], "left", nulls_match=True
            )
        ),
        doc_keys_df,
        keyed_df.drop("size"),
    )
