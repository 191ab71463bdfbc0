"""Deterministic, size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from ferrocast.llm.texts import text_or_empty
from ferrocast.storage.scratch import stage


class TrainingSample(NamedTuple):
    """The sampled ``rows`` (text_key, label, text) and the distinct text count per label before sampling."""

    rows: DataFrame
    population: dict


def text_key() -> Column:
    """Return the text hash used as the deduplication key when sampling."""
    return xxhash64(text_or_empty()).alias("text_key")


def uniform(key: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1)."""
    return (shiftrightunsigned(key, 12) + 0.5) / float(2**52)


def sample_per_label(
    docs: DataFrame, labels: DataFrame, per_label: int, most_labels: int
) -> TrainingSample:
    """Sample at most ``per_label`` distinct texts from ``docs`` for each label in ``labels`` (text_key, label).

    Sampling runs on the keys, so only the selected texts are shuffled. Null labels are ignored.
    Raises ``ValueError`` if there are more than ``most_labels`` distinct labels, which bounds the broadcast size.
    """
    labels = stage(labels.where(col("label").isNotNull()).distinct())
    label_counts = labels.groupBy("label").count()
    population = dict(label_counts.take(most_labels + 1))
    if len(population) > most_labels:
        raise ValueError(
            f"The training rows have more than {most_labels} different labels"
        )

    label_counts = broadcast(
        docs.sparkSession.createDataFrame(list(population.items()), label_counts.schema)
    )
    uniform_hash = uniform(col("text_key"))
    # Prefilter to slightly more than per_label keys per label, so collect_list stays small even for skewed labels.
    candidates = labels.join(label_counts, "label").where(
        uniform_hash * col("count") <= per_label + 5 * math.sqrt(per_label)
    )
    smallest_keys = F.slice(sort_array(collect_list("text_key")), 1, per_label)
    sampled_keys = (
        candidates.groupBy("label")
        .agg(smallest_keys.alias("keys"))
        .select(explode("keys").alias("text_key"), "label")
    )
    texts = docs.select(text_key(), text_or_empty().alias("text")).join(
        broadcast(sampled_keys), "text_key"
    )
    return TrainingSample(
        stage(texts.dropDuplicates(["text_key", "label"])), population
    )
