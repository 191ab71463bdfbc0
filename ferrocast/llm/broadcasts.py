"""Broadcast a fitted model so that each executor receives it only once."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that unpickles as its value. Needed because Spark broadcasts pickle classes only by reference."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package. The caller must bound its size; workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
