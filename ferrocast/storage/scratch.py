"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ferrocast.session import is_local
from ferrocast.storage.files import SharedPath

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ferrocast-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in shared scratch space."""
    return f"{_active_scope.get() or _get_scratch_root(spark)}/ferrocast-{uuid4().hex}"


def stage(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch space and read it back, using ``target_session`` if given.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size
    statistics before it chooses a join strategy.
    """
    spark = target_session or df.sparkSession
    staging_path = scratch_path(spark)
    df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store data staged inside the block in a temporary directory that is deleted on exit.

    Long-running jobs use this to avoid filling up scratch space. DataFrames staged inside
    the block cannot be read after it exits.
    """
    fs, scope_dir = SharedPath(spark, scratch_path(spark)).resolve()
    fs.mkdirs(scope_dir)
    token = _active_scope.set(scope_dir.toString())
    try:
        yield
    finally:
        _active_scope.reset(token)
        fs.delete(scope_dir, True)
