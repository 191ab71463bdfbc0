"""Read a folder of exported text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from ferrocast.operators.skew import skew_aware_join
from ferrocast.storage.scratch import stage


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return lines from a batch or streaming text source with their file name and block start offset."""
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def with_line_numbers(lines: DataFrame, spark: SparkSession) -> DataFrame:
    """Convert unmodified ``with_file_metadata`` output to ``file_name``, ``line_no`` (1-based), ``line_text``.

    A large file is split across many tasks. Each indexes the lines of its own block, and a running sum
    of the block line counts gives the offsets, so no task needs the whole file.
    """
    indexed_lines = stage(
        lines.withColumn("position", monotonically_increasing_id()), spark
    )
    block_stats = indexed_lines.groupBy("file_name", "block").agg(
        F.min("position").alias("first"), count("*").alias("size")
    )
    preceding_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("size")
    offsets = block_stats.select(
        "file_name", "block", (preceding_line_count - col("first") + 1).alias("offset")
    )
    return skew_aware_join(indexed_lines, offsets, ["file_name", "block"]).selectExpr(
        "file_name", "position + offset AS line_no", "line_text"
    )


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a folder as numbered lines."""
    return with_line_numbers(with_file_metadata(spark.read.text(folder)), spark)
