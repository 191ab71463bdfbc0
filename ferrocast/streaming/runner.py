"""Shared streaming helpers: reading sources, configuring triggers and processing micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ferrocast.sources.inputs import FILE_FORMATS, Inputs, conform_to_schema, spellings
from ferrocast.sources.schemas import Schema, to_ddl
from ferrocast.storage.files import SharedPath
from ferrocast.storage.scratch import scratch_scope
from ferrocast.storage.tables import Table


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Without an ``interval`` (such as '5 minutes') the query processes all available data and stops,
    which suits a scheduled job; with one it keeps running. ``files_per_batch`` limits the micro-batch size.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with ``maxFilesPerTrigger`` set if a limit is configured."""
        reader = spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def trigger(self) -> dict[str, object]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = Pace()


def read_feed(
    inputs: Inputs, name: str, schema: Schema, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read an input table as a stream with its declared schema, picking up new files in its directory.

    Files are parsed and validated as in a batch job. The stream fails if a CSV file's header differs
    from the one the stream was started with.
    """
    provided_input = inputs.given.get(name)
    if isinstance(provided_input, DataFrame):
        if not provided_input.isStreaming:
            raise ValueError(
                f"{name} is read as a stream, so a batch DataFrame cannot stand in for it"
            )
        return conform_to_schema(provided_input, schema, name)
    location, fmt = inputs.locate(name)
    if fmt == "table":
        return conform_to_schema(
            pace.reader(inputs.spark).table(location), schema, location
        )
    path = SharedPath(inputs.spark, location)
    # Spark's file stream source accepts a directory or a glob, but not the plain path of a single file.
    source_path = path if path.is_folder() else inputs.folder / f"{{{name}}}.{fmt}"
    stream_df = pace.reader(inputs.spark).load(
        str(source_path),
        fmt,
        _infer_file_schema(path, fmt, schema),
        **FILE_FORMATS[fmt],
    )
    return conform_to_schema(stream_df, schema, location)


def _infer_file_schema(path: SharedPath, fmt: str, schema: Schema) -> StructType:
    """Infer the read schema from existing files, falling back to the declared schema.

    For formats that resolve columns by name, also include each declared column's alternative spellings.
    """
    declared_schema = StructType.fromDDL(to_ddl(schema))
    file_schema = StructType(list(declared_schema))
    if path.has_data():
        existing_df = path.spark.read.load(str(path), fmt, **FILE_FORMATS[fmt])
        conform_to_schema(existing_df, schema, str(path))
        file_schema = StructType(list(existing_df.schema))
    if fmt != "csv":
        existing_columns = {header.lower() for header in file_schema.names}
        for field in declared_schema:
            for header in sorted(spellings(field.name) - existing_columns):
                file_schema.add(header, field.dataType)
    return file_schema


def run_into(
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[..., object],
    pace: Pace,
    mode: str = "append",
) -> DataFrame:
    """Run a streaming query that writes to ``table``, and return the table's rows once it terminates.

    ``process_batch(batch_df, batch_id=...)`` must commit to ``table`` last, tagged with that ID. The
    checkpoint is stored under the table's path, so a restart resumes where the query stopped, and a
    micro-batch that Spark replays after a crash is recognised by its tag and skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.tag("batch_id", -1) >= batch_id:
            # A replayed batch must still be evaluated, or the query's state store would miss it.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id=batch_id)

    query = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", str(table.path / "_checkpoint"))
        .trigger(**pace.trigger())
        .foreachBatch(process_batch_once)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def append_stream(table: Table, stream_df: DataFrame, pace: Pace) -> DataFrame:
    """Run a streaming query that appends each row to ``table`` exactly once."""
    table.create(stream_df.schema)
    return run_into(table, stream_df, table.append, pace)
