"""Register stored tables in the Spark catalog for SQL users and reporting tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from ferrocast.storage.tables import History, Table, Version, Warehouse


def with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Add a comment to every column. Comments are stored in the Parquet files and shown in the catalog."""
    fields = [
        StructField(f.name, f.dataType, True, {"comment": comments[f.name]})
        for f in df.schema
    ]
    return df.to(StructType(fields))


def register(table: Table, database: str, name: str) -> None:
    """Compact the table and point the external catalog table ``database.name`` at its current version."""
    spark = table.path.spark
    version = table.history.get()
    if version.partition_by:
        raise ValueError(
            "The catalog cannot move all partitions of a table at once; store it unpartitioned"
        )
    location = table.compact()
    qualified_name = f"`{database}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(qualified_name):
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION '{escaped_location}'")
    else:
        schema = StructType.fromJson(version.schema)
        spark.catalog.createTable(
            qualified_name, location, "parquet", schema, version.description
        )


class CatalogNames:
    """Mapping from warehouse layers to catalog schemas.

    The mapping is stored in the warehouse, so every job that writes a table also updates its catalog entry.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._history = History(warehouse.root / "_catalog")

    def schemas(self) -> dict[str, str]:
        """Return the catalog schema for each layer, or an empty dict if none are assigned."""
        return self._history.get().tags if self._history.count() else {}

    def assign(self, schemas: Mapping[str, str]) -> None:
        if self.schemas() != schemas:
            self._history.commit(
                Version(self._history.count() + 1, {}, [], tags=dict(schemas))
            )

    def publish(self, table: Table, layer: str, name: str) -> None:
        if schema := self.schemas().get(layer):
            register(table, schema, name)
