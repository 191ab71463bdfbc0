"""Export the dashboard as CSV files for tools that cannot read Parquet."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, url_encode, when

from ferrocast.columns import COUNTRY_YEAR
from ferrocast.jobs.build import Build
from ferrocast.jobs.single_tables import DASHBOARD_TABLES
from ferrocast.plans.dashboard import DASHBOARD
from ferrocast.settings import DEFAULTS, Settings
from ferrocast.sources.inputs import STRICT_CSV, Source
from ferrocast.sources.schemas import to_ddl
from ferrocast.storage.files import SharedPath
from ferrocast.storage.layers import MARTS

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Names may contain newlines, so the files are not splittable. Cap their size, as each is read by one task.
_ROWS_PER_FILE = 1_000_000


class DashboardExtracts:
    """Manages the current dashboard export in a dedicated directory with a fixed path.

    Each export is staged in a sibling archive directory and moved into place only when complete.
    The previous export moves to the archive, where it stays until a retention policy expires it.
    """

    def __init__(self, path: SharedPath) -> None:
        self.path = path
        self.archive = SharedPath(path.spark, f"{path}_archive")

    def publish(self, dashboard: DataFrame) -> None:
        """Write CSV files partitioned by region, each sorted by country and year.

        Rows are sorted within partitions, so no shuffle is needed even when regions are skewed.
        Nulls are written as empty fields and empty strings as ``""``.
        """
        region, export_id = col("region"), uuid4().hex
        partition_value = when(region.rlike(r"\A[ -~]+\z"), region).otherwise(
            url_encode(region)
        )
        staging_path = self.archive / f"draft-{export_id}"
        backup_path = self.archive / f"replaced-by-{export_id}"
        (
            dashboard.withColumn("extract", partition_value)
            .sortWithinPartitions("extract", *COUNTRY_YEAR)
            .write.partitionBy("extract")
            .options(maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS)
            .csv(str(staging_path))
        )
        if self.path.exists():
            self.path.move_to(backup_path)
        try:
            staging_path.move_to(self.path)
        finally:
            if backup_path.exists() and not self.path.exists():
                backup_path.move_to(self.path)

    def read(self) -> DataFrame:
        """Read the current export."""
        reader = self.path.spark.read.schema(to_ddl(DASHBOARD)).options(
            **STRICT_CSV | _CSV_OPTIONS
        )
        return reader.csv(str(self.path), recursiveFileLookup=True)


def publish_dashboard_extracts(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the dashboard as sorted CSV files partitioned by region, and read them back.

    Files are written to ``<output>/MARTS/dashboard_extracts``. The dashboard is built first unless
    ``output`` already contains one built from the same inputs and settings.
    """
    build = Build.at(spark, data, output, settings)
    build.ensure(DASHBOARD_TABLES)
    extracts = DashboardExtracts(build.warehouse.root / MARTS / "dashboard_extracts")
    extracts.publish(build.read("global_steel_dashboard"))
    log.info("The current extracts lie in %s", extracts.path)
    return extracts.read()
