"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old data before writing the new, so a failed job loses both.
Here every write goes to a new directory and is then committed by a numbered JSON manifest listing
the table's directories. Uncommitted directories are never read, and nothing is deleted.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit
from pyspark.sql.types import StructType

from ferrocast.operators.prefilters import drop_bloom_matches, keep_bloom_matches
from ferrocast.operators.skew import skew_aware_join
from ferrocast.operators.unions import union_all
from ferrocast.storage.files import SharedPath
from ferrocast.storage.scratch import scratch_path

# Each patch adds merge-on-read overhead, so the table is compacted once it has this many.
_MOST_PATCHES = 16
# Tiered compaction: appended directories are merged in groups of this size, as are the results,
# so the directory count grows only logarithmically with the number of appends.
_MERGED_AT_ONCE = 16

# Every version stays on disk, and neither Snappy nor a large dictionary helps much for numbers or numeric strings.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.dictionary.page.size": "65536",
}


@dataclass(frozen=True)
class Version:
    """A committed table snapshot: base directories, subsequent patches and writer-defined tags."""

    number: int
    schema: dict
    folders: list[str]
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    description: str = ""
    tags: dict = field(default_factory=dict)
    appends: int = 0

    def followed_by(self, **changes: object) -> Version:
        """Return a copy with the next version number and ``changes`` applied."""
        return replace(self, number=self.number + 1, **changes)


class History:
    """A commit log of numbered versions stored under one directory."""

    def __init__(self, path: SharedPath) -> None:
        self.path = path

    def _file(self, number: int) -> SharedPath:
        return self.path / "_versions" / f"{number:010d}.json"

    def count(self) -> int:
        """Count the versions. Numbers are consecutive, so exponential search avoids a full listing."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(1, upper_bound)
        return bisect_left(
            candidates,
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._file(n).exists(),
        )

    def get(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the latest."""
        number = self.count() if number is None else number
        if not self._file(number).exists():
            raise FileNotFoundError(
                f"No committed version {number or ''} at {self.path}"
            )
        return Version(**json.loads(self._file(number).read_text()))

    def needed_folders(self, versions: int = 1) -> set[str]:
        """Return the data directories used by the latest ``versions``. A retention policy may expire the rest."""
        latest_number = self.count()
        retained = map(
            self.get, range(max(latest_number - versions, 0) + 1, latest_number + 1)
        )
        return {
            str(self.path / name)
            for version in retained
            for name in (*version.folders, *version.patches)
        }

    def new_folder(self) -> str:
        """Generate a unique data directory name."""
        return f"data-{uuid4().hex}"

    def commit(self, version: Version) -> None:
        """Commit ``version`` as current. Fails if another writer has already committed the same number."""
        self._file(version.number).create_text(json.dumps(asdict(version)))


class Table:
    """A versioned table that supports upserts if it has a ``key``, and appends otherwise.

    Each output file is sorted ascending, nulls last, by whichever ``sort_by`` columns are present.
    """

    def __init__(
        self,
        path: SharedPath,
        key: Sequence[str] = (),
        description: str = "",
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.path = path
        self.key = list(key)
        self.description = description
        self.partition_by = list(partition_by)
        self.sort_by = sort_by
        self.history = History(path)

    def exists(self) -> bool:
        return self.history.count() > 0

    def tags(self) -> dict:
        """Return all tags recorded since the table was last replaced."""
        return self.history.get().tags if self.exists() else {}

    def tag(self, name: str, default: object = None) -> object:
        """Return the latest value of tag ``name`` since the table was last replaced, or ``default``."""
        return self.tags().get(name, default)

    def read(
        self,
        number: int | None = None,
        thin: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect the result.

        ``thin`` is an optional prefilter applied to the base rows before they are joined with the patches.
        """
        version = self.history.get(number)
        base_df = thin(self._scan_base(version)) if thin else self._scan_base(version)
        if not version.patches:
            return base_df
        changes_df = union_all(
            self._scan_patch(patch, version).withColumn("_patch", lit(patch_index))
            for patch_index, patch in enumerate(version.patches)
        )
        latest_df = changes_df.groupBy(version.key).agg(F.max("_patch").alias("_patch"))
        upserts_df = changes_df.where("_cleared IS NULL")
        if len(version.patches) > 1:
            upserts_df = skew_aware_join(
                upserts_df, latest_df, latest_df.columns, "left_semi", nulls_match=True
            )
        unchanged_df = skew_aware_join(
            base_df, latest_df, version.key, "left_anti", nulls_match=True
        )
        return unchanged_df.unionByName(upserts_df.drop("_cleared", "_patch"))

    def read_wide(self) -> DataFrame:
        """Return the same rows as ``read``, optimized for mostly unpatched rows that are costly to shuffle.

        The base is scanned twice so that only rows matching a Bloom filter of the patched keys reach the join.
        """
        version = self.history.get()
        if not version.patches:
            return self.read(version.number)
        patch_keys_df = union_all(
            self._scan_patch(patch, version).select(version.key)
            for patch in version.patches
        )
        merged_df = self.read(
            version.number,
            lambda rows: keep_bloom_matches(rows, version.key, patch_keys_df),
        )
        return drop_bloom_matches(
            self._scan_base(version), version.key, patch_keys_df
        ).unionByName(merged_df)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.history.commit(self._fresh_version(schema, {}))

    def replace(self, rows: DataFrame, **tags: object) -> None:
        """Atomically overwrite the table with ``rows``."""
        version = self._fresh_version(rows.schema, tags)
        self.history.commit(
            replace(version, folders=[self._write(rows, self.partition_by)])
        )

    def append(self, rows: DataFrame, **tags: object) -> None:
        """Append ``rows`` to the table, creating it if necessary."""
        if not self.exists():
            return self.replace(rows, **tags)
        version = self.history.get()
        if version.key:
            raise ValueError(f"{self.path} has a key; use upsert")
        folders = [
            *version.folders,
            self._write(self._conformed(rows, version), version.partition_by),
        ]
        writes_at_tier = version.appends + 1
        while writes_at_tier % _MERGED_AT_ONCE == 0:
            tier_df = self._scan_base(
                replace(version, folders=folders[-_MERGED_AT_ONCE:])
            )
            folders[-_MERGED_AT_ONCE:] = [self._write(tier_df, version.partition_by)]
            writes_at_tier //= _MERGED_AT_ONCE
        self.history.commit(
            version.followed_by(
                folders=folders, tags=version.tags | tags, appends=version.appends + 1
            )
        )

    def upsert(
        self, rows: DataFrame, clearing: DataFrame | None = None, **tags: object
    ) -> DataFrame:
        """Upsert ``rows``, removing all existing rows whose key appears in ``rows`` or ``clearing``.

        Only the changes are written, so the cost scales with their size rather than the table's. Returns
        ``rows`` as stored, for incremental downstream steps.
        """
        if not self.exists():
            self.replace(rows, **tags)
            return self.read()
        if len(self.history.get().patches) >= _MOST_PATCHES:
            self.compact()
        version = self.history.get()
        if not self.key or self.key != version.key:
            raise ValueError(
                f"{self.path} is stored with the key {version.key}, not {self.key}"
            )
        patch_df = self._conformed(rows, version)
        if clearing is not None:
            tombstones_df = (
                clearing.select(self.key).distinct().withColumn("_cleared", lit(True))
            )
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        folder = self._write(patch_df)
        self.history.commit(
            version.followed_by(
                patches=[*version.patches, folder], tags=version.tags | tags
            )
        )
        return (
            self._scan_patch(folder, version).where("_cleared IS NULL").drop("_cleared")
        )

    def compact(self) -> str:
        """Compact the table into a single plain Parquet directory if needed, and return its location."""
        version = self.history.get()
        if len(version.folders) != 1 or version.patches:
            folder = self._write(self.read(version.number), version.partition_by)
            version = version.followed_by(folders=[folder], patches=[], appends=0)
            self.history.commit(version)
        return str(self.path / version.folders[0])

    def _conformed(self, rows: DataFrame, version: Version) -> DataFrame:
        expected_types = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(version.schema)
        }
        if dict(rows.dtypes) != expected_types:
            raise ValueError(
                f"{self.path} holds {expected_types}, but the new rows have {dict(rows.dtypes)}"
            )
        return rows

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.path.spark.read.schema(schema).parquet(
            *(str(self.path / name) for name in folders)
        )

    def _scan_base(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if version.partition_by and version.folders:
            # Partition discovery handles one root directory at a time and puts partition columns last.
            return union_all(
                self._scan([folder], schema) for folder in version.folders
            ).select(schema.names)
        return self._scan(version.folders, schema)

    def _scan_patch(self, folder: str, version: Version) -> DataFrame:
        return self._scan(
            [folder], StructType.fromJson(version.schema).add("_cleared", "boolean")
        )

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = self.history.new_folder()
        if sort_columns := [
            asc_nulls_last(name) for name in self.sort_by if name in rows.columns
        ]:
            rows = rows.sortWithinPartitions(*partition_by, *sort_columns)
        rows.write.options(**PARQUET_OPTIONS).parquet(
            str(self.path / folder), partitionBy=list(partition_by) or None
        )
        return folder

    def _fresh_version(self, schema: StructType, tags: dict[str, object]) -> Version:
        number = self.history.count() + 1
        return Version(
            number,
            schema.jsonValue(),
            [],
            [],
            self.key,
            self.partition_by,
            self.description,
            tags,
        )


class Warehouse:
    """Tables stored at ``<root>/<layer>/<name>``. The root defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = SharedPath(spark, root or scratch_path(spark))

    def table(
        self, layer: str, name: str, key: Sequence[str] = (), description: str = ""
    ) -> Table:
        return Table(self.root / layer / name, key, description)

    def materialize(
        self,
        rows: DataFrame,
        layer: str,
        name: str,
        description: str = "",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table with ``rows``, optionally partitioned by ``partition_by``, and read it back."""
        Table(
            self.root / layer / name, description=description, partition_by=partition_by
        ).replace(rows)
        return self.scan_model(layer, name)

    def scan_model(self, layer: str, name: str) -> DataFrame:
        """Read the current version of a stored table."""
        return self.table(layer, name).read()
