"""Versioned output tables, stored as immutable Parquet folders.

Overwriting in place would leave a table empty after a failed write, and would prevent a write from
reading the same table. Instead, each write goes to a new version folder and is committed by creating
an empty marker file in it::

    issues/v000001/_complete.full.2024-03-31    full snapshot
    issues/v000002/                             failed write: ignored
    issues/v000003/_complete.patch.batch-7      upserted rows for some keys

The marker's tag identifies the run or batch that wrote the folder. Jobs use it to detect writes that
are already committed, which makes restarts and replayed micro-batches idempotent.

A table instance deletes only the folders it wrote itself. Obsolete folders from earlier runs are
listed by :meth:`StoredTable.superseded`, for the platform's retention policy.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerwright.sources.files import (
    create_empty_file,
    glob_paths,
    remove_managed_folder,
    write_new_folder,
)
from ledgerwright.sources.lookups import create_empty_df

_MARKER = "_complete"
_FULL = "full"
_PATCH = "patch"
_ADDITION = "addition"
_PRESENT, _TURN = "_present", "_turn"
MAX_PATCHES = 100


class Version(NamedTuple):
    """A committed write to a table."""

    number: int
    kind: str
    tag: str
    folder: str


class StoredTable:
    """A versioned table at ``path`` that supports one writer at a time.

    ``key`` lists the columns that :meth:`upsert` matches on; it does not have to be unique.
    ``schema`` is required with ``partition_by``, since an empty partitioned write produces no data file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._schema = schema
        self._own_folders: dict[int, str] = {}

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        committed = []
        for marker_path in glob_paths(self.spark, f"{self.path}/v[0-9]*/{_MARKER}.*"):
            folder, _, marker_name = marker_path.rpartition("/")
            _, kind, tag = marker_name.split(".", 2)
            committed.append(Version(_parse_version_number(folder), kind, tag, folder))
        return sorted(committed)

    def exists(self) -> bool:
        """Return whether the table has any committed version."""
        return bool(self.versions())

    def has(self, tag: str) -> bool:
        """Return whether a version tagged ``tag`` has been committed."""
        return any(version.tag == tag for version in self.versions())

    def superseded(self) -> list[str]:
        """List the folders that the current snapshot no longer uses, for a retention policy to expire."""
        versions = self.versions()
        return [
            version.folder
            for version in versions[
                : len(versions) - len(_get_active_versions(versions))
            ]
        ]

    def expire(self) -> None:
        """Delete the superseded folders written by this instance. Call only once no restart can need them."""
        active_versions = _get_active_versions(self.versions())
        for number in [
            number for number in self._own_folders if number < active_versions[0].number
        ]:
            remove_managed_folder(self.spark, self._own_folders.pop(number))

    def is_fragmented(self) -> bool:
        """Return whether the table has enough active versions to need compaction."""
        return len(_get_active_versions(self.versions())) > MAX_PATCHES

    def read(self, tag: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of the version tagged ``tag``."""
        versions = self.versions()
        while tag is not None and versions and versions[-1].tag != tag:
            versions.pop()
        if not versions:
            raise FileNotFoundError(
                f"{self.path} has no completed write" + (f" named {tag}" if tag else "")
            )
        base_versions = [
            version
            for version in _get_active_versions(versions)
            if version.kind != _PATCH
        ]
        patch_versions = [
            version
            for version in _get_active_versions(versions)
            if version.kind == _PATCH
        ]
        if not patch_versions:
            return self._scan(base_versions)
        patch_df = latest_df = self._scan(patch_versions)
        if len(patch_versions) > 1:
            max_version_df = patch_df.groupBy(self.key).agg(F.max(_TURN).alias(_TURN))
            latest_df = patch_df.join(max_version_df, [*self.key, _TURN], "left_semi")
        rows = latest_df.where(_PRESENT).select(self._schema.names)
        return (
            rows.unionByName(
                self._scan(base_versions).join(patch_df, self.key, "left_anti")
            )
            if base_versions
            else rows
        )

    def read_or_empty(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame before the first write. Requires ``schema``."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self._schema)
        )

    def create(self, rows: DataFrame, tag: str) -> DataFrame:
        """Write the initial snapshot. Raises ``FileExistsError`` without writing if the table already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        return self.replace(rows, tag)

    def replace(self, rows: DataFrame, tag: str) -> DataFrame:
        """Write ``rows`` as a full snapshot and read it back. Readers see the previous snapshot until the commit."""
        version = self._write(rows, _FULL, tag)
        self._schema = rows.schema
        return self._scan([version])

    def supersede(self, rows: DataFrame, tag: str) -> DataFrame:
        """Run :meth:`replace` and then :meth:`expire`, for a table that keeps no history."""
        snapshot_df = self.replace(rows, tag)
        self.expire()
        return snapshot_df

    def replace_once(self, build_df: Callable[[], DataFrame], tag: str) -> DataFrame:
        """Return the snapshot tagged ``tag``, building and writing it only if it is not yet committed."""
        return self.read(tag) if self.has(tag) else self.replace(build_df(), tag)

    def append(self, rows: DataFrame, tag: str) -> None:
        """Append rows to a table that has no key. Idempotent per ``tag``."""
        if self.key:
            raise ValueError(f"{self.path} has a key, so its rows are upserted")
        if not self.has(tag):
            self._write(rows, _ADDITION, tag)
            self._schema = self._schema or rows.schema

    def upsert(
        self, rows: DataFrame, tag: str, touched: DataFrame | None = None
    ) -> None:
        """Replace the stored rows for every key in ``rows``, and delete keys that appear only in ``touched``.

        Writes only a patch and is idempotent per ``tag``. When too many patches accumulate, the table
        is compacted into a full snapshot to keep reads cheap.
        """
        versions = self.versions()
        if any(version.tag == tag for version in versions):
            return
        patch_df = rows.withColumn(_PRESENT, lit(True))
        if touched is not None:
            tombstones_df = touched.select(*self.key, lit(False).alias(_PRESENT))
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(
            patch_df.withColumn(_TURN, lit(versions[-1].number if versions else 0)),
            _PATCH,
            tag,
        )
        self._schema = self._schema or rows.schema
        if self.is_fragmented():
            self.supersede(self.read(), tag)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read and union the given versions. Patch and non-patch versions must not be mixed."""
        folders = [version.folder for version in versions]
        if self._schema is None:
            self._schema = (
                self.spark.read.parquet(folders[0]).drop(_PRESENT, _TURN).schema
            )
        schema = StructType(list(self._schema))
        if versions[0].kind == _PATCH:
            schema.add(_PRESENT, "boolean").add(_TURN, "integer")
        # Spark's partition discovery supports only one root path per read.
        path_groups = (
            [[folder] for folder in folders] if self._partition_by else [folders]
        )
        reader = self.spark.read.schema(schema)
        return reduce(
            DataFrame.union,
            (reader.parquet(*paths).select(schema.names) for paths in path_groups),
        )

    def _write(self, rows: DataFrame, kind: str, tag: str) -> Version:
        number = 1 + max(
            map(_parse_version_number, glob_paths(self.spark, f"{self.path}/v[0-9]*")),
            default=0,
        )
        folder = f"{self.path}/v{number:06d}"
        write_new_folder(rows, folder, self._partition_by)
        create_empty_file(self.spark, f"{folder}/{_MARKER}.{kind}.{tag}")
        self._own_folders[number] = folder
        return Version(number, kind, tag, folder)


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("/v")[2])


def _get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the latest full snapshot and all later versions, or every version if there is no full snapshot."""
    start = max(
        (index for index, version in enumerate(versions) if version.kind == _FULL),
        default=0,
    )
    return versions[start:]
