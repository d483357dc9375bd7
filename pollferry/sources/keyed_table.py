"""A merge-on-read Parquet table with one row per key that supports upserts without a full rewrite."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pollferry.operators.selection import get_latest_per_key
from pollferry.schemas import INTEGER
from pollferry.sources.formats import read_parquet, write_parquet
from pollferry.sources.storage import (
    ManagedFolder,
    child,
    exists,
    is_write_complete,
    list_folder,
    get_size_bytes,
)

VERSION_COLUMN = "table_version"
FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(changes|snapshot)")

# Estimated cost of opening a folder, expressed as the equivalent number of bytes read.
FOLDER_BYTES = 2**20


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table stored as a snapshot and subsequent change folders. Reads return the latest row per key.

    Only committed folders are read, so a partial write leaves the table unchanged.
    Every ``compact_after`` versions, the table is compacted into a new snapshot if the changes cost more to read
    than the last snapshot. This bounds compaction cost by the cost of the changes, regardless of table size.
    Folders written by this instance are deleted once two snapshots have superseded them.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    compact_after: int = 16
    _written: dict[tuple[int, str], ManagedFolder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def create(self, df: DataFrame) -> None:
        """Write ``df``, which must have one row per key, as version 0 unless the table already exists."""
        if not self._folders():
            self._write(
                df.withColumn(VERSION_COLUMN, F.lit(0).cast(INTEGER)), 0, "snapshot"
            )

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Upsert ``df``, which must have one row per key, and return the version written.

        ``version`` defaults to the next version. Streaming jobs pass it explicitly so that a replayed batch
        overwrites its earlier attempt.
        """
        if version is None:
            version = (
                max(
                    (folder_version for folder_version, _ in self._folders()), default=0
                )
                + 1
            )
        self._write(
            df.withColumn(VERSION_COLUMN, F.lit(version).cast(INTEGER)),
            version,
            "changes",
        )
        if version % self.compact_after == 0:
            self._compact(version)
        return version

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, or at the latest version by default."""
        return self.read_versioned(as_of).drop(VERSION_COLUMN)

    def read_versioned(self, as_of: int | None = None) -> DataFrame:
        """Read the table like ``read``, including the version that last wrote each row."""
        folders = self._folders(as_of)
        snapshots = [folder for folder in folders if folder[1] == "snapshot"]
        changes = [folder for folder in folders if folder[1] == "changes"]
        if not changes:
            return self._read(snapshots)
        changed_df = (
            self._read(changes)
            if len(changes) == 1
            else get_latest_per_key(self._read(changes), self.keys, VERSION_COLUMN)
        )
        if not snapshots:
            return changed_df
        join_condition = [
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys
        ]
        unchanged_df = (
            self._read(snapshots)
            .alias("old")
            .join(changed_df.alias("new"), join_condition, "left_anti")
        )
        return unchanged_df.unionByName(changed_df)

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(VERSION_COLUMN, INTEGER)])

    def _compact(self, version: int) -> None:
        folders = self._folders(version)
        sizes = [
            (kind, get_size_bytes(self.spark, self._folder(folder_version, kind)))
            for folder_version, kind in folders
        ]
        if (
            sum(
                size + FOLDER_BYTES if kind == "changes" else -size
                for kind, size in sizes
            )
            > 0
        ):
            self._write(self.read_versioned(version), version, "snapshot")
            for superseded in [
                folder for folder in self._written if folder < folders[-1]
            ]:
                self._written.pop(superseded).remove()

    def _folder(self, version: int, kind: str) -> str:
        return child(self.path, f"{version:08d}-{kind}")

    def _folders(self, as_of: int | None = None) -> list[tuple[int, str]]:
        """Return ``(version, kind)`` for each committed folder from ``as_of`` back to its base snapshot.

        Passing ``as_of`` skips the directory listing, so a stream does not slow down as batches accumulate.
        """
        if as_of is None:
            matches = filter(
                None,
                map(FOLDER_NAME_PATTERN.fullmatch, list_folder(self.spark, self.path)),
            )
            as_of = max((int(match[1]) for match in matches), default=0)
        committed = []
        for version in range(as_of, -1, -1):
            if is_write_complete(self.spark, self._folder(version, "snapshot")):
                return [*committed, (version, "snapshot")]
            if is_write_complete(self.spark, self._folder(version, "changes")):
                committed.append((version, "changes"))
        return committed

    def _read(self, folders: list[tuple[int, str]]) -> DataFrame:
        return read_parquet(
            self.spark,
            [self._folder(*folder) for folder in folders],
            self._stored_schema,
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        path = self._folder(version, kind)
        if not exists(self.spark, path):
            self._written[version, kind] = ManagedFolder(self.spark, path)
        write_parquet(df.select(*self._stored_schema.names), path, replace=True)
