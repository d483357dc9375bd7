"""Scratch tables on shared storage.

A materialized table truncates lineage, survives executor loss and has an on-disk size for choosing a join strategy.
"""

from pyspark.sql import DataFrame

from pollferry.session import preferring
from pollferry.sources.formats import write_parquet
from pollferry.sources.storage import ScratchFolder

# Shuffle files are not needed once a table is materialized. By default, they remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table that is kept until the application exits."""
    return _write_scratch_table(df, ScratchFolder(df.sparkSession))


class Workspace:
    """Context manager for scratch tables that are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a scratch table in this workspace."""
        folder = ScratchFolder(df.sparkSession)
        table = _write_scratch_table(df, folder)
        self._folders[table] = folder
        return table

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``df`` and return the table with its row count."""
        table = self.store(df)
        return table, table.count()

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store`` without waiting for the context to exit."""
        for table in tables:
            self._folders.pop(table).remove()


def _write_scratch_table(df: DataFrame, folder: ScratchFolder) -> DataFrame:
    with preferring(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return write_parquet(df, folder.unused_path)
