"""Path and file system utilities for the cluster's shared storage."""

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pollferry.schemas import TABLE_NAMES


def child(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same way on every node."""
    return _resolve_filesystem(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker, which Spark writes last."""
    return exists(spark, child(folder, "_SUCCESS"))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries directly inside ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it does not exist, and return its path."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    file_system.mkdirs(hadoop_path)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for working data that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session, which has no other machines, falls back to a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pollferry-"))
    return context.getCheckpointDir()


class ManagedFolder:
    """A folder created by this run, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._file_system, self._location = _resolve_filesystem(spark, folder)
        if self._file_system.exists(self._location):
            raise FileExistsError(f"The folder {folder} exists already.")
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class ScratchFolder(ManagedFolder):
    """A temporary folder on shared storage, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession) -> None:
        folder = child(get_shared_folder(spark), f"pollferry-{uuid.uuid4().hex}")
        super().__init__(spark, folder)
        self._file_system.deleteOnExit(self._location)
        self.unused_path = child(folder, "data")


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path inside a new ``ScratchFolder``."""
    return ScratchFolder(spark).unused_path


def resolve_output_path(spark: SparkSession, source: str, output: str | None) -> str:
    """Return ``output``, or a scratch path if it is None because the caller only needs the returned DataFrame.

    To protect the input, raises ``ValueError`` if the output contains the source or is inside one of its tables.
    """
    if output is None:
        return new_scratch_path(spark)
    source_uri, output_uri = (
        child(qualify_path(spark, path), "") for path in (source, output)
    )
    if source_uri.startswith(output_uri):
        raise ValueError(f"The output {output} must not contain the source {source}.")
    if re.match(
        rf"{re.escape(source_uri)}(\w+=)?({'|'.join(TABLE_NAMES)})(\.json|\.parquet)?/",
        output_uri,
    ):
        raise ValueError(
            f"The output {output} must not lie in a table of the source {source}."
        )
    return output


def get_or_create_marker(
    spark: SparkSession, marker_path: str, value_factory: Callable[[], str]
) -> str:
    """Return the single-line value stored at ``marker_path``, computing and persisting it on the first run."""
    if is_write_complete(spark, marker_path):
        return spark.read.text(child(escape_glob(marker_path), "part-*")).first().value
    value = value_factory()
    writer = spark.range(0, 1, 1, 1).select(F.lit(value)).write.mode("overwrite")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").text(
        marker_path
    )
    return value


def bind_to_source(spark: SparkSession, folder: str, source: str) -> None:
    """Record the ``source`` URI in ``folder``, raising ``ValueError`` if a different source is already recorded."""
    uri = qualify_path(spark, source)
    if (
        recorded_uri := get_or_create_marker(
            spark, child(folder, "_source"), lambda: uri
        )
    ) != uri:
        raise ValueError(
            f"The folder {folder} holds work on {recorded_uri}, and cannot be resumed from {uri}."
        )
