"""Readers and writers for line-delimited JSON, Parquet and plain text.

Readers take an explicit schema, which avoids a schema inference pass and prevents type drift.
Writers fail if the folder exists, unless ``replace`` is set. The JSON and Parquet writers return a DataFrame
that reads the written files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollferry.functions.json_text import STRICT_JSON
from pollferry.operators.sizing import stored_bytes
from pollferry.sources.storage import escape_glob

# Bulk output from inputs up to this size, such as a sample slice, is left uncompressed for easy inspection.
PLAIN_INPUT_BYTES = 2**20
COMPRESS_OPTION = "mapreduce.output.fileoutputformat.compress"


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or folder of line-delimited JSON."""
    return spark.read.schema(schema).options(**STRICT_JSON).json(escape_glob(path))


def read_parquet(
    spark: SparkSession, path: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read one or more Parquet files or folders."""
    paths = [path] if isinstance(path, str) else path
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def _build_writer(rows: DataFrame, replace: bool, files: int | None) -> DataFrameWriter:
    # Use repartition because coalesce would also reduce the parallelism of the upstream computation.
    output_df = rows if files is None else rows.repartition(files)
    return (
        output_df.write.mode("overwrite" if replace else "errorifexists")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def write_json(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = False,
    files: int | None = None,
    keep_nulls: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Write line-delimited JSON, omitting null fields unless ``keep_nulls`` is set.

    Writes one file per task, unless ``files`` specifies the number of output files.
    """
    _build_writer(rows, replace, files).json(
        path, compression=compression, ignoreNullFields=not keep_nulls
    )
    return read_json(rows.sparkSession, path, rows.schema)


def write_bulk_json(
    rows: DataFrame, path: str, *, replace: bool = False, files: int | None = None
) -> DataFrame:
    """Write JSON for denormalized records that would be hundreds of times the input size if uncompressed.

    Files are gzipped unless the input is very small or the session explicitly configures output compression.
    """
    is_configured = any(
        rows.sparkSession.conf.get(key, None)
        for key in (COMPRESS_OPTION, f"spark.hadoop.{COMPRESS_OPTION}")
    )
    compression = (
        None if is_configured or stored_bytes(rows) <= PLAIN_INPUT_BYTES else "gzip"
    )
    return write_json(rows, path, replace=replace, files=files, compression=compression)


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = False,
    files: int | None = None,
    folders_by: str | None = None,
) -> DataFrame:
    """Write Parquet, optionally partitioned by the column ``folders_by``."""
    _build_writer(rows, replace, files).parquet(path, partitionBy=folders_by)
    written_df = read_parquet(rows.sparkSession, path, rows.schema)
    return written_df.select(*rows.columns) if folders_by else written_df


def write_lines(
    lines: DataFrame,
    path: str,
    *,
    replace: bool = False,
    folders_by: Sequence[str] = (),
    keep_other_folders: bool = False,
) -> None:
    """Write each well-formed JSON ``line_text`` as one line, partitioned by the columns ``folders_by``.

    Line breaks are replaced with spaces, which is safe because valid JSON only allows them between tokens.
    With ``keep_other_folders``, ``replace`` affects only partitions that receive data (dynamic partition overwrite).
    """
    single_line = F.replace(
        F.replace("line_text", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    writer = _build_writer(lines.select(*folders_by, single_line), replace, files=None)
    if keep_other_folders:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*folders_by).text(path)
