"""Streaming validation and routing of raw export lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.functions.json_text import is_blank_line, is_json_object
from pollferry.functions.text import byte_count
from pollferry.schemas import EXPORT_LINES_SCHEMA, INTEGER, TEXT, struct_type
from pollferry.sources.export import Export
from pollferry.sources.formats import read_parquet, write_lines, write_parquet
from pollferry.sources.storage import child, make_folder, resolve_output_path
from pollferry.streaming.runner import BATCH, batch_folder, cached, run_stream

ACCEPTED, REJECTED, BLANK = ROUTES = ("accepted", "rejected", "blank")
FILE_KEY = ("collection_name", "file_name")
LEDGER_SCHEMA = struct_type(
    collection_name=TEXT,
    file_name=TEXT,
    accepted_lines=INTEGER,
    rejected_lines=INTEGER,
    blank_lines=INTEGER,
    accepted_bytes=INTEGER,
)


def classify_line(text: Column) -> Column:
    """Classify a line as blank, accepted (a single JSON object) or rejected."""
    return (
        F.when(is_blank_line(text), BLANK)
        .when(is_json_object(text), ACCEPTED)
        .otherwise(REJECTED)
    )


def stream_export_routing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Route incoming export lines to their collections or to quarantine, and return per-file counts.

    JSON objects are appended to ``output/accepted``, which is partitioned by collection and is a valid ``source``
    for other jobs. Other non-blank lines are written to ``output/quarantine``, and the counts to ``output/ledger``.
    """
    folder = resolve_output_path(spark, source, output)
    ledger_path = make_folder(spark, child(folder, "ledger"))

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        with cached(batch) as lines:
            accepted = lines.filter(F.col("route") == ACCEPTED).withColumn(
                BATCH, F.lit(batch_number)
            )
            rejected = lines.filter(F.col("route") == REJECTED).select(
                *EXPORT_LINES_SCHEMA.names
            )
            write_lines(
                accepted,
                child(folder, "accepted"),
                replace=True,
                folders_by=["collection_name", BATCH],
                keep_other_folders=True,
            )
            write_parquet(
                rejected,
                batch_folder(child(folder, "quarantine"), batch_number),
                replace=True,
            )
            write_parquet(
                _count_routes(lines),
                batch_folder(ledger_path, batch_number),
                replace=True,
            )

    routed = (
        Export(spark, source)
        .stream_lines(files_per_batch)
        .withColumn("route", classify_line(F.col("line_text")))
    )
    run_stream(routed, folder, process_batch, every_seconds)
    sum_exprs = [
        F.sum(name).alias(name) for name in LEDGER_SCHEMA.names if name not in FILE_KEY
    ]
    return (
        read_parquet(spark, ledger_path, LEDGER_SCHEMA)
        .groupBy(*FILE_KEY)
        .agg(*sum_exprs)
    )


def _count_routes(lines: DataFrame) -> DataFrame:
    accepted_text = F.when(F.col("route") == ACCEPTED, F.col("line_text"))
    return lines.groupBy(*FILE_KEY).agg(
        *[
            F.count_if(F.col("route") == route).alias(f"{route}_lines")
            for route in ROUTES
        ],
        F.sum(byte_count(accepted_text)).alias("accepted_bytes"),
    )
